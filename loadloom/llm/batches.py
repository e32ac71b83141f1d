"""Handing texts to numpy in slices of bounded size, and telling rows apart."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# Working arrays are some tens of times a slice's text, and fastest while they fit the CPU's cache.
SLICE_BYTES = 256 << 10
KEY_DDL = "struct<id: long, digest: long>"


def to_utf8_bytes(text: Column | str) -> Column:
    """The text in UTF-8; null counts as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def to_valid_utf8(text: Column | str) -> Column:
    """The text with broken UTF-8 replaced by U+FFFD; null counts as empty."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def document_key() -> Column:
    """A join key that is never null, and that only rows with the same id and text share."""
    # With the type that Parquet gives back, a join needs no cast and its partitioning is reused.
    return F.struct("doc_id", F.xxhash64("text")).cast(KEY_DDL)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(DataType.fromDDL(ddl))


def slice_by_bytes(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive runs of whole texts within ``most_bytes``; a longer text is a run of its own."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        fitting = (
            int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1
        )
        stop = max(start + 1, fitting)
        yield slice(start, stop)
        start = stop


def batched_text_udf(
    function: Callable, result_ddl: str, most_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """A column function that calls ``function`` on slices of non-null texts and further columns.

    ``function`` gets Arrow arrays, and returns a list or array with one value per text.
    """
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(function(*(column[part] for column in columns)), arrow_type)
                for part in slice_by_bytes(columns[0], most_bytes)
            ]
        )

    in_slices.__name__ = getattr(function, "func", function).__name__
    return F.arrow_udf(in_slices, result_type)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Where runs of these sizes start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of these sizes laid end to end: each element's run, and its place in the run."""
    runs = np.repeat(np.arange(len(sizes)), sizes)
    return runs, np.arange(len(runs)) - sizes_to_offsets(sizes)[runs]


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of non-null lists laid end to end, and the size of each list."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()


def to_list_array(values, owners: np.ndarray, count: int) -> pa.ListArray:
    """``count`` lists, of which each holds the values that the ascending ``owners`` give it."""
    offsets = np.searchsorted(owners, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first, or differs from the one before it."""
    starts = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts
