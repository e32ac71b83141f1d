"""Zone maps: blocks of integer vectors in Hilbert order, each with its bounding box.

The Hilbert curve preserves locality, so consecutive sorted vectors have a small bounding box. The
box alone gives lower and upper bounds on the distance from a query point to any of its vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.llm.batches import flatten_lists
from loadloom.session import parallelism
from loadloom.sources.scratch import ScratchTable, stored

_ZONE_DDL = "low array<int>, high array<int>, total array<long>, ids array<long>, points array<int>"
_HILBERT_BITS = 8
# Hilbert keys are truncated to this length; further bytes do not help to separate blocks.
_KEY_BYTES = 16
_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Zone:
    """A block of vectors with their ids, their sum and their bounding box (``low`` to ``high``)."""

    low: np.ndarray
    high: np.ndarray
    total: np.ndarray
    ids: pa.Array
    points: np.ndarray

    def candidates(self, centroids: np.ndarray) -> np.ndarray:
        """Return the indices of centroids that may be nearest, or tied, for a point in the box.

        A centroid is pruned if its minimum distance to the box exceeds another's maximum distance.
        """
        below = self.low - centroids
        above = centroids - self.high
        min_sq_dist = np.square(np.maximum(np.maximum(below, above), 0)).sum(axis=1)
        max_sq_dist = np.square(np.minimum(below, above)).sum(axis=1)
        return np.flatnonzero(min_sq_dist <= max_sq_dist.min())


def build_zone_map(
    points_df: DataFrame, row_count: int, low: int, high: int, block_rows: int
) -> DataFrame:
    """Store ``row_count`` rows of ``vec_id`` and ``point`` as zones of at most ``block_rows`` rows.

    All components must be between ``low`` and ``high``. The row id breaks ties to avoid skew, so
    identical vectors are spread over many tasks even if they make up a third of the table.
    """

    @F.arrow_udf("binary")
    def compute_hilbert_key(vectors: pa.Array) -> pa.Array:
        values = flatten_lists(vectors)[0].reshape(len(vectors), -1).astype(np.int64)
        keys = hilbert_keys(((values - low) << _HILBERT_BITS) // (high - low + 1))
        return pa.array([key[:_KEY_BYTES].tobytes() for key in keys], pa.binary())

    spark = points_df.sparkSession
    sort_cols = ("position", "row")
    sort_exprs = (compute_hilbert_key("point"), F.monotonically_increasing_id())
    num_tasks = max(parallelism(spark), math.ceil(row_count / _ROWS_PER_TASK))
    with ScratchTable(spark, "positions") as table:
        keyed_df = table.replace(
            points_df.withColumns(dict(zip(sort_cols, sort_exprs)))
        )
        partitioned_df = keyed_df.repartitionByRange(
            min(num_tasks, math.ceil(row_count / block_rows)), *sort_cols
        )
        sorted_df = partitioned_df.sortWithinPartitions(*sort_cols).select(
            "vec_id", "point"
        )
        return stored(
            sorted_df.mapInArrow(partial(_pack_zones, block_rows), _ZONE_DDL), "zones"
        )


def iter_zones(batches: Iterator[pa.RecordBatch]) -> Iterator[Zone]:
    """Yield a :class:`Zone` for each row of :func:`build_zone_map` output, inside a task."""
    for batch in batches:
        for low, high, total, ids, points in zip(*batch.columns):
            stats = (
                stat.values.to_numpy().astype(np.int64) for stat in (low, high, total)
            )
            yield Zone(
                *stats, ids.values, points.values.to_numpy().reshape(len(ids), -1)
            )


def hilbert_keys(cells: np.ndarray, bits: int = _HILBERT_BITS) -> np.ndarray:
    """Return each row's Hilbert index as bytes, on a grid with 2^bits cells per dimension.

    At each level, the axes are reflected or swapped into the frame of the sub-cube containing the
    cell. Interleaving their bits then gives the index in Gray code (Skilling, 2004).
    """
    axes = cells.T.astype(np.uint8, order="C")
    for level in range(bits - 1, 0, -1):
        low_bits = np.uint8((1 << level) - 1)
        for axis in axes:
            reflect_mask = (axis >> level & 1) * low_bits
            swap_mask = (axes[0] ^ axis) & low_bits & ~reflect_mask
            axes[0] ^= reflect_mask | swap_mask
            axis ^= swap_mask
    gray_code = np.concatenate([axes >> level & 1 for level in reversed(range(bits))])
    return np.packbits(np.bitwise_xor.accumulate(gray_code).T, axis=1)


def _pack_zones(
    block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        zones = []
        for start in range(0, len(batch), block_rows):
            block = batch.slice(start, block_rows)
            points = flatten_lists(block["point"])[0].reshape(len(block), -1)
            stats = (
                points.min(axis=0),
                points.max(axis=0),
                points.sum(axis=0, dtype=np.int64),
            )
            zones.append((*stats, block["vec_id"].to_pylist(), points.ravel()))
        dtypes = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32())
        columns = [
            pa.array(values, pa.list_(dtype))
            for values, dtype in zip(zip(*zones), dtypes)
        ]
        yield pa.record_batch(columns, ["low", "high", "total", "ids", "points"])
