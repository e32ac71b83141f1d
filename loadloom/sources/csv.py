"""Read and write CSV files with a header, preserving values exactly on a round trip."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadloom.functions.values import parse_as
from loadloom.operators.ordering import with_global_row_number
from loadloom.operators.readings import nullify_non_finite, with_pushdown_barrier
from loadloom.schema import WIRE_KEY_BY_COL
from loadloom.sources.tables import SCHEMAS

# Input tables that can be supplied as CSV.
CSV_TABLES = (
    "load_history",
    "warmup_history",
    "prediction_log",
    "prediction_export",
    "state_names",
    "state_regions",
    "holidays",
)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# Values may contain line breaks, so files are not splittable and their size must be capped.
_ROWS_PER_FILE = 2_000_000


def csv_writer(
    df: DataFrame, single_file: bool = False, compressed: bool = False
) -> DataFrameWriter:
    """Return a CSV writer that includes a header and writes missing measures as empty fields.

    ``single_file`` writes through one task, for tools that can't read a directory.
    ``compressed`` gzips the files; Spark reads them as usual, but they can't be tailed by offset.
    """
    df = nullify_non_finite(df)
    if single_file:
        writer = df.repartition(1).write
    else:
        writer = df.write.option("maxRecordsPerFile", _ROWS_PER_FILE)
    return writer.format("csv").options(
        **_CSV_OPTIONS, **(_GZIP_OPTIONS if compressed else {})
    )


def with_wire_header(df: DataFrame) -> DataFrame:
    """Rename the base columns to the wire-format keys that producers use."""
    return df.toDF(*(WIRE_KEY_BY_COL.get(name, name) for name in df.columns))


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, recursive: bool = False
) -> DataFrame:
    """Read :func:`csv_writer` output from a directory, and its subdirectories if ``recursive``."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine=True)
    return reader.csv(path, recursiveFileLookup=recursive)


def stream_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Stream :func:`csv_writer` output from a directory or glob pattern as files arrive."""
    return (
        spark.readStream.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True)
        .csv(path)
    )


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ValueError(f"the input lacks the required columns {', '.join(missing)}")


def read_table_csv(
    spark: SparkSession,
    path: str,
    table: str = "load_history",
    optional: Iterable[str] = (),
) -> DataFrame:
    """Read CSV files with identical headers as the given input table.

    Columns are matched by name, ignoring order and case; only ``optional`` ones may be missing.
    Unparseable values become null. Files that include the table's ``seq_no`` or ``entry_no``, such
    as this library's output, may contain multiline values. Other files must have one row per line,
    which keeps large files splittable, and their rows are numbered in file order.
    """
    reader = spark.read.options(**_CSV_OPTIONS, enforceSchema=False)
    raw_df = reader.csv(path)
    header = [name.lower() for name in raw_df.columns]
    dtypes = dict(map(str.split, SCHEMAS[table].split(", ")))
    seq_col = next((name for name, dtype in dtypes.items() if dtype == "bigint"), None)
    if seq_col in header:
        raw_df = reader.csv(path, raw_df.schema, multiLine=True)
    sort_key = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    raw_df = raw_df.select("*", F.struct(*sort_key)).toDF(*header, "_place")
    require_columns(
        raw_df, (name for name in dtypes if name not in (seq_col, *optional))
    )
    columns = [name for name in dtypes if name in header]
    typed_df = raw_df.select(
        "_place", *(parse_as(F.col(c), dtypes[c]).alias(c) for c in columns)
    )
    if seq_col is None or seq_col in header:
        return typed_df.select(*columns)
    return with_global_row_number(typed_df, ["_place"], seq_col).select(
        seq_col, *columns
    )


def parse_log_lines(
    lines_df: DataFrame, columns: Sequence[str], optional: Iterable[str] = ()
) -> DataFrame:
    """Parse each ``line`` of a prediction log into typed columns, given its header ``columns``.

    Columns are matched as in :func:`read_table_csv`. ``row_position`` is retained and also used as
    ``seq_no`` if the log has none. Quoted empty strings are preserved.
    """
    header = [name.lower() for name in columns]
    dtypes = dict(map(str.split, SCHEMAS["prediction_log"].split(", ")))
    schema = ", ".join(f"cell{index} string" for index in range(len(header)))
    fields = F.from_csv(
        "line", schema, {"escape": _CSV_OPTIONS["escape"], "nullValue": "\0"}
    )
    raw_df = with_pushdown_barrier(lines_df, "cells", fields).select(
        "row_position", "cells.*"
    )
    raw_df = raw_df.toDF("row_position", *header)
    require_columns(
        raw_df, (name for name in dtypes if name not in ("seq_no", *optional))
    )
    exprs = (
        parse_as(F.col(name), dtypes[name]).alias(name)
        for name in dtypes
        if name in header
    )
    typed_df = raw_df.select("row_position", *exprs)
    return (
        typed_df
        if "seq_no" in header
        else typed_df.withColumn("seq_no", F.col("row_position"))
    )
