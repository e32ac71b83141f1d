"""Validate, parse and upsert backfill files, each provided as a whole CSV string with a header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions.times import format_date
from loadloom.functions.wire import (
    parse_base_columns,
    split_csv_fields,
    split_csv_lines,
)
from loadloom.operators.ordering import get_last_n_per_key
from loadloom.operators.readings import (
    nullify_non_finite,
    with_pushdown_barrier,
    filter_valid_keys,
)
from loadloom.schema import NUMERIC_COLS, STATE_COL, TIME_COL, WIRE_TYPES


def validate_files(files_df: DataFrame) -> DataFrame:
    """Return each file's ``status``, required columns missing from its header and data line count."""
    return _inspect_files(files_df).select(
        "file_id", "file_name", "status", "missing_columns", "data_lines"
    )


def parse_valid_rows(files_df: DataFrame) -> DataFrame:
    """Parse well-formed lines of valid files into typed readings, mapping columns by header name."""
    ordered_fields = F.transform(
        "places", lambda position: F.element_at("fields", position.cast("int"))
    )
    lines_df = (
        _parse_data_lines(files_df)
        .filter(F.size("fields") == F.col("width"))
        .withColumn("cells", ordered_fields)
    )

    def get_raw_field(key: str) -> Column:
        field = F.get("cells", list(WIRE_TYPES).index(key))
        return F.when(field != "", field) if WIRE_TYPES[key] == "string" else field

    return nullify_non_finite(
        lines_df.select("file_id", "row_no", *parse_base_columns(get_raw_field))
    )


def get_rejected_input(files_df: DataFrame) -> DataFrame:
    """Return rejected files and lines with the reason. ``row_no`` is null for a rejected file."""
    invalid_files_df = _inspect_files(files_df).filter(F.col("status") != "ok")
    malformed_lines_df = _parse_data_lines(files_df).filter(
        F.size("fields") != F.col("width")
    )
    reason = F.when(F.size("fields") < F.col("width"), "short_line").otherwise(
        "long_line"
    )
    return invalid_files_df.select(
        "file_id", "file_name", F.col("status").alias("reason")
    ).unionByName(
        malformed_lines_df.select(
            "file_id", "file_name", reason.alias("reason"), "row_no", "line"
        ),
        allowMissingColumns=True,
    )


def _inspect_files(files_df: DataFrame) -> DataFrame:
    lines, header = F.col("lines"), F.col("header")
    split_df = with_pushdown_barrier(
        files_df, "lines", split_csv_lines(F.col("content"))
    )
    missing_cols = F.array_except(F.lit(list(WIRE_TYPES)), header)
    status = (
        F.when(lines.isNull(), "unreadable")
        .when(header.isNull(), "no_header")
        .when(F.size(missing_cols) > 0, "missing_columns")
        .when(F.size(lines) == 1, "empty")
        .otherwise("ok")
    )
    return with_pushdown_barrier(
        split_df, "header", split_csv_fields(F.get(lines, 0))
    ).withColumns(
        {
            "status": status,
            "missing_columns": F.array_join(missing_cols, ","),
            "data_lines": F.greatest(F.size(lines) - 1, F.lit(0)).cast("bigint"),
        }
    )


def _parse_data_lines(files_df: DataFrame) -> DataFrame:
    column_positions = F.array(*(F.array_position("header", key) for key in WIRE_TYPES))
    valid_files_df = _inspect_files(files_df).filter(F.col("status") == "ok")
    layout_df = valid_files_df.withColumns(
        {"places": column_positions, "width": F.size("header")}
    )
    lines_df = layout_df.select(
        "file_id",
        "file_name",
        "places",
        "width",
        F.posexplode("lines").alias("row_no", "line"),
    )
    data_lines_df = lines_df.filter(F.col("row_no") > 0).withColumn(
        "row_no", F.col("row_no").cast("bigint")
    )
    return with_pushdown_barrier(
        data_lines_df, "fields", split_csv_fields(F.col("line"))
    )


def get_latest_readings(
    df: DataFrame, order_cols: list[str], merge_action: str
) -> DataFrame:
    """Deduplicate by state and timestamp, keeping the last row by ``order_cols``.

    The result has the schema of the upsert target table.
    """
    latest_df = get_last_n_per_key(
        filter_valid_keys(df), [STATE_COL, TIME_COL], order_cols, 1
    )
    date = format_date(F.col(TIME_COL)).alias("date")
    return latest_df.select(
        STATE_COL,
        TIME_COL,
        *NUMERIC_COLS,
        F.lit(merge_action).alias("merge_action"),
        date,
    )


def upsert_changes(target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Upsert whole rows. Both inputs must be in the format returned by :func:`get_latest_readings`.

    A row inserted by a backfill stays marked ``inserted``, so reapplying a backfill is idempotent.
    """
    joined_df = target_df.alias("old").join(
        changes_df.alias("new"), [STATE_COL, TIME_COL, "date"], "full"
    )
    previous_action = F.col("old.merge_action")
    is_changed = F.col("new.merge_action").isNotNull()
    value_cols = (
        F.when(is_changed, F.col(f"new.{name}"))
        .otherwise(F.col(f"old.{name}"))
        .alias(name)
        for name in NUMERIC_COLS
    )
    merge_action = (
        F.when(~is_changed, previous_action)
        .when(previous_action != "inserted", "updated")
        .otherwise("inserted")
    )
    return joined_df.select(
        STATE_COL, TIME_COL, *value_cols, merge_action.alias("merge_action"), "date"
    )
