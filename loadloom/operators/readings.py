"""Preprocessing shared by most jobs: parse timestamps and normalize missing values to null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions.times import format_date, format_hour, parse_timestamp
from loadloom.functions.values import finite_or_null
from loadloom.schema import LOAD_COL, STATE_COL, TIME_COL, TIME_TEXT_COL


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column behind a predicate pushdown barrier.

    With a plain ``withColumn``, Spark inlines the expression into every filter that uses the
    column. Those filters can't be pushed through a generator, so a single-element ``explode``
    ensures it is evaluated once per row.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: finite_or_null(f"`{name}`") for name in double_cols})


def nullify_empty_strings(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: F.nullif(F.col(name), F.lit("")) for name in string_cols}
    )


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time``, which is null where the timestamp string is invalid."""
    return with_pushdown_barrier(df, TIME_COL, parse_timestamp(F.col(TIME_TEXT_COL)))


def with_date_and_hour(df: DataFrame) -> DataFrame:
    """Add the string partition columns ``date`` and ``hour``, derived from ``event_time``."""
    return df.withColumns(
        {"date": format_date(F.col(TIME_COL)), "hour": format_hour(F.col(TIME_COL))}
    )


def filter_valid_state(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null state."""
    return df.filter(F.col(STATE_COL).isNotNull())


def filter_valid_time(df: DataFrame) -> DataFrame:
    """Keep rows with a valid timestamp, adding ``event_time`` and nulling non-finite values."""
    return with_event_time(nullify_non_finite(df)).filter(F.col(TIME_COL).isNotNull())


def filter_valid_keys(df: DataFrame) -> DataFrame:
    """Apply :func:`filter_valid_time` to the rows with a non-null state."""
    return filter_valid_time(filter_valid_state(df))


def filter_valid_load(df: DataFrame) -> DataFrame:
    """Apply :func:`filter_valid_keys` and keep rows with a non-null load."""
    return filter_valid_keys(df).filter(F.col(LOAD_COL).isNotNull())
