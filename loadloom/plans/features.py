"""Feature tables built from the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.operators import hours, lags, training_table
from loadloom.operators.readings import filter_valid_keys
from loadloom.operators.skew import find_hot_states
from loadloom.schema import (
    FEATURE_COLS,
    LOAD_COL,
    STATE_COL,
    TEMPERATURE_COL,
    TEMPERATURE_CHANGE_COL,
    TIME_COL,
)
from loadloom.sources.tables import read_table

TEMPERATURE_CHANGE_ROWS = 6

_READING_COLS = ("seq_no", STATE_COL, TIME_COL, LOAD_COL)


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five lags and three rolling means of the state's load for each archive row."""
    features_df = lags.featurize_readings(read_table(spark, data_dir, "load_history"))
    return features_df.select(*_READING_COLS, *FEATURE_COLS)


def fallback_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive rows that can be scored with one day of history instead of a week."""
    features_df = lags.featurize_readings(read_table(spark, data_dir, "load_history"))
    return lags.with_daily_fallback(features_df).select(
        *_READING_COLS, *FEATURE_COLS, "used_fallback"
    )


def clock_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-based lags and rolling means that are robust to missing or duplicate hours."""
    return hours.compute_time_based_features(
        read_table(spark, data_dir, "load_history")
    )


def temp_change_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the six-row temperature change and return it alongside the reported value."""
    archive_df = read_table(spark, data_dir, "load_history")
    lagged_df = lags.with_lag(
        filter_valid_keys(archive_df),
        find_hot_states(archive_df),
        TEMPERATURE_COL,
        TEMPERATURE_CHANGE_ROWS,
        "earlier",
    )
    derived_change = F.coalesce(F.col(TEMPERATURE_COL) - F.col("earlier"), F.lit(0.0))
    reported_change = F.col(TEMPERATURE_CHANGE_COL).alias("given_change")
    return lagged_df.select(
        "seq_no",
        STATE_COL,
        TIME_COL,
        derived_change.alias("derived_change"),
        reported_change,
    )


def first_week_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's first week, aligned by hours since start, to compare daily profiles."""
    first_week_df = hours.filter_first_hours(
        filter_valid_keys(read_table(spark, data_dir, "load_history")), 7 * 24
    )
    return first_week_df.select(
        "seq_no", STATE_COL, TIME_COL, "hours_since_start", LOAD_COL
    )


def hour_spine_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a spine of every named state and every archive hour, with calendar features."""
    return hours.build_hour_spine(
        read_table(spark, data_dir, "state_names"),
        read_table(spark, data_dir, "load_history"),
        hours.encode_holidays(read_table(spark, data_dir, "holidays")),
    )


def training_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete archive rows with the 16 model inputs, split 70/15/15 chronologically."""
    return training_table.build_training_table(
        read_table(spark, data_dir, "load_history")
    )


def training_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which steps drop each state's training rows, and whether it qualifies for a model."""
    archive_df = read_table(spark, data_dir, "load_history")
    return training_table.compute_row_funnel(
        archive_df, training_table.build_training_table(archive_df, values=())
    )


def state_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the state of each training row, fitting the encoding on the train split."""
    training_df = training_table.build_training_table(
        read_table(spark, data_dir, "load_history"), values=()
    )
    encoded_df = training_table.with_one_hot_state(training_df)
    return encoded_df.select(
        "seq_no", "split_name", STATE_COL, "vector_size", "hot_index"
    )
