"""Data-quality reports on the archive, the load topic and the stored predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.operators import hours, messages, quality, stress
from loadloom.operators.readings import nullify_non_finite, filter_valid_state
from loadloom.schema import (
    HUMIDITY_COL,
    LOAD_COL,
    PREDICTION_COL,
    STATE_COL,
    TEMPERATURE_COL,
    TIME_TEXT_COL,
)
from loadloom.sources.tables import normalize_prediction_log, read_table

# Columns that error analysis requires in a scored row, mapped to their missing-value flags.
MISSING_FLAG_COLS = {
    LOAD_COL: "load_missing",
    PREDICTION_COL: "prediction_missing",
    TEMPERATURE_COL: "temp_missing",
    HUMIDITY_COL: "humidity_missing",
}


def archive_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the archive: row, state and timestamp counts, and the time range."""
    return quality.profile(read_table(spark, data_dir, "load_history"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the archive's distinct states and (state, timestamp) pairs, per day and overall."""
    return quality.estimated_distinct_counts(
        read_table(spark, data_dir, "load_history")
    )


def rows_per_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which archive timestamps have more or fewer rows than usual."""
    return quality.rows_per_time(read_table(spark, data_dir, "load_history"))


def timestamp_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive archive timestamps that aren't exactly one hour apart."""
    return quality.irregular_steps(
        quality.time_index(read_table(spark, data_dir, "load_history"))
    )


def hour_coverage_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each state's hourly coverage and longest outage in the archive."""
    return hours.compute_hour_coverage(read_table(spark, data_dir, "load_history"))


def repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and revised readings in the archive, which shift row-based lags."""
    return quality.repeats(read_table(spark, data_dir, "load_history"))


def calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between calendar fields and timestamps for each state."""
    holidays = hours.encode_holidays(read_table(spark, data_dir, "holidays"))
    return quality.calendar_mismatches(
        read_table(spark, data_dir, "load_history"), holidays
    )


def message_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why numeric fields in the load topic parse to null."""
    return messages.audit_fields(read_table(spark, data_dir, "load_messages"))


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours missing from the prediction export for each state."""
    return hours.find_missing_hours(read_table(spark, data_dir, "prediction_export"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values in each column of the prediction export."""
    export_df = read_table(spark, data_dir, "prediction_export")
    return quality.missing_values(export_df, export_df.columns)


def null_profile_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values in the required columns of the prediction export, per state."""
    export_df = read_table(spark, data_dir, "prediction_export")
    return quality.missing_values(
        filter_valid_state(export_df), list(MISSING_FLAG_COLS), by=[STATE_COL]
    )


def completeness_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of complete rows in the prediction export, overall and per state."""
    return quality.completeness(
        read_table(spark, data_dir, "prediction_export"), list(MISSING_FLAG_COLS)
    )


def missingness_sample(
    spark: SparkSession, data_dir: str, size: int = 2000, seed: int = 0
) -> DataFrame:
    """Sample the prediction log deterministically and flag missing values for a missingness map."""
    sample_df = stress.sample(
        normalize_prediction_log(read_table(spark, data_dir, "prediction_log")),
        size,
        seed,
    )
    missing_flags = (
        F.col(name).isNull().alias(flag) for name, flag in MISSING_FLAG_COLS.items()
    )
    return nullify_non_finite(sample_df).select(
        "seq_no", STATE_COL, TIME_TEXT_COL, *missing_flags
    )
