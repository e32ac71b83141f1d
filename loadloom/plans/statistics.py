"""Descriptive statistics for charting the archive."""

from pyspark.sql import DataFrame, SparkSession

from loadloom.operators import distributions, hours
from loadloom.schema import LOAD_COL, NUMERIC_COLS, WEATHER_COLS
from loadloom.sources.tables import read_table

SUMMARY_COLS = (LOAD_COL, "hour_of_day", "day_of_week", *WEATHER_COLS)


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of the archive's summary columns."""
    return distributions.describe(
        read_table(spark, data_dir, "load_history"), SUMMARY_COLS
    )


def approx_measure_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the archive's quartiles (0.1% rank error) in a single pass without sorting."""
    archive_df = read_table(spark, data_dir, "load_history")
    return distributions.estimated_quartiles(archive_df, SUMMARY_COLS, rank_error=0.001)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the archive's load, calendar and weather columns."""
    archive_df = read_table(spark, data_dir, "load_history")
    return distributions.correlations(archive_df, NUMERIC_COLS)


def load_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram of the archive's load values."""
    return distributions.histogram(
        read_table(spark, data_dir, "load_history"), LOAD_COL, bins
    )


def load_density_curve(
    spark: SparkSession, data_dir: str, points: int = 200
) -> DataFrame:
    """Estimate a density curve of the archive's load values to overlay on the histogram."""
    density_df = distributions.density_curve(
        read_table(spark, data_dir, "load_history"), LOAD_COL, points
    )
    return density_df.withColumnRenamed("value", "load_mw")


def state_load_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's daily load, largest hourly changes and load-temperature relationship."""
    return hours.compute_daily_trends(read_table(spark, data_dir, "load_history"))
