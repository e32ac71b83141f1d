"""Copies of the archive with injected outliers and missing values, for stress-testing other jobs."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.operators import distributions, stress
from loadloom.plans.statistics import SUMMARY_COLS
from loadloom.schema import (
    BASE_COLS,
    LOAD_COL,
    MEASURE_COLS,
    NUMERIC_COLS,
    STATE_COL,
    TIME_TEXT_COL,
)
from loadloom.sources.csv import csv_writer, read_csv, with_wire_header
from loadloom.sources.folders import Run
from loadloom.sources.scratch import create_scratch_run
from loadloom.sources.tables import READINGS_DDL, read_table


def write_copy(readings: DataFrame, run: Run) -> DataFrame:
    """Write the base columns to the run's ``stressed`` CSV archive, and read it back."""
    path = run.folder("stressed").claim().path
    csv_writer(with_wire_header(readings.select("seq_no", *BASE_COLS))).save(
        path, mode="overwrite"
    )
    return read_csv(run.spark, path, READINGS_DDL)


def write_stress_copy(archive: DataFrame, run: Run) -> DataFrame:
    """Inject outliers followed by missing values, write the copy and read it back."""
    return write_copy(stress.with_missing_values(stress.with_outliers(archive)), run)


def inject_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy with a few load spikes and drops, and return each row's old and new load."""
    stressed_df = stress.with_outliers(read_table(spark, data_dir, "load_history"))
    write_copy(stressed_df, create_scratch_run(spark, "outliers"))
    return stressed_df.select(
        "seq_no", STATE_COL, TIME_TEXT_COL, "original_load_mw", "factor", LOAD_COL
    )


def inject_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy with a few missing values, and return all rows with the changes flagged."""
    stressed_df = stress.with_missing_values(
        read_table(spark, data_dir, "load_history")
    )
    write_copy(stressed_df, create_scratch_run(spark, "blanks"))
    return stressed_df.select(
        "seq_no",
        STATE_COL,
        TIME_TEXT_COL,
        "load_blanked",
        "weather_blanked",
        *MEASURE_COLS,
    )


def stress_copy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each measure's count, mean and stddev in the archive and its stress-test copy."""
    archive_df = read_table(spark, data_dir, "load_history")
    stressed_df = write_stress_copy(archive_df, create_scratch_run(spark, "stressed"))
    original_stats_df, stressed_stats_df = (
        distributions.moments(df, MEASURE_COLS).select(
            "column_name",
            F.col("n").alias(f"n_{label}"),
            F.col("mean_value").alias(f"mean_{label}"),
            F.col("std_value").alias(f"std_{label}"),
        )
        for label, df in (("original", archive_df), ("stressed", stressed_df))
    )
    return original_stats_df.join(stressed_stats_df, "column_name")


def stress_load_histograms(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Compute load histograms for the archive and its stress-test copy."""
    archive_df = read_table(spark, data_dir, "load_history")
    stressed_df = stress.with_missing_values(stress.with_outliers(archive_df))
    original_hist_df, stressed_hist_df = (
        distributions.histogram(df, LOAD_COL, bins).select(
            F.lit(label).alias("copy_name"), "*"
        )
        for label, df in (("original", archive_df), ("stressed", stressed_df))
    )
    return original_hist_df.union(stressed_hist_df)


def stress_copy_profile(
    spark: SparkSession, data_dir: str, points: int = 200
) -> DataFrame:
    """Compute summary statistics, correlations and load density for the stress-test copy.

    Returns one row per statistic. Rows to modify are selected by a hash of ``seq_no``, so all
    three sections use identical data without materializing it.
    """
    stressed_df = stress.with_missing_values(
        stress.with_outliers(read_table(spark, data_dir, "load_history"))
    )
    summary_df = distributions.describe(stressed_df, SUMMARY_COLS)
    sections = {
        "describe": summary_df.unpivot("column_name", None, "item", "stat_value"),
        "correlation": distributions.correlations(stressed_df, NUMERIC_COLS).selectExpr(
            "column_a AS column_name", "column_b AS item", "pearson_r AS stat_value"
        ),
        "density": distributions.density_curve(
            stressed_df, LOAD_COL, points
        ).selectExpr(
            f"'{LOAD_COL}' AS column_name",
            "string(point_no) AS item",
            "value AS load_mw",
            "density AS stat_value",
        ),
    }
    section_dfs = (
        df.withColumn("section", F.lit(name)) for name, df in sections.items()
    )
    profile_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), section_dfs
    )
    return profile_df.select("section", "column_name", "item", "load_mw", "stat_value")
