"""Accuracy reports on the prediction log and the prediction export."""

from pyspark.sql import DataFrame, SparkSession

from loadloom.operators import accuracy, dashboard
from loadloom.sources.tables import normalize_prediction_log, read_table


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_prediction_log(read_table(spark, data_dir, "prediction_log"))


def _read_prediction_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_export")


def row_error_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error and the four percentage error variants for each logged prediction."""
    return accuracy.compute_row_errors(_read_prediction_log(spark, data_dir))


def hourly_actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the logged actual and predicted load by state and hour, for time-series charts."""
    return accuracy.compute_hourly_means(_read_prediction_log(spark, data_dir))


def error_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE and MAPE per state from the prediction log."""
    return accuracy.by_state(_read_prediction_log(spark, data_dir))


def high_load_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the logged predictions as a binary classifier for above-median load."""
    return accuracy.evaluate_high_load_alarm(_read_prediction_log(spark, data_dir))


def region_peak_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize logged load and error by region and day, for peak and off-peak hours."""
    regions_df = read_table(spark, data_dir, "state_regions")
    return dashboard.region_peaks(_read_prediction_log(spark, data_dir), regions_df)


def export_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall and per-state MAE, MAPE and RMSE for the export, and rank the states."""
    return accuracy.build_ranked_error_report(_read_prediction_export(spark, data_dir))


def error_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the export's prediction error by hour of day."""
    return accuracy.aggregate_by_hour_of_day(_read_prediction_export(spark, data_dir))


def load_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the export's actual and predicted load by state and temperature."""
    return accuracy.aggregate_by_temperature(_read_prediction_export(spark, data_dir))


def error_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-state box plot statistics for the export's absolute and percentage error."""
    return accuracy.compute_error_box_stats(_read_prediction_export(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-state quartiles and tail of the export's absolute error (1% rank error)."""
    return accuracy.estimate_error_quantiles(
        _read_prediction_export(spark, data_dir), rank_error=0.01
    )


def worst_states_error_rows(
    spark: SparkSession, data_dir: str, states: int = 7
) -> DataFrame:
    """Return the export rows of the states with the highest MAPE, to plot error against load."""
    return accuracy.get_worst_state_rows(
        _read_prediction_export(spark, data_dir), states
    )


def align_log_with_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align online and batch predictions with the actual load, including unmatched rows."""
    return accuracy.align_predictions(
        _read_prediction_log(spark, data_dir), _read_prediction_export(spark, data_dir)
    )


def seasonal_naive_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-state error of the seasonal naive baseline (the previous day's load)."""
    return accuracy.evaluate_seasonal_baseline(
        read_table(spark, data_dir, "load_history")
    )
