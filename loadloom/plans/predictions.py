"""Jobs for batch scoring and for storing, exporting and reporting on predictions."""

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loadloom.models.forecast import forecast
from loadloom.models.scoring import Models, Predictor, score_with
from loadloom.operators import accuracy, hours, lags
from loadloom.operators.readings import nullify_empty_strings, nullify_non_finite
from loadloom.operators.skew import find_hot_states
from loadloom.schema import (
    BASE_COLS,
    BASE_DDL,
    FEATURE_COLS,
    FEATURES_DDL,
    HUMIDITY_COL,
    LOAD_COL,
    LOG_PREDICTION_COL,
    PREDICTION_COL,
    SCORE_COLS,
    SCORES_DDL,
    STATE_COL,
    TEMPERATURE_COL,
    TIME_COL,
    TIME_TEXT_COL,
)
from loadloom.sources.csv import csv_writer, read_csv
from loadloom.sources.folders import Folder, Run
from loadloom.sources.partitioned import write_partitioned
from loadloom.sources.scratch import create_scratch_folder, create_scratch_run
from loadloom.sources.tables import normalize_prediction_log, read_table, stream_table
from loadloom.streaming import cleaning, scoring
from loadloom.streaming.runtime import await_queries

EXPORT_COLS = (
    STATE_COL,
    TIME_TEXT_COL,
    LOAD_COL,
    PREDICTION_COL,
    TEMPERATURE_COL,
    HUMIDITY_COL,
    "is_weekend",
)

_TABLE_DDL = (
    f"msg_offset bigint, {BASE_DDL}, {TIME_COL} timestamp, {FEATURES_DDL}, {SCORES_DDL},"
    " date string, hour string"
)


def score_clean_table(
    run: Run, models: Models, messages: DataFrame | None = None
) -> DataFrame:
    """Score the run's clean table and overwrite its prediction table.

    If a ``messages`` stream is given, create or update the clean table first.
    """
    if messages is not None:
        await_queries(cleaning.start_cleaning(messages, run))
    clean_df = cleaning.read_clean_table(run)
    inputs = clean_df.withColumns(
        {name: F.col(f"{name}_imputed") for name in (TEMPERATURE_COL, HUMIDITY_COL)}
    )
    order_cols = (TIME_COL, "msg_offset")
    load_col = f"{LOAD_COL}_imputed"
    headings = models.headings()
    features_df = lags.with_lag_features(
        inputs, find_hot_states(clean_df), order_cols, load_col, headings=headings
    )
    observation = Observation()
    scorable_count = F.count_if(lags.has_daily_history())
    observed_df = features_df.observe(
        observation, F.count(TIME_COL).alias("clean"), scorable_count.alias("scored")
    )
    scorable_df = lags.with_daily_fallback(
        observed_df, is_heading=F.col(TIME_COL).isNull()
    )
    output_cols = ("msg_offset", *BASE_COLS, TIME_COL, *FEATURE_COLS)
    # Scoring may serialize entire rows to Python workers, so drop unused columns first.
    unused_cols = set(clean_df.columns) - {*output_cols, *cleaning.PARTITION_COLS}
    scored_df = models.score_headed(scorable_df.drop(*unused_cols)).select(
        *output_cols, *SCORE_COLS, *cleaning.PARTITION_COLS
    )
    output_folder = run.folder("predictions")
    write_partitioned(scored_df, output_folder, cleaning.PARTITION_COLS)
    # Spark optimizes away a plan that produces no rows, along with its observation.
    has_rows = any(name.startswith("date=") for name in output_folder.names())
    metrics = observation.get if has_rows else {"clean": clean_df.count(), "scored": 0}
    run.report(
        "predictions",
        "{clean} clean rows, {scored} with enough history".format(**metrics),
    )
    return read_prediction_table(run)


def read_prediction_table(run: Run) -> DataFrame:
    """Read the prediction table written by :func:`score_clean_table`."""
    return run.spark.read.schema(_TABLE_DDL).parquet(run.folder("predictions").path)


def batch_score_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the load topic and score it in one batch with the stored models."""
    models = Models.load(spark, data_dir)
    messages = stream_table(spark, data_dir, "load_messages", in_any_order=True)
    scored_df = score_clean_table(
        create_scratch_run(spark, "batch-scoring"), models, messages
    )
    return scored_df.select(
        "msg_offset",
        STATE_COL,
        TIME_COL,
        "date",
        "hour",
        LOAD_COL,
        *FEATURE_COLS,
        *SCORE_COLS,
    )


def lag_blend(inputs: pd.DataFrame) -> pd.Series:
    """Predict load as a fixed weighted average of the 1-hour, 24-hour and 168-hour lags."""
    return (
        0.6 * inputs.load_lag_1h
        + 0.25 * inputs.load_lag_24h
        + 0.15 * inputs.load_lag_168h
    )


def custom_predictor_scoring(
    spark: SparkSession, data_dir: str, predictor: Predictor = lag_blend
) -> DataFrame:
    """Score the archive with a custom batch predictor, such as an externally trained model."""
    features_df = lags.featurize_readings(read_table(spark, data_dir, "load_history"))
    scored_df = score_with(lags.with_daily_fallback(features_df), predictor)
    return scored_df.select("seq_no", STATE_COL, TIME_COL, LOAD_COL, PREDICTION_COL)


def recursive_day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the 24 hours after the warm-up week for each state, using the stored models."""
    return forecast(
        read_table(spark, data_dir, "warmup_history"),
        Models.load(spark, data_dir),
        hours.encode_holidays(read_table(spark, data_dir, "holidays")),
    )


def export_scored(scored: DataFrame, run: Run, single_file: bool = False) -> DataFrame:
    """Overwrite the run's CSV export with the error analysis columns, and read it back."""
    export_df = scored.select(*EXPORT_COLS)
    path = run.folder("export").claim().path
    csv_writer(export_df, single_file).save(path, mode="overwrite")
    return read_csv(run.spark, path, export_df.schema)


def export_predictions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the prediction log to CSV for reporting tools, and read it back."""
    scored_df = normalize_prediction_log(read_table(spark, data_dir, "prediction_log"))
    return export_scored(scored_df, create_scratch_run(spark, "export"))


def write_error_report(run: Run) -> DataFrame:
    """Overwrite the run's ``error_report`` with hourly and per-state prediction metrics.

    Reads the batch table, the online log or both, depending on which exist. No rows are rescored.
    """
    sources = {
        "batch": ("predictions", read_prediction_table),
        "online": ("prediction_log", scoring.read_log),
    }
    metrics_dfs = [
        accuracy.aggregate_by_hour_and_state(read_fn(run)).select(
            F.lit(scorer).alias("scorer"), "*"
        )
        for scorer, (folder, read_fn) in sources.items()
        if run.folder(folder).exists()
    ]
    if not metrics_dfs:
        raise FileNotFoundError(
            f"run {run.run_id} has no predictions in {run.output.path}"
        )
    path = run.folder("error_report").claim().path
    reduce(DataFrame.union, metrics_dfs).write.parquet(path, mode="overwrite")
    report_df = run.spark.read.schema(metrics_dfs[0].schema).parquet(path)
    totals = sorted(
        report_df.where("scope = 'state'").groupBy("scorer").sum("n").collect()
    )
    run.report(
        "errors", *(f"{scorer}: {n} rows with predictions" for scorer, n in totals)
    )
    return report_df


def score_and_report(
    messages: DataFrame, seed: DataFrame | None, models: Models, run: Run
) -> DataFrame:
    """Clean a topic, score it in batch and online, export the batch rows and report on both.

    The two scorers run concurrently, so each can use cores that the other leaves idle.
    """
    online_query = scoring.start_scoring(messages, seed, models, run)
    try:
        export_scored(score_clean_table(run, models, messages), run)
        await_queries(online_query)
    finally:
        online_query.stop()
    return write_error_report(run)


def topic_to_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the load topic in batch and online, and report hourly means and per-state errors."""
    return score_and_report(
        stream_table(spark, data_dir, "load_messages"),
        read_table(spark, data_dir, "warmup_history"),
        Models.load(spark, data_dir),
        create_scratch_run(spark, "error-report"),
    )


def append_predictions(rows: DataFrame, store: Folder, origin: str) -> None:
    """Append rows of any schema to a store, without reading or rewriting existing data."""
    tagged_df = nullify_empty_strings(nullify_non_finite(rows)).withColumn(
        "origin", F.lit(origin)
    )
    tagged_df.write.parquet(store.path, mode="append")


def read_predictions(store: Folder) -> DataFrame:
    """Read a store, merging schemas by column name and filling missing columns with null."""
    return store.spark.read.parquet(store.path, mergeSchema=True)


def predictions_append_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the prediction export and log, whose schemas differ, to one store and read it back."""
    store = create_scratch_folder(spark, "prediction-store")
    append_predictions(
        read_table(spark, data_dir, "prediction_export"), store, "export"
    )
    append_predictions(
        read_table(spark, data_dir, "prediction_log").drop("seq_no"), store, "log"
    )
    return read_predictions(store).select(
        "origin", *BASE_COLS, PREDICTION_COL, LOG_PREDICTION_COL
    )
