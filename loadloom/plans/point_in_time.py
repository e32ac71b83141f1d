"""Point-in-time scoring for any state and timestamp."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.models.scoring import Models
from loadloom.operators.lags import has_daily_history
from loadloom.operators.readings import filter_valid_keys
from loadloom.plans.archive import csv_ingest_by_header
from loadloom.schema import (
    FEATURE_COLS,
    LAG_COLS,
    LOAD_COL,
    PREDICTION_COL,
    SCORE_COLS,
    STATE_COL,
    TIME_COL,
)
from loadloom.sources.scratch import create_scratch_folder
from loadloom.sources.state_archive import StateArchive
from loadloom.sources.tables import read_table


def score_requests(
    archive: StateArchive, requests: DataFrame, models: Models
) -> DataFrame:
    """Score requests that have a state and a valid timestamp, using only earlier readings.

    Requests contain the base columns, but a request's own load is never a model input. A missing
    weekly lag falls back to the daily lag. Predictions are null with less than a day of history.
    """
    weekly_lag = F.coalesce(LAG_COLS[168], LAG_COLS[24])
    scored_df = models.score(
        archive.as_of(filter_valid_keys(requests)).withColumn(LAG_COLS[168], weekly_lag)
    )
    has_history = has_daily_history()
    return scored_df.withColumns(
        {name: F.when(has_history, F.col(name)) for name in SCORE_COLS}
    )


def point_in_time_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each backfill row using the archive as of that row's timestamp."""
    models = Models.load(spark, data_dir)
    folder = create_scratch_folder(spark, "by-state")
    StateArchive.create(read_table(spark, data_dir, "load_history"), folder)
    scored_df = score_requests(
        StateArchive(folder), csv_ingest_by_header(spark, data_dir), models
    )
    return scored_df.select(
        "file_id",
        "row_no",
        STATE_COL,
        TIME_COL,
        LOAD_COL,
        "history_rows",
        *FEATURE_COLS,
        PREDICTION_COL
    )
