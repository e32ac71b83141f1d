"""Publish each state's hourly load once its window closes, and route late rows to a side output.

A watermarked tumbling window keeps the aggregates of open hours in Spark's state store, then emits
and evicts them when the watermark passes. Spark would silently drop late rows, so the readings are
also unioned with the aggregates, and the sink keeps those whose hour has already closed.
"""

import math
from contextlib import contextmanager
from threading import Lock

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadloom.functions.times import HOUR_SECONDS, epoch_hour, from_epoch_hour
from loadloom.operators import messages as decoding
from loadloom.schema import BASE_COLS, BASE_DDL, LOAD_COL, STATE_COL, TIME_COL
from loadloom.sources.folders import Manifest, Run
from loadloom.sources.offset_polls import is_polled_stream
from loadloom.sources.scratch import create_scratch_run
from loadloom.sources.tables import read_table, table_folder
from loadloom.sources.topics import FolderTopic, Topic
from loadloom.streaming.runtime import await_queries, start

LATENESS_HOURS = 2

_JOB_NAME = "final_hours"
_CLIPPED_LOAD_COL = f"{LOAD_COL}_clipped"
_READING_COLS = ("msg_offset", *BASE_COLS, _CLIPPED_LOAD_COL, TIME_COL)
_HOURLY_COLS = (STATE_COL, "hour_start", "closed_poll", "timely_rows", "mean_load_mw")
_DDL = (
    f"msg_offset bigint, {BASE_DDL}, {_CLIPPED_LOAD_COL} double, {TIME_COL} timestamp, hour_start timestamp,"
    " closed_poll int, timely_rows bigint, mean_load_mw double, status string"
)
# The watermark starts at 1970. Shift the windows 2,000 years ahead so no valid timestamp precedes it.
_SHIFT_SECONDS = 2000 * 8766 * HOUR_SECONDS
_MULTIPLE_STATEFUL_OPS_CONF = "spark.sql.streaming.statefulOperator.allowMultiple"
_QUERY_START_LOCK = Lock()


def start_hourly_aggregation(
    topic: Topic,
    run: Run,
    lateness_hours: float = LATENESS_HOURS,
    every: float | None = None,
    max_messages: int | None = None,
) -> StreamingQuery:
    """Aggregate clean readings by hour and append each closed hour (see :func:`read_published_hours`).

    An hour closes for all states after a poll with an event time ``lateness_hours`` past its end.
    Rows for that hour in later polls don't change the aggregate; see :func:`read_late_readings`.
    """
    if (lateness_seconds := round(lateness_hours * HOUR_SECONDS)) < 0:
        raise ValueError("lateness_hours must not be negative")
    checkpoint = run.checkpoint(_JOB_NAME)
    output = run.folder(_JOB_NAME).make()
    messages = topic.polls(checkpoint, max_messages)
    progress = Manifest(checkpoint / "closed")

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        saved_progress = progress.get() or {
            "batch": None,
            "after": {"polls": 0, "first_open": None},
        }
        progress_before = saved_progress[
            "before" if saved_progress["batch"] == batch_id else "after"
        ]
        observation = Observation()
        is_aggregate = F.col("hour_start").isNotNull()
        is_late = epoch_hour(F.col(TIME_COL)) < F.lit(
            progress_before["first_open"]
        ).cast("bigint")
        max_event_time = F.max(F.unix_seconds(TIME_COL)).alias("latest")
        metrics = (F.count("msg_offset").alias("taken"), max_event_time)
        metadata_cols = {
            "closed_poll": F.when(is_aggregate, progress_before["polls"]),
            "status": F.when(is_aggregate, "published").otherwise("late"),
        }
        writer = (
            batch_df.observe(observation, *metrics)
            .filter(is_aggregate | is_late)
            .withColumns(metadata_cols)
            .write
        )
        if not output.publish_once(
            f"batch={batch_id}", writer.partitionBy("status").parquet
        ):
            # The state store commits only what was computed, so a replayed batch must still execute.
            writer.partitionBy().save(format="noop", mode="overwrite")
        progress_after = progress_before | {
            "polls": progress_before["polls"] + bool(observation.get["taken"])
        }
        if observation.get["latest"] is not None:
            first_open_hour = (
                observation.get["latest"] - lateness_seconds
            ) // HOUR_SECONDS
            if (
                progress_before["first_open"] is None
                or first_open_hour > progress_before["first_open"]
            ):
                progress_after["first_open"] = first_open_hour
                (checkpoint / "closings").publish_record(
                    f"batch-{batch_id:010d}", progress_after
                )
        progress.set(
            {"batch": batch_id, "before": progress_before, "after": progress_after}
        )

    valid_event_time = F.when(F.col("status") == "clean", F.col(TIME_COL))
    readings = (
        decoding.validate_messages(messages)
        .withColumn(TIME_COL, valid_event_time)
        .select(*_READING_COLS)
    )
    combined_df = _aggregate_hourly_windows(readings, lateness_seconds).unionByName(
        readings, allowMissingColumns=True
    )
    with _use_single_watermark(run.spark):
        return start(
            combined_df.writeStream.foreachBatch(publish_batch),
            checkpoint,
            every,
            is_polled_stream(messages),
        )


def _aggregate_hourly_windows(readings: DataFrame, lateness_seconds: int) -> DataFrame:
    shifted_time = F.timestamp_seconds(F.unix_seconds(TIME_COL) + _SHIFT_SECONDS)
    start_of_hour = F.timestamp_seconds(F.unix_seconds("window.start") - _SHIFT_SECONDS)
    return (
        readings.filter(F.col(TIME_COL).isNotNull())
        .withColumn("shifted", shifted_time)
        .withWatermark("shifted", f"{lateness_seconds} seconds")
        .groupBy(STATE_COL, F.window("shifted", "1 hour"))
        .agg(
            F.count("*").alias("timely_rows"),
            F.avg(_CLIPPED_LOAD_COL).alias("mean_load_mw"),
        )
        .select(
            STATE_COL, start_of_hour.alias("hour_start"), "timely_rows", "mean_load_mw"
        )
    )


@contextmanager
def _use_single_watermark(spark: SparkSession):
    """Make queries started in this context drop late rows once an hour closes, not a batch later."""
    with _QUERY_START_LOCK:
        original_value = spark.conf.get(_MULTIPLE_STATEFUL_OPS_CONF)
        spark.conf.set(_MULTIPLE_STATEFUL_OPS_CONF, False)
        try:
            yield
        finally:
            spark.conf.set(_MULTIPLE_STATEFUL_OPS_CONF, original_value)


def read_published_hours(run: Run) -> DataFrame:
    """Read the published aggregates, one per state and closed hour with on-time rows."""
    return _read_by_status(run, "published").select(*_HOURLY_COLS)


def read_late_readings(run: Run) -> DataFrame:
    """Read the clean readings that arrived after their hour had closed."""
    return _read_by_status(run, "late").select(*_READING_COLS)


def _read_by_status(run: Run, status: str) -> DataFrame:
    df = run.spark.read.schema(_DDL).parquet(run.folder(_JOB_NAME).path)
    return df.filter(F.col("status") == status)


def reconcile_hourly_counts(run: Run) -> DataFrame:
    """Return the published hours with their ``late_rows`` counts, plus hours with only late rows."""
    hour = epoch_hour(F.col(TIME_COL)).alias("hour")
    late_counts_df = (
        read_late_readings(run)
        .groupBy(STATE_COL, hour)
        .agg(F.count("*").alias("late_rows"))
    )
    late_counts_df = _with_closing_poll(late_counts_df, run).withColumn(
        "hour_start", from_epoch_hour(F.col("hour"))
    )
    join_keys = [STATE_COL, "hour_start", "closed_poll"]
    count_cols = ["timely_rows", "late_rows"]
    hourly_df = read_published_hours(run).join(late_counts_df, join_keys, "full")
    return hourly_df.select(*join_keys, *count_cols, "mean_load_mw").fillna(
        0, count_cols
    )


def _with_closing_poll(rows: DataFrame, run: Run) -> DataFrame:
    """Add ``closed_poll``, the poll that closed each row's ``hour``.

    There is at most one closing record per calendar hour, so they are few enough to collect.
    """
    reader = run.spark.read.schema("first_open bigint, polls int")
    closing_records = sorted(
        reader.json((run.checkpoint(_JOB_NAME) / "closings").make().path).collect()
    )
    splits = [
        -math.inf,
        *(first_open_hour for first_open_hour, _ in closing_records or [(0, 0)]),
        math.inf,
    ]
    bucketized_df = Bucketizer(
        splits=splits, inputCol="hour", outputCol="closing"
    ).transform(rows)
    polls = F.expr(
        f"array({', '.join(str(poll) for _, poll in closing_records)})"
    ).cast("array<int>")
    return bucketized_df.withColumn(
        "closed_poll", F.get(polls, F.col("closing").cast("int"))
    )


def stream_finalize_hours(
    spark: SparkSession, data_dir: str, polls: int = 10
) -> DataFrame:
    """Consume the load topic in ``polls`` polls and return the closed hours with late row counts."""
    run = create_scratch_run(spark, _JOB_NAME)
    topic = FolderTopic(table_folder(spark, data_dir, "load_messages"))
    poll_size = math.ceil(read_table(spark, data_dir, "load_messages").count() / polls)
    await_queries(start_hourly_aggregation(topic, run, max_messages=max(poll_size, 1)))
    return reconcile_hourly_counts(run)
