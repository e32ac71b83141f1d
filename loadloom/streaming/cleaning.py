"""Stateless streaming jobs that write topics to tables, and compaction of the clean table."""

import math
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadloom.operators import messages as decoding
from loadloom.schema import BASE_DDL, LOAD_COL, STATE_COL, TIME_COL
from loadloom.sources.compaction import (
    MAX_FILE_ROWS,
    CompactionResult,
    StreamingSinkTable,
)
from loadloom.sources.folders import Run, TemporaryFolder
from loadloom.sources.offset_polls import is_polled_stream, stream_polled_messages
from loadloom.sources.partitioned import clustered
from loadloom.sources.scratch import create_scratch_run, stored
from loadloom.sources.tables import read_table, stream_table, table_folder
from loadloom.streaming.runtime import await_queries, start

PARTITION_COLS = ("date", "hour")

_SINK_PARTITION_COLS = ("status", *PARTITION_COLS)
_CLEANED_DDL = ", ".join(
    [
        f"msg_offset bigint, {BASE_DDL}",
        *(f"{name}_clipped double" for name in decoding.VALID_RANGES),
        *(f"{name}_imputed double" for name in decoding.VALID_RANGES),
        "load_anomaly_flag int, weather_anomaly_flag int",
        "event_time timestamp, date string, hour string",
        "broker_time timestamp, reason string, payload string, status string",
    ]
)


def start_cleaning(
    messages: DataFrame, run: Run, every: float | None = None
) -> StreamingQuery:
    """Append valid messages to the run's clean table and rejected messages to its side output.

    These are the ``status=clean`` (by date and hour) and ``status=rejected`` partitions of the run's
    ``cleaned`` folder. One sink writes both, so each message is read and decoded once and is
    written to exactly one of them.
    """
    writer = clustered(
        decoding.validate_messages(messages), _SINK_PARTITION_COLS
    ).writeStream.partitionBy(*_SINK_PARTITION_COLS)
    writer = writer.format("parquet").option("path", run.folder("cleaned").path)
    return start(writer, run.checkpoint("cleaned"), every, is_polled_stream(messages))


def start_console(
    rows: DataFrame, run: Run, every: float | None = None
) -> StreamingQuery:
    """Print the first rows of each micro-batch to the console, for monitoring a topic."""
    writer = rows.writeStream.format("console").option("truncate", False)
    return start(writer, run.checkpoint("console"), every)


def read_clean_table(run: Run) -> DataFrame:
    """Read the run's clean table; the declared schema keeps ``date`` and ``hour`` as strings."""
    return _read_cleaned(run, "clean").drop("broker_time", "reason", "payload")


def read_rejected(run: Run) -> DataFrame:
    """Read the messages rejected by the run's cleaning job, with their rejection reasons."""
    return _read_cleaned(run, "rejected").select(
        "msg_offset", "broker_time", "reason", "payload"
    )


def _read_cleaned(run: Run, status: str) -> DataFrame:
    return (
        _get_cleaned_table(run).read().filter(F.col("status") == status).drop("status")
    )


def _get_cleaned_table(run: Run) -> StreamingSinkTable:
    return StreamingSinkTable(
        run.folder("cleaned"),
        run.folder("compacted"),
        _CLEANED_DDL,
        _SINK_PARTITION_COLS,
    )


def compact(run: Run, max_file_rows: int = MAX_FILE_ROWS) -> CompactionResult:
    """Compact each hourly clean table partition into the fewest files, sorted by state and time.

    In a scratch run, where this application wrote every file, the replaced files are deleted.
    Otherwise they are listed in a ``replaced`` report, so the folder's owner can remove them once
    in-flight reads have finished.
    """
    result = _get_cleaned_table(run).compact(max_file_rows, (STATE_COL, TIME_COL))
    run.report(
        "compaction", f"{result.partitions} hours rewritten as {result.files} files"
    )
    if isinstance(run.output, TemporaryFolder):
        run.output.discard_inside(result.replaced)
    elif result.replaced:
        run.keep_report(f"replaced_{time.time_ns()}", *result.replaced)
    return result


def catch_up(rows: DataFrame, run: Run, name: str) -> DataFrame:
    """Append a stream's unprocessed rows to the run's table ``name`` and return that table."""
    path = run.folder(name).path
    await_queries(
        start(
            rows.writeStream.format("parquet").option("path", path),
            run.checkpoint(name),
        )
    )
    return run.spark.read.schema(rows.schema).parquet(path)


def stream_clean_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode, validate, clip and flag the load topic, and return the resulting clean table."""
    run = create_scratch_run(spark, "cleaning")
    messages = stream_table(spark, data_dir, "load_messages", in_any_order=True)
    await_queries(start_cleaning(messages, run))
    return read_clean_table(run)


def compact_clean_table(
    spark: SparkSession,
    data_dir: str,
    max_file_rows: int = MAX_FILE_ROWS,
    polls: int = 10,
) -> DataFrame:
    """Clean the load topic in the given number of ``polls``, compacting halfway and at the end.

    Each row includes its hourly partition's file count before and after the final compaction.
    """
    run = create_scratch_run(spark, "compaction")
    topic = table_folder(spark, data_dir, "load_messages")
    poll_size = max(
        math.ceil(read_table(spark, data_dir, "load_messages").count() / polls), 1
    )

    def clean_through_poll(last_poll: int) -> None:
        progress = run.checkpoint("cleaned") / "topic"
        await_queries(
            start_cleaning(
                stream_polled_messages(topic, poll_size, progress, last_poll=last_poll),
                run,
            )
        )

    def snapshot_file_counts(name: str) -> DataFrame:
        counts_df = _get_cleaned_table(run).file_counts()
        return stored(
            counts_df.select(*PARTITION_COLS, F.col("files").alias(name)), name
        )

    clean_through_poll(polls // 2)
    compact(run, max_file_rows)
    clean_through_poll(polls)
    counts_before_df = snapshot_file_counts("files_before")
    compact(run, max_file_rows)
    counts_df = counts_before_df.join(
        snapshot_file_counts("files_after"), list(PARTITION_COLS)
    )
    measure_cols = (
        LOAD_COL,
        f"{LOAD_COL}_clipped",
        "load_anomaly_flag",
        "weather_anomaly_flag",
    )
    return (
        read_clean_table(run)
        .join(counts_df, list(PARTITION_COLS))
        .select(
            "msg_offset",
            STATE_COL,
            TIME_COL,
            *PARTITION_COLS,
            *measure_cols,
            "files_before",
            "files_after",
        )
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load topic messages that fail validation, with their rejection reasons."""
    messages = stream_table(spark, data_dir, "load_messages", in_any_order=True)
    return catch_up(
        decoding.get_quarantined_messages(messages),
        create_scratch_run(spark, "cleaning"),
        "quarantine",
    )


def stream_typed_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every load topic message into typed columns, without validation."""
    messages = stream_table(spark, data_dir, "load_messages", in_any_order=True)
    return catch_up(
        decoding.typed_readings(messages), create_scratch_run(spark, "view"), "typed"
    )


def demand_stream_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every demand topic message into a spot reading."""
    messages = stream_table(spark, data_dir, "demand_messages", in_any_order=True)
    return catch_up(
        decoding.spot_readings(messages), create_scratch_run(spark, "demand"), "demand"
    )
