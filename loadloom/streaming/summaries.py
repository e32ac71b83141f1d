"""Streaming jobs that incrementally maintain aggregate tables, however late a row arrives.

Aggregating by state and hour would make Spark's state store as large as the data, and no watermark
could bound it. Each micro-batch is therefore aggregated independently and merged into the affected
hourly or daily partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadloom.functions import times
from loadloom.functions.values import finite_or_null
from loadloom.operators import accuracy
from loadloom.operators.messages import VALID_RANGES, clean_messages
from loadloom.operators.ordering import with_global_row_number
from loadloom.schema import LOAD_COL, PREDICTION_COL, STATE_COL, TIME_COL, TIME_TEXT_COL
from loadloom.sources.folders import Run
from loadloom.sources.partitioned import DatePartitionedTable
from loadloom.sources.scratch import materialize, create_scratch_run
from loadloom.sources.tables import normalize_prediction_log, stream_table
from loadloom.streaming.runtime import (
    CheckpointStateTable,
    Poll,
    await_queries,
    read_batches,
    start_polls,
)

# Number of scored rows summarized in each count-based batch.
ROWS_PER_BATCH = 36

_HOUR_PARTITION_COLS = ("date", "hour")
_HOUR_PARTITION_DDL = "date string, hour string"
_CLIPPED_COLS = tuple(f"{name}_clipped" for name in VALID_RANGES)
_HOURLY_COUNT_COLS = ("n", "null_loads", "load_anomalies", "weather_anomalies")


def get_current_readings_table(run: Run) -> DatePartitionedTable:
    """Return the run's table of the latest reading for each state and event time."""
    schema = (
        "state_code string, event_time timestamp, msg_offset bigint, first_offset bigint,"
        f" message_count bigint, {', '.join(f'{name} double' for name in _CLIPPED_COLS)}"
    )
    return DatePartitionedTable(
        run.folder("readings"), f"{schema}, {_HOUR_PARTITION_DDL}", _HOUR_PARTITION_COLS
    )


def upsert_readings(
    table: DatePartitionedTable, cleaned_df: DataFrame, batch_id: int
) -> None:
    """Upsert a batch of cleaned messages, keeping the values with the highest offset per key."""

    def deduplicate_readings(df: DataFrame) -> DataFrame:
        return df.groupBy(STATE_COL, TIME_COL, *_HOUR_PARTITION_COLS).agg(
            F.max("msg_offset").alias("msg_offset"),
            F.min("first_offset").alias("first_offset"),
            F.sum("message_count").alias("message_count"),
            *(F.max_by(name, "msg_offset").alias(name) for name in _CLIPPED_COLS),
        )

    updates_df = cleaned_df.withColumns(
        {"first_offset": F.col("msg_offset"), "message_count": F.lit(1)}
    )
    table.merge(
        deduplicate_readings(updates_df),
        lambda old, new: deduplicate_readings(old.unionByName(new)),
        batch_id,
    )


def start_upserts(
    messages: DataFrame,
    run: Run,
    every: float | None = None,
    max_messages: int | None = None,
) -> StreamingQuery:
    """Start a query that upserts messages into the run's :func:`get_current_readings_table`."""
    table = get_current_readings_table(run)
    checkpoint = run.checkpoint("readings")

    def process_batch(poll: Poll) -> None:
        upsert_readings(table, clean_messages(poll.rows), poll.id)

    return start_polls(
        messages, "msg_offset", process_batch, checkpoint, every, max_messages
    )


def stream_upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per state and time from a topic with duplicates and corrections."""
    run = create_scratch_run(spark, "upserts")
    await_queries(
        start_upserts(
            stream_table(spark, data_dir, "load_messages", in_any_order=True), run
        )
    )
    return get_current_readings_table(run).read().drop(*_HOUR_PARTITION_COLS)


def hourly_summary(run: Run) -> DatePartitionedTable:
    """Return the run's summary table, which has one row per event hour."""
    schema = (
        "hour_start timestamp, n bigint, states bigint, null_loads bigint, mean_load_mw double,"
        " max_load_mw double, load_anomalies bigint, weather_anomalies bigint"
    )
    return DatePartitionedTable(
        run.folder("hourly_summary"),
        f"{schema}, {_HOUR_PARTITION_DDL}",
        _HOUR_PARTITION_COLS,
    )


def start_hourly_summary(
    messages: DataFrame,
    run: Run,
    every: float | None = None,
    max_messages: int | None = None,
) -> StreamingQuery:
    """Start a query that incrementally updates the run's :func:`hourly_summary`.

    Partial aggregates per state and hour are also stored, as distinct state counts aren't additive.
    """
    counts_ddl = ", ".join(f"{name} bigint" for name in _HOURLY_COUNT_COLS)
    state_hours_table = DatePartitionedTable(
        run.folder("state_hours"),
        f"hour_start timestamp, state_code string, {counts_ddl}, load_sum double,"
        f" max_load_mw double, {_HOUR_PARTITION_DDL}",
        _HOUR_PARTITION_COLS,
    )
    agg_exprs = [F.sum(name).alias(name) for name in (*_HOURLY_COUNT_COLS, "load_sum")]
    agg_exprs.append(F.max("max_load_mw").alias("max_load_mw"))

    def aggregate_by_state_hour(df: DataFrame) -> DataFrame:
        return df.groupBy(*_HOUR_PARTITION_COLS, "hour_start", STATE_COL).agg(
            *agg_exprs
        )

    def process_batch(poll: Poll) -> None:
        updates_df = materialize(
            aggregate_by_state_hour(_to_hourly_sum_rows(clean_messages(poll.rows)))
        )
        state_hours_table.merge(
            updates_df,
            lambda old, new: aggregate_by_state_hour(old.unionByName(new)),
            poll.id,
        )
        affected_df = state_hours_table.read(touched_by=updates_df)
        hourly_df = affected_df.groupBy(*_HOUR_PARTITION_COLS, "hour_start").agg(
            F.count("*").alias("states"), *agg_exprs
        )
        mean_load = F.try_divide("load_sum", F.col("n") - F.col("null_loads"))
        summary_df = hourly_df.withColumn("mean_load_mw", mean_load).drop("load_sum")
        hourly_summary(run).merge(summary_df, lambda old, new: new, poll.id)

    checkpoint = run.checkpoint("hourly_summary")
    return start_polls(
        messages, "msg_offset", process_batch, checkpoint, every, max_messages
    )


def _to_hourly_sum_rows(cleaned_df: DataFrame) -> DataFrame:
    load = F.col(f"{LOAD_COL}_clipped")
    return cleaned_df.select(
        *_HOUR_PARTITION_COLS,
        times.from_epoch_hour(times.epoch_hour(F.col(TIME_COL))).alias("hour_start"),
        STATE_COL,
        F.lit(1).alias("n"),
        load.isNull().cast("int").alias("null_loads"),
        F.col("load_anomaly_flag").alias("load_anomalies"),
        F.col("weather_anomaly_flag").alias("weather_anomalies"),
        load.alias("load_sum"),
        load.alias("max_load_mw"),
    )


def stream_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the cleaned load topic by event hour: state count, load statistics and anomalies."""
    run = create_scratch_run(spark, "hourly")
    messages = stream_table(spark, data_dir, "load_messages", in_any_order=True)
    await_queries(start_hourly_summary(messages, run))
    return hourly_summary(run).read().drop(*_HOUR_PARTITION_COLS)


def running_errors(run: Run) -> DatePartitionedTable:
    """Return the run's table of forecast error metrics and their underlying sums per state and day."""
    schema = (
        "state_code string, n bigint, last_seq_no bigint, mae_mw double, rmse_mw double,"
        " mape_pct double, errors double, squares double, percents double, n_percents bigint,"
        " date string"
    )
    return DatePartitionedTable(run.folder("running_errors"), schema)


def start_running_errors(
    scored: DataFrame, run: Run, every: float | None = None
) -> StreamingQuery:
    """Start a stateless query that incrementally updates the run's :func:`running_errors`."""
    table = running_errors(run)
    aggregate_errors = accuracy.by_state_and_day

    def process_batch(poll: Poll) -> None:
        updates_df = aggregate_errors(accuracy.compute_daily_error_terms(poll.rows))
        table.merge(
            updates_df, lambda old, new: aggregate_errors(old.unionByName(new)), poll.id
        )

    input_df = scored.select(
        "seq_no", STATE_COL, TIME_TEXT_COL, LOAD_COL, PREDICTION_COL
    )
    return start_polls(
        input_df, "seq_no", process_batch, run.checkpoint("running_errors"), every
    )


def stream_running_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the prediction log and return forecast error metrics per state and day."""
    run = create_scratch_run(spark, "running-errors")
    prediction_log_df = stream_table(
        spark, data_dir, "prediction_log", in_any_order=True
    )
    await_queries(
        start_running_errors(normalize_prediction_log(prediction_log_df), run)
    )
    daily_errors_df = running_errors(run).read()
    return daily_errors_df.select(
        STATE_COL, "date", "n", "last_seq_no", "mae_mw", "rmse_mw", "mape_pct"
    )


def start_count_batches(
    scored: DataFrame, run: Run, size: int = ROWS_PER_BATCH, every: float | None = None
) -> StreamingQuery:
    """Summarize every ``size`` consecutive scored rows, buffering a partial batch until it is full.

    The last ``size`` rows are checkpointed with their global row numbers. They include any partial
    batch, and their highest row number gives the total row count so far.
    """
    output = run.folder("count_batches").make()
    checkpoint = run.checkpoint("count_batches")
    schema = (
        f"seq_no bigint, state_code string, {PREDICTION_COL} double, position bigint"
    )
    buffer_table = CheckpointStateTable(checkpoint, schema)
    position = F.col("position")

    def process_batch(poll: Poll) -> None:
        numbered_df = with_global_row_number(poll.rows, ["seq_no"], "position")
        prior_count, new_count = 0, poll.size
        if (buffered_df := buffer_table.before(poll.id)) is not None:
            prior_count = buffered_df.agg(F.max(position)).first()[0] or 0
            numbered_df = buffered_df.unionByName(
                numbered_df.withColumn("position", position + prior_count)
            )
        batch_no = F.floor((position - 1) / size) + 1
        complete_batches_df = (
            numbered_df.filter(
                batch_no.between(
                    prior_count // size + 1, (prior_count + new_count) // size
                )
            )
            .groupBy(batch_no.alias("batch_no"))
            .agg(
                F.min("seq_no").alias("first_seq_no"),
                F.max("seq_no").alias("last_seq_no"),
                F.size(F.collect_set(STATE_COL)).alias("states"),
                F.avg(finite_or_null(PREDICTION_COL)).alias("mean_prediction_mw"),
            )
        )
        output.publish_once(poll.name, complete_batches_df.write.parquet)
        buffer_table.leave(
            poll.id, numbered_df.filter(position > prior_count + new_count - size)
        )

    input_df = scored.select("seq_no", STATE_COL, PREDICTION_COL)
    return start_polls(input_df, "seq_no", process_batch, checkpoint, every)


def read_count_batches(run: Run) -> DataFrame:
    """Read the batch summaries written by :func:`start_count_batches`."""
    schema = (
        "batch_no bigint, first_seq_no bigint, last_seq_no bigint, states int,"
        " mean_prediction_mw double"
    )
    return read_batches(run.folder("count_batches"), schema)


def stream_count_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean prediction for every 36 rows of the prediction log, in arrival order."""
    run = create_scratch_run(spark, "count-batches")
    await_queries(
        start_count_batches(
            normalize_prediction_log(stream_table(spark, data_dir, "prediction_log")),
            run,
        )
    )
    return read_count_batches(run)
