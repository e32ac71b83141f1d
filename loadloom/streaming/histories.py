"""Bounded per-state load histories in Spark's state store, which expire after an idle timeout.

*Stream time* is the maximum ``broker_time`` seen so far. It is divided into periods as long as the
idle timeout, within which no history can expire. Each task can therefore pre-aggregate a state's
messages for one period into a *segment* of at most 220 loads before the shuffle, so a hot state
sends only a few small rows per task to the store. Stream time also drives the watermark, which
triggers timeouts for states that stop sending messages.
"""

import logging
import time
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from loadloom.functions.times import HOUR_SECONDS
from loadloom.operators import messages as decoding
from loadloom.operators.history import HISTORY_ROWS, remembered_load, seed_history
from loadloom.schema import STATE_COL
from loadloom.sources.folders import Manifest, Run
from loadloom.sources.offset_polls import STREAM_TIME_COL, is_polled_stream
from loadloom.sources.scratch import create_scratch_run
from loadloom.sources.tables import read_table, stream_parquet, table_folder
from loadloom.sources.topics import FolderTopic, Topic
from loadloom.streaming.runtime import await_queries, read_batches, start

log = logging.getLogger(__name__)

IDLE_TIMEOUT_HOURS = 24

_JOB, _EXPIRED = "histories", "expired_histories"
# Timestamps are in microseconds, and missing loads are stored as NaN.
_STATE_DDL = "messages bigint, last_heard bigint, loads array<double>"
_HISTORY_DDL = f"{STATE_COL} string, {_STATE_DDL}"
_SEGMENT_DDL = (
    f"{_HISTORY_DDL}, offsets array<bigint>, first_heard bigint, period bigint"
)


class History(NamedTuple):
    messages: int
    last_heard: int
    loads: list[float]


def start_history_tracking(
    topic: Topic,
    seed: DataFrame | None,
    run: Run,
    idle_hours: float = IDLE_TIMEOUT_HOURS,
    every: float | None = None,
    max_messages: int | None = None,
) -> StreamingQuery | None:
    """Track each state's last 220 loads and append expired histories to ``expired_histories``.

    A history expires once stream time is more than ``idle_hours`` past its last message. The seed is
    read only on the run's first start and takes the timestamp of the topic's first message. If the
    topic is empty, a live job waits for a message; a one-off job starts no query and returns None.
    """
    if (idle := round(idle_hours * HOUR_SECONDS * 1e6)) < 1:
        raise ValueError("idle_hours must be above 0")
    checkpoint = run.checkpoint(_JOB)
    settings = Manifest(checkpoint / "settings")
    if settings.get() is None:
        _store_seed(seed, run)
    start_time = (settings.get() or {}).get("began")
    while (
        start_time is None
        and (start_time := topic.first_arrival()) is None
        and every is not None
    ):
        time.sleep(every)
    settings.set({"began": start_time, "idle": idle})
    if start_time is None:
        return None

    messages = topic.polls(checkpoint, max_messages, with_clock=True)
    entries_df = decoding.decode(messages).select(
        F.when(decoding.key_rejection_reason().isNull(), F.col(STATE_COL)).alias(
            STATE_COL
        ),
        "msg_offset",
        remembered_load().alias("load"),
        F.unix_micros(STREAM_TIME_COL).alias("clock"),
    )
    seed_times = {
        "first_heard": start_time,
        "last_heard": start_time,
        "period": start_time // idle - 1,
    }
    seed_segments_df = stream_parquet(
        (checkpoint / "seed").make(), _SEGMENT_DDL
    ).withColumns(
        {name: F.lit(value).cast("bigint") for name, value in seed_times.items()}
    )
    # Only heartbeat rows (null state) have an event time, so the watermark never drops a message as late.
    heartbeat_time = F.when(F.col(STATE_COL).isNull(), F.timestamp_micros("last_heard"))
    segments_df = (
        entries_df.mapInArrow(partial(_build_segments, idle), _SEGMENT_DDL)
        .union(seed_segments_df)
        .withColumn("tick", heartbeat_time)
    )

    def update_state(key: tuple, pdf_iter: Iterable[pd.DataFrame], state: GroupState):
        return _update_history_state(idle, key[0], pdf_iter, state)

    expired_df = (
        segments_df.withWatermark("tick", "0 seconds")
        .groupBy(STATE_COL)
        .applyInPandasWithState(
            update_state,
            _HISTORY_DDL,
            _STATE_DDL,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    writer = expired_df.writeStream.format("parquet").option(
        "path", run.folder(_EXPIRED).path
    )
    return start(writer, checkpoint, every, is_polled_stream(messages))


def _store_seed(seed: DataFrame | None, run: Run) -> None:
    if seed is None:
        log.warning("there is no history seed, so every state starts without history")
        return
    sorted_entries = F.sort_array(F.collect_list(F.struct("arrival", "load"))).alias(
        "entries"
    )
    seed_segments_df = seed_history(seed).groupBy(STATE_COL).agg(sorted_entries)
    seed_segments_df = seed_segments_df.selectExpr(
        STATE_COL,
        "0L AS messages",
        "entries.load AS loads",
        "entries.arrival AS offsets",
    )
    (run.checkpoint(_JOB) / "seed").publish_once("runs", seed_segments_df.write.parquet)


def _build_segments(
    idle: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a task's segments, plus a null-state heartbeat row with its maximum stream time."""
    if not (batches := [batch for batch in batches if len(batch)]):
        return
    entries = pa.Table.from_batches(batches).sort_by([("msg_offset", "descending")])
    entries = entries.append_column("period", [entries["clock"].to_numpy() // idle])
    heartbeat = entries.take([entries["clock"].to_numpy().argmax()]).drop_columns(
        STATE_COL
    )
    valid_entries = entries.filter(entries[STATE_COL].is_valid())
    valid_entries = pa.concat_tables(
        [valid_entries, heartbeat], promote_options="default"
    )
    list_aggs = [(name, "list") for name in ("load", "msg_offset")]
    segments = valid_entries.group_by(
        [STATE_COL, "period"], use_threads=False
    ).aggregate([([], "count_all"), ("clock", "min"), ("clock", "max"), *list_aggs])
    yield from pa.table(
        {
            STATE_COL: segments[STATE_COL],
            "messages": segments["count_all"],
            "last_heard": segments["clock_max"],
            "loads": pc.list_slice(segments["load_list"], 0, HISTORY_ROWS),
            "offsets": pc.list_slice(segments["msg_offset_list"], 0, HISTORY_ROWS),
            "first_heard": segments["clock_min"],
            "period": segments["period"],
        }
    ).to_batches()


def _update_history_state(
    idle: int,
    state_code: str | None,
    pdf_iter: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Merge a state's segments into its history in period order, and yield any expired histories."""
    histories = [History(*state.get)] if state.exists else []
    for _, segments in (
        [] if state.hasTimedOut else pd.concat(pdf_iter).groupby("period")
    ):
        first_heard = int(segments.first_heard.min())
        last_heard = int(segments.last_heard.max())
        if not histories or first_heard - histories[-1].last_heard > idle:
            histories.append(History(0, first_heard, []))
        latest_indices = np.concatenate(segments.offsets.to_list()).argsort()[
            -HISTORY_ROWS:
        ]
        prev_history = histories.pop()
        loads = np.concatenate(segments.loads.to_list())[latest_indices].astype(float)
        histories.append(
            History(
                prev_history.messages + int(segments.messages.sum()),
                max(prev_history.last_heard, last_heard),
                [*prev_history.loads, *loads.tolist()][-HISTORY_ROWS:],
            )
        )
    deadline_ms = max((histories[-1].last_heard + idle) // 1000, 1)
    if state_code is None:
        state.update((0, histories[-1].last_heard, []))
        return
    if deadline_ms < state.getCurrentWatermarkMs():
        state.remove()
    else:
        state.update(tuple(histories.pop()))
        state.setTimeoutTimestamp(deadline_ms)
    if histories:
        yield pd.DataFrame(histories).assign(**{STATE_COL: state_code})[
            [STATE_COL, *History._fields]
        ]


def read_history_state(run: Run) -> DataFrame:
    """Read the state store between polls: the active histories, and stream time under a null key."""
    checkpoint = run.checkpoint(_JOB)
    if not any(name.isdigit() for name in (checkpoint / "commits").names()):
        return read_batches((checkpoint / "seed").make(), _HISTORY_DDL)
    state_store_df = run.spark.read.format("statestore").load(checkpoint.path)
    return state_store_df.select(f"key.{STATE_COL}", "value.groupState.*")


def read_histories(run: Run) -> DataFrame:
    """Read the run's active and expired histories, numbered from 1 within each state."""
    state_store_df = read_history_state(run)
    last_heard = F.col("last_heard")
    stream_time = (
        state_store_df.where(F.col(STATE_COL).isNull())
        .agg(F.max(last_heard))
        .first()[0]
    )
    # The watermark has millisecond precision, so a history may outlive its timeout by under 1 ms.
    idle = Manifest(run.checkpoint(_JOB) / "settings").get()["idle"]
    is_expired = (
        F.lit(False) if stream_time is None else last_heard < stream_time - idle
    )
    active_df = state_store_df.where(F.col(STATE_COL).isNotNull()).withColumn(
        "is_expired", is_expired
    )
    expired_df = run.spark.read.schema(_HISTORY_DDL).parquet(
        run.folder(_EXPIRED).make().path
    )
    return active_df.union(expired_df.withColumn("is_expired", F.lit(True))).select(
        STATE_COL,
        F.row_number()
        .over(Window.partitionBy(STATE_COL).orderBy(last_heard))
        .alias("history_no"),
        "messages",
        F.timestamp_micros(last_heard).alias("last_heard"),
        "is_expired",
        F.transform("loads", lambda load: F.when(~F.isnan(load), load)).alias("loads"),
    )


def stream_history_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all histories for the load topic, flagging those that expired after an idle day."""
    run = create_scratch_run(spark, _JOB)
    topic = FolderTopic(table_folder(spark, data_dir, "load_messages"))
    if query := start_history_tracking(
        topic, read_table(spark, data_dir, "warmup_history"), run
    ):
        await_queries(query)
    return read_histories(run)
