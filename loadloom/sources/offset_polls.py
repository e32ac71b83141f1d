"""A streaming source over a directory of messages, with one offset range per micro-batch.

Spark's file source only reads whole files, oldest first. This source plans each poll from the
Parquet footers, which give each row group's row count and min/max offset. Planning reads offsets
only for row groups that straddle a poll boundary. Tasks then read just the row groups that overlap
the poll, so the first poll starts immediately and a backlog is never sorted or copied.

As in any topic, later messages must have higher offsets. Files with interleaved offsets produce
the same polls, but each file is read for every poll that it spans.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from loadloom.session import register_data_source
from loadloom.sources.files import SmallFiles, visible_files
from loadloom.sources.folders import Folder
from loadloom.sources.tables import MESSAGES_DDL

POLL_NO_COL = "poll_no"
STREAM_TIME_COL = "stream_time"
# Matching files don't store broker_time; it is parsed from the file name, in microseconds.
SEND_TIME_PATTERN = r"\Asent-(\d+)-"

_OFFSET, _ARRIVAL = "msg_offset", "broker_time"
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_MESSAGE_SCHEMA = pa.schema(
    {_OFFSET: pa.int64(), _ARRIVAL: _TIMESTAMP_TYPE, "payload": pa.string()}
)
_MIN_TIMESTAMP = np.iinfo(np.int64).min
_POSITION_FILE = "position.json"
# Decoding costs far more than reading, so a large row group may be split across several tasks.
_ROWS_PER_TASK = 20_000
_TASKS_PER_ROW_GROUP = 8


def stream_polled_messages(
    folder: Folder,
    max_rows: int,
    progress: Folder,
    with_clock: bool = False,
    last_poll: float = math.inf,
) -> DataFrame:
    """Stream a Parquet file or directory as a series of polls, numbered from 1 in ``poll_no``.

    Each poll contains up to ``max_rows`` of the next messages by offset. The stream supports a
    single query, and ``progress`` should be inside that query's checkpoint. ``with_clock`` adds
    ``stream_time``, the running maximum of ``broker_time`` including the current message. No data
    is emitted after ``last_poll`` until the stream is resumed with a higher value.
    """
    if max_rows < 1:
        raise ValueError("a poll must take at least one row")
    reader = folder.spark.readStream.format(
        register_data_source(folder.spark, OffsetPolls)
    )
    return reader.option("last_poll", last_poll).load(
        folder=folder.uri,
        max_rows=max_rows,
        progress=progress.make().uri,
        clock=with_clock,
    )


def is_polled_stream(df: DataFrame) -> bool:
    """Return whether the DataFrame comes directly from :func:`stream_polled_messages`."""
    return POLL_NO_COL in df.columns


class OffsetPolls(DataSource):
    """The data source used by :func:`stream_polled_messages`."""

    @classmethod
    def name(cls) -> str:
        return "loadloom_polls"

    def schema(self) -> str:
        time_ddl = (
            f", {STREAM_TIME_COL} timestamp" if self.options["clock"] == "true" else ""
        )
        return f"{MESSAGES_DDL}, {POLL_NO_COL} bigint{time_ddl}"

    def streamReader(self, schema) -> PollStreamReader:
        uri = self.options["folder"]
        progress = SmallFiles(self.options["progress"])
        max_rows = int(self.options["max_rows"])
        last_poll = float(self.options["last_poll"])
        return PollStreamReader(
            uri, max_rows, progress, STREAM_TIME_COL in schema.names, last_poll
        )


@dataclass(frozen=True)
class RowGroupStats:
    """Footer statistics: row count, offsets ``low`` to ``high``, and ``latest`` broker time."""

    path: str
    number: int
    rows: int
    low: int
    high: int
    latest: int


@dataclass
class OffsetRange(InputPartition):
    """The range of offsets that one task reads from a row group.

    Stream time starts at ``clock`` and is advanced by the overlapping row groups in ``around``,
    including the task's own.
    """

    group: RowGroupStats
    first: int
    last: int
    poll_no: int
    clock: int
    around: list[RowGroupStats]


class PollStreamReader(DataSourceStreamReader):
    """A reader that tracks the last consumed offset (``through``) and row and poll counts."""

    def __init__(
        self,
        uri: str,
        max_rows: int,
        progress: SmallFiles,
        with_clock: bool = False,
        last_poll: float = math.inf,
    ):
        self._files, self._path = FileSystem.from_uri(uri)
        self._max_rows = max_rows
        self._progress = progress
        self._with_clock = with_clock
        self._last_poll = last_poll
        self._footers = {}
        self._groups = []

    def initialOffset(self) -> dict:
        return {"through": None, "rows": 0, "polls": 0}

    def latestOffset(self) -> dict:
        """Return the next poll's end. Spark doesn't pass the current position, so we persist it."""
        started = _POSITION_FILE in self._progress
        position = (
            json.loads(self._progress.read(_POSITION_FILE))
            if started
            else self.initialOffset()
        )
        if position["polls"] >= self._last_poll:
            return position
        prev_offset = _last_consumed_offset(position)
        if (
            sum(group.rows for group in self._groups if group.low > prev_offset)
            < self._max_rows
        ):
            self._look_for_files()
        if (
            sum(group.rows for group in self._groups if group.high <= prev_offset)
            > position["rows"]
        ):
            raise ValueError(
                f"messages were added to {self._path} behind offset {prev_offset}"
            )
        if not (
            pending := [group for group in self._groups if group.high > prev_offset]
        ):
            return position
        end_offset, num_rows = self._cut(pending, prev_offset)
        return {
            "through": end_offset,
            "rows": position["rows"] + num_rows,
            "polls": position["polls"] + 1,
        }

    def partitions(self, start: dict, end: dict) -> list[OffsetRange]:
        """Plan a poll's tasks. Spark has already logged the poll and replays it until it commits."""
        self._progress.write(_POSITION_FILE, json.dumps(end))
        if not self._groups:
            self._look_for_files()
        prev_offset = _last_consumed_offset(start)
        end_offset = _last_consumed_offset(end)
        ranges = []
        groups = [
            group
            for group in self._groups
            if group.high > prev_offset and group.low <= end_offset
        ]
        prev_time = max(
            (g.latest for g in self._groups if g.high <= prev_offset),
            default=_MIN_TIMESTAMP,
        )
        time_groups = groups if self._with_clock else []
        for group in groups:
            for first, last in _split_offset_range(
                group, max(group.low, prev_offset + 1), min(group.high, end_offset)
            ):
                start_time = max(
                    [prev_time, *(g.latest for g in time_groups if g.high < first)]
                )
                overlapping = [
                    g for g in time_groups if g.high >= first and g.low <= last
                ]
                ranges.append(
                    OffsetRange(
                        group, first, last, end["polls"], start_time, overlapping
                    )
                )
        return ranges

    def read(self, partition: OffsetRange | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        offsets = self._numbers(partition.group.path, partition.group.number, _OFFSET)
        indices = np.flatnonzero(
            (offsets >= partition.first) & (offsets <= partition.last)
        )
        stream_times = self._clocks(partition, offsets[indices])
        batch_start = 0
        send_time = _parse_send_time(partition.group.path)
        columns = _MESSAGE_SCHEMA.names if send_time is None else [_OFFSET, "payload"]
        with self._open(partition.group.path) as file:
            for batch in file.iter_batches(
                8192, [partition.group.number], columns, False
            ):
                if send_time is not None:
                    batch = batch.append_column(
                        _ARRIVAL, pa.repeat(send_time, len(batch))
                    )
                start, stop = indices.searchsorted(
                    [batch_start, batch_start + len(batch)]
                )
                if start < stop:
                    out = batch.select(_MESSAGE_SCHEMA.names).take(
                        indices[start:stop] - batch_start
                    )
                    out = out.cast(_MESSAGE_SCHEMA, safe=False)
                    out = out.append_column(
                        POLL_NO_COL, pa.repeat(partition.poll_no, len(out))
                    )
                    times = pa.array(stream_times[start:stop], _TIMESTAMP_TYPE)
                    yield (
                        out.append_column(STREAM_TIME_COL, times)
                        if self._with_clock
                        else out
                    )
                if stop == len(indices):
                    return
                batch_start += len(batch)

    def _cut(self, pending: list[RowGroupStats], prev_offset: float) -> tuple[int, int]:
        """Return the next poll's last offset and row count."""
        unread = [group for group in pending if group.low > prev_offset]
        # Bound the poll's end offset using only the footer statistics.
        max_offset = max(group.high for group in pending)
        lower = _find_offset_for_row_count(
            [(group.low, group.rows) for group in pending],
            self._max_rows,
            max_offset + 1,
        )
        upper = _find_offset_for_row_count(
            [(group.high, group.rows) for group in unread], self._max_rows, max_offset
        )
        contained = {group for group in unread if group.high < lower}
        contained_rows = sum(group.rows for group in contained)
        tail = np.empty(0, np.int64)
        for group in sorted(set(pending) - contained, key=lambda group: group.low):
            if group.low <= upper:
                offsets = self._numbers(group.path, group.number, _OFFSET)
                tail = np.sort(
                    np.append(tail, offsets[offsets > prev_offset]), kind="stable"
                )
                tail = tail[: self._max_rows - contained_rows]
                upper = (
                    tail[-1] if contained_rows + len(tail) == self._max_rows else upper
                )
        is_full = contained_rows + len(tail) == self._max_rows
        return int(tail[-1]) if is_full else max_offset, contained_rows + len(tail)

    def _clocks(self, partition: OffsetRange, offsets: np.ndarray) -> np.ndarray:
        stream_times = np.full(len(offsets), partition.clock)
        for group in partition.around:
            group_offsets = self._numbers(group.path, group.number, _OFFSET)
            broker_times = self._numbers(group.path, group.number, _ARRIVAL)
            order = np.argsort(group_offsets, kind="stable")
            running_max = np.maximum.accumulate(
                np.append(_MIN_TIMESTAMP, broker_times[order])
            )
            stream_times = np.maximum(
                stream_times,
                running_max[group_offsets[order].searchsorted(offsets, "right")],
            )
        return stream_times

    def _look_for_files(self) -> None:
        paths = [file.path for file in visible_files(self._files, self._path)]
        new_footers = {
            path: self._footer(path) for path in paths if path not in self._footers
        }
        self._footers = {
            path: new_footers.get(path, self._footers.get(path)) for path in paths
        }
        self._groups = [group for groups in self._footers.values() for group in groups]

    def _footer(self, path: str) -> list[RowGroupStats]:
        with self._open(path) as file:
            footer, schema = file.metadata, file.schema_arrow

        def get_min_max(index: int, column: str) -> list[int]:
            if column == _ARRIVAL and (send_time := _parse_send_time(path)) is not None:
                return [send_time.value, send_time.value]
            stats = (
                footer.row_group(index)
                .column(footer.schema.names.index(column))
                .statistics
            )
            if (
                stats is not None
                and stats.has_min_max
                and stats.physical_type != "INT96"
            ):
                dtype = schema.field(column).type
                values = _to_numeric_array(
                    pa.array([stats.min_raw, stats.max_raw], dtype)
                )
            else:
                values = self._numbers(path, index, column)
            return [int(values.min()), int(values.max())]

        def build_row_group_stats(index: int, num_rows: int) -> RowGroupStats:
            max_time = (
                get_min_max(index, _ARRIVAL)[1] if self._with_clock else _MIN_TIMESTAMP
            )
            return RowGroupStats(
                path, index, num_rows, *get_min_max(index, _OFFSET), max_time
            )

        row_counts = [
            footer.row_group(i).num_rows for i in range(footer.num_row_groups)
        ]
        return [
            build_row_group_stats(i, count)
            for i, count in enumerate(row_counts)
            if count
        ]

    def _numbers(self, path: str, row_group: int, column: str) -> np.ndarray:
        with self._open(path) as file:
            if column == _ARRIVAL and (send_time := _parse_send_time(path)) is not None:
                return np.full(
                    file.metadata.row_group(row_group).num_rows, send_time.value
                )
            return _to_numeric_array(
                file.read_row_group(row_group, [column], False)[column]
            )

    def _open(self, path: str) -> pq.ParquetFile:
        return pq.ParquetFile(
            path,
            filesystem=self._files,
            buffer_size=1 << 20,
            coerce_int96_timestamp_unit="us",
        )


def _parse_send_time(path: str) -> pa.TimestampScalar | None:
    match = re.match(SEND_TIME_PATTERN, path.rpartition("/")[2])
    return None if match is None else pa.scalar(int(match[1]), _TIMESTAMP_TYPE)


def _last_consumed_offset(position: dict) -> float:
    return -math.inf if position["through"] is None else position["through"]


def _to_numeric_array(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert offsets or timestamps to an int64 array, with timestamps in microseconds."""
    if pa.types.is_timestamp(values.type):
        values = values.cast(_TIMESTAMP_TYPE, safe=False)
    return values.cast(pa.int64()).to_numpy()


def _find_offset_for_row_count(
    offset_counts: list[tuple[int, int]], target_rows: int, default: int
) -> int:
    """Return the offset where the cumulative row count reaches ``target_rows``, or ``default``."""
    for offset, num_rows in sorted(offset_counts):
        if (target_rows := target_rows - num_rows) <= 0:
            return offset
    return default


def _split_offset_range(
    group: RowGroupStats, first: int, last: int
) -> list[tuple[int, int]]:
    """Split an offset range within a row group evenly, based on its estimated row count."""
    width = last - first + 1
    estimated_rows = group.rows * width / (group.high - group.low + 1)
    num_tasks = min(math.ceil(estimated_rows / _ROWS_PER_TASK), _TASKS_PER_ROW_GROUP)
    bounds = (
        [first + width * i // num_tasks for i in range(num_tasks + 1)]
        if num_tasks > 0
        else []
    )
    return [(start, end - 1) for start, end in pairwise(bounds)]
