"""Incrementally read the bytes appended to a CSV log, in parallel and without a sort.

A line break ends a row unless it is inside quotes, which a task starting mid-file can't know.
In a first pass, each task counts its quotes and its rows under both assumptions. These counts
determine the row boundaries and row numbers, and a second pass reads the rows.
"""

from __future__ import annotations

import csv
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.sources.files import visible_files
from loadloom.sources.folders import Folder

_QUOTE, _RETURN, _NEWLINE = b'"\r\n'
_LINES_DDL = "row_position long, line binary"
_HEADER_BYTES = 1 << 16
_FINGERPRINT_BYTES = 256
# A row longer than this is assumed to be caused by an unbalanced quote.
_MAX_ROW_BYTES = 16 << 20


class LogPosition(NamedTuple):
    """A row boundary: byte offset ``size``, ``rows`` so far, and trailing checksum ``mark``."""

    size: int = 0
    rows: int = 0
    mark: int = 0


@dataclass(frozen=True)
class _ConcatenatedFiles:
    """A log's files as one byte sequence, with headers stripped and a newline between files."""

    files: FileSystem
    paths: list[str]
    starts: list[int]
    header: bytes

    def read(self, start: int, stop: int) -> bytes:
        """Read a byte range, padding negative offsets with newlines."""
        parts, start = [b"\n" * -start], max(start, 0)
        while start < stop:
            index = bisect_right(self.starts, start) - 1
            file_start, next_start = self.starts[index : index + 2]
            length = min(stop, next_start - 1) - start
            with self.files.open_input_file(self.paths[index]) as file:
                if (
                    start == file_start
                    and length
                    and file.read(len(self.header)) != self.header
                ):
                    raise ValueError(
                        f"{self.paths[index]} has another header than the log"
                    )
                parts.append(
                    file.read_at(length, len(self.header) + start - file_start)
                )
            if len(parts[-1]) < length:
                raise OSError(f"{self.paths[index]} shrank while it was read")
            parts.append(b"\n" if stop >= next_start else b"")
            start = next_start
        return b"".join(parts)


class CsvLog:
    """A snapshot of a CSV log with a header: one file, or directories of files in name order."""

    def __init__(self, *places: Folder, task_bytes: int = 32 << 20):
        self._spark, self._task_bytes, log_files = places[0].spark, task_bytes, []
        for location in places:
            if not location.exists():
                raise FileNotFoundError(f"there is no log at {location.path}")
            fs, path = FileSystem.from_uri(location.uri)
            log_files += [file for file in visible_files(fs, path) if file.size]
        header = b""
        if log_files:
            with fs.open_input_file(log_files[0].path) as first_file:
                for _ in range(
                    0, min(log_files[0].size, _HEADER_BYTES), _FINGERPRINT_BYTES
                ):
                    header += (
                        b"" if b"\n" in header else first_file.read(_FINGERPRINT_BYTES)
                    )
        header = header[: header.find(b"\n") + 1]
        sizes = [max(file.size - len(header), 0) + 1 for file in log_files if header]
        paths = [file.path for file in log_files]
        self._bodies = _ConcatenatedFiles(fs, paths, [0, *accumulate(sizes)], header)
        self._size = max(sum(sizes) - 1, 0)
        self.columns = next(csv.reader([header.decode("utf-8-sig")]))

    def holds(self, position: LogPosition) -> bool:
        """Return whether the header and the bytes just before ``position`` are unchanged."""
        in_bounds = position.size <= self._size
        return (
            not position.size
            or in_bounds
            and self._mark(position.size) == position.mark
        )

    def after(self, position: LogPosition) -> tuple[DataFrame, LogPosition]:
        """Return each ``line`` after ``position`` with its ``row_position``, and the end position.

        Empty lines are skipped, and an unterminated last line is left for a later call.
        """
        bounds, in_quotes = [position], False
        for split in self._splits(position.size):
            if split.rows[in_quotes]:
                bounds.append(
                    LogPosition(
                        split.ends[in_quotes], bounds[-1].rows + split.rows[in_quotes]
                    )
                )
            in_quotes ^= split.flips
            if split.stop - bounds[-1].size > _MAX_ROW_BYTES:
                raise ValueError(
                    f"row {bounds[-1].rows + 1} of the log has an unbalanced quote"
                )
        chunks_df = self._spark.range(
            0, len(bounds) - 1, numPartitions=max(len(bounds) - 1, 1)
        )
        lines_df = chunks_df.mapInArrow(
            partial(_read_lines, self._bodies, bounds), _LINES_DDL
        )
        text = F.rtrim(F.col("line").cast("string"), F.lit("\r\n"))
        return lines_df.withColumn("line", text), bounds[-1]._replace(
            mark=self._mark(bounds[-1].size)
        )

    def _splits(self, start: int) -> list:
        starts = range(start, self._size, self._task_bytes)
        if not starts:
            return []
        splits_df = self._spark.range(start, self._size, self._task_bytes, len(starts))
        splits_df = splits_df.withColumn(
            "stop", F.least(F.col("id") + starts.step, F.lit(self._size))
        )
        schema = "stop long, flips boolean, rows array<long>, ends array<long>"
        return sorted(
            splits_df.mapInArrow(
                partial(_count_split_rows, self._bodies), schema
            ).collect()
        )

    def _mark(self, end: int) -> int:
        return zlib.crc32(
            self._bodies.header + self._bodies.read(end - _FINGERPRINT_BYTES, end)
        )


def _find_row_ends(
    bodies: _ConcatenatedFiles, start: int, stop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a range's bytes, its non-empty lines' end offsets, and the quote count before each."""
    padded = np.frombuffer(bodies.read(start - 2, stop), np.uint8)
    data = padded[2:]
    newlines = np.flatnonzero(data == _NEWLINE)
    prev_bytes = np.where(
        padded[newlines + 1] == _RETURN, padded[newlines], padded[newlines + 1]
    )
    ends = newlines[prev_bytes != _NEWLINE] + 1
    return data, ends, np.flatnonzero(data == _QUOTE).searchsorted(ends)


def _count_split_rows(
    bodies: _ConcatenatedFiles, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each split's row count and last row end, for a start outside and inside quotes."""
    for split in (split for batch in batches for split in batch.to_pylist()):
        data, ends, quote_counts = _find_row_ends(bodies, split["id"], split["stop"])
        ends_by_state = [
            split["id"] + ends[quote_counts % 2 == in_quotes] for in_quotes in (0, 1)
        ]
        stats = {
            "stop": split["stop"],
            "flips": bool(np.count_nonzero(data == _QUOTE) % 2),
            "rows": [len(row_ends) for row_ends in ends_by_state],
            "ends": [row_ends.max(initial=0) for row_ends in ends_by_state],
        }
        yield pa.RecordBatch.from_pylist([stats])


def _read_lines(
    bodies: _ConcatenatedFiles,
    borders: list[LogPosition],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for index in (index for batch in batches for index in batch["id"].to_pylist()):
        data, ends, quote_counts = _find_row_ends(
            bodies, borders[index].size, borders[index + 1].size
        )
        offsets = np.append(0, ends[quote_counts % 2 == 0]).astype(np.int32)
        # Attach leading empty lines to the end of the previous row, where they are trimmed.
        while (is_empty := np.isin(data[offsets[:-1]], (_RETURN, _NEWLINE))).any():
            offsets[:-1] += is_empty
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        lines = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
        positions = borders[index].rows + 1 + np.arange(len(lines))
        yield pa.record_batch(
            {"row_position": positions, "line": pa.concat_arrays([lines])}
        )
