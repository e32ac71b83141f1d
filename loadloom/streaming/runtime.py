"""Helpers for running streaming queries in bounded polls, to completion, or as supervised services."""

import logging
import math
import re
import time
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from threading import Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loadloom.operators.ordering import with_global_row_number
from loadloom.session import max_poll_rows
from loadloom.sources.folders import Folder, Manifest, Run
from loadloom.sources.offset_polls import POLL_NO_COL, is_polled_stream
from loadloom.sources.receivers import DeliveryError
from loadloom.sources.scratch import ScratchTable

log = logging.getLogger(__name__)

# Seconds between consecutive hours of a live replay, and between polls of a live service.
LIVE_TRIGGER_SECONDS = 15.0


def start(
    writer: DataStreamWriter,
    checkpoint: Folder,
    every: float | None = None,
    is_polled: bool = False,
) -> StreamingQuery:
    """Start a query that resumes from its checkpoint. Without ``every`` it stops once caught up.

    With ``availableNow``, Spark would read only one poll from a polled source (``is_polled``), so
    that query is stopped by a background thread instead.
    """
    writer = writer.option("checkpointLocation", checkpoint.path)
    if every is None and not is_polled:
        return writer.trigger(availableNow=True).start()
    query = writer.trigger(
        processingTime=f"{int((every or 0) * 1000)} milliseconds"
    ).start()
    if every is None:
        Thread(target=_stop_once_caught_up, args=[query], daemon=True).start()
    return query


def _stop_once_caught_up(query: StreamingQuery) -> None:
    # A failed query terminates on its own, and the error is raised to the caller awaiting it.
    with suppress(StreamingQueryException):
        query.processAllAvailable()
        query.stop()


@dataclass(frozen=True)
class Poll:
    """A non-empty batch of stream rows processed as a unit. IDs start at 0."""

    id: int
    rows: DataFrame
    size: int

    @property
    def name(self) -> str:
        """The name of the poll's output, zero-padded to sort by ID."""
        return f"batch-{self.id:010d}"


def start_polls(
    rows: DataFrame,
    order: str,
    handle: Callable[[Poll], None],
    checkpoint: Folder,
    every: float | None = None,
    max_rows: int | None = None,
) -> StreamingQuery:
    """Pass new rows to ``handle`` in polls of at most ``max_rows``, ascending by a unique column.

    Progress is checkpointed after each poll. After a failure only the unfinished poll is replayed,
    with the same ID and the same rows, so ``handle`` can be made idempotent.
    """
    limit = max_poll_rows(rows.sparkSession) if max_rows is None else max_rows
    if limit < 1:
        raise ValueError("a poll must take at least one row")
    progress = Manifest(checkpoint / "position")

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        plan = progress.get() or {"batch": None, "next": 0}
        if plan["batch"] != batch_id:
            plan.update(
                batch=batch_id, first=plan["next"], rows=batch_df.count(), limit=limit
            )
            progress.set(plan)
        with ScratchTable(batch_df.sparkSession, "backlog") as backlog_table:
            for poll in _iter_pending_polls(batch_df, order, plan, backlog_table):
                handle(poll)
                poll_stats = {"poll_no": poll.id + 1, "row_count": poll.size}
                (checkpoint / "polls").publish_record(poll.name, poll_stats)
                log.info("poll %(poll_no)d took %(row_count)d rows", poll_stats)
                progress.set(plan | {"next": poll.id + 1})

    writer = rows.drop(POLL_NO_COL).writeStream.foreachBatch(handle_batch)
    return start(writer, checkpoint, every, is_polled_stream(rows))


def _iter_pending_polls(
    batch_df: DataFrame, order: str, plan: dict, backlog_table: ScratchTable
) -> Iterator[Poll]:
    """Yield the unprocessed polls of a micro-batch.

    If the source enforces the row limit itself, the whole micro-batch is one poll. A larger batch is
    temporarily materialized in sorted order, so each poll reads only the pages holding its rows.
    """
    first_poll_id = plan["first"]
    total_rows = plan["rows"]
    limit = plan["limit"]
    pending_indices = range(plan["next"] - first_poll_id, math.ceil(total_rows / limit))
    if pending_indices and total_rows <= limit:
        yield Poll(first_poll_id, batch_df, total_rows)
    elif pending_indices:
        backlog_df = backlog_table.replace(
            with_global_row_number(batch_df, [order], "_place")
        )
        for index in pending_indices:
            start_offset = index * limit
            end_offset = min((index + 1) * limit, total_rows)
            poll_df = backlog_df.filter(
                F.col("_place").between(start_offset + 1, end_offset)
            ).drop("_place")
            yield Poll(first_poll_id + index, poll_df, end_offset - start_offset)


def read_polls(checkpoint: Folder) -> DataFrame:
    """Read the ``row_count`` and 1-based ``poll_no`` of each completed poll."""
    reader = checkpoint.spark.read.schema("poll_no bigint, row_count bigint")
    return reader.json((checkpoint / "polls").make().path)


def poll_no() -> Column:
    """Extract the 1-based number of the poll that published each row from its file path."""
    poll_id = F.regexp_extract("_metadata.file_path", r"batch-(\d+)/[^/]*$", 1)
    return (poll_id.cast("bigint") + 1).alias("poll_no")


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


class Service:
    """Supervises a long-running query, reporting failures and restarting it from its checkpoint.

    Receiver outages are retried indefinitely. Any other failure is raised once it has occurred
    more than ``max_restarts`` times without progress in between.
    """

    _REPORTED_FAILURES = 1000

    def __init__(
        self,
        name: str,
        start_query: Callable[[], StreamingQuery],
        run: Run,
        max_restarts: int = 3,
    ):
        self._name = name
        self._begin = start_query
        self._run = run
        self._max_restarts = max_restarts
        self._failures = deque(maxlen=self._REPORTED_FAILURES)
        self._restarts = 0
        self._query = start_query()

    def __enter__(self) -> "Service":
        return self

    def __exit__(self, *_) -> None:
        self._query.stop()

    def check(self) -> None:
        if self._query.isActive:
            return
        error = self._query.exception() or RuntimeError("it was stopped from outside")
        cause = _last_error_line(error)
        log.warning("%s died: %s", self._name, cause)
        self._failures.append(
            f"{time.strftime('%Y-%m-%d %H:%M:%S', time.gmtime())} {cause}"
        )
        self._run.keep_report(f"{self._name}_failures", *self._failures)
        if DeliveryError.__name__ not in cause:
            self._restarts = 1 if self._query.lastProgress else self._restarts + 1
            if self._restarts > self._max_restarts:
                raise error
        self._query = self._begin()

    def catch_up(self, should_continue: Callable[[], bool] = lambda: True) -> None:
        """Block until all available data has been processed."""
        while should_continue():
            self.check()
            with suppress(StreamingQueryException):
                self._query.processAllAvailable()
                if self._query.isActive:
                    return

    def run_forever(self, every: float) -> None:
        with self:
            while True:
                time.sleep(every)
                self.check()


def _last_error_line(error: Exception) -> str:
    """Extract the root cause message, without the tracebacks and query plans that Spark adds."""
    error_lines = re.findall(
        r"^[\w.]+(?:Error|Exception): .*", str(error), re.MULTILINE
    )
    return error_lines[-1] if error_lines else str(error).partition("\n")[0]


def read_batches(folder: Folder, schema: str) -> DataFrame:
    """Read the Parquet output that all polls have published to a folder."""
    return folder.spark.read.schema(schema).parquet(
        folder.path, recursiveFileLookup=True
    )


class CheckpointStateTable:
    """A small table in the query's checkpoint that carries state from one poll to the next.

    Polls alternate between two slots, so a replayed poll reads the same state as its first attempt.
    """

    def __init__(self, checkpoint: Folder, schema: str):
        self._folder = checkpoint / "carryover"
        self._schema = schema

    def before(self, poll_id: int) -> DataFrame | None:
        """Return the state saved by the previous poll, or None for the first poll."""
        if poll_id == 0:
            return None
        return self._folder.spark.read.schema(self._schema).parquet(
            self._slot(poll_id - 1).path
        )

    def leave(self, poll_id: int, rows: DataFrame) -> None:
        rows.write.parquet(self._slot(poll_id).claim().path, mode="overwrite")

    def _slot(self, poll_id: int) -> Folder:
        return self._folder / str(poll_id % 2)
