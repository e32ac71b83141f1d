"""Build a globally sorted index of web captures with an external merge sort.

Each task that reads archives sorts its captures into a *run*, and the runs are materialised. The
key space is then range-partitioned into shards of bounded size, and each shard merges its part of
every run with a loser tree (Knuth, TAOCP 5.4.1). Shard boundaries may fall within one URL's
history, so a heavily skewed URL with a billion captures is merged by many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from loadloom.llm.batches import ddl_to_arrow_schema, run_start_mask
from loadloom.operators.skew import lookup
from loadloom.session import parallelism
from loadloom.sources.scratch import stored

SORT_COLUMNS = ("url_key", "timestamp", "record_id", "archive", "offset")

# Groups: host without "www", port, path and query.
_URL_PATTERN = r"^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?(\[[^\]]*\]|[^/?#:]*)(:\d*)?([^?#]*)\??([^#]*)"
_KEY_BATCH_SIZE = 1024


def url_key(url: Column | str) -> Column:
    """Convert a URL to a SURT-style key: ``http://www.a.org:80/X/?b&a#c`` becomes ``org,a)/x?a&b``.

    Values that are not URLs with a host are only lowercased, and null becomes an empty string.
    """
    lower_url = F.lower(F.coalesce(url, F.lit("")))
    host, port, path, query = (
        F.regexp_extract(lower_url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    key = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.regexp_replace(port, "^:(80|443)?$", ""),
        F.lit(")/"),
        F.btrim(path, F.lit("/")),
        F.rtrim(F.concat(F.lit("?"), sorted_query), F.lit("?")),
    )
    return F.when(host == "", lower_url).otherwise(key)


def build_capture_index(captures: DataFrame, shard_rows: int = 200_000) -> DataFrame:
    """Index the captures from :func:`warc.read_captures` by URL key and timestamp.

    Adds ``url_key``, the global ``position`` and the ``capture_no`` within each URL key, both
    1-based, replacing existing columns with those names. Ties are broken by record id, then by
    archive and offset. Duplicate rows are kept. Each task holds about ``shard_rows`` captures.
    """
    keyed = captures.drop("position", "capture_no").withColumn(
        "url_key", url_key("url")
    )
    runs = stored(
        keyed.sortWithinPartitions(*SORT_COLUMNS).select(
            F.struct("*").alias("capture"),
            F.spark_partition_id().alias("run"),
            F.monotonically_increasing_id().alias("place"),
        ),
        "capture-runs",
    )
    num_shards = max(
        parallelism(runs.sparkSession), math.ceil(runs.count() / shard_rows)
    )
    index_fields = [
        StructField(name, LongType()) for name in ("position", "capture_no")
    ]
    merged = stored(
        runs.repartitionByRange(
            num_shards, *(F.col("capture")[name] for name in SORT_COLUMNS)
        )
        .sortWithinPartitions("place")
        .mapInArrow(_merge_shard, StructType([runs.schema["capture"], *index_fields]))
        .withColumn("shard", F.spark_partition_id()),
        "capture-index",
    )
    has_first_key = F.col("capture_no") == F.col("position")
    capture_offset = F.when(has_first_key, F.col("carried")).otherwise(0)
    return lookup(merged, _compute_shard_offsets(merged), ["shard"]).select(
        "capture.*",
        (F.col("position") + F.col("rows_before")).alias("position"),
        (F.col("capture_no") + capture_offset).alias("capture_no"),
    )


def loser_tree_merge(runs: Sequence[Iterable]) -> Iterator:
    """Merge ascending runs of non-None values, using about log2(runs) comparisons per value.

    Each internal node stores the run that lost its comparison, so the winning run's next value is
    only compared with the losers on the path from its leaf to the root.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def compare_runs(left: int, right: int) -> tuple[int, int]:
        left_wins = heads[right] is None or (
            heads[left] is not None and heads[left] <= heads[right]
        )
        return (left, right) if left_wins else (right, left)

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = compare_runs(
            winners[2 * node], winners[2 * node + 1]
        )
    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (winner + num_runs) // 2
        while node:
            winner, losers[node] = compare_runs(winner, losers[node])
            node //= 2


def _merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a shard's sorted runs and number the rows. Each run's rows must arrive contiguously."""
    if not (batch_list := list(batches)):
        return
    shard = pa.concat_batches(batch_list)
    captures = shard["capture"]
    run_boundaries = [
        *np.flatnonzero(run_start_mask(shard["run"].to_numpy())),
        len(shard),
    ]

    def iter_sort_keys(start: int, stop: int) -> Iterator[tuple]:
        for offset in range(start, stop, _KEY_BATCH_SIZE):
            chunk = captures[offset : min(offset + _KEY_BATCH_SIZE, stop)]
            yield from zip(
                *(chunk.field(name).to_pylist() for name in SORT_COLUMNS),
                range(offset, stop),
            )

    row_indices, capture_numbers = [], []
    merged = loser_tree_merge(
        [iter_sort_keys(*bounds) for bounds in pairwise(run_boundaries)]
    )
    for _, url_group in groupby(merged, itemgetter(0)):
        for capture_no, key in enumerate(url_group, 1):
            row_indices.append(key[-1])
            capture_numbers.append(capture_no)
    columns = [
        captures.take(row_indices),
        np.arange(1, len(row_indices) + 1),
        capture_numbers,
    ]
    yield from pa.table(columns, ["capture", "position", "capture_no"]).to_batches(
        10_000
    )


def _compute_shard_offsets(merged: DataFrame) -> DataFrame:
    """For each shard, count the preceding rows and how many of them share its first URL key."""
    key = F.col("capture.url_key")
    shard_stats = merged.groupBy("shard").agg(
        F.count("*"),
        F.md5(F.min(key)),
        F.md5(F.max(key)),
        F.max_by("capture_no", "position"),
    )
    offsets = []
    rows_before = 0
    prev_key = None
    prev_key_rows = 0
    for shard, row_count, first_key, last_key, last_key_rows in sorted(
        shard_stats.collect()
    ):
        capture_offset = prev_key_rows if first_key == prev_key else 0
        offsets.append(
            {"shard": shard, "rows_before": rows_before, "carried": capture_offset}
        )
        rows_before += row_count
        prev_key = last_key
        prev_key_rows = last_key_rows + (capture_offset if last_key == first_key else 0)
    schema = ddl_to_arrow_schema("shard int, rows_before long, carried long")
    return merged.sparkSession.createDataFrame(pa.Table.from_pylist(offsets, schema))
