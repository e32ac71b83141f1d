"""Exact substring deduplication: remove every long byte string that is repeated in a corpus.

An index of the whole corpus would not fit in one task, so the corpus is sharded such that
identical strings are co-located:

1. A *window* is a substring of the minimum match length. Its *anchor* is its minimizer, the
   smallest hash of its n-grams, so identical windows have the same anchor. Consecutive windows
   with the same anchor form a *segment* (``piece`` in column names).
2. Segments whose anchor occurs only once can't be duplicates and are filtered out before their
   text is shuffled. Identical segments are deduplicated.
3. Segments are grouped by anchor into shards, and each is matched against its shard's run-length
   BWT index, excluding self-matches unless it occurs more than once. Long matches from its
   matching statistics are joined back to every occurrence of the segment.
4. A skewed anchor with too many distinct segments, such as a common phrase in many different
   contexts, would overflow its shard. Its segments are reprocessed with longer anchors. This
   terminates because an anchor that covers the whole window has only one segment.

Segments are treated as identical if their anchors and 64-bit digests match. Full texts are shuffled
only once, into buckets by key; the segments to extract and spans to remove are joined to them there.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from loadloom.llm.batches import (
    KEY_DDL,
    ddl_to_arrow_schema,
    to_utf8_bytes,
    document_key,
    run_start_mask,
    slice_by_bytes,
    batched_text_udf,
    segment_indices,
)
from loadloom.llm.joins import persist_bucketed
from loadloom.llm.run_index import MAX_BYTES, RunLengthBWTIndex
from loadloom.llm.words import ngram_hashes, mix64, sliding_window_min
from loadloom.session import parallelism
from loadloom.sources.scratch import stored

# Anchor length for each successive pass, as a fraction of the window size.
_ANCHOR_SIZE_RATIOS = (0.16, 0.76, 0.97, 1.0)
# Target shard size, small enough for the shard's arrays to fit in the CPU cache.
_SHARD_BYTES = 96 << 10
_WINDOW_BATCH_SIZE = 64 << 10
_SEGMENTS_DDL = f"key {KEY_DDL}, copies int, anchor long, digest long, start int, end int, echoes int"
_MATCHES_DDL = f"key {KEY_DDL}, start int, end int"
_REMOVAL_RESULT_DDL = (
    "struct<kept: binary, removed: array<struct<start: long, end: long>>>"
)


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 400, anchor_load: int = 1 << 20
) -> DataFrame:
    """Remove from each ``text`` every substring of at least ``min_bytes`` that occurs more than once.

    All occurrences are removed, including those within one document, overlapping or not. Matches
    never cross document boundaries and are computed on the original input. Returns one row per
    input row: ``doc_id``, ``n_bytes`` of the UTF-8 text, the ``kept`` bytes, and the maximal
    ``removed`` spans (end-exclusive). A span may split a multi-byte character, so ``kept`` is binary.

    Null text is treated as empty. Rows with null or duplicate ids are separate documents, so a
    duplicated row counts as duplicate text. ``anchor_load`` caps the segment bytes per anchor in a
    shard; it affects performance, never the result. Extra columns are ignored, and empty input
    returns no rows. Very long texts are processed in chunks, so a task needs only a few times the
    text's size in memory.
    """
    if min_bytes < 1 or max(anchor_load, 2 * min_bytes + 2) > MAX_BYTES - _SHARD_BYTES:
        raise ValueError(
            "min_bytes must be positive, and it and anchor_load must fit one index"
        )
    texts = docs.select(
        document_key().alias("key"), to_utf8_bytes("text").alias("data")
    )
    texts = persist_bucketed(texts, "key", F.length("data"), "texts")
    anchor_sizes = sorted(
        {max(1, round(ratio * min_bytes)) for ratio in _ANCHOR_SIZE_RATIOS}
    )
    matches_df = _find_duplicate_spans(
        texts.withColumn("copies", F.lit(1)), min_bytes, anchor_sizes, anchor_load
    )
    spans_df = matches_df.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    removal_result = batched_text_udf(_remove_spans, _REMOVAL_RESULT_DDL)(
        "data", "spans"
    )
    return (
        texts.join(stored(spans_df, "repeats").hint("shuffle_hash"), "key", "left")
        .select(
            "key",
            F.length("data").cast("long").alias("n_bytes"),
            removal_result.alias("rest"),
        )
        .select(F.col("key.id").alias("doc_id"), "n_bytes", "rest.*")
    )


def _find_duplicate_spans(
    texts: DataFrame, window: int, anchor_sizes: Sequence[int], load: int
) -> DataFrame:
    """Return duplicate spans by ``key``, counting each row's ``data`` as occurring ``copies`` times."""
    schema = ddl_to_arrow_schema(_SEGMENTS_DDL)
    segment_texts = partial(
        _segment_texts, window=window, anchor_bytes=anchor_sizes[0], schema=schema
    )
    segments_df = stored(texts.mapInArrow(segment_texts, _SEGMENTS_DDL), "cuts")
    anchor_count = F.sum(F.col("copies") + F.col("echoes")).alias("n")
    repeated_anchors_df = stored(
        segments_df.groupBy("anchor").agg(anchor_count).filter(F.col("n") > 1),
        "anchors",
    )
    segment_key = F.struct(F.col("anchor").alias("id"), "digest").alias("piece")
    candidates_df = segments_df.join(repeated_anchors_df, "anchor", "left_semi")
    occurrences_df = stored(
        candidates_df.select(segment_key, "key", "start", "end", "copies"), "places"
    )
    matches_df = _find_segment_matches(
        _deduplicate_segments(texts, occurrences_df), window, anchor_sizes[1:], load
    )
    return occurrences_df.join(
        matches_df.toDF("piece", "first", "last"), "piece"
    ).select(
        "key",
        (F.col("start") + F.col("first")).alias("start"),
        (F.col("start") + F.col("last")).alias("end"),
    )


def _deduplicate_segments(texts: DataFrame, occurrences_df: DataFrame) -> DataFrame:
    """Extract each distinct segment from one of its occurrences, keyed by anchor and digest."""
    spans_df = (
        occurrences_df.groupBy("piece")
        .agg(
            F.min(F.struct("key", "start", "end")).alias("place"),
            F.least(F.sum("copies"), F.lit(2)).cast("int").alias("copies"),
        )
        .groupBy(F.col("place.key").alias("key"))
        .agg(
            F.collect_list(
                F.struct("place.start", "place.end", "piece", "copies")
            ).alias("spans")
        )
    )
    segment_data = batched_text_udf(_extract_spans, "array<binary>")("data", "spans")
    return stored(
        texts.join(spans_df.hint("shuffle_hash"), "key")
        .dropDuplicates(["key"])
        .select("spans", segment_data.alias("data"))
        .select(F.inline(F.arrays_zip("spans", "data")))
        .select(F.col("spans.piece").alias("key"), "data", "spans.copies"),
        "pieces",
    )


def _find_segment_matches(
    segments_df: DataFrame, window: int, longer_anchor_sizes: Sequence[int], load: int
) -> DataFrame:
    """Find duplicate spans in distinct segments by shard, retrying skewed anchors at a longer size."""
    anchored_df = segments_df.withColumn("anchor", F.col("key.id"))
    total_bytes = F.sum(F.length("data") + 1).alias("size")
    skewed_anchors_df = stored(
        anchored_df.groupBy("anchor").agg(total_bytes).filter(F.col("size") > load),
        "crowded",
    )
    if not longer_anchor_sizes or skewed_anchors_df.isEmpty():
        return _find_shard_matches(anchored_df, window)
    overflow_df = stored(
        anchored_df.join(skewed_anchors_df, "anchor", "left_semi").drop("anchor"),
        "overflow",
    )
    matches_df = _find_shard_matches(
        anchored_df.join(skewed_anchors_df, "anchor", "left_anti"), window
    )
    return matches_df.unionByName(
        _find_duplicate_spans(overflow_df, window, longer_anchor_sizes, load)
    )


def _find_shard_matches(segments_df: DataFrame, window: int) -> DataFrame:
    search_shards = partial(
        _search_shards, window=window, schema=ddl_to_arrow_schema(_MATCHES_DDL)
    )
    partitioned_df = segments_df.repartition(
        parallelism(segments_df.sparkSession), "anchor"
    )
    return partitioned_df.sortWithinPartitions("anchor").mapInArrow(
        search_shards, _MATCHES_DDL
    )


def _segment_texts(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["data"])
    ):
        chunk_segments = [
            (row, _cut(data, start, window, anchor_bytes))
            for row, data in enumerate(texts["data"].to_pylist())
            for start in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE)
        ]
        if chunk_segments:
            row_indices = np.concatenate(
                [np.full(segments.shape[1], row) for row, segments in chunk_segments]
            )
            columns = np.hstack([segments for _, segments in chunk_segments])
            source_rows = texts.select(["key", "copies"]).take(row_indices)
            yield pa.record_batch([*source_rows.columns, *columns], schema.names).cast(
                schema
            )


def _cut(data: bytes, offset: int, window: int, anchor_bytes: int) -> np.ndarray:
    """Segment one chunk of a text, returning anchors, digests, starts, ends and repeat flags.

    The flag (the ``echoes`` column) is set if the anchor occurs more than once in the chunk. A
    segment can only contain a duplicate within itself if it is set.
    """
    chunk = np.frombuffer(data, np.uint8)[
        offset : offset + _WINDOW_BATCH_SIZE + window - 1
    ]
    ngrams_per_window = window - anchor_bytes + 1
    hashes = mix64(ngram_hashes(chunk.astype(np.uint64), anchor_bytes)).view(np.int64)
    minimizers = sliding_window_min(hashes, ngrams_per_window)
    local_starts = np.flatnonzero(run_start_mask(minimizers))
    # In periodic text one anchor can run indefinitely, so split long runs to bound segment length.
    run_idx, split_idx = segment_indices(
        (np.diff(local_starts, append=len(minimizers)) - 1) // ngrams_per_window + 1
    )
    local_starts = local_starts[run_idx] + split_idx * ngrams_per_window
    anchors = minimizers[local_starts]
    starts = local_starts + offset
    ends = np.append(starts[1:], offset + len(minimizers)) + window - 1
    digests = [
        xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    sorted_hashes = np.sort(hashes[hashes <= anchors.max()])
    is_repeated = (
        sorted_hashes.searchsorted(anchors, "right")
        - sorted_hashes.searchsorted(anchors)
        > 1
    )
    return np.array(
        [
            anchors,
            np.array(digests, np.uint64).view(np.int64),
            starts,
            ends,
            is_repeated,
        ]
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for shard in _group_into_shards(batches):
        texts = [segment["data"] for segment in shard]
        self_indices = np.where(
            [segment["copies"] > 1 for segment in shard], -1, np.arange(len(shard))
        )
        rows, starts, ends = RunLengthBWTIndex.of(texts).long_matches(
            texts, self_indices, window
        )
        keys = [shard[row]["key"] for row in rows]
        yield pa.record_batch(
            {"key": keys, "start": starts, "end": ends}, schema=schema
        )


def _group_into_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Pack segments sorted by anchor into shards, never splitting an anchor across shards."""
    segments = (
        segment
        for batch in batches
        for row_slice in slice_by_bytes(batch["data"])
        for segment in batch[row_slice].to_pylist()
    )
    shard, shard_bytes = [], 0
    for _, anchor_group in groupby(segments, lambda segment: segment["anchor"]):
        if shard_bytes >= _SHARD_BYTES:
            yield shard
            shard, shard_bytes = [], 0
        for segment in anchor_group:
            shard.append(segment)
            shard_bytes += len(segment["data"]) + 1
    if shard:
        yield shard


def _extract_spans(texts: pa.Array, spans: pa.Array) -> list[list[bytes]]:
    return [
        [data[start:end] for start, end in _spans_to_tuples(text_spans)]
        for data, text_spans in zip(texts.to_pylist(), spans)
    ]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list[tuple]:
    results = []
    for data, text_spans in zip(texts.to_pylist(), spans):
        kept_parts, removed_spans, cursor = [], [], 0
        for start, end in sorted(_spans_to_tuples(text_spans)):
            if removed_spans and start <= cursor:
                start = removed_spans.pop()[0]
            else:
                kept_parts.append(data[cursor:start])
            cursor = max(cursor, end)
            removed_spans.append((start, cursor))
        results.append((b"".join([*kept_parts, data[cursor:]]), removed_spans))
    return results


def _spans_to_tuples(spans: pa.ListScalar) -> list[tuple[int, int]]:
    if not spans.is_valid:
        return []
    return list(
        zip(
            *(spans.values.field(name).to_numpy().tolist() for name in ("start", "end"))
        )
    )
