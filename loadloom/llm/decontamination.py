"""Detect benchmark passages in training documents by winnowing (Schleimer et al., 2003).

Both sides hash every k-word n-gram and keep the minimum hash in each sliding window of w n-grams.
A shared passage of k + w - 1 words contains a full window, so both sides select the same
fingerprint and no match of that length is missed. The documents are joined with the benchmark's
distinct fingerprints. Each hit is then expanded to all full-length passages containing it, and
these are joined on a 128-bit digest. A phrase common to many items and documents therefore adds a
few rows for each of them, rather than one row per pair.

Words are delimited by non-alphanumeric ASCII characters, and A-Z is lowercased.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from loadloom.llm.batches import (
    to_utf8_bytes,
    to_list_array,
    document_key,
    run_start_mask,
    batched_text_udf,
)
from loadloom.llm.words import (
    NOT_ALPHANUMERIC,
    TokenisedTexts,
    ngram_hashes,
    sliding_window_min,
)
from loadloom.operators.skew import lookup
from loadloom.sources.scratch import stored

# A match needs `length` consecutive words of an item; `sure` is its winnowing guarantee threshold.
_ITEM_DDL = (
    "struct<length: int, sure: int, fingerprints: array<long>, digests: array<binary>>"
)
_PASSAGES_DDL = "array<struct<digest: binary, length: int, starts: array<long>>>"
_OVERLAP_DDL = (
    "struct<n_words: long, n_hit: long, spans: array<struct<start: long, end: long>>>"
)


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, words_per_hit: int = 20
) -> DataFrame:
    """Compare each row of ``doc_id`` and ``text`` with the benchmark's ``item_id`` and ``text``.

    A document word is matched if it is part of an occurrence of ``window`` consecutive words of an
    item, or of a whole item if that is shorter. Returns one row per input row: the original columns
    as a ``document`` struct, ``n_words``, the matched word count ``n_hit``, the distinct matching
    ``item_ids`` as sorted strings, the matched ``spans`` as end-exclusive word offsets, and a
    ``contaminated`` flag, set when at least 1 / ``words_per_hit`` of the words are matched.

    A null text has no words. Rows with null or duplicate ids are each evaluated on their own text.
    Items without words match nothing. Items with a null id still match but are omitted from
    ``item_ids``. An empty benchmark matches nothing. A very long text is processed by a single task
    and needs tens of times its size in memory.
    """
    item = batched_text_udf(partial(_fingerprint_items, window=window), _ITEM_DDL)(
        to_utf8_bytes("text")
    ).alias("item")
    items = benchmark.select(F.col("item_id").cast("string"), item).select(
        "item_id", "item.*"
    )
    items = stored(items.filter(F.col("length") > 0), "items")
    guarantees = [row.sure for row in items.select("sure").distinct().collect()]
    winnow_udf = batched_text_udf(
        partial(_winnow_texts, guarantees=guarantees or [window]), "array<long>"
    )
    keyed = docs.select(document_key().alias("key"), F.struct("*").alias("document"))
    text = to_utf8_bytes("document.text")

    fingerprints = keyed.select("key", F.explode(winnow_udf(text)).alias("fingerprint"))
    hits = lookup(
        fingerprints,
        _build_inverted_index(items, "fingerprint", "length"),
        ["fingerprint"],
        "inner",
    )
    hits = hits.groupBy("key").agg(
        F.collect_set(F.struct("fingerprint", "lengths")).alias("hits")
    )
    candidates_udf = batched_text_udf(
        partial(_extract_candidate_passages, window=window), _PASSAGES_DDL
    )
    candidates = F.inline(candidates_udf(text, "hits"))
    passages = lookup(keyed, stored(hits, "hits"), ["key"], "inner").select(
        "key", candidates
    )
    matches = lookup(
        passages, _build_inverted_index(items, "digest", "item_id"), ["digest"], "inner"
    )
    matches = matches.groupBy("key").agg(
        F.collect_set(F.struct("length", "starts")).alias("passages"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )

    overlap = batched_text_udf(_compute_overlaps, _OVERLAP_DDL)(text, "passages")
    docs_with_overlap = lookup(keyed, stored(matches, "shared"), ["key"]).withColumn(
        "overlap", overlap
    )
    n_words = F.col("overlap.n_words")
    n_hit = F.col("overlap.n_hit")
    return docs_with_overlap.select(
        "document",
        n_words,
        n_hit,
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        "overlap.spans",
        ((n_hit > 0) & (n_hit * words_per_hit >= n_words)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, words_per_hit: int = 20
) -> DataFrame:
    """Drop the rows flagged by :func:`compute_benchmark_overlap` and return the rest unchanged."""
    overlap = compute_benchmark_overlap(docs, benchmark, window, words_per_hit)
    return overlap.filter(~F.col("contaminated")).select("document.*")


def _build_inverted_index(items: DataFrame, key: str, value: str) -> DataFrame:
    """Map each distinct item fingerprint or digest to the set of its ``value`` column values."""
    entries = items.select(F.explode(f"{key}s").alias(key), value)
    return stored(
        entries.groupBy(key).agg(F.collect_set(value).alias(f"{value}s")), f"{key}s"
    )


def _guarantee_threshold(length: int, window: int) -> int:
    """Round short lengths down to a power of two, as each threshold costs a winnowing pass."""
    return window if length >= window else 1 << length.bit_length() - 1


def _ngram_size(guarantee: int) -> int:
    """Choose k for a guarantee: large enough to be selective, small enough to allow winnowing."""
    return math.ceil(0.6 * guarantee)


def _hash_ngrams(hashes: np.ndarray, guarantee: int) -> np.ndarray:
    return ngram_hashes(hashes, _ngram_size(guarantee)).view(np.int64)


def _hash_passage(words: list[bytes], start: int, length: int) -> bytes:
    return xxh3_128_digest(b" ".join(words[start : start + length]))


def _tokenise(texts: pa.Array) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Return an iterator over each text's words and their hashes."""
    tokenised = TokenisedTexts.of(texts.to_pylist(), NOT_ALPHANUMERIC)
    return zip(
        map(tokenised.of_text, range(len(texts))),
        np.split(tokenised.hashes(), tokenised.bounds[1:-1]),
    )


def _fingerprint_items(texts: pa.Array, window: int) -> list[tuple]:
    items = []
    for words, hashes in _tokenise(texts):
        length = min(window, len(words))
        guarantee = _guarantee_threshold(max(length, 1), window)
        min_hashes = sliding_window_min(
            _hash_ngrams(hashes, guarantee), guarantee - _ngram_size(guarantee) + 1
        )
        digests = [
            _hash_passage(words, start, length)
            for start in range(len(words) - length + 1)
        ]
        items.append((length, guarantee, np.unique(min_hashes), digests))
    return items


def _winnow_texts(texts: pa.Array, guarantees: Sequence[int]) -> pa.ListArray:
    """Winnow all texts at once. Windows spanning two texts only add harmless extra fingerprints."""
    tokenised = TokenisedTexts.of(texts.to_pylist(), NOT_ALPHANUMERIC)
    hashes = tokenised.hashes()
    all_text_indices = tokenised.owners
    selected = []
    for guarantee in guarantees:
        min_hashes = sliding_window_min(
            _hash_ngrams(hashes, guarantee), guarantee - _ngram_size(guarantee) + 1
        )
        text_indices = all_text_indices[: len(min_hashes)]
        is_run_start = run_start_mask(min_hashes) | run_start_mask(text_indices)
        selected.append((min_hashes[is_run_start], text_indices[is_run_start]))
    fingerprints, text_indices = map(np.concatenate, zip(*selected))
    order = np.argsort(text_indices, kind="stable")
    return to_list_array(fingerprints[order], text_indices[order], len(texts))


def _extract_candidate_passages(
    texts: pa.Array, hits: pa.Array, window: int
) -> list[list[tuple]]:
    """Return each text's distinct passages that contain a hit, with their start offsets."""
    candidates = []
    for (words, hashes), text_hits in zip(_tokenise(texts), hits.to_pylist()):
        fingerprints_by_length, starts_by_passage = defaultdict(list), defaultdict(list)
        for hit in text_hits:
            for length in hit["lengths"]:
                fingerprints_by_length[length].append(hit["fingerprint"])
        for length, fingerprints in fingerprints_by_length.items():
            guarantee = _guarantee_threshold(length, window)
            hit_offsets = np.flatnonzero(
                np.isin(_hash_ngrams(hashes, guarantee), fingerprints)
            )
            starts = np.unique(
                hit_offsets[:, None] - np.arange(length - _ngram_size(guarantee) + 1)
            )
            for start in starts[
                (starts >= 0) & (starts <= len(words) - length)
            ].tolist():
                starts_by_passage[_hash_passage(words, start, length), length].append(
                    start
                )
        candidates.append(
            [(*passage, starts) for passage, starts in starts_by_passage.items()]
        )
    return candidates


def _compute_overlaps(texts: pa.Array, passages: pa.Array) -> list[tuple]:
    word_counts = TokenisedTexts.of(texts.to_pylist(), NOT_ALPHANUMERIC).counts.tolist()
    results = [(count, 0, []) for count in word_counts]
    for row in np.flatnonzero(passages.is_valid()):
        is_matched = np.zeros(word_counts[row], bool)
        for passage in passages[row].as_py():
            for start in passage["starts"]:
                is_matched[start : start + passage["length"]] = True
        spans = np.flatnonzero(
            np.diff(is_matched, prepend=False, append=False)
        ).reshape(-1, 2)
        results[row] = (
            word_counts[row],
            int(is_matched.sum()),
            list(map(tuple, spans.tolist())),
        )
    return results
