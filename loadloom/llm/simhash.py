"""Near-duplicate document detection with SimHash (Charikar, 2002).

Fingerprints are deduplicated before comparison, so a text with a billion copies needs only one
search. BK-trees find edges between distinct fingerprints, and connected components form the groups.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loadloom.llm.batches import (
    to_utf8_bytes,
    sizes_to_offsets,
    document_key,
    batched_text_udf,
    segment_indices,
)
from loadloom.llm.bk_trees import find_hamming_edges
from loadloom.llm.components import connected_components
from loadloom.llm.words import SPACE, WHITESPACE, TokenisedTexts
from loadloom.operators.skew import SALT_COL, HotKeys, fits_broadcast
from loadloom.sources.scratch import stored

_SEED = 42
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash: the bits set in over half of the text's XXH64 shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Shingles are space-joined and weighted
    by frequency. A text with fewer than ``shingle_words`` words forms a single shingle. Null texts
    and texts without words have fingerprint 0.
    """
    return batched_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(to_utf8_bytes(text))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tree_size: int = 8192
) -> DataFrame:
    """Group documents whose fingerprints are transitively linked within Hamming distance ``radius``.

    Returns one row per input row, with its ``doc_id``, ``fingerprint``, ``component_id`` (the
    group's minimum id), ``key`` (its :func:`document_key`) and ``first`` (the group's first key).
    Texts without words are duplicates of each other. Rows that share an id are grouped
    independently by text. Null ids sort last, so a group has a null id only if all its rows do.
    Other columns are ignored, and empty input gives empty output. A very long text needs tens of
    times its size in task memory.
    """
    fingerprints = stored(
        docs.select(
            document_key().alias("key"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        ),
        "fingerprints",
    )
    sort_key = F.struct(F.col("key.id").isNull().alias("is_unnamed"), "key")
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("rank")),
        "distinct",
    )
    roots = connected_components(find_hamming_edges(distinct, radius, tree_size))
    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = stored(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint")), "rooted"
    )
    first_keys = stored(
        with_roots.groupBy("root").agg(F.min("rank")["key"].alias("first")), "firsts"
    )
    groups = with_roots.join(first_keys, "root").select("fingerprint", "first")
    hot_keys = HotKeys.of(fingerprints, ["fingerprint"])
    grouped = hot_keys.salted(fingerprints).join(
        hot_keys.replicated(groups).hint("merge"), ["fingerprint", SALT_COL]
    )
    return grouped.select(
        F.col("key.id").alias("doc_id"),
        "fingerprint",
        F.col("first.id").alias("component_id"),
        "key",
        "first",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, unchanged: the one with the lowest ``doc_id``.

    Keys with rows to drop are broadcast when small enough, to avoid shuffling the texts. In that
    case, only rows that repeat both id and text are shuffled for deduplication.
    """
    keys = (
        find_near_duplicates(docs, shingle_words, radius)
        .groupBy("key", "first")
        .count()
    )
    keys = keys.withColumn("stays", F.col("key") == F.col("first"))
    duplicate_keys = stored(
        keys.filter("NOT stays OR count > 1").select("key", "stays"), "surplus"
    )
    join_hint = "broadcast" if fits_broadcast(duplicate_keys.select("key")) else "merge"
    keyed_docs = docs.select(
        document_key().alias("key"), F.struct("*").alias("document")
    )
    deduplicated = keyed_docs.join(duplicate_keys.hint(join_hint), "key", "left_anti")
    if not (repeated_keys := duplicate_keys.filter("stays")).isEmpty():
        exact_duplicates = keyed_docs.join(
            repeated_keys.hint(join_hint), "key", "left_semi"
        )
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates(["key"]))
    return deduplicated.select("document.*")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = TokenisedTexts.of(texts.to_pylist(), WHITESPACE)
    shingle_counts = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    text_ids, positions = segment_indices(shingle_counts)
    shingle_starts = words.bounds[text_ids] + positions
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, words.bounds[text_ids + 1]
    )
    # Normalise to exactly one space after each word, so every shingle is a contiguous slice.
    data = np.frombuffer(words.data, np.uint8)
    keep_mask = data != SPACE
    keep_mask[words.ends] = True
    normalised = data[keep_mask].tobytes()
    offsets = sizes_to_offsets(words.ends - words.starts + 1)
    spans = zip(
        memoryview(offsets[shingle_starts]), memoryview(offsets[shingle_ends] - 1)
    )
    digests = (xxh64_intdigest(normalised[start:end], _SEED) for start, end in spans)
    hashes = np.fromiter(digests, "<u8", len(text_ids))
    # A histogram per byte takes 8 passes, whereas counting each bit would take 64.
    bin_offsets = text_ids * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
