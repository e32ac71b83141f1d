"""Cluster documents by the Jaccard similarity of their word shingles, with no false negatives.

Text is tokenised on ASCII whitespace, with A-Z lower-cased, and each shingle is hashed to 64 bits.
Two cheap steps run before the similarity join. Documents with too many unique shingles to reach
the threshold are pruned, which usually takes only a sample of their shingles. Identical shingle
sets are then deduplicated.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from loadloom.llm.adaptive_prefixes import PrefixJoin
from loadloom.llm.batches import (
    to_utf8_bytes,
    document_key,
    run_start_mask,
    batched_text_udf,
)
from loadloom.llm.components import connected_components
from loadloom.llm.joins import salted_join
from loadloom.llm.words import WHITESPACE, TokenisedTexts, ngram_hashes, mix64
from loadloom.operators.skew import lookup
from loadloom.sources.scratch import ScratchTable, stored

_SET_SUMMARY_DDL = "struct<size: long, digest: binary, witnesses: array<long>>"


def shingle_set(text: Column | str, shingle_words: int = 5) -> Column:
    """Return the hashes of a text's distinct shingles.

    A text shorter than ``shingle_words`` yields one shingle, and a text without words yields none.
    """
    shingle_udf = batched_text_udf(
        partial(_shingle_token_lists, shingle_words=shingle_words), "array<long>"
    )
    return shingle_udf(to_utf8_bytes(text))


def group_by_jaccard(
    docs: DataFrame, shingle_words: int = 5, join: PrefixJoin = PrefixJoin()
) -> DataFrame:
    """Group rows of ``doc_id`` and ``text`` into connected components of similar documents.

    Returns one row per input row, with its ``doc_id`` and ``n_shingles``, the minimum id in its
    group as ``component_id``, and the group size as ``n_documents``. The similarity threshold is
    inclusive. Null texts and texts without words never match. Rows with a duplicate id are compared
    independently, and ``component_id`` is null only if every id in the group is null. Other columns
    are ignored, and empty input gives empty output. A very long text needs tens of times its size
    in memory in a single task.
    """
    summaries = _build_set_summaries(docs, shingle_words, join)
    candidates = summaries.filter("may_link")
    first_row = F.min(F.struct("id", "key")).alias("first")
    distinct_sets = stored(
        candidates.groupBy("digest").agg(first_row).select("digest", "first.*"),
        "distinct",
    )
    texts = docs.select(document_key().alias("key"), "text")
    texts = lookup(
        texts, distinct_sets.select("key", "id"), ["key"], "inner"
    ).dropDuplicates(["id"])
    shingle_sets = stored(
        texts.select("id", shingle_set("text", shingle_words).alias("tokens")), "sets"
    )

    components = connected_components(
        join.links(shingle_sets).selectExpr("id AS a", "other AS b")
    )
    digest_roots = distinct_sets.join(components.toDF("id", "root"), "id", "left")
    digest_roots = digest_roots.select("digest", F.coalesce("root", "id").alias("root"))
    output_cols = (F.col("key.id").alias("doc_id"), F.col("size").alias("n_shingles"))
    members = stored(
        salted_join(candidates, digest_roots, ["digest"]).select(*output_cols, "root"),
        "members",
    )
    groups = members.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("n_documents")
    )
    singletons = summaries.filter("NOT may_link").select(
        *output_cols, "key.id", F.lit(1)
    )
    return salted_join(members, groups, ["root"]).drop("root").union(singletons)


def _build_set_summaries(
    docs: DataFrame, shingle_words: int, join: PrefixJoin
) -> DataFrame:
    """Return each row's ``key``, surrogate ``id``, set ``size`` and ``digest``, and ``may_link``.

    Pruning uses the ``witnesses`` column, a corpus-wide sample of all shingles in one hash range.
    The sampling rate is twice the fraction of a set that may be missing from a matching set.
    """
    share = min(2 * (100 - join.percent), 100) / 100
    summary_udf = batched_text_udf(
        partial(_summarise_batch, shingle_words=shingle_words, share=share),
        _SET_SUMMARY_DDL,
    )
    summaries = docs.select(
        document_key().alias("key"), summary_udf(to_utf8_bytes("text")).alias("outline")
    )
    summaries = summaries.select(
        "key", F.monotonically_increasing_id().alias("id"), "outline.*"
    )
    with ScratchTable(docs.sparkSession, "witnesses") as table:
        summaries = table.replace(summaries)
        unshared_counts = (
            summaries.select("id", F.explode("witnesses").alias("token"))
            .groupBy("token")
            .agg(F.count("*").alias("count"), F.min("id").alias("id"))
            .filter(F.col("count") == 1)
            .groupBy("id")
            .agg(F.count("*").alias("unshared"))
        )
        size = F.col("size")
        may_link = (size > 0) & (
            size - F.nvl("unshared", F.lit(0)) >= join.least_overlap(size)
        )
        flagged = summaries.join(unshared_counts, "id", "left").withColumn(
            "may_link", may_link
        )
        return stored(
            flagged.select("key", "id", "size", "digest", "may_link"), "outlines"
        )


def _iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order."""
    words = TokenisedTexts.of(texts.to_pylist(), WHITESPACE)
    # Add the length so that words differing only in trailing NUL characters hash differently.
    hashes = mix64(words.hashes() + (words.ends - words.starts).astype(np.uint64))
    shingles = mix64(ngram_hashes(hashes, shingle_words))
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < shingle_words:
            yield mix64(ngram_hashes(hashes[start:end], end - start))
        else:
            sorted_shingles = np.sort(shingles[start : end - shingle_words + 1])
            yield sorted_shingles[run_start_mask(sorted_shingles)]


def _shingle_token_lists(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    return [
        tokens.view(np.int64) for tokens in _iter_shingle_sets(texts, shingle_words)
    ]


def _summarise_batch(texts: pa.Array, shingle_words: int, share: float) -> list[tuple]:
    hash_cutoff = np.uint64(min(int(share * 2**64), 2**64 - 1))
    return [
        (
            len(tokens),
            xxh3_128_digest(tokens),
            tokens[: tokens.searchsorted(hash_cutoff)].view(np.int64),
        )
        for tokens in _iter_shingle_sets(texts, shingle_words)
    ]
