"""Find word pairs at edit distance 1 using variable-length grams (Li et al., 2007).

A frequent gram has a long posting list and low selectivity, so the dictionary extends it one
character at a time until it is rare. A gram's end therefore depends only on its own characters, and
an edit *affects* only the grams it overlaps: a word one edit away contains all the others, in place.

A single edit cannot affect two non-overlapping grams, so each word probes the posting lists of only
the cheapest such pair. A bit signature then shows which of the word's other grams each candidate
contains. Candidates missing more grams than one edit can affect are pruned; the rest are verified.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from loadloom.llm.batches import batched_text_udf
from loadloom.llm.joins import salted_join
from loadloom.session import parallelism
from loadloom.sources.scratch import ScratchTable, stored

_ENTRY_DDL = "struct<lists: array<long>, held: long, walked: array<long>, wanted: long, affected: int>"
_SIGNATURE_BITS = 63

Span = tuple[int, int]


@dataclass(frozen=True)
class GramDictionary:
    """Counts of the ``frequent`` grams, which get extended. All other grams are implicit."""

    frequent: dict[str, int]
    shortest: int = 2
    longest: int = 6

    @classmethod
    def of(
        cls,
        words: DataFrame,
        shortest: int = 2,
        longest: int = 6,
        prune_threshold: int = 200,
        max_grams: int = 1 << 17,
    ) -> GramDictionary:
        """Count the grams of every ``word``, and prune those seen at most ``prune_threshold`` times.

        The dictionary is sent to every task, so only the ``max_grams`` most frequent are extended.
        Like the other settings, this affects posting list lengths but never the results.
        """
        if not 1 <= shortest < longest:
            raise ValueError("shortest must be at least 1, and less than longest")
        substrings = F.regexp_extract_all(
            "word", F.lit(f"(?s)(?=(.{{{shortest},{longest - 1}}}))")
        )
        substring_counts = (
            words.select(F.explode(substrings).alias("path")).groupBy("path").count()
        )
        lengths = F.explode(F.sequence(F.lit(shortest), F.length("path")))
        gram_counts = (
            substring_counts.withColumn("length", lengths)
            .groupBy(F.left("path", "length").alias("gram"))
            .agg(F.sum("count").alias("count"))
            .filter(F.col("count") > prune_threshold)
            .orderBy(F.desc("count"), "gram")
        )
        return cls(dict(gram_counts.take(max_grams)), shortest, longest)

    def spans(self, word: str, length: int) -> list[Span]:
        """Return the word's gram spans for comparisons where the longer word has the given ``length``.

        Grams are capped at half that length, so no single edit can affect them all. A gram that
        contains a later gram is omitted.
        """
        max_size = min(self.longest, length // 2)
        min_size, spans = min(self.shortest, max_size), []
        for start in range(len(word) - min_size + 1):
            end = start + min_size
            while (
                end <= len(word)
                and end - start < max_size
                and word[start:end] in self.frequent
            ):
                end += 1
            if end <= len(word):
                while spans and spans[-1][1] >= end:
                    spans.pop()
                spans.append((start, end))
        return spans

    def entry(self, word: str) -> tuple[list[int], int, list[int], int, int]:
        """Build a word's index entry and its query for words of equal length or one shorter.

        Returns the ids of the posting lists it is indexed in, their signature, the ids of the lists
        to probe, the query signature, and the maximum number of query grams one edit can affect.
        """
        length = len(word)
        query_spans = self.spans(word, len(word))
        has_same_gram_cap = length % 2 == 0 or length // 2 >= self.longest
        index_spans = (
            query_spans
            if has_same_gram_cap
            else sorted({*query_spans, *self.spans(word, length + 1)})
        )
        left, right = self._cheapest_apart(word, query_spans)
        # A deletion that leaves only the right gram intact shifts it left by one position.
        probes = [
            (left, length),
            (left, length - 1),
            (right, length),
            (right, length - 1, 1),
        ]
        return (
            [_posting_list_id(word, span, length) for span in index_spans],
            _compute_signature(word, index_spans),
            [_posting_list_id(word, *probe) for probe in probes],
            _compute_signature(word, query_spans),
            max_grams_per_edit(query_spans),
        )

    def entries(self, words: pa.Array) -> list[tuple]:
        return [self.entry(word) for word in words.to_pylist()]

    def _cheapest_apart(self, word: str, spans: list[Span]) -> tuple[Span, Span]:
        """Return the two non-overlapping grams with the shortest estimated posting lists."""
        costs = [
            self.frequent.get(word[start:end], 0) + start - end for start, end in spans
        ]
        running_min = list(accumulate(zip(costs, spans), min))
        num_preceding = 0
        pairs = []
        for cost, right in zip(costs, spans):
            while spans[num_preceding][1] <= right[0]:
                num_preceding += 1
            if num_preceding:
                left_cost, left = running_min[num_preceding - 1]
                pairs.append((left_cost + cost, left, right))
        return min(pairs)[1:]


def max_grams_per_edit(spans: list[Span]) -> int:
    """Return the maximum overlap of the sorted ``spans``, i.e. how many grams one edit can affect."""
    first, max_overlap = 0, 0
    for last, (start, _) in enumerate(spans):
        while spans[first][1] <= start:
            first += 1
        max_overlap = max(max_overlap, last - first + 1)
    return max_overlap


def find_single_edit_pairs(
    words: DataFrame, dictionary: GramDictionary | None = None
) -> DataFrame:
    """Find pairs of rows whose ``word`` differs by one inserted, deleted or substituted code point.

    Words must be distinct. Each pair is returned once, with columns ``word``, ``n``, ``other`` and
    ``other_n``. Null words and words shorter than two code points are ignored.
    """
    spark, word = words.sparkSession, F.col("word")
    words = words.select("word", "n").filter(F.length(word) >= 2)
    entry_udf = batched_text_udf(
        (dictionary or GramDictionary.of(words)).entries, _ENTRY_DDL
    )
    with ScratchTable(spark, "gram-index") as table:
        entries = words.repartition(parallelism(spark), "word").withColumn(
            "entry", entry_udf(word)
        )
        index = table.replace(entries.select("word", "n", "entry.*"))
        postings = index.selectExpr(
            "explode(lists) AS list", "word AS other", "n AS other_n", "held"
        )
        probes = index.selectExpr(
            "explode(walked) AS list", "word", "n", "wanted", "affected"
        )
        missing_bits = F.bit_count(F.col("wanted").bitwiseAND(F.bitwise_not("held")))
        is_canonical_order = (word < F.col("other")) | (
            F.length("other") < F.length(word)
        )
        is_single_edit = F.when(
            (missing_bits <= F.col("affected")) & is_canonical_order,
            F.levenshtein(word, "other", threshold=1) == 1,
        )
        pairs = salted_join(probes, postings, ["list"]).filter(is_single_edit)
        return stored(
            pairs.select("word", "n", "other", "other_n").distinct(), "near-words"
        )


def _posting_list_id(word: str, span: Span, length: int, shift: int = 0) -> int:
    """Hash a gram, its position and the word ``length`` into a posting list id."""
    start, end = span
    return (
        xxh3_64_intdigest(word[start:end].encode(), (length << 32) + start - shift) >> 1
    )


def _compute_signature(word: str, spans: list[Span]) -> int:
    grams = (word[start:end].encode() for start, end in spans)
    return sum({1 << xxh3_64_intdigest(gram) % _SIGNATURE_BITS for gram in grams})
