"""Jaccard self-join of token sets using adaptive prefix filtering (Wang, Li and Feng, 2012).

With tokens sorted by ascending frequency, two sets with an overlap of o share at least m tokens in
the prefixes that omit their last o - m. Requiring more prefix *matches* means longer prefixes and
more postings to scan, but fewer candidate pairs to verify. Each set uses the match count with the
lowest estimated cost for its posting lists.

Each set probes only sets no larger than itself. The overlap must cover a larger fraction of the
smaller set, so index prefixes are shorter than probe prefixes.

Only connectivity matters, so pairs within a known connected component are never generated. Sets in
long posting lists are first compared with the list's most central set (its hub), so thousands of
near duplicates cost one comparison each. As with any prefix filter, dissimilar sets that share
their rarest tokens are still compared pairwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.llm.components import connected_components
from loadloom.llm.joins import salted_join
from loadloom.operators.skew import HotKeys, lookup
from loadloom.sources.scratch import stored

# Verifying a set of this many tokens costs about as much as scanning one posting list entry.
_TOKENS_PER_ENTRY = 8
_POSTING_LIST_KEYS = ["token", "level", "other_group", "other_size"]


@dataclass(frozen=True)
class PrefixJoin:
    """Self-join that links sets with a Jaccard similarity of at least ``percent`` percent.

    ``most_matches`` caps the required number of prefix matches, and ``crowd`` is the minimum
    posting list length for hub pairing. Both affect only performance. The input must be a
    materialized DataFrame with a unique ``id`` and a non-empty array of distinct ``tokens``.
    """

    percent: int = 80
    most_matches: int = 4
    crowd: int = 16

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.most_matches < 1:
            raise ValueError(
                "percent must be from 1 to 100, and most_matches at least 1"
            )

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap between a set of this size and any similar set."""
        return _ceil_div(size * self.percent, 100)

    def needed_overlap(self, size: Column, other_size: Column) -> Column:
        """Return the overlap that two sets of these sizes need to meet the threshold."""
        return _ceil_div((size + other_size) * self.percent, 100 + self.percent)

    def links(self, sets_df: DataFrame) -> DataFrame:
        """Return verified edges from ``id`` to ``other`` with their ``overlap``.

        Any two similar sets are connected by these edges, though possibly only transitively.
        """
        prefixes_df = self.prefixes(sets_df)
        hub_edges_df = self._verified(self._hub_pairs(prefixes_df), sets_df)
        components_df = connected_components(
            hub_edges_df.selectExpr("id AS a", "other AS b")
        )
        return hub_edges_df.union(
            self._verified(self.candidates(prefixes_df, components_df), sets_df)
        )

    def prefixes(self, sets_df: DataFrame) -> DataFrame:
        """Return the tokens of each set's longest prefix, excluding tokens unique to that set.

        ``rest`` is the suffix length, including the current token. A token is in the probe prefix
        for match counts of at least ``search_level``, and in the index prefix for match counts of
        at least ``level``.
        """
        size = F.col("size")
        tokens_df = sets_df.selectExpr("id", "bigint(size(tokens)) AS size", "tokens")
        tokens_df = tokens_df.select("id", "size", F.explode("tokens").alias("token"))
        counts_df = stored(
            tokens_df.groupBy("token").count().filter(F.col("count") > 1),
            "token-counts",
        )
        shared_tokens_df = salted_join(
            tokens_df, counts_df, ["token"], hot=HotKeys.of_counts(counts_df, ["token"])
        )
        suffix_length = F.row_number().over(
            Window.partitionBy("id").orderBy(F.desc("count"), "token")
        )
        ranked_df = shared_tokens_df.select(
            "id", size, "token", suffix_length.alias("rest")
        )

        def prefix_level(overlap: Column) -> Column:
            return F.greatest(overlap - F.col("rest") + 1, F.lit(1)).cast("int")

        level_cols = {
            "search_level": prefix_level(self.least_overlap(size)),
            "level": prefix_level(self.needed_overlap(size, size)),
        }
        prefixes_df = ranked_df.withColumns(level_cols).filter(
            F.col("search_level") <= self.most_matches
        )
        return stored(prefixes_df, "prefixes")

    def matches_wanted(self, prefixes_df: DataFrame) -> DataFrame:
        """Return the ``matches`` value per ``id`` with the lowest estimated scan and verify cost.

        The estimate excludes postings from the set's own ``group``, if any, and posting lists whose
        token comes too late in the prefix to match a set of that list's mean size. For a set at the
        edge of a dense cluster, it thus shows that a longer prefix would only add the cluster's
        posting lists. Each candidate accounts for ``matches`` postings, at most one of which is in
        the longest list.
        """
        match_counts = range(1, self.most_matches + 1)
        size = F.col("size")
        if "group" not in prefixes_df.columns:
            prefixes_df = prefixes_df.withColumn("group", F.col("id"))
        count_cols = [f"listed{m}" for m in match_counts]
        group_stats_df = (
            prefixes_df.filter(F.col("level") <= self.most_matches)
            .groupBy("token", "group")
            .agg(
                F.sum(size).alias("sizes"),
                *(
                    F.count_if(F.col("level") <= m).alias(f"listed{m}")
                    for m in match_counts
                ),
            )
        )
        token_stats_df = group_stats_df.groupBy("token").agg(
            F.round(F.sum("sizes") / F.sum(count_cols[-1]))
            .cast("long")
            .alias("mean_size"),
            F.max(F.struct(*reversed(count_cols), "group")).alias("largest"),
            *(F.sum(name).alias(name) for name in count_cols),
        )

        def estimate_cost(matches: int) -> Column:
            own_postings = F.when(
                F.expr("group = largest.group"), F.col(f"largest.listed{matches}")
            )
            own_postings = own_postings.otherwise(
                (F.col("level") <= matches).cast("int")
            )
            required_overlap = self.needed_overlap(size, F.least("mean_size", size))
            is_scanned = (F.col("search_level") <= matches) & (
                F.col("rest") > required_overlap - matches
            )
            scanned_postings = F.when(
                is_scanned, F.col(f"listed{matches}") - own_postings
            ).otherwise(0)
            total_postings = F.sum(scanned_postings)
            num_candidates = F.least(
                total_postings / matches,
                F.try_divide(
                    total_postings - F.max(scanned_postings), F.lit(matches - 1)
                ),
            )
            total_cost = (
                total_postings + F.floor(num_candidates) * size / _TOKENS_PER_ENTRY
            )
            estimate = F.struct(
                total_cost.alias("cost"), F.lit(matches).alias("matches")
            )
            return F.when(self.least_overlap(size) >= matches, estimate)

        best_match_count = F.array_min(F.array(*map(estimate_cost, match_counts)))[
            "matches"
        ].alias("matches")
        prefix_stats_df = salted_join(prefixes_df, token_stats_df, ["token"])
        return prefix_stats_df.groupBy("id", "size").agg(best_match_count).drop("size")

    def candidates(self, prefixes_df: DataFrame, components_df: DataFrame) -> DataFrame:
        """Return cross-component pairs whose prefixes meet the probing set's required match count.

        Each posting list is split into blocks by level, component and set size. Probes join to the
        block keys first, pruning their own component and incompatible sizes a block at a time.
        """
        size = F.col("size")
        other_size = F.col("other_size")
        matches = F.col("matches")
        grouped_df = prefixes_df.join(components_df.toDF("id", "group"), "id", "left")
        grouped_df = grouped_df.withColumn("group", F.coalesce("group", "id"))
        planned_df = stored(
            grouped_df.join(self.matches_wanted(grouped_df), "id"), "planned-prefixes"
        )
        other_cols = (
            F.col(name).alias(f"other_{name}")
            for name in ("group", "size", "rest", "id")
        )
        index_df = planned_df.select("token", "level", *other_cols).filter(
            f"level <= {self.most_matches}"
        )
        probes_df = planned_df.filter(F.col("search_level") <= matches).withColumn(
            "level", F.explode(F.sequence(F.lit(1), matches))
        )
        min_suffix_length = self.needed_overlap(size, other_size) - matches + 1
        block_probes_df = salted_join(
            probes_df,
            index_df.select(*_POSTING_LIST_KEYS).distinct(),
            _POSTING_LIST_KEYS[:2],
        ).filter(
            (F.col("group") != F.col("other_group"))
            & other_size.between(self.least_overlap(size), size)
            & (F.col("rest") >= min_suffix_length)
        )
        is_smaller = (other_size < size) | (F.col("other_id") < F.col("id"))
        return (
            salted_join(index_df, block_probes_df, _POSTING_LIST_KEYS)
            .filter(is_smaller & (F.col("other_rest") >= min_suffix_length))
            .groupBy("id", F.col("other_id").alias("other"), "matches")
            .count()
            .filter(F.col("count") >= matches)
            .select("id", "other")
        )

    def _hub_pairs(self, prefixes_df: DataFrame) -> DataFrame:
        """Pair each set in a long posting list with the list's hub.

        The hub has the most tokens at least as frequent as the list's token, and the fewest rarer.
        """
        size, suffix_length = F.col("size"), F.col("rest")
        postings_df = prefixes_df.filter(F.col("search_level") == 1)
        hub = F.min(
            F.struct((size - 2 * suffix_length).alias("oddness"), "id", "size", "rest")
        )
        hubs_df = postings_df.groupBy("token").agg(
            F.count("*").alias("count"), hub.alias("hub")
        )
        can_meet_threshold = F.least(suffix_length, "hub.rest") >= self.needed_overlap(
            size, F.col("hub.size")
        )
        return (
            salted_join(
                postings_df, hubs_df.filter(F.col("count") >= self.crowd), ["token"]
            )
            .filter(can_meet_threshold & (F.col("id") != F.col("hub.id")))
            .select("id", F.col("hub.id").alias("other"))
            .distinct()
        )

    def _verified(self, pairs_df: DataFrame, sets_df: DataFrame) -> DataFrame:
        joined_df = pairs_df = stored(pairs_df, "candidates")
        for join_key in ("other", "id"):
            tokens_df = sets_df.select(
                F.col("id").alias(join_key), F.col("tokens").alias(f"{join_key}_tokens")
            )
            candidate_tokens_df = lookup(
                tokens_df, pairs_df.select(join_key).distinct(), [join_key], "left_semi"
            )
            joined_df = salted_join(
                joined_df,
                candidate_tokens_df,
                [join_key],
                hot=HotKeys.of(pairs_df, [join_key]),
            )
        sizes = (F.size(name).cast("long") for name in ("id_tokens", "other_tokens"))
        overlap = F.size(F.array_intersect("id_tokens", "other_tokens"))
        verified_df = joined_df.filter(overlap >= self.needed_overlap(*sizes))
        return stored(
            verified_df.select("id", "other", overlap.alias("overlap")), "verified"
        )


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend + (divisor - 1), F.lit(divisor))
