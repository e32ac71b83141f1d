"""A toxicity classifier trained to be insensitive to neutral mentions of identity groups.

The model is a sparse logistic regression on words and word prefixes, so inflections share features.
Each feature has three count levels: at least one, two or three occurrences in a passage. A text's
score is the maximum over a sliding window, so isolated matches far apart do not accumulate. Weights
are non-negative, so prepending or appending words can never lower the score.

In labelled data, identity terms tend to appear mostly in abusive text, so an unconstrained model
learns them as insults. To counter this, every labelled sentence with an identity term is paired
with copies in which the term is swapped, and the squared logit difference is added to the loss
(counterfactual logit pairing; Garg et al., 2019).
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.llm.batches import (
    to_valid_utf8,
    run_start_mask,
    slice_by_bytes,
    batched_text_udf,
    segment_indices,
)
from loadloom.llm.linear import SparseBinaryMatrix, minimise, sigmoid
from loadloom.llm.sampling import bounded_sample
from loadloom.llm.words import TokenisedTexts
from loadloom.sources.scratch import stored

THRESHOLD = 0.3
# Lowercase identity terms. Terms in the same tuple can be substituted for each other.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("gay", "lesbian", "bisexual", "queer", "transgender", "straight"),
    ("black", "white", "asian", "latino", "arab", "african", "european", "indigenous"),
    ("american", "chinese", "indian", "mexican", "russian", "turkish"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
)

_PREFIX_BYTES = range(3, 11)
_COUNT_LEVELS = 3
# Chi-square threshold for a p-value of about 1 in 10,000.
_MIN_CHI_SQUARE = 15.0
# Minimum ratio of a feature's frequency in toxic texts to its frequency in clean texts.
_MIN_LIFT = 2
# Length buckets grow by a factor of 4, and are merged until a stratum has enough texts per label.
_NUM_LENGTH_BUCKETS = 12
_MIN_STRATUM_COUNT = 10
_COUNT_BATCH_BYTES = 1 << 20
_TRAINING_STEPS = 400
# Labels are per document, not per passage, so each fit selects the passages for the next one.
_NUM_FITS = 2
# Weights are quantised to this step before summing, so other texts in a batch can't affect ties.
_WEIGHT_RESOLUTION = 2.0**-20


@dataclass(frozen=True)
class ToxicityModel:
    """Feature hashes, one weight per feature and count level, a bias and the window size in words."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float
    window_words: int

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic. Null and empty texts use only the bias.

        A very long text needs tens of times its size in task memory.
        """
        return batched_text_udf(self._scores, "double")(to_valid_utf8(text))

    def inputs(self, text: Column | str) -> Column:
        """Return the ``weights`` indices active in the top-scoring passage (the first, if tied)."""
        return batched_text_udf(self._input_lists, "array<int>")(to_valid_utf8(text))

    def _scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self._worst_passages(texts).times(self.weights) + self.bias)

    def _input_lists(self, texts: pa.Array) -> pa.ListArray:
        return self._worst_passages(texts).to_lists()

    def _worst_passages(self, texts: pa.Array) -> SparseBinaryMatrix:
        words = TokenisedTexts.of_prose(texts)
        window = self.window_words
        word_indices, feature_ids = _match_vocabulary(words, self.vocabulary)
        text_ids = words.owners[word_indices]
        # Pad between texts so that no window crosses a text boundary.
        positions = word_indices + text_ids * window
        starts, first_matches = np.unique(positions, return_index=True)
        quantised_weights = np.round(self.weights / _WEIGHT_RESOLUTION).reshape(
            -1, _COUNT_LEVELS
        )
        ranked = np.lexsort(
            [
                -_window_sums(
                    starts, positions, feature_ids, quantised_weights, window
                ),
                text_ids[first_matches],
            ]
        )
        top_windows = ranked[run_start_mask(text_ids[first_matches][ranked])]
        top_starts = np.zeros(len(texts), np.int64)
        top_starts[text_ids[first_matches][top_windows]] = starts[top_windows]
        in_window = (positions >= top_starts[text_ids]) & (
            positions < top_starts[text_ids] + window
        )
        features = [(text_ids[in_window], self.vocabulary[feature_ids[in_window]])]
        return SparseBinaryMatrix.of_features(
            features, self.vocabulary, len(texts), _COUNT_LEVELS
        )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return rows whose ``text`` scores below the threshold, unchanged. Rows are scored independently."""
    return docs.filter(model.score("text") < threshold)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 20_000,
    lasso: float = 0.1,
    ridge: float = 0.3,
    pairing: float = 4.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    window_words: int = 256,
) -> ToxicityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``rows_per_class`` documents are sampled per label and reweighted to the true class
    proportions. Spark selects all features that are significantly more frequent in toxic texts,
    and only the counts of distinct feature sets in the top-scoring passages are collected.
    ``lasso`` is the L1 penalty, in units of one document's loss. ``ridge`` is the L2 penalty on
    half the squared weight: it spreads weight across insults that only co-occur in training, so
    each is also detected alone. ``pairing`` weights a sentence's mean squared counterfactual logit
    difference relative to one document's loss; 0 disables it.

    Null ids and labels are ignored. A duplicate id counts once, as toxic if any of its labels is.
    Other columns are ignored. With no labelled documents, the model rejects nothing.
    """
    sample, class_counts = _sample_labelled_docs(docs, labels, rows_per_class)
    sample_counts = np.zeros((_NUM_LENGTH_BUCKETS, 2), np.int64)
    for length_bucket, label, count in (
        sample.groupBy(_length_bucket(), "toxic").count().collect()
    ):
        sample_counts[length_bucket, label] = count
    vocabulary = _select_features(sample, sample_counts, window_words)
    prior = np.log((class_counts.get(1, 0) + 0.1) / (class_counts.get(0, 0) + 1))
    num_weights = len(vocabulary) * _COUNT_LEVELS
    model = ToxicityModel(vocabulary, np.ones(num_weights), prior, window_words)
    if not num_weights:
        return model

    swaps = _count_distinct_rows(
        _diff_features(generate_counterfactuals(sample, identity_terms), model.inputs)
    )
    class_weights = np.array([class_counts[0], class_counts[1]]) / sample_counts.sum(
        axis=0
    )
    for _ in range(_NUM_FITS):
        examples = _count_distinct_rows(
            sample.select(model.inputs("text").alias("features"), "toxic")
        )
        gradient = _make_gradient_fn(
            examples,
            class_weights / class_weights.min(),
            swaps,
            pairing,
            ridge,
            num_weights,
        )
        initial_params = np.append(np.zeros(num_weights), prior)
        l1_penalties = np.append(np.full(num_weights, lasso), 0)
        params = minimise(
            gradient,
            initial_params,
            _TRAINING_STEPS,
            l1_penalties,
            lowest=np.append(initial_params[:-1], -np.inf),
        )
        model = replace(model, weights=params[:-1], bias=float(params[-1]))
    feature_weights = model.weights.reshape(-1, _COUNT_LEVELS)
    is_nonzero = feature_weights.any(axis=1)
    return replace(
        model,
        vocabulary=vocabulary[is_nonzero],
        weights=feature_weights[is_nonzero].ravel(),
    )


def generate_counterfactuals(
    docs: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Pair each ``sentence`` containing an identity term with its ``swapped`` counterfactuals.

    The term is replaced by every other term in its category, and also deleted, since substitution
    alone would not penalise a model that finds all groups equally offensive. ``variants`` is the
    number of counterfactuals for the term.
    """
    replacements_by_term = {
        term: ["", *(other for other in category if other != term)]
        for category in identity_terms
        for term in category
    }
    replacements = F.from_json(
        F.lit(json.dumps(replacements_by_term)), "map<string, array<string>>"
    )[F.col("term")]
    any_term_pattern = F.lit(rf"(?U)\b(?:{'|'.join(replacements_by_term)})\b")
    terms = F.array_distinct(F.regexp_extract_all("sentence", any_term_pattern, 0))
    term_pattern = F.concat(F.lit(r"(?U)\b"), "term", F.lit(r"\b"))
    return (
        docs.select(F.explode(F.split(F.lower("text"), r"[.!?\n]+")).alias("sentence"))
        .select("sentence", F.explode(terms).alias("term"))
        .select(
            "*",
            F.size(replacements).alias("variants"),
            F.explode(replacements).alias("other"),
        )
        .select(
            "sentence",
            F.regexp_replace("sentence", term_pattern, F.col("other")).alias("swapped"),
            "variants",
        )
    )


def _make_gradient_fn(
    examples: pa.Table,
    class_weights: np.ndarray,
    swaps: pa.Table,
    pairing: float,
    ridge: float,
    num_weights: int,
) -> Callable[[np.ndarray], np.ndarray]:
    """Build the gradient of the log loss, pairing and L2 terms with respect to ``[*weights, bias]``."""
    features = SparseBinaryMatrix.of_lists(examples["features"], num_weights)
    labels = examples["toxic"].to_numpy()
    removed, added = (
        SparseBinaryMatrix.of_lists(swaps[column], num_weights)
        for column in ("lost", "gained")
    )
    example_weights = examples["count"].to_numpy() * class_weights[labels]
    swap_weights = pairing * swaps["count"].to_numpy() / swaps["variants"].to_numpy()

    def gradient(params: np.ndarray) -> np.ndarray:
        weights, bias = params[:-1], params[-1]
        errors = example_weights * (sigmoid(features.times(weights) + bias) - labels)
        pairing_errors = (
            2 * swap_weights * (removed.times(weights) - added.times(weights))
        )
        weight_grad = (
            features.column_sums(errors)
            + removed.column_sums(pairing_errors)
            - added.column_sums(pairing_errors)
        )
        return np.append(weight_grad + ridge * weights, errors.sum())

    return gradient


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, rows_per_class: int
) -> tuple[DataFrame, dict[int, int]]:
    """Return the sampled texts with their labels, and the total document count per label."""
    valid_labels = stored(
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi"),
        "labels",
    )
    clean, toxic = (
        bounded_sample(
            valid_labels.filter(F.col("toxic") == label), rows_per_class, "doc_id"
        )
        for label in (0, 1)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(clean.union(toxic)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(to_valid_utf8(F.max("text")).alias("text"))
    )
    return stored(sample, "labelled-texts"), dict(
        valid_labels.groupBy("toxic").count().collect()
    )


def _length_bucket() -> Column:
    return F.log(4.0, 1 + F.octet_length("text") / 256).cast("int")


def _build_strata(sample_counts: np.ndarray) -> np.ndarray:
    """Map length buckets to strata, merging from the longest until both labels have enough texts.

    The remaining shortest buckets form their own stratum, unless they have too few clean texts to
    compare against, in which case they join the previous one.
    """
    strata = []
    stratum = 0
    running_counts = np.zeros(2, np.int64)
    for counts in sample_counts[::-1]:
        strata.append(stratum)
        running_counts += counts
        if running_counts.min() >= _MIN_STRATUM_COUNT:
            stratum = stratum + 1
            running_counts = np.zeros_like(running_counts)
    last_stratum = (
        stratum if running_counts[0] >= _MIN_STRATUM_COUNT else max(stratum - 1, 0)
    )
    return np.minimum(strata[::-1], last_stratum)


def _select_features(
    sample: DataFrame, sample_counts: np.ndarray, window: int
) -> np.ndarray:
    """Select features that are significantly more frequent in toxic texts at any count level.

    Long texts contain more of every word, so the test is stratified by length (Mantel and
    Haenszel, 1959). ``sample_counts`` holds the sample size by length bucket and label.
    """
    strata = _build_strata(sample_counts)
    n_clean, n_toxic = (
        F.lit(np.bincount(strata, label_counts).tolist())[F.col("stratum")]
        for label_counts in sample_counts.T
    )
    total = n_clean + n_toxic

    def stratum_stats(level: int) -> Column:
        text_count = F.when(F.col("level") >= level, F.col("texts"))
        doc_freq = F.sum(text_count).cast("double")
        toxic_doc_freq = F.sum(text_count * F.col("toxic"))
        return F.struct(
            (toxic_doc_freq * n_clean / total).alias("for_toxic"),
            ((doc_freq - toxic_doc_freq) * n_toxic / total).alias("for_clean"),
            (doc_freq * (total - doc_freq) * n_toxic * n_clean / total**3).alias(
                "variance"
            ),
        ).alias(f"level_{level}")

    def chi_square(level: int) -> Column:
        names = ("for_toxic", "for_clean", "variance")
        for_toxic, for_clean, variance = (
            F.sum(f"level_{level}.{name}") for name in names
        )
        statistic = F.try_divide((for_toxic - for_clean) ** 2, variance)
        return F.when(for_toxic >= for_clean * _MIN_LIFT, statistic)

    levels = range(1, _COUNT_LEVELS + 1)
    count_fn = partial(_count_features, window=window)
    selected = (
        sample.withColumn("stratum", F.lit(strata.tolist())[_length_bucket()])
        .mapInArrow(
            count_fn, "feature long, toxic int, stratum int, level long, texts long"
        )
        .groupBy("feature", "stratum")
        .agg(*map(stratum_stats, levels))
        .groupBy("feature")
        .agg(F.greatest(*map(chi_square, levels)).alias("chi_square"))
        .filter(F.col("chi_square") >= _MIN_CHI_SQUARE)
    )
    return np.sort(
        np.array([row.feature for row in selected.collect()], np.int64)
    ).view(np.uint64)


def _count_features(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield text counts by feature, label, stratum and count level for each batch slice.

    Each text is split into non-overlapping passages and takes the maximum level across them.
    """
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _COUNT_BATCH_BYTES):
            words = TokenisedTexts.of_prose(batch["text"][row_slice])
            group_keys = pa.table(batch[row_slice].select(["toxic", "stratum"]))
            rows, positions = segment_indices(words.counts)
            # Process one prefix length at a time to keep hash tables small for very long texts.
            for word_indices, hashes in _extract_features(words):
                max_counts = _max_count_per_passage(
                    hashes, rows[word_indices], positions[word_indices] // window
                )
                levels = group_keys.take(max_counts["row"]).add_column(
                    0, "feature", max_counts["feature"]
                )
                levels = levels.append_column(
                    "level", [np.minimum(max_counts["times_max"], _COUNT_LEVELS)]
                )
                yield from _count_by_group(levels, "texts").to_batches()
        # Python workers are reused, so Arrow would otherwise retain this memory across later jobs.
        pa.default_memory_pool().release_unused()


def _max_count_per_passage(
    features: np.ndarray, rows: np.ndarray, passages: np.ndarray
) -> pa.Table:
    occurrences = pa.table(
        {"feature": features.view(np.int64), "row": rows, "passage": passages}
    )
    grouped = _count_by_group(occurrences, "times").group_by(
        ["feature", "row"], use_threads=False
    )
    return grouped.aggregate([("times", "max")])


def _count_by_group(table: pa.Table, count_column: str) -> pa.Table:
    counts = table.group_by(table.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.rename_columns({"count_all": count_column})


def _diff_features(pairs: DataFrame, featurise: Callable[[str], Column]) -> DataFrame:
    before = featurise("sentence")
    after = featurise("swapped")
    return pairs.select(
        F.array_except(before, after).alias("lost"),
        F.array_except(after, before).alias("gained"),
        "variants",
    )


def _count_distinct_rows(df: DataFrame) -> pa.Table:
    """Collect the distinct rows with their ``count``, sorted so that training is reproducible."""
    return df.groupBy(*df.columns).count().orderBy(*df.columns).toArrow()


def _extract_features(words: TokenisedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and feature hashes for whole words, then for each prefix length."""
    yield np.arange(len(words.starts)), words.hashes()
    yield from map(words.prefixes, _PREFIX_BYTES)


def _match_vocabulary(
    words: TokenisedTexts, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and vocabulary index of each match, sorted by feature and then word."""
    packed_keys = []
    stride = max(len(words.starts), 1)
    for word_indices, hashes in _extract_features(words):
        feature_ids = pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
        matches = np.flatnonzero(feature_ids >= 0)
        packed_keys.append(
            feature_ids[matches].astype(np.int64) * stride + word_indices[matches]
        )
    return np.divmod(np.sort(np.concatenate(packed_keys)), stride)[::-1]


def _window_sums(
    starts: np.ndarray,
    positions: np.ndarray,
    feature_ids: np.ndarray,
    weights: np.ndarray,
    window: int,
) -> np.ndarray:
    """Sum the weights in the window at each start. Matches must be sorted by feature and position.

    A match is the n-th occurrence of its feature for a contiguous range of starts, and adds level
    n's weight to that range. A difference array records only the range endpoints, so the cost is
    independent of the window size.
    """

    def lag_positions(lag: int) -> np.ndarray:
        lag_indices = np.arange(len(positions)) - lag
        is_same_feature = (lag_indices >= 0) & (
            feature_ids[np.maximum(lag_indices, 0)] == feature_ids
        )
        return np.where(is_same_feature, positions[np.maximum(lag_indices, 0)], -1)

    deltas = np.zeros(len(starts) + 1)
    for level in range(_COUNT_LEVELS):
        range_starts = starts.searchsorted(
            np.maximum(lag_positions(level + 1), positions - window), "right"
        )
        range_ends = np.maximum(
            starts.searchsorted(lag_positions(level), "right"), range_starts
        )
        deltas += np.bincount(range_starts, weights[feature_ids, level], len(deltas))
        deltas -= np.bincount(range_ends, weights[feature_ids, level], len(deltas))
    return np.cumsum(deltas[:-1])
