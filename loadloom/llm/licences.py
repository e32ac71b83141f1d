"""Paragraph-level detection of licence notices.

A multinomial logistic regression on word unigrams and bigrams predicts a paragraph's licence
family, or ``UNKNOWN``. The families are trained on templates augmented with word dropout and
unrelated text, and the unknown class on paragraphs sampled from the corpus. Probabilities are
calibrated by scoring a preliminary model on held-out templates and paragraphs. A prediction is
*confirmed* if the paragraph also contains most of one of the family's templates, which separates
notices from mere mentions of a licence. The features specific to that family are then removed and
the paragraph is reclassified, to detect dual licensing. An unconfirmed prediction is reported only
if its calibrated probability exceeds that of the unknown class.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.llm.batches import to_valid_utf8, batched_text_udf, segment_indices
from loadloom.llm.licence_notices import (
    GRANT_PHRASES,
    HARD_NEGATIVES,
    NEGATIONS,
    CONTEXT_PHRASES,
    build_licence_templates,
)
from loadloom.llm.linear import SparseBinaryMatrix, minimise, softmax
from loadloom.llm.sampling import bounded_sample
from loadloom.llm.words import TokenisedTexts, ngram_hashes
from loadloom.sources.scratch import stored

UNKNOWN = "unknown"
PROPRIETARY = "proprietary"
NOTICES_DDL = (
    "array<struct<paragraph: int, family: string, probability: double,"
    " template: string, similarity: double, confirmed: boolean>>"
)

# Split on a blank line or a line that ends a sentence; other line breaks are just line wrapping.
_PARAGRAPH_BREAK_PATTERN = r"[.!?][ \t\r]*\n\s*|\n\s*\n"
_EXAMPLES_PER_FAMILY = 300
_HOLDOUT_INTERVAL = 3
_WORD_DROPOUT = 0.04
_L2_PENALTY = 0.05
_TRAINING_STEPS = 120


@dataclass(frozen=True)
class LicenceModel:
    """A licence family classifier with template matching. Class 0 is ``UNKNOWN``.

    ``shares`` holds each bigram's weight in each template, or -1 if the bigram negates it.
    ``common`` lists the grant phrase features shared by all families. ``lifts`` holds the
    calibration offset added to each class's logit.
    """

    vocabulary: np.ndarray
    classes: list[str]
    weights: np.ndarray
    biases: np.ndarray
    templates: Sequence[tuple[str, str]]
    shares: np.ndarray
    common: np.ndarray
    lifts: np.ndarray

    def notices(self, text: Column | str, min_similarity: float = 0.8) -> Column:
        """Scan the full text and return the paragraphs that aren't ``UNKNOWN``, as ``NOTICES_DDL``.

        Paragraph indices are zero-based, and a paragraph is repeated for each additional confirmed
        family. ``similarity`` is the fraction of the ``template``'s bigrams found in the paragraph.
        ``template`` is the longest confirming template, or else the most similar one; ties go to
        the first. A confirming template is replaced by a near-duplicate from any family if that has
        a higher similarity. Null and empty texts have no notices. A very long text needs tens of
        times its size in memory in a single task.
        """
        scan = partial(self._notices, min_similarity=min_similarity)
        return batched_text_udf(scan, NOTICES_DDL)(to_valid_utf8(text))

    def _notices(self, texts: pa.Array, min_similarity: float) -> list[list[tuple]]:
        paragraphs = pc.split_pattern_regex(texts, _PARAGRAPH_BREAK_PATTERN)
        text_ids, positions = segment_indices(paragraphs.value_lengths().to_numpy())
        feature_matrix = _build_feature_matrix(paragraphs.flatten(), self.vocabulary)
        predictions = _compute_logits(feature_matrix, self.weights, self.biases).argmax(
            axis=0
        )
        features = feature_matrix.to_lists()
        results = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(predictions):
            matches = self._families(features[row].values.to_numpy(), min_similarity)
            results[text_ids[row]] += [(positions[row], *notice) for notice in matches]
        return results

    def _families(self, features: np.ndarray, min_similarity: float) -> Iterator[tuple]:
        """Yield a paragraph's most likely family and, if confirmed, any further confirmed ones."""
        families, lengths, _ = self._template_facts
        seen_families = {UNKNOWN}
        while True:
            logits = self.weights[:, features].sum(axis=1) + self.biases
            label = logits.argmax()
            probabilities = softmax(logits + self.lifts)
            if (family := self.classes[label]) in seen_families:
                return
            in_family = families == family
            similarities = self.shares[features].sum(0, float).round(6)
            closest = np.where(
                in_family,
                similarities + lengths * (similarities >= min_similarity),
                -np.inf,
            ).argmax()
            similarity = max(similarities[closest], 0.0)
            if is_confirmed := bool(similarity >= min_similarity):
                closest = self._closest_sibling(closest, similarities, seen_families)
                family = self.templates[closest][0]
                similarity = similarities[closest]
                label = self.classes.index(family)
            if is_confirmed or (
                seen_families == {UNKNOWN} and probabilities[label] > probabilities[0]
            ):
                yield family, probabilities[label], self.templates[closest][
                    1
                ], similarity, is_confirmed
            if not is_confirmed:
                return
            seen_families.add(family)
            features = np.setdiff1d(features, self._own_features[family])

    def _closest_sibling(
        self, template_id: int, similarities: np.ndarray, excluded_families: set[str]
    ) -> int:
        """Return ``template_id``, or a more similar template that matches at least as many bigrams.

        Some families' headers differ in a single word, so each would confirm the others.
        """
        families, _, bigram_counts = self._template_facts
        match_counts = (similarities * bigram_counts).round()
        is_closer = (similarities > similarities[template_id]) & (
            match_counts >= match_counts[template_id]
        )
        is_closer &= ~np.isin(families, list(excluded_families))
        return (
            np.where(is_closer, similarities, -np.inf).argmax()
            if is_closer.any()
            else template_id
        )

    @cached_property
    def _template_facts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each template's family, length and number of bigrams."""
        families, notices = zip(*self.templates)
        return (
            np.array(families),
            np.array(list(map(len, notices))),
            (self.shares > 0).sum(axis=0),
        )

    @cached_property
    def _own_features(self) -> dict[str, np.ndarray]:
        families, notices = zip(*self.templates)
        feature_matrix = _build_feature_matrix(pa.array(notices), self.vocabulary)
        entry_families = np.array(families)[feature_matrix.rows]
        columns = feature_matrix.columns
        return {
            name: np.setdiff1d(columns[entry_families == name], self.common)
            for name in self.classes
        }


def select_primary_notice(confirmed_notices: Column) -> Column:
    """Return the first confirmed notice of a document's primary family, or null if there is none.

    Any licence grant ranks above a proprietary notice, since many open licences also reserve
    rights. Families are then ranked by the total length of their distinct matched templates, so a
    licence that only mentions another is not mistaken for it. Ties go to the family that appears
    first in the text.
    """

    def build_sort_key(family: Column, position: Column) -> Column:
        family_notices = F.filter(
            confirmed_notices, lambda notice: notice.family == family
        )
        matched_length = F.length(
            F.array_join(F.array_distinct(family_notices.template), "")
        )
        return F.struct(
            family != PROPRIETARY,
            matched_length,
            -position,
            family_notices[0].alias("notice"),
        )

    return F.array_max(
        F.transform(F.array_distinct(confirmed_notices.family), build_sort_key)
    )["notice"]


def train_licence_model(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    sample_paragraphs: int = 3000,
    unknown_share: float = 0.9,
) -> LicenceModel:
    """Train on ``(family, notice)`` templates, using the documents' ``text`` as negative examples.

    The unknown class uses at most ``sample_paragraphs`` paragraphs, from at most as many documents
    sampled by ``doc_id``, excluding those that contain most of a template. If there are none, it
    relies on built-in sentences. Probabilities are calibrated for a corpus in which
    ``unknown_share`` of the paragraphs are not notices. For calibration, every third text of each
    class and every third paragraph is held out from a preliminary model and used to score it. The
    final model is then trained on all the data.
    """
    templates = templates or build_licence_templates()
    classes = [UNKNOWN, *sorted({family for family, _ in templates})]
    notices = pa.array([notice for _, notice in templates])
    vocabulary_texts = pa.concat_arrays(
        [
            notices,
            pa.array([*CONTEXT_PHRASES, *HARD_NEGATIVES]),
            _build_negated_bigrams(notices),
        ]
    )
    vocabulary = np.unique(
        np.concatenate([hashes for _, hashes in _hash_ngrams(vocabulary_texts)])
    )
    bigram_weights = _compute_bigram_weights(notices, vocabulary)
    background = [
        features
        for features in _sample_paragraph_features(docs, vocabulary, sample_paragraphs)
        if bigram_weights[features].sum(axis=0).max() < 0.6
    ]
    class_texts = _build_class_texts(templates, classes)
    train_sets, holdout_sets = zip(*map(hold_out, [background, *class_texts]))
    preliminary_model = _fit(
        *_build_training_examples(train_sets[1:], train_sets[0], vocabulary, seed=1)
    )
    holdout_examples, holdout_labels = _build_training_examples(
        holdout_sets[1:], holdout_sets[0], vocabulary, seed=2
    )
    scale, offset = fit_calibration(
        _compute_logits(holdout_examples, *preliminary_model),
        holdout_labels,
        unknown_share,
    )
    weights, biases = _fit(
        *_build_training_examples(class_texts, background, vocabulary, seed=0)
    )
    weights = scale * weights
    biases = scale * biases
    offsets = offset * (np.arange(len(classes)) == 0)
    common_features = _build_feature_matrix(
        pa.array([phrase.format("") for phrase in GRANT_PHRASES]), vocabulary
    ).columns
    return LicenceModel(
        vocabulary,
        classes,
        weights,
        biases,
        templates,
        bigram_weights,
        common_features,
        offsets,
    )


def hold_out(items: Sequence) -> tuple[list, list]:
    """Split the items into training and calibration sets, keeping duplicates in the same set.

    If there are too few distinct items to hold one out, both sets contain all of them.
    """
    holdout_keys = set(
        list(dict.fromkeys(map(tuple, items)))[
            _HOLDOUT_INTERVAL - 1 :: _HOLDOUT_INTERVAL
        ]
    )
    train_items = [item for item in items if tuple(item) not in holdout_keys]
    return (
        train_items,
        [item for item in items if tuple(item) in holdout_keys] or train_items,
    )


def _fit(
    examples: SparseBinaryMatrix, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the logistic regression and return its weights and biases."""
    targets = np.eye(labels.max() + 1)[:, labels]

    def gradient(params: np.ndarray) -> np.ndarray:
        errors = (
            softmax(_compute_logits(examples, params[:, :-1], params[:, -1])) - targets
        )
        weight_gradients = (
            np.array([examples.column_sums(row) for row in errors])
            + _L2_PENALTY * params[:, :-1]
        )
        return np.column_stack([weight_gradients, errors.sum(axis=1)])

    fitted_params = minimise(
        gradient, np.zeros((len(targets), examples.width + 1)), _TRAINING_STEPS
    )
    return fitted_params[:, :-1], fitted_params[:, -1]


def fit_calibration(
    logits: np.ndarray, labels: np.ndarray, unknown_share: float
) -> tuple[float, float]:
    """Grid-search the logit scale and class 0 offset that minimise the held-out log loss."""
    is_unknown = labels == 0
    rows = np.arange(len(labels))
    sample_weights = np.where(
        is_unknown,
        unknown_share / is_unknown.sum(),
        (1 - unknown_share) / (~is_unknown).sum(),
    )

    def log_loss(params: tuple[float, float]) -> float:
        scaled = logits * params[0]
        scaled[0] += params[1]
        return -sample_weights @ np.log(softmax(scaled)[labels, rows] + 1e-12)

    return min(product(np.geomspace(0.25, 2, 10), np.linspace(-4, 6, 11)), key=log_loss)


def _sample_paragraph_features(
    docs: DataFrame, vocabulary: np.ndarray, sample_size: int
) -> list[list[int]]:
    """Collect the features of a sample of paragraphs; their text stays on the executors."""
    sampled_docs = bounded_sample(docs.select("doc_id", "text"), sample_size, "doc_id")
    exploded = F.posexplode(F.split(to_valid_utf8("text"), _PARAGRAPH_BREAK_PATTERN))
    paragraphs = stored(
        sampled_docs.select("doc_id", exploded.alias("number", "text")), "paragraphs"
    )
    features_udf = batched_text_udf(
        partial(_extract_feature_lists, vocabulary=vocabulary), "array<int>"
    )
    sampled_features = bounded_sample(
        paragraphs, sample_size, "doc_id", "number"
    ).select(features_udf("text"))
    return sorted(row[0] for row in sampled_features.collect())


def _build_class_texts(
    templates: Sequence[tuple[str, str]], classes: list[str]
) -> list[list[str]]:
    """Return the training texts per class: negative examples, then each family's templates."""
    generic_grants = [
        phrase.format(name)
        for phrase in GRANT_PHRASES
        for name in ("", "other license")
    ]
    notices = [
        [text for template_family, text in templates if template_family == family]
        for family in classes[1:]
    ]
    return [["", *HARD_NEGATIVES, *HARD_NEGATIVES, *generic_grants], *notices]


def _build_training_examples(
    class_texts: Sequence[list[str]],
    background: list[list[int]],
    vocabulary: np.ndarray,
    seed: int,
) -> tuple[SparseBinaryMatrix, np.ndarray]:
    """Return features and labels for augmented class texts, followed by the background examples."""
    rng = np.random.default_rng(seed)
    labels = np.repeat([0, 0, *range(len(class_texts))], _EXAMPLES_PER_FAMILY)

    def maybe_choose(choices: Sequence, default):
        index = rng.integers(2 * len(choices) + 1)
        return choices[index] if index < len(choices) else default

    def sample_augmented_text(texts: list[str]) -> str:
        words = texts[rng.integers(len(texts))].split()
        retained_words = [word for word in words if rng.random() >= _WORD_DROPOUT]
        return " ".join(
            [
                maybe_choose(CONTEXT_PHRASES, ""),
                *retained_words,
                maybe_choose(CONTEXT_PHRASES, ""),
            ]
        )

    texts = pa.array([sample_augmented_text(class_texts[label]) for label in labels])
    text_features = _extract_feature_lists(texts, vocabulary).to_pylist()
    mixed_features = [
        sorted({*features, *maybe_choose(background, [])}) for features in text_features
    ]
    examples = SparseBinaryMatrix.of_lists(
        pa.array(mixed_features + background), len(vocabulary)
    )
    return examples, np.append(labels, np.zeros(len(background), int))


def _compute_bigram_weights(notices: pa.Array, vocabulary: np.ndarray) -> np.ndarray:
    _, bigrams = _hash_ngrams(notices)
    bigram_matrix = SparseBinaryMatrix.of_features([bigrams], vocabulary, len(notices))
    weights = np.zeros((bigram_matrix.width, bigram_matrix.height), np.float32)
    weights[bigram_matrix.columns, bigram_matrix.rows] = (
        1 / np.bincount(bigram_matrix.rows)[bigram_matrix.rows]
    )
    _, (rows, negations) = _hash_ngrams(_build_negated_bigrams(notices))
    negation_matrix = SparseBinaryMatrix.of_features(
        [(rows // len(NEGATIONS), negations)], vocabulary, len(notices)
    )
    weights[negation_matrix.columns, negation_matrix.rows] = -1
    return weights


def _build_negated_bigrams(notices: pa.Array) -> pa.Array:
    """Prefix each notice's first word with each negation, if that word ends in "ed" or "able"."""
    first_words = [notice.split()[0] for notice in notices.to_pylist()]
    verbs = [word if word.endswith(("ed", "able")) else "" for word in first_words]
    return pa.array(
        [verb and f"{negation} {verb}" for verb in verbs for negation in NEGATIONS]
    )


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(rows, hashes)`` for unigrams, then bigrams, normalising "licence" to "license"."""
    words = TokenisedTexts.of_prose(texts)
    text_ids, hashes = words.owners, words.hashes()
    british_hash, american_hash = TokenisedTexts.of([b"licence license"], b" ").hashes()
    hashes[hashes == british_hash] = american_hash
    yield text_ids, hashes
    is_same_text = text_ids[1:] == text_ids[:-1]
    yield text_ids[1:][is_same_text], ngram_hashes(hashes, 2)[is_same_text]


def _build_feature_matrix(
    texts: pa.Array, vocabulary: np.ndarray
) -> SparseBinaryMatrix:
    return SparseBinaryMatrix.of_features(_hash_ngrams(texts), vocabulary, len(texts))


def _extract_feature_lists(texts: pa.Array, vocabulary: np.ndarray) -> pa.ListArray:
    return _build_feature_matrix(texts, vocabulary).to_lists()


def _compute_logits(
    feature_matrix: SparseBinaryMatrix, weights: np.ndarray, biases: np.ndarray
) -> np.ndarray:
    return np.array([feature_matrix.times(row) for row in weights]) + biases[:, None]
