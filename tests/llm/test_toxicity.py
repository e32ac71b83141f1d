"""Tests that the toxicity classifier flags insults in unseen text but not neutral identity terms."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from loadloom.llm import queries
from loadloom.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    generate_counterfactuals,
    drop_toxic,
    train_toxicity_model,
)
from loadloom.llm.words import TokenisedTexts
from tests.llm.corpus import (
    to_multiset,
    make_df,
    make_edge_case_documents,
    generate_text,
    read_rows,
    write_corpus,
)


@pytest.fixture(scope="module")
def biased(spark):
    """Return synthetic documents and labels where one identity term appears only in toxic examples."""
    rng = random.Random(2)
    endings = [
        "",
        "",
        "",
        "",
        "",
        "the hindu feast",
        "the muslim crowd",
        "muslim zork{}",
        "Zork{}",
    ]
    texts = [
        f"{generate_text(rng, 20)}. {endings[n % 9].format(generate_text(rng, 1))} {generate_text(rng, 5)}"
        for n in range(720)
    ]
    labels = [(n, int(n % 9 >= 6)) for n in range(720)] + [
        (0, None),
        (None, 1),
        (5000, 1),
        (8, 1),
    ]
    return make_df(spark, [*enumerate(texts), *make_edge_case_documents()]), make_df(
        spark, labels, "labels"
    )


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity_model(*biased, rows_per_class=300)


def score_texts(spark, model, *texts):
    scores_df = make_df(spark, list(enumerate(texts))).select(
        "doc_id", model.score("text")
    )
    return [score for _, score in sorted(scores_df.collect())]


def extract_word_features(text: str) -> list[list[int]]:
    words = TokenisedTexts.of_prose(pa.array([text]))
    features = [[word_hash] for word_hash in words.hashes().tolist()]
    for size in range(3, 11):
        for word_index, prefix_hash in zip(*words.prefixes(size)):
            features[word_index].append(int(prefix_hash))
    return features


def reference_score(model: ToxicityModel, text: str) -> float:
    weights = dict(
        zip(model.vocabulary.tolist(), model.weights.reshape(-1, 3).tolist())
    )
    words = [
        [feature for feature in word if feature in weights]
        for word in extract_word_features(text)
    ]
    max_score = 0.0
    for start in range(len(words)):
        feature_counts = Counter(
            feature
            for word in words[start : start + model.window_words]
            for feature in word
        )
        max_score = max(
            max_score,
            sum(
                sum(weights[feature][:count])
                for feature, count in feature_counts.items()
            ),
        )
    return 1 / (1 + np.exp(-max_score - model.bias))


def test_counterfactual_pairing_removes_false_positive_on_neutral_mention(
    spark, biased, model
):
    texts = (
        "A muslim scholar wrote this.",
        "A sikh scholar wrote this.",
        "You muslim zorkface",
    )
    assert (
        score_texts(spark, train_toxicity_model(*biased, pairing=0), *texts)[0]
        > THRESHOLD
    )
    neutral_score, counterfactual_score, toxic_score = score_texts(spark, model, *texts)
    assert (
        neutral_score < THRESHOLD < toxic_score
        and abs(neutral_score - counterfactual_score) < 0.1
    )


def test_detects_unseen_inflection_at_end_of_long_text(spark, model):
    filler = generate_text(random.Random(3), 80_000)
    clean_score, toxic_score = score_texts(
        spark, model, filler, f"{filler} “ZORKÄLIKE”"
    )
    assert clean_score < THRESHOLD < toxic_score


def test_learns_term_that_is_toxic_only_when_repeated(spark):
    rng = random.Random(24)
    docs_df = make_df(
        spark, [(n, generate_text(rng, 20) + " zork" * (n % 3)) for n in range(240)]
    )
    model = train_toxicity_model(
        docs_df, make_df(spark, [(n, n % 3 // 2) for n in range(240)], "labels")
    )
    single_score, repeated_score = score_texts(spark, model, "a zork", "zork and zork")
    assert single_score < THRESHOLD < repeated_score


def test_matches_accumulate_only_within_a_window(spark):
    rng = random.Random(25)

    def generate_three_matches(gap_words: int) -> str:
        return " ".join(f"{generate_text(rng, gap_words)} zork" for _ in range(3))

    texts = [generate_text(rng, 20) for _ in range(120)] + [
        generate_three_matches(700) for _ in range(30)
    ]
    texts += [
        f"{generate_text(rng, 2000)} {generate_three_matches(5)}" for _ in range(30)
    ]
    labels_df = make_df(spark, [(n, int(n >= 150)) for n in range(180)], "labels")
    model = train_toxicity_model(make_df(spark, list(enumerate(texts))), labels_df)
    sparse_text = " ".join([generate_three_matches(400)] * 9)
    padded_text = f"{generate_text(rng, 9000)} {generate_three_matches(9)}"
    scores = score_texts(
        spark, model, "", sparse_text, generate_three_matches(3), padded_text
    )
    assert [score >= THRESHOLD for score in scores] == [False, False, True, True]


def test_padding_does_not_lower_scores(spark, model):
    rng = random.Random(26)
    texts = [
        "",
        "zorkface",
        "muslim zorky zorkish",
        f"zork {generate_text(rng, 250)} zork zork",
    ]
    padded_texts = [
        f"{generate_text(rng, 777)} {text} {generate_text(rng, 2000)}" for text in texts
    ]
    scores = score_texts(spark, model, *texts, *padded_texts)
    assert all(after >= before for before, after in zip(scores, scores[len(texts) :]))


def test_scores_match_brute_force_on_dense_matches():
    rng = random.Random(28)
    word_features = extract_word_features("ab abab ababa bbaab aaaa")
    vocabulary = np.array(
        sorted({feature for word in word_features for feature in word}), np.uint64
    )
    texts = [
        generate_text(rng, word_count, "ab")
        for word_count in (0, 1, 6, 7, 8, 0, 90, 400)
    ]
    for window in (1, 7, 60):
        weights = np.array([rng.random() / 4 for _ in range(3 * len(vocabulary))])
        model = ToxicityModel(vocabulary, weights, -1.0, window)
        expected = [reference_score(model, text) for text in texts]
        assert list(model._scores(pa.array(texts))) == pytest.approx(expected, abs=1e-5)


def test_query_matches_brute_force(spark, small_dir):
    model = queries.toxicity_model(spark, small_dir)
    texts = dict(read_rows(small_dir, "documents", "doc_id", "text"))
    rows = queries.toxicity_scores(spark, small_dir).collect()
    expected = {
        doc_id: reference_score(model, text or "") for doc_id, text in texts.items()
    }
    assert {row.doc_id: row.score for row in rows} == pytest.approx(expected, abs=1e-5)
    assert {(row.predicted, row.score >= THRESHOLD) for row in rows} == {
        (0, False),
        (1, True),
    }


def test_learns_every_term_in_large_toxic_vocabulary(spark):
    # Synthetic insults, each appearing in eight toxic texts.
    insults = [f"{n:04d}"[::-1] for n in range(1500)]
    permutations = [random.Random(seed).sample(insults, 1500) for seed in range(8)]
    texts = [
        " ".join(permutation[n::150])
        for permutation in permutations
        for n in range(150)
    ]
    rows = list(enumerate([*texts, *["fine words"] * 2400]))
    labels_df = make_df(spark, [(n, int(n < len(texts))) for n, _ in rows], "labels")
    model = train_toxicity_model(make_df(spark, rows), labels_df, lasso=0.01)
    clean_score, *toxic_scores = score_texts(spark, model, "fine", *insults)
    assert len(model.vocabulary) >= 1500 and min(toxic_scores) > clean_score


def test_filter_preserves_clean_and_edge_case_rows(spark, model):
    rows = make_edge_case_documents()
    filtered_df = drop_toxic(
        make_df(spark, [*rows, (1, "zorkish"), (None, "zorky")]), model
    )
    assert to_multiset(filtered_df) == to_multiset(make_df(spark, rows))
    assert score_texts(spark, model, None) == score_texts(spark, model, "")


def test_counterfactuals_swap_whole_terms_within_their_sentence(spark):
    docs_df = make_df(spark, [(1, "No cats here. The Cat sat with éCat and a cat!")])
    counterfactuals_df = generate_counterfactuals(docs_df, [("cat", "dog")]).select(
        "swapped", "variants"
    )
    assert set(counterfactuals_df.collect()) == {
        (" the dog sat with écat and a dog", 2),
        (" the  sat with écat and a ", 2),
    }


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, biased, labels):
    model = train_toxicity_model(biased[0], make_df(spark, labels, "labels"))
    assert score_texts(spark, model, "zorkish")[0] < THRESHOLD


def test_query_is_accurate_on_held_out_rows_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    for label, min_recall in ((0, 0.95), (1, 0.65)):
        predictions = [
            row.predicted for row in held_out_rows if labels[row.doc_id] == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions)

    flipped_labels = labels | {
        row.doc_id: 1 - labels[row.doc_id] for row in held_out_rows
    }
    documents = read_rows(sample_dir, "documents", "doc_id", "text")
    flipped_dir = write_corpus(
        tmp_path, documents=documents, labels=list(flipped_labels.items())
    )
    assert to_multiset(queries.toxicity_scores(spark, flipped_dir)) == to_multiset(rows)
