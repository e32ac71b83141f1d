"""Tests for language identification on unseen text and span segmentation of mixed-language text."""

import random
import re
import zlib
from collections import Counter
from itertools import groupby, pairwise, product

import numpy as np
import pytest

from loadloom.llm import queries
from loadloom.llm.language import train_language_model, viterbi
from tests.llm.corpus import (
    make_df,
    make_edge_case_documents,
    generate_text,
    read_rows,
    write_corpus,
)

# Synthetic languages: two with mostly overlapping Latin alphabets, and two in other scripts.
ALPHABETS = {
    "one": "aeioklmnst",
    "two": "aeiourzmnvö",
    "cyr": "абвгдежз",
    "han": "山川日月人",
}


@pytest.fixture(scope="module")
def identify(spark):
    rng = random.Random(14)
    languages = [*ALPHABETS] * 40
    labelled_rows = [
        (n, generate_text(rng, 150, ALPHABETS[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    model = train_language_model(
        make_df(spark, [*labelled_rows, (0, None, "mute"), *make_edge_case_documents()])
    )
    assert model.languages == sorted(ALPHABETS)

    def identify_languages(*texts, **options):
        docs_df = make_df(spark, list(enumerate(texts)))
        result_df = docs_df.select("doc_id", model.identify("text", **options))
        return [result for _, result in sorted(result_df.collect())]

    return identify_languages


def test_viterbi_matches_brute_force():
    lengths = np.array([4, 0, 6, 1, 6, 3])
    penalty = 0.8
    scores = np.random.default_rng(15).normal(size=(3, lengths.sum()))
    labels = viterbi(scores, lengths, penalty)
    for start, end in pairwise([0, *lengths.cumsum()]):
        path_scores = {
            path: scores[path, range(start, end)].sum()
            - penalty * np.count_nonzero(np.diff(path))
            for path in product(range(3), repeat=end - start)
        }
        assert tuple(labels[start:end]) == max(path_scores, key=path_scores.get)


def test_splits_mixed_text_into_language_spans(identify):
    rng = random.Random(16)
    span_specs = [
        ("one", "klst", 30),
        ("two", "rzvö", 60),
        ("cyr", "абв", 1),
        ("one", "klst", 10),
    ]
    parts = [
        generate_text(rng, word_count, alphabet)
        for _, alphabet, word_count in span_specs
    ]
    text = "😀 " + ". 12 ".join(parts)
    (result,) = identify(text)
    expected = [(lang, part) for (lang, _, _), part in zip(span_specs, parts)]
    assert [
        (span.lang, text[span.start : span.end]) for span in result.spans
    ] == expected
    assert result.lang == "two" and 0.5 < result.score < 0.7


def test_switch_penalty_prevents_split_on_loanword(identify):
    text = "kelst sitka rzö lokst tilks"
    assert [span.lang for span in identify(text)[0].spans] == ["one"]
    unpenalised = identify(text, switch_penalty=0)[0]
    assert [span.lang for span in unpenalised.spans] == ["one", "two", "one"]


def test_long_text_is_not_truncated(identify):
    rng = random.Random(17)
    text = (
        generate_text(rng, 30_000, ALPHABETS["one"])
        + " "
        + generate_text(rng, 40_000, ALPHABETS["two"])
    )
    assert identify(text)[0].lang == "two"


def test_only_texts_without_letters_are_undetermined(identify):
    assert identify(None, "", "12 ½ ... 😀 ́") == [("und", 0, [])] * 3
    unseen_letters, unseen_script = identify("ЯЮЭ", "ελληνικά")
    assert unseen_letters[:2] == ("cyr", 1)
    assert unseen_script.lang in ALPHABETS and 0 < unseen_script.score < 1


def test_training_raises_when_max_languages_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(
            make_df(spark, [(1, "text", lang) for lang in "abc"]), max_languages=2
        )


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, sample_dir).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rng = random.Random(27)
    held_out_ids = {n for n in range(60) if zlib.crc32(b"%d" % n) % 3 == 1}
    rows = [
        (n, generate_text(rng, 20), "held" if n in held_out_ids else "seen")
        for n in range(60)
    ]
    rows += [(*row, "seen") for row in make_edge_case_documents()]
    results = queries.document_languages(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert len(results) == len(rows) and {row.lang_pred for row in results} == {
        "seen",
        "und",
    }
    assert {row.doc_id for row in results if row.held_out} & set(
        range(60)
    ) == held_out_ids


def test_breaks_ties_by_language_order(identify):
    assert [result[:2] for result in identify("山川日 абв", "абв 山川日")] == [
        ("cyr", 0.5)
    ] * 2


def reference_spans(
    text: str, ngram_counts: dict[str, Counter]
) -> list[tuple[str, list[re.Match]]]:
    """Return (language, words) spans using unhashed n-grams and a Viterbi pass that stores full paths."""
    words = list(re.finditer("[a-z]+", text))
    paths = {lang: (0.0, []) for lang in ngram_counts}
    for word in words:
        frequencies = np.array(
            [
                [c[g] / c.total() for g in extract_ngrams(word[0])]
                for c in ngram_counts.values()
            ]
        )
        emissions = (
            np.log(0.99 * frequencies / (frequencies.mean(axis=0) + 1e-7) + 0.01).sum(
                axis=1
            )
            / 4
        )
        prev_paths, paths = paths, {}
        for lang, emission in zip(ngram_counts, emissions):
            score, path = max(
                (s - 12 * (prev_lang != lang), p)
                for prev_lang, (s, p) in prev_paths.items()
            )
            paths[lang] = (score + emission, [*path, lang])
    spans = groupby(zip(max(paths.values())[1], words), lambda pair: pair[0])
    return [(lang, [word for _, word in span]) for lang, span in spans]


def extract_ngrams(word: str) -> list[tuple[int, str]]:
    windows = product(range(1, 5), range(1, len(word) + 2))
    ngrams = [(size, f"{word} "[max(end - size, 0) : end]) for size, end in windows]
    return [ngram for ngram in ngrams if ngram != (1, " ")]


def test_query_matches_reference_on_mixed_texts(spark, tmp_path):
    rng = random.Random(29)
    alphabets = {"a": "ekl", "b": "erz", "c": "emn"}
    rows = [
        (n, generate_text(rng, 40, alphabets[lang]), lang)
        for n, lang in enumerate([*alphabets] * 15)
    ]
    for n in range(45, 70):
        parts = [
            generate_text(rng, rng.choice([1, 8, 15]), alphabets[rng.choice("abc")])
            for _ in range(3)
        ]
        rows.append((n, ", ".join(parts), None))
    rows += [(70, None, "a"), (71, "", "b"), (72, "1 2", "c")]
    ngram_counts = {lang: Counter() for lang in alphabets}
    for n, text, lang in rows:
        if lang and zlib.crc32(b"%d" % n) % 3 != 1:
            ngram_counts[lang].update(
                g
                for word in re.findall("[a-z]+", text or "")
                for g in extract_ngrams(word)
            )
    results = queries.document_languages(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    for row, (_, text, _) in zip(sorted(results), rows, strict=True):
        spans, letter_counts = reference_spans(text or "", ngram_counts), Counter()
        for lang, words in spans:
            letter_counts[lang] += sum(len(word[0]) for word in words)
        assert row.lang_pred == max(
            sorted(letter_counts), key=letter_counts.get, default="und"
        )
        assert row.spans == ",".join(
            f"{lang}:{w[0].start()}:{w[-1].end()}" for lang, w in spans
        )
