"""Tests for vectorised tokenisation and sliding-window functions against reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loadloom.llm.batches import slice_by_bytes
from loadloom.llm.words import (
    WHITESPACE,
    TokenisedTexts,
    ngram_hashes,
    sliding_window_min,
)

deterministic_settings = settings(database=None, derandomize=True, deadline=None)
texts = st.lists(st.text("aB é\t\n\x00", max_size=90).map(str.encode), max_size=6)


@deterministic_settings
@given(texts)
def test_tokenisation_matches_regex(batch):
    words = TokenisedTexts.of(batch, WHITESPACE)
    expected = [re.findall(rb"[^\x20\x09-\x0d]+", text.lower()) for text in batch]
    assert [words.of_text(row) for row in range(len(batch))] == expected
    assert list(words.counts) == [len(tokens) for tokens in expected]


def test_word_hashes_are_distinct_and_case_insensitive_at_any_length():
    distinct_words = [
        b"a" * length + suffix for length in range(45) for suffix in (b"b", b"c")
    ]
    hashes = TokenisedTexts.of(
        [b" ".join(distinct_words), b"  ".join(distinct_words).upper()], WHITESPACE
    ).hashes()
    assert len(set(hashes)) == len(distinct_words)
    assert list(hashes[: len(distinct_words)]) == list(hashes[len(distinct_words) :])


@deterministic_settings
@given(st.lists(st.integers(0, 3), max_size=40), st.integers(1, 13))
def test_sliding_window_min_and_ngram_hashes_match_reference_windows(values, size):
    windows = [
        tuple(values[start : start + size]) for start in range(len(values) - size + 1)
    ]
    array = np.array(values, np.uint64)
    assert list(sliding_window_min(array, size)) == [min(window) for window in windows]
    hashes = ngram_hashes(array, size)
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_slices_by_byte_limit_without_splitting_texts():
    slices = slice_by_bytes(pa.array(["aaa", "", "bb", "c" * 99, "d", "e"]), 5)
    assert [(s.start, s.stop) for s in slices] == [(0, 3), (3, 4), (4, 6)]
