"""Tests for the run-length BWT index and sharded substring deduplication against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadloom.llm import queries
from loadloom.llm.repeats import remove_duplicate_substrings
from loadloom.llm.run_index import RunLengthBWTIndex
from tests.llm.corpus import (
    to_multiset,
    make_df,
    make_edge_case_documents,
    generate_text,
    read_rows,
)


def reference_remove_repeats(rows: list[tuple], window: int) -> list[tuple]:
    """Return (ID, byte length, kept bytes, removed spans) for each row by counting every window."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[n : n + window] for text in texts for n in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if window_counts[text[start : start + window]] > 1:
                duplicate_mask[start : start + window] = True
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        kept_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        results.append((doc_id, len(text), kept_bytes, tuple(map(tuple, spans))))
    return results


def run_remove_repeats(spark, rows: list[tuple], window: int, **options) -> list[tuple]:
    results = remove_duplicate_substrings(
        make_df(spark, rows), window, **options
    ).collect()
    return [(*row[:3], tuple(row.removed)) for row in results]


@settings(database=None, derandomize=True, deadline=None)
@given(st.lists(st.text("ab\x00", max_size=40).map(str.encode), min_size=1, max_size=4))
def test_matching_statistics_match_brute_force(texts):
    def longest_repeat_length(text: bytes, start: int) -> int:
        suffixes = [other[n:] for other in texts for n in range(len(other))]
        substrings = (text[start:end] for end in range(start + 1, len(text) + 1))
        return sum(
            sum(suffix.startswith(s) for suffix in suffixes) > 1 for s in substrings
        )

    expected = [
        longest_repeat_length(text, start)
        for text in texts
        for start in range(len(text) + 1)
    ]
    assert list(RunLengthBWTIndex.of(texts).matching_statistics()) == expected


@settings(database=None, derandomize=True, deadline=None, max_examples=300)
@given(
    st.lists(st.text("bd\x00", max_size=30).map(str.encode), min_size=1, max_size=4),
    st.lists(st.text("abcde\x00", max_size=30).map(str.encode), max_size=4),
)
def test_index_finds_longest_matches_for_streamed_patterns(texts, extra_patterns):
    def longest_match_length(pattern: bytes, start: int) -> int:
        substrings = (pattern[start:end] for end in range(start + 1, len(pattern) + 1))
        return sum(any(substring in text for text in texts) for substring in substrings)

    patterns = [*extra_patterns, texts[0], b"".join(texts)]
    expected = [
        longest_match_length(pattern, start)
        for pattern in patterns
        for start in range(len(pattern) + 1)
    ]
    assert list(RunLengthBWTIndex.of(texts).matching_statistics(patterns)) == expected


def test_join_avoids_shuffling_bucketed_texts_and_leaves_no_temp_tables(strained):
    tables_before = strained.catalog.listTables()
    result_df = remove_duplicate_substrings(
        make_df(strained, [(1, "abcdefgh"), (2, "-abcdefgh")]), 8
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1
    assert strained.catalog.listTables() == tables_before
    assert to_multiset(result_df.select("doc_id", "kept")) == to_multiset(
        [(1, b""), (2, b"-")]
    )


def test_index_stores_bwt_runs_and_adds_one_run_per_duplicate():
    index = RunLengthBWTIndex.of([b"banana"])
    assert list(zip(index.run_symbols, index.run_lengths)) == [
        (ord("b"), 1),
        (ord("n"), 2),
        (256, 1),
        (ord("a"), 3),
    ]
    text = generate_text(random.Random(18), 300).encode()
    single_copy_runs, multi_copy_runs = (
        len(RunLengthBWTIndex.of([text] * copies).run_lengths) for copies in (1, 50)
    )
    assert multi_copy_runs == single_copy_runs + 49


def test_handles_boundaries_overlaps_and_edge_case_rows(spark):
    rng = random.Random(19)
    at_threshold, too_short, intra_doc, split_text = (
        generate_text(rng, 200)[:size] for size in (400, 399, 450, 600)
    )
    texts = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        at_threshold,
        f"<{too_short}>",
        f"[{too_short}]",
        f"é{too_short}1",
    ]
    texts += [
        f"©{too_short}2",
        f"1{intra_doc}2{intra_doc}3",
        split_text,
        split_text[:300],
        split_text[300:],
    ]
    texts += ["x" * 400, "y" * 401, "pq" * 201, f"A{generate_text(rng, 9)[:40] * 11}B"]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    assert to_multiset(run_remove_repeats(spark, rows, 400)) == to_multiset(
        reference_remove_repeats(rows, 400)
    )


@pytest.mark.parametrize("window, anchor_load", [(400, 3000), (24, 200)])
def test_splitting_skewed_anchors_preserves_all_matches(strained, window, anchor_load):
    rng = random.Random(20)
    shared_text = generate_text(rng, window)

    def generate_noise() -> str:
        return "".join(rng.choices("01", k=window // 2))

    sizes = (window // 2, window - 8, window + 30)
    texts = [
        generate_noise() + shared_text[: sizes[n % 3]] + generate_noise()
        for n in range(240)
    ]
    rows = list(enumerate([*texts, *texts[:1] * 120]))
    results = run_remove_repeats(strained, rows, window, anchor_load=anchor_load)
    assert to_multiset(results) == to_multiset(reference_remove_repeats(rows, window))


def test_query_matches_brute_force(spark, small_dir):
    rows = read_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, kept_bytes, spans in reference_remove_repeats(rows, 400)
    ]
    assert to_multiset(queries.repeated_passages(spark, small_dir)) == to_multiset(
        expected
    )
