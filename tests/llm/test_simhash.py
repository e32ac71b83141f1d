"""Tests for SimHash fingerprints, edges and near-duplicate groups against an all-pairs reference."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from loadloom.llm import bk_trees, queries
from loadloom.llm.components import connected_components
from loadloom.llm.simhash import drop_near_duplicates
from tests.helpers import get_executed_plan
from tests.llm.corpus import (
    to_multiset,
    make_df,
    make_edge_case_documents,
    generate_text,
    read_rows,
    write_corpus,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 2, 1)) if words else []
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[n : n + 3]), 42) for n in shingle_starts],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_roots(values, radius: int) -> dict[int, int]:
    components = {value: {value} for value in values}
    for left, right in combinations(components, 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and components[
            left
        ] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {value: min(component) for value, component in components.items()}


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_component_roots(fingerprints, 2)
    ids_by_root = {}
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids_by_root.setdefault(roots[fingerprint], set()).add(doc_id)
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(ids_by_root[roots[fingerprint]] - {None}, default=None),
        )
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


def make_near_duplicates() -> list[tuple]:
    rng = random.Random(6)
    base_text = generate_text(rng, 400)
    repeated_text = generate_text(rng, 30)
    variants = [f"{base_text} {generate_text(rng, n % 9)}" for n in range(120)]
    texts = [
        *variants,
        *[repeated_text, repeated_text.upper().replace(" ", "\n ")] * 60,
        "two words",
        "TWO  words",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, repeated_text), *make_edge_case_documents()]


def make_clustered_values() -> list[int]:
    """Generate fingerprints: a dense cluster varying in 14 bits, a chain of 2-bit steps, and outliers."""
    rng = random.Random(7)
    centre = rng.getrandbits(64)
    bits = rng.sample(range(64), 14)
    cluster = [
        centre ^ sum(rng.getrandbits(1) << bit for bit in bits) for _ in range(350)
    ]
    chain = [(1 << 2 * steps) - 1 for steps in range(33)]
    values = {*cluster, *chain, *(rng.getrandbits(64) for _ in range(100))}
    return np.array(sorted(values), np.uint64).view(np.int64).tolist()


def test_query_matches_brute_force(either, sample_dir, tmp_path):
    rows = (
        read_rows(sample_dir, "documents", "doc_id", "text")[300:]
        + make_near_duplicates()
    )
    result_df = queries.simhash_groups(either, write_corpus(tmp_path, documents=rows))
    assert to_multiset(result_df) == to_multiset(reference_groups(rows))


@pytest.mark.parametrize("radius, tree_size", [(1, 16), (2, 24), (3, 8192)])
def test_splitting_oversized_shards_preserves_connectivity(spark, radius, tree_size):
    values = make_clustered_values()
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": values}))
    roots_df = connected_components(
        bk_trees.find_hamming_edges(fingerprints_df, radius, tree_size)
    )
    assert dict(zip(values, values)) | dict(
        roots_df.collect()
    ) == reference_component_roots(values, radius)


def test_bk_tree_finds_all_pairs_within_radius_without_exhaustive_search(monkeypatch):
    values = make_clustered_values()
    comparison_counts = []
    original_distances = bk_trees._distances
    nodes = pa.array([values])
    batch = pa.record_batch(
        {"nodes": nodes, "edges": bk_trees.build_trees(nodes), "probes": nodes}
    )

    def distances_spy(left, right):
        comparison_counts.append(len(left))
        return original_distances(left, right)

    monkeypatch.setattr(bk_trees, "_distances", distances_spy)
    actual_pairs = {
        pair for pairs in bk_trees.search_trees(batch, 2) for pair in zip(*pairs)
    }
    assert actual_pairs == {
        (a, b) for a in values for b in values if ((a ^ b) % 2**64).bit_count() <= 2
    }
    assert sum(comparison_counts) < len(values) ** 2 / 3


def test_connected_components_converges_on_long_random_path(spark):
    nodes = random.Random(8).sample(range(-500, 500), 300)
    edges_df = spark.createDataFrame(
        [*pairwise(nodes), (7000, 7000), (7001, None)], "a long, b long"
    )
    expected = dict.fromkeys(set(nodes) - {min(nodes)}, min(nodes))
    assert dict(connected_components(edges_df).collect()) == expected


def test_deduplication_keeps_one_unchanged_row_per_group(either):
    rows = make_near_duplicates()
    kept_rows = to_multiset(drop_near_duplicates(make_df(either, rows)))
    fingerprints = {text: reference_fingerprint(text) for _, text in rows}
    roots = reference_component_roots(fingerprints.values(), 2)
    assert kept_rows <= to_multiset(make_df(either, rows))
    assert sorted(
        roots[fingerprints[row[1]]] for row in kept_rows.elements()
    ) == sorted(set(roots.values()))
    assert {row[0] for row in kept_rows} == {
        group_id for _, _, group_id in reference_groups(rows)
    }


def test_deduplication_shuffles_texts_once(strained, small_dir):
    docs_df = queries.read_corpus_table(strained, small_dir, "documents")
    plan_after_join, _, _ = get_executed_plan(drop_near_duplicates(docs_df)).partition(
        "LeftAnti"
    )
    assert "Exchange" not in plan_after_join


def test_deduplication_avoids_text_shuffle_when_duplicate_keys_fit_broadcast(
    spark, small_dir
):
    plan = get_executed_plan(
        drop_near_duplicates(queries.read_corpus_table(spark, small_dir, "documents"))
    )
    assert "BroadcastExchange" in plan and "hashpartitioning" not in plan
