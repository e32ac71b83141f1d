"""Tests for ANN search: recall against brute force, exact distances and deterministic tie-breaking."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadloom.llm import queries
from loadloom.llm.kmeans_tree import KMeansTree
from loadloom.llm.neighbours import VectorIndex
from tests.llm.corpus import make_df, read_rows, write_corpus


def validate_and_compute_recall(result_df, rows: list[tuple], every: int) -> float:
    """Validate ranks, distances and ordering, then return mean recall@10 against brute force."""
    vectors = {vec_id: np.float32(vector).astype(float) for vec_id, vector in rows}
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    neighbours_by_query = defaultdict(list)
    recalls = []
    for row in sorted(result_df.collect()):
        neighbours_by_query[row.query_id].append(row)
    assert list(neighbours_by_query) == sorted(
        vec_id for vec_id in vectors if vec_id % every == 0
    )
    for query_id, neighbours in neighbours_by_query.items():
        distances = dict(zip(ids, np.linalg.norm(matrix - vectors[query_id], axis=1)))
        del distances[query_id]
        expected_ids = sorted(
            distances, key=lambda vec_id: (distances[vec_id], vec_id)
        )[:10]
        pairs = [(row.score, row.vec_id) for row in neighbours]
        assert [row.rank for row in neighbours] == list(range(1, len(expected_ids) + 1))
        assert pairs == sorted((distances[vec_id], vec_id) for _, vec_id in pairs)
        recalls.append(
            len({row.vec_id for row in neighbours} & set(expected_ids))
            / len(expected_ids)
        )
    return float(np.mean(recalls))


def test_recall_generalises_beyond_trial_queries_on_skewed_data(strained):
    rng = np.random.default_rng(9)
    points = (
        rng.normal(size=(3000, 16))
        + 3 * rng.normal(size=(12, 16))[np.arange(3000) % 12]
    )
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = make_df(strained, rows, "embeddings")
    index = VectorIndex.build(vectors_df, sample_rows=1000, leaf_size=8, block_rows=150)
    result_df = index.search(
        vectors_df.filter(F.col("vec_id") % 5 == 0), trial_queries=100
    )
    assert validate_and_compute_recall(result_df, rows, every=5) >= 0.9
    assert [
        row.vec_id for row in sorted(result_df.filter("query_id = 15").collect())
    ] == [vec_id for vec_id in range(0, 33, 3) if vec_id != 15]


def test_query_meets_recall_target(spark, sample_dir):
    rows = read_rows(sample_dir, "embeddings", "vec_id", "embedding")
    assert (
        validate_and_compute_recall(
            queries.nearest_neighbours(spark, sample_dir), rows, every=100
        )
        >= 0.9
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    valid_rows = [(0, [1, 0]), (1, [0, 1]), (2, [0, -1]), (-100, [3e38, 3e38])]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 2, 3],
    ]
    rows = [*valid_rows, (None, [1, 1]), *zip(range(100, 800, 100), invalid_vectors)]
    result_df = queries.nearest_neighbours(
        spark, write_corpus(tmp_path, embeddings=rows)
    )
    assert validate_and_compute_recall(result_df, valid_rows, every=100) == 1


def test_query_groups_by_dimension_and_index_rejects_mixed_dimensions(spark, tmp_path):
    rows = [(0, [1, 0]), (1, [2, 0]), (2, [4, 0]), (100, [1, 1, 1]), (3, [1, 1, 6])]
    result_df = queries.nearest_neighbours(
        spark, write_corpus(tmp_path, embeddings=rows)
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 3.0),
        (100, 1, 3, 5.0),
    ]
    with pytest.raises(ValueError, match="lengths 2 and 3"):
        VectorIndex.build(make_df(spark, rows, "embeddings"))


def test_deduplicates_queries_but_not_candidates(spark):
    vectors_df = make_df(spark, [(0, [1]), (0, [1]), (1, [3]), (1, [3])], "embeddings")
    result_df = VectorIndex.build(vectors_df).search(vectors_df.filter("vec_id = 0"))
    assert sorted(result_df.collect()) == [(0, 1, 1, 2.0), (0, 2, 1, 2.0)]


def test_best_bin_first_starts_at_assigned_leaf_and_visits_each_leaf_once():
    points = np.random.default_rng(10).normal(size=(500, 4))
    tree = KMeansTree.fit(points, branching=3, leaf_size=10)
    leaves = sorted(set(range(tree.node_count)) - set(tree.branches))
    for point, assigned_leaf in zip(points[:20], tree.leaves_of(points)):
        visited = list(tree.best_bins(point))
        assert visited[0] == assigned_leaf and sorted(visited) == leaves


def clustered(row_count: int) -> list[tuple]:
    """Generate vectors in tight clusters of 20, so the cluster count grows with the table."""
    rng = np.random.default_rng(11)
    centres = np.repeat(rng.normal(size=(row_count // 20, 6)), 20, axis=0)
    return list(enumerate((centres + rng.normal(size=(row_count, 6)) / 50).tolist()))


def test_leaf_size_is_bounded_and_scan_fraction_shrinks_as_table_grows(spark):
    scan_fractions = []
    for row_count in (1000, 12_000):
        rows = clustered(row_count)
        vectors_df = make_df(spark, rows, "embeddings")
        index = VectorIndex.build(vectors_df, sample_rows=100, full_leaf=64)
        queries_df = vectors_df.filter(F.col("vec_id") % 50 == 0)
        leaf_visits = index._visits_needed(index._queries(queries_df), 10, 0.95, 60)
        assert index.sizes.max() <= 64 and index.sizes.sum() == row_count
        scan_fractions.append(leaf_visits * index.sizes.max() / row_count)
    assert scan_fractions[1] < min(scan_fractions[0] / 2, 0.1)
    assert (
        validate_and_compute_recall(
            index.search(queries_df, trial_queries=60), rows, every=50
        )
        >= 0.9
    )


def test_tree_respects_memory_limit_without_dropping_rows(spark):
    rows = clustered(2000)
    vectors_df = make_df(spark, rows, "embeddings")
    index = VectorIndex.build(
        vectors_df, sample_rows=100, full_leaf=64, tree_bytes=12_000
    )
    assert (
        index.tree.node_count <= 68
        and index.sizes.max() > 64
        and index.sizes.sum() == 2000
    )
    assert (
        validate_and_compute_recall(
            index.search(vectors_df.filter("vec_id % 50 = 0")), rows, every=50
        )
        >= 0.9
    )
