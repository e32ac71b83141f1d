"""Test that zone-map k-means matches Lloyd's algorithm and that bounding boxes prune centroids."""

import hashlib
import itertools
import math
from collections import Counter

import numpy as np
import pytest

from loadloom.llm import queries
from loadloom.llm.clustering import k_means, quantise_vectors
from loadloom.llm.zone_maps import hilbert_keys, build_zone_map, iter_zones
from tests.llm.corpus import to_multiset, make_df, read_rows, write_corpus


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(rows, dimensions, clusters, rounds, seed):
    """Return assignments and centroids, computing every point-to-centroid distance by brute force."""
    valid_rows = [
        (vec_id, [math.floor(256 * float(np.float32(x))) for x in vector])
        for vec_id, vector in rows
        if len(vector or []) == dimensions
        and np.isfinite(np.array(vector, float)).all()
    ]
    shuffled_rows = sorted(
        valid_rows,
        key=lambda row: (row[0] is None, sha256_hex(f"{seed}:{row[0]}"), row[1]),
    )
    points, centroids = (
        np.array([p for _, p in subset])
        for subset in (valid_rows, shuffled_rows[:clusters])
    )
    for iteration in range(rounds + 1):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for cluster in set(nearest) if iteration < rounds else ():
            members = points[nearest == cluster]
            centroids[cluster] = members.sum(axis=0) // len(members)
    ids = (vec_id for vec_id, _ in valid_rows)
    return (
        list(zip(ids, nearest.tolist(), distances.min(axis=1).tolist())),
        centroids.tolist(),
    )


def make_blobs(num_points: int) -> np.ndarray:
    rng = np.random.default_rng(11)
    return (
        rng.normal(size=(num_points, 3))
        + 12 * rng.normal(size=(15, 3))[np.arange(num_points) % 15]
    )


def test_query_matches_reference_kmeans(spark, sample_dir):
    rows = read_rows(sample_dir, "embeddings", "vec_id", "embedding")
    assignments, centroids = reference_kmeans(
        rows, dimensions=64, clusters=40, rounds=5, seed=2
    )
    inertia = Counter()
    for _, cluster, distance in assignments:
        inertia[cluster] += distance
    assert to_multiset(queries.embedding_clusters(spark, sample_dir)) == to_multiset(
        (
            *row,
            inertia[row[1]],
            inertia.total(),
            sha256_hex(",".join(map(str, centroids[row[1]]))),
        )
        for row in assignments
    )


def test_kmeans_matches_reference_with_skew_ties_and_edge_cases(strained):
    points = make_blobs(1500)
    points[::3] = points[0]
    invalid_vectors = [
        None,
        [],
        [1, 2],
        [1, None, 2],
        [1, math.nan, 2],
        [-math.inf, 1, 2],
    ]
    edge_case_rows = [
        (None, [0, 0, 0]),
        (7, [-0.001, 5, 5]),
        (7, [-0.001, 5, 5]),
        *enumerate(invalid_vectors, 5000),
    ]
    rows = [*enumerate(points.tolist()), *edge_case_rows]
    result = k_means(
        quantise_vectors(make_df(strained, rows, "embeddings"), 3), 12, 3, block_rows=16
    )
    assignments, centroids = reference_kmeans(
        rows, dimensions=3, clusters=12, rounds=3, seed=0
    )
    assert (
        to_multiset(result.assignments) == to_multiset(assignments)
        and result.centroids.tolist() == centroids
    )
    sizes = Counter(cluster for _, cluster, _ in assignments)
    assert to_multiset(result.clusters().select("cluster", "size")) == to_multiset(
        (c, sizes[c]) for c in range(12)
    )


def test_bounding_boxes_prune_candidates_but_keep_nearest_centroid(spark):
    points = np.floor(256 * np.float32(make_blobs(6000))).astype(int)
    points_df = quantise_vectors(
        make_df(spark, list(enumerate((points / 256).tolist())), "embeddings"), 3
    )
    zone_map_df = build_zone_map(
        points_df.selectExpr("vec_id", "CAST(point AS array<int>)"),
        6000,
        -9999,
        9999,
        16,
    )
    zones = list(iter_zones(zone_map_df.toArrow().to_batches()))
    centroids = points[:15]
    assert sum(len(zone.ids) for zone in zones) == 6000
    assert np.mean([len(zone.candidates(centroids)) for zone in zones]) < 3
    for zone in zones:
        nearest = ((zone.points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        assert set(nearest) <= set(zone.candidates(centroids))


@pytest.mark.parametrize("dimensions, bits", [(1, 5), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(cells)
        and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    )


def test_handles_empty_input_and_fewer_vectors_than_clusters(spark, tmp_path):
    assert queries.embedding_clusters(spark, write_corpus(tmp_path)).collect() == []
    rows = [(1, [1.0] * 64), (None, [2.0] * 64)]
    result_df = queries.embedding_clusters(
        spark, write_corpus(tmp_path, embeddings=rows)
    )
    assert to_multiset(result_df.drop("centroid_sha256")) == to_multiset(
        [(1, 0, 0, 0, 0), (None, 1, 0, 0, 0)]
    )


def test_rejects_points_whose_distances_would_overflow(spark):
    with pytest.raises(ValueError, match="too large for exact distances"):
        k_means(
            quantise_vectors(make_df(spark, [(1, [3e38]), (2, [0])], "embeddings"), 1),
            1,
            1,
        )
