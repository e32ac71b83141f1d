"""Lloyd's k-means in exact integer arithmetic, with zone map pruning.

The vectors are sorted into zones once. In each iteration, a zone's bounding box prunes centroids
that can't be nearest to any of its vectors, and exact distances are computed only for the rest. A
zone with a single candidate contributes its precomputed sum. Integer arithmetic makes the result
independent of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.llm.zone_maps import Zone, build_zone_map, iter_zones
from loadloom.sources.scratch import stored

_ASSIGNMENTS_DDL = "vec_id long, cluster int, distance long"
_PARTIAL_SUMS_DDL = "cluster long, axis long, rows long, total long"
# Upper limit on clusters * dimensions, because all centroids are sent to every task.
MAX_CENTROID_CELLS = 1 << 23


@dataclass(frozen=True)
class KMeansResult:
    """The final ``centroids``, and each vector's ``vec_id``, ``cluster`` and ``distance``."""

    centroids: np.ndarray
    assignments: DataFrame

    def clusters(self) -> DataFrame:
        """Return ``centroid``, ``size`` and ``cluster_inertia`` per ``cluster``, even if empty."""
        spark = self.assignments.sparkSession
        num_clusters = len(self.centroids)
        centroids = pa.array(self.centroids.tolist(), pa.list_(pa.int64()))
        table = pa.table(
            {"cluster": np.arange(num_clusters, dtype=np.int32), "centroid": centroids}
        )
        cluster_stats = self.assignments.groupBy("cluster").agg(
            F.count("*").alias("size"), F.sum("distance").alias("cluster_inertia")
        )
        return (
            spark.createDataFrame(table)
            .join(cluster_stats, "cluster", "left")
            .fillna(0)
        )


def quantise_vectors(
    vectors: DataFrame, dimensions: int, scale: int = 256
) -> DataFrame:
    """Quantise each ``vec_id``'s ``embedding`` to an integer ``point`` using floor(scale * x).

    Drops vectors that are null, have the wrong length, or contain a null or non-finite value.
    """
    vector = F.col("embedding").cast("array<double>")
    is_valid = (F.size(vector) == dimensions) & F.forall(
        vector, lambda x: F.abs(x) < math.inf
    )
    point = F.transform(vector, lambda x: F.floor(x * scale))
    return vectors.filter(is_valid).select(
        F.col("vec_id").cast("long"), point.alias("point")
    )


def k_means(
    points: DataFrame, clusters: int, rounds: int, seed: int = 0, block_rows: int = 256
) -> KMeansResult:
    """Cluster rows of ``vec_id`` and ``point``, where points are integer arrays of equal length.

    Centroids are initialised to the points with the smallest SHA-256 of ``<seed>:<vec_id>``, null
    ids last. With fewer points than clusters there is one centroid per point, and empty input gives
    an empty result. Each iteration assigns every point to its nearest centroid, breaking ties by
    lowest index, and updates each non-empty cluster's centroid to its mean, rounded down. A final
    assignment step follows. Distances are squared Euclidean. Rows with null or duplicate ids count
    as separate points, and other columns are ignored. Raises ``ValueError`` if a distance could
    overflow 64 bits.
    """
    spark = points.sparkSession
    points = points.select(F.col("vec_id").cast("long"), "point")
    if min(clusters, block_rows) < 1 or rounds < 0:
        raise ValueError(
            "clusters and block_rows must be at least 1, and rounds at least 0"
        )
    value_bounds = (F.min(F.array_min("point")), F.max(F.array_max("point")))
    length_bounds = (F.min(F.size("point")), F.max(F.size("point")))
    points = points.filter(F.size(F.array_compact("point")) == F.size("point"))
    row_count, low, high, min_length, dimensions = points.agg(
        F.count("*"), *value_bounds, *length_bounds
    ).first()
    if not dimensions:
        return KMeansResult(
            np.zeros((0, 0), np.int64), spark.createDataFrame([], _ASSIGNMENTS_DDL)
        )
    if min_length != dimensions or clusters * dimensions > MAX_CENTROID_CELLS:
        raise ValueError(
            "the points differ in length, or the centroids are too many for a task"
        )
    if max(-low, high) >= math.isqrt((1 << 61) // dimensions):
        raise ValueError(
            f"components from {low} to {high} are too large for exact distances"
        )

    sample_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    initial_rows = points.orderBy(sample_key.asc_nulls_last(), "point").take(clusters)
    centroids = np.array([row.point for row in initial_rows], np.int64)
    int32_points = points.withColumn("point", F.col("point").cast("array<int>"))
    zones = build_zone_map(int32_points, row_count, low, high, block_rows)
    for _ in range(rounds):
        centroids, prev_centroids = _update_centroids(zones, centroids), centroids
        if (centroids == prev_centroids).all():
            break
    assignments = zones.mapInArrow(
        partial(_assign_clusters, centroids), _ASSIGNMENTS_DDL
    )
    return KMeansResult(centroids, stored(assignments, "assignments"))


def _update_centroids(zones: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration. Each task emits only a partial sum per centroid and axis."""
    sums = (
        zones.mapInArrow(partial(_compute_partial_sums, centroids), _PARTIAL_SUMS_DDL)
        .groupBy("cluster", "axis")
        .agg(F.sum("rows"), F.sum("total"))
    )
    cluster, axis, counts, totals = (
        column.to_numpy() for column in sums.toArrow().columns
    )
    new_centroids = centroids.copy()
    new_centroids[cluster, axis] = totals // counts
    return new_centroids


def _find_nearest_centroids(
    zone: Zone, centroids: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return each point's nearest centroid index. Candidates are sorted, so ties pick the lowest."""
    candidate_centroids = centroids[candidates]
    return candidates[
        (
            np.square(candidate_centroids).sum(axis=1)
            - 2 * (zone.points @ candidate_centroids.T)
        ).argmin(axis=1)
    ]


def _compute_partial_sums(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(centroids), np.int64)
    totals = np.zeros_like(centroids)
    for zone in iter_zones(batches):
        candidates = zone.candidates(centroids)
        if len(candidates) == 1:
            counts[candidates] += len(zone.ids)
            totals[candidates] += zone.total
        else:
            nearest = _find_nearest_centroids(zone, centroids, candidates)
            counts += np.bincount(nearest, minlength=len(counts))
            np.add.at(totals, nearest, zone.points)
    cluster, axis = np.nonzero(np.broadcast_to(counts[:, None], totals.shape))
    columns = [cluster, axis, counts[cluster], totals[cluster, axis]]
    yield pa.record_batch(columns, ["cluster", "axis", "rows", "total"])


def _assign_clusters(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for zone in iter_zones(batches):
        nearest = _find_nearest_centroids(zone, centroids, zone.candidates(centroids))
        distances = np.square(zone.points - centroids[nearest]).sum(axis=1)
        columns = [zone.ids, nearest.astype(np.int32), distances]
        yield pa.record_batch(columns, ["vec_id", "cluster", "distance"])
