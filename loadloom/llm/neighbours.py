"""Approximate nearest-neighbour search by Euclidean distance, tuned to a target recall.

A k-means tree is fitted on a bounded sample and sent to the tasks, which assign each vector to a
leaf. Oversized leaves are split into subtrees fitted on the executors, so the tree grows with the
table. Queries probe leaves in best-bin-first order. The probe count is calibrated by running a
brute-force search on a sample of queries and adding probes until the target recall is reached.

For the search, adjacent leaves are packed into *cells*, and each cell is cogrouped with the queries
that probe it. A cell with too many vectors or queries is split into blocks on both sides, so task
size stays bounded under skew, even when a third of all vectors are identical.
"""

from __future__ import annotations

import logging
import math
import pickle
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.llm.batches import flatten_lists, run_start_mask, segment_indices
from loadloom.llm.kmeans_tree import KMeansTree
from loadloom.llm.sampling import bounded_sample
from loadloom.session import parallelism
from loadloom.sources.scratch import ScratchTable, stored

log = logging.getLogger(__name__)

# Each vector dimension needs its own index, so inputs with more distinct dimensions are rejected.
MAX_DISTINCT_DIMENSIONS = 64
# The tree is sent to every task, so its size is capped. Leaves left oversized are scanned in full.
MAX_TREE_BYTES = 128 << 20

_CANDIDATES_DDL = "query_id long, vec_id long, score double, leaf int"
_CANDIDATES_SCHEMA = pa.schema(
    {"query_id": "i8", "vec_id": "i8", "score": "f8", "leaf": "i4"}
)
_NODE_OVERHEAD_BYTES = 128
_QUERY_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 8192
# Well above the rounding error of a squared distance computed by matrix product, relative to the
# squared norms of the vectors.
_ROUNDING_TOLERANCE = 1e-12


def knn_search_by_dimension(
    vectors: DataFrame, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Run :meth:`VectorIndex.search` for each query against the vectors of the same dimension.

    Distance is undefined across dimensions. Extra columns are ignored; empty input returns no rows.
    """
    distinct_dims = (
        _filter_valid_vectors(queries)
        .select(F.size("vector"))
        .distinct()
        .take(MAX_DISTINCT_DIMENSIONS + 1)
    )
    if len(distinct_dims) > MAX_DISTINCT_DIMENSIONS:
        raise ValueError(
            f"the queries have more than {MAX_DISTINCT_DIMENSIONS} different lengths"
        )
    results = [
        VectorIndex.build(vectors.filter(matches_dim)).search(
            queries.filter(matches_dim), k
        )
        for matches_dim in (
            F.size("embedding") == dim for (dim,) in distinct_dims or [(0,)]
        )
    ]
    return reduce(DataFrame.union, results)


@dataclass(frozen=True)
class VectorIndex:
    """Materialised ``rows`` (``vec_id``, ``vector``, ``leaf``) with row counts per tree node."""

    rows: DataFrame
    tree: KMeansTree
    sizes: np.ndarray
    dimensions: int
    block_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_rows: int = 32_768,
        branching: int = 16,
        leaf_size: int = 32,
        block_rows: int = 4096,
        full_leaf: int = 256,
        tree_bytes: int = MAX_TREE_BYTES,
    ) -> VectorIndex:
        """Build an index over the valid ``vec_id`` and ``embedding`` rows.

        The top of the tree is fitted on ``sample_rows`` rows. A leaf with more than ``full_leaf``
        distinct vectors is split using a sample of about ``block_rows``, as long as the tree fits
        in ``tree_bytes``.

        Rows are skipped if the id is null, or if the vector is null, all zeros, or contains a null
        or non-finite value. Rows with duplicate ids are all indexed. Mixed dimensions raise
        ``ValueError``.
        """
        valid_df = _filter_valid_vectors(vectors)
        dim_col = F.size("vector")
        min_dim, max_dim = valid_df.agg(F.min(dim_col), F.max(dim_col)).first()
        if min_dim != max_dim:
            raise ValueError(
                f"one index can't hold vectors of lengths {min_dim} and {max_dim}"
            )
        dimensions = max_dim or 1
        sample = _to_matrix(
            bounded_sample(valid_df, sample_rows, "vec_id").toArrow(), dimensions
        )
        tree = KMeansTree.fit(sample, branching, leaf_size)
        table = ScratchTable(vectors.sparkSession, "vectors")
        rows = table.replace(_assign_leaves(valid_df, tree, dimensions))
        max_nodes = tree_bytes // (8 * dimensions + _NODE_OVERHEAD_BYTES)
        split_leaves = partial(
            _build_subtrees, full=full_leaf, sample_rows=block_rows, branching=branching
        )
        while subtrees := split_leaves(rows, dimensions, max_nodes - tree.node_count):
            tree = tree.grafted(subtrees)
            rows = table.replace(_assign_leaves(rows, tree, dimensions))
        sizes = _count_rows_by(rows, "leaf", tree.node_count)
        return cls(rows, tree, sizes, dimensions, block_rows)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        recall: float = 0.95,
        trial_queries: int = 256,
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each valid query, excluding its own id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact distance as ``score``.
        Ties are broken by the smaller id. If the index has fewer than ``k`` rows, all are returned.
        Queries that don't match the index dimension are skipped, and queries with the same id are
        deduplicated by keeping the smallest vector.
        """
        queries_df = self._queries(queries)
        num_probes = self._visits_needed(queries_df, k, recall, trial_queries)
        cells = _cells(self.sizes, self.block_rows)
        plan_probes = partial(
            _plan_probes, tree=self.tree, sizes=self.sizes, cells=cells
        )
        probes_df = stored(
            queries_df.repartition(
                parallelism(queries_df.sparkSession), "vec_id"
            ).mapInArrow(
                partial(plan_probes, visits=num_probes, least_rows=k + 1),
                "vec_id long, vector array<double>, cell int, leaves array<int>",
            ),
            "visits",
        )
        row_blocks = self._blocks_of_cell(np.bincount(cells, self.sizes))
        query_blocks = self._blocks_of_cell(
            _count_rows_by(probes_df, "cell", cells[-1] + 1)
        )
        rows = self.rows.withColumn("cell", _int_array_literal(cells)[F.col("leaf")])
        rows = _replicate_for_block_join(
            rows, "row_block", row_blocks, "query_block", query_blocks
        )
        probes_df = _replicate_for_block_join(
            probes_df, "query_block", query_blocks, "row_block", row_blocks
        )
        block_keys = ["cell", "row_block", "query_block"]
        dimensions = self.dimensions

        def search_block(queries: pa.Table, rows: pa.Table) -> pa.Table:
            return _find_nearest_neighbours(queries, rows, dimensions, k)

        cogrouped = probes_df.groupBy(*block_keys).cogroup(rows.groupBy(*block_keys))
        return _select_top_k(
            cogrouped.applyInArrow(search_block, _CANDIDATES_DDL), k
        ).drop("leaf")

    def _queries(self, queries: DataFrame) -> DataFrame:
        valid_df = _filter_valid_vectors(queries).filter(
            F.size("vector") == self.dimensions
        )
        return stored(
            valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries"
        )

    def _visits_needed(
        self, queries: DataFrame, k: int, recall: float, trial_queries: int
    ) -> int:
        """Increase the probe count until sample recall minus two standard errors meets the target."""
        sample = bounded_sample(queries, trial_queries, "vec_id").toArrow()
        exact_search = partial(
            _brute_force_search, queries=sample, dimensions=self.dimensions, k=k
        )
        ground_truth_df = _select_top_k(
            self.rows.mapInArrow(exact_search, _CANDIDATES_DDL), k
        )
        true_leaves = dict(
            ground_truth_df.groupBy("query_id").agg(F.collect_list("leaf")).collect()
        )
        probe_ranks = []
        for query_id, vector in zip(
            sample["vec_id"].to_pylist(), _to_matrix(sample, self.dimensions)
        ):
            if query_id in true_leaves:
                target_leaves, probe_order = set(
                    true_leaves[query_id]
                ), self.tree.best_bins(vector)
                hits = (
                    (leaf, rank)
                    for rank, leaf in enumerate(probe_order, 1)
                    if leaf in target_leaves
                )
                rank_by_leaf = dict(islice(hits, len(target_leaves)))
                probe_ranks.append(
                    np.array([rank_by_leaf[leaf] for leaf in true_leaves[query_id]])
                )
        num_probes = 1
        while probe_ranks and num_probes < self.tree.node_count:
            recalls = np.array([np.mean(ranks <= num_probes) for ranks in probe_ranks])
            if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= recall:
                log.info(
                    "%d leaf visits reach a recall of %.3f in the trial",
                    num_probes,
                    recalls.mean(),
                )
                break
            num_probes = math.ceil(num_probes * 1.1)
        return num_probes

    def _blocks_of_cell(self, counts: np.ndarray) -> Column:
        return _int_array_literal(np.maximum(np.ceil(counts / self.block_rows), 1))[
            F.col("cell")
        ]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return vectors.filter(is_valid).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


def _assign_leaves(rows: DataFrame, tree: KMeansTree, dimensions: int) -> DataFrame:
    @F.arrow_udf("int")
    def find_leaf(vectors: pa.Array) -> pa.Array:
        return pa.array(
            tree.leaves_of(flatten_lists(vectors)[0].reshape(-1, dimensions))
        )

    return rows.withColumn("leaf", find_leaf("vector"))


def _build_subtrees(
    rows: DataFrame,
    dimensions: int,
    room: int,
    full: int,
    sample_rows: int,
    branching: int,
) -> dict[int, KMeansTree]:
    """Fit a subtree for each oversized leaf, largest first, within a budget of ``room`` nodes.

    Identical vectors can't be split, so they count once and a hot vector doesn't skew its group.
    """

    def fit_subtree(sample: pa.Table) -> pa.Table:
        leaf_info = sample.select(["leaf", "size"]).slice(0, 1)
        leaf_size = max(
            full * len(sample) // (2 * leaf_info["size"][0].as_py()),
            min(full // 2, 16),
            1,
        )
        tree = KMeansTree.fit(_to_matrix(sample, dimensions), branching, leaf_size)
        subtree_info = leaf_info.append_column("nodes", [[tree.node_count]])
        return subtree_info.append_column("branches", [[pickle.dumps(tree.branches)]])

    vector_hash = F.xxhash64("vector", "leaf")
    spark = rows.sparkSession
    sizes_df = rows.groupBy("leaf").agg(F.count_distinct(vector_hash).alias("size"))
    with ScratchTable(spark, "subtrees") as table:
        oversized_df = table.replace(sizes_df.filter(F.col("size") > full))
        if oversized_df.isEmpty():
            return {}
        sample_df = rows.join(F.broadcast(oversized_df), "leaf").filter(
            F.pmod(vector_hash, "size") < sample_rows
        )
        sample_df = sample_df.select("leaf", "size", "vector").distinct()
        by_leaf = sample_df.repartition(parallelism(spark), "leaf").groupBy("leaf")
        subtrees_df = by_leaf.applyInArrow(
            fit_subtree, "leaf int, size long, nodes long, branches binary"
        )
        subtrees_df = table.replace(subtrees_df.filter(F.col("nodes") > 1))
        candidates = (
            subtrees_df.drop("branches").orderBy(F.desc("size"), "leaf").toArrow()
        )
        selected = candidates.filter(
            np.cumsum(candidates["nodes"].to_numpy()) <= room
        ).select(["leaf"])
        if len(selected) < len(candidates):
            log.warning(
                "the tree has no room to split %d full leaves",
                len(candidates) - len(selected),
            )
        if not len(selected):
            return {}
        subtree_rows = subtrees_df.join(
            F.broadcast(spark.createDataFrame(selected)), "leaf"
        ).collect()
        return {
            row.leaf: KMeansTree(pickle.loads(row.branches), row.nodes)
            for row in subtree_rows
        }


def _count_rows_by(rows: DataFrame, column: str, length: int) -> np.ndarray:
    """Count rows per node or cell. The collected result is bounded by the size of the tree."""
    counts = np.zeros(length, np.int64)
    for index, count in rows.groupBy(column).count().collect():
        counts[index] = count
    return counts


def _cells(sizes: np.ndarray, block_rows: int) -> np.ndarray:
    """Map nodes to cells, starting a new cell every ``block_rows`` rows and at any larger leaf."""
    is_cell_start = run_start_mask((np.cumsum(sizes) - sizes) // block_rows) | (
        sizes > block_rows
    )
    return np.cumsum(is_cell_start) - 1


def _int_array_literal(values: np.ndarray) -> Column:
    return F.from_json(F.lit(str(values.astype(int).tolist())), "array<int>")


def _replicate_for_block_join(
    rows: DataFrame,
    block_col: str,
    num_blocks: Column,
    other_col: str,
    num_other_blocks: Column,
) -> DataFrame:
    """Hash each row to a block on its own side and replicate it for every block on the other."""
    blocked_df = rows.withColumn(block_col, F.pmod(F.hash("vec_id"), num_blocks))
    return blocked_df.withColumn(
        other_col, F.explode(F.sequence(F.lit(0), num_other_blocks - 1))
    )


def _select_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked_df = candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "leaf"
    )
    return ranked_df.filter(F.col("rank") <= k)


def _to_matrix(table: pa.Table, dimensions: int) -> np.ndarray:
    return flatten_lists(table["vector"])[0].reshape(-1, dimensions)


def _plan_probes(
    batches: Iterator[pa.RecordBatch],
    tree: KMeansTree,
    sizes: np.ndarray,
    cells: np.ndarray,
    visits: int,
    least_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and probed cell, listing the leaves to probe in that cell."""
    for batch in _split_batches(batches, _QUERY_BATCH_SIZE):
        probes = defaultdict(list)
        for row, vector in enumerate(batch["vector"]):
            num_candidates = 0
            for rank, leaf in enumerate(tree.best_bins(vector.values.to_numpy()), 1):
                probes[row, cells[leaf]].append(leaf)
                num_candidates += sizes[leaf]
                if rank >= visits and num_candidates >= least_rows:
                    break
        row_indices, cell_ids = np.array(list(probes), np.int32).T
        leaf_lists = pa.array(probes.values(), pa.list_(pa.int32()))
        columns = [*batch.take(row_indices).columns, cell_ids, leaf_lists]
        yield pa.record_batch(columns, ["vec_id", "vector", "cell", "leaves"])


def _brute_force_search(
    batches: Iterator[pa.RecordBatch], queries: pa.Table, dimensions: int, k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _find_nearest_neighbours(
            queries, pa.table(batch), dimensions, k
        ).to_batches()


def _split_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, rows)
        for batch in batches
        for start in range(0, len(batch), rows)
    )


def _find_nearest_neighbours(
    queries: pa.Table, rows: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return each query's ``k`` nearest rows in its ``leaves``, or overall without that column."""
    rows = _cap_duplicate_vectors(rows, dimensions, k)
    ids = rows["vec_id"].to_numpy()
    leaves = rows["leaf"].to_numpy()
    vectors = _to_matrix(rows, dimensions)
    results = []
    for batch in _split_batches(
        queries.to_batches() if len(rows) else [], _QUERY_BATCH_SIZE
    ):
        query_ids = batch["vec_id"].to_numpy()
        query_vectors = _to_matrix(batch, dimensions)
        approx_scores = np.full((len(query_vectors), len(vectors)), np.inf)
        for query_idx, row_idx in _group_queries_by_leaf(batch, leaves):
            leaf_vectors = vectors[row_idx]
            approx_scores[query_idx, row_idx] = (leaf_vectors**2).sum(
                axis=1
            ) - 2 * query_vectors[query_idx] @ leaf_vectors.T
        approx_scores[query_ids[:, None] == ids] = np.inf
        kth = min(k, len(vectors)) - 1
        tolerance = _ROUNDING_TOLERANCE * (
            (query_vectors**2).sum(axis=1) + (vectors**2).sum(axis=1).max()
        )
        threshold = np.partition(approx_scores, kth, axis=1)[:, kth] + tolerance
        query_idx, row_idx = np.nonzero(
            (approx_scores <= threshold[:, None]) & (approx_scores < np.inf)
        )
        scores = np.empty(len(query_idx))
        for start in range(0, len(query_idx), _PAIR_BATCH_SIZE):
            chunk = slice(start, start + _PAIR_BATCH_SIZE)
            scores[chunk] = np.linalg.norm(
                query_vectors[query_idx[chunk]] - vectors[row_idx[chunk]], axis=1
            )
        top_k = np.lexsort([ids[row_idx], scores, query_idx])[
            segment_indices(np.bincount(query_idx))[1] < k
        ]
        columns = [
            query_ids[query_idx[top_k]],
            ids[row_idx[top_k]],
            scores[top_k],
            leaves[row_idx[top_k]],
        ]
        results.append(pa.record_batch(columns, schema=_CANDIDATES_SCHEMA))
    return pa.Table.from_batches(results, _CANDIDATES_SCHEMA)


def _group_queries_by_leaf(
    queries: pa.RecordBatch, leaves: np.ndarray
) -> Iterator[tuple]:
    """Yield each probed leaf's query indices and its slice of ``leaves``, which must be sorted."""
    if "leaves" not in queries.schema.names:
        yield slice(None), slice(None)
        return
    probed_leaves, counts = flatten_lists(queries["leaves"])
    query_idx = segment_indices(counts)[0]
    for leaf in np.unique(probed_leaves):
        yield query_idx[probed_leaves == leaf], slice(
            *np.searchsorted(leaves, [leaf, leaf + 1])
        )


def _cap_duplicate_vectors(rows: pa.Table, dimensions: int, k: int) -> pa.Table:
    """Keep each vector's k + 1 smallest ids, as no others can reach the top k, and sort by leaf."""
    group_ids = np.unique(
        _to_matrix(rows, dimensions).view(f"V{8 * dimensions}"), return_inverse=True
    )[1]
    group_ids = group_ids.ravel()
    ids = rows["vec_id"].to_numpy()
    order = np.lexsort([ids, group_ids])
    is_group_start = run_start_mask(group_ids[order])
    dense_rank = np.cumsum(is_group_start | run_start_mask(ids[order]))
    rank_in_group = dense_rank - np.maximum.accumulate(dense_rank * is_group_start)
    return rows.take(order[rank_in_group <= k]).sort_by("leaf")
