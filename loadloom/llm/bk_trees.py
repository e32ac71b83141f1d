"""Link 64-bit fingerprints within a Hamming radius using BK-trees (Burkhard and Keller, 1973).

A single global tree would not fit on one machine, so the bits are split into radius + 1 parts. Two
fingerprints within the radius must match on at least one part, and those that match on a part form
a *shard*. Oversized shards are split recursively on their remaining bits. This loses no edges and
always terminates, because distinct fingerprints can't match on every bit.

One tree is built per shard. Searching is far more expensive than building, so probes are
distributed in blocks. The trees are broadcast to them, or joined if too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    flatten_lists,
    segment_indices,
)
from loadloom.llm.components import spanning_forest_edges
from loadloom.operators.skew import lookup
from loadloom.session import parallelism
from loadloom.sources.scratch import stored

# A node's edge is encoded as parent * _EDGES_PER_NODE + distance to parent; the root has distance 0.
_EDGES_PER_NODE = 65
_PROBES_PER_BLOCK = 256


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, max_tree_size: int = 8192
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all pairs within ``radius`` bits.

    The ``fingerprint`` values must be distinct. Each tree holds at most ``max_tree_size`` of them.
    """
    if radius < 0 or max_tree_size < 2**radius:
        raise ValueError("radius must be between 0 and log2(tree_size)")
    shards = _assign_shards(fingerprints, radius, max_tree_size).groupBy("shard")
    nodes = shards.agg(F.sort_array(F.collect_list("fingerprint")).alias("nodes"))
    edges = F.arrow_udf(build_trees, "array<long>")("nodes")
    trees = stored(nodes.withColumn("edges", edges), "bk-trees")
    block_starts = F.sequence(F.lit(1), F.size("nodes"), F.lit(_PROBES_PER_BLOCK))
    blocks = F.transform(
        block_starts, lambda start: F.slice("nodes", start, _PROBES_PER_BLOCK)
    )
    probes = trees.select("shard", F.explode(blocks).alias("probes"))
    repartitioned = probes.repartition(
        parallelism(trees.sparkSession), F.col("probes")[0]
    )
    searches = lookup(repartitioned, trees, ["shard"], "inner").drop("shard")
    return searches.mapInArrow(
        partial(_find_edges_in_batches, radius=radius), "a long, b long"
    )


def build_trees(nodes: pa.Array) -> pa.Array:
    """Build one BK-tree per list, rooted at its first value, and return each node's encoded edge."""
    values, sizes = flatten_lists(nodes)
    tree_ids, local_indices = segment_indices(sizes)
    edges = np.zeros(len(values), np.int64)
    pending = np.flatnonzero(local_indices)
    parents = pending - local_indices[pending]
    while len(pending):
        distances = _distances(values[pending], values[parents])
        edges[pending] = local_indices[parents] * _EDGES_PER_NODE + distances
        # The first node per (parent, distance) becomes the child; the rest descend into its subtree.
        _, first_indices, inverse = np.unique(
            parents * _EDGES_PER_NODE + distances, True, True
        )
        children = pending[first_indices][inverse]
        is_pending = children != pending
        pending = pending[is_pending]
        parents = children[is_pending]
    return to_list_array(edges, tree_ids, len(sizes))


def search_trees(
    batch: pa.RecordBatch, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs of a row's ``probes`` and tree ``nodes`` that are within the radius.

    From a node at distance d, only the edges from d - radius to d + radius can lead to a match.
    """
    values, sizes = flatten_lists(batch["nodes"])
    roots = sizes_to_offsets(sizes)[:-1]
    edges = flatten_lists(batch["edges"])[0] + np.repeat(roots, sizes) * _EDGES_PER_NODE
    children = np.argsort(edges)
    edges = edges[children]
    all_probes, probe_counts = flatten_lists(batch["probes"])
    all_roots = np.repeat(roots, probe_counts)
    for start in range(0, len(all_probes), _PROBES_PER_BLOCK):
        block = slice(start, start + _PROBES_PER_BLOCK)
        probes = all_probes[block]
        frontier = all_roots[block]
        matches = []
        while len(frontier):
            distances = _distances(probes, values[frontier])
            is_match = distances <= radius
            matches.append((probes[is_match], values[frontier[is_match]]))
            lo = np.searchsorted(
                edges, frontier * _EDGES_PER_NODE + np.maximum(distances - radius, 1)
            )
            hi = np.searchsorted(
                edges,
                frontier * _EDGES_PER_NODE + np.minimum(distances + radius, 64),
                "right",
            )
            probe_indices, child_offsets = segment_indices(hi - lo)
            probes = probes[probe_indices]
            frontier = children[lo[probe_indices] + child_offsets]
        yield _concat_pairs(matches)


def _find_edges_in_batches(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = [
            spanning_forest_edges(*pairs) for pairs in search_trees(batch, radius)
        ]
        yield pa.record_batch(
            list(spanning_forest_edges(*_concat_pairs(forests))), ["a", "b"]
        )


def _assign_shards(
    fingerprints: DataFrame, radius: int, max_tree_size: int
) -> DataFrame:
    """Return one row per ``fingerprint`` and ``shard``, excluding single-member shards.

    A shard is identified by a ``mask`` id and the ``bits`` its members share under that mask.
    """
    pending = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    masks, assigned_dfs, parts = {0: 0}, [], radius + 1
    while masks:
        masks = {
            mask_id * parts + part: _extend_mask(mask, part - 1, parts)
            for mask_id, mask in masks.items()
            for part in range(1, parts + 1)
        }
        child_mask_id = F.col("mask") * parts + F.col("part")
        map_entries = ", ".join(
            f"{mask_id}L, {mask}L" for mask_id, mask in masks.items()
        )
        bits = F.col("fingerprint").bitwiseAND(
            F.expr(f"map({map_entries})")[child_mask_id]
        )
        members = pending.withColumn(
            "part", F.explode(F.sequence(F.lit(1), F.lit(parts)))
        ).select(
            "fingerprint",
            F.struct(child_mask_id.alias("mask"), bits.alias("bits")).alias("shard"),
        )
        shard_sizes = stored(
            members.groupBy("shard").count().filter(F.col("count") > 1), "shard-sizes"
        )
        is_within_limit = F.col("count") <= max_tree_size
        assigned_dfs.append(
            members.join(shard_sizes.filter(is_within_limit), "shard", "left_semi")
        )
        oversized_shards = shard_sizes.filter(~is_within_limit)
        pending_mask_ids = oversized_shards.select("shard.mask").distinct().collect()
        masks = {mask_id: masks[mask_id] for (mask_id,) in pending_mask_ids}
        if masks:
            remaining = members.join(oversized_shards, "shard", "left_semi")
            pending = stored(
                remaining.select("fingerprint", "shard.mask"), "crowded-shards"
            )
    return reduce(DataFrame.unionByName, assigned_dfs)


def _extend_mask(mask: int, part_index: int, parts: int) -> int:
    """Extend a signed 64-bit mask with one of ``parts`` interleaved subsets of its unset bits."""
    unset_bits = [
        1 << bit if bit < 63 else -(1 << bit)
        for bit in range(64)
        if not mask >> bit & 1
    ]
    return mask + sum(unset_bits[part_index::parts])


def _distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count((one ^ other).view(np.uint64)).astype(np.int64)


def _concat_pairs(
    pairs: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    left, right = zip(*pairs)
    return np.concatenate(left), np.concatenate(right)
