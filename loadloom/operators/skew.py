"""Mitigate data skew by distributing the rows of hot keys across tasks.

A single state may account for a third of all rows. Aggregations tolerate this thanks to partial
aggregation before the shuffle. Windows and joins don't, so they use this module: a hot key is
*sliced* into contiguous ranges where order matters, and *salted* where it doesn't.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.schema import STATE_COL
from loadloom.session import max_broadcast_bytes, min_slice_rows, parallelism

SLICE_COL = "_slice"
OVERLAP_COL = "_overlap"
SALT_COL = "_salt"

# Approximate cap on the total number of splits across all hot keys. This bounds the hot key
# metadata that this module collects or broadcasts.
MAX_SPLITS_PER_KEY = 4096
_SAMPLES_PER_SLICE = 2048
_MAX_SKETCHES = 16_384
_ROW_OVERHEAD_BYTES = 64
_MAX_ROWS_PER_TASK = 400_000


@dataclass(frozen=True)
class HotKeys:
    """Keys with well over ``piece_rows`` rows, stored as row counts by key hash.

    Hash collisions are harmless: a colliding cold key is just treated as hot too.
    """

    columns: tuple[str, ...]
    rows_by_hash: dict[int, int]
    piece_rows: int

    @classmethod
    def of(
        cls, rows: DataFrame, columns: Sequence[str], most_rows: float = math.inf
    ) -> HotKeys:
        """Detect hot keys in a single scan of the key columns.

        The scan is skipped if ``most_rows``, a known upper bound on rows per key, is small enough.
        """
        min_rows = min_slice_rows(rows.sparkSession)
        if most_rows <= min_rows:
            return cls(tuple(columns), {}, min_rows)
        return cls._largest(rows.groupBy(F.xxhash64(*columns)).count(), columns)

    @classmethod
    def of_counts(cls, counts_df: DataFrame, columns: Sequence[str]) -> HotKeys:
        """Detect hot keys from precomputed counts: one row per key, with a ``count`` column."""
        return cls._largest(counts_df.select(F.xxhash64(*columns), "count"), columns)

    @classmethod
    def _largest(cls, counts_df: DataFrame, columns: Sequence[str]) -> HotKeys:
        min_rows = min_slice_rows(counts_df.sparkSession)
        num_splits = min(2 * parallelism(counts_df.sparkSession), MAX_SPLITS_PER_KEY)
        counts_df = counts_df.filter(F.col("count") > min_rows)
        # No key outside the top `num_splits` can exceed their average row count.
        top_counts = dict(
            counts_df.orderBy(F.desc("count")).limit(num_splits).collect()
        )
        rows_per_split = max(min_rows, math.ceil(sum(top_counts.values()) / num_splits))
        hot_counts = {
            key: count
            for key, count in top_counts.items()
            if count > 1.5 * rows_per_split
        }
        return cls(tuple(columns), hot_counts, rows_per_split)

    def __bool__(self) -> bool:
        return bool(self.rows_by_hash)

    def holds_row(self) -> Column:
        """Check whether the row's key is hot."""
        return F.xxhash64(*self.columns).isin(*self.rows_by_hash)

    def salted(self, rows: DataFrame) -> DataFrame:
        """Add a ``SALT_COL`` that distributes each hot key, even if its rows are identical.

        The salt is derived from the input partition ID, so it is stable across task retries.
        """
        return rows.withColumn(SALT_COL, F.spark_partition_id() % self._pieces())

    def replicated(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per salt value that :meth:`salted` assigns to its key."""
        return table.withColumn(
            SALT_COL, F.explode(F.sequence(F.lit(0), self._pieces() - 1))
        )

    def sliced(
        self,
        rows: DataFrame,
        order_cols: Sequence[str],
        overlap: int = 0,
        headers_df: DataFrame | None = None,
    ) -> DataFrame:
        """Add a ``SLICE_COL`` that splits each key into ranges of about ``piece_rows`` rows.

        ``order_cols`` must be non-null and unique within a key. With an ``overlap``, each slice
        also gets copies of at least that many preceding rows, flagged by ``OVERLAP_COL``. Every
        slice gets its key's row from ``headers_df``, which sorts first because its
        ``order_cols`` are null.
        """
        if not self:
            if headers_df is not None:
                rows = rows.unionByName(headers_df, allowMissingColumns=True)
            return rows.withColumns({SLICE_COL: F.lit(0), OVERLAP_COL: F.lit(False)})
        sort_key = F.struct(*order_cols)
        slice_id = F.col("_own_slice")
        boundaries_df = F.broadcast(self._borders(rows, sort_key, overlap))
        assigned_df = rows.join(boundaries_df, list(self.columns), "left").withColumn(
            "_own_slice", F.lit(0)
        )
        # Binary search for the number of slice boundaries before the row, one projection per bit.
        max_slices = 2 * math.ceil(max(self.rows_by_hash.values()) / self.piece_rows)
        for bit in reversed(range(max_slices.bit_length())):
            candidate_id = slice_id + (1 << bit)
            is_past_boundary = F.get("_ends", candidate_id - 1) < sort_key
            assigned_df = assigned_df.withColumn(
                "_own_slice", F.when(is_past_boundary, candidate_id).otherwise(slice_id)
            )
        is_in_overlap = (F.get("_lent_after", slice_id) < sort_key) & (
            sort_key <= F.get("_ends", slice_id)
        )
        target_slices = F.when(
            is_in_overlap, F.array(slice_id, slice_id + 1)
        ).otherwise(F.array(slice_id))
        sliced_df = assigned_df.withColumn(SLICE_COL, F.explode(target_slices)).select(
            *rows.columns, SLICE_COL, (F.col(SLICE_COL) != slice_id).alias(OVERLAP_COL)
        )
        if headers_df is None:
            return sliced_df
        all_slice_ids = F.explode(
            F.sequence(F.lit(0), F.nvl(F.array_size("_ends"), F.lit(0)))
        )
        slice_headers_df = headers_df.join(
            boundaries_df, list(self.columns), "left"
        ).select(
            *headers_df.columns,
            all_slice_ids.alias(SLICE_COL),
            F.lit(False).alias(OVERLAP_COL),
        )
        return sliced_df.unionByName(slice_headers_df, allowMissingColumns=True)

    def _borders(self, rows: DataFrame, sort_key: Column, overlap: int) -> DataFrame:
        """Compute each hot key's slice boundaries and where each overlap with the next slice starts.

        Boundaries come from a deterministic sample. The sample is a subset of the input, so going
        back ``overlap`` sampled rows from a boundary covers at least that many input rows.
        """
        stride = max(min(_SAMPLES_PER_SLICE, self.piece_rows), overlap + 1)
        is_sampled = F.pmod(F.xxhash64(sort_key), F.lit(self.piece_rows)) < stride
        sample_df = rows.filter(self.holds_row() & is_sampled).select(
            *self.columns, sort_key.alias("at")
        )
        rank = F.row_number().over(Window.partitionBy(*self.columns).orderBy("at"))

        def collect_boundaries(offset: int) -> Column:
            is_boundary = (F.col("rank") + offset) % stride == 0
            return F.sort_array(F.collect_list(F.when(is_boundary, F.col("at"))))

        return (
            sample_df.withColumn("rank", rank)
            .groupBy(*self.columns)
            .agg(
                collect_boundaries(0).alias("_ends"),
                collect_boundaries(overlap).alias("_lent_after"),
            )
        )

    def _pieces(self) -> Column:
        """Return the number of splits for the row's key."""
        if not self:
            return F.lit(1)
        map_entries = ", ".join(
            f"{key}L, {math.ceil(count / self.piece_rows)}"
            for key, count in self.rows_by_hash.items()
        )
        num_splits = F.expr(f"map({map_entries})")[F.xxhash64(*self.columns)]
        return F.when(self.holds_row(), num_splits).otherwise(1)


def find_hot_states(rows: DataFrame) -> HotKeys:
    """Detect hot state keys. This is cheapest on raw input, before any filtering."""
    return HotKeys.of(rows.filter(F.col(STATE_COL).isNotNull()), [STATE_COL])


def estimate_shuffle_partitions(rows: DataFrame) -> int:
    """Estimate the shuffle partitions needed to bound the rows each task holds in memory.

    Spark sizes partitions by compressed bytes, but grouping readings takes twenty times that much
    memory.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(rows.count() / _MAX_ROWS_PER_TASK))


def coalesce_for_sketching(rows: DataFrame) -> DataFrame:
    """Coalesce partitions so that each task reads many input splits, without a shuffle.

    Each task emits a sketch, and all sketches for a group are merged in a single task. Their
    number should scale with the cluster's cores rather than the table's input splits.
    """
    return rows.coalesce(min(parallelism(rows.sparkSession), _MAX_SKETCHES))


def fits_broadcast(table: DataFrame) -> bool:
    """Scan the table to check whether it is small enough to broadcast."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
    total_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= max_broadcast_bytes(table.sparkSession)


@dataclass(frozen=True)
class LookupTable:
    """A lookup table that uses a broadcast join if small, or a salted sort-merge join otherwise.

    Its size is measured once and reused across joins. Measuring scans the table, so checkpoint
    it first if it is expensive to compute.
    """

    table: DataFrame
    keys: Sequence[str]

    @cached_property
    def _is_small(self) -> bool:
        return fits_broadcast(self.table)

    def joined_to(
        self, rows: DataFrame, how: str = "left", row_keys: DataFrame | None = None
    ) -> DataFrame:
        """Join to ``rows``. Pass ``row_keys`` to detect hot keys without scanning costly ``rows``."""
        if self._is_small:
            return rows.join(F.broadcast(self.table), list(self.keys), how)
        hot_keys = HotKeys.of(rows if row_keys is None else row_keys, self.keys)
        replicated_df = hot_keys.replicated(self.table).hint("merge")
        return (
            hot_keys.salted(rows)
            .join(replicated_df, [*self.keys, SALT_COL], how)
            .drop(SALT_COL)
        )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``table`` to ``rows`` through a single-use :class:`LookupTable`."""
    return LookupTable(table, keys).joined_to(rows, how)
