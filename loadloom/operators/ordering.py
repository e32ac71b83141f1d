"""Row numbers, running totals and top-k cutoffs that avoid a single-partition sort."""

import math
from bisect import bisect_left
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.operators.skew import OVERLAP_COL, SALT_COL, SLICE_COL, HotKeys
from loadloom.session import min_slice_rows, parallelism
from loadloom.sources.scratch import materialize

# Limit on the rows per key merged in a single stage, as a multiple of the minimum slice size.
_SLICES_PER_MERGE = 10


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global row number starting at 1.

    Rows are numbered within each range partition of a distributed sort, then offset by the sizes
    of the preceding partitions. The result is read from a checkpoint, so it is cheap to reuse.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, first_id, size in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += size
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        F.col("_range")
    ]
    return sorted_df.select(*df.columns, (F.col("_id") + offset).alias(output_col))


def get_top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Return the first ``n`` rows in ascending ``order``, with a 1-based rank in ``place``."""
    entry = F.struct(
        F.struct(*order).alias("order"), F.struct(*df.columns).alias("row")
    )
    top_df = (
        df.orderBy(*order)
        .limit(n)
        .agg(F.sort_array(F.collect_list(entry)).alias("best"))
    )
    return top_df.select(F.posexplode("best")).select(
        (F.col("pos") + 1).alias("place"), "col.row.*"
    )


def get_last_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n: int,
    rank: str | None = None,
) -> DataFrame:
    """Return the last ``n`` rows per key, optionally with a descending ``rank`` column.

    Spark also applies the limit before the shuffle, so each task emits at most ``n`` rows of a
    hot key. If there are so many tasks that this is still too much, a salted pre-filtering stage
    runs first.
    """

    def keep_last_n(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        newest_first = Window.partitionBy(*partition_cols).orderBy(
            *(F.desc(name) for name in order)
        )
        ranked_df = input_df.withColumn("_rank", F.row_number().over(newest_first))
        return ranked_df.filter(F.col("_rank") <= n)

    num_tasks = parallelism(df.sparkSession)
    if num_tasks * n > _SLICES_PER_MERGE * min_slice_rows(df.sparkSession):
        salted_df = df.withColumn(
            SALT_COL, F.spark_partition_id() % math.isqrt(num_tasks)
        )
        df = keep_last_n(salted_df, *keys, SALT_COL).drop(SALT_COL, "_rank")
    last_n_df = keep_last_n(df, *keys)
    return (
        last_n_df.withColumnRenamed("_rank", rank) if rank else last_n_df.drop("_rank")
    )


def with_running_total(
    df: DataFrame, hot_keys: HotKeys, order: Sequence[str], weight: Column
) -> DataFrame:
    """Add the per-key sum of ``weight`` over preceding rows (``before``) and all rows (``total``).

    ``order`` must be unique within a key. If there are hot keys, the input is scanned more than
    once.
    """
    keys = hot_keys.columns
    if not hot_keys:
        return df.withColumns(_running_total_cols(weight, keys, order))
    sliced_df = hot_keys.sliced(df, order).drop(OVERLAP_COL)
    cross_slice = _running_total_cols(F.col("weight"), keys, [SLICE_COL])
    slice_totals_df = (
        sliced_df.filter(hot_keys.holds_row())
        .groupBy(*keys, SLICE_COL)
        .agg(F.sum(weight).alias("weight"))
        .select(
            *keys,
            SLICE_COL,
            cross_slice["before"].alias("_earlier"),
            cross_slice["total"].alias("_all"),
        )
    )
    return (
        sliced_df.withColumns(_running_total_cols(weight, [*keys, SLICE_COL], order))
        .join(F.broadcast(slice_totals_df), [*keys, SLICE_COL], "left")
        .select(
            *df.columns,
            (F.col("before") + F.coalesce("_earlier", F.lit(0))).alias("before"),
            F.coalesce("_all", "total").alias("total"),
        )
    )


def _running_total_cols(
    weight: Column, keys: Sequence[str], order: Sequence[str]
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "before": F.sum(weight).over(running_window) - weight,
        "total": F.sum(weight).over(full_window),
    }


def build_top_k_conditions(
    df: DataFrame,
    order: Sequence[Column],
    bucket: Column,
    counts: Callable[[int], Sequence[int]],
) -> list[Column]:
    """Build a condition matching the first k rows, for each k in ``counts(total row count)``.

    ``order`` must be unique and consist of numeric and string columns. ``bucket`` must be a
    low-cardinality number that is non-decreasing in that order, such as the day. Only buckets
    containing a k-th row are sorted; other rows are just counted, and later compared with that
    cutoff row.
    """
    sort_key = F.struct(*(column.alias(f"part{i}") for i, column in enumerate(order)))
    sort_keys_df = df.select(bucket.alias("bucket"), sort_key.alias("place"))
    bucket_sizes = sorted(sort_keys_df.groupBy("bucket").count().collect())
    bucket_offsets = [0, *accumulate(size for _, size in bucket_sizes)]

    def locate_kth_row(k: int) -> tuple[int, int]:
        index = bisect_left(bucket_offsets, k) - 1
        return bucket_sizes[index].bucket, k - bucket_offsets[index] - 1

    k_values = [min(k, bucket_offsets[-1]) for k in counts(bucket_offsets[-1])]
    positions = {k: locate_kth_row(k) for k in k_values if k > 0}
    candidates_df = sort_keys_df.filter(
        F.col("bucket").isin([pos[0] for pos in positions.values()])
    )
    hot_keys = HotKeys.of(
        candidates_df,
        ["bucket"],
        most_rows=max((size for _, size in bucket_sizes), default=0),
    )
    ranked_df = with_running_total(candidates_df, hot_keys, ["place"], F.lit(1))
    cutoffs_df = ranked_df.filter(
        F.col("before").isin([pos[1] for pos in positions.values()])
    )
    cutoff_keys = {
        (row.bucket, row.before): row.place
        for row in cutoffs_df.drop("total").collect()
    }

    def is_in_top_k(k: int) -> Column:
        cutoff = F.struct(*map(F.lit, cutoff_keys[positions[k]]))
        return sort_key <= cutoff.cast(sort_keys_df.schema["place"].dataType)

    return [is_in_top_k(k) if k > 0 else F.lit(False) for k in k_values]
