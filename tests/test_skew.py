"""Tests that skew handling splits hot keys without changing results."""

from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loadloom.operators import lags, ordering, skew
from loadloom.operators.skew import OVERLAP_COL, SALT_COL, SLICE_COL, HotKeys
from tests import brute_force
from tests.helpers import (
    assert_results_equal,
    column,
    make_df,
    get_executed_plan,
    make_reading,
    to_records,
)


def make_skewed_df(session, num_rows=60_000):
    """Build a DataFrame in which a third of the rows share the same key and time."""
    return session.range(0, num_rows, numPartitions=12).selectExpr(
        "id",
        "if(id % 3 = 0, 'hot', string(id % 2003)) AS key",
        "if(id % 3 = 0, 5, id % 11) AS time",
        "id % 5 + 1 AS weight",
    )


def test_keys_below_threshold_are_not_hot(spark):
    assert not HotKeys.of(make_skewed_df(spark), ["key"])


def test_slices_are_balanced_and_contiguous_with_required_overlap(strained):
    df = make_skewed_df(strained)
    hot_keys = HotKeys.of(df, ["key"])
    sliced = to_records(
        hot_keys.sliced(df, ["time", "id"], overlap=30), SLICE_COL, "id"
    )

    assert sorted(row["id"] for row in sliced if not row[OVERLAP_COL]) == list(
        range(60_000)
    )
    assert {row[SLICE_COL] for row in sliced if row["key"] != "hot"} == {0}
    hot_rows = [row for row in sliced if row["key"] == "hot"]
    for slice_id, group in groupby(hot_rows, lambda row: row[SLICE_COL]):
        group = list(group)
        ids = [row["id"] for row in group]
        assert ids == list(range(ids[0], ids[-1] + 1, 3))
        assert len(ids) < 1.3 * hot_keys.piece_rows < 20_000 / 4
        assert slice_id == 0 or all(row[OVERLAP_COL] for row in group[:30])


def test_salting_distributes_duplicate_rows(strained):
    duplicates_df = make_skewed_df(strained).select("key", "time")
    salted_df = (
        HotKeys.of(duplicates_df, ["key"]).salted(duplicates_df).filter("key = 'hot'")
    )
    assert max(Counter(column(salted_df, SALT_COL)).values()) < 20_000 / 4


def test_lookup_broadcasts_only_small_tables(spark, strained):
    def build_joins(session):
        df = make_skewed_df(session).withColumn("key", F.nullif("key", F.lit("7")))
        lookup_df = df.filter("key NOT LIKE '1%'").groupBy("key").count()
        return skew.lookup(df, lookup_df, ["key"]), df.join(lookup_df, "key", "left")

    broadcast_df, expected_df = build_joins(spark)
    shuffled_df, _ = build_joins(strained)
    assert "Broadcast" in get_executed_plan(
        broadcast_df
    ) and "Broadcast" not in get_executed_plan(shuffled_df)
    assert_results_equal(broadcast_df, expected_df)
    assert_results_equal(shuffled_df, expected_df)


def test_global_row_number_matches_unpartitioned_window(either):
    df = make_skewed_df(either)
    sort_cols = [F.desc("time"), F.col("key"), F.col("id")]
    numbered_df = ordering.with_global_row_number(df, sort_cols, "place")
    expected = F.row_number().over(Window.orderBy(*sort_cols)).cast("bigint")
    assert "SinglePartition" not in get_executed_plan(numbered_df)
    assert_results_equal(numbered_df, df.withColumn("place", expected))


def test_running_totals_match_window_partitioned_by_key(either):
    df = make_skewed_df(either)
    key_window = Window.partitionBy("key")
    expected_df = df.withColumns(
        {
            "before": F.sum("weight").over(key_window.orderBy("time", "id"))
            - F.col("weight"),
            "total": F.sum("weight").over(key_window),
        }
    )
    hot_keys = HotKeys.of(df, ["key"])
    totals_df = ordering.with_running_total(
        df, hot_keys, ["time", "id"], F.col("weight")
    )
    assert_results_equal(totals_df, expected_df)


def test_top_k_conditions_are_exact_within_buckets_and_at_boundaries(either):
    df = make_skewed_df(either, 3000)
    sorted_rows = to_records(df, "time", "key", "id")
    first_bucket_size = sum(row["time"] == 0 for row in sorted_rows)
    k_values = [0, 1, first_bucket_size, first_bucket_size + 1, 1500, 3000, 9999]
    sort_cols = [F.col("time"), F.col("key"), F.col("id")]
    conditions = ordering.build_top_k_conditions(
        df, sort_cols, F.col("time"), lambda total: k_values
    )
    for k, condition in zip(k_values, conditions, strict=True):
        assert column(df.filter(condition), "id") == sorted(
            row["id"] for row in sorted_rows[:k]
        )


def test_features_span_slices_and_keep_precision_after_outlier(either):
    loads = [
        None if n % 13 == 0 or 900 < n < 1100 else n % 29 + 0.1 for n in range(2500)
    ]
    loads[400] = 1e300
    rows = [make_reading(n, "hot", n // 1000, load) for n, load in enumerate(loads)]
    feature_rows = to_records(
        lags.featurize_readings(make_df(either, rows[::-1])), "seq_no"
    )
    assert len(feature_rows) == len(loads)
    for index, row in enumerate(feature_rows):
        for name, value in brute_force.compute_features(loads[:index]).items():
            assert row[name] == (
                None if value is None else pytest.approx(value, rel=1e-12)
            )


def test_results_are_unchanged_after_shuffle_file_loss(strained):
    numbered_df = ordering.with_global_row_number(
        make_skewed_df(strained), ["time", "id"], "place"
    )
    joined_df = skew.lookup(numbered_df, numbered_df.groupBy("key").count(), ["key"])
    expected = sorted(joined_df.collect())
    spark_env = strained._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(joined_df.collect()) == expected
