"""Join helpers for skewed keys and for rows that are too large to shuffle twice."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.operators.skew import SALT_COL, HotKeys
from loadloom.session import parallelism
from loadloom.sources.scratch import create_scratch_folder

_BUCKET_BYTES = 32 << 20


def persist_bucketed(
    df: DataFrame, key: str, row_bytes: Column, label: str
) -> DataFrame:
    """Write ``df`` to the shared scratch folder, bucketed so that joins on ``key`` don't shuffle it.

    The bucket count scales with the measured data size, up to the session's ``maxBuckets`` limit.
    """
    spark = df.sparkSession
    table_name = f"{label}_{uuid.uuid4().hex}"
    required_buckets = (df.agg(F.sum(row_bytes)).first()[0] or 0) // _BUCKET_BYTES
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    num_buckets = min(max(required_buckets, parallelism(spark)), max_buckets)
    writer = df.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    writer.saveAsTable(
        table_name,
        "parquet",
        path=create_scratch_folder(spark, label).path,
        compression="zstd",
    )
    bucketed_df = spark.table(table_name)
    # The resolved plan keeps the bucket spec, and dropping an external table leaves its files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join two DataFrames, salting the hot keys of ``skewed_df``.

    If ``hot`` is not given, the hot keys are detected in an extra pass over the data.
    """
    hot = HotKeys.of(skewed_df, keys) if hot is None else hot
    replicated_df = hot.replicated(lookup_df).hint("merge")
    return (
        hot.salted(skewed_df).join(replicated_df, [*keys, SALT_COL], how).drop(SALT_COL)
    )
