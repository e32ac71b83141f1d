"""Deterministic, size-bounded sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_BUCKETS = 1 << 52


def bounded_sample(df: DataFrame, max_rows: int, *hash_columns: str) -> DataFrame:
    """Sample up to ``max_rows`` rows by a hash of ``hash_columns``; smaller inputs are kept whole.

    A pre-filter reduces the input to about twice the sample size, so the top-k step that selects
    the lowest hashes processes about the same number of rows regardless of table size.
    """
    bucket = F.pmod(F.xxhash64(*hash_columns, F.lit("sample")), F.lit(_HASH_BUCKETS))
    fraction = min(1.0, (2 * max_rows + 64) / max(df.count(), 1))
    return (
        df.filter(bucket < int(fraction * _HASH_BUCKETS))
        .orderBy(bucket)
        .limit(max_rows)
    )
