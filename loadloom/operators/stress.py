"""Deterministic row sampling, and the stress-test datasets built with it.

Each row's ``seq_no`` is hashed with the seed, and the rows with the lowest hashes are selected.
The sample is therefore independent of row order, partitioning and task retries.
"""

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.operators.ordering import build_top_k_conditions
from loadloom.operators.readings import nullify_non_finite
from loadloom.schema import LOAD_COL, WEATHER_COLS

_BUCKET_BITS = 10


def _sampling_hash(namespace: str, seed: int) -> Column:
    return F.xxhash64(F.lit(namespace), F.lit(seed), "seq_no")


def _has_lowest_hash(
    df: DataFrame, row_hash: Column, sample_size_fn: Callable[[int], int]
) -> Column:
    """Check whether the row's hash is among the lowest ``sample_size_fn(total row count)``."""
    (is_sampled,) = build_top_k_conditions(
        df,
        order=[row_hash, F.col("seq_no")],
        bucket=F.shiftright(row_hash, 64 - _BUCKET_BITS),
        counts=lambda total: [sample_size_fn(total)],
    )
    return is_sampled


def sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a uniform sample of exactly ``size`` rows, or all rows if there are fewer."""
    return df.filter(
        _has_lowest_hash(df, _sampling_hash("sample", seed), lambda total: size)
    )


def exact_sample_condition(
    df: DataFrame, fraction: float, namespace: str, seed: int
) -> Column:
    """Build a condition matching exactly ``fraction`` of the rows, rounded down but at least one."""
    if not 0 < fraction <= 1:
        raise ValueError(f"the fraction must be above 0 and at most 1, not {fraction}")
    exact_fraction = Fraction(str(fraction))
    return _has_lowest_hash(
        df,
        _sampling_hash(namespace, seed),
        lambda total: max(1, math.floor(total * exact_fraction)),
    )


def with_outliers(
    readings: DataFrame, fraction: float = 0.002, magnitude: float = 0.4, seed: int = 42
) -> DataFrame:
    """Inject load spikes and drops, adding ``original_load_mw`` and the applied ``factor``."""
    outlier_factor = F.when(
        _sampling_hash("direction", seed) < 0, 1 - magnitude
    ).otherwise(1 + magnitude)
    factor = F.when(
        exact_sample_condition(readings, fraction, "outlier", seed), outlier_factor
    ).otherwise(1.0)
    load = F.col(LOAD_COL)
    return nullify_non_finite(readings).withColumns(
        {"original_load_mw": load, "factor": factor, LOAD_COL: load * factor}
    )


def with_missing_values(
    readings: DataFrame,
    load_fraction: float = 0.003,
    weather_fraction: float = 0.005,
    seed: int = 123,
) -> DataFrame:
    """Inject null load and weather values into independent samples, adding a flag for each."""
    flagged_df = nullify_non_finite(readings).withColumns(
        {
            "load_blanked": exact_sample_condition(
                readings, load_fraction, "load", seed
            ),
            "weather_blanked": exact_sample_condition(
                readings, weather_fraction, "weather", seed
            ),
        }
    )
    flag_by_col = {
        LOAD_COL: "load_blanked",
        **dict.fromkeys(WEATHER_COLS, "weather_blanked"),
    }
    return flagged_df.withColumns(
        {name: F.when(~F.col(flag), F.col(name)) for name, flag in flag_by_col.items()}
    )
