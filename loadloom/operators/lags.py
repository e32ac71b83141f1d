"""Lag and rolling-mean features of each state's load. All features exclude the current row."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions.values import all_not_null
from loadloom.operators.readings import filter_valid_keys
from loadloom.operators.skew import OVERLAP_COL, SLICE_COL, HotKeys, find_hot_states
from loadloom.schema import (
    LAG_COLS,
    LOAD_COL,
    LOOKBACK_ROWS,
    ROLLING_MEAN_COLS,
    TIME_COL,
    ROLLING_WINDOWS,
)

TIME_ORDER = (TIME_COL, "seq_no")


def apply_lookback_window(
    rows: DataFrame,
    hot_keys: HotKeys,
    order_cols: Sequence[str],
    lookback_rows: int,
    transform: Callable[[DataFrame, str], DataFrame],
    headings: DataFrame | None = None,
) -> DataFrame:
    """Apply window functions that read at most ``lookback_rows`` preceding rows per key.

    ``transform`` receives a DataFrame and a SQL window spec. The result is equivalent to using
    one window partition per key, but hot keys are split across tasks. ``headings`` holds one
    header row per key, which precedes that key's rows in each task and is null in all their
    other columns.
    """
    window = f"PARTITION BY {', '.join(hot_keys.columns)}, {SLICE_COL} ORDER BY {', '.join(order_cols)}"
    windowed_df = transform(
        hot_keys.sliced(rows, order_cols, lookback_rows, headings), window
    )
    return windowed_df.filter(~F.col(OVERLAP_COL)).drop(SLICE_COL, OVERLAP_COL)


def with_lag(
    rows: DataFrame, hot_keys: HotKeys, input_col: str, offset: int, output_col: str
) -> DataFrame:
    """Add ``input_col`` lagged by ``offset`` rows, per state in time order."""

    def add_lag(sliced_df: DataFrame, window: str) -> DataFrame:
        return sliced_df.withColumn(
            output_col, F.expr(f"lag({input_col}, {offset}) OVER ({window})")
        )

    return apply_lookback_window(rows, hot_keys, TIME_ORDER, offset, add_lag)


def with_lag_features(
    rows: DataFrame,
    hot_keys: HotKeys,
    order_cols: Sequence[str] = TIME_ORDER,
    load: str = LOAD_COL,
    zero_if_short: bool = False,
    headings: DataFrame | None = None,
) -> DataFrame:
    """Add the eight lag and rolling-mean features, with offsets in rows rather than hours.

    A null load counts toward offsets but is ignored by the means. Lags that precede the state's
    first row, and that row's means, are null, or 0 with ``zero_if_short``. For ``headings``, see
    :func:`apply_lookback_window`; header rows count as null loads, so they prevent the 0 default.
    """
    add_features = partial(features_over, load=load, zero_if_short=zero_if_short)
    return apply_lookback_window(
        rows, hot_keys, order_cols, LOOKBACK_ROWS, add_features, headings
    )


def featurize_readings(readings: DataFrame) -> DataFrame:
    """Filter to readings with a valid state and time, and add the features in time order."""
    return with_lag_features(filter_valid_keys(readings), find_hot_states(readings))


def features_over(
    rows: DataFrame, window: str, load: str = LOAD_COL, zero_if_short: bool = False
) -> DataFrame:
    """Add the eight features over a SQL window spec.

    Spark re-aggregates a sliding frame for every row. To avoid that, each rolling sum is built
    from lagged sums of the next smaller window size, which divides it evenly: 8 sums of 3 rows
    give 24, and 7 of those give 168. Nothing is subtracted, so an outlier causes no
    floating-point error after it leaves the window.
    """

    def lag_sql(column: str, offset: int, default: str = "0") -> str:
        return (
            f"lag({column}, {offset}, {default}) OVER ({window})" if offset else column
        )

    lag_default = "0" if zero_if_short else "NULL"
    lag_exprs = [
        f"{lag_sql(load, offset, lag_default)} AS {name}"
        for offset, name in LAG_COLS.items()
    ]
    sums_df = rows.selectExpr(
        "*", f"nvl({load}, 0D) AS _total1", f"nvl2({load}, 1, 0) AS _count1"
    )
    sums_df = sums_df.selectExpr("*", *lag_exprs)
    for prev_size, size in pairwise((1, *ROLLING_WINDOWS)):
        offsets = _distances(prev_size, size)
        sum_exprs = (
            f"{' + '.join(lag_sql(f'{prefix}{prev_size}', offset) for offset in offsets)} AS {prefix}{size}"
            for prefix in ("_total", "_count")
        )
        sums_df = sums_df.selectExpr("*", *sum_exprs)
    # With no loads in the window, fall back to lag 1, which is null except for a first row's 0.
    mean_exprs = (
        f"if(_count{size} > 0, _total{size} / _count{size}, {LAG_COLS[1]}) AS {name}"
        for size, name in ROLLING_MEAN_COLS.items()
    )
    return sums_df.select(*rows.columns, *LAG_COLS.values(), *map(F.expr, mean_exprs))


def _distances(prev_size: int, size: int) -> range:
    """Return the lag offsets of the ``prev_size``-row sums that make up a ``size``-row sum."""
    # Single-row sums include the current row; all larger windows end at the previous row.
    return range(1, size + 1) if prev_size == 1 else range(0, size, prev_size)


def compute_segment_features(
    loads: pa.Array, segment_ids: np.ndarray, rows: np.ndarray
) -> dict[str, pa.Array]:
    """Compute :func:`features_over` with ``zero_if_short`` in NumPy, for the selected ``rows``.

    Runs inside a task. ``segment_ids`` identifies each load's window partition, ascending from
    0. The summation order matches the Spark version.
    """
    padded_idx = np.arange(len(loads)) + (segment_ids + 1) * LOOKBACK_ROWS
    totals, is_null = np.zeros(padded_idx[-1] + 1), np.zeros(padded_idx[-1] + 1, bool)
    totals[padded_idx] = loads.fill_null(0.0).to_numpy()
    is_null[padded_idx] = loads.is_null().to_numpy(zero_copy_only=False)
    cum_counts = np.bincount(
        padded_idx[~is_null[padded_idx]] + 1, minlength=len(totals)
    ).cumsum()
    row_idx, lags = padded_idx[rows], {}
    for offset, name in LAG_COLS.items():
        lags[name] = pa.array(totals[row_idx - offset], mask=is_null[row_idx - offset])
    means = {}
    prev_load = totals[row_idx - 1]
    is_prev_null = is_null[row_idx - 1]
    for prev_size, size in pairwise((1, *ROLLING_WINDOWS)):
        totals = reduce(
            np.add, [np.roll(totals, offset) for offset in _distances(prev_size, size)]
        )
        count = cum_counts[row_idx] - cum_counts[row_idx - size]
        mean = np.where(count > 0, totals[row_idx] / np.maximum(count, 1), prev_load)
        means[ROLLING_MEAN_COLS[size]] = pa.array(
            mean, mask=(count == 0) & is_prev_null
        )
    return lags | means


def has_daily_history() -> Column:
    """Check that the required lags, which have no fallback, are all non-null."""
    return all_not_null(LAG_COLS[offset] for offset in (1, 2, 3, 24))


def with_daily_fallback(
    features_df: DataFrame, is_heading: Column | bool = False
) -> DataFrame:
    """Keep rows with a day of history and fill missing weekly lags with the daily lag.

    ``used_fallback`` flags the filled rows. The means need no fallback because they use whatever
    rows are available. Header rows (see :func:`apply_lookback_window`) are also kept if they
    match ``is_heading``.
    """
    weekly_lag = F.col(LAG_COLS[168])
    daily_lag = F.col(LAG_COLS[24])
    return features_df.filter(has_daily_history() | is_heading).withColumns(
        {
            "used_fallback": weekly_lag.isNull(),
            LAG_COLS[168]: F.coalesce(weekly_lag, daily_lag),
        }
    )


def compute_array_features(loads_col: str) -> dict[str, Column]:
    """Build the next step's eight features from an array column of non-null loads, newest last."""
    features = {
        name: f"try_element_at({loads_col}, {-offset})"
        for offset, name in LAG_COLS.items()
    }
    for size, name in ROLLING_MEAN_COLS.items():
        count_sql = f"least(size({loads_col}), {size})"
        sum_sql = f"aggregate(slice({loads_col}, -{count_sql}, {size}), 0D, (total, one) -> total + one)"
        features[name] = f"{sum_sql} / {count_sql}"
    return {name: F.expr(sql) for name, sql in features.items()}


def compute_history_features(loads: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the eight features inside a task, for histories that change at each step.

    Each row of ``loads`` is one history, newest last, with NaN for null or absent loads.
    """
    features = {name: loads[:, -offset] for offset, name in LAG_COLS.items()}
    is_present = ~np.isnan(loads)
    zero_filled = np.where(is_present, loads, 0.0)
    with np.errstate(invalid="ignore"):
        for size, name in ROLLING_MEAN_COLS.items():
            features[name] = zero_filled[:, -size:].sum(axis=1) / is_present[
                :, -size:
            ].sum(axis=1)
    return features
