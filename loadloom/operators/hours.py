"""Hourly time series operations: resampling, gap detection, imputation and daily trends.

Rows are reduced to one per state and hour before any window function, so window partition size is
bounded by the time range, regardless of how often a state reports.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.functions import times
from loadloom.functions.times import HOUR_SECONDS
from loadloom.functions.values import clip
from loadloom.operators.distributions import pearson
from loadloom.operators.lags import features_over
from loadloom.operators.messages import VALID_RANGES
from loadloom.operators.ordering import get_last_n_per_key
from loadloom.operators.readings import (
    filter_valid_keys,
    filter_valid_load,
    filter_valid_time,
)
from loadloom.operators.skew import (
    SALT_COL,
    estimate_shuffle_partitions,
    find_hot_states,
    lookup,
)
from loadloom.schema import (
    FEATURE_COLS,
    HUMIDITY_COL,
    LOAD_COL,
    STATE_COL,
    TEMPERATURE_COL,
    TIME_COL,
    TIME_TEXT_COL,
)
from loadloom.session import parallelism
from loadloom.sources.scratch import materialize

_EXPLODE_BLOCK_SIZE = 4096
_FILLED_FLAGS = {
    LOAD_COL: "load_filled",
    TEMPERATURE_COL: "temp_filled",
    HUMIDITY_COL: "humidity_filled",
}


def encode_holidays(holidays_df: DataFrame) -> list[int]:
    """Collect the distinct holidays as :func:`~loadloom.functions.times.month_day` codes (at most 372)."""
    month = F.col("holiday_month")
    day = F.col("holiday_day")
    valid_df = holidays_df.filter(month.between(1, 12) & day.between(1, 31))
    return valid_df.agg(F.collect_set(times.month_day(month, day))).first()[0]


def repeat_rows(df: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Repeat each row ``count`` times with a zero-based index, exploding in blocks to cap array size."""
    block_start = F.col("_block")
    block_starts = F.sequence(
        F.lit(0), F.greatest(count - 1, F.lit(0)), F.lit(_EXPLODE_BLOCK_SIZE)
    )
    blocks_df = df.filter(count > 0).withColumn("_block", F.explode(block_starts))
    indices = F.sequence(
        block_start, F.least(block_start + _EXPLODE_BLOCK_SIZE, count) - 1
    )
    return blocks_df.withColumn(index_col, F.explode(indices)).drop("_block")


def build_hour_spine(
    states_df: DataFrame, readings_df: DataFrame, holidays: Collection[int]
) -> DataFrame:
    """Build one row per state and hour over the readings' time range, with calendar columns."""
    hour = times.epoch_hour(F.col(TIME_COL))
    hour_range = (
        filter_valid_time(readings_df.select(TIME_TEXT_COL).distinct())
        .agg(F.min(hour), F.max(hour))
        .first()
    )
    first_hour, last_hour = (0, -1) if hour_range[0] is None else hour_range
    repartitioned_df = states_df.select(STATE_COL).repartition(
        parallelism(states_df.sparkSession), STATE_COL
    )
    spine_df = repeat_rows(
        repartitioned_df, F.lit(last_hour - first_hour + 1), "step"
    ).select(
        STATE_COL,
        times.from_epoch_hour(F.col("step").cast("bigint") + first_hour).alias(
            TIME_COL
        ),
    )
    return spine_df.withColumns(times.calendar_fields(F.col(TIME_COL), holidays))


def _find_outages(readings_df: DataFrame) -> DataFrame:
    """Return each state's time range in epoch seconds and its gaps (runs of missing timestamps).

    Timestamps are expected at whole hours after the state's first one, so they share its offset in
    seconds within the hour (the ``beat`` column). Gaps are detected separately for each offset, and
    only the offset that starts earliest is kept.
    """
    epoch_second = F.col("second")
    timestamps_df = (
        filter_valid_keys(readings_df)
        .select(STATE_COL, F.unix_seconds(TIME_COL).alias("second"))
        .distinct()
    )
    timestamps_df = timestamps_df.withColumn(
        "beat", F.pmod(epoch_second, F.lit(HOUR_SECONDS))
    )
    offset_window = Window.partitionBy(STATE_COL, "beat").orderBy(epoch_second)

    def build_gap(start_exclusive: Column, end_inclusive: Column) -> Column:
        hours = F.floor((end_inclusive - start_exclusive) / HOUR_SECONDS).alias("hours")
        return F.when(
            hours > 0, F.struct((start_exclusive + HOUR_SECONDS).alias("start"), hours)
        )

    per_offset_df = (
        timestamps_df.withColumn(
            "gap", build_gap(F.lag(epoch_second).over(offset_window), epoch_second - 1)
        )
        .groupBy(STATE_COL, "beat")
        .agg(
            F.min(epoch_second).alias("first"),
            F.max(epoch_second).alias("last"),
            F.count("*").alias("present_hours"),
            F.collect_list("gap").alias("gaps"),
        )
    )
    per_state_df = per_offset_df.groupBy(STATE_COL).agg(
        F.min_by(F.struct("first", "last", "present_hours", "gaps"), "first").alias(
            "grid"
        ),
        F.max("last").alias("last"),
    )
    gaps = F.array_compact(
        F.array_append("grid.gaps", build_gap(F.col("grid.last"), F.col("last")))
    )
    return per_state_df.select(
        STATE_COL, "grid.first", "last", "grid.present_hours", gaps.alias("gaps")
    )


def find_missing_hours(readings_df: DataFrame) -> DataFrame:
    """Return each state's missing timestamps, in hourly steps from its first reading to its last."""
    missing_df = repeat_rows(
        _find_outages(readings_df).select(STATE_COL, F.inline("gaps")),
        F.col("hours"),
        "step",
    )
    missing_time = F.timestamp_seconds(F.col("start") + F.col("step") * HOUR_SECONDS)
    return missing_df.select(STATE_COL, missing_time.alias("missing_time"))


def compute_hour_coverage(readings_df: DataFrame) -> DataFrame:
    """Compute each state's expected, present and missing hours and longest gap (earliest on ties)."""
    expected_hours = F.floor((F.col("last") - F.col("first")) / HOUR_SECONDS) + 1
    longest_gap = F.array_min(
        F.transform("gaps", lambda gap: F.struct(-gap["hours"], gap.alias("gap")))
    )["gap"]
    return _find_outages(readings_df).select(
        STATE_COL,
        F.timestamp_seconds("first").alias("first_time"),
        F.timestamp_seconds("last").alias("last_time"),
        expected_hours.alias("expected_hours"),
        "present_hours",
        (expected_hours - F.col("present_hours")).alias("missing_hours"),
        F.coalesce(longest_gap["hours"], F.lit(0)).alias("longest_gap_hours"),
        F.timestamp_seconds(longest_gap["start"]).alias("longest_gap_start"),
    )


def _get_latest_per_hour(readings_df: DataFrame) -> DataFrame:
    """Return the latest row with a valid load per state and hour, partitioned by state.

    Rows are shuffled before sorting, as each task would otherwise sort its entire input only to drop
    a few rows. Hot states are first salted and partially deduplicated across many tasks.
    """
    hot_keys = find_hot_states(readings_df)
    order_cols = [TIME_COL, "seq_no"]
    hourly_df = filter_valid_load(readings_df).withColumn(
        "hour", times.epoch_hour(F.col(TIME_COL))
    )
    if hot_keys:
        salted_df = hot_keys.salted(hourly_df.filter(hot_keys.holds_row())).repartition(
            STATE_COL, "hour", SALT_COL
        )
        deduped_df = get_last_n_per_key(
            salted_df, [STATE_COL, "hour", SALT_COL], order_cols, 1
        ).drop(SALT_COL)
        hourly_df = hourly_df.filter(~hot_keys.holds_row()).union(deduped_df)
    return get_last_n_per_key(
        hourly_df.repartition(estimate_shuffle_partitions(readings_df), STATE_COL),
        [STATE_COL, "hour"],
        order_cols,
        1,
    )


def compute_time_based_features(readings_df: DataFrame) -> DataFrame:
    """Compute ``FEATURE_COLS`` on a dense hourly grid, where a lag of N rows equals N hours."""
    hour, step = F.col("hour"), F.col("step")
    state_window = Window.partitionBy(STATE_COL).orderBy(hour)
    hours_to_next = F.coalesce(F.lead(hour).over(state_window) - hour, F.lit(1))
    observed_df = _get_latest_per_hour(readings_df).select(
        STATE_COL, hour, LOAD_COL, hours_to_next.alias("hours")
    )
    grid_df = repeat_rows(observed_df, F.col("hours"), "step").select(
        STATE_COL,
        (hour + step).alias("hour"),
        F.when(step == 0, F.col(LOAD_COL)).alias(LOAD_COL),
    )
    timestamp = times.from_epoch_hour(hour).alias(TIME_COL)
    features_df = features_over(grid_df, f"PARTITION BY {STATE_COL} ORDER BY hour")
    return features_df.select(STATE_COL, timestamp, LOAD_COL, *FEATURE_COLS)


def impute_hourly_series(readings_df: DataFrame) -> DataFrame:
    """Resample load, temperature and humidity hourly from each state's first hour to its last.

    Each hour takes its latest non-null value, clipped to the valid range. Missing values are
    linearly interpolated, or forward- or back-filled at the ends of the series.
    """
    hour, step = F.col("hour"), F.col("step")

    def get_latest_clipped(col_name: str) -> Column:
        latest = F.max_by(
            col_name, F.when(F.col(col_name).isNotNull(), F.struct(TIME_COL, "seq_no"))
        )
        return clip(latest, *VALID_RANGES[col_name]).alias(col_name)

    def find_nearest_observation(
        col_name: str, order_by: Column, frame_end: int
    ) -> Column:
        observation = F.when(
            F.col(col_name).isNotNull(), F.struct(hour, F.col(col_name).alias("value"))
        )
        window = Window.partitionBy(STATE_COL).orderBy(order_by)
        return F.last(observation, True).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def impute(col_name: str) -> Column:
        before = F.col(f"{col_name}_before")
        after = F.col(f"{col_name}_after")
        fraction = (hour + step - before.hour) / (after.hour - before.hour)
        interpolated = before.value + (after.value - before.value) * fraction
        return F.coalesce(interpolated, before.value, after.value)

    def is_imputed(col_name: str) -> Column:
        return ((step > 0) | F.col(col_name).isNull()) & impute(col_name).isNotNull()

    # Look ahead with backward-looking windows in descending order, which Spark runs in linear time.
    next_hour = F.lag(hour).over(Window.partitionBy(STATE_COL).orderBy(hour.desc()))
    observed_df = (
        filter_valid_keys(readings_df)
        .groupBy(STATE_COL, times.epoch_hour(F.col(TIME_COL)).alias("hour"))
        .agg(F.count("*").alias("row_count"), *map(get_latest_clipped, _FILLED_FLAGS))
        .select(
            "*",
            *(
                find_nearest_observation(name, hour, 0).alias(f"{name}_before")
                for name in _FILLED_FLAGS
            ),
            *(
                find_nearest_observation(name, hour.desc(), -1).alias(f"{name}_after")
                for name in _FILLED_FLAGS
            ),
            F.coalesce(next_hour - hour, F.lit(1)).alias("hours"),
        )
    )
    return repeat_rows(observed_df, F.col("hours"), "step").select(
        STATE_COL,
        times.from_epoch_hour(hour + step).alias("hour_start"),
        F.when(step == 0, F.col("row_count")).otherwise(0).alias("source_rows"),
        *(impute(name).alias(f"{name}_imputed") for name in _FILLED_FLAGS),
        *(is_imputed(name).alias(flag) for name, flag in _FILLED_FLAGS.items()),
    )


def compute_daily_trends(readings_df: DataFrame) -> DataFrame:
    """Compute each state's daily mean and peak load, extreme hourly changes and temperature correlation."""
    hour = F.col("hour")
    load = F.col(LOAD_COL)
    temperature = F.col(TEMPERATURE_COL)
    state_window = Window.partitionBy(STATE_COL).orderBy(hour)
    hourly_change = F.when(
        F.lag(hour).over(state_window) == hour - 1,
        load - F.lag(load).over(state_window),
    )
    peak = F.min(F.struct(-load, times.hour_of_day(F.col(TIME_COL)).alias("hour")))
    return (
        _get_latest_per_hour(readings_df)
        .withColumn("change", hourly_change)
        .groupBy(STATE_COL, times.utc_date(F.col(TIME_COL)).alias("date"))
        .agg(
            F.count("*").cast("int").alias("hour_count"),
            F.avg(load).alias("mean_load_mw"),
            F.max(load).alias("peak_load_mw"),
            peak["hour"].alias("peak_hour"),
            F.max("change").alias("max_change_mw"),
            F.min("change").alias("min_change_mw"),
            pearson(F.when(temperature.isNotNull(), load), temperature).alias(
                "temp_correlation"
            ),
        )
        .withColumn("date", F.col("date").cast("string"))
    )


def filter_first_hours(df: DataFrame, hours: int) -> DataFrame:
    """Keep rows less than ``hours`` after their state's first row and add ``hours_since_start``."""
    epoch_second = F.unix_seconds(TIME_COL)
    start_times_df = materialize(
        df.groupBy(STATE_COL).agg(F.min(epoch_second).alias("start"))
    )
    hours_since_start = (epoch_second - F.col("start")) / HOUR_SECONDS
    filtered_df = lookup(df, start_times_df, [STATE_COL], "inner").filter(
        hours_since_start < hours
    )
    return filtered_df.select(*df.columns, hours_since_start.alias("hours_since_start"))
