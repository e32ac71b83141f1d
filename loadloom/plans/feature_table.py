"""A persisted feature table that is updated incrementally as new readings arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions.times import format_date
from loadloom.operators.lags import with_lag_features
from loadloom.operators.ordering import get_last_n_per_key
from loadloom.operators.readings import filter_valid_keys
from loadloom.operators.skew import find_hot_states, lookup
from loadloom.schema import (
    FEATURE_COLS,
    FEATURES_DDL,
    LOAD_COL,
    LOOKBACK_ROWS,
    STATE_COL,
    TIME_COL,
)
from loadloom.sources.folders import Run
from loadloom.sources.partitioned import DatePartitionedTable, collect_distinct_dates
from loadloom.sources.scratch import materialize, create_scratch_run
from loadloom.sources.tables import read_table

_KEY_COLS = ["origin", "seq_no"]
_ORDER_COLS = (TIME_COL, *_KEY_COLS)
_READING_COLS = (*_KEY_COLS, STATE_COL, TIME_COL, LOAD_COL, "date")
_SCHEMA = (
    "origin string, seq_no bigint, state_code string, event_time timestamp,"
    f" gross_load_mw double, {FEATURES_DDL}, date string"
)
# A state that reports most hours has a week's worth of rows within this many days.
_RECENT_DAYS = 10
# Feature rows are twice the size of the input readings, so skip the shuffle before writing unless
# each task would otherwise write more than this many files (one per date partition).
_FILES_PER_TASK = 200


class FeatureTable:
    """A run's table of lags and rolling means, loaded in batches that each have an ``origin``.

    After every batch the table matches a full rebuild. Timestamp ties are broken by ``origin``,
    then ``seq_no``.
    """

    def __init__(self, run: Run):
        self._table = DatePartitionedTable(run.folder("feature_table"), _SCHEMA)

    def read(self) -> DataFrame:
        return self._table.read().drop("date")

    def add(self, readings: DataFrame, origin: str) -> None:
        """Insert rows that aren't stored yet, rewriting only the date partitions that change."""
        metadata_cols = {"origin": F.lit(origin), "date": format_date(F.col(TIME_COL))}
        batch_df = (
            filter_valid_keys(readings)
            .withColumns(metadata_cols)
            .select(*_READING_COLS)
        )
        if not self._table.exists():
            features_df = with_lag_features(
                batch_df, find_hot_states(readings), _ORDER_COLS
            )
            if len(collect_distinct_dates(batch_df)) <= _FILES_PER_TASK:
                self._table.fill(features_df)
            else:
                self._table.upsert(features_df, _KEY_COLS)
        elif dates := collect_distinct_dates(batch_df):
            stored_df = self._table.read()
            new_df = batch_df.join(
                stored_df.filter(F.col("date").isin(dates)), _KEY_COLS, "left_anti"
            )
            self._table.upsert(
                _compute_changed_rows(stored_df, materialize(new_df), dates), _KEY_COLS
            )


def _compute_changed_rows(
    stored_df: DataFrame, new_df: DataFrame, dates: list[str]
) -> DataFrame:
    """Return the new rows with their features, plus stored rows whose features change as a result."""
    recompute_df = materialize(_get_rows_to_recompute(stored_df, new_df, dates))
    is_lookback = F.col("age").isNotNull()
    is_unchanged = F.struct(*FEATURE_COLS).eqNullSafe(F.col("was"))
    features_df = with_lag_features(
        recompute_df, find_hot_states(recompute_df), _ORDER_COLS
    )
    return features_df.filter(~is_lookback & ~is_unchanged).select(*stored_df.columns)


def _get_rows_to_recompute(
    stored_df: DataFrame, new_df: DataFrame, dates: list[str]
) -> DataFrame:
    """Return each state's rows from its earliest new reading onward, plus a week of lookback rows.

    For most states, the days just before that reading cover the lookback. Older rows are shuffled
    only for sparse states, so late-arriving data for one state adds no cost for the others.
    """

    def recent_cutoff(date: Column) -> Column:
        return F.date_sub(date, _RECENT_DAYS).cast("string")

    date = F.col("date")
    is_before_start = F.col(TIME_COL) < F.col("start")
    is_recent = date >= recent_cutoff(format_date(F.col("start")))
    start_times_df = new_df.groupBy(STATE_COL).agg(F.min(TIME_COL).alias("start"))
    recent_candidates_df = stored_df.filter(date >= recent_cutoff(F.lit(min(dates))))
    recent_df = lookup(
        recent_candidates_df, start_times_df, [STATE_COL], "inner"
    ).filter(is_recent)
    recent_lookback_df = materialize(_last_week(recent_df.filter(is_before_start)))
    sparse_states_df = materialize(
        start_times_df.join(
            recent_lookback_df.filter(F.col("age") == LOOKBACK_ROWS),
            STATE_COL,
            "left_anti",
        )
    )
    older_candidates_df = stored_df.filter(date < recent_cutoff(F.lit(max(dates))))
    older_lookback_df = _last_week(
        lookup(older_candidates_df, sparse_states_df, [STATE_COL], "inner").filter(
            ~is_recent
        )
    )
    subsequent_df = recent_df.filter(~is_before_start).select(
        *_READING_COLS, F.struct(*FEATURE_COLS).alias("was")
    )
    return (
        recent_lookback_df.unionByName(older_lookback_df)
        .unionByName(subsequent_df, allowMissingColumns=True)
        .unionByName(new_df, allowMissingColumns=True)
    )


def _last_week(rows: DataFrame) -> DataFrame:
    return get_last_n_per_key(
        rows.select(*_READING_COLS), [STATE_COL], _ORDER_COLS, LOOKBACK_ROWS, rank="age"
    )


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the archive, add the following week, and return the result."""
    run = create_scratch_run(spark, "features")
    FeatureTable(run).add(read_table(spark, data_dir, "load_history"), "archive")
    FeatureTable(run).add(read_table(spark, data_dir, "warmup_history"), "new")
    return FeatureTable(run).read()
