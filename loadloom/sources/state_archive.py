"""Archive bucketed by state and sorted by time on write, so downstream jobs avoid a shuffle.

The readings table is bucketed and sorted by *shard*. A shard is either a whole state, or one slice
of a hot (skewed) state plus an overlap of the 168 preceding rows. Window functions partitioned by
shard need no shuffle, and filtering by state benefits from bucket pruning.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Collection
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadloom.operators.lags import TIME_ORDER, features_over
from loadloom.operators.readings import filter_valid_keys
from loadloom.operators.skew import OVERLAP_COL, SLICE_COL, find_hot_states, lookup
from loadloom.schema import (
    BASE_COLS,
    BASE_DDL,
    FEATURE_COLS,
    LOAD_COL,
    LOOKBACK_ROWS,
    STATE_COL,
    TIME_COL,
)
from loadloom.session import parallelism
from loadloom.sources.folders import Folder, Manifest
from loadloom.sources.scratch import stored

SHARD_COL = "_shard"

_READING_COLS = ("seq_no", *BASE_COLS, TIME_COL)
_DDL = f"{SHARD_COL} string, {OVERLAP_COL} boolean, seq_no bigint, {BASE_DDL}, {TIME_COL} timestamp"
_ROWS_PER_BUCKET = 4_000_000
_MAX_BUCKETS = 100_000
# Maximum number of shards to list in an IN filter for bucket pruning.
_NAMED_SHARDS = 1000


class StateArchive:
    """A folder holding the bucketed ``readings`` and the start of each hot state's ``slices``."""

    def __init__(self, folder: Folder):
        layout = Manifest(folder / "layout").get()
        if layout is None:
            raise FileNotFoundError(f"there is no archive by state at {folder.path}")
        self._folder = folder
        self._buckets = layout["buckets"]
        self._slices = folder.spark.read.parquet((folder / "slices").path)

    @classmethod
    def create(
        cls, archive_df: DataFrame, folder: Folder, num_buckets: int | None = None
    ) -> StateArchive:
        """Write the rows with a state and a valid timestamp to a new folder, using one shuffle.

        The layout manifest is written last, so a partially written archive can't be opened.
        """
        if folder.names():
            raise FileExistsError(f"{folder.path} is not empty")
        spark = folder.spark
        num_buckets = num_buckets or max(
            parallelism(spark), math.ceil(archive_df.count() / _ROWS_PER_BUCKET)
        )
        num_buckets = min(num_buckets, _MAX_BUCKETS)
        hot_states = find_hot_states(archive_df)
        sliced_df = hot_states.sliced(
            filter_valid_keys(archive_df), TIME_ORDER, overlap=LOOKBACK_ROWS
        )
        df = sliced_df.select(
            _shard_key(F.col(SLICE_COL)), OVERLAP_COL, *_READING_COLS
        ).repartition(num_buckets, SHARD_COL)
        with _temp_table_name(spark) as table_name:
            writer = df.write.bucketBy(num_buckets, SHARD_COL).sortBy(
                SHARD_COL, *TIME_ORDER
            )
            writer.saveAsTable(
                table_name, "parquet", path=(folder / "readings").absolute
            )
        written_df = spark.read.schema(_DDL).parquet((folder / "readings").path)
        is_hot = hot_states.holds_row() if hot_states else F.lit(False)
        _compute_slice_starts(written_df.filter(is_hot)).write.parquet(
            (folder / "slices").path
        )
        Manifest(folder / "layout").set({"buckets": num_buckets})
        return cls(folder)

    def readings(self, states: Collection[str] | None = None) -> DataFrame:
        """Return the stored readings, optionally filtered to the given states."""
        return (
            self._of_states(states).filter(~F.col(OVERLAP_COL)).select(*_READING_COLS)
        )

    def featured(self, states: Collection[str] | None = None) -> DataFrame:
        """Return the :meth:`readings` with their eight features, computed without a shuffle."""
        window = f"PARTITION BY {SHARD_COL} ORDER BY {', '.join(TIME_ORDER)}"
        features_df = features_over(self._of_states(states), window)
        return features_df.filter(~F.col(OVERLAP_COL)).select(
            *_READING_COLS, *FEATURE_COLS
        )

    def as_of(self, requests: DataFrame) -> DataFrame:
        """Add ``history_rows`` and the features of the readings strictly before each request.

        Requests are keyed by state and ``event_time`` and are independent of each other. Those
        missing either key get nulls. Keys are deduplicated and shuffled to their buckets; the
        readings are not shuffled. The requests are scanned twice.
        """
        keys_df = stored(
            self._located(requests.select(STATE_COL, TIME_COL).dropna().distinct()),
            "moments",
        )
        shards = [
            shard
            for (shard,) in keys_df.select(SHARD_COL).distinct().take(_NAMED_SHARDS + 1)
        ]
        readings = (
            self._table if len(shards) > _NAMED_SHARDS else self._of_shards(shards)
        )
        return lookup(
            requests,
            stored(self._answers(keys_df, readings), "answers"),
            [STATE_COL, TIME_COL],
        )

    def _answers(self, keys_df: DataFrame, readings: DataFrame) -> DataFrame:
        """For each sharded request key, return the features of the first reading at or after it.

        Each shard gets a sentinel row that represents the reading after its last one.
        """
        # A union preserves its inputs' partitioning only if the column isn't from a catalog table.
        readings, keys_df = (
            df.withColumnRenamed(SHARD_COL, "part") for df in (readings, keys_df)
        )
        keys_df = keys_df.repartition(self._buckets, "part")
        sentinel_df = (
            keys_df.select("part").distinct().withColumn("is_closing", F.lit(True))
        )
        series_df = readings.select("part", OVERLAP_COL, *TIME_ORDER, LOAD_COL)
        series_df = series_df.unionByName(sentinel_df, allowMissingColumns=True)
        window = f"PARTITION BY part ORDER BY is_closing, {', '.join(TIME_ORDER)}"
        preceding_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        preceding_count = F.expr(
            f"count(nullif({OVERLAP_COL}, true)) OVER ({preceding_window})"
        ).alias("own_before")
        features_df = features_over(series_df, window).select(
            "part",
            "is_closing",
            *TIME_ORDER,
            F.struct(preceding_count, *FEATURE_COLS).alias("next"),
        )
        combined_df = features_df.unionByName(keys_df, allowMissingColumns=True)
        descending_window = Window.partitionBy("part").orderBy(
            *map(F.desc, ("is_closing", *TIME_ORDER))
        )
        backfill_window = descending_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        filled_df = combined_df.withColumn(
            "next", F.last("next", ignorenulls=True).over(backfill_window)
        )
        history_rows = (F.col("rows_before") + F.col("next.own_before")).alias(
            "history_rows"
        )
        feature_cols = (F.col("next")[name].alias(name) for name in FEATURE_COLS)
        return filled_df.filter(F.col(STATE_COL).isNotNull()).select(
            STATE_COL, TIME_COL, history_rows, *feature_cols
        )

    def _located(self, keys_df: DataFrame) -> DataFrame:
        """Add the shard of each key's latest prior reading and the row count before that shard."""
        prior_starts = F.filter(
            "starts", lambda start: start[TIME_COL] < F.col(TIME_COL)
        )
        joined_df = keys_df.join(F.broadcast(self._slices), STATE_COL, "left")
        joined_df = joined_df.withColumn(
            "start", F.try_element_at(prior_starts, F.lit(-1))
        )
        slice_no, rows_before = (
            F.nvl(f"start.{name}", F.lit(0)) for name in (SLICE_COL, "rows_before")
        )
        return joined_df.select(
            _shard_key(slice_no), STATE_COL, TIME_COL, rows_before.alias("rows_before")
        )

    def _of_states(self, states: Collection[str] | None) -> DataFrame:
        if states is None:
            return self._table
        hot_states_df = self._slices.filter(F.col(STATE_COL).isin(*states)).select(
            STATE_COL, F.size("starts")
        )
        slice_counts = dict.fromkeys(states, 1) | dict(hot_states_df.collect())
        return self._of_shards(
            [
                f"{n}:{state}"
                for state in slice_counts
                for n in range(slice_counts[state])
            ]
        )

    def _of_shards(self, shards: list[str]) -> DataFrame:
        return self._table.filter(F.col(SHARD_COL).isin(shards))

    @cached_property
    def _table(self) -> DataFrame:
        """The readings table, registered temporarily as Spark reads bucketing only from a catalog."""
        spark = self._folder.spark
        location = (
            (self._folder / "readings")
            .absolute.replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({_DDL}) USING parquet CLUSTERED BY ({SHARD_COL})"
                f" SORTED BY ({SHARD_COL}, {', '.join(TIME_ORDER)}) INTO {self._buckets} BUCKETS"
                f" LOCATION '{location}'"
            )
            return spark.table(table_name)


def _shard_key(slice_no: Column) -> Column:
    return F.concat(slice_no.cast("string"), F.lit(":"), STATE_COL).alias(SHARD_COL)


def _compute_slice_starts(df: DataFrame) -> DataFrame:
    """Return each slice's number, first timestamp and preceding row count, per hot state."""
    slice_no = F.substring_index(SHARD_COL, ":", 1).cast("int").alias(SLICE_COL)
    slices = df.filter(~F.col(OVERLAP_COL)).groupBy(STATE_COL, slice_no)
    slices = slices.agg(F.min(TIME_COL).alias(TIME_COL), F.count("*").alias("rows"))
    rows_before = F.sum("rows").over(
        Window.partitionBy(STATE_COL).orderBy(SLICE_COL)
    ) - F.col("rows")
    starts_df = slices.select(
        STATE_COL,
        F.struct(SLICE_COL, TIME_COL, rows_before.alias("rows_before")).alias("start"),
    )
    return starts_df.groupBy(STATE_COL).agg(
        F.sort_array(F.collect_list("start")).alias("starts")
    )


@contextmanager
def _temp_table_name(spark: SparkSession):
    """Yield a unique external table name and drop the table on exit, leaving its files intact."""
    table_name = f"state_archive_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
