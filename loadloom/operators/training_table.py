"""Build the training table: the target and features of complete rows, split chronologically."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions.times import epoch_day
from loadloom.functions.values import all_not_null
from loadloom.operators.lags import with_lag_features
from loadloom.operators.ordering import build_top_k_conditions, with_global_row_number
from loadloom.operators.readings import (
    nullify_non_finite,
    filter_valid_load,
    with_event_time,
    filter_valid_state,
)
from loadloom.operators.skew import find_hot_states, lookup
from loadloom.schema import (
    CALENDAR_COLS,
    FEATURE_COLS,
    LAG_COLS,
    LOAD_COL,
    LOOKBACK_ROWS,
    STATE_COL,
    TIME_COL,
    TIME_TEXT_COL,
    WEATHER_COLS,
)
from loadloom.sources.scratch import stored

VALUE_COLS = (LOAD_COL, *CALENDAR_COLS, *WEATHER_COLS, *FEATURE_COLS)
SPLITS = ("train", "validation", "test")
# End of the train and validation splits, as cumulative percentages of the rows.
SPLIT_ENDS_PCT = (70, 85)
# Minimum training rows required to fit a per-state model.
MIN_TRAIN_ROWS = 300


def in_split(*split_names: str) -> Column:
    """Check whether the row belongs to any of the given splits."""
    return F.col("split_name").isin(*split_names)


class InlineScorer(Protocol):
    """Adds predictions to rows in the same pass that builds their features."""

    def headings(self) -> DataFrame | None:
        """Return one header row per state to precede its rows in each task, or None if not needed."""

    def score_headed(self, rows: DataFrame) -> DataFrame:
        """Add predictions and drop the header rows."""


def get_complete_rows(
    archive: DataFrame,
    values: Sequence[str] = VALUE_COLS,
    scorer: InlineScorer | None = None,
) -> DataFrame:
    """Return rows with a load, a full week of load history, and all calendar and weather values.

    The result is materialized because splitting and fitting read it several times. Features not
    listed in ``values`` are pruned and never computed, unless the ``scorer`` needs them.
    ``values`` may also include the scorer's prediction columns.
    """
    headers_df = None if scorer is None else scorer.headings()
    features_df = with_lag_features(
        filter_valid_load(archive), find_hot_states(archive), headings=headers_df
    )
    is_complete = all_not_null([LAG_COLS[LOOKBACK_ROWS], *CALENDAR_COLS, *WEATHER_COLS])
    complete_df = features_df.filter(
        is_complete if headers_df is None else is_complete | F.col(TIME_COL).isNull()
    )
    if scorer is not None:
        complete_df = scorer.score_headed(complete_df.drop(TIME_TEXT_COL))
    return stored(
        complete_df.select("seq_no", STATE_COL, TIME_COL, *values), "training-rows"
    )


def with_split(rows: DataFrame) -> DataFrame:
    """Assign ``split_name`` by row position, ordering by time, state and ``seq_no``."""
    is_train, is_not_test = build_top_k_conditions(
        rows,
        order=[F.unix_seconds(TIME_COL), F.col(STATE_COL), F.col("seq_no")],
        bucket=epoch_day(F.col(TIME_COL)),
        counts=lambda total: [total * pct // 100 for pct in SPLIT_ENDS_PCT],
    )
    split_name = (
        F.when(is_train, "train").when(is_not_test, "validation").otherwise("test")
    )
    return rows.select(
        "seq_no", split_name.alias("split_name"), *rows.drop("seq_no").columns
    )


def build_training_table(
    archive: DataFrame,
    values: Sequence[str] = VALUE_COLS,
    scorer: InlineScorer | None = None,
) -> DataFrame:
    """Return the output of :func:`get_complete_rows` with each row assigned to a split."""
    return with_split(get_complete_rows(archive, values, scorer))


def residual_status(train_rows: Column, test_rows: Column) -> Column:
    """Return ``eligible`` if a state qualifies for a residual model, or the reason it doesn't."""
    return (
        F.when(train_rows < MIN_TRAIN_ROWS, "too_few_train")
        .when(test_rows == 0, "no_test")
        .otherwise("eligible")
    )


def compute_split_sizes(table: DataFrame) -> DataFrame:
    """Count each state's rows per split and add its :func:`residual_status`."""
    sizes = table.groupBy(STATE_COL).agg(
        *(F.count_if(in_split(name)).alias(f"{name}_rows") for name in SPLITS)
    )
    return _with_residual_status(sizes)


def compute_row_funnel(archive: DataFrame, table: DataFrame) -> DataFrame:
    """Count each state's archive rows dropped at each step and retained in each split."""
    has_time = F.col(TIME_COL).isNotNull()
    has_load = F.col(LOAD_COL).isNotNull()
    input_counts_df = (
        with_event_time(nullify_non_finite(filter_valid_state(archive)))
        .groupBy(STATE_COL)
        .agg(
            F.count("*").alias("input_rows"),
            F.count_if(~has_time).alias("invalid_time"),
            F.count_if(has_time & ~has_load).alias("no_target"),
            F.count_if(has_time & has_load).alias("metered"),
        )
    )
    split_count_cols = [f"{name}_rows" for name in SPLITS]
    short_history_count = F.least("metered", F.lit(LOOKBACK_ROWS))
    funnel_df = input_counts_df.join(
        compute_split_sizes(table), STATE_COL, "left"
    ).fillna(0, split_count_cols)
    return _with_residual_status(
        funnel_df.select(
            STATE_COL,
            "input_rows",
            "invalid_time",
            "no_target",
            short_history_count.alias("short_history"),
            (
                F.col("metered")
                - short_history_count
                - sum(map(F.col, split_count_cols))
            ).alias("no_input"),
            *split_count_cols,
        )
    )


def _with_residual_status(sizes: DataFrame) -> DataFrame:
    status = residual_status(F.col("train_rows"), F.col("test_rows"))
    return sizes.withColumn("residual_status", status)


def build_state_vocabulary(rows: DataFrame) -> DataFrame:
    """Return the distinct states, each with a 0-based ``hot_index`` in code point order."""
    indexed_df = with_global_row_number(
        filter_valid_state(rows).select(STATE_COL).distinct(), [STATE_COL], "place"
    )
    return indexed_df.select(
        STATE_COL, (F.col("place") - 1).cast("int").alias("hot_index")
    )


def with_one_hot_state(table: DataFrame) -> DataFrame:
    """One-hot encode the state as a sparse vector, stored as ``vector_size`` and ``hot_index``.

    The vocabulary is the sorted states of the train split; unseen states get a null index. It
    stays a DataFrame rather than being collected, because it grows with the data.
    """
    vocabulary_df = build_state_vocabulary(table.filter(in_split("train")))
    return lookup(
        table.withColumn("vector_size", F.lit(vocabulary_df.count())),
        vocabulary_df,
        [STATE_COL],
    )
