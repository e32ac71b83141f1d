"""Forecast accuracy metrics for scored rows with ``gross_load_mw`` and ``predicted_load_mw``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions import errors, times
from loadloom.functions.values import all_not_null
from loadloom.operators import distributions
from loadloom.operators.lags import with_lag
from loadloom.operators.ordering import get_top_n
from loadloom.operators.quality import ranked_with_total
from loadloom.operators.readings import (
    nullify_non_finite,
    filter_valid_keys,
    filter_valid_load,
    filter_valid_time,
    with_date_and_hour,
    filter_valid_state,
)
from loadloom.operators.skew import coalesce_for_sketching, find_hot_states, lookup
from loadloom.schema import (
    LOAD_COL,
    PREDICTION_COL,
    STATE_COL,
    TEMPERATURE_COL,
    TIME_COL,
    TIME_TEXT_COL,
)
from loadloom.sources.scratch import materialize

# Box plots exclude percentage errors outside this range.
APE_PLOT_RANGE_PCT = (0, 200)
# The seasonal naive baseline predicts the load from this many rows earlier.
SEASONAL_LAG_ROWS = 24


def _actual_and_predicted_cols() -> tuple[Column, Column]:
    return F.col(LOAD_COL), F.col(PREDICTION_COL)


def filter_evaluable_rows(scored_df: DataFrame) -> DataFrame:
    """Keep rows whose actual and predicted loads are both non-null and finite."""
    return nullify_non_finite(scored_df).filter(
        all_not_null([LOAD_COL, PREDICTION_COL])
    )


def _error_metric_cols() -> list[Column]:
    return [
        errors.mae(*_actual_and_predicted_cols()).alias("mae_mw"),
        errors.rmse(*_actual_and_predicted_cols()).alias("rmse_mw"),
        errors.mape_pct(*_actual_and_predicted_cols()).alias("mape_pct"),
    ]


def compute_row_errors(scored_df: DataFrame) -> DataFrame:
    """Compute each row's error (predicted minus actual) and every percentage error variant."""
    actual, predicted = _actual_and_predicted_cols()
    return nullify_non_finite(scored_df).select(
        "seq_no",
        (predicted - actual).alias("error_mw"),
        errors.abs_error(actual, predicted).alias("abs_error_mw"),
        errors.ape(actual, predicted).alias("ape_fraction"),
        errors.signed_ape_pct(actual, predicted).alias("ape_pct"),
        errors.smoothed_ape_pct(actual, predicted).alias("ape_eps_pct"),
        errors.dashboard_ape_pct(actual, predicted).alias("ape_dashboard_pct"),
    )


def compute_hourly_means(scored_df: DataFrame) -> DataFrame:
    """Compute the mean actual and predicted load per state, date and hour."""
    hour_start = times.from_epoch_hour(times.epoch_hour(F.col(TIME_COL)))
    means_df = (
        filter_valid_keys(scored_df)
        .groupBy(STATE_COL, hour_start.alias(TIME_COL))
        .agg(
            F.count("*").alias("n"),
            F.avg(LOAD_COL).alias("avg_actual_load"),
            F.avg(PREDICTION_COL).alias("avg_predicted_load"),
        )
    )
    return with_date_and_hour(means_df).select(
        STATE_COL, "date", "hour", "n", "avg_actual_load", "avg_predicted_load"
    )


def aggregate_by_temperature(scored_df: DataFrame) -> DataFrame:
    """Compute the mean actual and predicted load per state and one-degree temperature bucket."""
    valid_df = filter_evaluable_rows(filter_valid_state(scored_df)).filter(
        F.col(TEMPERATURE_COL).isNotNull()
    )
    return valid_df.groupBy(
        STATE_COL, F.floor(TEMPERATURE_COL).alias("from_temp_c")
    ).agg(
        F.count("*").alias("n"),
        F.avg(LOAD_COL).alias("mean_actual_mw"),
        F.avg(PREDICTION_COL).alias("mean_predicted_mw"),
    )


def by_state(scored_df: DataFrame) -> DataFrame:
    """Compute MAE and MAPE (as a fraction) per state; null for states with no evaluable rows."""
    return (
        nullify_non_finite(filter_valid_state(scored_df))
        .groupBy(STATE_COL)
        .agg(
            errors.mae(*_actual_and_predicted_cols()).alias("mae"),
            F.avg(errors.ape(*_actual_and_predicted_cols())).alias("mape"),
        )
    )


def aggregate_by_hour_of_day(scored_df: DataFrame) -> DataFrame:
    """Compute MAE and MAPE for each hour of the day across all states."""
    return (
        filter_valid_time(filter_evaluable_rows(scored_df))
        .groupBy(times.hour_of_day(F.col(TIME_COL)).alias("hour_of_day"))
        .agg(F.count("*").alias("n"), *_error_metric_cols())
        .drop("rmse_mw")
    )


def compute_daily_error_terms(scored_df: DataFrame) -> DataFrame:
    """Convert each evaluable row to the additive terms that :func:`by_state_and_day` aggregates."""
    abs_error = errors.abs_error(*_actual_and_predicted_cols())
    ape_pct = errors.ape(*_actual_and_predicted_cols()) * 100
    return filter_valid_keys(filter_evaluable_rows(scored_df)).select(
        STATE_COL,
        times.format_date(F.col(TIME_COL)).alias("date"),
        F.col("seq_no").alias("last_seq_no"),
        F.lit(1).alias("n"),
        abs_error.alias("errors"),
        (abs_error * abs_error).alias("squares"),
        ape_pct.alias("percents"),
        ape_pct.isNotNull().cast("int").alias("n_percents"),
    )


def by_state_and_day(sums: DataFrame) -> DataFrame:
    """Compute MAE, RMSE and MAPE per state and day, keeping the sums for re-aggregation."""
    totals_df = sums.groupBy(STATE_COL, "date").agg(
        F.max("last_seq_no").alias("last_seq_no"),
        *(
            F.sum(name).alias(name)
            for name in ("n", "errors", "squares", "percents", "n_percents")
        ),
    )
    return totals_df.withColumns(
        {
            "mae_mw": F.col("errors") / F.col("n"),
            "rmse_mw": F.sqrt(F.col("squares") / F.col("n")),
            "mape_pct": F.try_divide("percents", "n_percents"),
        }
    )


def aggregate_by_hour_and_state(scored_df: DataFrame) -> DataFrame:
    """Compute mean loads, MAE and MAPE per state-hour and per state, labelled by ``scope``."""
    group_cols = [F.col(name) for name in (STATE_COL, "date", "hour")]
    grouped = with_date_and_hour(filter_valid_keys(scored_df)).groupingSets(
        [group_cols, group_cols[:1]], *group_cols
    )
    metrics_df = grouped.agg(
        F.count("*").alias("n"),
        F.avg(LOAD_COL).alias("avg_actual_load"),
        F.avg(PREDICTION_COL).alias("avg_predicted_load"),
        errors.mae(*_actual_and_predicted_cols()).alias("mae"),
        F.avg(errors.ape(*_actual_and_predicted_cols())).alias("mape"),
    )
    return metrics_df.select(
        F.nvl2("date", F.lit("hour"), F.lit("state")).alias("scope"), "*"
    )


def build_ranked_error_report(scored_df: DataFrame) -> DataFrame:
    """Report MAE, MAPE and RMSE overall and per state, ranking states by ascending MAPE."""
    abs_error = errors.abs_error(*_actual_and_predicted_cols())
    ape = errors.ape(*_actual_and_predicted_cols())
    sums_df = (
        filter_evaluable_rows(scored_df)
        .groupBy(STATE_COL)
        .agg(
            F.count("*").alias("n"),
            F.sum(abs_error).alias("errors"),
            F.sum(abs_error * abs_error).alias("squares"),
            F.sum(ape * 100).alias("percents"),
            F.count(ape).alias("n_percents"),
        )
    )
    mape = F.try_divide("percents", "n_percents")
    metric_cols = [
        F.col("n"),
        F.try_divide("errors", "n").alias("mae_mw"),
        mape.alias("mape_pct"),
        F.sqrt(F.try_divide("squares", "n")).alias("rmse_mw"),
    ]
    return ranked_with_total(sums_df, metric_cols, mape.asc_nulls_last(), "mape_place")


def compute_error_box_stats(scored_df: DataFrame) -> DataFrame:
    """Compute box plot statistics of the absolute and percentage errors per state."""
    ape_pct = errors.signed_ape_pct(*_actual_and_predicted_cols())
    metrics_df = filter_evaluable_rows(filter_valid_state(scored_df)).select(
        STATE_COL,
        errors.abs_error(*_actual_and_predicted_cols()).alias("abs_error_mw"),
        F.when(ape_pct.between(*APE_PLOT_RANGE_PCT), ape_pct).alias("ape_pct"),
    )
    unpivoted_df = metrics_df.unpivot(STATE_COL, None, "metric", "value")
    return distributions.box_stats(unpivoted_df, [STATE_COL, "metric"], "value")


def estimate_error_quantiles(scored_df: DataFrame, rank_error: float) -> DataFrame:
    """Estimate the quartiles and 95th percentile of each state's absolute error using sketches."""
    abs_error = errors.abs_error(*_actual_and_predicted_cols())
    estimates = distributions.estimated_percentiles(
        abs_error, (25, 50, 75, 95), rank_error
    )
    return (
        coalesce_for_sketching(filter_evaluable_rows(filter_valid_state(scored_df)))
        .groupBy(STATE_COL)
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
        .select(STATE_COL, "n", F.inline("estimates"))
        .select(STATE_COL, "pct", "n", F.col("estimate").alias("estimate_mw"))
    )


def evaluate_high_load_alarm(scored_df: DataFrame) -> DataFrame:
    """Evaluate the forecast per state as a binary classifier of load at or above the state's median."""
    valid_df = filter_evaluable_rows(filter_valid_state(scored_df)).select(
        STATE_COL, LOAD_COL, PREDICTION_COL
    )
    counts_df = distributions.value_counts(valid_df, [STATE_COL], LOAD_COL)
    medians_df = distributions.exact_quantiles(
        counts_df, [STATE_COL], {"threshold_mw": 0.5}
    ).drop("n")
    is_high, is_predicted_high = (
        load >= F.col("threshold_mw") for load in _actual_and_predicted_cols()
    )
    confusion_matrix_df = (
        lookup(valid_df, materialize(medians_df), [STATE_COL], "inner")
        .groupBy(STATE_COL, "threshold_mw")
        .agg(
            F.count_if(is_high & is_predicted_high).alias("tp"),
            F.count_if(~is_high & is_predicted_high).alias("fp"),
            F.count_if(is_high & ~is_predicted_high).alias("fn"),
            F.count_if(~is_high & ~is_predicted_high).alias("tn"),
        )
    )
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    metric_cols = {
        "accuracy": F.try_divide(tp + tn, tp + fp + fn + tn),
        "precision_score": F.try_divide(tp, tp + fp),
        "recall_score": F.try_divide(tp, tp + fn),
        "f1_score": F.try_divide(2 * tp, 2 * tp + fp + fn),
    }
    return confusion_matrix_df.withColumns(metric_cols).fillna(0.0, list(metric_cols))


def get_worst_state_rows(scored_df: DataFrame, num_states: int) -> DataFrame:
    """Return the rows and percentage errors of the ``num_states`` states with the highest MAPE."""
    valid_df = filter_evaluable_rows(filter_valid_state(scored_df)).filter(
        F.col(LOAD_COL) != 0
    )
    valid_df = valid_df.withColumn(
        "ape_pct", errors.ape(*_actual_and_predicted_cols()) * 100
    )
    state_mape_df = valid_df.groupBy(STATE_COL).agg(
        F.avg("ape_pct").alias("state_mape_pct")
    )
    worst_states_df = get_top_n(
        state_mape_df, [-F.col("state_mape_pct"), F.col(STATE_COL)], num_states
    )
    return valid_df.join(F.broadcast(worst_states_df), STATE_COL).select(
        "place",
        STATE_COL,
        "state_mape_pct",
        TIME_TEXT_COL,
        LOAD_COL,
        PREDICTION_COL,
        "ape_pct",
    )


def align_predictions(online_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Align online and batch predictions by state and timestamp.

    Uses a union and aggregation rather than a join, so that duplicate keys don't cause fan-out.
    """
    tagged_dfs = [
        df.select(
            STATE_COL,
            TIME_TEXT_COL,
            LOAD_COL,
            PREDICTION_COL,
            F.lit(is_log).alias("is_log"),
        )
        for df, is_log in ((online_df, True), (batch_df, False))
    ]
    is_log = F.col("is_log")
    log_count = F.count_if(is_log)
    export_count = F.count_if(~is_log)

    def avg_if(condition: Column, col_name: str) -> Column:
        return F.avg(F.when(condition, F.col(col_name)))

    match_status = (
        F.when(export_count == 0, "log_only")
        .when(log_count == 0, "export_only")
        .otherwise("both")
    )
    return (
        filter_valid_keys(tagged_dfs[0].union(tagged_dfs[1]))
        .groupBy(STATE_COL, TIME_COL)
        .agg(
            match_status.alias("side"),
            log_count.alias("log_rows"),
            export_count.alias("export_rows"),
            F.coalesce(avg_if(is_log, LOAD_COL), avg_if(~is_log, LOAD_COL)).alias(
                "actual_mw"
            ),
            avg_if(is_log, PREDICTION_COL).alias("online_pred_mw"),
            avg_if(~is_log, PREDICTION_COL).alias("batch_pred_mw"),
        )
    )


def evaluate_seasonal_baseline(readings_df: DataFrame) -> DataFrame:
    """Compute per-state error metrics for a seasonal naive forecast lagged by ``SEASONAL_LAG_ROWS``."""
    valid_df = filter_valid_load(readings_df).select(
        STATE_COL, TIME_COL, "seq_no", LOAD_COL
    )
    scored_df = with_lag(
        valid_df,
        find_hot_states(readings_df),
        LOAD_COL,
        SEASONAL_LAG_ROWS,
        PREDICTION_COL,
    )
    return (
        filter_evaluable_rows(scored_df)
        .groupBy(STATE_COL)
        .agg(F.count("*").alias("n"), *_error_metric_cols())
    )
