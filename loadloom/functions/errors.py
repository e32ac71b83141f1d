"""Row-level and aggregate forecast error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to the denominators of the training MAPE and the improvement, so zeros are not excluded.
APE_EPSILON = 1e-6
IMPROVEMENT_EPSILON = 1e-9
# A residual model is kept only if it reduces the RMSE by more than this percentage.
MIN_IMPROVEMENT_PCT = 5


def abs_error(actual: Column, predicted: Column) -> Column:
    """Return the absolute difference between the predicted and actual values."""
    return F.abs(predicted - actual)


def ape(actual: Column, predicted: Column) -> Column:
    """Return the absolute error as a fraction of ``abs(actual)``, or null if ``actual`` is 0."""
    return F.try_divide(abs_error(actual, predicted), F.abs(actual))


def signed_ape_pct(actual: Column, predicted: Column) -> Column:
    """Return the absolute error as a percentage of ``actual``; negative if ``actual`` is."""
    return F.try_divide(abs_error(actual, predicted), actual) * 100


def smoothed_ape_pct(actual: Column, predicted: Column) -> Column:
    """Return the training percentage error, which is huge rather than null if ``actual`` is 0."""
    return F.abs(F.try_divide(actual - predicted, actual + APE_EPSILON)) * 100


def dashboard_ape_pct(actual: Column, predicted: Column) -> Column:
    """Return the percentage error for display, rounded to two decimals, with nulls as 0."""
    return F.coalesce(F.round(signed_ape_pct(actual, predicted), 2), F.lit(0.0))


def mae(actual: Column, predicted: Column) -> Column:
    """Aggregate function: return the mean absolute error."""
    return F.avg(abs_error(actual, predicted))


def rmse(actual: Column, predicted: Column) -> Column:
    """Aggregate function: return the root mean squared error."""
    error = predicted - actual
    return F.sqrt(F.avg(error * error))


def mape_pct(actual: Column, predicted: Column) -> Column:
    """Aggregate function: return the mean absolute percentage error, excluding zero actuals."""
    return F.avg(ape(actual, predicted)) * 100


def smoothed_mape_pct(actual: Column, predicted: Column) -> Column:
    """Aggregate function: return the training MAPE, which includes zero actuals."""
    return F.avg(smoothed_ape_pct(actual, predicted))


def improvement_pct(baseline_error: Column, new_error: Column) -> Column:
    """Return the percentage reduction in error relative to the baseline."""
    return 100 * (baseline_error - new_error) / (baseline_error + IMPROVEMENT_EPSILON)


def meets_improvement_threshold(improvement: Column) -> Column:
    """Return whether a percentage improvement is large enough to keep the residual model."""
    return improvement > MIN_IMPROVEMENT_PCT


def improvement_label(improvement: Column) -> Column:
    """Return the result of :func:`meets_improvement_threshold` as ``Yes`` or ``No``."""
    return F.when(meets_improvement_threshold(improvement), "Yes").otherwise("No")
