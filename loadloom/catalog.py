"""Registry of the jobs and reports whose only required input is a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loadloom.plans import (
    archive,
    audits,
    error_reports,
    feature_table,
    features,
    model_reviews,
    packages,
    point_in_time,
    predictions,
    promotion,
    statistics,
    stress_copies,
    training,
)
from loadloom.streaming import (
    cleaning,
    closing,
    feed,
    histories,
    scoring,
    services,
    summaries,
)

_JOB_MODULES = (
    archive,
    audits,
    statistics,
    stress_copies,
    features,
    feature_table,
    training,
    packages,
    promotion,
    model_reviews,
    predictions,
    point_in_time,
    error_reports,
    cleaning,
    scoring,
    histories,
    summaries,
    closing,
    feed,
    services,
)


def get_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the job modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: func
        for module in _JOB_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }
