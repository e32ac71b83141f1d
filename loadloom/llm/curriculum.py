"""Mix data sources with weights that vary over a training run, using only DataFrame functions.

A source's *schedule* lists its weight at evenly spaced points from the start of training (0) to the
end (1), with linear interpolation in between. The schedule's integral sets the source's share of
all words. Its cumulative integral gives the words required by each point in training, and inverting
it gives each document a *position*. Sorting by position yields the training order.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.operators.ordering import with_global_row_number
from loadloom.session import parallelism
from loadloom.sources.scratch import stored

TRAINING_SORT_COLUMNS = ("position", "document.source", "document.doc_id")

_BUCKET_KEYS = ["key", "bucket"]
_ADDED_COLUMNS = ("epoch", "position")


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to each ``source``, in code point order with nulls last."""
    sources = with_global_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    schedule_index = ((F.col("place") - 1) % len(schedules)).cast("int")
    return sources.select("source", schedule_array[schedule_index].alias("schedule"))


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    volume: float = 1.5,
    max_epochs: float = 2.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each row of ``doc_id``, ``source`` and ``text`` is used in training.

    ``schedules`` has one row per ``source`` with a ``schedule`` of two or more non-negative
    weights. The total budget is ``volume`` times the corpus size. Each source is capped at
    ``max_epochs`` times its own size, and any shortfall is redistributed among the others. ``size``
    is the document size expression and defaults to the word count.

    Returns one row per input row: the original columns as a ``document`` struct, its ``size``, its
    source's ``source_size`` and ``target``, and its ``positions``, one per use. Each source is read
    in a shuffled order determined by ``seed``. Documents are never split, so a source may miss its
    target by up to half a document. A null source is treated like any other. Documents of size 0
    and sources without a schedule get no positions. Rows with null or duplicate ids count as
    separate documents. Nesting in ``document`` avoids column name collisions, empty input gives
    empty output, and very long texts need no special handling.
    """
    shuffle_key = F.xxhash64("doc_id", F.lit(seed))
    # Buckets are ranges of the shuffle key, so the bucket count doesn't affect order within a source.
    bucket_bits = (4 * parallelism(docs.sparkSession)).bit_length()
    bucketed_docs = docs.select(
        F.struct("*").alias("document"),
        _source_key(),
        F.shiftright(shuffle_key, 64 - bucket_bits).alias("bucket"),
        shuffle_key.alias("lot"),
        F.coalesce(word_count("text") if size is None else size, F.lit(0)).alias(
            "size"
        ),
    )
    buckets = stored(
        bucketed_docs.groupBy("key", "bucket").agg(F.sum("size").alias("size")),
        "buckets",
    )
    sources = buckets.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = sources.join(schedules.select(_source_key(), "schedule"), "key", "left")
    sources = stored(
        sources.withColumn("demand", _cumulative_integral(F.col("schedule"))), "sources"
    )
    bucket_offsets = buckets.select(
        "key", "bucket", _preceding_size_sum(["key"], ["bucket"]).alias("start")
    )
    joined = bucketed_docs.join(
        bucket_offsets.join(_with_target_volumes(sources, volume, max_epochs), "key"),
        _BUCKET_KEYS,
    )
    doc_offset = F.col("start") + _preceding_size_sum(_BUCKET_KEYS, ["lot", "size"])
    epochs = F.sequence(F.lit(0), F.lit(max(math.ceil(max_epochs) - 1, 0)))
    epoch_offsets = F.transform(
        epochs, lambda epoch: epoch * F.col("source_size") + F.col("middle")
    )
    selected_offsets = F.filter(
        epoch_offsets, lambda offset: (offset < F.col("target")) & (F.col("size") > 0)
    )
    positions = F.transform(
        selected_offsets, lambda offset: _position_for_share(offset / F.col("target"))
    )
    return joined.withColumn("middle", doc_offset + F.col("size") / 2).select(
        "document", "size", "source_size", "target", positions.alias("positions")
    )


def explode_plan(plan: DataFrame) -> DataFrame:
    """Explode a plan to one row per use, with a 0-based ``epoch`` and a ``position`` from 0 to 1."""
    return plan.select("*", F.posexplode("positions").alias("epoch", "position")).drop(
        "positions"
    )


def sort_for_training(plan: DataFrame) -> DataFrame:
    """Return one row per planned use of a document, range-partitioned and sorted by ``position``.

    Keeps the original columns and adds ``epoch`` and ``position``, replacing any with those names.
    """
    doc_columns = [
        name
        for name in plan.schema["document"].dataType.names
        if name.lower() not in _ADDED_COLUMNS
    ]
    ordered = explode_plan(plan).orderBy(*TRAINING_SORT_COLUMNS)
    return ordered.select(
        *(F.col("document")[name].alias(name) for name in doc_columns), *_ADDED_COLUMNS
    )


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("name")).alias("key")


def _preceding_size_sum(partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - F.col("size")


def _cumulative_integral(schedule: Column) -> Column:
    """Integrate the schedule from the start to each of its points, using the trapezoidal rule."""
    num_segments = F.size(schedule) - 1
    areas = F.zip_with(
        F.slice(schedule, 1, num_segments),
        F.slice(schedule, 2, num_segments),
        lambda a, b: (a + b) / 2 / num_segments,
    )
    return F.aggregate(
        areas,
        F.array(F.lit(0.0)),
        lambda acc, area: F.array_append(acc, F.element_at(acc, -1) + area),
    )


def _with_target_volumes(
    sources: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` by water-filling the budget by weight, up to per-source caps."""
    weight = F.coalesce(F.element_at("demand", -1), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    size_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * size_per_weight
        total_size, num_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * size_per_weight))
        size_per_weight = (volume * total_size - capped_size) / uncapped_weight
        prev_num_capped = num_capped


def _position_for_share(share: Column) -> Column:
    """Return the training position at which the row's source reaches this share of its target.

    The weight is linear within a segment, so cumulative demand is quadratic. The form of the
    quadratic formula used here also holds when the weight is constant.
    """
    num_segments = F.size("schedule") - 1
    demand = share * F.element_at("demand", -1)
    segment = (
        F.least(F.size(F.filter("demand", lambda x: x <= demand)), num_segments) - 1
    )
    start_weight = F.get("schedule", segment)
    end_weight = F.get("schedule", segment + 1)
    residual = (demand - F.get("demand", segment)) * num_segments
    sqrt_term = F.sqrt(
        F.greatest(
            start_weight * start_weight + 2 * (end_weight - start_weight) * residual,
            F.lit(0.0),
        )
    )
    return (
        segment
        + F.coalesce(F.try_divide(2 * residual, start_weight + sqrt_term), F.lit(0.0))
    ) / num_segments
