"""Test that the curriculum mix meets its targets, follows its schedules and uses no Python UDFs."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from loadloom.llm import queries
from loadloom.llm.curriculum import (
    plan_curriculum,
    assign_schedules_round_robin,
    sort_for_training,
)
from tests.helpers import get_executed_plan
from tests.llm.corpus import (
    to_multiset,
    make_df,
    make_edge_case_documents,
    generate_text,
    read_rows,
    write_corpus,
)


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining_budget, uncapped = 1.5 * sum(sizes.values()) - sum(
            capped.values()
        ), set(sizes) - set(capped)
        allocations = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if allocations[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def make_skewed_sources() -> list[tuple]:
    rng = random.Random(11)
    sources = ["hot"] * 12 + ["Z", "a", "é", "￿", "😀", "", None]
    rows = [
        (n, generate_text(rng, rng.randrange(40)), None, rng.choice(sources))
        for n in range(900)
    ]
    edge_case_rows = [
        (doc_id, text, None, "odd") for doc_id, text in make_edge_case_documents()
    ]
    return [*rows, *edge_case_rows, (950, None, None, "silent")]


@pytest.mark.parametrize("is_sample", [True, False])
def test_sampled_size_per_source_is_within_half_a_document_of_target(
    spark, sample_dir, tmp_path, is_sample
):
    data_dir = (
        sample_dir
        if is_sample
        else write_corpus(tmp_path, documents=make_skewed_sources())
    )
    docs = read_rows(data_dir, "documents", "doc_id", "text", "source")
    source_by_doc_id = {doc[0]: doc[2] for doc in docs}
    doc_sizes = defaultdict(list)
    sampled_sizes = Counter()
    for doc_id, text, source in docs:
        doc_sizes[source].append((doc_id, len((text or "").encode().split())))
    source_sizes = {
        source: sum(size for _, size in source_docs)
        for source, source_docs in doc_sizes.items()
    }
    targets = reference_targets(source_sizes)

    rows = queries.curriculum_mix(spark, data_dir).collect()
    assert to_multiset([row[:2] for row in rows]) == to_multiset(
        sum(doc_sizes.values(), [])
    )
    for row in rows:
        source = source_by_doc_id[row.doc_id]
        assert (row.source_size, row.target) == pytest.approx(
            (source_sizes[source], targets[source])
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[source] += row.taken
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(size for _, size in doc_sizes[source]) / 2 + 1e-6
        )


def test_training_order_follows_schedules_regardless_of_partitioning(spark, strained):
    schedules = [(3, 0, 0, 1), (1, 4, 4, 3)]
    rows = [(n, "a few words", None, "ab"[n % 3 > 0]) for n in range(3000)]

    def collect_training_order(session):
        docs_df = make_df(session, rows)
        plan = plan_curriculum(
            docs_df,
            assign_schedules_round_robin(docs_df, schedules),
            volume=1,
            max_epochs=3,
        )
        ordered_df = sort_for_training(plan)
        assert "rangepartitioning" in get_executed_plan(ordered_df)
        assert not any(
            keyword in get_executed_plan(ordered_df)
            for keyword in ("Python", "Arrow", "Pandas")
        )
        return ordered_df.select("doc_id", "source", "position").collect()

    ordered_rows = collect_training_order(spark)
    assert ordered_rows == collect_training_order(strained)
    positions = np.array([row.position for row in ordered_rows])
    assert (np.diff(positions) >= 0).all() and len(ordered_rows) == 3000
    position_grid = np.linspace(0, 1, 30_001)
    expected_counts = (
        np.interp(position_grid, np.linspace(0, 1, 4), schedules[0]).cumsum()
        / 30_001
        / 4
        * 3000
    )
    actual_counts = np.cumsum([row.source == "a" for row in ordered_rows])
    assert (
        np.abs(
            actual_counts - np.interp(positions, position_grid, expected_counts)
        ).max()
        < 1
    )


def test_excludes_sources_with_zero_weight_or_no_schedule(spark):
    docs_df = make_df(spark, [(n, "one two", None, "abc"[n % 3]) for n in range(30)])
    schedules_df = spark.createDataFrame([("a", [1.0, 1.0]), ("b", [0.0, 0.0])])
    ordered_df = sort_for_training(
        plan_curriculum(docs_df, schedules_df.toDF("source", "schedule"))
    )
    assert to_multiset(ordered_df.select("source", "epoch", "size")) == {
        ("a", 0, "extra"): 10,
        ("a", 1, "extra"): 10,
    }
