"""Test that winnowing finds exactly the same matching n-grams as a brute-force comparison."""

import random

from loadloom.llm import decontamination, queries
from loadloom.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from tests.helpers import assert_results_equal
from tests.llm.corpus import (
    to_multiset,
    run_sql,
    make_df,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)


def test_query_matches_reference_sql_on_sample_data(spark, small_dir):
    result = queries.benchmark_contamination(spark, small_dir).toArrow()
    assert any(result["contaminated"].to_pylist())
    assert_results_equal(result, run_sql("benchmark_contamination", small_dir))


def test_detects_overlap_for_every_item_length_and_alignment(either, tmp_path):
    rng = random.Random(21)
    items = [
        generate_text(rng, length, "vwxyzé").split()
        for length in [*range(1, 16), 30, 45]
    ]
    items += [["ha"] * 14, rng.choices(["do", "re"], k=40), items[-1][10:35]]

    def sample_excerpt() -> str:
        item = rng.choice(items)
        start = rng.choice([0, rng.randrange(len(item))])
        words = item[start : start + rng.randrange(11, 20)]
        return rng.choice([" ", ",\n", "_"]).join(
            rng.choice([w, w, w.title()]) for w in words
        )

    texts = [
        " ".join([sample_excerpt(), generate_text(rng, n % 5), sample_excerpt()])
        for n in range(400)
    ]
    benchmark = [(n, " ".join(item)) for n, item in enumerate(items)]
    benchmark += [(50, None), (51, "?!"), (None, "one"), benchmark[14], (3, "ha ha")]
    documents = [*enumerate(texts), *make_edge_case_documents()]
    data_dir = write_corpus(tmp_path, documents=documents, benchmark=benchmark)
    result_df = queries.benchmark_contamination(either, data_dir)
    assert_results_equal(result_df, run_sql("benchmark_contamination", data_dir))


def test_contamination_threshold_is_five_percent_of_words(spark):
    rng = random.Random(22)
    item = generate_text(rng, 13, "vwxyz")
    benchmark_df = make_df(spark, [(7, item)], "benchmark")
    at_threshold, below_threshold = (
        (n, f"{generate_text(rng, 247 + n)} {item}") for n in (0, 1)
    )
    docs_df = make_df(
        spark,
        [at_threshold, below_threshold, (None, item), *make_edge_case_documents()],
    )
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == to_multiset(
        make_df(spark, [below_threshold, *make_edge_case_documents()])
    )
    overlap = (
        compute_benchmark_overlap(docs_df, benchmark_df)
        .filter("document.doc_id = 1")
        .first()
    )
    assert (overlap.item_ids, overlap.spans) == (["7"], [(248, 261)])


def test_shared_prefix_does_not_cause_join_explosion(spark, monkeypatch):
    rng = random.Random(26)
    joined_dfs = []
    original_lookup = decontamination.lookup
    prefix = generate_text(rng, 12)
    monkeypatch.setattr(
        decontamination,
        "lookup",
        lambda *args: joined_dfs.append(df := original_lookup(*args)) or df,
    )
    docs_df = make_df(
        spark, [(n, f"{prefix} d{n} {generate_text(rng, 9)}") for n in range(500)]
    )
    benchmark_df = make_df(
        spark,
        [(n, f"{prefix} i{n} {generate_text(rng, 9)}") for n in range(500)],
        "benchmark",
    )
    assert (
        compute_benchmark_overlap(docs_df, benchmark_df).filter("n_hit > 0").isEmpty()
    )
    # The prefix has five n-grams that can become fingerprints, and each document is looked up twice.
    assert 500 < sum(df.count() for df in joined_dfs) <= (5 + 2) * 500
