"""Tests for results with no exact SQL reference: sketches, density estimates and random sampling."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadloom.operators import stress
from loadloom.plans import audits, error_reports, statistics, stress_copies
from loadloom.schema import LOAD_COL, MEASURE_COLS, NUMERIC_COLS, WEATHER_COLS
from loadloom.sources.csv import read_table_csv
from loadloom.sources.tables import read_table
from tests.helpers import run_sql, column, to_records


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_rank_within_error(estimate, values, pct, relative_error):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (pct / 100 + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (pct / 100 - relative_error) * len(values) - 1


def test_approx_quartiles_are_within_rank_tolerance(spark, data_dir):
    archive = run_sql("archive_rows", data_dir)
    rows = to_records(statistics.approx_measure_quartiles(spark, data_dir))
    assert len(rows) == 18
    for row in rows:
        values = archive[row["column_name"]].drop_null().to_numpy()
        assert row["n"] == len(values)
        assert_rank_within_error(row["estimate"], values, row["pct"], 0.001)


def test_approx_error_quantiles_are_within_rank_tolerance(spark, data_dir):
    export = (
        run_sql("export_rows", data_dir)
        .to_pandas()
        .dropna(subset=["state_code", "a", "p"])
    )
    rows = to_records(error_reports.approx_error_quantiles(spark, data_dir))
    assert len(rows) == 4 * export.state_code.nunique()
    for row in rows:
        errors = (export.p - export.a).abs()[export.state_code == row["state_code"]]
        assert row["n"] == len(errors)
        assert_rank_within_error(row["estimate_mw"], errors, row["pct"], 0.01)


def assert_density_close(curve_df, values):
    points, density = (
        np.array(column(curve_df, name, "point_no")) for name in curve_df.columns[1:]
    )
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    expected = [
        np.exp(-0.5 * ((point - values) / bandwidth) ** 2).mean() for point in points
    ]
    expected = np.array(expected) / (bandwidth * math.sqrt(2 * math.pi))
    assert points == pytest.approx(np.linspace(values.min(), values.max(), 200))
    assert (
        density.min() >= 0
        and np.abs(density - expected).max() <= 0.001 * expected.max()
    )


def test_density_curve_matches_exact_kde(spark, data_dir):
    values = run_sql("archive_rows", data_dir)[LOAD_COL].drop_null().to_numpy()
    assert_density_close(statistics.load_density_curve(spark, data_dir), values)


def test_sample_is_uniform_and_deterministic(spark, sample_dir):
    log = to_records(run_sql("log_rows", sample_dir), "seq_no")
    sample = {
        row["seq_no"]: row
        for row in to_records(audits.missingness_sample(spark, sample_dir))
    }
    assert len(sample) == 2000
    for quarter in np.array_split(log, 4):
        assert sum(row["seq_no"] in sample for row in quarter) == pytest.approx(
            500, abs=100
        )
    sample_counts = Counter(row["state_code"] for row in sample.values())
    for state, count in Counter(row["state_code"] for row in log).items():
        assert sample_counts[state] / 2000 == pytest.approx(count / len(log), abs=0.05)
    for row in (row for row in log if row["seq_no"] in sample):
        null_flags = [
            row[name] is None for name in ("a", "p", "avg_temp_c", "avg_humidity_pct")
        ]
        assert list(sample[row["seq_no"]].values())[3:] == null_flags
    shuffled_df = read_table(spark, sample_dir, "prediction_log").repartition(
        5, F.rand(1)
    )
    assert column(stress.sample(shuffled_df, 2000, seed=0), "seq_no") == sorted(sample)


def test_inject_outliers_scales_exact_fraction_and_preserves_other_rows(
    spark, data_dir
):
    archive = to_records(run_sql("archive_rows", data_dir), "seq_no")
    rows = to_records(stress_copies.inject_outliers(spark, data_dir), "seq_no")
    factor_counts = Counter(row["factor"] for row in rows)
    assert set(factor_counts) == {0.6, 1.0, 1.4}
    assert factor_counts[0.6] + factor_counts[1.4] == len(archive) * 2 // 1000
    for row, original in zip(rows, archive, strict=True):
        load = original[LOAD_COL]
        assert row["original_load_mw"] == load
        assert row[LOAD_COL] == (None if load is None else load * row["factor"])


def test_inject_missing_nulls_exact_fractions_and_preserves_other_values(
    spark, data_dir
):
    archive = to_records(run_sql("archive_rows", data_dir), "seq_no")
    rows = to_records(stress_copies.inject_missing(spark, data_dir), "seq_no")
    assert sum(row["load_blanked"] for row in rows) == len(archive) * 3 // 1000
    assert sum(row["weather_blanked"] for row in rows) == len(archive) * 5 // 1000
    assert sum(row["load_blanked"] and row["weather_blanked"] for row in rows) < 8
    for row, original in zip(rows, archive, strict=True):
        for name in MEASURE_COLS:
            is_nulled = row[
                "weather_blanked" if name in WEATHER_COLS else "load_blanked"
            ]
            assert row[name] == (None if is_nulled else original[name])


def test_exact_sample_depends_only_on_seed_and_selects_at_least_one_row(
    spark, strained
):
    def sample_ids(df, fraction, seed):
        return column(
            df.where(stress.exact_sample_condition(df, fraction, "test", seed)),
            "seq_no",
        )

    df = spark.range(100).toDF("seq_no")
    repartitioned_df = strained.range(100).toDF("seq_no").repartition(7)
    assert len(sample_ids(df, 0.29, 1)) == 29
    assert (
        sample_ids(df, 0.29, 1)
        == sample_ids(repartitioned_df, 0.29, 1)
        != sample_ids(df, 0.29, 2)
    )
    assert len(sample_ids(df, 0.0001, 1)) == 1


def test_stress_copy_is_valid_archive_and_matches_comparison_stats(
    spark, awkward_dir, run
):
    archive_df = read_table(spark, awkward_dir, "load_history")
    stress_copies.write_stress_copy(archive_df, run)
    frames = {
        "original": run_sql("archive_rows", awkward_dir).to_pandas(),
        "stressed": read_table_csv(spark, run.folder("stressed").path)
        .toArrow()
        .to_pandas(),
    }
    assert len(frames["stressed"]) == len(frames["original"])
    for row in to_records(stress_copies.stress_copy_comparison(spark, awkward_dir)):
        assert (
            0 < row["n_original"] - row["n_stressed"] <= len(frames["original"]) * 0.005
        )
        for label, pdf in frames.items():
            values = pdf[row["column_name"]]
            stats = [row[f"{name}_{label}"] for name in ("n", "mean", "std")]
            assert stats == pytest.approx([values.count(), values.mean(), values.std()])


def test_stress_histograms_are_computed_per_dataset(spark, sample_dir, run):
    archive_df = read_table(spark, sample_dir, "load_history")
    bins = to_records(stress_copies.stress_load_histograms(spark, sample_dir), "bin_no")
    datasets = {
        "original": archive_df,
        "stressed": stress_copies.write_stress_copy(archive_df, run),
    }
    for name, df in datasets.items():
        counts, _ = np.histogram(
            df.select(LOAD_COL).toArrow().to_pandas().dropna(), bins=50
        )
        assert [row["n"] for row in bins if row["copy_name"] == name] == list(counts)


def test_estimates_handle_empty_tables(spark, empty_dir):
    assert (
        column(statistics.approx_measure_quartiles(spark, empty_dir), "estimate")
        == [None] * 18
    )
    assert audits.approx_distinct_counts(spark, empty_dir).collect() == [
        ("all", 0, 0, 0)
    ]
    assert (
        column(stress_copies.stress_copy_comparison(spark, empty_dir), "n_stressed")
        == [0] * 4
    )
    assert statistics.load_density_curve(spark, empty_dir).isEmpty()
    assert audits.missingness_sample(spark, empty_dir).isEmpty()


def test_stress_profile_sections_use_same_dataset(spark, awkward_dir):
    archive_df = read_table(spark, awkward_dir, "load_history")
    stressed_pdf = (
        stress.with_missing_values(stress.with_outliers(archive_df))
        .select(*NUMERIC_COLS)
        .toPandas()
    )
    rows = to_records(stress_copies.stress_copy_profile(spark, awkward_dir))
    assert Counter(row["section"] for row in rows) == dict(
        describe=48, correlation=64, density=200
    )
    stat_names = [
        "n",
        "mean_value",
        "std_value",
        "min_value",
        "q1",
        "q2",
        "q3",
        "max_value",
    ]
    exact_stats = {
        "describe": stressed_pdf.describe().set_axis(stat_names),
        "correlation": stressed_pdf.corr(),
    }
    loads = stressed_pdf[LOAD_COL].dropna()
    bandwidth = loads.std() * len(loads) ** -0.2
    max_density = max(row["stat_value"] for row in rows if row["section"] == "density")
    for row in rows:
        if row["section"] in exact_stats:
            value = exact_stats[row["section"]][row["column_name"]][row["item"]]
            expected = None if math.isnan(value) else pytest.approx(value)
        else:
            kernels = np.exp(-0.5 * ((row["load_mw"] - loads) / bandwidth) ** 2)
            density = kernels.mean() / bandwidth / math.sqrt(2 * math.pi)
            expected = pytest.approx(density, abs=max_density / 100)
        assert row["stat_value"] == expected
