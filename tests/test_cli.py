"""End-to-end tests for typical CLI workflows, starting from a CSV archive."""

import csv
import math
from pathlib import Path

import pytest

from loadloom import cli
from loadloom.catalog import get_reports
from loadloom.schema import BASE_COLS, WIRE_TYPES
from loadloom.streaming import closing, histories
from tests.helpers import add_file, column, make_message, make_reading, format_timestamp


@pytest.fixture
def archive_csv(tmp_path):
    """Write a CSV archive covering two states over 200 hours and return its path."""
    rows = [
        make_reading(0, s, hour, 100 + 20 * math.sin(hour / 4))
        for hour in range(200)
        for s in "AB"
    ]
    with (tmp_path / "archive.csv").open("w", newline="") as file:
        csv.writer(file).writerows(
            [WIRE_TYPES, *([row[name] for name in BASE_COLS] for row in rows)]
        )
    return tmp_path / "archive.csv"


@pytest.fixture
def command(run):
    return lambda command_line: cli.main(
        [*command_line.split(), "--output", run.output.path]
    )


def test_scorers_load_models_promoted_by_retraining(
    command, run, archive_csv, small_dir, tmp_path
):
    topic_args = f"--topic {tmp_path / 'topic'}"
    rows = [
        make_reading(hour, "A", hour, 100 + 20 * math.sin(hour / 4))
        for hour in range(200, 230)
    ]
    add_file(
        tmp_path / "topic",
        "load_messages",
        [make_message(row["seq_no"], row) for row in rows],
    )
    add_file(tmp_path / "none.parquet", "warmup_history", [])
    history_args = f"--readings {archive_csv} --warmup {tmp_path / 'none.parquet'}"
    command(f"retrain {history_args} {topic_args} --models {small_dir} --max-trees 2")
    command(
        f"score-and-report {topic_args} --seed {archive_csv} --models {run.folder('models').path}"
    )

    assert (
        "candidate models are live"
        in (run.output / "reports/promotion_v1.txt").read_text()
    )
    state_errors_df = run.spark.read.parquet(run.folder("error_report").path).filter(
        "scope = 'state'"
    )
    assert (
        column(state_errors_df, "n", "scorer") == [6, 30]
        and max(column(state_errors_df, "mape")) < 0.1
    )
    assert run.spark.read.csv(run.folder("export").path, header=True).count() == 6


def test_table_commands_suffix_outputs_with_run_id(
    command, run, archive_csv, small_dir
):
    common_args = f"--readings {archive_csv} --run-id r7"
    command(f"store {common_args}")
    command(f"stress {common_args}")
    command(f"repair {common_args}")
    command(f"add-features {common_args} --origin archive")
    command(f"backfill {common_args} --files {small_dir}/csv_files.parquet")
    names = (
        "dated",
        "feature_table",
        "ingested",
        "keyed",
        "not_ingested",
        "repaired",
        "stressed",
    )
    assert run.output.names() == ["_claims", *(f"{name}_r7" for name in names)]


def test_trained_trees_serve_requests_and_model_package_scores_week(
    spark, small_dir, tmp_path
):
    archive_path, warmup_path = (
        f"{small_dir}/{name}_history.parquet" for name in ("load", "warmup")
    )
    models_dir, store_dir, package_dir = (
        tmp_path / name for name in ("models", "by-state", "package")
    )
    for command_line in (
        f"train-trees --readings {archive_path} --base-models {small_dir} --models {models_dir}"
        " --max-trees 3",
        f"arrange --readings {archive_path} --by-state {store_dir} --buckets 4",
        f"answer --by-state {store_dir} --requests {warmup_path} --models {models_dir} --output {tmp_path}/a",
        f"package --readings {archive_path} --package-dir {package_dir} --max-trees 1",
        f"score-package --readings {warmup_path} --earlier {archive_path} --package-dir {package_dir}"
        f" --output {tmp_path}/b",
    ):
        cli.main(command_line.split())
    responses_df, scored_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in "ab"
    )
    assert (
        responses_df.count()
        == scored_df.dropna(subset=["features", "global_pred"]).count()
    )
    assert not responses_df.dropna(subset="residual_pred").isEmpty()


def test_streaming_commands_finalize_hours_and_maintain_histories(
    command, run, tmp_path
):
    messages = [make_message(n, make_reading(n, "A", n)) for n in range(3)]
    add_file(tmp_path / "topic", "load_messages", messages)
    command(f"close-hours --topic {tmp_path}/topic --lateness-hours 0")
    command(
        f"keep-histories --topic {tmp_path}/topic --seed {tmp_path}/absent --idle-hours 2"
    )
    assert column(closing.read_published_hours(run), "timely_rows") == [1, 1]
    assert column(histories.read_histories(run), "messages") == [3]


def test_clean_rejects_max_offsets_for_file_source(command, tmp_path):
    with pytest.raises(ValueError, match="maxTriggerBytes"):
        command(f"clean --topic {tmp_path} --max-offsets 36")


def test_report_prints_its_rows(spark, small_dir, capsys):
    cli.main(["report", "--name", "null_profile", "--data", small_dir])
    assert "avg_humidity_pct" in capsys.readouterr().out


def test_report_runs_on_imported_csv_tables(spark, tmp_path):
    csv_by_table = {
        "state_regions": "Region_Name,State_Code\nNorth,A\nSouth,A\n",
        "prediction_log": f"{','.join(WIRE_TYPES)},Global_Predicted_Load_MW\n"
        f"A,{format_timestamp(8)},100,8,1,0,0,20,1,50,90\n",
    }
    data_dir = tmp_path / "data"
    result_dir = tmp_path / "result"
    for table, text in csv_by_table.items():
        (tmp_path / table).write_text(text)
        cli.main(
            f"import-csv --csv {tmp_path / table} --table {table} --data {data_dir}".split()
        )
    cli.main(
        f"report --name region_peak_summary --data {data_dir} --output {result_dir}".split()
    )
    expected = ("North", format_timestamp(8)[:10], 1, 1, 1, 100.0, 90.0, 100.0, 10.0)
    assert spark.read.parquet(str(result_dir)).collect() == [expected]


def test_readme_lists_every_report_and_command():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    commands = [function.__name__.replace("_", "-") for function in cli.COMMANDS]
    assert [
        name for name in (*get_reports(), *commands) if f"`{name}`" not in readme
    ] == []
