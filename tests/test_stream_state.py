"""Tests that stateful streams bound their keyed state, evict it on time and recover it on restart."""

from datetime import timedelta

import pytest
from loadloom.sources.folders import Folder, Run
from loadloom.sources.tables import read_table
from loadloom.streaming import closing
from tests.helpers import (
    START,
    assert_results_equal,
    run_sql,
    column,
    make_message,
    make_reading,
    write_tables,
)


@pytest.fixture
def run(strained, tmp_path):
    return Run(Folder(strained, tmp_path / "out"))


def make_timed_message(
    offset: int, state: str | None, hours: float, micros: int = 0, load=1.0
) -> dict:
    arrival_time = START + timedelta(hours=hours, microseconds=micros)
    return make_message(offset, make_reading(0, state, 0, load)) | {
        "broker_time": arrival_time
    }


def test_finalizes_hourly_windows_before_1970_and_in_year_9999(strained, tmp_path):
    years = ("1960", "1960", "1961", "1960", "9999", "2020")
    rows = [
        make_reading(0, "A", 0, timestamp_utc=f"{year}-12-31 23:00:00")
        for year in years
    ]
    data_dir = write_tables(
        tmp_path, load_messages=[make_message(*row) for row in enumerate(rows)]
    )
    expected = run_sql("stream_finalize_hours", data_dir)
    assert_results_equal(closing.stream_finalize_hours(strained, data_dir), expected)
    assert column(expected, "timely_rows") == [0, 1, 2]
