"""Tests for incremental reads: polls track message offsets and logs track byte offsets."""

import csv
import io
import random
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import strategies as st
from loadloom.sources.csv import parse_log_lines
from loadloom.sources.csv_log import CsvLog, LogPosition
from loadloom.sources.folders import Folder
from tests.helpers import column

OFFSETS = st.integers(-40, 200) | st.sampled_from([-(2**63), 2**63 - 1])


@pytest.mark.parametrize("task_bytes, line_end", [(37, "\r\n"), (1000, "\n")])
def test_csv_log_parses_rows_across_split_boundaries(
    spark, tmp_path, task_bytes, line_end
):
    states = [
        "A",
        'say "\n\n" twice',
        "",
        "two\r\nlines",
        "ü,",
        "x" * 80 + "\n",
        None,
    ] * 2
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end, quoting=csv.QUOTE_NONNUMERIC)
    writer.writerow(
        ["State_Code", "Timestamp_UTC", "Gross_Load_MW", "Global_Predicted_Load_MW"]
    )
    for index, state in enumerate(states):
        buffer.write(line_end * (index % 3 == 0))
        if state is None:
            buffer.write(f",,{index},1{line_end}")
        else:
            writer.writerow([state, 1, index, 1])
    (tmp_path / "log").write_bytes(buffer.getvalue().encode() + b'"half\nwritten')
    log = CsvLog(Folder(spark, tmp_path / "log"), task_bytes=task_bytes)
    lines, end_position = log.after(LogPosition())
    missing_cols = (
        "hour_of_day day_of_week is_weekend is_holiday_state avg_temp_c temp_change_6h"
    )
    parsed_df = parse_log_lines(
        lines, log.columns, [*missing_cols.split(), "avg_humidity_pct"]
    )
    actual = sorted(parsed_df.select("seq_no", "state_code", "gross_load_mw").collect())
    assert actual == [(n + 1, state, n) for n, state in enumerate(states)]
    assert end_position.rows == len(states)
