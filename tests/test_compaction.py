"""Tests that compaction minimizes file count and preserves rows regardless of timing or failures."""

import math
from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pyarrow.parquet as pq
import pytest
from loadloom.sources.scratch import create_scratch_folder
from loadloom.streaming import cleaning
from tests.helpers import assert_results_equal, run_sql, column


def list_active_files(run) -> set[Path]:
    uris = cleaning.read_clean_table(run).inputFiles()
    return {Path(unquote(urlsplit(uri).path)) for uri in uris if "status=clean" in uri}


def offsets(run) -> list[int]:
    return column(cleaning.read_clean_table(run), "msg_offset")


def test_scratch_folder_rejects_deleting_external_paths(spark):
    scratch = create_scratch_folder(spark, "own")
    other = create_scratch_folder(spark, "other")
    for path in (other.path, f"{scratch.path}/../{other.path.rpartition('/')[2]}"):
        with pytest.raises(ValueError, match="outside"):
            scratch.discard_inside([path])
    assert other.exists()


@pytest.mark.parametrize(
    "session, data", [("strained", "awkward_dir"), ("spark", "empty_dir")]
)
def test_compaction_preserves_rows_and_minimizes_file_count(request, session, data):
    data_dir = request.getfixturevalue(data)
    result = cleaning.compact_clean_table(
        request.getfixturevalue(session), data_dir, 4
    ).toArrow()
    actual = result.drop_columns(["files_before", "files_after"])
    assert_results_equal(
        actual, run_sql("stream_clean_to_table", data_dir).select(actual.column_names)
    )
    rows = result.select(["date", "hour", "files_before", "files_after"]).to_pylist()
    row_counts = Counter((row["date"], row["hour"]) for row in rows)
    assert all(
        row["files_after"] == math.ceil(row_counts[row["date"], row["hour"]] / 4)
        for row in rows
    )
    assert all(row["files_before"] >= 1 for row in rows)
