"""Tests that WARC archives round-trip and the merged capture index matches a global sort."""

import gzip
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from loadloom.llm import queries, warc
from loadloom.llm.capture_index import (
    SORT_COLUMNS,
    build_capture_index,
    loser_tree_merge,
    url_key,
)
from loadloom.sources.folders import Folder
from tests.helpers import assert_results_equal
from tests.llm.corpus import to_multiset, run_sql, make_df, generate_text, write_corpus

LARGE_TEXT = "é" * 500
PAGES = [
    *((n, "http://www.hot.example/", f"<p>{n}</p>") for n in range(100, 400)),
    *((n, f"https://site{n % 7}.example/{n % 3}", LARGE_TEXT) for n in range(40)),
    (50, "http://a.example/", "x" * 999),
    (51, "http://a.example/", "x" * 999),
    (52, None, None),
    (53, "", ""),
    # Synthetic header injection and record delimiter injection attempts.
    (54, "http://b.example/ ü\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (55, "http://c.example/", generate_text(random.Random(1), 200_000)),
    (39, "http://twin.example/", LARGE_TEXT),
    (None, "http://d.example/", LARGE_TEXT),
]


@pytest.fixture(scope="module")
def archives(strained, tmp_path_factory):
    folder = Folder(strained, str(tmp_path_factory.mktemp("warc") / "a folder"))
    fetched_at = F.timestamp_seconds(F.col("page_id") * 7919 % 50)
    assert warc.write_archives(
        make_df(strained, PAGES, "pages"), folder, fetched_at
    ) == len(PAGES)
    return folder


def test_payloads_round_trip_byte_for_byte(archives):
    captures_df = warc.read_captures(archives)
    revisit_mask = [html == LARGE_TEXT and page_id != 39 for page_id, _, html in PAGES]
    responses = [
        page for page, is_revisit in zip(PAGES, revisit_mask) if not is_revisit
    ]
    payloads_df = warc.read_payloads(
        captures_df.filter("record_type = 'response'"), archives
    )
    assert to_multiset(payloads_df) == to_multiset(
        [(n, (html or "").encode()) for n, _, html in responses]
    )
    revisits_df = captures_df.filter("record_type = 'revisit'").select(
        "refers_to", "payload_bytes"
    )
    assert to_multiset(revisits_df) == {(39, 1000): sum(revisit_mask)}


def test_files_are_valid_warc_and_revisits_reference_responses(archives):
    data = b"".join(
        gzip.decompress(path.read_bytes()) for path in Path(archives.path).iterdir()
    )
    records = []
    while data:
        header, _, data = data.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        records.append(dict(line.split(": ", 1) for line in lines))
        data = data[int(records[-1]["Content-Length"]) :]
        assert version == "WARC/1.1" and data.startswith(b"\r\n\r\n")
        data = data[4:]
    response_ids = {
        r["WARC-Record-ID"] for r in records if r["WARC-Type"] == "response"
    }
    assert {
        r["WARC-Refers-To"] for r in records if r["WARC-Type"] != "response"
    } < response_ids
    assert max(record["WARC-Date"] for record in records) == "1970-01-01T00:00:49Z"


def test_capture_numbers_are_consecutive_across_shards_of_a_hot_url(archives):
    index_df = build_capture_index(warc.read_captures(archives), shard_rows=25)
    rows = sorted(
        index_df.collect(), key=lambda row: [row[name] for name in SORT_COLUMNS]
    )
    capture_counts = Counter()
    assert [row.position for row in rows] == list(range(1, len(PAGES) + 1))
    for row in rows:
        capture_counts[row.url_key] += 1
        assert row.capture_no == capture_counts[row.url_key]
    assert capture_counts["example,hot)/"] == 300


@pytest.mark.parametrize("count", [0, 1, 2, 3, 5, 8, 37])
def test_loser_tree_merges_any_number_of_runs(count):
    rng = random.Random(count)
    runs = [sorted(rng.choices(range(20), k=rng.randrange(9))) for _ in range(count)]
    assert list(loser_tree_merge(runs)) == sorted(sum(runs, []))


def test_url_key_canonicalises_urls(spark):
    expected_keys = {
        "HTTP://user@WWW.Shop.Example:80/A/b/?z=1&a=2#top": "example,shop)/a/b?a=2&z=1",
        "https://shop.example": "example,shop)/",
        "http://m.shop.example:8080/?": "example,shop,m:8080)/",
        "No URL": "no url",
        None: "",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key("url")).collect()) == expected_keys


def test_rejects_non_empty_output_folder_and_truncated_files(archives, folder):
    with pytest.raises(FileExistsError):
        warc.write_archives(make_df(archives.spark, [], "pages"), archives)
    archive_path = next(Path(archives.path).iterdir())
    # Simulate corruption by truncating the file.
    (Path(folder.make().path) / archive_path.name).write_bytes(
        archive_path.read_bytes()[:-9]
    )
    with pytest.raises(PythonException, match="breaks off"):
        warc.read_captures(folder).count()


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    for data_dir in (sample_dir, write_corpus(tmp_path, pages=PAGES)):
        expected = run_sql("archived_payloads", data_dir)
        result_df = queries.warc_capture_index(spark, data_dir)
        assert_results_equal(result_df.select(*expected.column_names), expected)
