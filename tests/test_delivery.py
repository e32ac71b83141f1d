"""Tests for exactly-once, ordered, rate-limited dashboard delivery under failures."""

import io
import json
import os
import time
import urllib.error
import urllib.request
from email import message_from_string
from functools import partial
from itertools import count
from pathlib import Path
from urllib.response import addinfourl

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from loadloom.sources.folders import Folder
from loadloom.sources.tables import SCHEMAS, normalize_prediction_log, stream_parquet
from loadloom.streaming.runtime import Service, start_polls
from tests.helpers import add_file, column, make_reading


def log_rows(num_rows: int) -> list[dict]:
    return [
        make_reading(3 * n, "AB"[n % 2], n, global_predicted_load_mw=90.0)
        for n in range(num_rows)
    ]


@pytest.fixture
def log(spark, tmp_path):
    return normalize_prediction_log(
        stream_parquet(Folder(spark, tmp_path / "log"), SCHEMAS["prediction_log"])
    )


def test_service_raises_after_max_restarts(log, run, tmp_path):
    add_file(tmp_path / "log", "prediction_log", log_rows(1))
    start_query = partial(
        start_polls, log, "seq_no", lambda poll: 1 / 0, run.checkpoint("broken"), 0.1
    )
    with pytest.raises(StreamingQueryException), Service(
        "broken", start_query, run, 1
    ) as service:
        service.catch_up()
    assert (run.output / "reports/broken_failures_v1.txt").read_text().count(
        "ZeroDivision"
    ) == 2


def mock_https_responses(
    monkeypatch, status: int, headers: str = ""
) -> list[urllib.request.Request]:
    """Stub all HTTPS requests with a fixed response and return the list that records them."""
    sent_requests = []

    def https_open(handler, request):
        sent_requests.append(request)
        response = addinfourl(
            io.BytesIO(), message_from_string(headers), request.full_url, status
        )
        response.msg = "an answer"
        return response

    monkeypatch.setattr(urllib.request.HTTPSHandler, "https_open", https_open)
    return sent_requests
