import os
from pathlib import Path

import pytest

from loadloom.session import MAX_BROADCAST_BYTES, MIN_SLICE_ROWS, session_builder
from loadloom.sources.folders import Folder, Run
from tests import awkward
from tests.helpers import write_tables

JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("loadloom-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.debug.maxToStringFields", "200")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that forces large-data code paths on small inputs, in a non-UTC time zone."""
    session = spark.newSession()
    settings = {
        MIN_SLICE_ROWS: "40",
        MAX_BROADCAST_BYTES: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(params=["spark", "strained"])
def either(request):
    """Parametrize a test over the ``spark`` and ``strained`` sessions."""
    return request.getfixturevalue(request.param)


def _get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), parts=3, **awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "out"))


@pytest.fixture
def run(folder):
    return Run(folder)
