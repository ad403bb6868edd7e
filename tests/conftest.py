"""Shared fixtures: a local SparkSession and the datasets used to test jobs."""

import json
import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from billsieve.model.jobs import train_loss_classifier
from billsieve.session import build_session
from billsieve.sources.schemas import SCHEMAS
from tests import awkward, noise
from tests.support import collect_rows, get_dataset_dir, write_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create the SparkSession shared by all tests. Its event log keeps only query plans and completed tasks."""
    excluded_events = (
        "JobStart",
        "JobEnd",
        "StageSubmitted",
        "StageCompleted",
        "TaskStart",
    )
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(
            f"SparkListener{event}" for event in excluded_events
        ),
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def events(spark):
    """Yield a function that reads events containing a substring, logged since the test began or the last call."""
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def read_events(text):
        spark.range(1).collect()
        listener_bus.waitUntilEmpty(60_000)
        return [
            json.loads(line)
            for line in log
            if text in line and line.startswith('{"Event"') and line[-1] == "\n"
        ]

    listener_bus.waitUntilEmpty(60_000)
    log_dir = Path(spark.sparkContext.getConf().get("spark.eventLog.dir"))
    with next(log_dir.glob("local-*")).open(errors="replace") as log:
        log.seek(0, os.SEEK_END)
        yield read_events


@pytest.fixture(scope="session")
def sample_dir():
    """Return the supplied dataset's directory at a small scale factor, for fast tests."""
    return get_dataset_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return the supplied dataset's directory at a scale factor large enough to train the classifier."""
    return get_dataset_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Write a dataset with a few handcrafted edge-case rows per table."""
    dataset_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward.TABLES.items():
        write_rows(dataset_dir, name, rows)
    return str(dataset_dir)


@pytest.fixture(scope="session")
def noisy_dir(spark, tmp_path_factory):
    """Write a dataset with the edge-case rows plus randomly generated texts."""
    dataset_dir = tmp_path_factory.mktemp("noisy")
    for part, tables in enumerate((awkward.TABLES, noise.TABLES)):
        for name, rows in tables.items():
            write_rows(dataset_dir, name, rows, part)
    return str(dataset_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Write a dataset in which every table is empty."""
    dataset_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_rows(dataset_dir, name, [])
    return str(dataset_dir)


@pytest.fixture(scope="session", params=["sample_dir", "noisy_dir", "empty_dir"])
def data_dir(request):
    """Parametrize a test over the sample, noisy and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def trained(spark, large_dir, tmp_path_factory):
    """Train the classifier once and return its output directory and predictions."""
    output_dir = str(tmp_path_factory.mktemp("trained"))
    return SimpleNamespace(
        folder=output_dir,
        predictions=collect_rows(train_loss_classifier(spark, large_dir, output_dir)),
    )


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configuration for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(settings):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic query plans for large tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
