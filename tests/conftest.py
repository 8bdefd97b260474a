"""Shared fixtures for Spark sessions, landing directories and query results."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from gridhouse.catalog import QUERIES
from gridhouse.session import build_session
from gridhouse.storage.warehouse import Warehouse
from tests.messy_grid import MessyGrid


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.ui.retainedJobs": "20000",
            "spark.ui.retainedStages": "40000",
            "spark.sql.ui.retainedExecutions": "50",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Results must not depend on the session time zone, so use one with daylight saving.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark: SparkSession) -> SparkSession:
    """Return a session with auto-broadcast disabled, so jobs use their large-table code paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory with the smallest set of supplied extracts."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def training_dir() -> str:
    """Return a directory of supplied extracts large enough for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy() -> MessyGrid:
    return MessyGrid(seed=1)


@pytest.fixture(scope="session")
def messy_dir(messy: MessyGrid, tmp_path_factory: pytest.TempPathFactory) -> str:
    return messy.land(tmp_path_factory.mktemp("messy"))


@pytest.fixture
def folder(request: pytest.FixtureRequest) -> str:
    """Return the landing directory for a test decorated with `parametrize_folders`."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session", autouse=True)
def answers(
    request: pytest.FixtureRequest,
) -> Iterator[dict[tuple[str, str], Future[pa.Table]]]:
    """Run the queries named in the selected tests' `answer_of` markers in the background.

    Small Spark jobs leave most cores idle, so this shortens the run by minutes.
    """

    def run_query(session: SparkSession, query: str, landing_dir: str) -> pa.Table:
        return QUERIES[query](session, landing_dir).toArrow()

    marks = (
        mark
        for test in request.session.items
        for mark in test.iter_markers("answer_of")
    )
    requested_queries = dict.fromkeys(mark.args for mark in marks)
    # A separate session isolates these queries from config changes made by other tests.
    query_session = (
        request.getfixturevalue("spark").newSession() if requested_queries else None
    )
    pool = ThreadPoolExecutor(3)
    yield {
        (query, folder): pool.submit(
            run_query, query_session, query, request.getfixturevalue(folder)
        )
        for query, folder in requested_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def answer(request: pytest.FixtureRequest, answers: dict) -> pa.Table:
    """Return the result of the query named in the test's `answer_of` marker."""
    return answers[request.node.get_closest_marker("answer_of").args].result()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
