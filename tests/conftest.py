"""Shared fixtures: a local SparkSession, a DataFrame factory and synthetic league data."""

import pytest

from tests.league import write_league
from yardline.session import build_session, create_small_df
from yardline.sources.workspace import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m",
        "spark.buffer.pageSize": "2m",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a DataFrame factory: ``frame("a INT, b STRING", (1, "x"), ...)``. Single-column rows may be scalars."""

    def create_df(schema, *rows):
        return create_small_df(
            spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
        )

    return create_df


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path))


@pytest.fixture(scope="session")
def league(spark, tmp_path_factory):
    """Return a directory containing all raw tables for the synthetic league."""
    return write_league(tmp_path_factory.mktemp("league"))
