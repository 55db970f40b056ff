"""Shared fixtures for Spark sessions and test datasets."""

import os
from pathlib import Path

import pytest

from rollbook.session import TASK_ROWS_KEY, build_session
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # This zone has a DST gap on 9 March 2025, which exposes any time zone dependence.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """A session with a low rows-per-task limit, so small tables exercise large-table code paths."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_KEY, "40")
    return session


@pytest.fixture(scope="session")
def sample():
    """The folder that holds the sample tables in several sizes."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tangled(tmp_path_factory):
    """A folder of small edge-case tables in which nearly every row conflicts with another."""
    return datasets.write_tables(
        tmp_path_factory.mktemp("tangled"), **datasets.generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def make_source(tmp_path_factory):
    """A factory that writes rows by table name to a new source folder, leaving other tables empty."""
    return lambda **rows_by_table: datasets.write_tables(
        tmp_path_factory.mktemp("source"), **rows_by_table
    )
