from __future__ import annotations

import os

import pytest

from logcells.session import build_session
from logcells.sinks.cell_table import CellTable
from tests import odd_data


@pytest.fixture(scope="session")
def spark():
    # Results must not depend on the session time zone, so run the tests in one that observes DST.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("logcells tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a folder with the smallest sample datasets plus handwritten edge-case rows."""
    folder = str(tmp_path_factory.mktemp("odd"))
    odd_data.write(f"{os.environ['TEST_DATA_DIR']}/sf0.001", folder)
    return folder


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a folder in which every sample dataset except the regions is empty."""
    folder = str(tmp_path_factory.mktemp("empty"))
    odd_data.write_empty_datasets(f"{os.environ['TEST_DATA_DIR']}/sf0.001", folder)
    return folder


@pytest.fixture
def table(spark, tmp_path) -> CellTable:
    """Create an empty cell table with four regions."""
    return CellTable.create(spark, str(tmp_path / "table"), ["4", "b", "k"])
