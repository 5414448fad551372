from __future__ import annotations

from pathlib import Path

import pytest

from shopgauge.session import build_session
from shopgauge.sources import stored
from tests.shops import generate_edge_case_rows, generate_boundary_rows
from tests.support import ALL_TABLES, add_file, data_folder, use_tiny_slices


@pytest.fixture(scope="session")
def spark():
    """Yield a SparkSession in a daylight-saving time zone, which must not affect any result."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def write_shop_tables(folder: Path, tables: dict) -> str:
    for table in ALL_TABLES:
        for file_index in range(2):
            add_file(folder, table, tables.get(table, [])[file_index::2])
    return str(folder)


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return write_shop_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def extreme_shop(tmp_path_factory) -> str:
    return write_shop_tables(
        tmp_path_factory.mktemp("extreme"), generate_boundary_rows()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_shop_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample_shop() -> str:
    return data_folder("sf0.01")


@pytest.fixture
def tiny_slices(monkeypatch):
    use_tiny_slices(monkeypatch)


@pytest.fixture
def combine_every(monkeypatch):
    """Return a setter for the table compaction interval, so a few writes can trigger compaction."""
    return lambda num_writes: monkeypatch.setattr(stored, "COMBINE_EVERY", num_writes)
