import os

import pytest

from reelrank.operators import (
    audiences,
    connectivity,
    joins,
    least_squares,
    matching,
    matrix,
    ordering,
)
from reelrank.session import build_session
from reelrank.sources import archive, delimited
from tests.odd_tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a non-UTC time zone to expose time zone dependencies."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.retainedJobs": "10",
            "spark.ui.retainedStages": "10",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def sample_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower all size thresholds so that small inputs exercise the large-scale code paths."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "KEY_SAMPLE_SHARE", 0.2)
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 15)
    monkeypatch.setattr(matching, "TILE_QUERIES", 20)
    monkeypatch.setattr(matching, "TILE_CANDIDATES", 12)
    monkeypatch.setattr(matrix, "SMALL_CATALOG", 0)
    monkeypatch.setattr(least_squares, "CATALOG_CELLS", 0)
    monkeypatch.setattr(audiences, "PAIRS_PER_TILE", 2000)
    monkeypatch.setattr(audiences, "PAIRS_PER_SHARE", 10_000)
    monkeypatch.setattr(connectivity, "LINKS_IN_MEMORY", 1)
    monkeypatch.setattr(archive, "LINES_PER_PIECE", 25)
    monkeypatch.setattr(delimited, "FILES_PER_DELIVERY", 8)
