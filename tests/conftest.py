import os

import pytest

from cellarsync.session import create_session
from tests import odd_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # Timestamps are UTC regardless of the session time zone; this zone starts DST in March.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def spark_at_scale(spark, monkeypatch):
    """Return a session with size limits lowered so small tables take the large-table code paths."""
    for limit_name in (
        "operators.cells.MAX_COLLECTED_BYTES",
        "operators.filters.MAX_BROADCAST_FILTERS",
        "operators.keyed.MAX_BROADCAST_KEYS",
        "operators.search.MAX_BROADCAST_BYTES",
        "operators.timeline.MAX_LISTED_COMMITS",
        "sources.versioned.MAX_BROADCAST_KEYS",
        "sources.versioned.MAX_LOOKUP_FILES",
        "sources.versioned.MAX_NEEDLESS_ROWS",
    ):
        monkeypatch.setattr(f"cellarsync.{limit_name}", 0)
    monkeypatch.setattr("cellarsync.functions.centres.SHELF_ROWS", 5)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build(seed=1))


@pytest.fixture(scope="session")
def unsynced_dir(tmp_path_factory) -> str:
    """Return a directory of edge-case tables whose commit timeline has no sync bookmark."""
    tables = odd_tables.build(seed=2)
    tables["commit_timeline"] = [
        row | {"bookmark": None} for row in tables["commit_timeline"]
    ]
    return write_tables(tmp_path_factory.mktemp("unsynced"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
