"""Shared fixtures for the Spark session and the test data directories."""

from __future__ import annotations

import pytest

from ordersynth.operators import as_of, categorize, components, copies, medians, sizing
from ordersynth.reports import baskets
from ordersynth.session import build_session
from tests.awkward import make_edge_case_rows
from tests.support import data_folder, session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local Spark session with four cores and one retry per failed task."""
    settings = {
        "spark.sql.shuffle.partitions": 4,
        "spark.driver.memory": "6g",
        "spark.sql.codegen.cache.maxEntries": 2000,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A time zone with daylight saving exposes timestamps not handled as wall-clock time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[4, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_rows())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["medium", "awkward"])
def tables(request) -> str:
    """Run a test once on realistic tables and once on edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-table code paths by disabling broadcasts and splitting work into many tasks."""
    monkeypatch.setattr(as_of, "PAGE_PERIODS", 3)
    monkeypatch.setattr(baskets, "BULK_BUYERS", 4)
    monkeypatch.setattr(baskets, "PRODUCTS_PER_PART", 3)
    monkeypatch.setattr(categorize, "MAX_COMPILED_RULES", 2)
    monkeypatch.setattr(components, "LINKS_PER_TASK", 8)
    monkeypatch.setattr(copies, "COPIES_PER_BLOCK", 3)
    monkeypatch.setattr(medians, "MAX_IN_MEMORY_GROUP", 6)
    monkeypatch.setattr(sizing, "MOST_TASK_BYTES", 1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["as_is", "as_if_large"])
def either_size(request):
    """Run a test once with the default size thresholds and once as if every table were large."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")
