"""Fixtures for the edge-case documents that every operator must handle."""

from __future__ import annotations

import pytest

from tests.llm.support import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, make_edge_case_documents()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
