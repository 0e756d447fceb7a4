"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest

from territory_stats.llm.queries import VOCABULARY
from territory_stats.llm.tokenizing import vocabulary_path
from territory_stats.operators import joins


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return vocabulary_path(VOCABULARY)


@pytest.fixture
def at_scale(configure, monkeypatch, many_partitions) -> None:
    """Force large-input code paths: multiple partitions, many Arrow batches, no broadcast joins."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )
