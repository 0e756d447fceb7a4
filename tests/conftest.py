"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from contextlib import contextmanager
from itertools import count

import pytest

from territory_stats.session import build_session, local_settings
from territory_stats.storage import files
from tests.awkward import write_edge_case_inputs
from tests.inputs import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("tests", {**local_settings(4, memory="4g"), **settings})
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_inputs(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def inputs(tmp_path_factory):
    """Return a factory that writes tables to a new data directory; omitted tables are empty."""
    return lambda **tables: write_inputs(tmp_path_factory.mktemp("inputs"), **tables)


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE coalescing so small shuffles use multiple partitions, as large ones would."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 7,
        }
    )


@pytest.fixture
def interrupt(monkeypatch):
    """Inject a failure while a job commits its output.

    Inside ``with interrupt(path, at):``, the job fails just before writing the ``at``-th commit log
    entry under that path, or just after it if ``once_recorded`` is set.
    """

    @contextmanager
    def inject_failure(path: str, at: int = 1, once_recorded: bool = False):
        original_create_text = files.create_text
        attempts = count(1)

        def create_or_fail(spark, target: str, text: str) -> None:
            should_fail = path in target and next(attempts) == at
            if once_recorded or not should_fail:
                original_create_text(spark, target, text)
            if should_fail:
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch:
            patch.setattr(files, "create_text", create_or_fail)
            with pytest.raises(Exception, match="stopped by the test"):
                yield

    return inject_failure
