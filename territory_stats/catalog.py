"""Registry of all jobs and reports, by topic and by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from territory_stats import streaming
from territory_stats.plans import (
    elections,
    extracts,
    incremental,
    indicators,
    models,
    quality,
    raw,
    silver,
)

TOPICS = [
    silver,
    raw,
    quality,
    incremental,
    streaming,
    elections,
    indicators,
    models,
    extracts,
]

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(topic, name)
    for topic in TOPICS
    for name in topic.__all__
    if "data_dir" in inspect.signature(getattr(topic, name)).parameters
}
