"""Incremental table updates. Reruns against the same output directory process only new data."""

from territory_stats.plans.incremental.candidates import candidates_backfill
from territory_stats.plans.incremental.crime import (
    crime_revision_upsert,
    crime_silver_refresh,
)
from territory_stats.plans.incremental.income import income_history
from territory_stats.plans.incremental.unemployment import unemployment_release_merge

__all__ = [
    "candidates_backfill",
    "crime_revision_upsert",
    "crime_silver_refresh",
    "income_history",
    "unemployment_release_merge",
]
