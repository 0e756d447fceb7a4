"""Structured Streaming jobs that update tables incrementally as Parquet files arrive.

``follow_*`` starts a job on a source directory and returns it. ``stream_*`` replays the tables in
a data directory through that job and returns the final table. Statistics can be revised years
later, so no job uses a watermark and late data is never dropped.
"""

from territory_stats.streaming.crime import (
    stream_crime_income_panel,
    stream_crime_totals,
)
from territory_stats.streaming.elections import (
    stream_election_night,
    stream_lead_changes,
    stream_new_candidates,
)
from territory_stats.streaming.labour import stream_labour_status
from territory_stats.streaming.unemployment import stream_unemployment_releases

__all__ = [
    "stream_crime_income_panel",
    "stream_crime_totals",
    "stream_election_night",
    "stream_labour_status",
    "stream_lead_changes",
    "stream_new_candidates",
    "stream_unemployment_releases",
]
