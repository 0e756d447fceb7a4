"""Data quality checks for input that the silver jobs would drop, reject or silently mishandle."""

from territory_stats.plans.quality.coverage import indicator_coverage
from territory_stats.plans.quality.crime import crime_row_check
from territory_stats.plans.quality.cubes import (
    cube_cast_failures,
    cube_page_check,
    cube_repeated_cells,
)
from territory_stats.plans.quality.elections import election_station_check
from territory_stats.plans.quality.lookups import (
    lookup_last_entry,
    unmatched_candidates,
)
from territory_stats.plans.quality.sheets import sheet_layout_check
from territory_stats.plans.quality.totals import cube_total_check, region_total_check

__all__ = [
    "crime_row_check",
    "cube_cast_failures",
    "cube_page_check",
    "cube_repeated_cells",
    "cube_total_check",
    "election_station_check",
    "indicator_coverage",
    "lookup_last_entry",
    "region_total_check",
    "sheet_layout_check",
    "unmatched_candidates",
]
