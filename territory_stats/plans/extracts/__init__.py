"""Simple extracts of the raw data, each demonstrating one operator on a full table."""

from territory_stats.plans.extracts.crime import (
    crime_by_region,
    crime_figures_in_english,
    crime_figures_without_nulls,
    crime_rate_bases,
    crime_totals_in_numeric_order,
    crime_totals_in_text_order,
    crime_totals_with_next_year,
    crime_totals_with_one_corsica,
    described_crime_revisions,
    latest_crime_revisions,
    raw_crime_figures,
)
from territory_stats.plans.extracts.cubes import (
    cube_value_ranges,
    downloads_per_day,
    flat_cubes,
    geography_vintages,
    income_spread,
    population_by_sex,
)
from territory_stats.plans.extracts.elections import (
    candidate_directory,
    contender_directory,
    families_by_spelling,
    family_entry_usage,
    legislative_results,
    results_without_names,
    rows_by_election_kind,
    station_directory,
    station_lifetimes,
    station_scores,
)
from territory_stats.plans.extracts.sheets import (
    area_code_spellings,
    area_labels,
    named_sheet_grid,
    sheets_without_notes,
    unemployment_by_area,
)

__all__ = [
    "area_code_spellings",
    "area_labels",
    "candidate_directory",
    "contender_directory",
    "crime_by_region",
    "crime_figures_in_english",
    "crime_figures_without_nulls",
    "crime_rate_bases",
    "crime_totals_in_numeric_order",
    "crime_totals_in_text_order",
    "crime_totals_with_next_year",
    "crime_totals_with_one_corsica",
    "cube_value_ranges",
    "described_crime_revisions",
    "downloads_per_day",
    "families_by_spelling",
    "family_entry_usage",
    "flat_cubes",
    "geography_vintages",
    "income_spread",
    "latest_crime_revisions",
    "legislative_results",
    "named_sheet_grid",
    "population_by_sex",
    "raw_crime_figures",
    "results_without_names",
    "rows_by_election_kind",
    "sheets_without_notes",
    "station_directory",
    "station_lifetimes",
    "station_scores",
    "unemployment_by_area",
]
