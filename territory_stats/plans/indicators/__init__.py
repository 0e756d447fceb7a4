"""Analyses of the cleaned indicators and their relationship to election results."""

from territory_stats.plans.indicators.crime import (
    approx_crime_rate_breaks,
    crime_indicator_pivot,
    crime_outliers,
    crime_region_rollup,
    crime_top_departments,
    crime_year_over_year,
    department_sort_orders,
)
from territory_stats.plans.indicators.directory import department_directory
from territory_stats.plans.indicators.panel import (
    department_year_panel,
    indicator_ranks,
)
from territory_stats.plans.indicators.population import (
    age_between_censuses,
    census_employment_rates,
    income_inequality,
)
from territory_stats.plans.indicators.unemployment import (
    unemployment_known_at_vote,
    unemployment_revisions,
    unemployment_rising_spells,
    unemployment_rolling_mean,
)
from territory_stats.plans.indicators.voting import (
    election_feature_table,
    indicator_vote_correlations,
    vote_by_income_decile,
)

__all__ = [
    "age_between_censuses",
    "approx_crime_rate_breaks",
    "census_employment_rates",
    "crime_indicator_pivot",
    "crime_outliers",
    "crime_region_rollup",
    "crime_top_departments",
    "crime_year_over_year",
    "department_directory",
    "department_sort_orders",
    "department_year_panel",
    "election_feature_table",
    "income_inequality",
    "indicator_ranks",
    "indicator_vote_correlations",
    "unemployment_known_at_vote",
    "unemployment_revisions",
    "unemployment_rising_spells",
    "unemployment_rolling_mean",
    "vote_by_income_decile",
]
