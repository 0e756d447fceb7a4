"""Estimates and predictions from the cleaned indicators and votes."""

from territory_stats.plans.models.crime import (
    crime_expected_counts,
    crime_profile_components,
)
from territory_stats.plans.models.families import (
    family_share_regression,
    leading_family_prediction,
)
from territory_stats.plans.models.gaps import income_gap_imputation, labour_gap_raking
from territory_stats.plans.models.profiles import (
    department_typology,
    similar_departments,
)
from territory_stats.plans.models.spellings import candidate_spelling_clusters
from territory_stats.plans.models.transfers import (
    runoff_vote_transfers,
    vote_by_age_and_status,
)
from territory_stats.plans.models.unemployment import (
    unemployment_forecast,
    unemployment_trend_and_season,
)

__all__ = [
    "candidate_spelling_clusters",
    "crime_expected_counts",
    "crime_profile_components",
    "department_typology",
    "family_share_regression",
    "income_gap_imputation",
    "labour_gap_raking",
    "leading_family_prediction",
    "runoff_vote_transfers",
    "similar_departments",
    "unemployment_forecast",
    "unemployment_trend_and_season",
    "vote_by_age_and_status",
]
