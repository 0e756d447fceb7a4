"""The six silver tables: cleaned indicators by department and year.

Each job reads a data directory and publishes its table. The ``clean_*`` functions apply the same
rules to a caller-supplied DataFrame and return it with the stored ordering and column names.
"""

from territory_stats.plans.silver.age import age_structure, clean_age_structure
from territory_stats.plans.silver.audit import raw_to_silver_audit
from territory_stats.plans.silver.build import silver_build_all
from territory_stats.plans.silver.candidates import (
    clean_candidates,
    presidential_candidates,
)
from territory_stats.plans.silver.crime import clean_crime, crime_by_department
from territory_stats.plans.silver.income import clean_income, income_by_department
from territory_stats.plans.silver.labour import clean_labour_status, labour_status
from territory_stats.plans.silver.unemployment import (
    clean_unemployment,
    unemployment_by_department,
)

__all__ = [
    "age_structure",
    "clean_age_structure",
    "clean_candidates",
    "clean_crime",
    "clean_income",
    "clean_labour_status",
    "clean_unemployment",
    "crime_by_department",
    "income_by_department",
    "labour_status",
    "presidential_candidates",
    "raw_to_silver_audit",
    "silver_build_all",
    "unemployment_by_department",
]
