"""Election ids, such as '2022_pres_t1', and candidate names in polling-station results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_extract, substring

from territory_stats.functions.folding import normalize_text
from territory_stats.functions.text import concat_text
from territory_stats.operators.columns import evaluate_once
from territory_stats.operators.partitioning import repartition_by_file_size
from territory_stats.plans.keys import CODE

# Captures the year and round of a presidential election.
PRESIDENTIAL_ID = r"([0-9]{4})_pres_(t[12])"

# Columns shared by all rows of a station's return. If one is null, the others still prevent skew.
_RETURN_KEY = ["id_election", CODE, "code_commune", "id_brut_miom", "reported_at"]


def repartition_returns(results: DataFrame) -> DataFrame:
    """Co-locate duplicate rows in partitions small enough for full-row deduplication.

    Rows of the same return stay together, so they compress well and are partially aggregated
    before the next shuffle.
    """
    return repartition_by_file_size(
        results, [name for name in _RETURN_KEY if name in results.columns]
    )


def may_be_presidential() -> Column:
    """Build an ``id_election`` prefilter. Parquet can skip row groups by substring, not regex."""
    return col("id_election").contains("_pres_t")


def is_presidential() -> Column:
    """Return whether ``id_election`` contains a presidential election year and round."""
    return may_be_presidential() & col("id_election").rlike(PRESIDENTIAL_ID)


def presidential_rows(df: DataFrame) -> DataFrame:
    """Filter to presidential rounds and add ``election_year`` and ``tour``.

    The prefilter is pushed down to the scan but the regex is not, so it is cheap to apply after
    an aggregation.
    """
    election_id = regexp_extract("id_election", PRESIDENTIAL_ID, 0)
    prefiltered_df = evaluate_once(
        df.filter(may_be_presidential()), "_ballot", election_id
    )
    id_parts = {
        "election_year": substring("_ballot", 1, 4).try_cast("int"),
        "tour": substring("_ballot", -2, 2),
    }
    return (
        prefiltered_df.filter(col("_ballot") != "")
        .withColumns(id_parts)
        .drop("_ballot")
    )


def full_name() -> Column:
    """Return 'SURNAME First' in its original spelling, or null if either part is null."""
    return concat_text("nom", "prenom")


def normalized_name() -> Column:
    """Return the full name normalized for case- and accent-insensitive matching."""
    return normalize_text(full_name())
