"""Election reports, from polling-station level to national level."""

from territory_stats.plans.elections.archive import (
    approx_election_counts,
    election_calendar,
    fold_text,
    label_result_rows,
)
from territory_stats.plans.elections.communes import (
    bellwether_communes,
    commune_family_swing,
)
from territory_stats.plans.elections.outcomes import (
    department_winners,
    national_results,
    outgoing_president_score,
)
from territory_stats.plans.elections.stations import (
    approx_station_score_spread,
    runoff_gains,
    turnout_by_department,
)
from territory_stats.plans.elections.votes import (
    family_vote_shares,
    presidential_vote_totals,
)

__all__ = [
    "approx_election_counts",
    "approx_station_score_spread",
    "bellwether_communes",
    "commune_family_swing",
    "department_winners",
    "election_calendar",
    "family_vote_shares",
    "fold_text",
    "label_result_rows",
    "national_results",
    "outgoing_president_score",
    "presidential_vote_totals",
    "runoff_gains",
    "turnout_by_department",
]
