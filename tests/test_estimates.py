"""Test that approximate reports match exact results within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from territory_stats.plans import elections, indicators
from tests.comparing import fold, run_reference_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantile(
    sorted_values: list[float], estimate: float, quantile: float, relative_error: float
) -> None:
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = relative_error * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_crime_rate_breaks(spark, data_dir):
    crime_df = run_reference_sql(data_dir, "raw_crime_figures").dropna(
        subset="taux_pour_mille"
    )
    groups = (
        crime_df.groupby(["annee", "indicateur"])["taux_pour_mille"]
        .agg(sorted)
        .to_dict()
    )
    rows = indicators.approx_crime_rate_breaks(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for row in rows:
        rates = groups[row[:2]]
        assert (row.rate_count, row.low_rate, row.high_rate) == (
            len(rates),
            rates[0],
            rates[-1],
        )
        for percentile in (20, 40, 60, 80):
            assert_quantile(rates, row[f"p{percentile}"], percentile / 100, 0.01)


def test_station_score_spread(spark, data_dir):
    results_df = run_reference_sql(data_dir, "presidential_rows").dropna(
        subset="ratio_voix_exprimes"
    )
    groups = results_df.groupby(["election_year", "tour", "candidate"])[
        "ratio_voix_exprimes"
    ]
    groups = groups.agg(sorted).to_dict()
    rows = elections.approx_station_score_spread(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(groups)
    for row in rows:
        assert row.score_count == len(groups[row[:3]])
        for percentile in (5, 50, 95):
            assert_quantile(
                groups[row[:3]], row[f"p{percentile:02d}"], percentile / 100, 0.005
            )


def test_election_counts(spark, data_dir):
    results_df = spark.read.parquet(f"{data_dir}/election_results.parquet").toPandas()
    results_df = results_df.dropna(subset="id_election")
    results_df["name"] = (results_df["nom"] + " " + results_df["prenom"]).map(
        fold, na_action="ignore"
    )
    scopes = {
        ("election", election): group_df
        for election, group_df in results_df.groupby("id_election")
    }
    if scopes:
        scopes["all", ""] = results_df
    rows = elections.approx_election_counts(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(scopes)
    for row in rows:
        scope_df = scopes[row[:2]]
        assert row.result_rows == len(scope_df)
        exact_counts = (
            scope_df[["id_brut_miom", "code_commune", "name"]].nunique().tolist()
        )
        assert list(row[3:]) == pytest.approx(exact_counts, rel=0.05, abs=2)
