"""Test models against brute-force NumPy implementations and held-out data."""

from __future__ import annotations

import math
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, when

from territory_stats.errors import ConvergenceError, InputError
from territory_stats.operators import flows
from territory_stats.plans import indicators, models
from territory_stats.plans.elections.votes import MAIN_FAMILIES
from territory_stats.plans.indicators.panel import INDICATORS
from territory_stats.plans.models.families import (
    open_model_report_log,
    predict_leading_family,
    fit_vote_share_regressions,
)
from territory_stats.plans.models.gaps import impute_incomes
from territory_stats.plans.models.profiles import cluster_profiles, standardize_profiles
from territory_stats.plans.models.transfers import BREAKDOWNS, estimate_group_support
from territory_stats.plans.models.unemployment import backtest_forecast
from tests.comparing import (
    assert_rows_equal,
    connected_components,
    fold,
    one_edit_apart,
    run_reference_sql,
)

CODE = "code_departement"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def published_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("published"))


@pytest.fixture(scope="module")
def panel(spark, sample_dir, published_dir):
    return indicators.department_year_panel(spark, sample_dir, published_dir)


@pytest.fixture(scope="module")
def features(spark, sample_dir, published_dir):
    return indicators.election_feature_table(spark, sample_dir, published_dir)


def z_scores(values):
    return ((values - values.mean()) / values.std(ddof=0)).fillna(0)


@cache
def profiles_of(data_dir: str) -> pd.DataFrame:
    panel_pdf = run_reference_sql(data_dir, "department_year_panel").sort_values(
        "annee"
    )
    return z_scores(panel_pdf.groupby(CODE)[INDICATORS].last().dropna())


@pytest.mark.parametrize("name", models.__all__)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert getattr(models, name)(spark, empty_dir).collect() == []


def test_similar_departments_match_brute_force_knn(spark, data_dir):
    profiles, expected = profiles_of(data_dir), []
    for code, profile in profiles.iterrows():
        distances = ((profiles.drop(code) - profile) ** 2).sum(axis=1) ** 0.5
        nearest = distances.sort_values(kind="stable").head(5).items()
        expected += [
            (code, rank, *neighbour) for rank, neighbour in enumerate(nearest, start=1)
        ]
    assert expected
    assert_rows_equal(models.similar_departments(spark, data_dir), expected)


def test_typology_clusters_are_converged_compact_and_deterministic(
    spark, sample_dir, published_dir, panel
):
    result_df = models.department_typology(spark, published_dir, published=True)
    profiles = profiles_of(sample_dir)
    clusters = result_df.toPandas().set_index(CODE).loc[profiles.index]
    centroids = profiles.groupby(clusters["cluster_no"]).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert clusters["cluster_no"].unique().tolist() == [1, 2, 3, 4]
    assert clusters["cluster_size"].equals(
        clusters.groupby("cluster_no")["distance"].transform("size")
    )
    assert np.allclose(clusters["distance"], distances.min(axis=1))
    assert (clusters["distance"] ** 2).sum() <= 0.6 * (profiles**2).to_numpy().sum()
    assert_rows_equal(
        cluster_profiles(standardize_profiles(panel).repartition(3), 4),
        result_df.collect(),
    )


def test_reading_published_panel_requires_published_flag(spark, published_dir, panel):
    with pytest.raises(InputError):
        models.department_typology(spark, published_dir)


def test_fits_raise_on_non_convergence(spark, panel, monkeypatch):
    monkeypatch.setattr(models.profiles, "K_MEANS_STEPS", 1)
    with pytest.raises(ConvergenceError):
        cluster_profiles(standardize_profiles(panel), 4)

    monkeypatch.setattr(flows, "MAX_STEPS", 1)
    schema = "g int, sources array<double>, targets array<double>"
    areas_df = spark.createDataFrame(
        [(0, [1.0, 2.0], [2.0]), (0, [3.0, 1.0], [1.0])], schema
    )
    with pytest.raises(PythonException, match="did not converge"):
        flows.fit_flows(areas_df, ["g"], 1).collect()


def test_fewer_than_k_distinct_profiles_get_one_cluster_each(spark):
    rows = [("02", [1.0] * 5), ("01", [0.0] * 5), ("03", [1.0] * 5)]
    clusters_df = cluster_profiles(
        spark.createDataFrame(rows, f"{CODE} string, vector array<double>"), 4
    )
    assert_rows_equal(
        clusters_df, [("01", 1, 1, 0.0), ("02", 2, 2, 0.0), ("03", 2, 2, 0.0)]
    )


def test_duplicate_profiles_do_not_cause_empty_clusters(spark):
    values = [0.0] * 500 + [1e-6, 1e-3, 1.0, 1e3]
    rows = [(f"{idx:03d}", [value] * 5) for idx, value in enumerate(values)]
    clusters_df = cluster_profiles(
        spark.createDataFrame(rows, f"{CODE} string, vector array<double>"), 4
    )
    sizes_df = clusters_df.select("cluster_no", "cluster_size").distinct()
    assert_rows_equal(sizes_df, [(1, 501), (2, 1), (3, 1), (4, 1)])


def test_spelling_clusters_match_pairwise_comparison(spark, data_dir):
    results_pdf = run_reference_sql(data_dir, "label_result_rows").dropna(
        subset=[CODE, "candidat"]
    )
    expected = []
    for code, names in results_pdf.groupby(CODE)["candidat"]:
        counts = names.map(fold).value_counts().to_dict()
        edges = [pair for pair in combinations(counts, 2) if one_edit_apart(*pair)]
        for cluster in connected_components(counts, edges):
            canonical = min((-counts[name], name) for name in cluster)[1]
            expected += [
                (code, name, counts[name], canonical, len(cluster)) for name in cluster
            ]
    assert_rows_equal(models.candidate_spelling_clusters(spark, data_dir), expected)


def test_expected_crime_counts_match_reference_implementation(spark, data_dir):
    crime_pdf = run_reference_sql(data_dir, "usable_figures")

    def fit_factors(key: str, other_factors) -> pd.Series:
        grouped = crime_pdf.assign(
            exposure=crime_pdf["insee_pop"] * other_factors
        ).groupby(["indicateur", key])
        return (
            grouped["nombre"].transform("sum") / grouped["exposure"].transform("sum")
        ).fillna(0)

    year_factors = 1.0
    for _ in range(10):
        department_factors = fit_factors(CODE, year_factors)
        year_factors = fit_factors("annee", department_factors)
    crime_pdf["expected"] = crime_pdf["insee_pop"] * department_factors * year_factors
    result_df = models.crime_expected_counts(spark, data_dir)
    assert_rows_equal(result_df, crime_pdf[result_df.columns].itertuples(index=False))


def test_expected_counts_are_the_same_without_broadcasts(
    spark, awkward_dir, monkeypatch
):
    broadcast_rows = models.crime_expected_counts(spark, awkward_dir).collect()
    monkeypatch.setattr(models.crime, "MAX_BROADCAST_FACTORS", 0)
    assert_rows_equal(models.crime_expected_counts(spark, awkward_dir), broadcast_rows)


def test_crime_components_match_numpy_svd(spark, data_dir):
    rates = run_reference_sql(data_dir, "usable_figures")
    scores = z_scores(
        rates.pivot(index=[CODE, "annee"], columns="indicateur", values="rate")
    )
    _, singular_values, components = np.linalg.svd(
        scores - scores.mean(), full_matrices=False
    )
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    expected = [
        (
            idx + 1,
            name,
            loading * np.sign(max(component, key=abs)),
            variance_ratios[idx],
        )
        for idx, component in enumerate(components[:3])
        for name, loading in zip(scores.columns, component)
    ]
    assert_rows_equal(models.crime_profile_components(spark, data_dir), expected)


def test_vote_transfers_are_within_optimality_tolerance(spark, data_dir):
    rates = models.runoff_vote_transfers(spark, data_dir).toPandas()
    fitted_years = []
    for year, votes in run_reference_sql(data_dir, "counted_lines").groupby(
        "election_year"
    ):
        if votes["tour"].nunique() < 2:
            continue
        national_votes = votes.groupby(["tour", "candidate"])["voix"].sum()
        sources = national_votes["t1"][
            100 * national_votes["t1"] >= national_votes["t1"].sum()
        ].index
        finalists = national_votes["t2"].nlargest(2).index
        stations = votes.pivot_table(
            "voix", [CODE, "id_brut_miom"], ["tour", "candidate"], "sum"
        )
        paired = stations[
            stations["t1"].notna().any(axis=1) & stations["t2"].notna().any(axis=1)
        ]
        first_round = paired["t1"].reindex(columns=sources).fillna(0).to_numpy()
        second_round = paired["t2"].reindex(columns=finalists).fillna(0).to_numpy()

        year_rates = rates[rates["election_year"] == year]
        assert len(year_rates) == 2 * len(sources)
        fitted = year_rates.pivot(
            index="source_candidate", columns="finalist", values="transfer_rate"
        )
        fitted = fitted.loc[sources, finalists].to_numpy()
        assert (fitted >= 0).all() and (fitted.sum(axis=1) <= 1).all()
        # By convexity, no feasible rates reduce the squared error by more than the duality gap.
        residuals = first_round @ fitted - second_round
        gradient = 2 * first_round.T @ residuals
        duality_gap = (gradient * fitted).sum() - gradient.min(axis=1, initial=0).sum()
        assert duality_gap <= 1e-4 * (residuals**2).sum()
        fitted_years.append(year)
    assert sorted(rates["election_year"].unique()) == fitted_years


def test_group_support_is_recovered_when_constant_across_areas(spark):
    rng = np.random.default_rng(0)
    true_support = np.array([[0.6, 0.2, 0.1], [0.3, 0.4, 0.3], [0.1, 0.2, 0.6]])
    rows = [
        (2022, 1000.0, *(1000 * shares @ true_support).tolist(), shares.tolist(), None)
        for shares in rng.dirichlet([2, 5, 3], size=200)
    ]
    schema = """election_year int, votes double, gauche double, centre double, droite double,
        age array<double>, status array<double>"""
    estimates = estimate_group_support(spark.createDataFrame(rows, schema)).toPandas()
    estimates = estimates.pivot(
        index="group_code", columns="famille_politique", values="support"
    )
    assert np.allclose(
        estimates.loc[BREAKDOWNS["age"], MAIN_FAMILIES], true_support, atol=1e-4
    )


def test_group_support_estimates_are_valid_proportions(spark, sample_dir):
    estimates = models.vote_by_age_and_status(spark, sample_dir).toPandas()
    assert set(estimates["breakdown"]) == set(BREAKDOWNS)
    assert (estimates["support"] >= 0).all()
    assert estimates["neighbourhood_support"].between(0, 1).all()
    populations = estimates.groupby(["election_year", "breakdown", "famille_politique"])
    assert np.allclose(populations["group_share"].sum(), 1)
    assert (
        estimates.groupby(["election_year", "group_code"])["support"].sum() <= 1 + 1e-12
    ).all()


@pytest.mark.parametrize(
    "constant", [{}, {"income": 0.1}], ids=["varied", "constant income"]
)
def test_share_regression_matches_augmented_least_squares(features, constant):
    features = features.withColumns(
        {name: lit(value) for name, value in constant.items()}
    )
    features_pdf = features.toPandas().dropna(subset=INDICATORS)
    scores = z_scores(features_pdf[INDICATORS]).assign(**dict.fromkeys(constant, 0.0))
    design = np.column_stack([np.ones(len(features_pdf)), scores])
    penalty = np.sqrt(0.01 * len(features_pdf)) * np.eye(6)[1:]
    expected = []
    for family in MAIN_FAMILIES:
        shares = features_pdf[f"share_{family}"].to_numpy()
        coefs = np.linalg.lstsq(
            np.vstack([design, penalty]), np.append(shares, np.zeros(5))
        )[0]
        rmse = np.sqrt(np.mean((design @ coefs - shares) ** 2))
        terms = zip(["intercept", *INDICATORS], coefs)
        expected += [
            (family, term, value, rmse, len(features_pdf)) for term, value in terms
        ]
    assert_rows_equal(fit_vote_share_regressions(features), expected)


def test_prediction_beats_baseline_without_target_leakage(
    spark, published_dir, features, output_dir
):
    result_df = models.leading_family_prediction(
        spark, published_dir, output_dir, published=True
    )
    predictions = result_df.toPandas()
    report = open_model_report_log(spark, output_dir).last()
    probabilities = predictions[["p_centre", "p_droite", "p_gauche"]]
    assert np.allclose(probabilities.sum(axis=1), 1, rtol=0, atol=1e-12)
    assert ("p_" + predictions["predicted_family"]).equals(probabilities.idxmax(axis=1))
    accuracy = (predictions["predicted_family"] == predictions["actual_family"]).mean()
    assert report["accuracy"] == pytest.approx(accuracy)
    assert accuracy > report["baseline_accuracy"] + 0.1

    is_latest = col("election_year") == report["election_year"]
    relabelled = when(is_latest, "droite").otherwise(col("leading_family"))
    rerun_df = predict_leading_family(
        features.withColumn("leading_family", relabelled), output_dir
    )
    assert_rows_equal(
        rerun_df.drop("actual_family"), result_df.drop("actual_family").collect()
    )


@pytest.mark.parametrize("family", ["centre", "gauche"])
def test_prediction_handles_single_class_and_missing_indicators(
    features, output_dir, family
):
    overrides = {"leading_family": lit(family), "income": lit(None).cast("double")}
    result_df = predict_leading_family(features.withColumns(overrides), output_dir)
    assert_rows_equal(
        result_df.select("predicted_family", f"p_{family}").distinct(), [(family, 1.0)]
    )


def test_trend_and_seasonality_match_least_squares(spark, data_dir):
    expected = []
    for code, rates in (
        run_reference_sql(data_dir, "unemployment_release_merge").dropna().groupby(CODE)
    ):
        quarter_dummies = np.eye(4)[rates["quarter_no"] - 1]
        if quarter_dummies.sum(axis=0).min() >= 2:
            design = np.column_stack(
                [rates["annee"] - 2010 + rates["quarter_no"] / 4, quarter_dummies]
            )
            coefs = np.linalg.lstsq(design, rates["rate"])[0]
            rmse = np.sqrt(np.mean((design @ coefs - rates["rate"]) ** 2))
            expected.append((code, len(rates), coefs[0], np.ptp(coefs[1:]), rmse))
    assert expected
    assert_rows_equal(models.unemployment_trend_and_season(spark, data_dir), expected)


def test_forecast_beats_last_value_baseline(spark, sample_dir):
    forecasts = models.unemployment_forecast(spark, sample_dir).toPandas()
    mae = (
        forecasts[["forecast_rate", "baseline_rate"]]
        .sub(forecasts["actual_rate"], axis=0)
        .abs()
        .mean()
    )
    assert forecasts["forecast_rate"].between(0, 100).all()
    assert set(forecasts.groupby(CODE).size()) == {4}
    assert mae["forecast_rate"] < mae["baseline_rate"]


def test_forecast_captures_cycle_and_seasonality_without_holdout_leakage(spark):
    def simulate_rate(scale: int, quarter: int) -> float:
        return 8 + scale + math.sin(quarter / 5) + scale * (quarter % 4) / 4

    def run_backtest(held_out_rate: float):
        rows = [
            (str(scale), q, simulate_rate(scale, q))
            for scale in (0, 1, 2)
            for q in range(80 - 3 * scale)
        ]
        rows += [
            ("0", 83, held_out_rate),
            *(("short", q, simulate_rate(1, q)) for q in range(69, 84)),
        ]
        series_df = spark.createDataFrame(
            rows, f"{CODE} string, quarter int, rate double"
        )
        return backtest_forecast(series_df).orderBy(CODE, "quarter_no").toPandas()

    forecasts = run_backtest(77.0)
    assert forecasts[CODE].tolist() == list("000011112222")
    assert forecasts["actual_rate"].dropna().to_dict() == {3: 77.0}
    assert forecasts["baseline_rate"][::4].tolist() == [
        simulate_rate(0, 79),
        simulate_rate(1, 76),
        simulate_rate(2, 73),
    ]
    true_rates = [
        simulate_rate(scale, quarter)
        for scale in (0, 1, 2)
        for quarter in range(80, 84)
    ]
    assert np.abs(forecasts["forecast_rate"] - true_rates).mean() < 0.2
    assert forecasts["forecast_rate"].equals(run_backtest(1.0)["forecast_rate"])


def test_forecast_is_never_negative_or_null(spark):
    rows = [("falling", quarter, 115.0 - quarter) for quarter in range(100, 120)]
    rows += [("yearly", quarter, 3.0) for quarter in range(0, 48, 4)]
    series_df = spark.createDataFrame(rows, f"{CODE} string, quarter int, rate double")
    assert_rows_equal(
        backtest_forecast(series_df).select("forecast_rate"), [(0.0,)] * 8
    )


def test_raking_matches_reference_implementation(spark, data_dir):
    statuses = ["1", "2", "31", "33", "35", "36"]
    bands = ["Y15T24", "Y25T54", "Y55T64"]
    margins = {
        (status, "Y15T64"): [(status, band) for band in bands] for status in statuses
    }
    margins |= {("_T", band): [(status, band) for status in statuses] for band in bands}
    cells = run_reference_sql(data_dir, "decided_cells").query(
        "geo_level == 'DEP' and status_code.notna()"
    )
    expected = []
    for (code, year), group_pdf in cells.groupby([CODE, "annee"]):
        cell_values = group_pdf.set_index(["status_code", "age_band"])["value"]
        observed = cell_values.dropna().to_dict()
        if not set(margins) <= set(observed):
            continue
        suppressed = cell_values[cell_values.isna()].index
        imputed = {
            cell: 1.0 for cell in suppressed if cell[0] in statuses and cell[1] in bands
        }
        for margin, cell_keys in list(margins.items()) * 50:
            remainder = max(
                round(
                    observed[margin] - sum(observed.get(key, 0) for key in cell_keys), 3
                ),
                0,
            )
            imputed_sum = sum(imputed.get(key, 0) for key in cell_keys)
            if imputed_sum:
                imputed |= {
                    key: imputed[key] * remainder / imputed_sum
                    for key in cell_keys
                    if key in imputed
                }
        expected += [
            (code, int(year) - 1, *cell, value) for cell, value in imputed.items()
        ]
    assert expected
    assert_rows_equal(models.labour_gap_raking(spark, data_dir), expected)


def test_imputation_beats_yearly_means_without_target_leakage(spark, sample_dir, panel):
    result_df = models.income_gap_imputation(spark, sample_dir)
    imputed = result_df.toPandas()
    income_by_year = panel.toPandas().groupby("annee")["income"]
    assert len(imputed) == income_by_year.size()[income_by_year.count() > 0].sum()
    assert imputed["filled_income"].equals(
        imputed["income"].fillna(imputed["predicted_income"])
    )
    assert np.isfinite(imputed["predicted_income"]).all()
    baseline_mae = (
        (imputed["income"] - imputed["annee"].map(income_by_year.mean())).abs().mean()
    )
    assert (
        imputed["income"] - imputed["predicted_income"]
    ).abs().mean() < 0.25 * baseline_mae

    target_row = imputed.dropna().iloc[0]
    is_target_row = (col(CODE) == target_row[CODE]) & (
        col("annee") == int(target_row["annee"])
    )
    inflated_income = when(is_target_row, 1e9).otherwise(col("income"))
    rerun_df = impute_incomes(panel.withColumn("income", inflated_income))
    assert (
        rerun_df.where(is_target_row).first().predicted_income
        == target_row["predicted_income"]
    )


def test_imputation_uses_fallback_for_sparse_data(spark):
    rows = [("01", 2020, 100.0), ("02", 2020, None), ("02", 2021, None)]
    imputed_df = impute_incomes(
        spark.createDataFrame(rows, f"{CODE} string, annee int, income double")
    )
    assert_rows_equal(
        imputed_df,
        [
            ("01", 2020, 100.0, 0.0, 100.0, False),
            ("02", 2020, None, 100.0, 100.0, True),
        ],
    )
