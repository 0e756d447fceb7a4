"""Tests for the positive-unlabelled (PU) quality classifier. Low-quality texts are synthetic."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pytest

from territory_stats.llm import queries
from territory_stats.llm.corpus import materialize
from territory_stats.llm.quality import (
    drop_low_quality,
    fit_quality,
    mean_acceptance,
    minimise_risk,
    compute_quality_features,
    risk_gradient,
    score_quality,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text, words


def make_low_quality_text(seed: int) -> str:
    tokens = words(50, seed)
    variants = [
        " ".join(tokens).upper(),
        " #%& ".join(tokens),
        " ".join(tokens[:3] * 20),
    ]
    return variants[seed % 3]


@pytest.mark.parametrize("prior", [0.3, 0.99])
def test_non_negative_risk_gradient_matches_finite_differences(prior):
    def compute_risk_terms(weights: np.ndarray) -> tuple[float, float]:
        positive_mean, unlabelled_mean = (
            np.mean(1 / (1 + np.exp(-x @ weights))) for x in (positive, unlabelled)
        )
        return prior * (1 - positive_mean), unlabelled_mean - prior * positive_mean

    def objective(weights: np.ndarray) -> float:
        positive_risk, negative_risk = compute_risk_terms(weights)
        return positive_risk + negative_risk if negative_risk >= 0 else -negative_risk

    rng, w0 = np.random.default_rng(0), np.ones(3)
    positive = rng.normal(1, 1, (50, 3))
    unlabelled = rng.normal(0, 1, (80, 3))
    assert (compute_risk_terms(w0)[1] < 0) == (prior > 0.9)
    numeric_grad = [
        (objective(w0 + step) - objective(w0 - step)) / 2e-6
        for step in np.eye(3) * 1e-6
    ]
    positive_fn, unlabelled_fn = (
        partial(mean_acceptance, x) for x in (positive, unlabelled)
    )
    assert np.allclose(
        risk_gradient(w0, positive_fn, unlabelled_fn, prior), numeric_grad, atol=1e-6
    )


def test_full_corpus_training_rejects_negatives_missing_from_sample():
    def make_cluster(centre: tuple[int, int], count: int) -> np.ndarray:
        return np.column_stack([rng.normal(centre, 0.3, (count, 2)), np.ones(count)])

    def compute_rare_false_positive_rate(unlabelled: np.ndarray) -> float:
        acceptance_fns = (
            partial(mean_acceptance, x) for x in (trusted, unlabelled, sample)
        )
        weights = minimise_risk(np.zeros(3), *acceptance_fns, prior=0.6, decay=1e-3)
        assert np.mean(positives @ weights > 0) > 0.99
        return np.mean(rare_negatives @ weights > 0)

    rng = np.random.default_rng(0)
    trusted = make_cluster((0, 0), 500)
    positives = make_cluster((0, 0), 600)
    common_negatives = make_cluster((3, 0), 300)
    rare_negatives = make_cluster((0, 3), 100)
    sample = np.vstack([positives[:150], common_negatives[:100]])
    assert compute_rare_false_positive_rate(sample) > 0.9
    assert (
        compute_rare_false_positive_rate(
            np.vstack([positives, common_negatives, rare_negatives])
        )
        < 0.05
    )


@pytest.mark.parametrize("bad", [0, 150, 900])
def test_estimates_prior_and_detects_low_quality_without_negative_labels(spark, bad):
    rows = [(i, generate_text(20 + i % 90, i)) for i in range(1200)]
    rows += [(i, make_low_quality_text(i)) for i in range(1200, 1200 + bad)]
    features_df = materialize(compute_quality_features(make_documents(spark, rows)))
    model = fit_quality(features_df, spark.range(400).toDF("doc_id"), max_examples=1000)
    assert model.prior == pytest.approx(1200 / len(rows), abs=0.03)
    rejected_ids = {
        row.doc_id for row in features_df.where(model.score() < 0.5).collect()
    }
    assert len(rejected_ids ^ set(range(1200, len(rows)))) <= 6


def test_edge_case_scores_depend_only_on_text(spark):
    rows = [*EDGE_CASE_ROWS, *[(i, generate_text(40, i)) for i in range(10, 90)]]
    trusted_df = spark.createDataFrame([(None,), *zip(range(60)), (20,)], "doc_id long")
    scores_pdf = score_quality(make_documents(spark, rows), trusted_df).toPandas()
    assert len(scores_pdf) == len(rows) and scores_pdf["score"].between(0, 1).all()
    assert scores_pdf.groupby("text_hash")["score"].nunique().max() == 1


def test_keeps_all_rows_without_trusted_documents(spark):
    docs_df = make_documents(spark, EDGE_CASE_ROWS)
    assert_rows_equal(
        drop_low_quality(docs_df, spark.range(0).toDF("doc_id")), docs_df.collect()
    )


def test_predicts_held_out_labels_using_only_trusted_labels(
    spark, sample_dir, tmp_path
):
    result_df = queries.quality_scores(spark, sample_dir)
    labels_pdf = pd.read_parquet(f"{sample_dir}/labels.parquet")
    held_out_pdf = result_df.toPandas().merge(labels_pdf).query("held_out")
    is_correct = held_out_pdf["predicted"] == held_out_pdf["quality"]
    assert is_correct.groupby(held_out_pdf["quality"]).mean().min() >= 0.9

    trusted_pdf = labels_pdf[
        (labels_pdf["quality"] == 1)
        & ~labels_pdf["doc_id"].isin(held_out_pdf["doc_id"])
    ]
    trusted_pdf.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_rows_equal(queries.quality_scores(spark, str(tmp_path)), result_df.collect())
