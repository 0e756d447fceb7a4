"""Regression and classification models of election results from prior-year indicators."""

from __future__ import annotations

import logging
import uuid

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    element_at,
    get,
    isnotnull,
    lit,
    mode,
    transform,
)

from territory_stats.operators.moments import covariance
from territory_stats.operators.scaling import standardise
from territory_stats.plans.elections.votes import MAIN_FAMILIES, SHARES
from territory_stats.plans.indicators.panel import INDICATORS
from territory_stats.plans.indicators.voting import read_features
from territory_stats.plans.keys import CODE
from territory_stats.sources.tables import create_small_dataframe
from territory_stats.storage.ledger import CommitLog
from territory_stats.storage.scratch import truncate_lineage, resolve_output_dir

log = logging.getLogger(__name__)

RIDGE_PENALTY = 0.01
REGRESSION_SCHEMA = "famille_politique string, term string, coefficient double, rmse double, training_rows bigint"

# Sorted so that ties in predicted probability are broken alphabetically.
CLASSES = sorted(MAIN_FAMILIES)
PREDICTION_SCHEMA = (
    "code_departement string, election_year int, actual_family string, predicted_family string, "
    "p_gauche double, p_centre double, p_droite double"
)


def family_share_regression(
    spark: SparkSession, data_dir: str, published: bool = False
) -> DataFrame:
    """Regress each political family's first-round vote share on the standardised indicators.

    A coefficient is the change in share for one standard deviation of the indicator. Only
    departments and elections that have all five indicators are used.
    """
    return fit_vote_share_regressions(read_features(spark, data_dir, published))


def fit_vote_share_regressions(features_df: DataFrame) -> DataFrame:
    """Fit ridge regressions for the three vote shares from a single covariance matrix."""
    complete_df = truncate_lineage(features_df.select(*INDICATORS, *SHARES).dropna())
    moments = covariance(
        standardise(complete_df, INDICATORS), array(*INDICATORS, *SHARES)
    )
    rows = []
    for target_idx, family in enumerate(
        MAIN_FAMILIES if moments else [], start=len(INDICATORS)
    ):
        feature_slice = slice(len(INDICATORS))
        cov_xx = moments.matrix[feature_slice, feature_slice]
        cov_xy = moments.matrix[feature_slice, target_idx]
        coefficients = np.linalg.solve(
            cov_xx + RIDGE_PENALTY * np.eye(len(INDICATORS)), cov_xy
        )
        mse = moments.matrix[target_idx, target_idx] - coefficients @ (
            2 * cov_xy - cov_xx @ coefficients
        )
        rmse = float(np.sqrt(max(mse, 0)))
        terms = zip(
            ["intercept", *INDICATORS], [moments.means[target_idx], *coefficients]
        )
        rows += [
            (family, term, float(value), rmse, moments.count) for term, value in terms
        ]
    return create_small_dataframe(features_df.sparkSession, rows, REGRESSION_SCHEMA)


def leading_family_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    published: bool = False,
) -> DataFrame:
    """Predict each department's leading family at the latest election, training on earlier ones.

    The latest election is held out. The model is saved, and its accuracy is recorded with that of a
    majority-class baseline (see ``open_model_report_log``).
    """
    features_df = read_features(spark, data_dir, published)
    return predict_leading_family(features_df, resolve_output_dir(spark, output_dir))


def open_model_report_log(spark: SparkSession, output_dir: str) -> CommitLog:
    """Open the log that records each saved model's path, accuracy and baseline accuracy."""
    return CommitLog(spark, f"{output_dir}/leading_family/reports")


def predict_leading_family(features_df: DataFrame, output_dir: str) -> DataFrame:
    """Train a multinomial logistic regression, save it, and predict with the reloaded model."""
    spark = features_df.sparkSession
    examples_df = _build_examples(features_df)
    first_year, latest_year = examples_df.agg(
        F.min("election_year"), F.max("election_year")
    ).first()
    if first_year == latest_year:
        return create_small_dataframe(spark, [], PREDICTION_SCHEMA)

    train_df = examples_df.filter(col("election_year") < latest_year)
    model_path = f"{output_dir}/leading_family/models/{uuid.uuid4().hex}"
    LogisticRegression(family="multinomial", regParam=0.01, tol=1e-4).fit(
        train_df
    ).save(model_path)
    test_df = examples_df.filter(col("election_year") == latest_year)
    predictions_df = _predict(LogisticRegressionModel.load(model_path), test_df)

    majority_class = train_df.agg(mode("leading_family", deterministic=True)).first()[0]
    actual = col("actual_family")
    metrics_df = predictions_df.agg(
        avg((actual == col("predicted_family")).cast("int")).alias("accuracy"),
        avg((actual == majority_class).cast("int")).alias("baseline_accuracy"),
    )
    report = {
        "model": model_path,
        "election_year": latest_year,
        **metrics_df.first().asDict(),
    }
    open_model_report_log(spark, output_dir).record(report)
    log.info("Leading family model: %s", report)
    return predictions_df


def _build_examples(features_df: DataFrame) -> DataFrame:
    """Build labelled examples, standardising per election to offset drift and mean-imputing nulls."""
    valid_df = features_df.filter(isnotnull("leading_family")).dropna(
        how="all", subset=INDICATORS
    )
    standardised_df = standardise(
        truncate_lineage(valid_df), INDICATORS, within=["election_year"]
    )
    label = array_position(lit(CLASSES), col("leading_family")) - 1
    examples_df = standardised_df.fillna(0.0, INDICATORS).select(
        CODE,
        "election_year",
        "leading_family",
        label.cast("double").alias("label"),
        array_to_vector(array(*INDICATORS)).alias("features"),
    )
    return truncate_lineage(examples_df)


def _predict(model: LogisticRegressionModel, examples_df: DataFrame) -> DataFrame:
    # Round away floating-point noise from the nondeterministic summation order during training.
    rounded = transform(vector_to_array("probability"), lambda prob: F.round(prob, 6))
    total = aggregate(rounded, lit(0.0), lambda acc, prob: acc + prob)
    probabilities = transform(rounded, lambda prob: prob / total)
    argmax_position = array_position("chances", array_max("chances")).cast("int")
    return (
        model.transform(examples_df)
        .withColumn("chances", probabilities)
        .select(
            CODE,
            "election_year",
            col("leading_family").alias("actual_family"),
            element_at(lit(CLASSES), argmax_position).alias("predicted_family"),
            *[
                coalesce(get("chances", CLASSES.index(name)), lit(0.0)).alias(
                    f"p_{name}"
                )
                for name in MAIN_FAMILIES
            ],
        )
    )
