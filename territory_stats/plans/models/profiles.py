"""Nearest-neighbour search and clustering of departments on their latest indicators."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count_distinct,
    isnotnull,
    lit,
    max_by,
    row_number,
    sqrt,
    when,
    zip_with,
)

from territory_stats.concurrency import run_concurrently
from territory_stats.errors import ConvergenceError
from territory_stats.operators.neighbours import find_nearest_neighbours
from territory_stats.operators.scaling import standardise
from territory_stats.plans.indicators.panel import INDICATORS, read_panel
from territory_stats.plans.keys import CODE
from territory_stats.storage.scratch import cached, truncate_lineage

K_MEANS_STARTS = 3
K_MEANS_STEPS = 1000
MIN_TASKS, PROFILES_PER_TASK = 4, 10_000


def similar_departments(
    spark: SparkSession, data_dir: str, count: int = 5, published: bool = False
) -> DataFrame:
    """Find each department's ``count`` nearest neighbours across all five indicators.

    The search is exact and uses Euclidean distance between the z-scores of the latest values.
    Departments with a missing indicator are excluded.
    """
    profiles = standardize_profiles(read_panel(spark, data_dir, published))
    neighbours = find_nearest_neighbours(profiles.withColumnRenamed(CODE, "id"), count)
    return neighbours.select(
        col("id").alias(CODE), "place", col("peer").alias("peer_code"), "distance"
    )


def department_typology(
    spark: SparkSession, data_dir: str, count: int = 4, published: bool = False
) -> DataFrame:
    """Group departments into ``count`` clusters by socio-economic profile.

    Uses the best of several seeded k-means runs on the z-scores of the latest indicators.
    ``distance`` is the distance from a department to its cluster centroid.
    """
    return cluster_profiles(
        standardize_profiles(read_panel(spark, data_dir, published)), count
    )


def standardize_profiles(panel: DataFrame) -> DataFrame:
    """Return the latest indicators' z-scores as ``vector``, dropping incomplete departments."""
    latest = panel.groupBy(CODE).agg(
        *[
            max_by(name, when(isnotnull(name), col("annee"))).alias(name)
            for name in INDICATORS
        ]
    )
    z_scores = standardise(truncate_lineage(latest.dropna()), INDICATORS)
    # Materialise again so that every downstream pass reads bit-identical values.
    return truncate_lineage(z_scores.select(CODE, array(*INDICATORS).alias("vector")))


def cluster_profiles(profiles: DataFrame, count: int) -> DataFrame:
    """Return each department's k-means cluster and its distance to the centroid.

    Clusters are numbered in order of their lowest department code.
    """
    assignments = _assign_clusters(profiles, count)
    centroid = array(*[avg(col("vector")[idx]) for idx in range(len(INDICATORS))])
    # At most ``count`` rows, so the unpartitioned window and the broadcast are safe.
    clusters = (
        assignments.groupBy("cluster")
        .agg(
            F.count("*").alias("cluster_size"),
            centroid.alias("centre"),
            F.min(CODE).alias("least"),
        )
        .withColumn("cluster_no", row_number().over(Window.orderBy("least")))
    )
    squared_diffs = zip_with(
        "vector", "centre", lambda value, mean: (value - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(broadcast(clusters), "cluster").select(
        CODE, "cluster_no", "cluster_size", distance.alias("distance")
    )


def _assign_clusters(profiles: DataFrame, count: int) -> DataFrame:
    row_count, distinct_count = profiles.agg(
        F.count("*"), count_distinct("vector")
    ).first()
    if distinct_count <= count:
        return profiles.withColumn("cluster", col("vector"))

    # Initialisation samples by position, so reproducible results require partitioning and row
    # order that depend only on the data.
    partitioned = profiles.repartition(
        max(MIN_TASKS, math.ceil(row_count / PROFILES_PER_TASK)), CODE
    )
    features_col = array_to_vector("vector").alias("features")
    features = partitioned.sortWithinPartitions(CODE).select(features_col)

    def fit_model(seed: int) -> KMeansModel:
        k_means = KMeans(
            k=count, initSteps=count, maxIter=K_MEANS_STEPS, tol=1e-3, seed=seed
        )
        model = k_means.setPredictionCol("cluster").fit(features)
        if model.summary.numIter >= K_MEANS_STEPS:
            raise ConvergenceError(
                f"The types did not converge in {K_MEANS_STEPS} steps"
            )
        return model

    def score_model(model: KMeansModel) -> tuple[int, float]:
        non_empty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        return non_empty_clusters, -round(model.summary.trainingCost / row_count, 9)

    with cached(features):
        fit_tasks = [partial(fit_model, seed) for seed in range(K_MEANS_STARTS)]
        best_model = max(
            run_concurrently(profiles.sparkSession, fit_tasks), key=score_model
        )
    return best_model.transform(profiles.select("*", features_col)).drop("features")
