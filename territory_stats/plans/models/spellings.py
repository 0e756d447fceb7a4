"""Fuzzy matching to correct typos in candidate names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from territory_stats.operators.aggregates import has_complete_key
from territory_stats.operators.graphs import connected_components, build_one_edit_edges
from territory_stats.operators.joins import with_group_totals
from territory_stats.plans.ballots import normalized_name
from territory_stats.plans.elections.votes import read_results
from territory_stats.plans.keys import CODE
from territory_stats.storage.scratch import truncate_lineage


def candidate_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each department's candidate names and pick a canonical spelling per cluster.

    Clusters are the connected components of normalised names linked by an edit distance of 1.
    ``canonical`` is the spelling with the most rows in its cluster. A name with no close match
    forms a singleton cluster.
    """
    results = read_results(spark, data_dir).filter(
        has_complete_key([CODE, "nom", "prenom"])
    )
    name_counts = truncate_lineage(
        results.groupBy(CODE, "nom", "prenom")
        .count()
        .groupBy(CODE, normalized_name().alias("candidate"))
        .agg(F.sum("count").alias("result_rows"))
    )
    components = connected_components(
        build_one_edit_edges(name_counts, [CODE], "candidate"), [CODE]
    )
    assignments = name_counts.join(
        components.withColumnRenamed("node", "candidate"), [CODE, "candidate"], "left"
    ).withColumn("cluster", coalesce("parent", "candidate"))
    most_frequent = F.min(struct((-col("result_rows")).alias("rarity"), "candidate"))
    clustered = with_group_totals(
        assignments,
        [CODE, "cluster"],
        canonical=most_frequent["candidate"],
        cluster_size=count("*"),
    )
    return clustered.drop("parent", "cluster")
