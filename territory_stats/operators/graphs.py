"""Fuzzy string clustering by edit distance, and general-purpose connected components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    greatest,
    least,
    left,
    length,
    lit,
    sequence,
    substr,
    when,
)

from territory_stats.operators.joins import with_group_totals
from territory_stats.storage.scratch import truncate_lineage


def build_one_edit_edges(
    df: DataFrame, group_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Build edges (``node``, ``parent``) connecting a group's distinct strings at edit distance 1.

    Each string is keyed by itself and by all its single-character deletions. Strings that give the
    same variant at the same position differ by a substitution; a variant equal to another string
    indicates a deletion. Each set of matches links to one representative to avoid pairwise edges.
    """
    node, deleted_pos = col("node"), col("gap")
    deletion_variant = concat(
        left(node, deleted_pos - 1), substr(node, deleted_pos + 1)
    )
    variants = (
        df.select(*group_cols, col(text_col).alias("node"))
        .withColumn("gap", explode(sequence(lit(0), length(node))))
        .withColumn(
            "remainder", when(deleted_pos == 0, node).otherwise(deletion_variant)
        )
    )
    # Window partitions are bounded: at most one string per position and alphabet character.
    window = Window.partitionBy(*group_cols, "remainder").orderBy("gap")
    exact_match = first(when(deleted_pos == 0, node)).over(window)
    representative = coalesce(exact_match, F.min(node).over(window.rangeBetween(0, 0)))
    edges = variants.select(*group_cols, "node", representative.alias("parent"))
    return edges.filter(node != col("parent"))


def connected_components(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Map each ``node`` to its component's root (the minimum node), returned as ``parent``.

    Roots have no output row of their own. Alternates the large-star and small-star steps of
    Kiveris et al. (2014), so long chains converge in few iterations.
    """
    key = [*group_cols, "node"]
    oriented_edges = edges.select(
        *group_cols,
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    edges = truncate_lineage(
        oriented_edges.filter(col("node") != col("parent")).distinct()
    )
    while not _is_star_forest(edges, key):
        edges = truncate_lineage(_small_star(_large_star(edges, key), key))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    *group_cols, _, _ = edges.columns
    return edges.unionByName(edges.toDF(*group_cols, "parent", "node"))


def _is_star_forest(edges: DataFrame, key: Sequence[str]) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy(*key)
    degrees = by_node.agg(count("*").alias("degree"), F.min("parent").alias("least"))
    return degrees.filter((col("least") < col("node")) & (col("degree") > 1)).isEmpty()


def _large_star(edges: DataFrame, key: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_totals(_symmetrize_edges(edges), key, least=F.min("parent"))
    updates = {"node": col("parent"), "parent": least("node", "least")}
    return (
        neighbours.filter(col("parent") > col("node"))
        .withColumns(updates)
        .drop("least")
        .distinct()
    )


def _small_star(edges: DataFrame, key: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours = with_group_totals(edges, key, least=F.min("parent"))
    is_min_parent = col("parent") == col("least")
    updates = {
        "node": when(is_min_parent, col("node")).otherwise(col("parent")),
        "parent": col("least"),
    }
    return neighbours.withColumns(updates).drop("least").distinct()
