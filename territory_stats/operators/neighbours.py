"""Exact k-nearest-neighbour search for low-dimensional vectors, without a cross join.

A k-d tree partitions the space into cells with similar point counts. Each point first searches its
own cell, which bounds the distance to its true neighbours, then only the cells within that radius.
Splits are chosen from a sample, which affects load balancing but never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    size,
    sort_array,
    when,
)

from territory_stats.operators.aggregates import top_n_per_key
from territory_stats.operators.joins import join_many_to_one
from territory_stats.operators.reshape import union_tables
from territory_stats.storage.scratch import truncate_lineage

CELL_POINTS = 256
CELLS_PER_ROOT = 8
SAMPLE_PER_CELL = 16
BLOCK_POINTS = 128

# Maps each internal node to (axis, threshold). Node n has children 2n and 2n + 1; leaves are cells.
TreeSplits = dict[int, tuple[int, float]]


def find_nearest_neighbours(points: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` nearest neighbours of each point, excluding the point itself.

    ``points`` must have a unique ``id`` and an array ``vector``, and is read twice. The result has
    ``id``, ``peer``, Euclidean ``distance`` and the rank ``place``. Ties go to the lowest id.
    """
    # Among identical points, only the first count + 1 by id can be neighbours of any point.
    candidates = truncate_lineage(
        top_n_per_key(points, ["vector"], ["id"], count + 1, "copy_no")
    )
    pairs = union_tables(
        [
            _search_cells(candidates, count),
            _find_duplicate_neighbours(points, candidates, count),
        ]
    )
    return top_n_per_key(pairs, ["id"], ["distance", "peer"], count, "place")


def _find_duplicate_neighbours(
    points: DataFrame, candidates: DataFrame, count: int
) -> DataFrame:
    """Pair each duplicate excluded from the search with the candidates that share its vector."""
    ids_by_vector = candidates.groupBy("vector").agg(
        sort_array(collect_list("id")).alias("firsts")
    )
    duplicates = join_many_to_one(
        points, ids_by_vector.where(size("firsts") > count), ["vector"], "inner"
    )
    return duplicates.where(col("id") > array_max("firsts")).select(
        "id", explode("firsts").alias("peer"), lit(0.0).alias("distance")
    )


def _search_cells(points: DataFrame, count: int) -> DataFrame:
    splits = _choose_splits(points)
    id_type = points.schema["id"].dataType.simpleString()
    cell_schema = f"id {id_type}, vector array<double>, radius double, cell int"
    pair_schema = f"id {id_type}, peer {id_type}, distance double"

    def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row_indices, cells = _find_cells_within_radius(
                splits, np.stack(batch["vector"]), batch["radius"].values
            )
            yield batch.iloc[row_indices].assign(cell=cells)

    def search_other_cell(
        queries: pd.DataFrame, candidates: pd.DataFrame
    ) -> pd.DataFrame:
        return _find_nearest_in_cell(queries, candidates, count)

    def search_own_cell(candidates: pd.DataFrame) -> pd.DataFrame:
        return _find_nearest_in_cell(
            candidates.assign(radius=np.inf), candidates, count
        )

    zero_radius_points = points.select("id", "vector", lit(0.0).alias("radius"))
    cell_points = zero_radius_points.mapInPandas(assign_cells, cell_schema)
    same_cell_pairs = truncate_lineage(
        cell_points.groupBy("cell").applyInPandas(search_own_cell, pair_schema)
    )
    kth_distance = when(F.count("*") == count, F.max("distance"))
    search_radii = same_cell_pairs.groupBy("id").agg(kth_distance.alias("reach"))
    query_points = cell_points.join(search_radii, "id", "left").select(
        "id",
        "vector",
        coalesce("reach", lit(math.inf)).alias("radius"),
        col("cell").alias("home"),
    )
    cross_cell_queries = query_points.mapInPandas(
        assign_cells, f"{cell_schema}, home int"
    ).where("cell != home")
    cross_cell_pairs = (
        cross_cell_queries.groupBy("cell")
        .cogroup(cell_points.groupBy("cell"))
        .applyInPandas(search_other_cell, pair_schema)
    )
    return union_tables([same_cell_pairs, cross_cell_pairs])


def _choose_splits(points: DataFrame) -> TreeSplits:
    """Build the k-d tree splits by repeatedly bisecting a sample of the points.

    With millions of points, both the number of cells and their size grow as the square root of
    the total, so the sample size and the points per task both grow sublinearly.
    """
    num_points = max(points.count(), 1)
    num_cells = min(num_points / CELL_POINTS, CELLS_PER_ROOT * math.sqrt(num_points))
    depth = max(0, math.ceil(math.log2(num_cells)))
    sample_size = SAMPLE_PER_CELL << depth
    sample = (
        points.select("vector")
        .sample(min(1.0, sample_size / num_points), seed=0)
        .limit(2 * sample_size)
    )
    vectors_by_node = {1: np.array([row[0] for row in sample.collect()])}
    splits = {}
    for node in range(1, 1 << depth):
        vectors = vectors_by_node.pop(node, ())
        if len(vectors) > 1:
            axis = int(np.subtract(*np.percentile(vectors, [90, 10], axis=0)).argmax())
            splits[node] = axis, float(np.median(np.unique(vectors[:, axis])))
            is_left = vectors[:, axis] <= splits[node][1]
            vectors_by_node[2 * node], vectors_by_node[2 * node + 1] = (
                vectors[is_left],
                vectors[~is_left],
            )
    return splits


def _find_cells_within_radius(
    splits: TreeSplits, vectors: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return the row indices and cell ids that pair each vector with the cells in its radius."""
    pending = [(1, np.arange(len(vectors)))]
    matches = []
    while pending:
        node, row_indices = pending.pop()
        if node not in splits:
            matches.append(np.stack([row_indices, np.full(len(row_indices), node)]))
        elif len(row_indices):
            axis, threshold = splits[node]
            offsets = vectors[row_indices, axis] - threshold
            pending.append((2 * node, row_indices[offsets <= radii[row_indices]]))
            pending.append((2 * node + 1, row_indices[-offsets < radii[row_indices]]))
    return np.concatenate(matches, axis=1)


def _find_nearest_in_cell(
    queries: pd.DataFrame, candidates: pd.DataFrame, count: int
) -> pd.DataFrame:
    """Search one cell, block by block, for the nearest candidates within each query's radius."""
    if queries.empty or candidates.empty:
        return pd.DataFrame({"id": [], "peer": [], "distance": []}, dtype=object)
    candidates = candidates.sort_values("id")
    query_vectors = np.stack(queries["vector"])
    cell_vectors = np.stack(candidates["vector"])
    self_indices = pd.Index(candidates["id"]).get_indexer(queries["id"])
    sentinel = len(cell_vectors)
    peers = np.full((len(query_vectors), count), sentinel)
    distances = np.repeat(queries["radius"].values[:, None], count, axis=1)

    def search_block(row_indices: np.ndarray, block: np.ndarray) -> None:
        box_min = cell_vectors[block].min(axis=0)
        box_max = cell_vectors[block].max(axis=0)
        box_distances = np.linalg.norm(
            query_vectors[row_indices]
            - query_vectors[row_indices].clip(box_min, box_max),
            axis=1,
        )
        row_indices = row_indices[box_distances <= distances[row_indices, -1]]
        if len(row_indices) and len(block) > BLOCK_POINTS:
            axis = (box_max - box_min).argmax()
            lower, upper = np.array_split(block[cell_vectors[block, axis].argsort()], 2)
            nearer_lower = (
                query_vectors[row_indices, axis] < cell_vectors[upper[0], axis]
            )
            search_block(row_indices[nearer_lower], lower)
            search_block(row_indices, upper)
            search_block(row_indices[~nearer_lower], lower)
        elif len(row_indices):
            pair_distances = np.linalg.norm(
                query_vectors[row_indices, None] - cell_vectors[block], axis=2
            )
            pair_distances[self_indices[row_indices, None] == block] = np.nan
            pair_distances = np.hstack([distances[row_indices], pair_distances])
            candidate_indices = np.hstack(
                [
                    peers[row_indices],
                    np.broadcast_to(block, (len(row_indices), len(block))),
                ]
            )
            top_k = np.lexsort((candidate_indices, pair_distances))[:, :count]
            distances[row_indices] = np.take_along_axis(pair_distances, top_k, axis=1)
            peers[row_indices] = np.take_along_axis(candidate_indices, top_k, axis=1)

    search_block(np.arange(len(query_vectors)), np.arange(len(cell_vectors)))
    row_indices, slots = np.nonzero(peers != sentinel)
    return pd.DataFrame(
        {
            "id": queries["id"].values[row_indices],
            "peer": candidates["id"].values[peers[row_indices, slots]],
            "distance": distances[row_indices, slots],
        }
    )
