"""Balance shards by bytes, tokens and rows at once, using dot-product vector bin packing.

Groups are processed largest first, and each is assigned to the shard whose remaining capacity has
the highest dot product with its load (Panigrahy et al., 2011). The algorithm is sequential, so
groups are hash-partitioned into lanes of bounded size, each filling an equal share of every shard.
The few heavy groups, which no single lane could offset, are assigned first and identically in
every lane.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_count,
    sequence,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from territory_stats.llm.corpus import KEY, select_keyed_texts, materialize
from territory_stats.operators.joins import join_many_to_one
from territory_stats.operators.ordering import add_row_numbers

ROW_BYTES = 8
LOAD_COLUMNS = ("size", "n_tokens", "n_rows")
# Groups above this fraction of a shard's capacity are heavy, so there are at most 3 * 64 per shard.
HEAVY_LOAD_FRACTION = 1 / 64
PARTS_PER_SHARD = 8
# The serial tiebreaker lets a sort distribute identical rows across tasks.
ROW_ORDER = ("group", *KEY, "serial")


def assign_shards(
    docs: DataFrame,
    shards: int,
    group: Column | None = None,
    tokens: Column | None = None,
    importance: Sequence[float] = (1, 1, 1),
    lane_groups: int = 50_000,
    **extra_columns: Column,
) -> DataFrame:
    """Return each row's ``KEY``, ``size``, ``n_tokens``, ``shard``, ``slot`` and ``extra_columns``.

    ``size`` is the text length in bytes plus 8. ``tokens`` defaults to the word count, with nulls
    treated as 0. ``importance`` weights bytes, tokens and rows. Slots start at 0 in each shard.

    Rows with the same ``group`` (the text by default) get consecutive slots in one shard. A group
    is split only if it exceeds a shard's capacity in some dimension. Ties go to the lowest shard.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    text = coalesce(docs["text"], lit(""))
    group = text if group is None else to_json(struct(group))
    tokens = regexp_count(text, lit(r"\S+")) if tokens is None else tokens
    rows = select_keyed_texts(
        docs,
        group=unhex(md5(group)),
        size=octet_length(text).cast("long") + ROW_BYTES,
        n_tokens=coalesce(tokens.cast("long"), lit(0)),
        n_rows=lit(1),
        **extra_columns,
    )
    rows = materialize(
        rows.drop("text").withColumn("serial", monotonically_increasing_id())
    )
    load_sums = [F.sum(name).alias(name) for name in LOAD_COLUMNS]
    capacity = [max(total or 0, 1) / shards for total in rows.agg(*load_sums).first()]
    load_fraction = greatest(
        *[col(name) / limit for name, limit in zip(LOAD_COLUMNS, capacity)]
    )

    # At most 3 * shards groups can exceed a shard's capacity.
    oversized = rows.groupBy("group").agg(*load_sums).filter(load_fraction > 1)
    part_counts = oversized.select(
        "group", ceil(load_fraction * PARTS_PER_SHARD).alias("parts")
    )
    rows = _split_groups(
        rows.join(broadcast(materialize(part_counts)), "group", "left")
    )
    groups = materialize(
        rows.groupBy("group", "part")
        .agg(*load_sums)
        .withColumn("heavy", load_fraction > HEAVY_LOAD_FRACTION)
    )

    lanes = max(1, math.ceil(groups.count() / lane_groups))
    hashed_lane = array(pmod(xxhash64("group", "part"), lit(lanes)))
    target_lanes = when(col("heavy"), sequence(lit(0), lit(lanes - 1))).otherwise(
        hashed_lane
    )
    partitioned = groups.withColumn("lane", explode(target_lanes)).repartition(
        lanes, "lane"
    )
    place_groups = partial(
        _place_lane, shards, lanes, np.array(capacity), np.array(importance, float)
    )
    assignments = partitioned.groupBy("lane").applyInArrow(
        lambda lane: place_groups(lane), "group binary, part long, shard int"
    )

    sharded = materialize(join_many_to_one(rows, assignments, ["group", "part"]))
    numbered = add_row_numbers(sharded.orderBy("shard", *ROW_ORDER), "position")
    shard_offsets = numbered.groupBy("shard").agg(F.min("position").alias("first"))
    slot = (col("position") - col("first")).alias("slot")
    return numbered.join(broadcast(shard_offsets), "shard").select(
        *KEY, "size", "n_tokens", "shard", slot, *extra_columns
    )


def _split_groups(rows: DataFrame) -> DataFrame:
    """Split each oversized group round-robin into its ``parts``; other rows get ``part`` 0."""
    unsplit_rows = rows.filter("parts IS NULL").withColumn("part", lit(0).cast("long"))
    numbered = add_row_numbers(
        rows.filter("parts IS NOT NULL").orderBy(*ROW_ORDER), "part"
    )
    split_rows = numbered.withColumn("part", col("part") % col("parts"))
    return unsplit_rows.unionByName(split_rows).drop("parts")


def _place_lane(
    shards: int,
    lanes: int,
    capacity: np.ndarray,
    importance: np.ndarray,
    lane: pa.Table,
) -> pa.Table:
    lane = lane.sort_by([("group", "ascending"), ("part", "ascending")])
    loads = np.column_stack([lane[name].to_numpy() for name in LOAD_COLUMNS]) / capacity
    is_heavy = lane["heavy"].to_numpy()
    shard_ids = np.zeros(len(lane), np.int32)
    shard_ids[is_heavy], free_capacity = place_by_dot_product(
        loads[is_heavy], np.ones((shards, 3)), importance
    )
    shard_ids[~is_heavy], _ = place_by_dot_product(
        loads[~is_heavy], free_capacity / lanes, importance
    )
    assignments = lane.select(["group", "part"]).append_column("shard", [shard_ids])
    return (
        assignments if lane["lane"][0].as_py() == 0 else assignments.filter(~is_heavy)
    )


def place_by_dot_product(
    loads: np.ndarray, free_capacity: np.ndarray, importance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin assigned to each load vector and the remaining capacity of each bin."""
    free_capacity = free_capacity.copy()
    weighted_loads = loads * importance
    bin_ids = np.zeros(len(loads), np.int32)
    for index in np.argsort(-weighted_loads.sum(axis=1), kind="stable"):
        bin_ids[index] = best_bin = (free_capacity @ weighted_loads[index]).argmax()
        free_capacity[best_bin] -= loads[index]
    return bin_ids, free_capacity
