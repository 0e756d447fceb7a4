"""Feature scaling for numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    isnotnull,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from territory_stats.operators.joins import broadcast_if_small, join_many_to_one


def standardise(
    df: DataFrame, measures: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Replace measures with z-scores, globally or per group. Constant measures become 0.

    ``df`` is read twice, so it should be a scan, a checkpoint or the result of a shuffle.
    """
    moments = struct(
        *[
            struct(
                avg(name).alias("mean"),
                when(F.min(name) < F.max(name), stddev_pop(name)).alias("deviation"),
            ).alias(name)
            for name in measures
        ]
    )
    if within:
        group_stats = df.groupBy(*within).agg(moments.alias("_moments"))
        df = join_many_to_one(df, broadcast_if_small(group_stats), within)
    else:
        df = df.withColumn("_moments", df.agg(moments).scalar())
    z_scores = {}
    for name in measures:
        stats = col("_moments")[name]
        z_score = try_divide(col(name) - stats["mean"], stats["deviation"])
        z_scores[name] = when(isnotnull(name), coalesce(z_score, lit(0.0)))
    return df.withColumns(z_scores).drop("_moments")
