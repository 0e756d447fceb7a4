"""A salted join for hot keys whose narrow input rows produce wide or numerous output rows.

Adaptive query execution splits skewed partitions by join input size, so it misses these keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from territory_stats.llm.corpus import apply_join_hint

ROWS_PER_SALT = 2_000


def salted_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, distributing the distinct ``rows`` of each hot key across salts.

    Each ``lookup`` row is replicated to every salt of its key. Rare keys have one salt and need no
    replication. ``rows`` is read twice, so it should be materialized.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    required_salts = least(ceil(count("*") / ROWS_PER_SALT), lit(num_partitions))
    hot_keys = apply_join_hint(
        rows.groupBy(key).agg(required_salts.alias("_salts")).filter("_salts > 1")
    )
    num_salts = coalesce("_salts", lit(1))
    row_salt = pmod(xxhash64(*rows.columns), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted_rows = (
        rows.join(hot_keys, key, "left").withColumn("_salt", row_salt).drop("_salts")
    )
    replicated_lookup = (
        lookup.join(hot_keys, key, "left").withColumn("_salt", all_salts).drop("_salts")
    )
    return salted_rows.join(replicated_lookup, [key, "_salt"]).drop("_salt")
