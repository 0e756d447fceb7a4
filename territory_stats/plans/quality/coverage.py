"""Completeness checks for indicator time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_min,
    broadcast,
    col,
    collect_set,
    explode_outer,
    size,
    sort_array,
    when,
)

from territory_stats.plans.indicators.panel import unpivot_indicators, read_panel
from territory_stats.plans.keys import CODE
from territory_stats.storage.scratch import truncate_lineage


def indicator_coverage(
    spark: SparkSession, data_dir: str, published: bool = False
) -> DataFrame:
    """Report year coverage and missing years per department and indicator.

    Every department has a row for each of the five indicators. A year counts as missing only if
    another department has data for it, so years between censuses, for example, are ignored.
    """
    values = unpivot_indicators(read_panel(spark, data_dir, published))
    observed_year = when(col("indicator_value").isNotNull(), col("annee"))
    coverage = truncate_lineage(
        values.groupBy(CODE, "indicator").agg(collect_set(observed_year).alias("years"))
    )
    # Small enough to broadcast: five rows, each with an array of calendar years.
    indicator_years = (
        coverage.select("indicator", explode_outer("years").alias("annee"))
        .groupBy("indicator")
        .agg(sort_array(collect_set("annee")).alias("known_years"))
    )
    return coverage.join(broadcast(indicator_years), "indicator").select(
        CODE,
        "indicator",
        size("years").alias("filled_years"),
        array_min("years").alias("first_year"),
        array_max("years").alias("last_year"),
        array_except("known_years", "years").alias("missing_years"),
    )
