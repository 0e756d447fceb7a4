"""Models of the crime panel: department and year effects, and principal components."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    map_from_entries,
    struct,
    try_divide,
)

from territory_stats.operators.joins import join_many_to_one
from territory_stats.operators.moments import covariance
from territory_stats.operators.reshape import discover_columns
from territory_stats.operators.scaling import standardise
from territory_stats.plans.indicators.crime import (
    INDICATOR_YEAR,
    SERIES_KEY,
    read_figures,
    usable_figures,
)
from territory_stats.plans.keys import CRIME_RECORD_KEY, DEPARTMENT_YEAR_KEY
from territory_stats.sources.tables import create_small_dataframe
from territory_stats.storage.scratch import truncate_lineage

FIT_ITERATIONS = 10
MAX_BROADCAST_FACTORS = 200_000
COMPONENT_SCHEMA = (
    "component_no int, indicateur string, loading double, variance_share double"
)


def crime_expected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each count as population times a department factor times a year factor.

    Each series is collected into one row, so an iteration shuffles only sums per indicator and year.
    """
    series_df = truncate_lineage(
        usable_figures(read_figures(spark, data_dir))
        .groupBy(*SERIES_KEY)
        .agg(
            collect_list(struct("annee", "nombre", "insee_pop")).alias("years"),
            F.sum("nombre").alias("total"),
        )
    )
    indicator_years_df = series_df.select(
        "indicateur", explode("years.annee")
    ).distinct()
    can_broadcast = indicator_years_df.count() <= MAX_BROADCAST_FACTORS

    def join_factors(
        df: DataFrame, factors_df: DataFrame, join_key: list[str]
    ) -> DataFrame:
        return join_many_to_one(
            df, broadcast(factors_df) if can_broadcast else factors_df, join_key
        )

    scaled_df = _apply_department_factors(series_df, lambda year: lit(1.0))
    for _ in range(FIT_ITERATIONS - 1):
        factor_by_year = map_from_entries(
            collect_list(struct("annee", "factor"))
        ).alias("by_year")
        factor_maps_df = truncate_lineage(
            _estimate_year_factors(scaled_df).groupBy("indicateur").agg(factor_by_year)
        )
        scaled_df = _apply_department_factors(
            join_factors(series_df, factor_maps_df, ["indicateur"]),
            lambda year: col("by_year")[year],
        )
    fitted_df = join_factors(
        scaled_df, _estimate_year_factors(scaled_df), INDICATOR_YEAR
    )
    expected = col("scaled") * col("factor")
    return fitted_df.select(*CRIME_RECORD_KEY, "nombre", expected.alias("expected"))


def _apply_department_factors(
    series_df: DataFrame, get_year_factor: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per crime record, with ``scaled`` as population times department factor."""
    exposure = aggregate(
        "years",
        lit(0.0),
        lambda total, entry: total
        + entry["insee_pop"] * get_year_factor(entry["annee"]),
    )
    return (
        series_df.withColumn(
            "department_factor", _scaling_factor(col("total"), exposure)
        )
        .select(*SERIES_KEY, "department_factor", inline("years"))
        .withColumn("scaled", col("insee_pop") * col("department_factor"))
    )


def _estimate_year_factors(scaled_df: DataFrame) -> DataFrame:
    factor = _scaling_factor(F.sum("nombre"), F.sum("scaled"))
    return scaled_df.groupBy(*INDICATOR_YEAR).agg(factor.alias("factor"))


def _scaling_factor(total: Column, exposure: Column) -> Column:
    return coalesce(try_divide(total, exposure), lit(0.0))


def crime_profile_components(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Compute the top ``count`` principal components of the standardised crime rates.

    Each department-year is one observation, and missing rates are mean-imputed. Each component's
    sign is chosen so that its largest-magnitude loading is positive.
    """
    crime_df = usable_figures(read_figures(spark, data_dir))
    rates_df = truncate_lineage(
        crime_df.select(
            *CRIME_RECORD_KEY, (col("nombre") / col("insee_pop")).alias("rate")
        )
    )
    indicators = [row[0] for row in discover_columns(rates_df.select("indicateur"))]
    if not indicators:
        return create_small_dataframe(spark, [], COMPONENT_SCHEMA)

    z_scores = map_from_entries(collect_list(struct("indicateur", "rate")))
    features = [coalesce(z_scores[name], lit(0.0)) for name in indicators]
    vectors_df = (
        standardise(rates_df, ["rate"], within=["indicateur"])
        .groupBy(*DEPARTMENT_YEAR_KEY)
        .agg(array(*features).alias("vector"))
    )
    cov_matrix = covariance(vectors_df, "vector").matrix
    eigenvalues, eigenvectors = np.linalg.eigh(cov_matrix)
    rows = []
    for component_no, (variance, component) in enumerate(
        zip(eigenvalues[::-1][:count], eigenvectors.T[::-1]), start=1
    ):
        loadings = component * np.sign(component[np.abs(component).argmax()])
        variance_share = (
            float(max(variance, 0) / cov_matrix.trace())
            if cov_matrix.trace() > 0
            else None
        )
        rows += [
            (component_no, name, float(value), variance_share)
            for name, value in zip(indicators, loadings)
        ]
    return create_small_dataframe(spark, rows, COMPONENT_SCHEMA)
