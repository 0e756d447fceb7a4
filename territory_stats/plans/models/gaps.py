"""Imputation of suppressed and unpublished values."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    forall,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    pandas_udf,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from territory_stats.operators.joins import broadcast_if_small, join_many_to_one
from territory_stats.plans.indicators.panel import read_panel
from territory_stats.plans.keys import CODE, DEPARTMENT_YEAR_KEY
from territory_stats.plans.silver import labour
from territory_stats.storage.scratch import truncate_lineage

GRID_STATUSES = [labour.EMPLOYED, labour.UNEMPLOYED, *labour.INACTIVE]
GRID_BANDS = list(labour.BANDS)
RAKING_PASSES = 50


def labour_gap_raking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute suppressed labour cells from the residuals of their status and age marginal totals.

    The labour table fills these cells with 0, which underestimates them. Returns one row per
    missing cell, for the departments and years whose marginal totals are all known.
    """
    request = labour.REQUEST.with_filters(
        EMPSTA_ENQ=[*GRID_STATUSES, labour.TOTAL_STATUS],
        AGE=[*GRID_BANDS, labour.TOTAL_BAND],
    )
    return impute_by_raking(
        labour.shift_to_prior_year(labour.read_labour_cells(spark, data_dir, request))
    )


def impute_by_raking(cells: DataFrame) -> DataFrame:
    """Impute missing cells by iterative proportional fitting, for grids with complete marginals."""
    entry = struct(concat_ws("/", labour.STATUS, "AGE"), "value")
    in_grid = col(labour.STATUS).isin(GRID_STATUSES) & col("AGE").isin(GRID_BANDS)
    is_missing = in_grid & isnull("value")
    missing_cell = struct(
        array_position(lit(GRID_STATUSES), col(labour.STATUS)).alias("status_no"),
        array_position(lit(GRID_BANDS), col("AGE")).alias("band_no"),
        col(labour.STATUS).alias("status_code"),
        col("AGE").alias("age_band"),
    )
    grids = cells.groupBy(*DEPARTMENT_YEAR_KEY).agg(
        map_from_entries(collect_list(entry)).alias("grid"),
        collect_list(when(is_missing, missing_cell)).alias("gaps"),
    )
    status_residuals = [
        _remainder(
            f"{status}/{labour.TOTAL_BAND}", [f"{status}/{band}" for band in GRID_BANDS]
        )
        for status in GRID_STATUSES
    ]
    band_residuals = [
        _remainder(
            f"{labour.TOTAL_STATUS}/{band}",
            [f"{status}/{band}" for status in GRID_STATUSES],
        )
        for band in GRID_BANDS
    ]
    solvable_grids = (
        grids.where(size("gaps") > 0)
        .select(
            *DEPARTMENT_YEAR_KEY,
            "gaps",
            array(*status_residuals, *band_residuals).alias("rests"),
        )
        .where(forall("rests", isnotnull))
    )
    estimates = pandas_udf(_rake, "array<double>")(
        "gaps.status_no", "gaps.band_no", "rests"
    )
    return (
        solvable_grids.withColumn("estimate", estimates)
        .select(*DEPARTMENT_YEAR_KEY, inline(arrays_zip("gaps", "estimate")))
        .select(*DEPARTMENT_YEAR_KEY, "gaps.status_code", "gaps.age_band", "estimate")
    )


def _remainder(total_key: str, cell_keys: Sequence[str]) -> Column:
    grid = col("grid")
    return F.round(
        grid[total_key] - sum(coalesce(grid[key], lit(0.0)) for key in cell_keys), 3
    )


def _rake(status_nos: pd.Series, band_nos: pd.Series, rests: pd.Series) -> pd.Series:
    """Rake the missing cells of a batch of grids using vectorised operations.

    ``rests`` holds each grid's residual marginal totals: statuses first, then age bands.
    """
    missing_counts = status_nos.map(len).to_numpy()
    offsets = (
        np.repeat(
            np.arange(len(rests)) * (len(GRID_STATUSES) + len(GRID_BANDS)),
            missing_counts,
        )
        - 1
    )
    status_idx = offsets + np.concatenate(status_nos.to_list())
    band_idx = offsets + len(GRID_STATUSES) + np.concatenate(band_nos.to_list())
    targets = np.maximum(np.concatenate(rests.to_list()), 0)
    estimates = np.ones(missing_counts.sum())
    for margin_idx in [status_idx, band_idx] * RAKING_PASSES:
        sums = np.bincount(margin_idx, estimates)[margin_idx]
        estimates = np.divide(
            estimates * targets[margin_idx],
            sums,
            out=np.zeros_like(estimates),
            where=sums > 0,
        )
    return pd.Series(np.split(estimates, missing_counts.cumsum()[:-1]))


def income_gap_imputation(
    spark: SparkSession, data_dir: str, published: bool = False
) -> DataFrame:
    """Compute leave-one-out income predictions, so known values measure the out-of-sample error.

    ``filled_income`` keeps the published value where available. Years with no income data for any
    department are excluded.
    """
    return impute_incomes(read_panel(spark, data_dir, published))


def impute_incomes(panel: DataFrame) -> DataFrame:
    """Predict income as the yearly baseline times the department's ratio to it in other years."""
    histories = (
        _with_baseline_income(
            truncate_lineage(panel.select(*DEPARTMENT_YEAR_KEY, "income"))
        )
        .groupBy(CODE)
        .agg(
            sort_array(collect_list(struct("annee", "income", "usual"))).alias("years")
        )
    )
    other_years = F.filter(
        "years",
        lambda entry: (entry["annee"] != col("annee")) & entry["income"].isNotNull(),
    )
    department_years = histories.select(CODE, "years", inline("years")).withColumn(
        "others", other_years
    )

    baseline_years = F.filter("others", lambda entry: entry["usual"].isNotNull())
    income_ratio = try_divide(
        _distance_weighted_sum(baseline_years, "income"),
        _distance_weighted_sum(baseline_years, "usual"),
    )
    department_mean = try_divide(
        _distance_weighted_sum(col("others"), "income"),
        _distance_weighted_sum(col("others")),
    )
    predicted = coalesce(
        col("usual") * income_ratio, department_mean, "usual", lit(0.0)
    )
    return department_years.withColumn(
        "predicted_income", F.round(predicted, 2)
    ).select(
        *DEPARTMENT_YEAR_KEY,
        "income",
        "predicted_income",
        coalesce("income", "predicted_income").alias("filled_income"),
        isnull("income").alias("imputed"),
    )


def _with_baseline_income(df: DataFrame) -> DataFrame:
    """Add the other departments' mean income as ``usual``, dropping years with no income data."""
    # Decimal sums are exact, so a row's own income cannot leak into its baseline through rounding.
    decimal_income = col("income").try_cast("decimal(20, 4)")
    yearly_totals = df.groupBy("annee").agg(
        F.sum(decimal_income).alias("amount"), count("income").alias("known")
    )
    yearly_totals = broadcast_if_small(yearly_totals.where(col("known") > 0))
    leave_one_out_sum = (col("amount") - coalesce(decimal_income, lit(0))).cast(
        "double"
    )
    baseline = try_divide(
        leave_one_out_sum, col("known") - isnotnull("income").cast("int")
    )
    return join_many_to_one(df, yearly_totals, ["annee"], "inner").withColumn(
        "usual", baseline
    )


def _distance_weighted_sum(years: Column, field: str | None = None) -> Column:
    """Sum ``field`` weighted by inverse squared distance from the row's year.

    Returns the sum of the weights if no field is given.
    """

    def add_weighted(acc: Column, entry: Column) -> Column:
        return (
            acc + (entry[field] if field else 1) / (entry["annee"] - col("annee")) ** 2
        )

    return aggregate(years, lit(0.0), add_weighted)
