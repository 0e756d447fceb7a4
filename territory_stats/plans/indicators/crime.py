"""Crime statistics by offence type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    create_map,
    desc,
    explode,
    get,
    inline,
    isnan,
    lag,
    lit,
    percentile_approx,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from territory_stats.functions.codes import department_sort_key
from territory_stats.functions.names import (
    ColumnOrName,
    as_column,
    deduplicate_column_names,
)
from territory_stats.functions.numbers import nan_to_null
from territory_stats.operators.aggregates import (
    distinct_rows,
    has_complete_key,
    last_per_key,
    top_n_per_key,
)
from territory_stats.operators.columns import evaluate_once
from territory_stats.operators.joins import broadcast_if_small, join_many_to_one
from territory_stats.operators.ordering import add_row_numbers, sort_rows
from territory_stats.operators.reshape import (
    discover_columns,
    pivot_unique,
    union_tables,
)
from territory_stats.plans.keys import CODE, CRIME_RECORD_KEY, DEPARTMENT_YEAR_KEY
from territory_stats.sources.tables import read_table
from territory_stats.storage.publishing import TablePlan, publish
from territory_stats.storage.scratch import truncate_lineage

SERIES_KEY = [CODE, "indicateur"]
INDICATOR_YEAR = ["annee", "indicateur"]

# The rank error of an approximate quantile is at most the value count divided by this accuracy.
QUANTILE_ACCURACY = 1000

# Scale factor and conventional outlier threshold for the Iglewicz-Hoaglin modified z-score.
MAD_TO_SIGMA = 1.4826
OUTLIER_SCORE = 3.5
MIN_SERIES_YEARS = 5


def read_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw crime records, usually one row per department, year and indicator."""
    return read_table(spark, data_dir, "crime_stats")


def usable_figures(crime_df: DataFrame) -> DataFrame:
    """Drop invalid records and deduplicate by key, keeping the row with the highest count."""
    is_valid = (
        has_complete_key(CRIME_RECORD_KEY)
        & (col("nombre") >= 0)
        & (col("insee_pop") > 0)
    )
    valid_df = crime_df.filter(is_valid).select(
        *CRIME_RECORD_KEY, "nombre", "insee_pop"
    )
    return last_per_key(valid_df, CRIME_RECORD_KEY, ["nombre", "insee_pop"])


def department_regions(crime_df: DataFrame) -> DataFrame:
    """Return the most frequent region code for each department."""
    counts_df = (
        crime_df.filter(has_complete_key([CODE, "code_region"]))
        .groupBy(CODE, "code_region")
        .count()
    )
    top_region_df = top_n_per_key(
        counts_df, [CODE], [desc("count"), "code_region"], 1, "place"
    )
    return top_region_df.select(CODE, "code_region")


def per_thousand(
    count: ColumnOrName = "nombre", population: ColumnOrName = "insee_pop"
) -> Column:
    """Return the rate per thousand inhabitants."""
    return try_divide(1000.0 * as_column(count), as_column(population))


def crime_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each indicator to regional and national level, with population-weighted rates.

    Records are deduplicated, so totals reconcile across levels. Departments with no region code
    are grouped under 'unknown'.
    """
    raw_df = read_figures(spark, data_dir)
    crime_df = usable_figures(raw_df)
    departments_df = crime_df.select(
        *INDICATOR_YEAR,
        lit("department").alias("area_level"),
        col(CODE).alias("area_code"),
        lit(1).cast("bigint").alias("departments"),
        "nombre",
        col("insee_pop").alias("population"),
    )
    region = coalesce("code_region", lit("unknown"))
    area_by_level = create_map(lit("region"), region, lit("nation"), lit("all"))
    rollup_df = (
        join_many_to_one(crime_df, department_regions(raw_df), [CODE])
        .select("*", explode(area_by_level).alias("area_level", "area_code"))
        .groupBy(*INDICATOR_YEAR, "area_level", "area_code")
        .agg(
            F.count("*").alias("departments"),
            F.sum("nombre").alias("nombre"),
            F.sum("insee_pop").alias("population"),
        )
    )
    rate = per_thousand("nombre", "population")
    return union_tables([departments_df, rollup_df]).withColumn("rate", rate)


def crime_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth and flag record highs per department and indicator.

    ``growth`` requires the previous calendar year, so it is null after a gap in the series. A
    record high is a count above that of every earlier year.
    """
    window = Window.partitionBy(*SERIES_KEY).orderBy("annee")
    is_consecutive = lag("annee").over(window) + 1 == col("annee")
    previous_count = when(is_consecutive, lag("nombre").over(window))
    previous_max = F.max("nombre").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return usable_figures(read_figures(spark, data_dir)).select(
        *SERIES_KEY,
        "annee",
        "nombre",
        previous_count.alias("previous_nombre"),
        try_divide(col("nombre") - previous_count, previous_count).alias("growth"),
        (col("nombre") > previous_max).eqNullSafe(True).alias("is_record"),
    )


def crime_top_departments(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` departments by rate for each indicator and year.

    Rates are recomputed from count and population, because the stored ones are sometimes wrong.
    """
    rates_df = usable_figures(read_figures(spark, data_dir)).withColumn(
        "rate", per_thousand()
    )
    top_df = top_n_per_key(
        rates_df, INDICATOR_YEAR, [desc("rate"), CODE], count, "place"
    )
    return top_df.select(*INDICATOR_YEAR, "place", CODE, "nombre", "rate")


def crime_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years in which a rate is an outlier within the department's own time series.

    Scores use the series median and median absolute deviation (MAD), which are robust to spikes.
    Series that are too short or have a zero MAD are skipped.
    """
    # After deduplication a series holds one entry per calendar year.
    series_df = (
        usable_figures(read_figures(spark, data_dir))
        .groupBy(*SERIES_KEY)
        .agg(collect_list(struct("annee", per_thousand().alias("rate"))).alias("years"))
        .filter(F.size("years") >= MIN_SERIES_YEARS)
    )
    series_df = evaluate_once(series_df, "median_rate", _median(col("years.rate")))
    deviations = transform("years.rate", lambda rate: F.abs(rate - col("median_rate")))
    series_df = evaluate_once(series_df, "spread", _median(deviations))
    z_score = try_divide(col("rate") - col("median_rate"), MAD_TO_SIGMA * col("spread"))
    return (
        series_df.select(*SERIES_KEY, inline("years"), "median_rate", "spread")
        .withColumn("score", z_score)
        .filter(F.abs("score") > OUTLIER_SCORE)
    )


def _median(values: Column) -> Column:
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def approx_crime_rate_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quintile breaks of each rate across departments, for choropleth map bins.

    Each break is an observed rate with a rank error of at most 0.1%. The count, minimum and maximum
    are exact.
    """
    rate = col("taux_pour_mille")
    percentiles = [20, 40, 60, 80]
    breaks = percentile_approx(
        rate, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        read_figures(spark, data_dir)
        .filter(has_complete_key([*INDICATOR_YEAR, "taux_pour_mille"]) & ~isnan(rate))
        .groupBy(*INDICATOR_YEAR)
        .agg(
            F.count("*").alias("rate_count"),
            F.min(rate).alias("low_rate"),
            F.max(rate).alias("high_rate"),
            *[breaks[idx].alias(f"p{pct}") for idx, pct in enumerate(percentiles)],
        )
    )


def crime_indicator_pivot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Pivot the rates to one column per indicator and publish them, rejecting duplicate keys.

    The result packs those columns into ``rates``, ordered by indicator, so its schema is fixed.
    """
    crime_df = read_figures(spark, data_dir).filter(has_complete_key(CRIME_RECORD_KEY))
    cells_df = truncate_lineage(
        crime_df.groupBy(*CRIME_RECORD_KEY).agg(
            (F.count("*") > 1).alias("repeated"),
            when(F.count("*") == 1, F.max(nan_to_null("taux_pour_mille"))).alias(
                "rate"
            ),
        )
    )
    indicators = [row[0] for row in discover_columns(cells_df.select("indicateur"))]
    rate_columns = deduplicate_column_names(
        f"[taux_pour_mille]{indicator}" for indicator in indicators
    )
    wide_df = pivot_unique(
        cells_df,
        DEPARTMENT_YEAR_KEY,
        "indicateur",
        "rate",
        dict(zip(indicators, rate_columns)),
        rejected_cells=count_if("repeated").cast("int"),
    )
    duplicates_df = broadcast_if_small(cells_df.filter("repeated"))
    rejected_df = join_many_to_one(
        crime_df, duplicates_df, CRIME_RECORD_KEY, "left_semi"
    )
    published_df = publish(
        TablePlan("crime_rates_wide", wide_df, rejected_df), output_dir, strict
    ).read()
    rates = array(*map(as_column, rate_columns)).cast("array<double>")
    return published_df.select(
        *DEPARTMENT_YEAR_KEY, rates.alias("rates"), "rejected_cells"
    )


def department_sort_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers to crime records in lexicographic and numeric department order.

    2A and 2B sort between 29 and 30 lexicographically, and after overseas departments numerically.
    """
    distinct_df = distinct_rows(read_figures(spark, data_dir), CRIME_RECORD_KEY)
    text_sorted_df = add_row_numbers(
        sort_rows(distinct_df, CRIME_RECORD_KEY), "text_position"
    )
    numeric_sorted_df = sort_rows(
        text_sorted_df, [*department_sort_key(CODE), "text_position"]
    )
    numbered_df = add_row_numbers(numeric_sorted_df, "numeric_position")
    return numbered_df.select("text_position", "numeric_position", *CRIME_RECORD_KEY)
