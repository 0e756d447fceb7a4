"""Data quality checks for raw crime statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count_if,
    size,
    when,
)

from territory_stats.functions.numbers import nan_to_null
from territory_stats.operators.aggregates import has_complete_key
from territory_stats.operators.joins import broadcast_if_small, join_many_to_one
from territory_stats.operators.reshape import union_tables, unpivot_columns
from territory_stats.plans.indicators.crime import per_thousand
from territory_stats.plans.keys import CODE, CRIME_RECORD_KEY
from territory_stats.sources.tables import read_table
from territory_stats.storage.publishing import TablePlan, publish, get_quarantine_table
from territory_stats.storage.scratch import resolve_output_dir

CLEAN_TABLE = "clean_crime_stats"

# Published rates are rounded, so they may differ from the computed rate by up to this amount.
RATE_TOLERANCE = 0.001


def crime_row_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split crime records into clean and quarantined rows and count violations per department.

    A row may violate several rules. All rows with a duplicate key are quarantined, since there is
    no way to tell which one is correct.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    validated = with_rule_violations(read_table(spark, data_dir, "crime_stats"))
    is_clean = size("rule_names") == 0
    clean = validated.filter(is_clean).drop("rule_names")
    rejects = validated.filter(~is_clean)
    table = publish(TablePlan(CLEAN_TABLE, clean, rejects, validated), resolved_dir)

    written_rows = union_tables(
        [table.read(), get_quarantine_table(spark, resolved_dir, CLEAN_TABLE).read()]
    )
    violation_counts = written_rows.groupBy(CODE).agg(
        F.count("*").alias("department_rows"),
        *[
            count_if(array_contains("rule_names", name)).alias(name)
            for name in _validation_rules()
        ],
    )
    return (
        unpivot_columns(
            violation_counts, [CODE, "department_rows"], "rule_name", "broken_rows"
        )
        .filter(col("broken_rows") > 0)
        .select(CODE, "rule_name", "broken_rows", "department_rows")
    )


def with_rule_violations(df: DataFrame) -> DataFrame:
    """Add a ``rule_names`` array listing the validation rules that each row violates."""
    key_counts = (
        df.filter(has_complete_key(CRIME_RECORD_KEY)).groupBy(*CRIME_RECORD_KEY).count()
    )
    duplicate_keys = key_counts.filter(col("count") > 1).withColumnRenamed(
        "count", "_copies"
    )
    violations = array(
        *[when(is_violated, name) for name, is_violated in _validation_rules().items()]
    )
    joined = join_many_to_one(df, broadcast_if_small(duplicate_keys), CRIME_RECORD_KEY)
    return joined.withColumn("rule_names", array_compact(violations)).drop("_copies")


def _validation_rules() -> dict[str, Column]:
    count = col("nombre")
    population = col("insee_pop")
    rate = nan_to_null("taux_pour_mille")
    rate_error = F.abs(rate - per_thousand(count, population))
    return {
        "missing_key": ~has_complete_key(CRIME_RECORD_KEY),
        "repeated_key": col("_copies") > 1,
        "negative_count": count < 0,
        "bad_population": population.isNull() | (population <= 0),
        "missing_rate": count.isNotNull() & rate.isNull(),
        "wrong_rate": (population > 0) & (rate_error > RATE_TOLERANCE),
    }
