"""Layout checks for report sheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_position,
    coalesce,
    col,
    get,
    lit,
    nullif,
    size,
    struct,
    transform,
    when,
)

from territory_stats.functions.codes import parse_quarter
from territory_stats.functions.numbers import is_decimal
from territory_stats.functions.text import is_blank
from territory_stats.operators.columns import evaluate_once
from territory_stats.plans.silver.sheet_cells import (
    CODE_HEADING,
    FOOTER_RECORDS,
    HEADER_IDX,
)
from territory_stats.sources.sheets import scan_sheet


def sheet_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sheets whose header or footer is not at the position the unemployment job expects.

    All rows are searched for the header. A data row is any row below it with a numeric value in a
    quarter column. ``lost_rows`` counts the data rows that would be dropped as footer notes.
    """
    is_header = transform("records", lambda cells: array_contains(cells, CODE_HEADING))
    header_idx = (nullif(array_position(is_header, True), lit(0)) - 1).cast("int")
    sheets = scan_sheet(spark, data_dir).withColumn("header_idx", header_idx)

    header = coalesce(get("records", "header_idx"), array())
    quarter_indices = transform(
        header, lambda cell, idx: when(parse_quarter(cell).isNotNull(), idx)
    )
    sheets = evaluate_once(sheets, "quarter_idx", array_compact(quarter_indices))
    data_row_stats = F.filter(
        transform("records", _count_quarter_cells),
        lambda stats: (stats["row_idx"] > col("header_idx")) & (stats["numbers"] > 0),
    )
    footer_start = size("records") - FOOTER_RECORDS
    sheet_stats = evaluate_once(sheets, "data", data_row_stats).select(
        "sheet_id",
        size("records").alias("record_count"),
        "header_idx",
        size("quarter_idx").alias("quarter_columns"),
        size("data").alias("data_rows"),
        size(F.filter("data", lambda stats: stats["row_idx"] >= footer_start)).alias(
            "lost_rows"
        ),
        aggregate(
            "data", lit(0), lambda acc, stats: acc + stats["filled"] - stats["numbers"]
        ).alias("bad_cells"),
    )
    verdict = (
        when(col("header_idx").isNull(), "no_header")
        .when(col("header_idx") != HEADER_IDX, "header_moved")
        .when(col("lost_rows") > 0, "rows_lost")
        .otherwise("ok")
    )
    return sheet_stats.withColumn("verdict", verdict)


def _count_quarter_cells(cells: Column, row_idx: Column) -> Column:
    """Count the non-blank cells and the numeric cells in a row's quarter columns."""
    quarter_cells = transform("quarter_idx", lambda idx: get(cells, idx))
    return struct(
        row_idx.alias("row_idx"),
        size(F.filter(quarter_cells, lambda cell: ~is_blank(cell))).alias("filled"),
        size(F.filter(quarter_cells, is_decimal)).alias("numbers"),
    )
