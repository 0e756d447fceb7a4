"""The department dimension table that all silver tables join to."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, collect_set, get, lit

from territory_stats.functions.text import is_blank, zero_pad
from territory_stats.operators.aggregates import has_complete_key, last_per_key
from territory_stats.operators.joins import join_many_to_one
from territory_stats.operators.reshape import union_tables
from territory_stats.operators.sheets import column_index, promote_header, trim_footer
from territory_stats.plans.ballots import is_presidential
from territory_stats.plans.indicators.crime import department_regions, read_figures
from territory_stats.plans.keys import CODE, DEPARTMENT_YEAR_KEY, SHEET_RECENCY
from territory_stats.plans.silver import (
    age,
    candidates,
    crime,
    income,
    labour,
    unemployment,
)
from territory_stats.plans.silver.cube_cells import (
    filter_valid_observations,
    read_requested_observations,
)
from territory_stats.plans.silver.sheet_cells import (
    CODE_HEADING,
    DEPARTMENT_SHEET,
    FOOTER_RECORDS,
    HEADER_IDX,
    LABEL_HEADING,
    REGION_SHEET,
    read_quarter_cells,
)
from territory_stats.sources.sheets import scan_sheet
from territory_stats.sources.tables import read_table
from territory_stats.storage.publishing import TablePlan, publish

TABLE = "department_directory"


def department_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each silver department code with its name, region and the tables it is missing from.

    Names come from the latest sheet with a non-blank label. The region is the department's most
    frequent region code in the crime records.
    """
    source_dfs = _read_silver_source_rows(spark, data_dir)
    codes_df = union_tables(
        df.select(CODE, lit(job).alias("job")) for job, df in source_dfs.items()
    )
    missing_from = array_except(lit(sorted(source_dfs)), collect_set("job")).alias(
        "missing_from"
    )
    departments_df = (
        codes_df.filter(has_complete_key([CODE]))
        .distinct()
        .groupBy(CODE)
        .agg(missing_from)
    )

    read_labels = partial(_read_latest_labels, spark, data_dir)
    labelled_df = departments_df.join(
        read_labels(DEPARTMENT_SHEET).toDF(CODE, "department_label"), CODE, "left"
    )
    with_region_df = labelled_df.join(
        department_regions(read_figures(spark, data_dir)), CODE, "left"
    )
    region_labels_df = read_labels(REGION_SHEET).toDF("code_region", "region_label")
    directory_df = join_many_to_one(
        with_region_df, region_labels_df, ["code_region"]
    ).select(CODE, "department_label", "code_region", "region_label", "missing_from")
    return publish(TablePlan(TABLE, directory_df), output_dir).read()


def _read_silver_source_rows(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    """Read each silver table's source rows. Only codes are needed, so values are not resolved."""
    cube_jobs = (age, income, labour)
    return {
        crime.NAME: read_figures(spark, data_dir).filter(
            has_complete_key(DEPARTMENT_YEAR_KEY)
        ),
        unemployment.NAME: read_quarter_cells(spark, data_dir),
        candidates.NAME: read_table(spark, data_dir, "election_results").filter(
            is_presidential()
        ),
        **{
            job.NAME: filter_valid_observations(
                read_requested_observations(spark, data_dir, job.REQUEST)
            )
            for job in cube_jobs
        },
    }


def _read_latest_labels(
    spark: SparkSession, data_dir: str, sheet_name: str
) -> DataFrame:
    records_df = promote_header(
        trim_footer(scan_sheet(spark, data_dir, [sheet_name]), FOOTER_RECORDS),
        HEADER_IDX,
        code_idx=column_index(CODE_HEADING),
        label_idx=column_index(LABEL_HEADING),
    )
    code = get("cells", "code_idx")
    label = get("cells", "label_idx")
    labels_df = records_df.filter(~is_blank(code) & ~is_blank(label)).select(
        zero_pad(code).alias("code"), label.alias("label"), *SHEET_RECENCY, "row_idx"
    )
    return last_per_key(labels_df, ["code"], [*SHEET_RECENCY, "row_idx"]).select(
        "code", "label"
    )
