"""Clean all six raw tables and audit the outcome of every raw row.

A row's outcome (the ``fate`` column) is the first that applies: 'filtered' if the job excludes it,
'invalid' if it has no valid key, 'superseded' if newer data overrides all its values, 'repeated' if
its cell is duplicated within its page, and otherwise 'used', even if it has no numeric value.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, size, struct, when

from territory_stats.concurrency import run_concurrently
from territory_stats.operators.aggregates import has_complete_key
from territory_stats.operators.cubes import CubeRequest, flatten_observations
from territory_stats.operators.joins import Lookup, with_group_totals
from territory_stats.operators.reshape import union_tables
from territory_stats.operators.sheets import explode_sheets
from territory_stats.plans.ballots import is_presidential
from territory_stats.plans.keys import DEPARTMENT_YEAR_KEY, PAGE_RECENCY, SHEET_RECENCY
from territory_stats.plans.silver import (
    age,
    candidates,
    crime,
    income,
    labour,
    unemployment,
)
from territory_stats.plans.silver.cube_cells import (
    matches_request,
    select_flat_observations,
)
from territory_stats.plans.silver.sheet_cells import (
    DEPARTMENT_QUARTER_KEY,
    DEPARTMENT_SHEET,
    FOOTER_RECORDS,
    HEADER_IDX,
    explode_quarter_cells,
)
from territory_stats.sources.cubes import explode_observations, read_pages
from territory_stats.sources.metadata import (
    FAMILIES,
    STATUSES,
    DataDictionary,
    read_settings,
    scan_lookup,
)
from territory_stats.sources.sheets import as_sheets, scan_sheet
from territory_stats.sources.tables import read_table, create_small_dataframe
from territory_stats.storage.publishing import TablePlan, publish
from territory_stats.storage.scratch import cached, resolve_output_dir

NAME = "raw_to_silver_audit"


@dataclass(frozen=True)
class RawTables:
    """Caller-supplied raw inputs. One flat cube with a ``dataset`` column can serve as all three."""

    figures: DataFrame
    sheets: DataFrame
    age_cube: DataFrame
    income_cube: DataFrame
    labour_cube: DataFrame
    results: DataFrame


def raw_to_silver_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    families: str | None = None,
    statuses: str | None = None,
    dictionary: DataDictionary | str = crime.DICTIONARY_FILE,
    election_dictionary: DataDictionary | str = "election_results.json",
    sheet_name: str = DEPARTMENT_SHEET,
) -> DataFrame:
    """Publish the six silver tables, and count each job's raw rows by outcome.

    Lookups and dictionaries are given as document names in the data directory, or as paths.
    """
    requests = [job.REQUEST for job in (age, income, labour)]
    fields = sorted(
        {"TIME_PERIOD", "AGE"}.union(*(request.filters for request in requests))
    )
    pages = read_pages(spark, data_dir, [request.dataset for request in requests])
    crime_df = read_table(spark, data_dir, "crime_stats")
    results = read_table(spark, data_dir, "election_results")
    with (
        cached(
            flatten_observations(explode_observations(pages, fields), fields)
        ) as cubes,
        cached(scan_sheet(spark, data_dir, [sheet_name])) as sheets,
    ):
        return clean_and_audit(
            RawTables(crime_df, sheets, cubes, cubes, cubes, results),
            scan_lookup(spark, data_dir, FAMILIES, families),
            scan_lookup(spark, data_dir, STATUSES, statuses),
            output_dir,
            read_settings(spark, data_dir, dictionary),
            read_settings(spark, data_dir, election_dictionary),
            sheet_name,
        )


def clean_and_audit(
    raw: RawTables,
    families: Lookup | str,
    statuses: Lookup | str,
    output_dir: str | None = None,
    dictionary: DataDictionary | str | None = None,
    election_dictionary: DataDictionary | str | None = None,
    sheet_name: str = DEPARTMENT_SHEET,
) -> DataFrame:
    """Reconcile outcome counts with raw row counts, then publish the cleaned tables and audit."""
    spark = raw.figures.sparkSession
    sheets = as_sheets(raw.sheets, sheet_name)
    tables = {
        crime.NAME: crime.clean_crime(raw.figures, dictionary),
        unemployment.NAME: unemployment.clean_unemployment(sheets, sheet_name),
        age.NAME: age.clean_age_structure(raw.age_cube),
        income.NAME: income.clean_income(raw.income_cube),
        labour.NAME: labour.clean_labour_status(raw.labour_cube, statuses),
        candidates.NAME: candidates.clean_candidates(
            raw.results, families, election_dictionary
        ),
    }
    audits = {
        crime.NAME: (raw.figures, _count_crime_outcomes(raw.figures)),
        unemployment.NAME: (explode_sheets(sheets), _count_sheet_outcomes(sheets)),
        age.NAME: _audit_cube(raw.age_cube, age.REQUEST, ["AGE"], age.BANDS),
        income.NAME: _audit_cube(raw.income_cube, income.REQUEST),
        labour.NAME: _audit_cube(
            raw.labour_cube, labour.REQUEST, labour.FIELDS, labour.BANDS
        ),
        candidates.NAME: (raw.results, _count_election_row_outcomes(raw.results)),
    }
    counts = run_concurrently(
        spark,
        [partial(_reconcile_row_counts, job, *dfs) for job, dfs in audits.items()],
    )
    audit_rows = [row for job_counts in counts for row in job_counts]
    tables[NAME] = create_small_dataframe(
        spark, audit_rows, "job_name string, fate string, raw_rows bigint"
    )
    output_root = resolve_output_dir(spark, output_dir)
    write_tasks = [
        partial(publish, TablePlan(name, df), output_root)
        for name, df in tables.items()
    ]
    return run_concurrently(spark, write_tasks)[-1].read()


def _reconcile_row_counts(
    job: str, raw_rows: DataFrame, fates: DataFrame
) -> list[tuple[str, str, int]]:
    counts = dict(fates.groupBy("fate").agg(F.sum("count")).collect())
    if sum(counts.values()) != (total := raw_rows.count()):
        raise RuntimeError(
            f"The fates {counts} of {job} don't add up to its {total} raw rows"
        )
    return [(job, *outcome_count) for outcome_count in sorted(counts.items())]


def _count_by_outcome(df: DataFrame, outcome: Column) -> DataFrame:
    return df.groupBy(outcome.alias("fate")).count()


def _count_crime_outcomes(crime_df: DataFrame) -> DataFrame:
    return _count_by_outcome(
        crime_df,
        when(has_complete_key(DEPARTMENT_YEAR_KEY), "used").otherwise("invalid"),
    )


def _count_election_row_outcomes(results: DataFrame) -> DataFrame:
    matches_round = col("id_election").rlike(candidates.PRESIDENTIAL_ROUND_PATTERN)
    outcome = (
        when(is_presidential(), "used")
        .when(matches_round, "invalid")
        .otherwise("filtered")
    )
    return results.groupBy("id_election").count().withColumn("fate", outcome)


def _count_sheet_outcomes(sheets: DataFrame) -> DataFrame:
    record_key = ["sheet_id", "row_idx"]
    recency = struct(*SHEET_RECENCY)
    cells = with_group_totals(
        explode_quarter_cells(sheets), DEPARTMENT_QUARTER_KEY, newest=F.max(recency)
    )
    valid_df = cells.groupBy(*record_key).agg(
        bool_or(recency == col("newest")).alias("decides")
    )
    grid_df = explode_sheets(
        sheets.withColumn("footer_idx", size("records") - FOOTER_RECORDS)
    )
    outcome = (
        when(~col("row_idx").between(HEADER_IDX + 1, col("footer_idx") - 1), "filtered")
        .when(isnull("decides"), "invalid")
        .when(col("decides"), "used")
        .otherwise("superseded")
    )
    return _count_by_outcome(grid_df.join(valid_df, record_key, "left"), outcome)


def _audit_cube(
    cube: DataFrame,
    request: CubeRequest,
    fields: Sequence[str] = (),
    bands: Iterable[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return a cube job's raw rows and outcome counts. Only jobs with age ``bands`` reject duplicates."""
    if "dataset" in cube.columns:
        cube = cube.filter(col("dataset") == request.dataset)
    if bands:
        request = request.with_filters(AGE=list(bands))
    cell_key = [*DEPARTMENT_YEAR_KEY, *fields]
    recency = struct(*PAGE_RECENCY)
    cell_counts = (
        select_flat_observations(cube, request, fields)
        .groupBy(*cell_key, *PAGE_RECENCY)
        .count()
    )
    outcome = (
        when(isnull("annee"), "invalid")
        .when(recency != col("newest"), "superseded")
        .when(lit(bool(bands)) & (col("count") > 1), "repeated")
        .otherwise("used")
    )
    matched_counts = with_group_totals(
        cell_counts, cell_key, newest=F.max(recency)
    ).withColumn("fate", outcome)
    filtered_counts = _count_by_outcome(
        cube.filter(~matches_request(cube, request)), lit("filtered")
    )
    return cube, union_tables([filtered_counts, matched_counts.select("fate", "count")])
