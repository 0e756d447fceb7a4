"""Helpers for comparing results with expected rows, reference SQL and brute-force results."""

from __future__ import annotations

import math
import os
import unicodedata
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from territory_stats import sql_specs
from territory_stats.storage.table import Table

SQL_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
    "array<int>": "INTEGER[]",
    "array<double>": "DOUBLE[]",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def run_reference_sql(data_dir: str, query_name: str) -> pd.DataFrame:
    """Run the named reference query in DuckDB and return its result."""
    with connect(data_dir) as connection:
        return connection.sql(sql_specs.build_query(query_name)).df()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query_name: str) -> int:
    """Assert that the schema and rows match the reference query, and return the row count."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql_specs.build_query(query_name))
        schema = [
            (name, SQL_TYPES.get(dtype, dtype.upper()))
            for name, dtype in actual_df.dtypes
        ]
        assert schema == list(zip(expected.columns, map(str, expected.types)))
        expected_rows = expected.fetchall()
    assert_rows_equal(actual_df, expected_rows)
    return len(expected_rows)


def assert_rows_equal(
    result: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding errors."""
    actual = result.collect() if isinstance(result, DataFrame) else result
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _approx_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _approx_equal(got: object, wanted: object) -> bool:
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_approx_equal, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def fold(text: str) -> str:
    """Lowercase the text and strip accents using Python's Unicode normalization."""
    decomposed = unicodedata.normalize("NFD", text.lower())
    combining_marks = [
        ord(char) for char in decomposed if unicodedata.category(char) == "Mn"
    ]
    return decomposed.translate(dict.fromkeys(combining_marks))


def one_edit_apart(left: str, right: str) -> bool:
    """Return whether the Levenshtein distance between two strings is exactly one."""
    prefix_length = len(os.path.commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left != right and (left[1:] in (right, right[1:]) or left == right[1:])


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> set[frozenset]:
    """Compute connected components by merging the node sets joined by each edge."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def read_in_file_order(table: Table) -> pa.Table:
    """Read a table with PyArrow, preserving the physical row order of its files."""
    [directory] = table.folders()
    return pa.concat_tables(map(pq.read_table, sorted(Path(directory).glob("part-*"))))
