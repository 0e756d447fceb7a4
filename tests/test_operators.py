"""Test DataFrame operators on small inputs and against brute-force implementations."""

from __future__ import annotations

from itertools import accumulate, combinations, product
from random import Random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from territory_stats.errors import InputError
from territory_stats.operators import (
    aggregates,
    columns,
    graphs,
    joins,
    neighbours,
    ordering,
    reshape,
    scans,
)
from territory_stats.operators.cubes import CubeRequest
from territory_stats.operators.flows import fit_flows
from territory_stats.operators.moments import covariance
from territory_stats.operators.scaling import standardise
from tests.comparing import assert_rows_equal, connected_components, one_edit_apart

NAN = float("nan")
CODES = ["30", "ZZ", "2B", "971", None, "2A", "29", "1002", "9" * 50, "007"]


def test_select_columns_reports_all_missing_columns(spark):
    df = spark.createDataFrame([], "Code string, n int")
    assert columns.select_columns(df, ["n", "code"]).columns == ["n", "code"]
    assert columns.drop_columns(df, ["n", "absent"]).columns == ["Code"]
    with pytest.raises(InputError, match="lacks the columns a, b"):
        columns.select_columns(df, ["a", "n", "b"])


def test_rename_columns_allows_swaps_and_rejects_collisions(spark):
    df = spark.createDataFrame([], "a int, b int")
    assert columns.rename_columns(df, {"a": "b", "b": "a"}).columns == ["b", "a"]
    with pytest.raises(ValueError, match="Several columns"):
        columns.rename_columns(df, {"a": "B"})


def test_fill_nulls_handles_string_and_numeric_columns(spark):
    df = spark.createDataFrame(
        [(None, None, NAN), ("a", 1, 2.0)], "t string, n int, x double"
    )
    assert_rows_equal(columns.fill_nulls(df), [("0", 0, 0.0), ("a", 1, 2.0)])


def test_grouping_skips_missing_keys_and_values(spark):
    data = [
        ("a", 1.0, 1.0),
        ("a", NAN, NAN),
        ("a", 2.0, 4.0),
        ("b", None, NAN),
        (None, 9.0, 9.0),
    ]
    data = spark.createDataFrame(data, "k string, x double, y double")
    totals_df = aggregates.group_aggregate(data, ["k"], sums=["x"], means=["y"])
    assert_rows_equal(totals_df, [("a", 3.0, 2.5), ("b", 0.0, None)])


def test_get_latest_rows_keeps_ties_and_last_per_key_deduplicates(spark):
    data = [("a", None, 0), ("a", 2, 1), ("a", 2, 2), ("a", 1, 3), ("b", None, 4)]
    data = spark.createDataFrame(data, "k string, t int, v int")
    assert_rows_equal(
        aggregates.get_latest_rows(data, ["k"], ["t"]).select("v"), [(1,), (2,), (4,)]
    )
    assert_rows_equal(
        aggregates.last_per_key(data, ["k"], ["t", "v"]).select("v"), [(2,), (4,)]
    )


@pytest.mark.parametrize("size", [1, joins.MAX_BROADCAST_BYTES + 1])
def test_lookup_join_preserves_rows_and_uses_last_entry_per_key(spark, size):
    entries = [
        (0, "Zoé", "first"),
        (1, "ZOE", "last"),
        (2, None, "keyless"),
        (3, "Cœur", "heart"),
    ]
    entries = spark.createDataFrame(entries, "entry_idx int, key string, label string")
    df = spark.createDataFrame([("zoë",), ("zoë",), ("Coeur",), (None,)], "name string")
    joined_df = joins.lookup_join(df, joins.Lookup(entries, 4, size), "name", "family")
    assert_rows_equal(
        joined_df, [("zoë", "last"), ("zoë", "last"), ("Coeur", None), (None, None)]
    )


def test_group_totals_treat_null_as_a_group(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), (None, 4), (None, 4)], "k string, v int"
    )
    totals_df = joins.with_group_totals(df, ["k"], total=F.sum("v"))
    assert_rows_equal(totals_df, [("a", 1, 3), ("a", 2, 3), (None, 4, 8), (None, 4, 8)])


def test_as_of_join_uses_latest_non_null_per_column_without_lookahead(spark):
    history = [("a", 1, 10, 11), ("a", 2, None, 21), ("a", 4, 40, 41)]
    history = spark.createDataFrame(history, "k string, t int, x int, y int")
    df = spark.createDataFrame(
        [("a", 0), ("a", 2), ("a", 3), ("b", 9)], "k string, t int"
    )
    assert_rows_equal(
        joins.as_of_join(df, history, ["k"], "t"),
        [
            ("a", 0, None, None),
            ("a", 2, 10, 21),
            ("a", 3, 10, 21),
            ("b", 9, None, None),
        ],
    )


def test_unpivot_reverses_dynamic_pivot(spark):
    cells = [(1, "a.b", 1.0), (1, "c", 2.0), (2, "c", 3.0)]
    long_df = spark.createDataFrame(cells, "k int, c string, v double")
    wide_df = reshape.pivot_unique(long_df, ["k"], "c", "v")
    assert wide_df.columns == ["k", "a.b", "c"]
    assert_rows_equal(
        reshape.unpivot_columns(wide_df, ["k"], "name", "v"), [*cells, (2, "a.b", None)]
    )


def test_duplicate_pivot_cell_raises_even_on_count(spark):
    cells_df = spark.createDataFrame([(1, "a", 1.0)] * 2, "k int, c string, v double")
    with pytest.raises(PySparkException, match="Repeated cell"):
        reshape.pivot_unique(cells_df, ["k"], "c", "v", {"a": "a"}).count()


def test_discover_columns_raises_above_column_limit(spark):
    with pytest.raises(InputError, match="more than"):
        reshape.discover_columns(spark.range(reshape.MAX_DISCOVERED_COLUMNS + 1))


def test_lexicographic_and_numeric_department_sort_orders(spark):
    df = spark.createDataFrame([(code,) for code in CODES], "code string")
    lexicographic_order = [
        row.code for row in ordering.sort_rows(df, ["code"]).collect()
    ]
    numeric_order = [
        row.code for row in ordering.sort_departments(df, "code").collect()
    ]
    assert lexicographic_order == [
        "007",
        "1002",
        "29",
        "2A",
        "2B",
        "30",
        "971",
        "9" * 50,
        "ZZ",
        None,
    ]
    assert numeric_order == [
        "007",
        "29",
        "30",
        "971",
        "2A",
        "2B",
        "1002",
        "9" * 50,
        "ZZ",
        None,
    ]


@pytest.mark.usefixtures("many_partitions")
def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(500).select((col("id") * 7 % 500).alias("v"))
    numbered_df = ordering.add_row_numbers(ordering.sort_rows(df, ["v"]), "n")
    assert_rows_equal(numbered_df, [(value, value + 1) for value in range(500)])


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("limit", [10, 10_000], ids=["sliced", "whole"])
def test_scan_groups_matches_reference_implementation(spark, monkeypatch, limit):
    monkeypatch.setattr(scans, "MAX_WINDOW_ROWS", limit)
    rng, data, expected = Random(0), [], []
    for group, size in [("hot", 200), (None, 40), ("one", 1), ("few", 5)]:
        xs = [rng.randrange(-50, 50) for _ in range(size)]
        ys = [None, *(rng.choice([None, "a", "b"]) for _ in range(size)), None]
        for t, (running_sum, running_min) in enumerate(
            zip(accumulate(xs), accumulate(xs, min))
        ):
            data.append((group, t, xs[t], ys[t + 1]))
            expected.append(
                (*data[-1], running_min, running_sum, sum(xs), ys[t], ys[t + 2])
            )
    data = spark.createDataFrame(
        rng.sample(data, len(data)), "g string, t int, x int, y string"
    )
    assert_rows_equal(
        scans.scan_groups(data, ["g"], ["t"], ["x"], ["x"], ["y"]), expected
    )


def test_standardise_preserves_nulls_and_maps_constants_to_zero(spark):
    data = [("a", 1.0, 0.1), ("a", 3.0, 0.1), ("a", None, 0.1), ("b", 7.0, 0.1)]
    data = spark.createDataFrame(data, "g string, x double, c double")
    assert_rows_equal(
        standardise(data, ["x", "c"], within=["g"]),
        [("a", -1.0, 0.0), ("a", 1.0, 0.0), ("a", None, 0.0), ("b", 0.0, 0.0)],
    )


def test_covariance_matches_numpy(spark):
    vectors = np.random.default_rng(0).normal(size=(50, 3))
    moments = covariance(
        spark.createDataFrame(zip(vectors.tolist()), "v array<double>"), "v"
    )
    assert moments.count == 50
    assert np.allclose(moments.means, vectors.mean(axis=0))
    assert np.allclose(moments.matrix, np.cov(vectors.T, bias=True))


@pytest.mark.parametrize("largest_area", [1, 10_000])
def test_flows_recover_exact_rates(spark, largest_area):
    rates = np.array([[1.0, 0.0], [0.2, 0.5], [0.0, 0.0], [0.6, 0.4]])
    sources = np.random.default_rng(0).uniform(0, 500, size=(60, 4))
    sources[0] *= largest_area
    areas = [("g", row.tolist(), (row @ rates).tolist()) for row in sources]
    areas = spark.createDataFrame(
        areas, "g string, sources array<double>, targets array<double>"
    )
    fitted = fit_flows(areas, ["g"], 2).orderBy("source_idx", "target_idx").toPandas()
    assert np.allclose(fitted["rate"], rates.ravel(), atol=1e-7 * largest_area)


def test_flows_stay_feasible_with_fewer_areas_than_sources(spark):
    rng = np.random.default_rng(0)
    sources = rng.integers(1, 500, size=(20, 6)).astype(float)
    areas = [
        (idx, row, [row[0], sum(row[1:])]) for idx, row in enumerate(sources.tolist())
    ]
    areas = spark.createDataFrame(
        areas, "g int, sources array<double>, targets array<double>"
    )
    fitted = (
        fit_flows(areas, ["g"], 2).orderBy("g", "source_idx", "target_idx").toPandas()
    )
    rates = fitted["rate"].to_numpy().reshape(20, 6, 2)
    assert (rates >= 0).all() and (rates.sum(axis=2) <= 1).all()
    assert np.allclose((sources * rates[:, :, 0]).sum(axis=1), sources[:, 0], atol=1e-3)


def test_long_shuffled_chain_is_one_connected_component(spark):
    chain = Random(0).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), (300, 301), (301, 300), (400, 400)]
    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "node int, parent int")
    )
    assert_rows_equal(
        components_df, [*((node, 0) for node in range(1, 200)), (301, 300)]
    )


def test_one_edit_edges_yield_same_components_as_pairwise_comparison(spark):
    words = [
        "".join(word) for size in range(7) for word in product("aœ😀", repeat=size)
    ]
    words = Random(0).sample(words, 120)
    words_df = spark.createDataFrame(
        [("g", word) for word in words], "g string, text string"
    )
    edges = (
        graphs.build_one_edit_edges(words_df, ["g"], "text")
        .select("node", "parent")
        .collect()
    )
    pairs = [pair for pair in combinations(words, 2) if one_edit_apart(*pair)]
    assert all(one_edit_apart(*edge) for edge in edges)
    assert connected_components(words, edges) == connected_components(words, pairs)


@pytest.mark.parametrize("size", [0, 1, 4, 900])
def test_nearest_neighbours_are_exact_with_duplicates_and_ties(
    spark, monkeypatch, size
):
    monkeypatch.setattr(neighbours, "CELL_POINTS", 32)
    monkeypatch.setattr(neighbours, "BLOCK_POINTS", 4)
    vectors = np.random.default_rng(0).normal(size=(size, 3))
    vectors[::3] = 0.25
    vectors[1::3] = vectors[1::3].round()
    ids = [f"{idx:04d}" for idx in range(size)]
    expected = []
    for point_id, vector in zip(ids, vectors):
        ranked = sorted(zip(np.linalg.norm(vectors - vector, axis=1).tolist(), ids))
        nearest = [
            (other_id, distance)
            for distance, other_id in ranked
            if other_id != point_id
        ][:5]
        expected += [
            (point_id, *neighbour, rank)
            for rank, neighbour in enumerate(nearest, start=1)
        ]
    points_df = spark.createDataFrame(
        zip(ids, vectors.tolist()), "id string, vector array<double>"
    )
    assert_rows_equal(neighbours.find_nearest_neighbours(points_df, 5), expected)


def test_cube_request_parses_query_string_or_url():
    expected = CubeRequest("DS_A", {"SEX": ["F", "M"], "GEO": ["DEP"]})
    assert CubeRequest.parse("DS_A?SEX=F&GEO=DEP&SEX=M") == expected
    assert (
        CubeRequest.parse("https://example.org/data/DS_A?SEX=F&SEX=M&GEO=DEP")
        == expected
    )
