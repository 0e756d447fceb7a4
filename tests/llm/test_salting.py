"""Tests for salted joins on skewed keys."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from territory_stats.llm import salting
from tests.comparing import assert_rows_equal


@pytest.fixture
def sides(spark, monkeypatch):
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 10)
    join_key = when(col("id") < 600, 0).when(col("id") < 690, col("id"))
    labels = [(0, "a"), (0, "b"), (600, "c"), (600, "c"), (999, "d"), (None, "e")]
    skewed_df = spark.range(700).select(join_key.alias("key"), "id")
    return skewed_df, spark.createDataFrame(labels, "key long, label string")


def test_salted_join_matches_unsalted_join(sides):
    skewed_df, labels_df = sides
    assert_rows_equal(
        salting.salted_join(skewed_df, labels_df, "key"),
        skewed_df.join(labels_df, "key").collect(),
    )
    assert salting.salted_join(skewed_df.limit(0), labels_df, "key").isEmpty()


@pytest.mark.usefixtures("at_scale")
def test_hot_key_is_spread_across_partitions(sides):
    joined_df = salting.salted_join(*sides, "key").withColumn(
        "task", spark_partition_id()
    )
    rows_per_partition = joined_df.toPandas().query("key == 0")["task"].value_counts()
    assert rows_per_partition.sum() == 1200
    assert rows_per_partition.max() <= 600
