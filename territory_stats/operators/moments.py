"""Distributed cross products of short vectors: the sufficient statistics for a linear model."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend

from territory_stats.functions.names import ColumnOrName, as_column


@dataclass(frozen=True)
class Covariance:
    """The count, mean and population covariance matrix of a set of vectors."""

    count: int
    means: np.ndarray
    matrix: np.ndarray


def cross_products(
    df: DataFrame, group_cols: Sequence[str], vector_col: ColumnOrName
) -> DataFrame:
    """Sum outer products per group, returning one row per matrix ``cell`` with its ``product``."""
    group_cols = list(group_cols)
    vectors = df.select(
        *group_cols, as_column(vector_col).cast("array<double>").alias("vector")
    )

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, group_pdf in (
                batch.groupby(group_cols) if group_cols else [((), batch)]
            ):
                matrix = np.stack(group_pdf["vector"])
                products = (matrix.T @ matrix).ravel()
                cells = {"cell": np.arange(products.size), "product": products}
                yield pd.DataFrame({**dict(zip(group_cols, key)), **cells})

    schema = (
        vectors.drop("vector").schema.add("cell", "integer").add("product", "double")
    )
    partial_sums = vectors.mapInPandas(compute_partial_sums, schema)
    return partial_sums.groupBy(*group_cols, "cell").agg(
        F.sum("product").alias("product")
    )


def as_matrix(cells: pd.DataFrame) -> np.ndarray:
    """Reshape one group's ``cross_products`` output into a square matrix."""
    width = math.isqrt(len(cells))
    return cells.sort_values("cell")["product"].to_numpy().reshape(width, width)


def covariance(df: DataFrame, vector_col: ColumnOrName) -> Covariance | None:
    """Return the count, mean and population covariance of the vectors, or None if ``df`` is empty.

    For numerical stability, the vectors should already be roughly centred.
    """
    cells = cross_products(df, [], array_prepend(as_column(vector_col), 1.0)).toPandas()
    if cells.empty:
        return None
    products = as_matrix(cells)
    count = products[0, 0]
    means = products[0, 1:] / count
    return Covariance(
        round(count), means, products[1:, 1:] / count - np.outer(means, means)
    )
