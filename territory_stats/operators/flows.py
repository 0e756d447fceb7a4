"""Ecological regression: estimate source-to-target transition rates from area-level totals.

Each area's targets are modelled as a rate-weighted sum of its sources and fitted by least squares.
Rates are non-negative and sum to at most 1 per source; the remainder is unallocated. The solver
needs only a small cross-product matrix, aggregated from each task's partial sums.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat

from territory_stats.errors import ConvergenceError
from territory_stats.operators.moments import as_matrix, cross_products

MAX_STEPS = 5000
RELATIVE_GAP = 1e-8

_FIT_SCHEMA = "source_idx int, target_idx int, rate double"


def fit_flows(areas: DataFrame, group: Sequence[str], target_count: int) -> DataFrame:
    """Fit transition rates per group from the ``sources`` and ``targets`` array columns.

    Returns ``source_idx``, ``target_idx`` and ``rate`` for each group.
    """

    def fit_group(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        products = as_matrix(cells)
        rates = _solve_least_squares(products, len(products) - target_count)
        source_idx, target_idx = np.indices(rates.shape).reshape(2, -1)
        result_cols = {
            "source_idx": source_idx,
            "target_idx": target_idx,
            "rate": rates.ravel(),
        }
        return pd.DataFrame({**dict(zip(group, key)), **result_cols})

    schema = f"{areas.select(*group).schema.toDDL()}, {_FIT_SCHEMA}"
    products = cross_products(areas, group, concat("sources", "targets"))
    return products.groupBy(*group).applyInPandas(fit_group, schema)


def _solve_least_squares(products: np.ndarray, source_count: int) -> np.ndarray:
    """Solve constrained least squares using a log-barrier method with damped Newton steps.

    A single heavily weighted area doesn't slow convergence. On the central path, the optimality
    gap is at most the barrier weight times the number of constraints.
    """
    gram = products[:source_count, :source_count]
    cross = products[:source_count, source_count:]
    # A ridge term just above rounding error keeps the system solvable when sources are collinear.
    gram = gram + 1e-14 * np.diag(gram.diagonal())
    target_sum_squares = np.trace(products[source_count:, source_count:])
    identity = np.eye(cross.shape[1])
    rates = np.full(cross.shape, 1 / (len(identity) + 1))
    slack = rates[:, :1].copy()
    barrier_weight = scale = np.trace(products) or 1.0
    for _ in range(MAX_STEPS):
        gradient = (
            2 * (gram @ rates - cross) / barrier_weight - 1 / rates + 1 / slack
        ).ravel()
        hessian = np.kron(2 * gram / barrier_weight, identity) + np.diagflat(rates**-2)
        hessian += np.kron(np.diagflat(slack**-2), np.ones_like(identity))
        step = np.linalg.solve(hessian, -gradient)
        newton_decrement = np.sqrt(abs(gradient @ step))
        step = step.reshape(rates.shape) / (1 + newton_decrement)
        rates = rates + step
        slack = slack - step.sum(axis=1, keepdims=True)
        squared_error = max(
            target_sum_squares + np.vdot(rates, gram @ rates - 2 * cross), 0.0
        )
        if newton_decrement < 0.25:
            if (
                barrier_weight * (rates.size + slack.size)
                <= RELATIVE_GAP * squared_error + 1e-16 * scale
            ):
                return rates / np.maximum(rates.sum(axis=1, keepdims=True) + 1e-15, 1)
            barrier_weight /= 4
    raise ConvergenceError(f"The flows did not converge in {MAX_STEPS} steps")
