"""Incremental batch merges and upserts into stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from territory_stats.operators.aggregates import last_per_key
from territory_stats.operators.joins import broadcast_if_small
from territory_stats.storage.table import STORED, Table

DEFAULT_BATCHES = 3


def merge_in_batches(
    table: Table,
    source_df: DataFrame,
    id_column: str,
    merge_fn: Callable[[DataFrame], object],
    num_batches: int = DEFAULT_BATCHES,
) -> None:
    """Call ``merge_fn`` on the unprocessed source rows, in batches of similar size.

    Processed IDs are stored alongside the table, so late rows with lower IDs are still picked up.
    IDs are recorded after their batch is merged, so an interrupted run may replay a batch and
    ``merge_fn`` must be idempotent.
    """
    processed_ids_table = Table(table.spark, f"{table.path}/absorbed")
    id_expr = col(id_column)
    new_ids_df = source_df.select(id_column).distinct()
    if processed_ids_table.exists:
        new_ids_df = broadcast_if_small(
            new_ids_df.join(processed_ids_table.read(), id_column, "left_anti")
        )
        source_df = source_df.join(new_ids_df, id_column, "left_semi")

    quantiles = percentile_approx(
        id_expr, [i / num_batches for i in range(1, num_batches + 1)]
    )
    start_id, boundaries, max_id = new_ids_df.agg(
        F.min(id_expr), quantiles, F.max(id_expr)
    ).first()
    if max_id is None:
        if not table.exists:
            merge_fn(source_df)
        return
    for end_id in sorted(
        {min(boundary, max_id) for boundary in boundaries[:-1]} | {max_id}
    ):
        merge_fn(source_df.filter(id_expr.between(start_id, end_id)))
        processed_ids_table.append(new_ids_df.filter(id_expr.between(start_id, end_id)))
        start_id = end_id + 1


def upsert_latest(
    table: Table,
    source_df: DataFrame,
    recency_columns: Sequence[str],
    watermark: int | None = None,
) -> Table:
    """Upsert source rows (one per key), replacing a stored row only if the source row is newer."""
    if not table.exists:
        return table.replace(source_df, watermark)
    return table.merge(
        source_df, partial(last_per_key, order=[*recency_columns, STORED]), watermark
    )
