"""Running aggregates and lag/lead values over ordered groups of any size.

A window processes each group in a single task. If any group is too large for that, the rows are
range-partitioned into slices instead. Windows run within each slice, and one summary row per slice
carries aggregates and boundary values across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from territory_stats.operators.joins import join_many_to_one
from territory_stats.storage.scratch import truncate_lineage

MAX_WINDOW_ROWS = 500_000

_SLICE = "_slice"
_CARRY = "_carry"


def fits_in_windows(rows: DataFrame, group: Sequence[str]) -> bool:
    """Return whether every group is small enough for a single task."""
    return rows.groupBy(*group).count().filter(col("count") > MAX_WINDOW_ROWS).isEmpty()


def scan_groups(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    sums: Sequence[str] = (),
    minima: Sequence[str] = (),
    neighbours: Sequence[str] = (),
    fits: bool | None = None,
) -> DataFrame:
    """Add window columns per group in ascending ``order``, which must be unique within a group.

    Each non-null column ``x`` in ``sums`` adds ``running_x``, which includes the current row, and
    ``total_x``. ``minima`` adds the running minimum ``least_x``, and ``neighbours`` adds
    ``previous_x`` and ``next_x``. ``fits`` accepts a precomputed result of ``fits_in_windows``.
    """
    scan = _GroupScan(order, sums, minima, neighbours)
    if not fits:
        rows = truncate_lineage(rows)
    if fits or (fits is None and fits_in_windows(rows, group)):
        return rows.withColumns(scan.within(group)).withColumns(scan.unwrapped())

    # Range boundaries are sampled, so checkpoint to keep the summaries consistent with the slices.
    sliced_df = rows.repartitionByRange(*group, *order).withColumn(
        _SLICE, spark_partition_id()
    )
    sliced_df = truncate_lineage(sliced_df)
    slice_key = [*group, _SLICE]
    # Only groups spanning a boundary have a carry, so this broadcasts at most two rows per slice.
    carries = broadcast(scan.carries(sliced_df, group))
    return (
        join_many_to_one(
            sliced_df.withColumns(scan.within(slice_key)), carries, slice_key
        )
        .withColumns(scan.with_carry())
        .withColumns(scan.unwrapped())
        .drop(_SLICE, _CARRY)
    )


@dataclass(frozen=True)
class _GroupScan:
    order: Sequence[str]
    sums: Sequence[str]
    minima: Sequence[str]
    neighbours: Sequence[str]

    def within(self, part: Sequence[str]) -> dict[str, Column]:
        """Build the window expressions, partitioned by ``part``.

        Lag and lead values are wrapped in a struct to distinguish a null value from a missing row.
        """
        window = Window.partitionBy(*part).orderBy(*self.order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        columns = {
            f"least_{name}": F.min(name).over(running_window) for name in self.minima
        }
        for name in self.sums:
            columns[f"running_{name}"] = F.sum(name).over(running_window)
            columns[f"total_{name}"] = F.sum(name).over(full_window)
        for name in self.neighbours:
            columns[f"previous_{name}"] = lag(struct(name)).over(window)
            columns[f"next_{name}"] = lead(struct(name)).over(window)
        return columns

    def carries(self, sliced_df: DataFrame, group: Sequence[str]) -> DataFrame:
        """Compute the aggregates and boundary values each slice needs from its group's others."""
        sort_key = struct(*self.order)
        window = Window.partitionBy(*group).orderBy(_SLICE)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        fields = {
            f"least_{name}": F.min(F.min(name)).over(preceding_window)
            for name in self.minima
        }
        for name in self.sums:
            fields[f"running_{name}"] = F.sum(F.sum(name)).over(preceding_window)
            fields[f"total_{name}"] = F.sum(F.sum(name)).over(full_window)
        for name in self.neighbours:
            fields[f"previous_{name}"] = lag(max_by(struct(name), sort_key)).over(
                window
            )
            fields[f"next_{name}"] = lead(min_by(struct(name), sort_key)).over(window)
        summaries = sliced_df.groupBy(*group, _SLICE).agg(
            struct(*[field.alias(name) for name, field in fields.items()]).alias(
                _CARRY
            ),
            count(_SLICE).over(full_window).alias("_slices"),
        )
        return summaries.filter(col("_slices") > 1).drop("_slices")

    def with_carry(self) -> dict[str, Column]:
        carry = col(_CARRY)
        columns = {}
        for name in self.minima:
            columns[f"least_{name}"] = least(f"least_{name}", carry[f"least_{name}"])
        for name in self.sums:
            preceding_sum = coalesce(carry[f"running_{name}"], lit(0))
            columns[f"running_{name}"] = preceding_sum + col(f"running_{name}")
            columns[f"total_{name}"] = coalesce(carry[f"total_{name}"], f"total_{name}")
        for column in self.unwrapped():
            columns[column] = coalesce(column, carry[column])
        return columns

    def unwrapped(self) -> dict[str, Column]:
        return {
            f"{prefix}_{name}": col(f"{prefix}_{name}")[name]
            for name in self.neighbours
            for prefix in ("previous", "next")
        }
