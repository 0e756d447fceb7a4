"""Best-fit packing of documents into training sequences of several allowed lengths."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
)

from territory_stats.llm.corpus import KEY, materialize
from territory_stats.operators.ordering import add_row_numbers


def compute_training_costs(
    lengths: Sequence[int] = (256, 512, 1024, 2048, 4096, 8192),
    overhead: float = 128,
    attention_parity: float = 32768,
) -> dict[int, float]:
    """Return each sequence length's cost in tokens: fixed overhead, length and quadratic attention.

    The attention cost equals the linear cost at ``attention_parity`` tokens.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_sequences(
    token_counts: DataFrame,
    costs: Mapping[int, float] | None = None,
    lane_pieces: int = 50_000,
) -> DataFrame:
    """Assign every token of the documents (``KEY``, ``n_tokens``) to exactly one sequence.

    The keys of ``costs`` are the allowed lengths. Only documents over the maximum length are split,
    into full sequences and a remainder. The result has one row per ``piece``: ``doc_id``,
    ``token_start`` in the document, ``n_tokens``, ``sequence_id``, ``sequence_offset``,
    ``sequence_length`` and ``sequence_tokens``. Duplicate rows are each packed, and rows with no
    tokens produce no pieces.

    Pieces are sorted by length and distributed round-robin into lanes: groups of at most
    ``lane_pieces`` that are packed in parallel. Every lane gets the same length distribution and
    wastes about one sequence compared with a single global packing.
    """
    costs = dict(compute_training_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError("costs must name at least one length, and only positive ones")
    max_length = max(costs)
    n_tokens = col("n_tokens").cast("long")
    token_start = col("piece") * max_length
    pieces = materialize(
        token_counts.filter(n_tokens > 0)
        .withColumn(
            "piece", explode(F.sequence(lit(0), floor((n_tokens - 1) / max_length)))
        )
        .select(
            *KEY,
            "piece",
            least(n_tokens - token_start, lit(max_length)).alias("n_tokens"),
        )
        .withColumn("serial", monotonically_increasing_id())
    )
    num_lanes = max(1, math.ceil(pieces.count() / lane_pieces))
    ranked = add_row_numbers(
        pieces.orderBy(desc("n_tokens"), *KEY, "piece", "serial"), "rank"
    )

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("rank")
        placements, bin_totals = pack_best_fit(lane["n_tokens"].to_pylist(), costs)
        lengths = [_find_cheapest_length(total, costs) for total in bin_totals]
        lane_id = lane["lane"][0].as_py()
        placement_data = {
            "sequence_id": [
                lane_id + num_lanes * sequence for sequence, _ in placements
            ],
            "sequence_offset": [offset for _, offset in placements],
            "sequence_length": [lengths[sequence] for sequence, _ in placements],
            "sequence_tokens": [bin_totals[sequence] for sequence, _ in placements],
        }
        return pa.table(
            {name: lane[name] for name in ("doc_id", "piece", "n_tokens")}
            | placement_data
        )

    placement_columns = [
        "sequence_id",
        "sequence_offset",
        "sequence_length",
        "sequence_tokens",
    ]
    schema = ", ".join(
        f"{name} long" for name in ["doc_id", "piece", "n_tokens", *placement_columns]
    )
    partitioned = ranked.withColumn("lane", col("rank") % num_lanes).repartition(
        num_lanes, "lane"
    )
    packed = partitioned.groupBy("lane").applyInArrow(pack_lane, schema)
    return packed.select(
        "doc_id",
        "piece",
        token_start.alias("token_start"),
        "n_tokens",
        *placement_columns,
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[tuple[int, int]], list[int]]:
    """Return each piece's (bin, offset) and each bin's token count, given descending ``sizes``.

    A piece goes into the bin with the least remaining capacity that fits it. If none fits, a new
    bin is opened with the length that costs least per token, counting only tokens not yet packed.
    """
    placements, bin_totals, remaining_tokens = [], [], sum(sizes)
    open_bins: list[tuple[int, int]] = []
    for size in sizes:
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_capacity, bin_id = open_bins.pop(best_fit_index)
        else:
            candidate_lengths = [length for length in sorted(costs) if length >= size]
            free_capacity = min(
                candidate_lengths,
                key=lambda length: costs[length] / min(length, remaining_tokens),
            )
            bin_id = len(bin_totals)
            bin_totals.append(0)
        placements.append((bin_id, bin_totals[bin_id]))
        bin_totals[bin_id] += size
        remaining_tokens -= size
        if free_capacity > size:
            insort(open_bins, (free_capacity - size, bin_id))
    return placements, bin_totals


def _find_cheapest_length(n_tokens: int, costs: Mapping[int, float]) -> int:
    return min((cost, length) for length, cost in costs.items() if length >= n_tokens)[
        1
    ]
