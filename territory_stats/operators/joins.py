"""Many-to-one joins that stay balanced when one key holds much of the data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    last,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from territory_stats.functions.folding import normalize_text
from territory_stats.functions.names import ColumnOrName
from territory_stats.operators.aggregates import last_per_key
from territory_stats.storage.scratch import cached, truncate_lineage

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_DIGEST = "_digest"
_DIGEST_ROW_BYTES = 16


@dataclass(frozen=True)
class Lookup:
    """Ordered entries (``entry_idx``, ``key``, ``label``) and the size of their document."""

    entries: DataFrame
    entry_count: int
    size_in_bytes: int

    def folded(self) -> DataFrame:
        """The entries that have a key, with that key folded as ``lookup_key``."""
        keyed = self.entries.filter(col("key").isNotNull())
        return keyed.withColumn("lookup_key", normalize_text("key"))

    def as_join_side(self, derived: DataFrame) -> DataFrame:
        """Mark a table no larger than the entries for broadcast, if their size allows it."""
        return (
            broadcast(derived) if self.size_in_bytes <= MAX_BROADCAST_BYTES else derived
        )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Compute and measure a table that is usually small, and mark it for broadcast if it is.

    Adaptive execution would find out too, but only after shuffling the join's large side.
    """
    rows = truncate_lineage(rows)
    size = rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(rows) if size <= MAX_BROADCAST_BYTES else rows


@contextmanager
def sieved_by_key(
    rows: DataFrame, wanted: DataFrame, key: Sequence[str]
) -> Iterator[DataFrame]:
    """All the rows of the keys in ``wanted`` and, if a 64-bit hash collides, those of another key.

    The two sides are compared by their hashes first. However large both are, ``rows`` is shuffled
    only if they have too many keys in common to broadcast. It is read twice.
    """
    hashed, asked = (
        side.withColumn(_DIGEST, xxhash64(*key)) for side in (rows, wanted)
    )
    shared = (
        hashed.select(_DIGEST)
        .distinct()
        .join(asked.select(_DIGEST).distinct(), _DIGEST)
    )
    with cached(shared):
        small = shared.count() * _DIGEST_ROW_BYTES <= MAX_BROADCAST_BYTES
        sieve = broadcast(shared) if small else shared
        yield hashed.join(sieve, _DIGEST, "left_semi").drop(_DIGEST)


def lookup_join(
    rows: DataFrame, lookup: Lookup, on: ColumnOrName, label: str
) -> DataFrame:
    """Add the label of the last entry whose key equals ``on`` but for case and accents.

    No row is added or dropped; without a match the label is null.
    """
    labels = last_per_key(lookup.folded(), ["lookup_key"], ["entry_idx"])
    labels = lookup.as_join_side(
        labels.select("lookup_key", "label").toDF("_folded", label)
    )
    keyed = rows.withColumn("_folded", normalize_text(on))
    return join_many_to_one(keyed, labels, ["_folded"]).drop("_folded")


def join_many_to_one(
    rows: DataFrame, per_key: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a table with one row per key. Null keys match each other.

    Adaptive execution splits a skewed partition only if both sides come straight from a shuffle,
    which an aggregate on the join key does not. Joining on the key packed into a struct gives
    ``per_key`` a shuffle of its own, so that it is broadcast if it turns out small and a hot key
    is split among tasks otherwise.
    """
    packed = "_packed_key"
    right = per_key.withColumn(packed, struct(*key)).drop(*key)
    return rows.withColumn(packed, struct(*key)).join(right, packed, how).drop(packed)


def with_group_totals(
    rows: DataFrame, key: Sequence[str], **totals: Column
) -> DataFrame:
    """Put each group's aggregates beside its rows, without gathering the group as a window would.

    ``rows`` is read twice, so it should be a scan, a checkpoint or the result of a shuffle.
    """
    per_key = rows.groupBy(*key).agg(
        *[total.alias(name) for name, total in totals.items()]
    )
    return join_many_to_one(rows, per_key, key)


def as_of_join(
    rows: DataFrame, history: DataFrame, key: Sequence[str], period: str
) -> DataFrame:
    """Add each measure's latest non-null value in ``history`` at or before the row's period.

    A key's periods pass through one window, so they should be calendar periods such as years.
    """
    measures = history.drop(*key, period).columns
    timeline = history.withColumn("_asks", lit(False)).unionByName(
        rows.withColumn("_asks", lit(True)), allowMissingColumns=True
    )
    so_far = (
        Window.partitionBy(*key)
        .orderBy(period, "_asks")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    known = {name: last(name, ignorenulls=True).over(so_far) for name in measures}
    return timeline.withColumns(known).filter("_asks").select(*rows.columns, *measures)
