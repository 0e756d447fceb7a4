"""Near-duplicate clustering with min-max hash LSH and exact Jaccard verification.

Any two similar members of a bucket end up in the same component, but few candidate pairs are
generated. Identical shingle sets are collapsed into one node. Each node is first compared only with
the most central node in its buckets, which links most duplicates regardless of cluster size. Only
nodes in buckets that still span several components move on to an exact prefix filter, which avoids
comparing documents that merely share a common passage or are distant variants of one original.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from territory_stats.llm.batches import map_texts
from territory_stats.llm.corpus import (
    KEY,
    apply_join_hint,
    filter_by_verdicts,
    select_keyed_texts,
    row_precedence,
    materialize,
)
from territory_stats.llm.minmax import MinMaxBands, build_shingle_sets
from territory_stats.llm.salting import salted_join
from territory_stats.operators.graphs import connected_components
from territory_stats.operators.joins import join_many_to_one, with_group_totals

FIRST_PIVOTS, PIVOT_GROWTH = 16, 8


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    rows_per_band: int = 5,
    false_negative_rate: float = 3e-6,
) -> DataFrame:
    """Return ``KEY``, ``n_shingles``, ``component_id``, ``component_size`` and ``kept`` per row.

    Rows are linked if the Jaccard similarity of their shingle sets is at least ``threshold``. LSH
    misses a pair exactly at the threshold with probability ``false_negative_rate``, and more
    similar pairs far less often. A component is identified by its smallest document id, and exactly
    one row with that id is kept. Rows with no words are never linked, even to exact duplicates.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    sketch_fn = partial(
        _compute_sketches,
        MinMaxBands(threshold, rows_per_band, false_negative_rate),
        shingle_words,
    )
    sketch_schema = "n_shingles long, fingerprint binary, buckets array<long>"
    rows = map_texts(select_keyed_texts(docs), sketch_fn, sketch_schema)
    rows = materialize(rows.withColumn("serial", monotonically_increasing_id()))

    by_fingerprint = rows.filter("n_shingles > 0").groupBy("fingerprint")
    nodes = by_fingerprint.agg(
        F.min(row_precedence()).alias("first"), count("*").alias("copies")
    )
    nodes = materialize(nodes.withColumn("node", col("first.serial")))
    members = materialize(_find_shared_buckets(rows, nodes))
    sets = materialize(
        _build_node_shingle_sets(
            docs, nodes.join(members, "node", "left_semi"), shingle_words
        )
    )
    parents = _find_components(
        members, sets, Fraction(threshold).limit_denominator(10_000)
    )

    components = with_group_totals(
        materialize(_with_component(nodes, parents)),
        ["component"],
        winner=F.min("first"),
        component_size=F.sum("copies"),
    )
    components = components.select("fingerprint", "winner", "component_size")
    canonical_row = coalesce("winner", row_precedence())
    return join_many_to_one(rows, components, ["fingerprint"]).select(
        *KEY,
        "n_shingles",
        canonical_row["doc_id"].alias("component_id"),
        coalesce("component_size", lit(1)).alias("component_size"),
        (canonical_row["serial"] == col("serial")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Keep one row per component, as selected by ``find_near_duplicates``."""
    return filter_by_verdicts(
        docs,
        materialize(find_near_duplicates(docs, threshold).filter("component_size > 1")),
    )


def _compute_sketches(
    bands: MinMaxBands, shingle_words: int, texts: list[bytes]
) -> list[list]:
    sets = build_shingle_sets(texts, shingle_words)
    return [list(map(fn, sets)) for fn in (len, xxhash.xxh3_128_digest, bands.keys)]


def _find_shared_buckets(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each ``node`` and its set ``size`` per ``bucket`` with 2+ members (``crowd``)."""
    sketches = rows.withColumnsRenamed({"serial": "node", "n_shingles": "size"})
    members = sketches.join(
        apply_join_hint(nodes.select("node")), "node", "left_semi"
    ).select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        members.groupBy("bucket").agg(count("*").alias("crowd")).filter("crowd > 1")
    )
    return members.join(shared_buckets.hint("shuffle_hash"), "bucket")


def _build_node_shingle_sets(
    docs: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    node_keys = apply_join_hint(nodes.select("first.doc_id", "first.text_hash", "node"))
    texts = join_many_to_one(select_keyed_texts(docs), node_keys, KEY, "inner").select(
        "node", "text"
    )
    return map_texts(
        texts.dropDuplicates(["node"]),
        lambda batch: [build_shingle_sets(batch, shingle_words)],
        "shingles array<long>",
    )


def _find_components(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Map each non-root ``node`` to the root (``parent``) of its connected component."""
    parents = _find_roots(_confirm(_pair_with_central_nodes(members), sets, threshold))
    members = materialize(_with_component(members.select("bucket", "node"), parents))
    mixed_buckets = members.groupBy("bucket").agg(_spans_components()).filter("mixed")
    unresolved_nodes = (
        join_many_to_one(members, mixed_buckets, ["bucket"], "left_semi")
        .drop("bucket")
        .distinct()
    )
    sets = materialize(sets.join(apply_join_hint(unresolved_nodes), "node"))
    return _link_within_buckets(
        _build_prefix_buckets(sets, threshold),
        sets.drop("component"),
        parents,
        threshold,
    )


def _link_within_buckets(
    members: DataFrame, sets: DataFrame, parents: DataFrame, threshold: Fraction
) -> DataFrame:
    """Merge all components connected by a similar pair within a bucket.

    Each iteration compares a bucket's pivot nodes with all its members from other components, then
    removes the pivots. The pivot count starts small, because one edge between two components makes
    their other pairs redundant, and grows until every bucket is resolved.
    """
    num_pivots = FIRST_PIVOTS
    while True:
        members = materialize(
            _choose_pivots(materialize(_with_component(members, parents)), num_pivots)
        )
        edges = _confirm(_build_pivot_pairs(members, threshold), sets, threshold)
        if not edges.isEmpty():
            parents = _merge_components(parents, edges)
        if members.filter("outsider AND NOT is_pivot").isEmpty():
            return parents
        members = members.filter("NOT is_pivot").select(
            "bucket", "node", "size", "reach"
        )
        num_pivots *= PIVOT_GROWTH


def _pair_with_central_nodes(members: DataFrame) -> DataFrame:
    """Pair each node with the most central node in its buckets, excluding self-pairs.

    Centrality is the total size of a node's buckets. Among edited copies, the most central node is
    the original, which is closer to each copy than they are to one another. A parent always
    outranks its child, so the pairs form a forest.
    """
    centrality = struct(F.sum("crowd").alias("met"), "node").alias("rank")
    ranked = materialize(
        join_many_to_one(members, members.groupBy("node").agg(centrality), ["node"])
    )
    with_hubs = with_group_totals(ranked, ["bucket"], hub=F.max("rank"))
    pairs = with_hubs.groupBy("node").agg(F.max("hub")["node"].alias("parent"))
    return materialize(pairs.filter("node != parent"))


def _find_roots(forest: DataFrame) -> DataFrame:
    """Resolve each node to its root by pointer jumping, halving the path length per iteration."""
    while True:
        with_grandparents = materialize(
            forest.join(forest.toDF("parent", "above"), "parent", "left")
        )
        if with_grandparents.filter("above IS NOT NULL").isEmpty():
            return forest
        forest = with_grandparents.select(
            "node", coalesce("above", "parent").alias("parent")
        )


def _with_component(rows: DataFrame, parents: DataFrame) -> DataFrame:
    with_parents = rows.join(parents, "node", "left")
    return with_parents.withColumn("component", coalesce("parent", "node")).drop(
        "parent"
    )


def _spans_components() -> Column:
    return (F.min("component") < F.max("component")).alias("mixed")


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def _build_prefix_buckets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Index each node by its prefix: shingles that could be the rarest shared with a new match.

    Only shingles that occur in multiple components are considered. With these sorted by ascending
    frequency, ``reach`` counts the node's shingles from the current one onward. It is an upper
    bound on the overlap with any node for which this is the first shared shingle.
    """
    shingles = sets.select(
        "node",
        "component",
        F.size("shingles").cast("long").alias("size"),
        explode("shingles").alias("bucket"),
    )
    shingle_counts = shingles.groupBy("bucket").agg(
        _spans_components(), count("*").alias("holders")
    )
    shared_shingles = shingles.join(
        apply_join_hint(shingle_counts.filter("mixed")), "bucket"
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "bucket")
    max_overlap, size = col("reach"), col("size")
    prefixes = materialize(
        shared_shingles.withColumn(
            "reach", row_number().over(frequency_window).cast("long")
        )
        .filter(_meets_jaccard_threshold(max_overlap, size, max_overlap, threshold))
        .select("bucket", "node", "size", "reach")
    )
    with_min_size = with_group_totals(prefixes, ["bucket"], least=F.min("size"))
    return with_min_size.filter(
        _meets_jaccard_threshold(max_overlap, size, col("least"), threshold)
    ).drop("least")


def _choose_pivots(members: DataFrame, num_pivots: int) -> DataFrame:
    """Flag about ``num_pivots`` pivots per bucket, sampled from outside its largest component."""
    component_counts = members.groupBy("bucket", "component").count()
    bucket_stats = component_counts.groupBy("bucket").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    is_outside_largest = col("component") != col("largest")
    # A node has the same hash in every bucket, so its buckets mostly generate the same pairs.
    uniform_hash = xxhash64("node") / 2.0**64 + 0.5
    return (
        join_many_to_one(
            members, bucket_stats.filter("outsiders > 0"), ["bucket"], "inner"
        )
        .withColumn("outsider", is_outside_largest)
        .withColumn(
            "is_pivot",
            is_outside_largest & (uniform_hash * col("outsiders") <= num_pivots),
        )
        .drop("largest", "outsiders")
    )


def _build_pivot_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    member = struct("node", "component", "size", "reach", "is_pivot")
    pivots = members.filter("is_pivot").select("bucket", member.alias("a"))
    pairs = salted_join(members.select("bucket", member.alias("b")), pivots, "bucket")
    can_meet_threshold = _meets_jaccard_threshold(
        least("a.reach", "b.reach"), col("a.size"), col("b.size"), threshold
    )
    return materialize(
        pairs.filter((col("a.component") != col("b.component")) & can_meet_threshold)
        .filter("NOT b.is_pivot OR a.node < b.node")
        .select(col("b.node").alias("node"), col("a.node").alias("parent"))
        .distinct()
    )


def _confirm(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Materialize the (``node``, ``parent``) pairs that meet the Jaccard threshold on full sets."""
    with_shingles = salted_join(pairs, sets.toDF("parent", "others"), "parent").join(
        sets, "node"
    )
    overlap = F.size(array_intersect("shingles", "others")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("others")
    is_similar = (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )
    return materialize(with_shingles.filter(is_similar).select("node", "parent"))


def _merge_components(parents: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge components along new edges, first contracting each component to a single node."""
    for endpoint in ("node", "parent"):
        labelled_edges = edges.join(
            parents.toDF(endpoint, "component"), endpoint, "left"
        )
        edges = labelled_edges.withColumn(
            endpoint, coalesce("component", endpoint)
        ).drop("component")
    merged = materialize(connected_components(edges))
    with_new_roots = parents.join(merged.toDF("parent", "root"), "parent", "left")
    return materialize(
        with_new_roots.select("node", coalesce("root", "parent").alias("parent")).union(
            merged
        )
    )
