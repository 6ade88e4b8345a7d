"""Near-duplicate detection with SetSketch LSH banding, likelihood estimates and exact verification.

Each distinct text is a node, and nodes with an identical band of registers share a bucket. Skew can
put a third of the corpus in one bucket, so its pairs are never enumerated. Instead, nodes known to
be connected share a label, and only nodes with different labels are compared:

1. Each node is verified against the most central node in its buckets and adopts that node's label.
   This resolves a cluster of near-duplicates with one comparison per member.
2. Oversized buckets that still have several labels, such as those caused by boilerplate, are split
   by lossless prefix filtering: nodes are compared only if they share one of their rarest shingles.
3. The remaining candidates are screened in fixed-size tiles. Each node's best candidate is verified
   first, followed by every pair that is still unconnected.

Buckets and candidate lists are never truncated. The sketches' false negative rate is about five in
a million at the threshold, and below one in ten billion at 0.85. Every edge is verified exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from branchledger.llm.corpus import join_documents, exclude_documents
from branchledger.llm.set_sketch import REGISTER_DTYPE, NUM_REGISTERS
from branchledger.llm.shingles import (
    SimilarityConfig,
    confirm_pairs,
    find_prefix_shingles,
    find_candidate_pairs,
    sketch_documents,
)
from branchledger.operators.components import connected_components
from branchledger.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    lookup_join,
    union_by_name,
)
from branchledger.sources.workspace import materialize, staging

CROWDED_BUCKET = 64
TILE_SIDE = 512


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents that match under `similarity`, directly or transitively.

    Returns `doc_id`, `n_shingles`, `component_id` (the minimum id in the cluster) and `kept`
    (whether `doc_id` equals `component_id`).

    Null, empty and blank texts match nothing. Rows with the same id are matched on text alone.
    `component_id` is null only if every id in the cluster is null.
    """
    return _cluster_documents(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the minimum id, plus all rows without words.

    Ties on the minimum id, such as duplicate rows, are broken by the row's values.
    """
    clustered = _cluster_documents(docs, similarity)
    min_id_rows = clustered.where("kept AND label IS NOT NULL").select(
        "doc_id", "text_key", "label"
    )
    tied_labels = (
        min_id_rows.groupBy("label").count().where("count > 1").select("label")
    )
    tied_rows = materialize(
        lookup_join(min_id_rows, tied_labels, ["label"], "inner").distinct()
    )
    untied_docs = exclude_documents(
        docs, union_by_name([clustered.where("NOT kept"), tied_rows])
    )
    if tied_rows.isEmpty():
        return untied_docs
    first_row = min_by("row", to_json("row")).alias("row")
    resolved_ties = (
        join_documents(docs, tied_rows, "inner").groupBy("label").agg(first_row)
    )
    return untied_docs.union(resolved_ties.select("row.*"))


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    with staging(docs.sparkSession) as stage:
        sketches = stage(sketch_documents(docs, similarity))
        distinct_sketches = stage(
            sketches.where("n_shingles > 0")
            .groupBy("text_key", "n_shingles", "registers")
            .agg(F.min("doc_id").alias("doc_id"))
            .withColumn("node", monotonically_increasing_id())
        )
        nodes = stage(
            distinct_sketches.join(
                _find_shared_buckets(distinct_sketches, similarity.band_width), "node"
            )
        )
        node_docs = join_documents(
            docs, nodes.select("doc_id", "text_key", "node"), "inner"
        )
        node_docs = node_docs.selectExpr("node", "string(row.text) AS text")
        texts = stage(node_docs.dropDuplicates(["node"]))

        def verify_pairs(pairs: DataFrame) -> DataFrame:
            return confirm_pairs(
                _join_pair_nodes(pairs.select("a", "b"), texts), similarity
            )

        labels = nodes.selectExpr("node", "node AS label", "centrality")
        labels = stage(
            _propagate_labels(labels, verify_pairs(_find_hub_pairs(nodes, similarity)))
        )

        labeled_nodes = nodes.drop("centrality").join(
            broadcast_if_small(labels), "node"
        )
        members = _build_bucket_members(labeled_nodes, texts, similarity, stage)

        def generate_candidates(labels: DataFrame, best_only: bool) -> DataFrame:
            labeled_members = members.join(broadcast_if_small(labels), "node")
            labeled_members = labeled_members.withColumn(
                "label", expr("if(meets_elsewhere, -1, label)")
            )
            return find_candidate_pairs(
                _build_tiles(labeled_members), similarity, best_only
            )

        best_pairs = _select_best_matches(
            generate_candidates(labels, best_only=True), "estimate"
        )
        labels = stage(_propagate_labels(labels, verify_pairs(best_pairs)))
        remaining_pairs = generate_candidates(labels, best_only=False).selectExpr(
            "least(a, b) a", "greatest(a, b) b"
        )
        labels = _merge_connected_labels(
            labels, verify_pairs(remaining_pairs.distinct())
        )
        return materialize(
            _assign_document_components(
                sketches, distinct_sketches.join(labels, "node", "left")
            )
        )


def _find_shared_buckets(distinct_sketches: DataFrame, band_width: int) -> DataFrame:
    """Return each node's non-singleton `buckets` and its `centrality`, the sum of their sizes."""
    band_bytes = band_width * REGISTER_DTYPE.itemsize
    bucket_keys = [
        xxhash64(lit(band), substring("registers", band * band_bytes + 1, band_bytes))
        for band in range(NUM_REGISTERS // band_width)
    ]
    bands = distinct_sketches.select(
        "node", posexplode(array(*bucket_keys)).alias("band", "bucket")
    )
    shared_buckets = bands.groupBy("bucket").count().where("count > 1")
    return (
        lookup_join(bands, shared_buckets, ["bucket"], "inner")
        .groupBy("node")
        .agg(
            F.sum("count").alias("centrality"),
            collect_list(struct("band", "bucket")).alias("buckets"),
        )
    )


def _find_hub_pairs(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each node `a` with the most central hub `b` of its buckets that passes screening.

    A bucket's hub is its most central node.
    """
    members = nodes.selectExpr(
        "node", "centrality", "explode(buckets.bucket) AS bucket"
    )
    hubs = members.groupBy("bucket").agg(
        F.max(struct("centrality", "node"))["node"].alias("b")
    )
    hub_pairs = lookup_join(members, hubs, ["bucket"], "inner").selectExpr(
        "node AS a", "b"
    )
    hub_pairs = hub_pairs.where("a <> b").distinct()
    singletons = nodes.withColumns(
        {"label": col("node"), "n_shared": col("n_shingles")}
    )
    tiles = _join_pair_nodes(
        hub_pairs, singletons.select("node", _member_struct().alias("member"))
    )
    tiles = tiles.selectExpr(
        "0 AS band", "array(member_a) AS left", "array(member_b) AS right"
    )
    centralities = broadcast_if_small(nodes.selectExpr("node AS b", "centrality"))
    candidates = find_candidate_pairs(tiles, similarity).join(centralities, "b")
    return _select_best_matches(candidates, "centrality")


def _select_best_matches(pairs: DataFrame, score_col: str) -> DataFrame:
    return pairs.groupBy("a").agg(F.max(struct(score_col, "b"))["b"].alias("b"))


def _build_bucket_members(
    labeled_nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    stage: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return one row per node of each multi-label bucket, splitting oversized buckets.

    The split covers all edges between nodes of oversized buckets. In small buckets, those nodes are
    therefore flagged as `meets_elsewhere` and compared only with unflagged nodes.
    """
    members = labeled_nodes.selectExpr("node", "label", "n_shingles", "inline(buckets)")
    buckets = members.groupBy("bucket").agg(
        expr("min(label) < max(label) AS is_open"),
        expr(f"count(*) > {CROWDED_BUCKET} AS is_crowded"),
    )
    members = stage(lookup_join(members, buckets.where("is_open"), ["bucket"], "inner"))
    skewed_nodes = members.where("is_crowded").select("node", "label").distinct()
    skewed_nodes = broadcast_if_small(stage(skewed_nodes))

    prefix_shingles = find_prefix_shingles(texts.join(skewed_nodes, "node"), similarity)
    split_members = prefix_shingles.withColumnRenamed("shingle", "bucket").join(
        skewed_nodes, "node"
    )
    split_members = _filter_by_size_bound(
        stage(split_members), similarity.min_percent
    ).withColumn("band", lit(0))
    small_bucket_members = members.where("NOT is_crowded").selectExpr(
        "bucket", "node", "n_shingles", "n_shingles AS n_shared", "band"
    )
    skew_flags = skewed_nodes.selectExpr("node", "true AS meets_elsewhere")
    members = union_by_name(
        [split_members, small_bucket_members.join(skew_flags, "node", "left")]
    )
    return stage(members.join(labeled_nodes.select("node", "registers"), "node"))


def _filter_by_size_bound(members: DataFrame, min_percent: int) -> DataFrame:
    """Drop members whose shingle counts rule out a match with every candidate in their bucket.

    A member's `reach` is the largest candidate size at which an overlap of `n_shared` shingles
    still meets the threshold.
    """
    max_match_size = expr(
        f"n_shared * {100 + min_percent}L DIV {min_percent} - n_shingles"
    )
    members = members.withColumn("reach", max_match_size)
    label_stats = members.groupBy("bucket", "label").agg(
        *map(
            expr,
            ["count(*) AS count", "min(n_shingles) AS size", "max(reach) AS reach"],
        )
    )
    bucket_stats = label_stats.groupBy("bucket").agg(
        expr("max(struct(count, label)).label AS main"), F.min("size").alias("smallest")
    )
    bucket_bounds = (
        lookup_join(label_stats, bucket_stats, ["bucket"], "inner")
        .where("label <> main")
        .groupBy(*bucket_stats.columns)
        .agg(F.min("size").alias("other_size"), F.max("reach").alias("other_reach"))
    )
    size_filter = "if(label = main, reach >= other_size AND other_reach >= n_shingles, reach >= smallest)"
    members_with_bounds = lookup_join(members, bucket_bounds, ["bucket"], "inner")
    return members_with_bounds.where(size_filter).select(
        "bucket", "node", "n_shingles", "n_shared"
    )


def _build_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each bucket's nodes and build one tile per pair of partitions.

    Pairs in which both partitions belong to the bucket's most frequent (main) label are skipped.
    """
    partition_counts = (
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("total"), F.max(struct("count", "label")).alias("main")
        )
        .where("total > main.count")
        .selectExpr(
            "bucket",
            "main.label AS main_label",
            f"ceil(main.count / {TILE_SIDE}) AS main_parts",
            f"ceil((total - main.count) / {TILE_SIDE}) AS other_parts",
        )
    )
    # Partitions of the main label have negative ids.
    main_part = "-1 - pmod(hash(node), main_parts)"
    other_part = "pmod(hash(node), other_parts)"
    parts_to_compare = "sequence(if(part < 0, 0, -main_parts), other_parts - 1)"
    return (
        lookup_join(members, partition_counts, ["bucket"], "inner")
        .withColumn("part", expr(f"if(label = main_label, {main_part}, {other_part})"))
        .withColumn("met", explode(expr(parts_to_compare)))
        .withColumns({"high": greatest("part", "met"), "low": least("part", "met")})
        .groupBy("bucket", "band", "high", "low")
        .agg(
            collect_list(when(expr("part = high"), _member_struct())).alias("left"),
            collect_list(when(expr("part = low"), _member_struct())).alias("right"),
        )
    )


def _propagate_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Run one round of label propagation, moving each label to the most central one linked to it.

    Edges whose endpoints still have different labels are rediscovered in a later pass.
    """
    maybe_broadcast = broadcast if is_broadcastable(labels) else lambda df: df
    endpoints = (
        f"named_struct('centrality', centrality_{side}, 'label', label_{side})"
        for side in "ab"
    )
    candidates = _join_pair_nodes(edges, maybe_broadcast(labels)).selectExpr(
        "explode(array(label_a, label_b)) AS label",
        f"greatest({', '.join(endpoints)}) AS best",
    )
    updates = candidates.groupBy("label").agg(F.max("best").alias("best"))
    updated_cols = (
        f"nvl(best.{name}, {name}) AS {name}" for name in ("label", "centrality")
    )
    return lookup_join(labels, maybe_broadcast(updates), ["label"]).selectExpr(
        "node", *updated_cols
    )


def _merge_connected_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge transitively connected labels into one label per connected component."""
    endpoints = (
        f"struct(-centrality_{side} AS rank, label_{side} AS label) AS {side}"
        for side in "ab"
    )
    label_edges = _join_pair_nodes(edges, broadcast_if_small(labels)).selectExpr(
        *endpoints
    )
    components = broadcast_if_small(connected_components(label_edges))
    components = components.selectExpr("node.label", "component.label AS component")
    return lookup_join(labels, components, ["label"]).selectExpr(
        "node", "nvl(component, label) AS label"
    )


def _assign_document_components(
    sketches: DataFrame, distinct_sketches: DataFrame
) -> DataFrame:
    labeled_texts = distinct_sketches.selectExpr(
        "text_key", "doc_id", "nvl(label, node) AS label"
    )
    min_ids = labeled_texts.groupBy("label").agg(F.min("doc_id").alias("smallest"))
    text_components = lookup_join(labeled_texts.drop("doc_id"), min_ids, ["label"])
    return (
        lookup_join(sketches.drop("registers"), text_components, ["text_key"])
        .withColumn("component_id", coalesce("smallest", "doc_id"))
        .withColumn("kept", expr("doc_id <=> component_id"))
        .drop("smallest")
    )


def _member_struct() -> Column:
    return struct("node", "label", "n_shingles", "n_shared", "registers")


def _join_pair_nodes(pairs: DataFrame, node_attrs: DataFrame) -> DataFrame:
    """Join node attributes onto both sides of each pair, suffixing columns with `_a` and `_b`."""
    for side in "ab":
        names = [
            side if name == "node" else f"{name}_{side}" for name in node_attrs.columns
        ]
        pairs = pairs.join(node_attrs.toDF(*names), side)
    return pairs
