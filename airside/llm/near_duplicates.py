"""Near-duplicate document clustering using DartMinHash signatures and LSH banding.

Texts whose signatures match on a band share a bucket. A single bucket may hold a third of the corpus, so the pairs
within a bucket are never enumerated:

1. Deduplicate texts with identical shingles into a single node.
2. Compare each node with one of its bucket leaders (the best-connected node in each bucket). In a cluster of near
   duplicates the leader is the most central text, so a cluster of any size takes one comparison per member.
3. Apply prefix filtering to buckets that still span several clusters. Similar texts must share one of their rarest
   shingles, which skips texts that only share boilerplate. Compare each node with its most central candidate first,
   then with all candidates that are still in another cluster, so that no edge is missed.

Every edge is verified against the full texts. No size caps are applied, and nothing is collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    row_number,
    struct,
)

from airside.llm.arrays import to_binary_array, to_list_array, combine_hashes
from airside.llm.components import connected_components, with_component_roots
from airside.llm.darts import (
    build_shingle_sets,
    compute_minhash_signatures,
    weighted_jaccard,
)
from airside.llm.frames import (
    DOC_KEY,
    column,
    flat_map_batches,
    to_keyed_documents,
    restore_columns,
    with_computed_columns,
)
from airside.operators.joins import join_lookup
from airside.operators.rows import first_per_key
from airside.sources.scratch import Store, materialize, workspace

_SLICE_BYTES = 256 * 1024
# Prevents floating-point error from rejecting a value that lies exactly on a bound.
_TOLERANCE = 1e-6
_CANDIDATE_PAIR_CONDITION = "root != host_root AND host_size <= size AND size <= host_room AND host_size <= room"


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are near duplicates if the weighted Jaccard similarity of their shingle counts reaches ``threshold``.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s**band_width)**n_bands``. With the defaults,
    this false negative rate is 1 in 20,000 at the threshold and less than 1 in a billion at 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 25
    band_width: int = 5
    seed: int = 0

    def sketch(self, batch: pa.RecordBatch) -> dict:
        shingle_sets = build_shingle_sets(batch["text"], self.shingle_words)
        row_offsets = np.arange(batch.num_rows + 1)
        bands = (
            compute_minhash_signatures(
                shingle_sets, self.n_bands * self.band_width, self.seed
            )
            .view(np.uint64)
            .reshape(-1, self.band_width)
        )
        buckets = combine_hashes(bands, 0).sum(axis=1).view(np.int64)
        return {
            "content": to_binary_array(shingle_sets.fingerprints(), 2 * row_offsets),
            "size": shingle_sets.totals,
            "buckets": to_list_array(buckets, self.n_bands * row_offsets),
        }

    def compare(self, batch: pa.RecordBatch) -> dict:
        left, right = (
            build_shingle_sets(batch[name], self.shingle_words)
            for name in ("text", "partner_text")
        )
        is_similar = weighted_jaccard(left, right) >= self.threshold
        return {name: batch[name].filter(is_similar) for name in ("node", "partner")}

    def list_shingles(self, batch: pa.RecordBatch) -> dict:
        shingle_sets = build_shingle_sets(batch["text"], self.shingle_words)
        repeated_columns = {
            name: np.repeat(batch[name].to_numpy(), shingle_sets.totals)
            for name in ("node", "size")
        }
        return repeated_columns | {"shingle": shingle_sets.units().view(np.int64)}


def near_duplicate_classes(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near duplicates transitively and return each document's id, ``class_id`` and ``is_first``.

    ``class_id`` is the smallest integer id in the cluster, and ``is_first`` flags that document. Words are split on
    ASCII whitespace and are not normalised. A text shorter than a shingle only matches texts with the same words, and
    all null and empty texts form one cluster. Duplicate rows get identical results. Null ids sort last, and different
    texts with the same id are treated as separate documents. Empty input returns an empty result.
    """
    clusters = _cluster_documents(docs, config, id_column, text_column)
    return clusters.select(col("id").alias(id_column), "class_id", "is_first")


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per ``near_duplicate_classes`` cluster: its first document, with all original columns."""
    representatives = _cluster_documents(docs, config, id_column, text_column).filter(
        "is_first"
    )
    deduplicated = (
        to_keyed_documents(docs, id_column, text_column)
        .dropDuplicates(DOC_KEY)
        .join(representatives.select(*DOC_KEY).distinct(), DOC_KEY)
    )
    return deduplicated.select(*restore_columns(docs, text_column))


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    texts = to_keyed_documents(
        docs.select(column(id_column).alias("id"), column(text_column).alias("text")),
        "id",
        "text",
    )
    sketch_schema = "content binary, size bigint, buckets array<bigint>"
    sketched = with_computed_columns(
        texts, lambda: config.sketch, sketch_schema, _SLICE_BYTES, text=col("text")
    )
    with workspace(docs.sparkSession, "near-duplicates") as store:
        node_id = monotonically_increasing_id().alias("node")
        sketches = store(
            sketched.select(
                *DOC_KEY, "others.id", node_id, "content", "size", "buckets"
            )
        )
        nodes = store(first_per_key(sketches, ["content"], *DOC_KEY))
        bucket_members = store(_find_bucket_collisions(nodes))
        colliding_nodes = nodes.join(bucket_members, "node", "left_semi")
        candidates = store(
            texts.join(colliding_nodes, DOC_KEY)
            .dropDuplicates(DOC_KEY)
            .select("node", "size", "text")
        )

        components = connected_components(
            _verify_pairs(
                _pair_with_bucket_leaders(bucket_members), candidates, config
            ),
            store,
        )
        prefix_shingles = store(
            _select_prefix_shingles(
                candidates.join(
                    _find_unresolved_nodes(bucket_members, components), "node"
                ),
                config,
            )
        )
        for find_pairs in (_find_central_pairs, _find_remaining_pairs):
            pairs = find_pairs(store(with_component_roots(prefix_shingles, components)))
            components = _merge_components(
                components, _verify_pairs(pairs, candidates, config), store
            )

        nodes_with_roots = with_component_roots(
            nodes.select("content", "node", "id", *DOC_KEY), components
        )
        representatives = first_per_key(nodes_with_roots, ["root"], *DOC_KEY).select(
            "root", struct("id", *DOC_KEY).alias("first")
        )
        clusters = join_lookup(
            nodes_with_roots, representatives, ["root"], "inner"
        ).select("content", "first")
        is_first = (col("doc") == col("first.doc")) & (
            col("stamp") == col("first.stamp")
        )
        result = join_lookup(sketches, clusters, ["content"], "inner").select(
            *DOC_KEY,
            "id",
            col("first.id").alias("class_id"),
            is_first.alias("is_first"),
        )
        return materialize(result, "near-duplicate-classes")


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple nodes. ``standing`` sums the sizes of those buckets per node."""
    bucket_members = nodes.select("node", "doc", explode("buckets").alias("bucket"))
    shared_buckets = bucket_members.groupBy("bucket").count().filter("count > 1")
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    return join_lookup(bucket_members, shared_buckets, ["bucket"], "inner").withColumn(
        "standing", total_bucket_size
    )


def _pair_with_bucket_leaders(bucket_members: DataFrame) -> DataFrame:
    """Choose each node's ``partner`` from its bucket leaders, by a vote weighted by log bucket size."""
    leaders = first_per_key(
        bucket_members, ["bucket"], desc("standing"), "doc"
    ).selectExpr("bucket", "node AS partner")
    leader_pairs = join_lookup(bucket_members, leaders, ["bucket"], "inner").filter(
        "node != partner"
    )
    votes = leader_pairs.groupBy("node", "partner").agg(
        F.sum(floor(log2("count"))).alias("votes")
    )
    return first_per_key(votes, ["node"], desc("votes"), "partner").select(
        "node", "partner"
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    texts = candidates.select("node", "text")
    with_node_text = join_lookup(pairs, texts, ["node"], "inner")
    with_both_texts = join_lookup(
        with_node_text, texts.toDF("partner", "partner_text"), ["partner"], "inner"
    )
    return flat_map_batches(
        with_both_texts, config.compare, "node bigint, partner bigint"
    )


def _find_unresolved_nodes(
    bucket_members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the nodes in buckets that span more than one connected component."""
    members_with_roots = with_component_roots(
        bucket_members.select("node", "bucket"), components
    )
    mixed_buckets = (
        members_with_roots.groupBy("bucket")
        .agg((F.min("root") != F.max("root")).alias("mixed"))
        .filter("mixed")
    )
    return (
        join_lookup(bucket_members, mixed_buckets, ["bucket"], "left_semi")
        .select("node")
        .distinct()
    )


def _merge_components(
    components: DataFrame, edges: DataFrame, store: Store
) -> DataFrame:
    """Merge the components whose nodes are connected by ``edges``."""
    root_edges = with_component_roots(
        with_component_roots(edges, components), components, "partner", "partner_root"
    ).select("root", "partner_root")
    merged = connected_components(root_edges.distinct().toDF("node", "partner"), store)
    return store(
        with_component_roots(components.toDF("node", "group"), merged, "group")
        .drop("group")
        .unionByName(merged)
    )


def _select_prefix_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Select each node's prefix: the shingles that could be the rarest one it shares with a near duplicate.

    For such a shingle, the overlap is at most ``rest``, which counts it and all more frequent shingles. The overlap
    must reach ``threshold / (1 + threshold)`` of the combined size, so ``room`` is the maximum size of a partner.
    A node's ``centrality`` is the mean frequency of its shingles.
    """
    shingles = flat_map_batches(
        texts, config.list_shingles, "node bigint, size bigint, shingle bigint"
    )
    frequencies = shingles.groupBy("shingle").count().filter("count > 1")
    node_window = Window.partitionBy("node")
    ranked = join_lookup(shingles, frequencies, ["shingle"], "inner").withColumns(
        {
            "rest": row_number().over(
                node_window.orderBy(desc("count"), desc("shingle"))
            )
            + _TOLERANCE,
            "centrality": F.sum("count").over(node_window) / col("size"),
        }
    )
    max_partner_size = col("rest") * (1 + 1 / config.threshold) - col("size")
    prefix_shingles = ranked.filter(col("rest") >= config.threshold * col("size"))
    return prefix_shingles.select(
        *shingles.columns, "centrality", max_partner_size.alias("room")
    )


def _find_central_pairs(rarest: DataFrame) -> DataFrame:
    """Return at most one ``_find_remaining_pairs`` pair per node, using the most central (likeliest) partner."""
    ordering = [desc("host_centrality"), "host_node"]
    candidates = join_lookup(
        rarest,
        first_per_key(_filter_index_prefix(rarest), ["shingle"], *ordering),
        ["shingle"],
        "inner",
    )
    return first_per_key(
        candidates.filter(_CANDIDATE_PAIR_CONDITION), ["node"], *ordering
    ).select("node", col("host_node").alias("partner"))


def _find_remaining_pairs(rarest: DataFrame) -> DataFrame:
    """Return cross-component pairs that share a prefix shingle and satisfy each other's size bounds.

    Nodes are first joined to per-component aggregates, so pairs within a component are never generated.
    """
    prefix_index = _filter_index_prefix(rarest)
    join_keys = ["shingle", "host_root"]
    component_bounds = prefix_index.groupBy(*join_keys).agg(
        F.min("host_size").alias("host_size"), F.max("host_room").alias("host_room")
    )
    probes = (
        rarest.join(component_bounds, "shingle")
        .filter(_CANDIDATE_PAIR_CONDITION)
        .drop("host_size", "host_room")
    )
    return (
        probes.join(prefix_index, join_keys)
        .filter(_CANDIDATE_PAIR_CONDITION)
        .select("node", col("host_node").alias("partner"))
        .distinct()
    )


def _filter_index_prefix(rarest: DataFrame) -> DataFrame:
    """Keep the rows that can belong to the smaller text of a pair, whose size bound must be at least its own size."""
    column_mapping = {name: f"host_{name}" for name in rarest.drop("shingle").columns}
    return rarest.filter("size <= room").withColumnsRenamed(column_mapping)
