"""Cluster near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Each text is reduced to a digest of its shingle set and the LSH buckets of its circulant MinHash bands.
2. Documents with identical sets collapse into one *node*, so any number of exact duplicates adds no further cost.
3. In each bucket, every node is compared with one *leader*, the node with the most bucket collisions. For a cluster of
   near duplicates, this takes about one comparison per member.
4. A bucket is *unresolved* if its non-leader nodes still span several components. These nodes are paired only if they
   share one of their rarest shingles, as every matching pair does. This prefix filter prunes documents that only quote
   the same passage, and heavily edited copies, before comparison. All remaining pairs are compared, so no bucket is capped.

Every edge is verified against the two full sets. Only texts that share a bucket with another text are compared.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from quayside.llm.batches import with_kernel_columns
from quayside.llm.frames import (
    select_keyed_texts,
    temp_column_name,
    row_key,
    stored,
    valid_utf8_text,
    join_results,
)
from quayside.llm.minhash import (
    compute_lsh_buckets,
    compute_num_bands,
    compute_shingle_sets,
)
from quayside.operators.components import connected_components, with_component
from quayside.operators.joins import join_per_key_values

_NODES_PER_BLOCK = 1_000
_PARITY_WORDS = 16


class SimilarityConfig(NamedTuple):
    """Documents match if the Jaccard similarity of their shingle sets is at least ``percent`` / 100."""

    percent: int = 80
    shingle_words: int = 5


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, text_hash, n_shingles, component_id, kept)`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags that document. Null ids sort
    last, and ties between texts with the same id go to the smaller ``text_hash``. Null texts and texts without words
    never match. Duplicate rows get identical results. A pair right at the similarity threshold shares no bucket with
    a probability of at most `minhash.MISS_PROBABILITY`.
    """
    if not 0 < similarity.percent <= 100 or similarity.shingle_words < 1:
        raise ValueError("percent must be from 1 to 100, and shingle_words at least 1")
    sketches = stored(_compute_sketches(docs, similarity), "sketches")
    nodes = stored(_build_nodes(sketches), "shingle-sets")
    members = stored(_with_bucket_leader(_get_bucket_members(nodes)), "bucket-members")
    texts = stored(
        _get_node_texts(docs, nodes.join(members.select("node").distinct(), "node")),
        "candidate-texts",
    )

    edges = stored(
        _confirmed(_build_leader_pairs(members, similarity), texts, similarity), "links"
    )
    components = connected_components(edges)
    unresolved_nodes = stored(_get_unresolved_nodes(members, components), "open-nodes")
    if not unresolved_nodes.isEmpty():
        prefix_shingles = stored(
            _get_prefix_shingles(unresolved_nodes.join(texts, "node"), similarity),
            "rarest-shingles",
        )
        extra_edges = stored(
            _confirmed(
                _find_remaining_candidate_pairs(prefix_shingles, similarity),
                texts,
                similarity,
            ),
            "links",
        )
        if not extra_edges.isEmpty():
            components = connected_components(edges.unionByName(extra_edges))
    return _label_documents(sketches, nodes, components)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return only the ``kept`` row of each `find_near_duplicates` cluster, dropping its exact duplicates as well."""
    row_counts = (
        find_near_duplicates(docs, similarity)
        .groupBy(*row_key(), "kept")
        .agg(count("*").alias("repeats"))
    )
    kept_col = temp_column_name()
    duplicates = row_counts.filter("not kept or repeats > 1").select(
        *row_key(), col("kept").alias(kept_col)
    )
    duplicates = stored(duplicates, "surplus-documents")
    flagged_docs = join_results(docs, duplicates, row_key())
    deduplicated = flagged_docs.filter(col(kept_col).isNull())
    if not duplicates.filter(col(kept_col)).isEmpty():
        deduplicated = deduplicated.union(
            flagged_docs.filter(col(kept_col)).dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.drop(kept_col)


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    num_bands = compute_num_bands(similarity.percent)

    def sketch_batch(texts: pa.Array) -> tuple:
        shingle_sets = list(compute_shingle_sets(texts, similarity.shingle_words))
        digests = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in shingle_sets
        ]
        return (
            [len(shingles) for shingles in shingle_sets],
            digests,
            list(compute_lsh_buckets(shingle_sets, num_bands)),
        )

    return with_kernel_columns(
        select_keyed_texts(docs),
        sketch_batch,
        "n_shingles bigint, digest binary, buckets array<bigint>",
    ).drop("text")


def _dedup_priority() -> Column:
    """Return the sort key for choosing which duplicate to keep. The document with the smallest key is kept."""
    return struct(col("doc_id").isNull().alias("anonymous"), "doc_id", "text_hash")


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Assign a node id to each distinct, non-empty shingle set. ``first`` is its highest-priority document."""
    sketch_aggs = [any_value(name).alias(name) for name in ("n_shingles", "buckets")]
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(_dedup_priority()).alias("first"), *sketch_aggs)
    )
    return distinct_sets.withColumn("node", monotonically_increasing_id())


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``(node, n_shingles, company, bucket)`` for multi-node buckets. ``company`` sums a node's bucket sizes."""
    node_buckets = nodes.select(
        "node", "n_shingles", explode("buckets").alias("bucket")
    )
    bucket_sizes = (
        node_buckets.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    by_node = join_per_key_values(node_buckets, bucket_sizes, ["bucket"]).groupBy(
        "node", "n_shingles"
    )
    node_stats = by_node.agg(
        F.sum("size").alias("company"), collect_list("bucket").alias("bucket")
    )
    return node_stats.withColumn("bucket", explode("bucket"))


def _with_bucket_leader(members: DataFrame) -> DataFrame:
    leaders = members.groupBy("bucket").agg(
        F.max(struct("company", "node", "n_shingles")).alias("leader")
    )
    return join_per_key_values(members, leaders, ["bucket"])


def _build_leader_pairs(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    size_cols = ["n_shingles", "leader.n_shingles"]
    candidates = members.filter(
        100 * least(*size_cols) >= similarity.percent * greatest(*size_cols)
    )
    return candidates.selectExpr("node as src", "leader.node as dst").filter(
        "src != dst"
    )


def _get_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    node_docs = join_per_key_values(
        select_keyed_texts(docs),
        nodes.select("node", "first.doc_id", "first.text_hash"),
        list(row_key()),
    )
    return node_docs.select("node", valid_utf8_text().alias("text")).dropDuplicates(
        ["node"]
    )


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``(src, dst)`` pairs whose exact Jaccard similarity meets the threshold."""

    def check_similarity(left: pa.Array, right: pa.Array) -> tuple:
        is_match = []
        for left_set, right_set in zip(
            *[
                compute_shingle_sets(side, similarity.shingle_words)
                for side in (left, right)
            ],
            strict=True,
        ):
            overlap = len(np.intersect1d(left_set, right_set, assume_unique=True))
            is_match.append(
                100 * overlap
                >= similarity.percent * (len(left_set) + len(right_set) - overlap)
            )
        return (is_match,)

    text_pairs = (
        pairs.distinct()
        .join(texts.toDF("src", "text"), "src")
        .join(texts.toDF("dst", "other"), "dst")
    )
    return (
        with_kernel_columns(
            text_pairs, check_similarity, "linked boolean", col("other")
        )
        .filter("linked")
        .select("src", "dst")
    )


def _filter_cross_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in more than one component, and add the key's row count as ``holders``."""
    spans_components = (F.min("component") != F.max("component")).alias("mixed")
    key_stats = rows.groupBy(key).agg(count("*").alias("holders"), spans_components)
    return join_per_key_values(rows, key_stats.filter("mixed").drop("mixed"), [key])


def _get_unresolved_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    non_leaders = with_component(
        members.filter("node != leader.node").select("bucket", "node"),
        "node",
        components,
    )
    return (
        _filter_cross_component_keys(non_leaders, "bucket")
        .select("node", "component")
        .distinct()
    )


def _get_prefix_shingles(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each node's prefix: the shingles that could be the rarest it shares with a match in another component.

    This is the prefix and position filter of Xiao et al. ("Efficient Similarity Joins for Near Duplicate Detection",
    2008). Sets of sizes ``m`` and ``n`` match at similarity ``s`` if they share at least ``(m + n) * s / (1 + s)``
    shingles, and their overlap can only include the rarest shared shingle and those more frequent than it. This bound
    gives ``reach``, the size of the largest set that the node can match through the shingle.

    Each shingle also flips one bit of its node's ``parity`` bitmap, so the Hamming distance between two bitmaps is a
    lower bound on the size of the sets' symmetric difference.
    """

    def compute_shingles_and_parity(texts: pa.Array) -> tuple:
        shingle_sets = [
            shingles.view(np.int64)
            for shingles in compute_shingle_sets(texts, similarity.shingle_words)
        ]
        num_bits = 64 * _PARITY_WORDS
        parities = [
            np.packbits(np.bincount(shingles % num_bits, minlength=num_bits) % 2).view(
                np.int64
            )
            for shingles in shingle_sets
        ]
        return shingle_sets, [len(shingles) for shingles in shingle_sets], parities

    shingled_nodes = with_kernel_columns(
        nodes,
        compute_shingles_and_parity,
        "shingles array<bigint>, n_shingles bigint, parity array<bigint>",
    )
    shingle_sets = stored(shingled_nodes.drop("text"), "open-shingles")
    node_shingles = shingle_sets.select(
        "node", "component", "n_shingles", explode("shingles").alias("shingle")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    ranked = _filter_cross_component_keys(node_shingles, "shingle").withColumn(
        "overlap", row_number().over(frequency_window)
    )
    prefix_shingles = ranked.filter(
        f"100L * overlap >= {similarity.percent} * n_shingles"
    )
    max_match_size = expr(
        f"overlap + 100L * overlap div {similarity.percent} - n_shingles"
    )
    return prefix_shingles.withColumn("reach", max_match_size).join(
        shingle_sets.select("node", "parity"), "node"
    )


def _find_remaining_candidate_pairs(
    prefix_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair nodes from different components that share a prefix shingle and pass the ``reach`` and parity filters.

    One side of the join excludes each shingle's largest component, so that component is never joined with itself. To
    handle skew, a frequent shingle's nodes are salted into blocks and the other side is replicated to every block.
    """
    size_bounds = [
        F.min("n_shingles").alias("n_shingles"),
        F.max("reach").alias("reach"),
    ]
    component_stats = prefix_shingles.groupBy("shingle", "component").agg(
        count("*").alias("size"), *size_bounds
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max(struct("size", "component"))["component"].alias("largest"),
        ceil(F.sum("size") / _NODES_PER_BLOCK).alias("blocks"),
        F.min("n_shingles").alias("least_shingles"),
        F.max("reach").alias("most_reach"),
    )
    candidates = join_per_key_values(
        prefix_shingles, shingle_stats, ["shingle"]
    ).filter("reach >= least_shingles and n_shingles <= most_reach")
    salted = candidates.withColumn("block", pmod(xxhash64("node"), "blocks")).alias(
        "host"
    )
    replicated = candidates.filter("component != largest").withColumn(
        "block", expr("explode(sequence(0, blocks - 1))")
    )
    hamming_distance = " + ".join(
        f"bit_count(host.parity[{i}] ^ visitor.parity[{i}])"
        for i in range(_PARITY_WORDS)
    )
    max_distance = f"(host.n_shingles + visitor.n_shingles) * {100 - similarity.percent} div {100 + similarity.percent}"
    return (
        replicated.alias("visitor")
        .join(salted, ["shingle", "block"])
        .filter("host.component = host.largest or visitor.component < host.component")
        .filter("host.n_shingles <= visitor.reach and visitor.n_shingles <= host.reach")
        .filter(f"{hamming_distance} <= {max_distance}")
        .selectExpr(
            "least(visitor.node, host.node) as src",
            "greatest(visitor.node, host.node) as dst",
        )
    )


def _label_documents(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    labeled_nodes = with_component(
        nodes.select("node", "digest", "first"), "node", components
    )
    canonical_docs = labeled_nodes.groupBy("component").agg(
        F.min("first").alias("winner")
    )
    canonical_by_digest = join_per_key_values(
        labeled_nodes, canonical_docs, ["component"]
    ).select("digest", "winner")
    canonical_key = coalesce("winner", _dedup_priority())
    return sketches.join(canonical_by_digest, "digest", "left").select(
        *row_key(),
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == _dedup_priority()).alias("kept"),
    )
