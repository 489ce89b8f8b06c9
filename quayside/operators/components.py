"""Connected components for graphs of any size and diameter.

Each iteration splits the edges into task-sized partitions and finds the local components of each. These become the
nodes of a contracted graph, connected wherever two partitions share a node. A node is always processed with its
neighbours and merges into the first one in a new pseudo-random order, so each iteration removes a constant fraction
of the nodes and the iteration count is logarithmic (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale
via Local Contractions", 2018). The edges of a high-degree node span as many partitions as needed.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    xxhash64,
)

from quayside.operators.joins import join_per_key_values
from quayside.session import materialize, materialize_with_metrics

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK_SETTING = "spark.quayside.edgesPerTask"
EDGES_PER_TASK = 250_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int | None = None
) -> DataFrame:
    """Return ``(node, component)`` for every non-isolated node, given undirected bigint ``(src, dst)`` edges.

    Each component is identified by an arbitrary member node. ``edges_per_task`` sets the partition size and defaults
    to ``spark.quayside.edgesPerTask``.
    """
    edges_per_task = edges_per_task or int(
        edges_df.sparkSession.conf.get(EDGES_PER_TASK_SETTING, str(EDGES_PER_TASK))
    )
    labels_by_level = []
    while True:
        edges_df, metrics = materialize_with_metrics(
            _symmetrize_edges(edges_df), edges=count("*")
        )
        num_partitions = math.ceil(metrics["edges"] / edges_per_task)
        local_roots_df = materialize(
            _components_per_partition(
                edges_df, max(num_partitions, 1), seed=len(labels_by_level)
            )
        )
        if num_partitions <= 1:
            break
        labels_df = materialize(
            local_roots_df.filter("is_source")
            .groupBy("node")
            .agg(F.min("root").alias("component"))
        )
        labels_by_level.append(labels_df)
        edges_df = join_per_key_values(local_roots_df, labels_df, ["node"]).select(
            col("root").alias("src"), col("component").alias("dst")
        )

    components_df = local_roots_df.select("node", col("root").alias("component"))
    for labels_df in reversed(labels_by_level):
        components_df = with_component(
            labels_df.toDF("member", "node"), "node", components_df
        ).select(col("member").alias("node"), "component")
    return components_df


def with_component(df: DataFrame, node_col: str, components_df: DataFrame) -> DataFrame:
    """Add each row's ``component``. An isolated node is its own component."""
    joined_df = join_per_key_values(
        df, components_df.withColumnRenamed("node", node_col), [node_col], "left"
    )
    return joined_df.withColumn("component", coalesce("component", node_col))


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    directions = array(
        struct("src", "dst"), struct(col("dst").alias("src"), col("src").alias("dst"))
    )
    return (
        edges_df.filter(col("src") != col("dst")).select(inline(directions)).distinct()
    )


def _components_per_partition(
    edges_df: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Return ``(node, root, is_source)`` per node and partition. ``is_source`` marks nodes with local out-edges."""
    priorities = {
        f"{endpoint}_priority": xxhash64(endpoint, lit(seed))
        for endpoint in ("src", "dst")
    }
    partitioned_df = (
        edges_df.repartitionByRange(num_partitions, "src", "dst")
        if num_partitions > 1
        else edges_df.coalesce(1)
    )
    return partitioned_df.withColumns(priorities).mapInArrow(
        _label_partition_components, "node bigint, root bigint, is_source boolean"
    )


def _label_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = list(batches)
    if not chunks:
        return
    edges = pa.Table.from_batches(chunks)
    endpoints = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    priorities = np.concatenate(
        [edges["src_priority"].to_numpy(), edges["dst_priority"].to_numpy()]
    )
    nodes, first_indices, inverse_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    priority_order = np.argsort(priorities[first_indices], kind="stable")
    sources, targets = np.split(np.argsort(priority_order)[inverse_indices], 2)
    nodes = nodes[priority_order]
    is_source = np.zeros(len(nodes), dtype=bool)
    is_source[sources] = True
    roots = _find_component_roots(len(nodes), sources, targets)
    yield pa.record_batch(
        [nodes, nodes[roots], is_source], ["node", "root", "is_source"]
    )


def _find_component_roots(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, using vectorized union-find."""
    parent = np.arange(num_nodes)
    while len(sources):
        np.minimum.at(
            parent, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        sources = parent[sources]
        targets = parent[targets]
        is_unmerged = sources != targets
        sources = sources[is_unmerged]
        targets = targets[is_unmerged]
    return parent
