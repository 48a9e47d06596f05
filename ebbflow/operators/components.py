"""Connected components of members that are transitively connected through shared links.

Each member of a link is paired only with the link's smallest member, so a link with n members
produces n - 1 edges. The graph is then contracted iteratively until no edges remain. Each task finds
the local components of its edges and labels each with its lowest-hash node. Local components that
share a node form the edges of the next iteration. The hash seed changes each time, so even a single
long chain loses a constant fraction of its nodes per iteration. Each iteration is materialized to
truncate its lineage.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_set, count, lit, xxhash64

from ebbflow.operators.joins import lookup_join
from ebbflow.sources.folders import ScratchSpace

# Maximum number of Arrow batches of edges that a task holds in memory at once.
_MAX_BUFFERED_BATCHES = 50


def find_linked_groups(
    memberships: DataFrame, member_col: str, link_col: str, scratch: ScratchSpace
) -> DataFrame:
    """Return the members that share a link with another, each with its group's smallest member as ``group_id``."""
    pairs = memberships.select(member_col, link_col).dropna().distinct()
    shared_links = (
        pairs.groupBy(link_col)
        .agg(F.min(member_col).alias("b"), count("*").alias("members"))
        .where("members > 1")
    )
    edges = (
        lookup_join(pairs, shared_links, [link_col], "inner")
        .select(col(member_col).alias("a"), "b")
        .where("a != b")
    )
    return connected_components(edges, scratch).toDF(member_col, "group_id")


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label every ``node`` of the edges ``(a, b)`` with its ``component``: the smallest node it is connected to."""
    label_history = []
    while not label_history or not edges.isEmpty():
        local_components = (
            _find_local_components(edges, seed=len(label_history))
            .groupBy("node")
            .agg(collect_set("piece").alias("pieces"))
        )
        local_components = scratch.keep(
            local_components.withColumn("piece", array_min("pieces"))
        )
        label_history.append(local_components.select("node", "piece"))
        edges = local_components.selectExpr(
            "explode(array_remove(pieces, piece)) AS a", "piece AS b"
        )

    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        merged = lookup_join(previous_labels, labels.toDF("piece", "merged"), ["piece"])
        labels = scratch.keep(
            merged.selectExpr("node", "coalesce(merged, piece) AS piece")
        )
    component_ids = labels.groupBy("piece").agg(F.min("node").alias("component"))
    return lookup_join(labels, component_ids, ["piece"], "inner").select(
        "node", "component"
    )


def find_component_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node reachable via edges ``(a, b)`` from each of ``range(num_nodes)``. Runs within a task."""
    labels = np.arange(num_nodes)
    while (labels_differ := labels[a] != labels[b]).any():
        a = labels[a[labels_differ]]
        b = labels[b[labels_differ]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
    return labels


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Label each ``node`` with its local component (``piece``), once per chunk of edges that contains it."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in map(pa.concat_batches, batched(batches, _MAX_BUFFERED_BATCHES)):
            endpoints = pa.concat_arrays([chunk["a"], chunk["b"]])
            hash_order = np.argsort(np.concatenate([chunk["hash_a"], chunk["hash_b"]]))
            encoded = endpoints.take(hash_order).dictionary_encode()
            node_indices = np.empty(len(endpoints), np.int64)
            node_indices[hash_order] = encoded.indices
            nodes = encoded.dictionary
            labels = find_component_roots(*np.split(node_indices, 2), len(nodes))
            yield pa.record_batch({"node": nodes, "piece": nodes.take(labels)})

    node_type = edges.schema["a"].dataType.simpleString()
    hashes = [
        xxhash64(lit(seed), endpoint).alias(f"hash_{endpoint}")
        for endpoint in ("a", "b")
    ]
    # Sort so that a retried task produces the same chunks, and therefore the same labels.
    partitioned = edges.hint("rebalance", "b").sortWithinPartitions("b", "a")
    return partitioned.select("a", "b", *hashes).mapInArrow(
        contract_partition, f"node {node_type}, piece {node_type}"
    )
