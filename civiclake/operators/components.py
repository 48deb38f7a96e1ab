"""Connected components of a graph of any size and diameter."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from civiclake.operators.skew import lookup_join, salted_join
from civiclake.sources.scratch import checkpoint, pin_and_measure

# A graph contracted to this many edges takes a few megabytes and can be labelled in a single task.
MAX_TASK_EDGES = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node that an edge ``(a, b)`` connects to another node.

    A component's id is one of its nodes. The graph is reduced by randomised contraction
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020): every node merges
    into the neighbour with the smallest hash, which takes a logarithmic number of iterations even for
    one long chain.
    """
    edges, metrics = pin_and_measure(_deduplicate_edges(edges), n_edges=count("*"))
    contractions = []
    while metrics["n_edges"] > MAX_TASK_EDGES:
        leaders = checkpoint(_min_hash_neighbours(edges, seed=len(contractions)))
        contractions.append(leaders)
        for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
            remapped = salted_join(
                edges,
                leaders.withColumnRenamed("node", endpoint).hint("merge"),
                [endpoint],
                [other_endpoint],
            )
            remapped = remapped.select(other_endpoint, col("leader").alias(endpoint))
            edges, metrics = pin_and_measure(
                remapped if endpoint == "a" else _deduplicate_edges(remapped),
                n_edges=count("*"),
            )

    labels = _label_local_components(edges.coalesce(1))
    for leaders in reversed(contractions):
        leader_labels = labels.withColumnRenamed("node", "leader")
        labels = lookup_join(
            leaders, leader_labels, ["leader"], ["node"], "left"
        ).select("node", coalesce("component", "leader").alias("component"))
    return labels


def spanning_edges(edges: DataFrame) -> DataFrame:
    """Reduce each partition's edges while preserving connectivity, to avoid shuffling a dense cluster in full."""
    # Sort so a retried task emits the same edges, as output from its first attempt may already have been read.
    labels = _label_local_components(edges.sortWithinPartitions("a", "b"))
    return labels.filter("node != component").selectExpr("node AS a", "component AS b")


def summarize_clusters(
    members: DataFrame,
    edges: DataFrame,
    salt_cols: Sequence[str],
    min_members: int = 1,
    **aggregations: Column,
) -> DataFrame:
    """Compute the named aggregations per cluster and join them to each member.

    Every member has a ``node``, and a cluster is a connected component of ``edges``. One cluster
    may hold most of the members, so they are aggregated and joined back, never collected in one task.
    ``members`` is read twice, and ``salt_cols`` should distinguish its rows. Clusters smaller than
    ``min_members`` are excluded from the lookup table, and their members get nulls.
    """
    labelled = lookup_join(
        members, connected_components(edges), ["node"], salt_cols, "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "node"))
    agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
    clusters = labelled.groupBy("component").agg(
        (count("*") >= min_members).alias("is_summarized"), *agg_exprs
    )
    clusters = clusters.filter("is_summarized").drop("is_summarized")
    return lookup_join(labelled, clusters, ["component"], salt_cols, "left").drop(
        "component"
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its ``leader``: the node with the smallest hash among itself and its neighbours."""
    ranked = (
        struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("leader")
        )
        for endpoint in "ab"
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*ranked).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["leader"].alias("leader"))


def _label_local_components(edges: DataFrame) -> DataFrame:
    """Label components per partition in independent chunks, ending a chunk once it exceeds ``MAX_TASK_EDGES``."""
    max_edges = MAX_TASK_EDGES

    def label_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        nodes = pa.concat_arrays(
            [batch[endpoint] for endpoint in "ab" for batch in batches]
        ).dictionary_encode()
        a, b = np.split(nodes.indices.to_numpy(), 2)
        root = np.arange(len(nodes.dictionary))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        return pa.record_batch(
            [nodes.dictionary, nodes.dictionary.take(root)], names=["node", "component"]
        )

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > max_edges:
                yield label_chunk(buffer)
                buffer = []
        if buffer:
            yield label_chunk(buffer)

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.mapInArrow(label_partition, f"node {node_type}, component {node_type}")
