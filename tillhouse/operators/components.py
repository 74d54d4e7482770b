"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize, workspace

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with a representative `component` node.

    Each iteration merges every node into the lowest-hashing node among itself and its neighbours.
    This removes a constant fraction of the nodes regardless of graph shape, so even a long chain
    needs only a logarithmic number of iterations. Once at most `edges_per_task` edges remain, a
    single task finishes with union-find. Nodes that have only self-loops are excluded.
    """
    with workspace(edges.sparkSession) as checkpoint:
        edges = checkpoint(_normalize_edges(edges))
        contractions = []
        while edges.count() > edges_per_task:
            contractions.append(
                checkpoint(_merge_targets(edges, seed=len(contractions)))
            )
            edges = checkpoint(
                _normalize_edges(_relabel_nodes(edges, contractions[-1], "a", "b"))
            )

        labels = _single_task_components(edges)
        for contraction in reversed(contractions):
            labels = _relabel_nodes(contraction, checkpoint(labels), "component")
        return materialize(labels)


def _single_task_components(edges: DataFrame) -> DataFrame:
    def union_find(batches):
        parents = {}

        def find_root(node):
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                min_root, max_root = sorted((find_root(a), find_root(b)))
                parents[max_root] = min_root
        if parents:
            yield pa.record_batch(
                [list(parents), list(map(find_root, parents))], schema=batch.schema
            )

    return (
        edges.coalesce(1).mapInArrow(union_find, edges.schema).toDF("node", "component")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.where(F.col("a") != F.col("b")).distinct()


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_priority(column: str):
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("hash"), F.col(column).alias("node")
        )

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(hash_priority("a"), hash_priority("b")).alias("lowest"),
    )
    return endpoints.groupBy("node").agg(F.min("lowest")["node"].alias("component"))


def _relabel_nodes(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace node IDs in `columns` with their component labels; unlabelled nodes are unchanged."""
    result = df
    for column in columns:
        mapping = labels.select(
            F.col("node").alias(column), F.col("component").alias("label")
        )
        result = lookup(result, mapping, column, probe=df)
        result = result.withColumn(column, F.coalesce("label", column)).drop("label")
    return result
