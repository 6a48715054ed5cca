"""Connected components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    stack,
    struct,
    xxhash64,
)

from shardmill.operators.graph.edges import relabel_edges
from shardmill.operators.joins import skew_aware_join
from shardmill.scratch import stage, stage_result

_CONTRACTION_RADIUS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` linked to another with an arbitrary representative of its `component`, ignoring direction.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): nodes merge into the nearby node with the lowest
    hash, and the contracted graph is rehashed. Each iteration shrinks the graph by a constant factor, even for a chain.
    """
    return stage_result(edges.sparkSession, lambda: _contract_graph(edges))


def _contract_graph(edges: DataFrame) -> DataFrame:
    graph = stage(_symmetrize_edges(edges))
    mappings = []
    while not graph.isEmpty():
        mappings.append(stage(_find_local_representatives(graph, seed=len(mappings))))
        graph = stage(
            _symmetrize_edges(relabel_edges(graph, mappings[-1], "component"))
        )
    components = mappings.pop() if mappings else graph.toDF("node", "component")
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "merged")
        components = mapping.join(final_labels, "component", "left").select(
            "node", coalesce("merged", "component").alias("component")
        )
    return components


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    pairs = stack(lit(2), "source", "target", "target", "source").alias(
        "source", "target"
    )
    return edges.filter(col("source") != col("target")).select(pairs).distinct()


def _find_local_representatives(graph: DataFrame, seed: int) -> DataFrame:
    def hash_node(endpoint: str) -> Column:
        return struct(
            xxhash64(endpoint, lit(seed)).alias("hash"), col(endpoint).alias("node")
        )

    labels = graph.groupBy("source").agg(
        F.min(least(hash_node("source"), hash_node("target"))).alias("best")
    )
    for _ in range(_CONTRACTION_RADIUS - 1):
        candidates = skew_aware_join(graph, labels, "source", "inner").select(
            explode(array("source", "target")), "best"
        )
        labels = (
            candidates.toDF("source", "best")
            .groupBy("source")
            .agg(F.min("best").alias("best"))
        )
    return labels.select(
        col("source").alias("node"), col("best.node").alias("component")
    )
