"""Graph traversals: shortest distances, cycle detection and path aggregation."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    count,
    explode,
    lit,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from shardmill.operators.graph.edges import (
    MAX_FILL,
    OutgoingEdges,
    compute_node_degrees,
    relabel_edges,
)
from shardmill.operators.joins import union_all
from shardmill.scratch import stage

# Number of hops between checkpoints of the traversal state.
HOPS_PER_PASS = 4
# Beyond this depth, a traversal doubles its stride on each pass, as long as doing so is cheap.
USUAL_DEPTH = 12


class _Jumps(NamedTuple):
    """Precomputed paths of up to `stride` edges from `source` to `target`, each with its `length`."""

    table: DataFrame
    stride: int = 1

    def doubled(
        self,
        baseline_row_count: int,
        merge: Callable[[DataFrame], DataFrame],
        *extra_exprs: str,
    ) -> "_Jumps":
        """Double the stride, unless the self-join would produce far more rows than the traversal already processes.

        `extra_exprs` computes the other columns of jump `a` followed by jump `b`. `merge` aggregates parallel jumps.
        """
        full_jumps = self.table.filter(col("length") == self.stride)
        degrees = compute_node_degrees(
            union_all([full_jumps.select("target"), self.table.select("source")])
        ).dropna()
        (join_size,) = degrees.agg(
            F.sum(col("incoming").cast("double") * col("outgoing"))
        ).first()
        if not join_size or join_size > MAX_FILL * baseline_row_count:
            return self
        pairs = OutgoingEdges(self.table).extend(
            full_jumps.withColumnsRenamed({"source": "origin", "target": "node"})
        )
        new_jumps = pairs.selectExpr(
            "a.origin AS source",
            "b.target",
            "a.length + b.length AS length",
            *extra_exprs,
        )
        return _Jumps(stage(merge(self.table.unionByName(new_jumps))), 2 * self.stride)


def _expand_frontier(
    frontier: DataFrame, extend_paths: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Advance the frontier by `HOPS_PER_PASS` hops and union the rows from each hop."""
    frontiers = [frontier]
    for _ in range(HOPS_PER_PASS):
        frontiers.append(extend_paths(frontiers[-1]))
    return union_all(frontiers[1:])


def compute_shortest_distances(
    seeds: DataFrame, edges: DataFrame, below_origin: bool = False
) -> DataFrame:
    """Compute the minimum `depth` from each `origin` to each reachable `node` by multi-source breadth-first search.

    `seeds` holds the `origin` and `node` pairs at depth 0. Its other columns are propagated, and ties between paths of
    equal length go to the smallest values. With `below_origin`, a search only visits nodes that sort below its origin.
    """
    payload_columns = seeds.drop("origin", "node").columns

    def keep_shortest_paths(paths: DataFrame) -> DataFrame:
        grouped = paths.groupBy("origin", "node")
        if not payload_columns:
            return grouped.agg(F.min("depth").alias("depth"))
        return grouped.agg(
            F.min(struct("depth", *payload_columns)).alias("best")
        ).select("origin", "node", "best.*")

    def extend_paths(paths: DataFrame) -> DataFrame:
        stride_aligned = paths.filter((col("depth") - depth) % jumps.stride == 0)
        extended = outgoing.extend(stride_aligned)
        if below_origin:
            extended = extended.filter(col("peak") < col("origin"))
        return keep_shortest_paths(
            extended.withColumns(
                {"node": col("target"), "depth": col("depth") + col("length")}
            )
        )

    def keep_shortest_jumps(jumps_df: DataFrame) -> DataFrame:
        return jumps_df.groupBy("source", "target", "peak").agg(
            F.min("length").alias("length")
        )

    # `peak` is the highest node that a jump enters. It is only tracked when `below_origin` is set.
    jumps = _Jumps(
        edges.selectExpr(
            "source",
            "target",
            "1 AS length",
            f"{'target' if below_origin else 0} AS peak",
        )
    )
    outgoing, results, depth = (
        OutgoingEdges(jumps.table),
        [stage(keep_shortest_paths(seeds.withColumn("depth", lit(0))))],
        0,
    )
    while not (frontier := results[-1].filter(col("depth") == depth)).isEmpty():
        visited = union_all(results)
        if depth >= USUAL_DEPTH:
            jumps = jumps.doubled(
                edges.count() + visited.count(),
                keep_shortest_jumps,
                "greatest(a.peak, b.peak) AS peak",
            )
            outgoing = OutgoingEdges(jumps.table)
        results.append(
            stage(
                keep_shortest_paths(
                    visited.unionByName(_expand_frontier(frontier, extend_paths))
                ).filter(col("depth") > depth)
            )
        )
        depth += HOPS_PER_PASS * jumps.stride
    return union_all(results)


def find_cycles(edges: DataFrame) -> DataFrame:
    """Return each `node` on a cycle, with its strongly connected component (SCC) and shortest cycle length.

    `ring` identifies the SCC by an arbitrary member node, and `shortest_loop` holds the cycle length.

    Nodes are ranked by degree, then by hash, and each searches forwards and backwards through lower-ranked nodes
    only. Each cycle and each SCC is therefore found from its highest-ranked node. This avoids computing the transitive
    closure: no search passes through a higher-degree hub, and a chain of n nodes takes about n log n steps.
    """
    is_self_loop = col("source") == col("target")
    rank = struct(
        (col("incoming") + col("outgoing")).alias("degree"),
        xxhash64("node").alias("hash"),
        "node",
    )
    node_ranks = (
        compute_node_degrees(edges)
        .filter((col("incoming") > 0) & (col("outgoing") > 0))
        .select("node", rank.alias("rank"))
    )

    def tag_direction(endpoint: str, is_forward: bool) -> Column:
        return struct(lit(is_forward).alias("forwards"), col(endpoint).alias("rank"))

    # Combine the graph with a disjoint, reversed copy so that a single search covers both directions.
    endpoints = (
        tag_direction("source", True),
        tag_direction("target", True),
        tag_direction("target", False),
        tag_direction("source", False),
    )
    ranked_edges = relabel_edges(
        edges.filter(~is_self_loop).select("source", "target"),
        node_ranks.hint("rebalance"),
        "rank",
    )
    search_edges = stage(
        ranked_edges.select(stack(lit(2), *endpoints).alias("source", "target"))
    )
    seeds = search_edges.filter(col("target") < col("source")).selectExpr(
        "source AS origin", "source AS node"
    )
    cycle_nodes = (
        compute_shortest_distances(seeds, search_edges, below_origin=True)
        .filter(col("depth") > 0)
        .groupBy(col("origin.rank").alias("top"), "node.rank.node")
        .agg(count("*").alias("directions"), F.sum("depth").cast("int").alias("length"))
        .filter(col("directions") == 2)
        .select(explode(array("node", "top.node")).alias("node"), "top", "length")
    )
    self_loops = edges.filter(is_self_loop).select(
        col("source").alias("node"), lit(1).alias("length")
    )
    return (
        union_all([cycle_nodes, self_loops])
        .groupBy("node")
        .agg(
            coalesce(F.max("top")["node"], "node").alias("ring"),
            F.min("length").alias("shortest_loop"),
        )
    )


def aggregate_paths(edges: DataFrame) -> DataFrame:
    """Aggregate all simple paths (no repeated nodes) from each `origin` to each `node`.

    `paths` is the path count, `weight` the sum of each path's product of edge weights, and `depth` the minimum length.

    Paths are counted without being enumerated. A path cannot re-enter a strongly connected component (SCC) after
    leaving it, so it only tracks visited nodes in the current SCC, and paths with the same visited set are merged.
    Outside SCCs the cost is therefore polynomial, regardless of the number of paths.
    """
    edges = _flag_cycle_edges(edges.filter(col("source") != col("target")))
    unit_jumps = edges.selectExpr(
        "source", "target", "in_ring", "1 AS length", "weight AS factor", "1L AS ways"
    )
    empty_array = array().cast(ArrayType(edges.schema["source"].dataType))

    # To avoid double counting, a path may only take a jump shorter than the full stride as its last jump or to
    # enter an SCC. Within an SCC it advances one edge at a time.
    cycle_edges = unit_jumps.filter("in_ring").withColumn(
        "cut_short", explode(lit([False, True]))
    )

    def build_outgoing_edges() -> OutgoingEdges:
        return OutgoingEdges(
            jumps.table.withColumn("cut_short", lit(False)).unionByName(cycle_edges)
        )

    def extend_paths(paths: DataFrame) -> DataFrame:
        visited = when(
            col("in_ring"), sort_array(array_append("behind", col("node")))
        ).otherwise(empty_array)
        return (
            outgoing.extend(paths, "cut_short")
            .filter(~array_contains("behind", col("target")))
            .groupBy(
                "origin",
                col("target").alias("node"),
                visited.alias("behind"),
                (~col("in_ring") & (col("length") < jumps.stride)).alias("cut_short"),
                (col("hops") + 1).alias("hops"),
            )
            .agg(
                F.sum(col("weight") * col("factor")).alias("weight"),
                F.sum(col("paths") * col("ways")).alias("paths"),
                F.min(col("depth") + col("length")).alias("depth"),
            )
        )

    def sum_parallel_jumps(jumps_df: DataFrame) -> DataFrame:
        grouped = jumps_df.groupBy("source", "target", "in_ring", "length")
        return grouped.agg(F.sum("factor").alias("factor"), F.sum("ways").alias("ways"))

    first_hop = unit_jumps.selectExpr(
        "source AS origin",
        "target AS node",
        "in_ring",
        "factor AS weight",
        "ways AS paths",
        "1 AS depth",
        "1 AS hops",
    ).withColumns(
        {
            "behind": when(col("in_ring"), array("origin")).otherwise(empty_array),
            "cut_short": lit(False),
        }
    )
    jumps, results, hops = (
        _Jumps(unit_jumps.filter("NOT in_ring")),
        [first_hop.drop("in_ring")],
        1,
    )
    outgoing = build_outgoing_edges()
    while not (frontier := results[-1].filter(col("hops") == hops)).isEmpty():
        if hops >= USUAL_DEPTH:
            extra_exprs = (
                "a.in_ring",
                "a.factor * b.factor AS factor",
                "a.ways * b.ways AS ways",
            )
            jumps = jumps.doubled(
                edges.count() + results[-1].count(), sum_parallel_jumps, *extra_exprs
            )
            outgoing = build_outgoing_edges()
        results.append(stage(_expand_frontier(frontier, extend_paths)))
        hops += HOPS_PER_PASS
    aggregates = (
        F.sum("weight").alias("weight"),
        F.sum("paths").alias("paths"),
        F.min("depth").alias("depth"),
    )
    return union_all(results).groupBy("origin", "node").agg(*aggregates)


def _flag_cycle_edges(edges: DataFrame) -> DataFrame:
    components = stage(find_cycles(edges).select("node", "ring"))
    for endpoint in ("source", "target"):
        edges = edges.join(
            components.toDF(endpoint, f"{endpoint}_ring"), endpoint, "left"
        )
    is_cycle_edge = (col("source_ring") == col("target_ring")).eqNullSafe(True)
    return stage(
        edges.select("source", "target", "weight", is_cycle_edge.alias("in_ring"))
    )
