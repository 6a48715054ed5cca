"""Tests for graph algorithms against brute-force results and on worst-case topologies: chains, hubs and layered DAGs."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from shardmill.operators.graph.components import connected_components
from shardmill.operators.graph.edges import OutgoingEdges
from shardmill.operators.graph.paths import (
    find_cycles,
    aggregate_paths,
    compute_shortest_distances,
)
from shardmill.operators.graph.rank import page_rank
from shardmill.scratch import stage


def make_random_edges(seed, num_nodes, num_edges):
    rng = Random(seed)
    return {
        (f"n{rng.randrange(num_nodes)}", f"n{rng.randrange(num_nodes)}")
        for _ in range(num_edges)
    }


def make_chain_edges(prefix, length):
    return set(pairwise(f"{prefix}{i:04d}" for i in range(length + 1)))


def ring(prefix, length):
    return make_chain_edges(prefix, length - 1) | {
        (f"{prefix}{length - 1:04d}", f"{prefix}0000")
    }


def make_edges_df(spark, edges):
    return stage(
        spark.createDataFrame(
            [(*edge, 0.5) for edge in edges],
            "source string, target string, weight double",
        )
    )


def compute_distances(start, edges):
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for target in adjacency[node]:
            if target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances


def groups(labels_df):
    nodes_by_label = defaultdict(set)
    for node, label in labels_df.collect():
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


CYCLIC_EDGES = (
    make_random_edges(1, 60, 80) | ring("r", 11) | {("r0003", "n1"), ("self", "self")}
)


@pytest.fixture
def long_hops(request, monkeypatch):
    """If the parameter is true, enable path doubling from the start. It normally applies only to very deep graphs."""
    if request.param:
        monkeypatch.setattr("shardmill.operators.graph.paths.USUAL_DEPTH", 0)
        monkeypatch.setattr("shardmill.operators.graph.paths.HOPS_PER_PASS", 2)


def test_connected_components_of_random_graph_long_chain_and_hub(spark):
    edges = (
        make_random_edges(2, 300, 200)
        | make_chain_edges("c", 1_000)
        | {("hub", f"s{i}") for i in range(500)}
    )
    undirected_edges = {
        pair for edge in edges if edge[0] != edge[1] for pair in (edge, edge[::-1])
    }
    expected = set()
    unvisited = {source for source, _ in undirected_edges}
    while unvisited:
        component = frozenset(compute_distances(unvisited.pop(), undirected_edges))
        expected.add(component)
        unvisited -= component
    assert groups(connected_components(make_edges_df(spark, edges))) == expected


def test_shortest_distances_break_ties_by_smallest_seed(spark):
    edges = (
        CYCLIC_EDGES
        | make_chain_edges("c", 130)
        | make_chain_edges("b", 29)
        | {("b0029", "c0030"), ("c0040", "c0043")}
    )
    seeds = ["r0000", "n2", "n3", "b0000", "c0000", "alone"]
    seeds_df = spark.createDataFrame(
        [(0, seed, seed) for seed in seeds], "origin int, node string, via string"
    )
    candidates = defaultdict(list)
    for seed in seeds:
        for node, depth in compute_distances(seed, edges).items():
            candidates[node].append((depth, seed))
    actual = compute_shortest_distances(seeds_df, make_edges_df(spark, edges)).collect()
    assert sorted((row.node, row.depth, row.via) for row in actual) == sorted(
        (node, *min(candidates[node])) for node in candidates
    )


@pytest.mark.parametrize(
    ("edges", "long_hops"),
    [
        (CYCLIC_EDGES, False),
        (CYCLIC_EDGES, True),
        (make_random_edges(3, 25, 70), False),
    ],
    indirect=["long_hops"],
)
def test_finds_strongly_connected_components_and_shortest_cycles(
    spark, edges, long_hops
):
    distances = {
        node: compute_distances(node, edges) for edge in edges for node in edge
    }
    cycle_lengths = defaultdict(list)
    for source, target in edges:
        if source in distances[target]:
            cycle_lengths[target].append(distances[target][source] + 1)
    cycles_df = stage(find_cycles(make_edges_df(spark, edges)))
    assert dict(cycles_df.select("node", "shortest_loop").collect()) == {
        node: min(cycle_lengths[node]) for node in cycle_lengths
    }
    expected = {
        frozenset(other for other in distances[node] if node in distances[other])
        for node in cycle_lengths
    }
    assert groups(cycles_df.select("node", "ring")) == expected


def test_finds_cycles_through_hub_without_searching_from_every_node(spark):
    num_cycles = 20_000
    edges = {
        edge
        for n in range(num_cycles)
        for edge in pairwise(("hub", f"a{n}", f"b{n}", "hub"))
    }
    summary = (
        find_cycles(make_edges_df(spark, edges))
        .groupBy("ring", "shortest_loop")
        .count()
        .collect()
    )
    assert list(map(tuple, summary)) == [("hub", 3, 2 * num_cycles + 1)]


@pytest.mark.parametrize(
    ("edges", "long_hops"),
    [
        (CYCLIC_EDGES, False),
        (CYCLIC_EDGES | make_chain_edges("c", 6) | {("c0006", "r0001")}, True),
        (make_random_edges(4, 7, 30), False),
    ],
    indirect=["long_hops"],
)
def test_path_aggregates_match_brute_force_enumeration(spark, edges, long_hops):
    lengths_by_pair = defaultdict(list)
    paths = [(node,) for node in {source for source, _ in edges}]
    for path in paths:
        for source, target in edges:
            if source == path[-1] and target not in path:
                paths.append((*path, target))
                lengths_by_pair[path[0], target].append(len(path))
    expected = {
        pair: (sum(0.5**length for length in lengths), len(lengths), min(lengths))
        for pair, lengths in lengths_by_pair.items()
    }
    totals = aggregate_paths(make_edges_df(spark, edges)).collect()
    assert {
        (row.origin, row.node): (row.weight, row.paths, row.depth) for row in totals
    } == expected


def test_counts_paths_in_layered_dag_without_enumeration(spark):
    edges = {
        (f"{level}-{a}", f"{level + 1}-{b}")
        for level in range(12)
        for a in range(8)
        for b in range(8)
    }
    total = (
        aggregate_paths(make_edges_df(spark, edges))
        .filter("origin = '0-0' AND node = '12-0'")
        .first()
    )
    assert (total.paths, total.weight, total.depth) == (8**11, 8**11 / 2**12, 12)


HUB_EDGES = {
    edge for i in range(300) for edge in ((f"n{i}", "hub"), ("hub", f"n{i * 2}"))
}


@pytest.mark.parametrize(
    "edges",
    [
        CYCLIC_EDGES | {(f"s{n}", "r0000") for n in range(400)},
        make_chain_edges("c", 40),
        HUB_EDGES,
    ],
)
def test_page_rank_matches_exact_solution_within_tolerance(spark, edges):
    nodes = sorted({node for edge in edges for node in edge})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        adjacency[nodes.index(target), nodes.index(source)] = 1
    exact_scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(0).clip(1),
        np.full(len(nodes), 0.15),
    )
    scores = dict(page_rank(make_edges_df(spark, edges)).collect())
    assert scores == pytest.approx(
        dict(zip(nodes, exact_scores, strict=True)), rel=1e-3
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_extending_paths_through_hub_limits_partition_skew(spark, broadcasts):
    session = spark.newSession()
    if not broadcasts:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    hub_edges = [
        edge
        for i in range(1_000)
        for edge in ((f"above{i}", "hub"), ("hub", f"below{i}"))
    ]
    frontier_df = stage(
        session.range(1_000, numPartitions=1).selectExpr(
            "id AS origin", "'hub' AS node"
        )
    )
    extended_df = OutgoingEdges(make_edges_df(session, hub_edges)).extend(frontier_df)
    partition_counts = [
        count
        for _, count in extended_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == 1_000_000 > 4 * max(partition_counts)


def test_traversals_through_hub_stage_each_row_once(spark):
    hub_edges = {
        edge
        for i in range(200)
        for edge in ((f"above{i}", "hub"), ("hub", f"below{i}"))
    }
    edges = hub_edges | make_chain_edges("c", 6) | {("below0", "c0000")}
    edges_df = make_edges_df(spark, edges)
    expected = {
        (start, node): depth
        for start, _ in edges
        for node, depth in compute_distances(start, edges).items()
    }
    distances_df = compute_shortest_distances(
        edges_df.selectExpr("source AS origin", "source AS node"), edges_df
    )
    assert {
        (row.origin, row.node): row.depth for row in distances_df.collect()
    } == expected
    assert sum(
        pq.read_metadata(file).num_rows for file in distances_df.inputFiles()
    ) == len(expected)
    weights = {
        (row.origin, row.node): row.weight
        for row in aggregate_paths(edges_df).collect()
    }
    assert weights == {pair: 0.5**depth for pair, depth in expected.items() if depth}
