"""Ownership chains, groups and cycles in the corporate holdings graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shardmill.functions.control import parent_number, share_floor
from shardmill.operators.graph.components import connected_components
from shardmill.operators.graph.edges import compute_node_degrees
from shardmill.operators.graph.paths import (
    find_cycles,
    aggregate_paths,
    compute_shortest_distances,
)
from shardmill.operators.graph.rank import page_rank
from shardmill.operators.joins import skew_aware_join
from shardmill.operators.snapshots import get_active_records
from shardmill.scratch import stage
from shardmill.sources.tables import read_records


def holding_edges(records: DataFrame) -> DataFrame:
    """Stage one edge from each active corporate controller (`source`) to each company it controls (`target`).

    `weight` is the minimum fraction of shares held, or null if no share band was filed.
    """
    edges = (
        get_active_records(records)
        .select(
            parent_number().alias("source"),
            col("company_number").alias("target"),
            share_floor().alias("floor"),
        )
        .filter(col("source").isNotNull())
        .groupBy("source", "target")
        .agg((F.max("floor") / 100).alias("weight"))
    )
    return stage(edges)


def _drop_self_loops(holdings: DataFrame) -> DataFrame:
    return holdings.filter(col("source") != col("target")).select("source", "target")


def find_groups(holdings: DataFrame) -> DataFrame:
    """Return each company's connected component and its depth from the nearest root (a company with no parent)."""
    edges = _drop_self_loops(holdings)
    roots = (
        compute_node_degrees(edges)
        .filter(col("incoming") == 0)
        .select(lit(0).alias("origin"), "node")
    )
    levels = compute_shortest_distances(roots, edges).select(
        "node", col("depth").alias("level")
    )
    members = connected_components(edges)
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    is_root = col("level").eqNullSafe(0).alias("is_top")
    return (
        skew_aware_join(members, groups, "component")
        .join(levels, "node", "left")
        .select(
            col("node").alias("company_number"),
            "group_id",
            "group_size",
            is_root,
            "level",
        )
    )


def find_rings(holdings: DataFrame) -> DataFrame:
    """Return companies in ownership cycles, with their strongly connected component and shortest cycle length."""
    members = stage(find_cycles(holdings))
    components = members.groupBy("ring").agg(
        F.min("node").alias("ring_id"), count("*").alias("ring_size")
    )
    return skew_aware_join(members, components, "ring").select(
        col("node").alias("company_number"), "ring_id", "ring_size", "shortest_loop"
    )


def sum_stakes(holdings: DataFrame) -> DataFrame:
    """Compute each holder's minimum stake in each descendant as the product of edge weights, summed over paths."""
    return aggregate_paths(holdings.filter(col("weight").isNotNull())).select(
        col("origin").alias("holder_number"),
        col("node").alias("company_number"),
        col("weight").alias("min_stake"),
        col("paths").alias("chain_count"),
        col("depth").alias("shortest_chain"),
    )


def score_influence(holdings: DataFrame) -> DataFrame:
    """Run PageRank on the reversed holdings graph, so each company splits its score equally among its parents."""
    reversed_edges = _drop_self_loops(holdings).toDF("target", "source")
    return (
        compute_node_degrees(reversed_edges)
        .join(page_rank(reversed_edges), "node")
        .select(
            col("node").alias("company_number"),
            col("incoming").alias("direct_holdings"),
            "score",
        )
    )


def corporate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign companies to corporate groups and compute their depth in the group hierarchy."""
    return find_groups(holding_edges(read_records(spark, data_dir)))


def circular_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies that control themselves through an ownership cycle."""
    return find_rings(holding_edges(read_records(spark, data_dir)))


def indirect_share_stakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each corporate holder's minimum stake in every company it holds directly or indirectly."""
    return sum_stakes(holding_edges(read_records(spark, data_dir)))


def parent_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each company's influence from its direct and indirect holdings."""
    return score_influence(holding_edges(read_records(spark, data_dir)))
