"""Export the latest snapshot as node and edge tables for graph tools."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    substring_index,
    when,
)

from shardmill.functions.control import (
    is_active,
    is_controller,
    parent_number,
    person_key,
)
from shardmill.functions.dates import try_parse_date
from shardmill.operators.snapshots import latest_entries
from shardmill.scratch import output_folder, scratch_scope, stage
from shardmill.sources.partitioned import read_partitions, write_partitions
from shardmill.sources.tables import read_records

# Node IDs are prefixed with their type. A controller with no person key or company number gets one node per entry.
NODE_TYPES = ("company", "person", "entry")


class DanglingEdgeError(RuntimeError):
    """Raised when an edge references a node that is missing from the node table."""


class ControlGraph(NamedTuple):
    nodes: DataFrame
    edges: DataFrame


def export_graph(records: DataFrame, output: str) -> ControlGraph:
    """Overwrite `<output>/nodes` and `<output>/edges`, check referential integrity, and return the written tables.

    Each node has a `node_id`, a `node_type` and its most frequent controller `name`, with ties broken in ascending
    order. Each edge aggregates the active and inactive entries in which `source_id` controls the company `target_id`.
    Both tables are partitioned by node type, as bulk loaders expect.
    """
    with scratch_scope(records.sparkSession):
        relationships = stage(_extract_control_relationships(records))
        nodes = _replace(_build_nodes(relationships), f"{output}/nodes", "node_type")
        edges = _replace(_edges(relationships), f"{output}/edges", "source_type")
    validate_edge_endpoints(nodes, edges)
    return ControlGraph(nodes, edges)


def validate_edge_endpoints(nodes: DataFrame, edges: DataFrame) -> None:
    """Raise `DanglingEdgeError` if any edge endpoint is missing from `nodes`."""
    if dangling := _edge_endpoints(edges).join(nodes, "node_id", "left_anti").first():
        raise DanglingEdgeError(
            f"An edge ends at {dangling.node_id}, which is no node."
        )


def _extract_control_relationships(records: DataFrame) -> DataFrame:
    def node_id(node_type: str, key: Column | str) -> Column:
        return concat(lit(f"{node_type}:"), key)

    source = coalesce(
        node_id("person", person_key()),
        node_id("company", parent_number()),
        node_id("entry", "link"),
    )
    return latest_entries(
        records,
        when(is_controller(), source).alias("source_id"),
        node_id("company", "company_number").alias("target_id"),
        "name",
        is_active().alias("is_active"),
        try_parse_date("notified_on").alias("notified"),
        "natures_of_control",
    ).dropna(subset=["source_id", "target_id"])


def _edge_endpoints(edges: DataFrame) -> DataFrame:
    return edges.select(
        explode(array("source_id", "target_id")).alias("node_id")
    ).distinct()


def _build_nodes(relationships: DataFrame) -> DataFrame:
    endpoints = relationships.selectExpr(
        "stack(2, source_id, name, target_id, string(NULL)) AS (node_id, name)"
    )
    most_common_name = F.min(
        when(col("name").isNotNull(), struct(-col("count"), "name"))
    )["name"]
    nodes = (
        endpoints.groupBy("node_id", "name")
        .count()
        .groupBy("node_id")
        .agg(most_common_name.alias("name"))
    )
    return nodes.withColumn("node_type", substring_index("node_id", ":", 1))


def _edges(relationships: DataFrame) -> DataFrame:
    # Explode first so that an edge with many entries collects only distinct natures instead of every entry's array.
    return (
        relationships.select(
            "*", posexplode_outer("natures_of_control").alias("position", "nature")
        )
        .groupBy("source_id", "target_id")
        .agg(
            count_if(coalesce("position", lit(0)) == 0).alias("entries"),
            bool_or("is_active").alias("is_active"),
            F.min("notified").alias("first_notified"),
            sort_array(collect_set("nature")).alias("natures"),
        )
        .withColumn("source_type", substring_index("source_id", ":", 1))
    )


def _replace(df: DataFrame, path: str, type_column: str) -> DataFrame:
    spark = df.sparkSession
    all_types = spark.range(1).select(explode(lit(list(NODE_TYPES))).alias(type_column))
    write_partitions(df, path, [type_column], all_types)
    return read_partitions(spark, path, df.schema)


def export_control_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the control graph as node and edge tables, and return the edges with source and target names."""
    nodes, edges = export_graph(
        read_records(spark, data_dir), output_folder(spark, output)
    )
    for side in ("source", "target"):
        edges = edges.join(
            nodes.select("node_id", "name").toDF(f"{side}_id", f"{side}_name"),
            f"{side}_id",
        )
    summary_columns = ("entries", "is_active", "first_notified", "natures")
    return edges.select(
        "source_id", "target_id", "source_name", "target_name", *summary_columns
    )
