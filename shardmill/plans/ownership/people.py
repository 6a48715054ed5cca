"""Individual controllers and the networks of companies they connect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, explode, lit

from shardmill.functions.control import person_key
from shardmill.operators.graph.components import connected_components
from shardmill.operators.graph.paths import compute_shortest_distances
from shardmill.operators.joins import skew_aware_join
from shardmill.operators.pairs import find_cooccurring_pairs
from shardmill.operators.snapshots import get_active_records
from shardmill.plans.ownership.holdings import holding_edges
from shardmill.scratch import stage
from shardmill.sources.tables import read_records


def direct_control(records: DataFrame) -> DataFrame:
    """Return the `person_key` and `company_number` of each active individual record, without deduplicating."""
    return (
        get_active_records(records)
        .select(person_key().alias("person_key"), "company_number")
        .dropna()
    )


def find_ultimate_controllers(controllers: DataFrame, holdings: DataFrame) -> DataFrame:
    """Pair each company with every person who controls it directly or indirectly, using the shortest path."""
    seeds = controllers.selectExpr(
        "person_key AS origin",
        "company_number AS node",
        "company_number AS via_company",
    )
    # Most companies have no edges in the holdings graph and can skip the traversal.
    graph_nodes = holdings.select(
        explode(array("source", "target")).alias("node")
    ).distinct()
    distances = compute_shortest_distances(
        skew_aware_join(seeds, graph_nodes, "node", "left_semi"), holdings
    )
    standalone = (
        skew_aware_join(seeds, graph_nodes, "node", "left_anti")
        .distinct()
        .withColumn("depth", lit(0))
    )
    return distances.unionByName(standalone).selectExpr(
        "node AS company_number", "origin AS person_key", "depth", "via_company"
    )


def find_networks(controllers: DataFrame) -> DataFrame:
    """Assign each company to a network of companies transitively connected by shared individual controllers.

    Linking each person's companies to their lowest company number gives the same components as linking all pairs.
    """
    controllers = stage(controllers.distinct())
    min_companies = controllers.groupBy("person_key").agg(
        F.min("company_number").alias("target")
    )
    edges = skew_aware_join(controllers, min_companies, "person_key").withColumnRenamed(
        "company_number", "source"
    )
    components = connected_components(edges).withColumnRenamed("node", "company_number")

    # Count each person only at their lowest company number to avoid double counting within a network.
    companies = edges.groupBy(col("source").alias("company_number")).agg(
        count_if(col("source") == col("target")).alias("people")
    )
    members = stage(
        companies.join(components, "company_number", "left").withColumn(
            "component", coalesce("component", "company_number")
        )
    )
    networks = members.groupBy("component").agg(
        F.min("company_number").alias("network_id"),
        count("*").alias("network_companies"),
        F.sum("people").alias("network_people"),
    )
    return skew_aware_join(members, networks, "component").drop("component", "people")


def find_co_controllers(controllers: DataFrame) -> DataFrame:
    """Return pairs of people who control two or more of the same companies."""
    pairs = find_cooccurring_pairs(
        controllers.withColumnsRenamed(
            {"person_key": "member", "company_number": "group"}
        )
    )
    return pairs.toDF("person_a", "person_b", "shared_companies", "first_company")


def ultimate_controllers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse corporate ownership chains to find the people who ultimately control each company."""
    records = read_records(spark, data_dir)
    return find_ultimate_controllers(direct_control(records), holding_edges(records))


def shared_controller_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies into networks connected by shared individual controllers."""
    return find_networks(direct_control(read_records(spark, data_dir)))


def recurring_co_controllers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of people who control two or more companies together."""
    return find_co_controllers(direct_control(read_records(spark, data_dir)))
