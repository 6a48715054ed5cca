"""Reports with one row per company or corporate controller."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from shardmill.functions.control import (
    is_active,
    is_controller,
    parent_number,
    share_floor,
)
from shardmill.functions.dates import try_parse_date
from shardmill.operators.joins import skew_aware_join
from shardmill.operators.snapshots import latest_entries
from shardmill.sources.tables import read_records


def summarize_companies(records: DataFrame) -> DataFrame:
    """Return entry counts, dates and control state (none, sole or joint) for each company in the latest snapshot."""
    active, kind = col("active"), col("kind")
    controllers = count_if(active & is_controller())
    return (
        latest_entries(
            records,
            "company_number",
            "kind",
            "notified_on",
            "ceased_on",
            is_active().alias("active"),
        )
        .filter(col("company_number").isNotNull())
        .groupBy("company_number")
        .agg(
            count("*").alias("entries"),
            count_if(active).alias("active_entries"),
            count_if(active & (kind == "individual")).alias("active_individuals"),
            count_if(active & (kind == "corporate")).alias("active_corporates"),
            F.min(try_parse_date("notified_on")).alias("first_notified"),
            F.max(try_parse_date("ceased_on")).alias("last_ceased"),
            when(controllers == 0, "none")
            .when(controllers == 1, "sole")
            .otherwise("joint")
            .alias("control_state"),
        )
    )


def find_overallocations(records: DataFrame) -> DataFrame:
    """Return companies where the lower bounds of the active share bands sum to more than 100 percent."""
    return (
        latest_entries(
            records, "company_number", when(is_active(), share_floor()).alias("floor")
        )
        .dropna(subset=["company_number", "floor"])
        .groupBy("company_number")
        .agg(
            F.sum("floor").alias("floor_total"),
            count("*").alias("holders"),
            count_if(col("floor") >= 50).alias("majority_holders"),
        )
        .filter(col("floor_total") > 100)
    )


def resolve_parents(records: DataFrame) -> DataFrame:
    """Return each corporate entry with the controller's normalized company number and its register match status."""
    parent = col("parent_number")
    all_entries = latest_entries(
        records,
        "company_number",
        "kind",
        "name",
        parent_number().alias("parent_number"),
        is_active().alias("active"),
    )
    companies = all_entries.groupBy(col("company_number").alias("parent_number")).agg(
        count_if("active").alias("parent_active_entries")
    )
    status = (
        when(parent.isNull(), "no_number")
        .when(parent == col("company_number"), "self")
        .when(col("parent_active_entries").isNotNull(), "registered")
        .otherwise("outside")
    )
    return skew_aware_join(
        all_entries.filter(col("kind") == "corporate"), companies, "parent_number"
    ).select(
        "link",
        "company_number",
        "name",
        "parent_number",
        status.alias("status"),
        "parent_active_entries",
    )


def company_control_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each company's current controllers and control dates."""
    return summarize_companies(read_records(spark, data_dir))


def overallocated_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies whose active controllers together declare more than 100 percent of the shares."""
    return find_overallocations(read_records(spark, data_dir))


def resolve_corporate_controllers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each corporate controller to its own records in the register by normalized company number."""
    return resolve_parents(read_records(spark, data_dir))
