"""Identity verification reports for the latest snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    datediff,
    explode,
    grouping,
    percentile,
    when,
)

from shardmill.functions.control import is_active
from shardmill.functions.dates import try_parse_date
from shardmill.operators.snapshots import latest_entries
from shardmill.sources.tables import read_records


def find_overdue(records: DataFrame) -> DataFrame:
    """Return active entries whose statement was due before the snapshot date and is missing or was filed late."""
    due_on = col("due_on")
    stated_on = col("stated_on")
    statements = latest_entries(
        records,
        "company_number",
        "name",
        try_parse_date("appointment_verification_statement_due_on").alias("due_on"),
        try_parse_date("appointment_verification_statement_date").alias("stated_on"),
        is_active().alias("active"),
    )
    is_overdue = (due_on < col("snapshot_date")) & (
        stated_on.isNull() | (stated_on > due_on)
    )
    return statements.filter(col("active") & is_overdue).select(
        "link",
        "company_number",
        "name",
        "due_on",
        "stated_on",
        when(stated_on.isNull(), "missing").otherwise("late").alias("status"),
        datediff(coalesce(stated_on, "snapshot_date"), due_on).alias("days_late"),
    )


def summarize_bodies(records: DataFrame) -> DataFrame:
    """Compute entry and company counts and exact median days from verification to statement per supervisory body."""
    lag = datediff(
        try_parse_date("appointment_verification_statement_date"),
        try_parse_date("identity_verified_on"),
    )
    bodies = array_distinct(array_compact("anti_money_laundering_supervisory_bodies"))
    entries = latest_entries(
        records, "company_number", lag.alias("lag"), bodies.alias("bodies")
    )
    # Count each body's entries by company and by lag in one pass, then take a weighted median of the few distinct lags.
    counts = (
        entries.withColumn("body", explode("bodies"))
        .groupingSets(
            [["body", "company_number"], ["body", "lag"]],
            "body",
            "company_number",
            "lag",
        )
        .agg(count("*").alias("entries"), (grouping("lag") == 0).alias("is_per_lag"))
    )
    return counts.groupBy("body").agg(
        F.sum(when(col("is_per_lag"), col("entries"))).alias("entries"),
        count("company_number").alias("companies"),
        F.sum(when(col("lag").isNotNull(), col("entries")).otherwise(0)).alias(
            "timed_entries"
        ),
        percentile("lag", 0.5, col("entries")).alias("median_lag_days"),
    )


def overdue_verifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the active controllers whose identity verification statement is missing or was filed late."""
    return find_overdue(read_records(spark, data_dir))


def verification_by_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report verified controller counts and the lag from verification to statement for each supervisory body."""
    return summarize_bodies(read_records(spark, data_dir))
