"""Streaming jobs that track changes to register entries from incoming lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from shardmill.functions.control import is_active
from shardmill.operators.clean import curate
from shardmill.operators.records import get_valid_records
from shardmill.operators.snapshots import latest_entries
from shardmill.plans.history.current import ENTRY_VALUE_COLUMNS
from shardmill.scratch import output_folder, stage
from shardmill.sources.tables import read_records, stream_lines
from shardmill.streaming.running import (
    StreamJob,
    deduplicate_stream,
    start_appending,
    start_upserting,
)


def _records_with_link(lines: DataFrame) -> DataFrame:
    return get_valid_records(lines).filter(col("link").isNotNull())


def start_latest_entries(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Upsert each link's latest record to `<output>/latest_entries`, by snapshot date so late data cannot revert it."""
    latest_df = (
        _records_with_link(lines)
        .groupBy("link")
        .agg(
            max_by(
                struct(*ENTRY_VALUE_COLUMNS), struct("snapshot_date", "line_id")
            ).alias("newest"),
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
            count("*").alias("sightings"),
        )
        .select("link", "newest.*", "first_seen", "last_seen", "sightings")
    )
    return start_upserting(latest_df, ["link"], output, "latest_entries", every)


def start_distinct_versions(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Append each combination of company, link and etag to `<output>/distinct_versions` when it is first seen."""
    versions = curate(
        _records_with_link(lines), columns=["company_number", "link", "etag"]
    )
    return start_appending(
        deduplicate_stream(versions), output, "distinct_versions", every, "update"
    )


def start_cessation_alerts(
    lines: DataFrame, records: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Append to `<output>/cessation_alerts` when an entry active in `records` ceases, once per link and `ceased_on`."""
    latest_df = latest_entries(
        records, "company_number", "name", "kind", is_active().alias("active")
    )
    active_df = stage(
        latest_df.filter("active").select("link", "company_number", "name", "kind")
    )
    cessations = deduplicate_stream(
        curate(
            _records_with_link(lines).filter(~is_active()),
            columns=["link", "ceased_on"],
        )
    )
    return start_appending(
        cessations.join(active_df, "link"), output, "cessation_alerts", every, "update"
    )


def stream_upsert_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming lines into a table holding the latest version of each entry."""
    return start_latest_entries(
        stream_lines(spark, data_dir), output_folder(spark, output)
    ).finish()


def stream_distinct_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate entry versions across daily snapshots, which repeat nearly all of them."""
    return start_distinct_versions(
        stream_lines(spark, data_dir), output_folder(spark, output)
    ).finish()


def stream_cessation_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert when an incoming line shows that a previously active controller has ceased."""
    lines = stream_lines(spark, data_dir)
    records = read_records(spark, data_dir)
    return start_cessation_alerts(lines, records, output_folder(spark, output)).finish()
