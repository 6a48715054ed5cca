"""Check archive integrity, audit the raw zone, and reconcile the curated and exploded ingests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    max_by,
    octet_length,
    struct,
    when,
)

from shardmill.functions.naming import build_storage_key
from shardmill.operators.records import is_valid, parse_records
from shardmill.plans.ingest.exploded import read_validated_lines
from shardmill.plans.ingest.landing import FILE_KEY
from shardmill.schema import RAW_ZONE
from shardmill.sources.archives import inspect_archives, repartition_lines, unzip_lines
from shardmill.sources.publisher import is_served
from shardmill.sources.tables import HTTP_OK, read_downloads, read_table


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return each publisher response's first validation error, or `ok`, with its compressed and uncompressed size."""
    bodies = responses.select(
        "archive_id",
        "file_name",
        (col("content").isNotNull() & (col("http_status") != HTTP_OK)).alias(
            "is_error_page"
        ),
        octet_length("content").cast("bigint").alias("content_bytes"),
        when(is_served(), col("content")).alias("content"),
    )
    status = when(col("is_error_page"), "http_error").otherwise(col("verdict"))
    return inspect_archives(bodies).select(
        "archive_id",
        status.alias("verdict"),
        "content_bytes",
        "member_count",
        "unpacked_bytes",
    )


def audit_raw_zone(responses: DataFrame, file_listing: DataFrame) -> DataFrame:
    """Classify every served or stored file as `ok`, `missing`, `stray` or `wrong_size`."""
    expected_files = (
        responses.filter(is_served())
        .withColumns(
            {
                "object_key": build_storage_key("snapshot_date", "file_name"),
                "size": octet_length("content"),
            }
        )
        .groupBy(*FILE_KEY)
        .agg(
            max_by("size", struct("served_at", "archive_id"))
            .cast("bigint")
            .alias("expected_bytes")
        )
    )
    stored_files = (
        file_listing.filter(col("object_key").startswith(f"{RAW_ZONE}/"))
        .groupBy(*FILE_KEY)
        .agg(F.max("size_bytes").alias("stored_bytes"))
    )
    finding = (
        when(col("stored_bytes").isNull(), "missing")
        .when(col("expected_bytes").isNull(), "stray")
        .when(col("expected_bytes") != col("stored_bytes"), "wrong_size")
        .otherwise("ok")
    )
    files = expected_files.join(stored_files, list(FILE_KEY), "full")
    return files.select(
        *FILE_KEY, finding.alias("finding"), "expected_bytes", "stored_bytes"
    )


def reconcile_ingests(archives: DataFrame) -> DataFrame:
    """Report which ingests accept each archive and how many lines are loaded by both or by only one.

    No line-level join is needed. The exploded ingest loads an archive member in full or not at all, so when it
    accepts the member that the curated ingest reads, its lines are a superset of the curated lines.
    """
    archives = archives.select("archive_id", "file_name", "content")
    has_no_errors = count("problem") == 0
    curated_counts = (
        parse_records(repartition_lines(unzip_lines(archives, "first"), ["archive_id"]))
        .groupBy("archive_id")
        .agg(has_no_errors.alias("curated_ok"), count_if(is_valid()).alias("curated"))
    )
    exploded_counts = (
        read_validated_lines(archives)
        .groupBy("archive_id")
        .agg(
            has_no_errors.alias("exploded_ok"),
            when(has_no_errors, count("line_text")).otherwise(0).alias("exploded"),
            F.max("member_no").alias("member_no"),
        )
    )
    overlap_count = when(
        col("exploded_ok") & (col("member_no") == 1), col("curated")
    ).otherwise(0)
    return curated_counts.join(exploded_counts, "archive_id").select(
        "archive_id",
        "curated_ok",
        "exploded_ok",
        overlap_count.alias("in_both"),
        (col("curated") - overlap_count).alias("curated_only"),
        (col("exploded") - overlap_count).alias("exploded_only"),
    )


def archive_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every downloaded archive before ingest and report integrity errors."""
    return validate_responses(read_table(spark, data_dir, "shard_archives"))


def raw_zone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the raw zone with the publisher's responses to find missing, partially written and unexpected files."""
    return audit_raw_zone(
        read_table(spark, data_dir, "shard_archives"),
        read_table(spark, data_dir, "landed_files"),
    )


def reconcile_curated_exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile record counts between the curated and exploded tables for each archive."""
    return reconcile_ingests(read_downloads(spark, data_dir))
