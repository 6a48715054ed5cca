"""Completeness checks and line counts by parse status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    max_by,
    octet_length,
    schema_of_variant,
    try_variant_get,
    when,
)

from shardmill.functions.text import fingerprint, trim_line
from shardmill.operators.records import (
    is_valid,
    line_count_aggregates,
    parse_records,
    trim_lines,
    with_parsed_document,
)
from shardmill.plans.ingest.landing import SHARD_KEY
from shardmill.sources.tables import read_lines, read_table


def count_lines_by_status(lines: DataFrame) -> DataFrame:
    """Count lines by status, duplicate valid lines, distinct companies and bytes for each shard."""
    hashed_lines = lines.withColumns(
        {"size": octet_length("raw_line"), "text": fingerprint(trim_line("raw_line"))}
    )
    return (
        parse_records(hashed_lines)
        .groupBy(*SHARD_KEY)
        .agg(
            *line_count_aggregates(),
            (
                count_if(is_valid()) - count_distinct(when(is_valid(), col("text")))
            ).alias("repeated_lines"),
            count_distinct(when(is_valid(), col("company_number"))).alias("companies"),
            F.sum("size").alias("text_bytes"),
        )
    )


def compare_with_summaries(lines: DataFrame) -> DataFrame:
    """Compare the count in the publisher's last summary line with the data lines received, per feed and date."""
    text = col("line_text")
    # A summary line must contain "summary" literally or use Unicode escapes, so nearly all lines can skip parsing.
    candidate = when(text.contains("summary") | text.contains(r"\u00"), text)
    record_count = try_variant_get("document", "$.data.record_count", "variant")
    is_summary = (try_variant_get("document", "$.data.kind", "string") == "summary") & (
        schema_of_variant(record_count) == "BIGINT"
    )
    expected = col("declared_count")
    actual = col("found_count")
    return (
        with_parsed_document(trim_lines(lines), candidate)
        .withColumn("declared_count", when(is_summary, record_count.cast("bigint")))
        .groupBy("feed_id", "snapshot_date")
        .agg(
            max_by(expected, when(expected.isNotNull(), col("line_id"))).alias(
                "declared_count"
            ),
            count_if((text != "") & expected.isNull()).alias("found_count"),
            count_distinct("shard").alias("shard_count"),
        )
        .withColumn(
            "verdict",
            when(expected.isNull(), "no_summary")
            .when(actual < expected, "short")
            .when(actual > expected, "over")
            .otherwise("match"),
        )
    )


def shard_line_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, rejected and valid lines in each shard, and report duplicates."""
    return count_lines_by_status(read_lines(spark, data_dir))


def check_summary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each snapshot's line count with the publisher's total to detect missing or truncated shards."""
    return compare_with_summaries(read_table(spark, data_dir, "snapshot_lines"))
