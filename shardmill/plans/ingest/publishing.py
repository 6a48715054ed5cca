"""Atomically publish snapshots that pass the completeness check.

Each run writes the complete snapshots to a new, hidden batch directory. They become visible only when the small
releases table points to that batch, so readers see a feed's old or new snapshot in full even if a run is interrupted.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, lit, struct, when
from pyspark.sql.types import StructField, StructType

from shardmill.operators.clean import curate
from shardmill.operators.records import is_valid, parse_records
from shardmill.plans.ingest.lines import LINE_LINEAGE_COLUMNS, quarantine
from shardmill.plans.quality.completeness import compare_with_summaries
from shardmill.schema import COLUMN_TYPES, CURATED_COLUMNS
from shardmill.scratch import output_folder, scratch_scope, stage
from shardmill.sources.keyed_table import KeyedTable
from shardmill.sources.partitioned import read_partitions, replace_rows
from shardmill.sources.tables import read_lines

_SNAPSHOT_KEY = ["snapshot_date", "feed_id"]
_RELEASE_SCHEMA = "feed_id bigint, snapshot_date date, line_count bigint, batch string, newest_date date"


def publish_snapshots(lines: DataFrame, folder: str) -> None:
    """Publish each feed's latest snapshot whose line count matches the publisher's last summary line.

    `lines` must contain every line received for the snapshots it covers. Rejected lines go to `<folder>/quarantine`,
    and snapshots that fail the check go to `<folder>/incomplete` with their expected and actual counts. A feed never
    reverts to an older snapshot, and keeps the published one even if extra lines later cause a count mismatch.
    Superseded batches are retained until expired.
    """
    spark = lines.sparkSession
    releases = _releases_table(spark, folder)
    batch_id = f"run-{uuid4().hex}"
    with scratch_scope(spark):
        checks = stage(compare_with_summaries(lines))
        parsed = stage(parse_records(lines.select(*LINE_LINEAGE_COLUMNS, "raw_line")))
        quarantine(parsed, folder, scope=_SNAPSHOT_KEY)
        replace_rows(
            checks.filter(col("verdict") != "match"),
            f"{folder}/incomplete",
            checks.select(*_SNAPSHOT_KEY),
        )

        changes = stage(_find_changed_releases(releases.read(), checks, batch_id))
        if changes.isEmpty():
            return
        to_publish = changes.filter(col("batch") == batch_id)
        if not to_publish.isEmpty():
            curated = curate(
                parsed.filter(is_valid()).join(to_publish, _SNAPSHOT_KEY, "left_semi"),
                keep=["line_id", *_SNAPSHOT_KEY],
            )
            curated.write.partitionBy("feed_id").parquet(
                f"{folder}/_snapshots/batch={batch_id}"
            )
        releases.upsert(changes)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Return the curated rows of each feed's published snapshot, with its lag in days behind the latest received."""
    releases = _releases_table(spark, folder).read().filter(col("batch").isNotNull())
    # Safe to collect: there is at most one batch per run.
    batch_partitions = [
        f"batch={batch_id}"
        for (batch_id,) in releases.select("batch").distinct().collect()
    ]
    lineage_schema = StructType.fromDDL("line_id bigint, batch string, feed_id bigint")
    schema = StructType(
        [
            *lineage_schema,
            *(StructField(name, COLUMN_TYPES[name]) for name in CURATED_COLUMNS),
        ]
    )
    published = read_partitions(
        spark, f"{folder}/_snapshots", schema, batch_partitions
    ).join(releases, ["batch", "feed_id"])
    days_behind = datediff("newest_date", "snapshot_date").alias("days_behind")
    return published.select(
        "line_id", "feed_id", "snapshot_date", days_behind, *CURATED_COLUMNS
    )


def _releases_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{folder}/releases", ["feed_id"], StructType.fromDDL(_RELEASE_SCHEMA)
    )


def _find_changed_releases(
    releases: DataFrame, checks: DataFrame, batch_id: str
) -> DataFrame:
    """Return the releases to upsert: feeds with a newer or larger complete snapshot, or just a later `newest_date`."""
    candidate = struct(
        "snapshot_date",
        col("found_count").alias("line_count"),
        lit(batch_id).alias("batch"),
    )
    candidates = checks.groupBy("feed_id").agg(
        F.max(when(col("verdict") == "match", candidate)).alias("offered"),
        F.max("snapshot_date").alias("seen_date"),
    )
    published = releases.select(
        "feed_id",
        struct("snapshot_date", "line_count", "batch").alias("held"),
        "newest_date",
    )
    candidate_date = col("offered.snapshot_date")
    published_date = col("held.snapshot_date")
    has_more_lines = (candidate_date == published_date) & (
        col("offered.line_count") > col("held.line_count")
    )
    should_publish = candidate_date.isNotNull() & (
        published_date.isNull() | (candidate_date > published_date) | has_more_lines
    )
    latest_date = greatest("seen_date", "newest_date")
    return (
        candidates.join(published, "feed_id", "left")
        .filter(should_publish | ~latest_date.eqNullSafe(col("newest_date")))
        .withColumn(
            "release", when(should_publish, col("offered")).otherwise(col("held"))
        )
        .select("feed_id", "release.*", latest_date.alias("newest_date"))
    )


def publish_complete_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each feed's latest complete snapshot as a curated table and return the published rows."""
    folder = f"{output_folder(spark, output)}/published"
    publish_snapshots(read_lines(spark, data_dir), folder)
    return read_published(spark, folder)
