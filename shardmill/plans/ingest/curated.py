"""Curated ingest: load zipped shards into a strictly validated, null-free CSV table.

The output directory contains `curated` (the CSV), `quarantine` (rejected lines) and `curated_ledger` (one row
per archive, with its name and either its counts or its error).
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnull, substring_index, when

from shardmill.operators.clean import curate
from shardmill.operators.joins import union_all
from shardmill.operators.records import is_rejected, is_valid, parse_records
from shardmill.plans.ingest.landing import (
    FILE_KEY,
    PER_FEED,
    SHARD_KEY,
    acquire_shards,
    deduplicate_requested_shards,
)
from shardmill.plans.ingest.lines import quarantine
from shardmill.scratch import output_folder, stage
from shardmill.sources.archives import (
    lineage_columns,
    repartition_archives,
    repartition_lines,
    unzip_lines,
)
from shardmill.sources.csv_files import write_csv
from shardmill.sources.partitioned import BY_DATE, replace_rows
from shardmill.sources.publisher import (
    Publisher,
    RecordedPublisher,
    latest_response_ids,
    attach_content,
)
from shardmill.sources.tables import read_downloads, read_table


class CuratedIngestResult(NamedTuple):
    rows: DataFrame
    ledger: DataFrame


def ingest_curated(
    archives: DataFrame, output: str, partition_cols: Sequence[str] = BY_DATE
) -> CuratedIngestResult:
    """Curate the first member of each archive, quarantining invalid lines and skipping unreadable archives.

    The CSV is partitioned by `partition_cols`, and a rerun overwrites the partitions it covers.
    """
    lineage_cols = lineage_columns(archives)
    lines = unzip_lines(archives, "first").drop("member_no", "member_name")
    parsed = stage(parse_records(repartition_lines(lines, lineage_cols)))
    rows = curate(parsed.filter(is_valid()), keep=[*lineage_cols, "line_no"])

    is_readable = F.max("problem").isNull()
    ledger = parsed.groupBy(*lineage_cols).agg(
        F.max("problem").alias("problem"),
        when(is_readable, count_if(is_valid())).alias("curated_rows"),
        when(is_readable, count_if(is_rejected())).alias("rejected_lines"),
    )

    csv_rows = rows.drop(
        "line_no", *(name for name in lineage_cols if name not in partition_cols)
    )
    write_csv(csv_rows, f"{output}/curated", partition_cols, scope=parsed)
    quarantine(parsed, output, [*lineage_cols, "line_no"], partition_cols)
    replace_rows(ledger, f"{output}/curated_ledger", parsed.select(*partition_cols))
    return CuratedIngestResult(rows, ledger)


def curate_shards(
    shards: DataFrame,
    publisher: Publisher,
    root: str,
    landed: DataFrame | None = None,
    folders: Sequence[str] = PER_FEED,
) -> DataFrame:
    """Fetch, land, unzip, curate and write the shards, and return their ledger.

    Shards in `landed` are not fetched again, but they are curated again. Rows from previously ingested shards
    are preserved; see `acquire_shards`.
    """
    return _ingest_acquired_archives(
        *acquire_shards(shards, publisher, root, landed, folders), root, folders
    )


def _ingest_acquired_archives(
    archives: DataFrame, fetches: DataFrame, root: str, folders: Sequence[str]
) -> DataFrame:
    return fetches.join(
        ingest_curated(archives, root, [*BY_DATE, *folders]).ledger, list(SHARD_KEY)
    )


def ingest_curated_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the downloaded archives into the curated CSV table, and return its rows with their source line numbers."""
    rows = ingest_curated(
        read_downloads(spark, data_dir), output_folder(spark, output)
    ).rows
    return rows.select(
        "archive_id",
        "line_no",
        *rows.drop("archive_id", "line_no", "feed_id", "file_name").columns,
    )


def resume_curated_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume an interrupted curated ingest, fetching only the archives missing from the bucket listing."""
    root = output_folder(spark, output)
    responses = read_table(spark, data_dir, "shard_archives")
    shards = deduplicate_requested_shards(
        read_table(spark, data_dir, "ingest_requests")
    )
    listing = read_table(spark, data_dir, "landed_files").select(*FILE_KEY).distinct()
    # The listing has no file content, but each landed file is a copy of the publisher response with the same name.
    listed_files = listing.withColumn(
        "file_name", substring_index("object_key", "/", -1)
    )
    landed = listed_files.join(
        latest_response_ids(responses), ["feed_id", "file_name"], "left"
    )
    archives, fetches = acquire_shards(
        shards, RecordedPublisher(responses), root, landed
    )
    fetched = repartition_archives(
        archives.filter(isnull("archive_id")).drop("archive_id")
    )
    ledger = _ingest_acquired_archives(
        union_all([attach_content(archives, responses), fetched]),
        fetches,
        root,
        PER_FEED,
    )
    return ledger.select(*SHARD_KEY, "action", "curated_rows", "rejected_lines")
