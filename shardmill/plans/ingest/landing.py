"""Resolve ingest requests to shards, find the missing shards and land them in the raw zone."""

from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    struct,
    substring_index,
    when,
)

from shardmill.functions.dates import to_utc_date
from shardmill.functions.naming import (
    parse_archive_date,
    format_archive_name,
    parse_archive_shard,
    build_partition_prefix,
    replace_extension,
    build_storage_key,
)
from shardmill.operators.joins import union_all
from shardmill.schema import SHARDS_PER_SNAPSHOT
from shardmill.scratch import output_folder, stage
from shardmill.sources.publisher import Publisher, is_served
from shardmill.sources.raw_zone import land_files, list_files
from shardmill.sources.tables import DECLARED_SCHEMAS, read_table
from shardmill.storage import exists

SHARD_KEY = ("feed_id", "snapshot_date", "shard")
FILE_KEY = ("feed_id", "object_key")

# The two ways to partition a day's output. A run overwrites each partition in full. Partitioning by feed avoids
# small files when shards are small. Partitioning by shard makes it cheap to reprocess a single large shard.
PER_FEED = ("feed_id",)
PER_SHARD = ("feed_id", "shard")


def make_requests(
    spark: SparkSession,
    base_url: str,
    dates: Iterable[date | None] = (None,),
    shards: Iterable[int | None] = (None,),
    feed_id: int = 1,
) -> DataFrame:
    """Build ingest requests for the given dates and shards of one feed. Defaults to all shards for today (UTC)."""
    now = datetime.now(UTC)
    rows = [
        (request_id, feed_id, base_url, day, shard, shard, now)
        for request_id, (day, shard) in enumerate(product(dates, shards), start=1)
    ]
    return spark.createDataFrame(rows, DECLARED_SCHEMAS["ingest_requests"])


def expand_requests(
    requests: DataFrame, num_shards: int = SHARDS_PER_SNAPSHOT
) -> DataFrame:
    """Expand each request to one row per valid shard in its range, with its `file_name`, `url` and `object_key`.

    A null range bound defaults to the first or last shard, and a null date defaults to the UTC date of the request.
    """
    first = greatest("first_shard", lit(1))
    last = least("last_shard", lit(num_shards))
    return (
        requests.withColumn(
            "snapshot_date", coalesce("snapshot_date", to_utc_date("requested_at"))
        )
        .withColumn("shard", explode(when(first <= last, sequence(first, last))))
        .withColumn(
            "file_name", format_archive_name("snapshot_date", "shard", num_shards)
        )
        .withColumn("url", concat("base_url", lit("/"), "file_name"))
        .withColumn("object_key", build_storage_key("snapshot_date", "file_name"))
        .select(
            "request_id", "requested_at", *SHARD_KEY, "file_name", "url", "object_key"
        )
    )


def build_manifest(
    requests: DataFrame, num_shards: int = SHARDS_PER_SNAPSHOT
) -> DataFrame:
    """Return the shards of each request, with their URL, derived file names and raw zone key."""
    return expand_requests(requests.distinct(), num_shards).select(
        "request_id",
        *SHARD_KEY,
        "file_name",
        "url",
        replace_extension("file_name", ".txt").alias("text_name"),
        replace_extension("file_name", ".parquet").alias("parquet_name"),
        replace_extension("file_name", ".csv").alias("csv_name"),
        col("object_key").alias("raw_key"),
    )


def deduplicate_requested_shards(
    requests: DataFrame, num_shards: int = SHARDS_PER_SNAPSHOT
) -> DataFrame:
    """Return one row per requested shard, with its request count, first request time and the latest request's URL."""
    return (
        expand_requests(requests.distinct(), num_shards)
        .groupBy(*SHARD_KEY, "file_name", "object_key")
        .agg(
            max_by("url", struct("requested_at", "request_id")).alias("url"),
            count("*").alias("request_count"),
            F.min("requested_at").alias("first_requested_at"),
        )
    )


def find_missing_shards(shards: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the shards whose exact key is not in their feed's listing. A file of any size counts as landed."""
    return shards.join(landed.select(*FILE_KEY), list(FILE_KEY), "left_anti")


def list_landed(shards: DataFrame, root: str) -> DataFrame:
    """List the files in the raw zone under `root` for the feeds and dates of the given shards."""
    return list_files(
        shards.select(
            "feed_id", build_partition_prefix("snapshot_date").alias("prefix")
        ),
        root,
    )


class AcquisitionResult(NamedTuple):
    """The `archives` to ingest, plus `fetches`, which holds each requested shard's `action` and `fetch_error`.

    The action is `reused`, `fetched` or `unavailable`.
    """

    archives: DataFrame
    fetches: DataFrame


def acquire_shards(
    shards: DataFrame,
    publisher: Publisher,
    root: str,
    landed: DataFrame | None = None,
    folders: Sequence[str] = PER_FEED,
) -> AcquisitionResult:
    """Fetch and land the shards.

    `landed` lists files that do not need fetching, and must be unique by `feed_id` and `object_key`. Each row has
    either a `path` or the `archive_id` of a recorded response from which the caller reads the content.

    Overwriting an output partition must not lose data from earlier runs. A shard that cannot be fetched therefore
    falls back to its previously landed copy, if any, and the archives include the other landed shards in the same
    partitions (by snapshot date and `folders`).
    """
    shards = stage(shards.select(*SHARD_KEY, "file_name", "url", "object_key"))
    is_first_run = not exists(shards.sparkSession, root)
    acquired = _fetch_or_reuse(shards, publisher, root, landed)
    if not is_first_run:
        existing = _list_landed_archives(shards, root).join(
            shards, ["snapshot_date", *folders], "left_semi"
        )
        use_fallback = (col("action") == "unavailable") & col(
            "earlier_path"
        ).isNotNull()
        acquired = (
            acquired.join(
                existing.withColumnRenamed("path", "earlier_path"),
                [*SHARD_KEY, "file_name"],
                "full",
            )
            .withColumn("action", when(use_fallback, "reused").otherwise(col("action")))
            .withColumn("path", coalesce("path", "earlier_path"))
            .drop("earlier_path")
        )
    acquired = stage(acquired)
    fetches = acquired.filter(col("action").isNotNull()).select(
        *SHARD_KEY, "action", "fetch_error"
    )
    return AcquisitionResult(acquired.drop("action", "fetch_error"), fetches)


def _fetch_or_reuse(
    shards: DataFrame, publisher: Publisher, root: str, landed: DataFrame | None
) -> DataFrame:
    pending, results = shards, []
    if landed is not None:
        stored = landed.select(
            *FILE_KEY,
            *(name for name in ("path", "archive_id") if name in landed.columns),
        )
        pending = find_missing_shards(shards, landed)
        results.append(
            shards.join(stored, list(FILE_KEY)).withColumn("action", lit("reused"))
        )
    fetch_results = publisher.fetch(pending, root).select(
        *SHARD_KEY, "path", col("error").alias("fetch_error")
    )
    action = when(col("path").isNull(), "unavailable").otherwise("fetched")
    results.append(
        pending.join(fetch_results, list(SHARD_KEY), "left").withColumn(
            "action", action
        )
    )
    return union_all(results).drop("url", "object_key")


def _list_landed_archives(shards: DataFrame, root: str) -> DataFrame:
    return (
        list_landed(shards, root)
        .withColumn("file_name", substring_index("object_key", "/", -1))
        .withColumns(
            {
                "snapshot_date": parse_archive_date("file_name"),
                "shard": parse_archive_shard("file_name"),
            }
        )
        .filter(col("object_key") == build_storage_key("snapshot_date", "file_name"))
        .select(*SHARD_KEY, "file_name", "path")
    )


def land_responses(responses: DataFrame, root: str) -> DataFrame:
    """Land every response that delivered a file, even a corrupt one, and return the write results by `archive_id`.

    If a file has multiple responses, the raw zone keeps the latest.
    """
    successful = responses.filter(is_served()).select(
        "archive_id",
        "feed_id",
        "served_at",
        build_storage_key("snapshot_date", "file_name").alias("object_key"),
        "content",
    )
    write_results = land_files(successful, root)
    latest_duplicates = (
        write_results.groupBy(*FILE_KEY)
        .agg(
            count("*").alias("answers"),
            F.max(struct("served_at", "archive_id")).alias("latest"),
        )
        .filter(col("answers") > 1)
        .select("latest.archive_id")
    )
    if not latest_duplicates.isEmpty():
        land_files(successful.join(latest_duplicates, "archive_id", "left_semi"), root)
    return write_results


def snapshot_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the shards for each request, with their URL, file names and raw zone key."""
    return build_manifest(read_table(spark, data_dir, "ingest_requests"))


def pending_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the requested shards that are not yet in the raw zone."""
    shards = deduplicate_requested_shards(
        read_table(spark, data_dir, "ingest_requests")
    )
    pending = find_missing_shards(shards, read_table(spark, data_dir, "landed_files"))
    return pending.select(
        *SHARD_KEY, "file_name", "request_count", "first_requested_at"
    )


def land_raw_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store every published archive byte for byte in the raw zone, and return its key, size and checksum."""
    responses = read_table(spark, data_dir, "shard_archives")
    write_results = land_responses(responses, output_folder(spark, output))
    status = when(col("sha256").isNull(), "failed").otherwise("landed")
    return (
        responses.select("archive_id", "feed_id")
        .join(write_results.drop("feed_id"), "archive_id", "left")
        .select(
            "archive_id",
            "feed_id",
            status.alias("status"),
            "object_key",
            "size_bytes",
            "sha256",
        )
    )
