"""Repair feed buckets after an interrupted run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    current_timestamp,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha2,
    struct,
    substring_index,
    unix_micros,
    when,
)

from shardmill.functions.naming import build_storage_key
from shardmill.plans.ingest.landing import FILE_KEY
from shardmill.schema import RAW_ZONE
from shardmill.scratch import stage
from shardmill.sources.publisher import attach_content, is_served
from shardmill.sources.raw_zone import feed_bucket, land_files
from shardmill.sources.stored_files import list_tree, move_files, with_stored_digest
from shardmill.storage import qualify

QUARANTINE_PREFIX = "quarantine/"


class UploadMismatchError(OSError):
    """Raised when a stored file's checksum does not match the uploaded content."""


def repair_buckets(responses: DataFrame, root: str) -> DataFrame:
    """Sync each file's raw key under `<root>/feed=<feed_id>` with the publisher's latest successful response.

    Returns an `action` and a `final_key` for each expected or stored file, and appends them to
    `<root>/repair_log`:

    - `uploaded`, `replaced` or `kept` for an expected file that was missing, different or already correct. These rows
      also include `size_bytes` and `sha256`, verified against the stored content.
    - `set_aside` for a misplaced or `.tmp` copy of an expected file in the raw zone. It is moved under `quarantine/`
      only after every upload is verified. If that key exists, a timestamp is appended so no copy is overwritten.
    - `untouched` for any other file.

    Actions are derived from the current bucket contents, so an interrupted repair can be resumed by rerunning it.
    """
    spark = responses.sparkSession
    root = qualify(spark, root)
    plan = stage(
        _plan_repairs(stage(expected_files(responses)), _list_stored_files(spark, root))
    )
    _upload(plan.filter(col("action").isin("uploaded", "replaced")), responses, root)
    to_quarantine = plan.filter(col("action") == "set_aside")
    move_files(
        to_quarantine.withColumn("target", concat(feed_bucket(root), "final_key"))
    )
    actions = plan.select(*FILE_KEY, "action", "final_key", "size_bytes", "sha256")
    actions.withColumn("repaired_at", current_timestamp()).write.mode("append").parquet(
        f"{root}/repair_log"
    )
    return actions


def expected_files(responses: DataFrame) -> DataFrame:
    """Return the ID, file name, size and checksum of the latest successful response per feed and raw key.

    Response bodies are not shuffled.
    """
    file_metadata = responses.filter(is_served()).select(
        "feed_id",
        build_storage_key("snapshot_date", "file_name").alias("object_key"),
        struct(
            "served_at",
            "archive_id",
            "file_name",
            octet_length("content").cast("bigint").alias("size_bytes"),
            sha2("content", 256).alias("sha256"),
        ).alias("answer"),
    )
    latest = file_metadata.groupBy(*FILE_KEY).agg(F.max("answer").alias("answer"))
    return latest.select(*FILE_KEY, "answer.*").drop("served_at")


def _list_stored_files(spark: SparkSession, root: str) -> DataFrame:
    key_pattern = r"(?s)\Afeed=(0|-?[1-9][0-9]*)/(.+)"
    # Parallelize the listing by feed first, then by date.
    stored = list_tree(spark, root, strides=(1, 4)).select(
        regexp_extract("key", key_pattern, 1).try_cast("bigint").alias("feed_id"),
        regexp_extract("key", key_pattern, 2).alias("object_key"),
        col("size_bytes").alias("held_bytes"),
        "path",
    )
    return stored.filter(col("feed_id").isNotNull())


def _plan_repairs(expected: DataFrame, stored: DataFrame) -> DataFrame:
    # Only checksum files of the expected size; the rest are known to differ without being read.
    same_size = expected.join(stored, list(FILE_KEY)).filter(
        col("size_bytes") == col("held_bytes")
    )
    digests = with_stored_digest(same_size.select(*FILE_KEY, "path")).drop("path")
    expected_names = expected.select(
        "feed_id", col("file_name").alias("copy_of"), lit(True).alias("is_copy")
    ).distinct()
    existing_keys = stored.select(
        "feed_id", col("object_key").alias("aside_key"), lit(True).alias("is_taken")
    )

    is_expected = col("archive_id").isNotNull()
    key = col("object_key")
    action = (
        when(col("path").isNull(), "uploaded")
        .when(col("stored_sha256") == col("sha256"), "kept")
        .when(is_expected, "replaced")
        .when(col("is_copy") & key.startswith(f"{RAW_ZONE}/"), "set_aside")
        .otherwise("untouched")
    )
    quarantine_key = concat_ws(
        ".", "aside_key", when(col("is_taken"), unix_micros(current_timestamp()))
    )
    return (
        expected.join(stored, list(FILE_KEY), "full")
        .join(digests, list(FILE_KEY), "left")
        .withColumn(
            "copy_of", regexp_replace(substring_index(key, "/", -1), r"\.tmp\z", "")
        )
        .withColumn("aside_key", concat(lit(QUARANTINE_PREFIX), key))
        .join(expected_names, ["feed_id", "copy_of"], "left")
        .join(existing_keys, ["feed_id", "aside_key"], "left")
        .withColumn("action", action)
        .withColumn(
            "final_key",
            when(col("action") == "set_aside", quarantine_key).otherwise(key),
        )
        .select(
            *FILE_KEY,
            "action",
            "final_key",
            "size_bytes",
            "sha256",
            "archive_id",
            "path",
        )
    )


def _upload(files: DataFrame, responses: DataFrame, root: str) -> None:
    files = stage(
        files.select(*FILE_KEY, "archive_id", col("sha256").alias("served_sha256"))
    )
    if files.isEmpty():
        return
    uploaded = with_stored_digest(land_files(attach_content(files, responses), root))
    if mismatch := uploaded.filter(
        col("stored_sha256") != col("served_sha256")
    ).first():
        raise UploadMismatchError(
            f"{mismatch.path} does not hold what was uploaded; nothing was set aside."
        )
