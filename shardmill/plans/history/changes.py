"""Deduplication within a snapshot and change detection between consecutive snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    size,
    stack,
    struct,
    to_json,
    when,
)

from shardmill.functions.text import fingerprint
from shardmill.operators.reshape import flatten_structs, get_array_columns
from shardmill.operators.snapshots import flatten_records, pair_consecutive_snapshots
from shardmill.schema import quoted
from shardmill.scratch import output_folder, stage
from shardmill.sources.partitioned import read_partitions, write_partitions
from shardmill.sources.tables import read_records


def deduplicate(records: DataFrame) -> DataFrame:
    """Return the last-loaded record for each entry and snapshot date, adding `copies` and `etag_count`.

    Records without a link have no deduplication key and are all retained. Duplicates are detected from only four
    columns. When there are few, Spark broadcasts their keys and avoids shuffling the full records.
    """
    keyed = records.withColumn("link", col("data.links.self"))
    duplicates = (
        keyed.filter(col("link").isNotNull())
        .groupBy("snapshot_date", "link", "data.etag")
        .agg(F.max("record_id").alias("kept_id"), count("*").alias("copies"))
        .groupBy("snapshot_date", "link")
        .agg(
            F.max("kept_id").alias("kept_id"),
            F.sum("copies").alias("copies"),
            count("*").alias("etag_count"),
        )
        .filter(col("copies") > 1)
    )
    return (
        keyed.join(stage(duplicates), ["snapshot_date", "link"], "left")
        .filter(isnull("kept_id") | (col("kept_id") == col("record_id")))
        .select(
            *records.columns,
            *(coalesce(name, lit(1)).alias(name) for name in ("copies", "etag_count")),
        )
    )


def find_changes(records: DataFrame) -> DataFrame:
    """Return the entries added, removed or changed on each date. Compares hashes to avoid shuffling full records."""
    flat = flatten_records(records)
    content = struct(*map(quoted, flat.drop("record_id", "snapshot_date").columns))
    pairs = pair_consecutive_snapshots(
        flat, "company_number", "etag", fingerprint(to_json(content)).alias("content")
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return pairs.filter(~col("old.content").eqNullSafe(col("new.content"))).select(
        "snapshot_date",
        "link",
        change_type.alias("change"),
        coalesce("new", "old").getField("company_number").alias("company_number"),
        col("old.etag").alias("old_etag"),
        col("new.etag").alias("new_etag"),
    )


def find_changed_fields(records: DataFrame) -> DataFrame:
    """Return the old and new value of each changed field, as strings.

    `natures_of_control` is compared as a set; other arrays are ignored. Entries are compared by hash first, and field
    values are joined back only for those that changed.
    """
    natures = array_sort(array_distinct(array_compact("natures_of_control")))
    flat = flatten_structs(records).withColumn(
        "natures_of_control", when(size(natures) > 0, array_join(natures, ","))
    )
    fields = flat.drop(
        "record_id", "snapshot_date", "self", *get_array_columns(flat)
    ).columns
    values = array(*(col(quoted(name)).cast("string") for name in fields))
    digest = fingerprint(to_json(values)).alias("digest")
    pairs = pair_consecutive_snapshots(
        flat.withColumnRenamed("self", "link"), "record_id", digest
    )
    ids = stack(lit(2), "old.record_id", lit(False), "new.record_id", lit(True)).alias(
        "record_id", "is_new"
    )
    changed_ids = stage(
        pairs.filter(col("old.digest") != col("new.digest")).select(
            "snapshot_date", "link", ids
        )
    )
    changed = (
        changed_ids.join(flat.select("record_id", values.alias("values")), "record_id")
        .groupBy("snapshot_date", "link")
        .agg(
            min_by("values", "is_new").alias("old_value"),
            max_by("values", "is_new").alias("new_value"),
        )
        .withColumn("field", lit(fields))
    )
    field_values = changed.select(
        "snapshot_date", "link", inline(arrays_zip("field", "old_value", "new_value"))
    )
    return field_values.filter(~col("old_value").eqNullSafe(col("new_value")))


def deduplicate_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one record per entry and snapshot, and report where duplicates had conflicting etags."""
    path = f"{output_folder(spark, output)}/deduplicated_records"
    deduplicated = deduplicate(read_records(spark, data_dir))
    write_partitions(deduplicated, path)
    link = col("data.links.self").alias("link")
    return read_partitions(spark, path, deduplicated.schema).select(
        "record_id",
        "snapshot_date",
        link,
        "company_number",
        "data.etag",
        "copies",
        "etag_count",
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of added, removed and changed entries from consecutive full snapshots."""
    return find_changes(read_records(spark, data_dir))


def changed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the old and new value of every field that changed in an entry between consecutive snapshots."""
    return find_changed_fields(read_records(spark, data_dir))
