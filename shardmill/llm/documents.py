"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from shardmill.scratch import stage_result

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text"), lit("")).alias("text")


def text_hash() -> Column:
    """Hash the text to distinguish documents that share a `doc_id`."""
    return xxhash64(text_or_empty()).alias("text_hash")


def join_decisions(
    docs: DataFrame, decisions: DataFrame, *extra_keys: str
) -> DataFrame:
    """Join each decision to one row of `docs` on `doc_id`, `text_hash` and `extra_keys`, adding a `document` struct.

    The join is null-safe, and `docs` is deduplicated on the join key to prevent fan-out.
    """
    # Cast both join keys to the same type. Even a nullability mismatch would cause another shuffle of the texts.
    key_type = decisions.select("doc_id", "text_hash", *extra_keys).schema.toNullable()
    join_key = struct(doc_id(), text_hash(), *extra_keys).cast(key_type)
    keyed_docs = docs.select(join_key.alias("key"), struct("*").alias("document"))
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(col("document.text").isNull())
    )
    deduplicated_docs = keyed_docs.withColumn("occurrence", row_number).filter(
        col("occurrence") == 1
    )
    keyed_decisions = decisions.withColumn(
        "key", struct(*key_type.names).cast(key_type)
    )
    return keyed_decisions.join(deduplicated_docs, "key").drop("key", "occurrence")


def run_and_materialize(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Eagerly run a multi-step computation and retain only its final result in shared storage.

    Every step is materialized, so its shuffle files are cleaned up immediately instead of at garbage collection.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF).lower() == "true":
        return stage_result(spark, compute)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage_result(spark, compute)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
