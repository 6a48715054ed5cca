"""Schema inference and schema drift detection for the publisher's records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    col,
    count_distinct,
    every,
    explode,
    forall,
    lit,
    size,
    stack,
    transform,
    when,
)

from shardmill.operators.discovery import SCALAR_TYPES, discover_field_paths
from shardmill.operators.records import trim_lines, with_parsed_document
from shardmill.operators.reshape import with_columns_evaluated_once
from shardmill.operators.snapshots import next_snapshot_date, get_snapshot_dates
from shardmill.plans.ingest.exploded import accept_lines
from shardmill.sources.tables import read_downloads, read_lines


def profile_leaf_fields(archives: DataFrame) -> DataFrame:
    """Return the inferred type and occurrence counts of each scalar field path in accepted archives, per date."""
    lines = accept_lines(
        archives.select("archive_id", "snapshot_date", "file_name", "content")
    ).lines
    scalar_types = array_intersect("json_types", lit(list(SCALAR_TYPES)))

    def has_only_types(*allowed_types: str) -> Column:
        return every(
            forall(scalar_types, lambda json_type: json_type.isin(*allowed_types))
        )

    leaf_type = (
        when(has_only_types("boolean"), "boolean")
        .when(has_only_types("bigint"), "bigint")
        .when(has_only_types("bigint", "double"), "double")
        .otherwise("string")
    )
    return (
        discover_field_paths(lines, ["snapshot_date", "archive_id"], enter_lists=True)
        .filter(size(scalar_types) > 0)
        .groupBy("snapshot_date", "path")
        .agg(
            leaf_type.alias("leaf_type"),
            F.sum("lines").alias("line_count"),
            count_distinct("archive_id").alias("archive_count"),
        )
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Compare line counts per field path and JSON type between each snapshot and the previous one."""
    dates = get_snapshot_dates(lines)
    text = col("line_text")
    parsed_lines = with_parsed_document(trim_lines(lines), text).withColumn(
        "is_json", col("document").isNotNull()
    )
    json_objects = with_columns_evaluated_once(parsed_lines, "is_json").filter(
        col("is_json") & text.startswith("{")
    )
    json_types = transform(
        "json_types",
        lambda name: when(name.isin("bigint", "double"), "number").otherwise(name),
    )

    # Emit each count for its own date and as the next date's previous count, so removed fields still get a row.
    snapshot_date = col("snapshot_date")
    next_date = next_snapshot_date(dates)
    counts = stack(
        lit(2), snapshot_date, "lines", lit(None), next_date, lit(None), "lines"
    )
    has_previous = col("snapshot_date").isin(dates[1:])
    return (
        discover_field_paths(json_objects, ["snapshot_date"], enter_lists=False)
        .withColumn("json_type", explode(array_except(json_types, lit(["null"]))))
        .select("path", "json_type", counts.alias("snapshot_date", "now", "before"))
        .filter(col("snapshot_date").isNotNull())
        .fillna(0)
        .groupBy("snapshot_date", "path", "json_type")
        .agg(
            F.sum("now").alias("line_count"),
            when(has_previous, F.sum("before")).alias("previous_count"),
        )
        .withColumn(
            "change",
            when(~has_previous, "baseline")
            .when(col("previous_count") == 0, "appeared")
            .when(col("line_count") == 0, "vanished")
            .otherwise("kept"),
        )
    )


def infer_record_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the nested schema of each published snapshot from all its lines, including rare fields."""
    return profile_leaf_fields(read_downloads(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report JSON fields and types added or removed between consecutive snapshots."""
    return detect_schema_drift(read_lines(spark, data_dir))
