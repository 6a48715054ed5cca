"""Flatten, cast and explode records that are already stored as a nested table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import StructType

from shardmill.functions.naming import DATE_PARTITION_FORMATS
from shardmill.operators.clean import (
    cast_integers,
    parse_dates,
    flatten_and_cast_records,
)
from shardmill.operators.joins import union_all
from shardmill.operators.reshape import (
    explode_arrays,
    flatten_structs,
    flatten_and_explode,
    split_array_tables,
)
from shardmill.operators.snapshots import get_snapshot_dates
from shardmill.schema import BIRTH_NAMES, DATE_FIELDS, INTEGER_FIELDS
from shardmill.scratch import output_folder
from shardmill.sources.partitioned import (
    read_partitions,
    read_processed,
    write_partitions,
    write_processed,
)
from shardmill.sources.tables import read_records

EXEMPTION_DATES = ("exempt_from", "exempt_to")


def cast_and_count_failures(records: DataFrame) -> DataFrame:
    """Cast the available date and birth fields, counting each record's failed casts in `lost_values`."""
    flattened = flatten_structs(records, BIRTH_NAMES)
    fields = [
        name
        for name in (*DATE_FIELDS, *BIRTH_NAMES.values())
        if name in flattened.columns
    ]
    non_null_count = sum((col(name).isNotNull().cast("int") for name in fields), lit(0))
    typed = parse_dates(
        cast_integers(
            flattened.select("record_id", *fields, non_null_count.alias("filed")),
            INTEGER_FIELDS,
        )
    )
    if "birth_year" in fields:
        typed = typed.withColumn(
            "birth_year_8bit", col("birth_year").try_cast("tinyint")
        )
    return typed.withColumn("lost_values", col("filed") - non_null_count).drop("filed")


def load_processed(
    records: DataFrame, root: str, snapshot_date: date | None = None
) -> StructType:
    """Explode one or all snapshots into the processed zone, overwriting their partitions, and return the schema."""
    exploded = explode_arrays(
        flatten_and_cast_records(
            records
            if snapshot_date is None
            else records.filter(col("snapshot_date") == snapshot_date)
        )
    )
    write_processed(exploded, root)
    return exploded.schema


def summarize_processed(processed: DataFrame) -> DataFrame:
    """Summarize each date partition. Rows are pre-aggregated per record to keep the distinct count cheap."""
    record_counts = processed.groupBy(
        *DATE_PARTITION_FORMATS, "record_id", "company_number"
    ).agg(
        count("*").alias("rows"),
        count("notified_on").alias("dated"),
        count("birth_year").alias("born"),
    )
    return record_counts.groupBy(*DATE_PARTITION_FORMATS).agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("record_count"),
        count_distinct("company_number").alias("company_count"),
        F.sum("dated").alias("dated_rows"),
        F.sum("born").alias("birth_year_rows"),
    )


def write_record_tables(records: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write `<output>/records` without arrays, plus one child table per array. Return the child tables by name."""
    parent, children = split_array_tables(
        flatten_structs(records), ["record_id", "snapshot_date"]
    )
    write_partitions(parent, f"{output}/records")
    tables = {}
    for name, child in children.items():
        table = parse_dates(flatten_structs(child), EXEMPTION_DATES)
        write_partitions(table, f"{output}/{name}")
        tables[name] = read_partitions(
            records.sparkSession, f"{output}/{name}", table.schema
        )
    return tables


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each nested record into one wide row, leaving arrays and values unchanged."""
    return flatten_structs(read_records(spark, data_dir))


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each record and explode it into one row per combination of its array elements."""
    return flatten_and_explode(read_records(spark, data_dir))


def cast_record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the date and birth fields, setting invalid values to null and counting the failures per record."""
    return cast_and_count_failures(read_records(spark, data_dir))


def backfill_processed_zone(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the processed zone, reload the latest snapshot and return a summary of each partition."""
    records = read_records(spark, data_dir)
    root = output_folder(spark, output)
    schema = load_processed(records, root)
    if dates := get_snapshot_dates(records):
        load_processed(records, root, dates[-1])
    return summarize_processed(read_processed(spark, root, schema))


def split_record_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the records as a flat table and one child table per array, and return the union of the child tables."""
    tables = write_record_tables(
        read_records(spark, data_dir), output_folder(spark, output)
    )
    children = union_all(
        table.withColumn("list_name", lit(name)) for name, table in tables.items()
    )
    return children.select(
        "record_id", "list_name", "position", "element", *EXEMPTION_DATES
    )
