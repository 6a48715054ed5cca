"""The table of current entries, updated incrementally from incoming lines. Entries are never deleted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when
from pyspark.sql.types import StructType

from shardmill.operators.clean import parse_dates
from shardmill.operators.snapshots import latest_entries, get_snapshot_dates
from shardmill.plans.ingest.lines import parse_and_quarantine_lines
from shardmill.scratch import output_folder
from shardmill.sources.keyed_table import KeyedTable
from shardmill.sources.tables import read_lines, read_records

ENTRY_VALUE_COLUMNS = (
    "company_number",
    "kind",
    "name",
    "etag",
    "notified_on",
    "ceased_on",
)

# `line_id` is null until an incoming line replaces the seed record. `seed` holds the seed record's etag,
# and is null for entries inserted after the initial load.
_SCHEMA = (
    "link string, company_number string, kind string, name string, etag string, notified_on date, ceased_on date,"
    " last_seen date, line_id bigint, seed struct<etag:string>"
)


def get_current_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["link"], StructType.fromDDL(_SCHEMA))


def seed_current_table(table: KeyedTable, records: DataFrame) -> None:
    """Seed the table from the latest stored snapshot, unless it is already initialized."""
    seed_records = parse_dates(
        latest_entries(records, *ENTRY_VALUE_COLUMNS)
    ).withColumns(
        {
            "last_seen": col("snapshot_date"),
            "line_id": lit(None).cast("bigint"),
            "seed": struct("etag"),
        }
    )
    table.upsert(seed_records, number=0)


def upsert_records(table: KeyedTable, records: DataFrame) -> None:
    """Upsert parsed lines that are newer than the stored entry, comparing by snapshot date and then `line_id`.

    This makes merges idempotent and order-independent.
    """
    latest = (
        records.filter(col("link").isNotNull())
        .groupBy("link")
        .agg(
            F.max(
                struct(
                    col("snapshot_date").alias("last_seen"),
                    "line_id",
                    *ENTRY_VALUE_COLUMNS,
                )
            ).alias("newest")
        )
        .select("link", "newest.*")
    )
    recency = struct("last_seen", "line_id")
    stored = table.read().select("link", "seed", recency.alias("stored_age"))
    table.upsert(
        latest.join(stored, "link", "left").filter(
            isnull("stored_age") | (recency > col("stored_age"))
        )
    )


def with_merge_action(current: DataFrame) -> DataFrame:
    """Return the current entries with an `action` column describing the net effect of merges since the initial load."""
    action = (
        when(isnull("seed"), "inserted")
        .when(isnull("line_id"), "untouched")
        .when(col("seed.etag").eqNullSafe(col("etag")), "confirmed")
        .otherwise("updated")
    )
    return current.select(
        "link", *ENTRY_VALUE_COLUMNS, "last_seen", action.alias("action")
    )


def merge_current_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming lines into the table of current entries, one snapshot date at a time, and return the table."""
    output = output_folder(spark, output)
    table = get_current_table(spark, f"{output}/current_entries")
    seed_current_table(table, read_records(spark, data_dir))
    records = parse_and_quarantine_lines(read_lines(spark, data_dir), output)
    for day in get_snapshot_dates(records):
        upsert_records(table, records.filter(col("snapshot_date") == day))
    return with_merge_action(table.read())
