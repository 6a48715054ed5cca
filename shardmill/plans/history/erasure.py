"""Erase the personal data of withdrawn entries from stored snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from shardmill.functions.dates import date_literal
from shardmill.operators.snapshots import flatten_records, get_snapshot_dates
from shardmill.scratch import output_folder, stage
from shardmill.sources.blanking import blank_fields, find_populated_rows
from shardmill.sources.partitioned import read_partitions, write_partitions
from shardmill.sources.stored_files import list_tree
from shardmill.sources.tables import read_records
from shardmill.storage import qualify

PERSONAL_FIELDS = (
    "name",
    "nationality",
    "country_of_residence",
    "name_elements",
    "date_of_birth",
    "address",
)
# An entry can be temporarily absent, so it counts as withdrawn only after missing this many of the latest snapshots.
MISSED_SNAPSHOT_THRESHOLD = 2

_LINK_PATH = ("data", "links", "self")
_OBSERVATION_SCHEMA = "snapshot_date date, data struct<links: struct<self: string>>"
_RETAINED_COLUMNS = (
    "link",
    "company_number",
    "kind",
    "etag",
    "notified_on",
    "ceased_on",
    "natures_of_control",
)
_NAME_COLUMNS = (
    "name",
    "nationality",
    "country_of_residence",
    "title",
    "forename",
    "middle_name",
    "surname",
)
_ADDRESS_COLUMNS = (
    "premises",
    "address_line_1",
    "address_line_2",
    "locality",
    "region",
    "postal_code",
    "country",
)


class IncompleteFilesError(OSError):
    """The table directory has partially written files that may contain personal data but cannot be rewritten."""


def find_withdrawn_links(records: DataFrame) -> DataFrame:
    """Return each `link` missing from the latest snapshots, with its `records` count and the latest date as `as_of`."""
    dates = get_snapshot_dates(records)
    has_history = len(dates) > MISSED_SNAPSHOT_THRESHOLD
    cutoff, as_of = (
        date_literal(dates[-n]) if has_history else lit(None).cast("date")
        for n in (MISSED_SNAPSHOT_THRESHOLD, 1)
    )
    return (
        records.groupBy(col(".".join(_LINK_PATH)).alias("link"))
        .agg(count("*").alias("records"), F.max("snapshot_date").alias("last_seen"))
        .filter(col("link").isNotNull() & (col("last_seen") < cutoff))
        .select("link", "records", as_of.alias("as_of"))
    )


def erase_withdrawn(spark: SparkSession, table: str, log: str) -> DataFrame:
    """Erase `PERSONAL_FIELDS` from withdrawn entries in `table`, and return the result of `find_withdrawn_links`.

    Only files that still contain those values are rewritten, each in place, so rerunning resumes an interrupted run.
    This includes hidden files left behind by interrupted writers. If any are partially written, all other files are
    processed and the erasure is logged before `IncompleteFilesError` is raised to request their removal. The `log`
    table stores the links and their record counts, partitioned by the latest snapshot date at the time of the run.
    """
    table = qualify(spark, table)
    withdrawn = stage(
        find_withdrawn_links(
            read_partitions(spark, table, StructType.fromDDL(_OBSERVATION_SCHEMA))
        )
    )
    if withdrawn.isEmpty():
        return withdrawn
    fields = [("data", name) for name in PERSONAL_FIELDS]
    populated = find_populated_rows(list_tree(spark, table), _LINK_PATH, fields).filter(
        col("key").isNotNull() | col("is_torn")
    )
    joined = populated.join(withdrawn.select("link"), col("key") == col("link"), "left")
    to_erase = stage(
        joined.filter(col("link").isNotNull() | col("is_torn")).select(
            "path", "row", "is_torn"
        )
    )
    blank_fields(
        to_erase.filter(~col("is_torn")), fields, workspace=table.rpartition("/")[0]
    )
    write_partitions(withdrawn, log, ["as_of"])
    incomplete_count, example_path = (
        to_erase.filter("is_torn").agg(count("*"), F.min("path")).first()
    )
    if incomplete_count:
        raise IncompleteFilesError(
            f"Remove the half-written files that could not be erased: {incomplete_count}, such as {example_path}"
        )
    return withdrawn


def erase_withdrawn_entries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the historical snapshots, erase the personal data of withdrawn entries, and return the resulting table."""
    records = read_records(spark, data_dir)
    output_dir = output_folder(spark, output)
    table = f"{output_dir}/snapshot_records"
    write_partitions(records, table)
    withdrawn = erase_withdrawn(spark, table, f"{output_dir}/erasure_log")
    stored = flatten_records(read_partitions(spark, table, records.schema))
    return stored.join(withdrawn.select("link", "records"), "link", "left").select(
        "record_id",
        "snapshot_date",
        col("records").isNotNull().alias("erased"),
        *_RETAINED_COLUMNS,
        *_NAME_COLUMNS,
        col("birth_month").alias("month"),
        col("birth_year").alias("year"),
        *_ADDRESS_COLUMNS,
    )
