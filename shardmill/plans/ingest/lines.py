"""Build the curated table and related outputs from snapshots that are already unzipped into lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from shardmill.operators.clean import curate, restore_nulls
from shardmill.operators.records import (
    is_valid,
    parse_records,
    rejected_lines,
    get_valid_records,
)
from shardmill.schema import CURATED_COLUMNS, LIST_COLUMNS, UNCURATED_COLUMNS
from shardmill.scratch import output_folder, stage
from shardmill.sources.csv_files import read_csv, write_csv
from shardmill.sources.partitioned import BY_DATE, read_partitions, replace_rows
from shardmill.sources.tables import read_lines

LINE_LINEAGE_COLUMNS = ("line_id", "feed_id", "snapshot_date", "shard", "line_no")


def quarantine(
    parsed: DataFrame,
    output: str,
    lineage_columns: Sequence[str] = LINE_LINEAGE_COLUMNS,
    scope: Sequence[str] = BY_DATE,
) -> DataFrame:
    """Write the rejected lines to `<output>/quarantine` and return that table.

    Existing rows that match the input on the `scope` columns, such as date or shard, are overwritten.
    """
    rejected = rejected_lines(parsed, lineage_columns)
    path = f"{output}/quarantine"
    replace_rows(rejected, path, parsed.select(*scope))
    return read_partitions(parsed.sparkSession, path, rejected.schema)


def parse_and_quarantine_lines(lines: DataFrame, output: str) -> DataFrame:
    """Parse the lines once, quarantine the rejected ones under `output` and return the valid records."""
    parsed = stage(parse_records(lines.select(*LINE_LINEAGE_COLUMNS, "raw_line")))
    quarantine(parsed, output)
    return parsed.filter(is_valid())


def recover_bad_dates(lines: DataFrame) -> DataFrame:
    """Curate lines rejected only for unparseable dates, defaulting those fields and listing them in `bad_fields`."""
    recovered = parse_records(lines).filter(col("verdict") == "bad_date")
    return curate(
        recovered.withColumnRenamed("bad_dates", "bad_fields"),
        keep=["line_id", "bad_fields"],
    )


def curate_with_lists(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the curated table plus nationality and the two array columns as semicolon-delimited strings."""
    delimited = records.withColumns(
        {name: array_join(name, ";") for name in LIST_COLUMNS}
    )
    return curate(delimited, keep, [*CURATED_COLUMNS, *UNCURATED_COLUMNS])


def curate_snapshot_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the curated, null-free control table from the unzipped snapshots and quarantine the rejected lines."""
    records = parse_and_quarantine_lines(
        read_lines(spark, data_dir), output_folder(spark, output)
    )
    return curate(records, keep=["line_id", "snapshot_date"])


def parse_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines into typed columns, preserving nulls and arrays."""
    return get_valid_records(read_lines(spark, data_dir)).select(
        "line_id", *CURATED_COLUMNS, *UNCURATED_COLUMNS
    )


def quarantine_rejected_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine every line that fails strict parsing, with its lineage, rejection reason and raw text."""
    return quarantine(
        parse_records(read_lines(spark, data_dir)), output_folder(spark, output)
    ).drop("faulty_field")


def recover_bad_date_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the records that fail strict parsing only because of an unparseable date."""
    return recover_bad_dates(read_lines(spark, data_dir))


def curate_with_list_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated table plus the three fields it normally omits, as CSV-compatible strings."""
    return curate_with_lists(
        get_valid_records(read_lines(spark, data_dir)), keep=["line_id"]
    )


def reload_curated_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the curated table as CSV and load it back, typed and with nulls in place of the defaults."""
    path = f"{output_folder(spark, output)}/curated"
    curated = curate(get_valid_records(read_lines(spark, data_dir)), keep=BY_DATE)
    write_csv(curated, path)
    return restore_nulls(read_csv(spark, path, curated.schema))
