"""Exploded ingest: load zipped shards into a flat, typed Parquet table with one row per combination of array elements.

The output directory contains `processed` (the table) and `exploded_ledger` (one row per archive, with its name
and either its record count or its error).
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, when
from pyspark.sql.types import StructType

from shardmill.functions.json_text import is_json_object
from shardmill.functions.naming import build_storage_key
from shardmill.operators.clean import flatten_and_cast_records
from shardmill.operators.discovery import discover_schema
from shardmill.operators.records import trim_lines
from shardmill.operators.reshape import (
    explode_arrays,
    resolve_leaf_columns,
    project_paths,
    check_name_collisions,
)
from shardmill.operators.snapshots import get_snapshot_dates
from shardmill.plans.ingest.landing import (
    PER_FEED,
    SHARD_KEY,
    acquire_shards,
    deduplicate_requested_shards,
)
from shardmill.schema import (
    BIRTH_NAMES,
    DATE_FIELDS,
    INTEGER_FIELDS,
    PUBLISHED_RECORD,
    leaf_fields,
)
from shardmill.scratch import new_folder, output_folder, scratch_scope, stage, store
from shardmill.sources.archives import lineage_columns, repartition_lines, unzip_lines
from shardmill.sources.json_lines import RECORD, with_record, enforce_parser_limits
from shardmill.sources.partitioned import (
    BY_DATE,
    read_processed,
    replace_rows,
    write_processed,
)
from shardmill.sources.publisher import Publisher, RecordedPublisher
from shardmill.sources.tables import read_downloads, read_table

# The scalar columns of the exploded table that downstream consumers can rely on.
STABLE_COLUMNS = """
    archive_id snapshot_date company_number name kind etag ceased ceased_on notified_on country_of_residence
    nationality natures_of_control title forename middle_name surname birth_month birth_year birth_year_8bit
    address_line_1 address_line_2 country locality postal_code premises region care_of registration_number
    country_registered legal_authority legal_form place_registered appointment_verification_statement_date
    appointment_verification_statement_due_on identity_verified_on appointment_verification_start_on
    appointment_verification_end_on anti_money_laundering_supervisory_bodies self statement record_count
""".split()
_NON_STRING_TYPES = {
    **dict.fromkeys(["snapshot_date", *DATE_FIELDS], "date"),
    **INTEGER_FIELDS,
    "archive_id": "bigint",
    "ceased": "boolean",
    "birth_year_8bit": "tinyint",
}

# Columns that identify a row's source. A record field that collides with one of them is named by its full path.
_LINEAGE_COLUMNS = ("archive_id", "archive_uri", "file_name", "batch_id", *SHARD_KEY)


class AcceptedLines(NamedTuple):
    lines: DataFrame
    ledger: DataFrame


class ExplodedIngest(NamedTuple):
    rows: DataFrame
    ledger: DataFrame


def read_validated_lines(archives: DataFrame) -> DataFrame:
    """Read and validate the lines of each archive's named member.

    `line_text` is null for blank lines, and `problem` flags any other line that is not a JSON object.
    """
    lines = trim_lines(
        repartition_lines(unzip_lines(archives, "named"), lineage_columns(archives))
    )
    text = nullif(col("line_text"), lit(""))
    parse_error = when(
        text.isNotNull() & ~is_json_object("line_text"), "malformed_line"
    )
    return lines.withColumns(
        {"problem": coalesce("problem", parse_error), "line_text": text}
    )


def accept_lines(
    archives: DataFrame, persist_ledger: Callable[[DataFrame], DataFrame] = stage
) -> AcceptedLines:
    """Return the non-blank lines of archives that contain only JSON objects, and a ledger of all archives."""
    lineage_cols = lineage_columns(archives)
    lines = stage(
        read_validated_lines(archives).select(*lineage_cols, "problem", "line_text")
    )
    problem = F.max("problem")
    ledger = lines.groupBy(*lineage_cols).agg(
        problem.alias("problem"),
        when(problem.isNull(), count("line_text")).alias("record_count"),
    )
    ledger = persist_ledger(ledger)
    failed = ledger.filter(col("problem").isNotNull())
    non_blank = lines.filter(col("line_text").isNotNull()).drop("problem")
    join_condition = [non_blank[name].eqNullSafe(failed[name]) for name in lineage_cols]
    return AcceptedLines(non_blank.join(failed, join_condition, "left_anti"), ledger)


def explode_lines(
    lines: DataFrame,
    schema: StructType,
    integer_types: Mapping[str, str] = INTEGER_FIELDS,
    keep_clashes: bool = False,
) -> DataFrame:
    """Parse, flatten, cast and explode `line_text`. Values are cast before exploding increases the row count.

    Colliding leaf names raise an error. With `keep_clashes`, the undocumented field is named by its full path instead.
    """
    lineage_paths = {name: (name,) for name in lines.drop("line_text").columns}
    parsed = with_record(enforce_parser_limits(lines), schema)
    record_schema = parsed.schema[RECORD].dataType
    if not keep_clashes:
        check_name_collisions(record_schema, BIRTH_NAMES)
    fields = resolve_leaf_columns(
        record_schema,
        BIRTH_NAMES,
        [*lineage_paths, *_LINEAGE_COLUMNS],
        dict(leaf_fields(PUBLISHED_RECORD)),
    )
    flat = project_paths(
        parsed, lineage_paths | {name: (RECORD, *path) for name, path in fields.items()}
    )
    return explode_arrays(flatten_and_cast_records(flat, integer_types))


def ingest_exploded(
    archives: DataFrame,
    output: str,
    schema: StructType | None = None,
    within_day: Sequence[str] = (),
    integer_types: Mapping[str, str] = INTEGER_FIELDS,
    keep_clashes: bool = False,
) -> ExplodedIngest:
    """Explode each archive's named member into the processed zone, and return the affected dates' rows and the ledger.

    If `schema` is omitted, it is inferred from all lines. A malformed line fails only its own archive. A rerun
    overwrites its archives' date partitions, or only their `within_day` subpartitions, even if it produces no rows.
    """
    spark = archives.sparkSession
    persist_ledger = partial(store, path=new_folder(spark, "ledger"))
    with scratch_scope(spark):
        lines, ledger = accept_lines(archives, persist_ledger)
        schema = (
            discover_schema(enforce_parser_limits(lines), PUBLISHED_RECORD)
            if schema is None
            else schema
        )
        rows = explode_lines(lines, schema, integer_types, keep_clashes)
        write_processed(rows, output, within_day, scope=ledger)
        replace_rows(
            ledger, f"{output}/exploded_ledger", ledger.select(*BY_DATE, *within_day)
        )
    return ExplodedIngest(
        read_processed(spark, output, rows.schema, get_snapshot_dates(ledger)), ledger
    )


def explode_shards(
    shards: DataFrame,
    publisher: Publisher,
    root: str,
    landed: DataFrame | None = None,
    folders: Sequence[str] = PER_FEED,
) -> DataFrame:
    """Run the daily job: fetch, land, unzip, explode and write the shards, and return the outcome of each.

    Shards in `landed` are not fetched again. Rows from previously ingested shards are preserved; see
    `acquire_shards`. A new field with a colliding name is stored under its full path and does not fail the shard.
    """
    archives, fetches = acquire_shards(shards, publisher, root, landed, folders)
    rows, ledger = ingest_exploded(
        archives, root, within_day=folders, keep_clashes=True
    )
    return fetches.join(with_ingest_status(ledger, rows, SHARD_KEY), list(SHARD_KEY))


def with_ingest_status(
    ledger: DataFrame, rows: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add each archive's `status` and, if it succeeded, its `row_count` in the processed zone."""
    counts = rows.groupBy(*join_keys).agg(count("*").alias("row_count"))
    row_count = when(col("problem").isNull(), coalesce("row_count", lit(0)))
    return ledger.join(counts, list(join_keys), "left").withColumns(
        {"status": _ingest_status(), "row_count": row_count}
    )


def _ingest_status() -> Column:
    problem = col("problem")
    return (
        when(problem.isNull(), "done")
        .when(problem == "no_answer", "unavailable")
        .otherwise("failed")
    )


def ingest_exploded_parquet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the downloaded archives into the exploded Parquet table, and return its stable columns."""
    rows = ingest_exploded(
        read_downloads(spark, data_dir), output_folder(spark, output)
    ).rows
    rows = rows.withColumns(
        {name: lit(None) for name in STABLE_COLUMNS if name not in rows.columns}
    )
    # A field that has moved to another object gets an inferred type, so cast to keep the output schema stable.
    cast_exprs = (
        f"try_cast({name} AS {_NON_STRING_TYPES.get(name, 'string')}) AS {name}"
        for name in STABLE_COLUMNS
    )
    return rows.withColumn("birth_year_8bit", col("birth_year")).selectExpr(*cast_exprs)


def ingest_requested_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the daily job over all requested shards, and report each as done, failed or unavailable."""
    shards = deduplicate_requested_shards(
        read_table(spark, data_dir, "ingest_requests")
    )
    publisher = RecordedPublisher(read_table(spark, data_dir, "shard_archives"))
    outcomes = explode_shards(shards, publisher, output_folder(spark, output))
    raw_key = when(
        col("status") != "unavailable", build_storage_key("snapshot_date", "file_name")
    )
    return outcomes.select(
        *SHARD_KEY, "status", raw_key.alias("raw_key"), "record_count", "row_count"
    )
