"""Incremental curation. A full snapshot mostly repeats the previous one, so only new lines are parsed."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shardmill.functions.text import fingerprint
from shardmill.operators.clean import curate
from shardmill.operators.records import drop_blank_lines, get_valid_records
from shardmill.operators.snapshots import next_snapshot_date, get_snapshot_dates
from shardmill.scratch import output_folder, stage
from shardmill.sources.partitioned import BY_DATE, read_partitions, replace_rows
from shardmill.sources.tables import read_table


def find_new_line_ids(
    lines: DataFrame, target_dates: Sequence[date] | None = None
) -> DataFrame:
    """Return the first `line_id` and the number of `copies` of each distinct line absent from the previous snapshot.

    Compares hashes to avoid shuffling line text. Only the snapshots for `target_dates` (default: all) and their
    immediate predecessors are read.
    """
    dates = get_snapshot_dates(lines)
    target_dates = dates if target_dates is None else target_dates
    digests = drop_blank_lines(lines).select(
        "snapshot_date", fingerprint("line_text").alias("digest"), "line_id"
    )
    previous = _filter_by_dates(
        digests, [prev_day for prev_day, day in pairwise(dates) if day in target_dates]
    )
    return (
        _filter_by_dates(digests, target_dates)
        .unionByName(
            previous.select(next_snapshot_date(dates).alias("snapshot_date"), "digest"),
            allowMissingColumns=True,
        )
        .groupBy("snapshot_date", "digest")
        .agg(
            F.min("line_id").alias("line_id"),
            count("line_id").alias("copies"),
            count("*").alias("sightings"),
        )
        .filter(col("copies") == col("sightings"))
        .select("line_id", "copies")
    )


def find_new_lines(
    lines: DataFrame, target_dates: Sequence[date] | None = None
) -> DataFrame:
    """Return the lines identified by `find_new_line_ids`.

    When there are few, Spark broadcasts their IDs and avoids shuffling line text.
    """
    raw_lines = _filter_by_dates(lines, target_dates).select(
        "line_id", "snapshot_date", "raw_line"
    )
    return raw_lines.join(stage(find_new_line_ids(lines, target_dates)), "line_id")


def _filter_by_dates(lines: DataFrame, dates: Sequence[date] | None) -> DataFrame:
    return (
        lines if dates is None else lines.filter(col("snapshot_date").isin(list(dates)))
    )


def load_increments(
    lines: DataFrame, path: str, target_dates: Sequence[date] | None = None
) -> DataFrame:
    """Write the curated new lines for `target_dates` (default: all), partitioned by date, and return the table."""
    curated = curate(
        get_valid_records(find_new_lines(lines, target_dates)),
        keep=["line_id", "snapshot_date", "copies"],
    )
    replace_rows(curated, path, _filter_by_dates(lines, target_dates).select(*BY_DATE))
    return read_partitions(lines.sparkSession, path, curated.schema)


def incremental_line_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Curate only the lines that are new in each day's full snapshot."""
    path = f"{output_folder(spark, output)}/curated_increments"
    return load_increments(read_table(spark, data_dir, "snapshot_lines"), path)
