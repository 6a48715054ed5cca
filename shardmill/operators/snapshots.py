"""Deduplicate register entries within a snapshot and compare them across snapshots.

An entry is one controller of one company, keyed by its link. If a snapshot contains duplicates of an entry, the last
loaded record is kept. Deduplication uses an aggregate instead of a window, so that duplicates of a hot key are
partially aggregated before the shuffle.
"""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, max_by, struct, when

from shardmill.functions.control import is_active
from shardmill.operators.reshape import flatten_structs
from shardmill.schema import COLUMN_NAMES


def flatten_records(records: DataFrame) -> DataFrame:
    """Flatten records to one column per leaf field, leaving values unchanged. Unused fields are pruned at read time."""
    return flatten_structs(records, COLUMN_NAMES)


def get_snapshot_dates(df: DataFrame) -> list[date]:
    """Return the distinct snapshot dates in order. Collects at most one row per day, regardless of table size."""
    return sorted(
        row.snapshot_date for row in df.select("snapshot_date").distinct().collect()
    )


def next_snapshot_date(dates: Sequence[date]) -> Column:
    """Return the date after a row's `snapshot_date` in `dates`, or null for the last date."""
    map_entries = ", ".join(
        f"DATE'{current_date}', DATE'{next_date}'"
        for current_date, next_date in pairwise(dates)
    )
    return expr(
        f"try_element_at(map({map_entries}), snapshot_date)"
        if map_entries
        else "CAST(NULL AS date)"
    )


def previous_snapshot_date(dates: Sequence[date]) -> Column:
    """Return the date before a row's `snapshot_date` in `dates`, or null for the first date."""
    return next_snapshot_date(dates[::-1])


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the flattened records of the latest snapshot."""
    latest_date = records.select(F.max("snapshot_date")).scalar()
    return flatten_records(records.filter(col("snapshot_date") == latest_date))


def get_active_records(records: DataFrame) -> DataFrame:
    """Return the flattened records of the latest snapshot that are active and have a company number."""
    return get_latest_records(records).filter(
        is_active() & col("company_number").isNotNull()
    )


def entries(flat_records: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate by `snapshot_date` and `link`, keeping the given columns of the last loaded record."""
    return (
        flat_records.filter(col("link").isNotNull())
        .select("snapshot_date", "link", "record_id", struct(*columns).alias("entry"))
        .groupBy("snapshot_date", "link")
        .agg(max_by("entry", "record_id").alias("entry"))
        .select("snapshot_date", "link", "entry.*")
    )


def latest_entries(records: DataFrame, *columns: Column | str) -> DataFrame:
    return entries(get_latest_records(records), *columns)


def pair_consecutive_snapshots(
    flat_records: DataFrame, *columns: Column | str
) -> DataFrame:
    """Pair each snapshot after the first with the previous snapshot, in a single shuffle.

    Returns one row per `snapshot_date` and `link` present in either snapshot. `old` and `new` are structs of the
    given columns, and are null when the entry is missing from that snapshot.
    """
    dates = get_snapshot_dates(flat_records)
    comparison_sides = array(
        struct("snapshot_date", lit(True).alias("is_new")),
        struct(
            next_snapshot_date(dates).alias("snapshot_date"), lit(False).alias("is_new")
        ),
    )
    return (
        flat_records.filter(col("link").isNotNull())
        .withColumn("entry", struct(*columns))
        .select("link", "record_id", "entry", inline(comparison_sides))
        .filter(col("snapshot_date").isin(dates[1:]))
        .groupBy("snapshot_date", "link")
        .agg(
            max_by("entry", when(~col("is_new"), col("record_id"))).alias("old"),
            max_by("entry", when(col("is_new"), col("record_id"))).alias("new"),
        )
    )
