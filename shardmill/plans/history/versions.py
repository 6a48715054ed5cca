"""The SCD Type 2 history table: one row per version of an entry, with its validity interval.

A version spans the consecutive snapshots in which the entry appears with the same etag. `valid_to` is exclusive: it
is the date of the first snapshot in which the entry is missing or has a different etag.

Late-arriving records can split a version or close a gap between two versions. Each load is therefore first upserted
into a narrow observations table, from which the history of any entry can be rebuilt. Upserts to both tables are
versioned by the highest `record_id` they cover (the high-water mark).
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    every,
    greatest,
    isnull,
    lag,
    least,
    lit,
    max_by,
    min_by,
    struct,
)
from pyspark.sql.types import StructType

from shardmill.operators.joins import union_all
from shardmill.operators.snapshots import entries, flatten_records, next_snapshot_date
from shardmill.scratch import output_folder
from shardmill.sources.keyed_table import KeyedTable
from shardmill.sources.tables import read_records

_VALUE_COLUMNS = ("etag", "company_number", "name")
_VALUE_FIELDS_DDL = "etag string, company_number string, name string"
_VERSION_SCHEMA = f"link string, version_no int, valid_from date, valid_to date, is_current boolean, {_VALUE_FIELDS_DDL}"
_OBSERVATION_SCHEMA = (
    f"link string, snapshot_date date, record_id bigint, {_VALUE_FIELDS_DDL}"
)


def get_history_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output}/entry_versions", ["link"], StructType.fromDDL(_VERSION_SCHEMA)
    )


def update_history(records: DataFrame, output: str) -> DataFrame:
    """Merge the records loaded since the last run, and return the history. Previously merged records are ignored."""
    spark = records.sparkSession
    keys = ["link", "snapshot_date"]
    observations = KeyedTable(
        spark,
        f"{output}/entry_sightings",
        keys,
        StructType.fromDDL(_OBSERVATION_SCHEMA),
    )
    history = get_history_table(spark, output)
    _upsert_observations(observations, records)
    if history.version() != observations.version():
        history.upsert(
            _recompute_changed_histories(history, observations.read()),
            observations.version(),
        )
    return history.read()


def _upsert_observations(table: KeyedTable, records: DataFrame) -> None:
    """Upsert one deduplicated record per link and date. Marker rows with a null link track when each date was loaded."""
    new_records = (
        records
        if table.version() is None
        else records.filter(col("record_id") > table.version())
    )
    (max_id,) = new_records.agg(F.max("record_id")).first()
    if max_id is not None:
        markers = new_records.groupBy("snapshot_date").agg(
            F.min("record_id").alias("record_id")
        )
        table.upsert(
            union_all(
                [
                    entries(flatten_records(new_records), "record_id", *_VALUE_COLUMNS),
                    markers,
                ]
            ),
            max_id,
        )


def _recompute_changed_histories(
    history: KeyedTable, observations: DataFrame
) -> DataFrame:
    """Return all versions of the links whose history has changed.

    Links with a late-arriving record are rebuilt. The others keep their stored versions up to the first new snapshot.
    """
    is_new = (
        lit(True) if history.version() is None else col("record_id") > history.version()
    )
    snapshots = sorted(
        observations.filter(isnull("link"))
        .groupBy("snapshot_date")
        .agg(every(is_new))
        .collect()
    )
    new_dates = [day for day, is_added in snapshots if is_added]
    cutoff = lit(min(new_dates, default=None)).cast("date")

    intervals = _to_validity_intervals(
        observations.filter(col("link").isNotNull()), [day for day, _ in snapshots]
    )
    is_late = is_new & col("valid_from").isin(
        [day for day, is_added in snapshots if not is_added]
    )
    late_links = intervals.filter(is_late).select("link").distinct()
    stored = (
        history.read()
        .filter(col("valid_from") < cutoff)
        .withColumn("valid_to", least("valid_to", cutoff))
    )
    extended = _versions(
        union_all([stored, intervals.filter(col("valid_from") >= cutoff)]).join(
            late_links, "link", "left_anti"
        )
    )
    is_changed = (
        F.max(greatest("valid_from", "valid_to")).over(Window.partitionBy("link"))
        >= cutoff
    )
    changed = (
        extended.withColumn("is_touched", is_changed)
        .filter("is_touched")
        .drop("is_touched")
    )
    return changed.unionByName(
        _versions(intervals.join(late_links, "link", "left_semi"))
    )


def _to_validity_intervals(observations: DataFrame, dates: Sequence[date]) -> DataFrame:
    return observations.withColumn(
        "valid_to", next_snapshot_date(dates)
    ).withColumnRenamed("snapshot_date", "valid_from")


def _versions(intervals: DataFrame) -> DataFrame:
    """Merge adjacent validity intervals with the same etag into versions.

    A link has at most one interval per snapshot, so window partitions stay small.
    """
    window = Window.partitionBy("link").orderBy("valid_from")
    is_adjacent = lag("valid_to").over(window).eqNullSafe(col("valid_from"))
    return (
        intervals.withColumn(
            "opens", ~(is_adjacent & lag("etag").over(window).eqNullSafe(col("etag")))
        )
        .withColumn("version_no", count_if("opens").over(window).cast("int"))
        .groupBy("link", "version_no")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
            min_by(struct(*_VALUE_COLUMNS), "valid_from").alias("first"),
        )
        .select(
            "link",
            "version_no",
            "valid_from",
            "valid_to",
            isnull("valid_to").alias("is_current"),
            "first.*",
        )
    )


def record_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build or incrementally update the history table for all entries, and return it."""
    return update_history(read_records(spark, data_dir), output_folder(spark, output))
