"""Filing delays between the start or end of control and its appearance in the register."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from shardmill.functions.dates import try_parse_date
from shardmill.operators.snapshots import (
    entries,
    flatten_records,
    previous_snapshot_date,
    get_snapshot_dates,
)
from shardmill.sources.tables import read_records


def compute_filing_delays(records: DataFrame) -> DataFrame:
    """Return the minimum and maximum possible filing delay, in days, per link and `event` (`start` or `end`).

    An event was filed between the first snapshot that contains it and the previous snapshot. Events in the earliest
    snapshot and starts without a parseable date have no known delay and are excluded. Later corrections are ignored.
    """

    def build_observation(event: str) -> Column:
        fields = (
            "snapshot_date",
            "company_number",
            col(event).alias("event_date"),
            lit(event).alias("event"),
        )
        return struct(*fields)

    def delay_days(date_col: str) -> Column:
        return greatest(datediff(date_col, "event_date"), lit(0))

    event_dates = (
        try_parse_date("notified_on").alias("start"),
        try_parse_date("ceased_on").alias("end"),
    )
    first_observations = array(
        F.min(build_observation("start")),
        F.min(when(col("end").isNotNull(), build_observation("end"))),
    )
    return (
        entries(flatten_records(records), "company_number", *event_dates)
        .groupBy("link")
        .agg(first_observations.alias("events"))
        .select("link", inline("events"))
        .withColumn("last_unseen", previous_snapshot_date(get_snapshot_dates(records)))
        .dropna(subset=["event_date", "last_unseen"])
        .select(
            "link",
            "event",
            "company_number",
            "event_date",
            col("snapshot_date").alias("first_seen"),
            delay_days("last_unseen").alias("min_delay_days"),
            delay_days("snapshot_date").alias("max_delay_days"),
        )
    )


def filing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the filing delay of each start and end of control from the stored snapshots."""
    return compute_filing_delays(read_records(spark, data_dir))
