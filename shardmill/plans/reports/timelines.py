"""Control history, reconstructed from the notified and ceased dates in the latest snapshot.

Running totals are computed after aggregating to one row per day or month, so window partition size is bounded by the
number of distinct dates, even for a company with millions of entries.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    make_date,
    row_number,
    sequence,
    stack,
    struct,
    trunc,
    unix_date,
    when,
    year,
)

from shardmill.functions.control import is_controller, kind_or_default, spell
from shardmill.operators.clean import parse_dates
from shardmill.operators.joins import skew_aware_join
from shardmill.operators.snapshots import latest_entries
from shardmill.sources.tables import read_records

FIRST_REGISTER_YEAR = 2016
HANDOVER_DAYS = 30


def get_control_periods(records: DataFrame) -> DataFrame:
    """Return the latest entries with a known control period [`start`, `end`). `end` is null for active entries."""
    return (
        latest_entries(
            records,
            "company_number",
            kind_or_default().alias("kind"),
            spell().alias("spell"),
        )
        .filter(col("spell").isNotNull())
        .select("snapshot_date", "company_number", "kind", "spell.*")
    )


def _to_delta_events(periods: DataFrame, key: str) -> DataFrame:
    """Unpivot each period into delta events: a `step` of +1 on its start date and -1 on its end date, if any."""
    deltas = stack(lit(2), col("start"), lit(1), col("end"), lit(-1)).alias(
        "day", "step"
    )
    return periods.select(key, deltas).filter(col("day").isNotNull())


def count_at_year_ends(
    records: DataFrame, first_year: int = FIRST_REGISTER_YEAR
) -> DataFrame:
    """Count active entries and distinct companies by kind as of each 31 December."""
    start_year = greatest(year("start"), lit(first_year))
    end_year = year(least("end", date_add("snapshot_date", 1))) - 1
    return (
        get_control_periods(records)
        .select(
            "kind",
            "company_number",
            explode(when(start_year <= end_year, sequence(start_year, end_year))).alias(
                "year"
            ),
        )
        .groupBy(make_date("year", lit(12), lit(31)).alias("as_of"), "kind")
        .agg(
            count("*").alias("entries"),
            count_distinct("company_number").alias("companies"),
        )
    )


def count_monthly_flows(records: DataFrame) -> DataFrame:
    """Count control periods started, ended and active at month end, for each kind and month with a change."""
    cumulative_window = Window.partitionBy("kind").orderBy("month_start")
    return (
        _to_delta_events(get_control_periods(records), "kind")
        .groupBy("kind", trunc("day", "month").alias("month_start"))
        .agg(
            count_if(col("step") > 0).alias("started"),
            count_if(col("step") < 0).alias("ended"),
        )
        .withColumn(
            "in_force", F.sum(col("started") - col("ended")).over(cumulative_window)
        )
    )


def find_gaps(records: DataFrame) -> DataFrame:
    """Find gaps between control periods during which a company had no active controller."""
    controller_periods = get_control_periods(records).filter(
        is_controller() & col("company_number").isNotNull()
    )
    window = Window.partitionBy("company_number").orderBy("gap_start")
    return (
        _to_delta_events(controller_periods, "company_number")
        .groupBy("company_number", col("day").alias("gap_start"))
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {
                "in_force": F.sum("step").over(window),
                "gap_end": lead("gap_start").over(window),
            }
        )
        .filter((col("in_force") == 0) & col("gap_end").isNotNull())
        .select(
            "company_number",
            "gap_start",
            "gap_end",
            datediff("gap_end", "gap_start").alias("gap_days"),
        )
    )


def find_handovers(records: DataFrame, max_wait_days: int = HANDOVER_DAYS) -> DataFrame:
    """Match each ceased entry to the first other entry notified at its company within `max_wait_days`, if any.

    Only the first two entries per company and day, ordered by link, can be the successor: the first, or the second if
    the first is the ceased entry itself. Candidates are aggregated by company and date bucket, at most four per day
    of the wait window, so each ceased entry joins to at most one row regardless of how many entries the company has.
    """

    def to_date_bucket(day: Column) -> Column:
        return floor(unix_date(day) / (max_wait_days + 1))

    def is_eligible_successor(candidate: Column) -> Column:
        wait_days = datediff(candidate["notified_on"], "ceased_on")
        return wait_days.between(0, max_wait_days) & (candidate["link"] != col("link"))

    entries = parse_dates(
        latest_entries(records, "company_number", "kind", "notified_on", "ceased_on")
    )
    daily_window = Window.partitionBy("company_number", "notified_on").orderBy("link")
    buckets = sequence(
        to_date_bucket(date_sub("notified_on", max_wait_days)),
        to_date_bucket(col("notified_on")),
    )
    candidates = (
        entries.dropna(subset=["company_number", "notified_on"])
        .withColumn("place", row_number().over(daily_window))
        .filter(col("place") <= 2)
        .withColumn("period", explode(buckets))
        .groupBy("company_number", "period")
        .agg(collect_list(struct("notified_on", "link", "kind")).alias("candidates"))
    )
    ceased = entries.dropna(subset=["company_number", "ceased_on"]).withColumn(
        "period", to_date_bucket(col("ceased_on"))
    )
    return (
        skew_aware_join(ceased, candidates, ["company_number", "period"])
        .withColumn(
            "successor", array_min(F.filter("candidates", is_eligible_successor))
        )
        .select(
            "link",
            "company_number",
            "ceased_on",
            col("successor.link").alias("successor_link"),
            col("successor.kind").alias("successor_kind"),
            col("successor.notified_on").alias("successor_notified_on"),
            datediff("successor.notified_on", "ceased_on").alias("wait_days"),
        )
    )


def controllers_at_year_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the number of registered controllers at each past year end."""
    return count_at_year_ends(read_records(spark, data_dir))


def monthly_control_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the control periods that started and ended each month, with a running total of active periods."""
    return count_monthly_flows(read_records(spark, data_dir))


def control_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between control periods during which a company had no registered controller."""
    return find_gaps(read_records(spark, data_dir))


def control_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ceased controller to its successor at the same company."""
    return find_handovers(read_records(spark, data_dir))
