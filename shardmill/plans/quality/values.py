"""Default value rates and plausibility checks for record fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    octet_length,
    struct,
    when,
    year,
)

from shardmill.operators.clean import default_value, parse_dates
from shardmill.operators.records import get_valid_records
from shardmill.operators.snapshots import flatten_records
from shardmill.schema import CURATED_COLUMNS
from shardmill.sources.tables import read_lines, read_records


def measure_defaults(records: DataFrame) -> DataFrame:
    """Count defaulted nulls, source values equal to the default, and empty values per date and curated column."""
    columns = [name for name in CURATED_COLUMNS if name != "company_number"]
    row_count = count("*").alias("row_count")
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            row_count,
            count_if(isnull(name)).alias("defaulted_count"),
            count_if(col(name) == default_value(name)).alias("lookalike_count"),
            count_if(octet_length(name) == 0).alias("empty_count"),
        )
        for name in columns
    ]
    return (
        records.groupBy("snapshot_date")
        .agg(array(*column_stats).alias("counts"))
        .select("snapshot_date", inline("counts"))
        .withColumn("defaulted_share", col("defaulted_count") / col("row_count"))
    )


def plausibility_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition. Date columns must already be parsed."""
    snapshot_date = col("snapshot_date")
    notified_on = col("notified_on")
    ceased_on = col("ceased_on")
    return {
        "birth_month": ~col("birth_month").between(1, 12),
        "birth_year": ~col("birth_year").between(1900, year(snapshot_date)),
        "future_date": (notified_on > snapshot_date) | (ceased_on > snapshot_date),
        "ceased_before_notified": ceased_on < notified_on,
        "ceased_without_date": col("ceased") & ceased_on.isNull(),
        "dated_but_not_ceased": ~col("ceased") & ceased_on.isNotNull(),
    }


def find_implausible(records: DataFrame) -> DataFrame:
    """Return one row per record and violated rule. Unparseable dates are treated as null."""
    violations = array(
        *(when(condition, name) for name, condition in plausibility_rules().items())
    )
    return (
        parse_dates(flatten_records(records), ["notified_on", "ceased_on"])
        .select(
            "record_id",
            explode(violations).alias("rule"),
            "snapshot_date",
            "company_number",
        )
        .filter(col("rule").isNotNull())
    )


def curated_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each curated column is defaulted and how often a source value equals the default."""
    return measure_defaults(get_valid_records(read_lines(spark, data_dir)))


def implausible_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records that have valid types but violate plausibility rules."""
    return find_implausible(read_records(spark, data_dir))
