"""Per-snapshot breakdowns of active entries by nature of control and by country."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    lag,
    some,
    when,
)

from shardmill.functions.control import is_active, kind_or_default
from shardmill.functions.text import normalize_text
from shardmill.operators.snapshots import (
    flatten_records,
    next_snapshot_date,
    get_snapshot_dates,
)
from shardmill.sources.tables import read_records


def count_by_nature(records: DataFrame) -> DataFrame:
    """Count distinct active entries and companies per date, nature and kind, with a subtotal for each nature."""
    natures = (
        flatten_records(records)
        .filter(is_active())
        .withColumn("kind", kind_or_default())
        .withColumn(
            "nature", explode(array_distinct(array_compact("natures_of_control")))
        )
    )
    subtotal_keys = ["snapshot_date", "nature"]
    return (
        natures.groupingSets(
            [[*subtotal_keys, "kind"], subtotal_keys], *subtotal_keys, "kind"
        )
        .agg(
            (grouping("kind") == 1).alias("is_total"),
            count_distinct("link").alias("entries"),
            count_distinct("company_number").alias("companies"),
        )
        .fillna("all", ["kind"])
    )


def count_by_country(records: DataFrame) -> DataFrame:
    """Count companies by controller country (residence or registration), with the change from the previous snapshot."""
    dates = get_snapshot_dates(records)
    is_individual = col("kind") == "individual"
    is_corporate = col("kind") == "corporate"
    country = when(is_individual, col("country_of_residence")).when(
        is_corporate, col("country_registered")
    )

    country_window = Window.partitionBy("country").orderBy("snapshot_date")
    in_previous_snapshot = lag(next_snapshot_date(dates)).over(country_window) == col(
        "snapshot_date"
    )
    previous_count = when(
        in_previous_snapshot, lag("companies").over(country_window)
    ).otherwise(0)
    return (
        flatten_records(records)
        .filter(is_active())
        .select(
            "snapshot_date",
            normalize_text(country).alias("country"),
            "company_number",
            "kind",
        )
        .dropna()
        .groupBy("snapshot_date", "country", "company_number")
        .agg(
            some(is_individual).alias("via_individual"),
            some(is_corporate).alias("via_corporate"),
        )
        .groupBy("snapshot_date", "country")
        .agg(
            count_if("via_individual").alias("via_individuals"),
            count_if("via_corporate").alias("via_corporates"),
            count("*").alias("companies"),
        )
        .withColumn(
            "change",
            when(
                col("snapshot_date").isin(dates[1:]), col("companies") - previous_count
            ),
        )
    )


def control_nature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries and companies by nature of control and kind, without double counting exploded rows."""
    return count_by_nature(read_records(spark, data_dir))


def control_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how many companies are controlled from each country across snapshots."""
    return count_by_country(read_records(spark, data_dir))
