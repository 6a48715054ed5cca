"""Reports on individuals in the register and their addresses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    min_by,
    month,
    row_number,
    struct,
    try_subtract,
    when,
    year,
)

from shardmill.functions.control import person_key
from shardmill.functions.dates import try_parse_date
from shardmill.functions.text import compact_text, normalize_text
from shardmill.operators.clean import parse_dates
from shardmill.operators.snapshots import get_active_records, latest_entries
from shardmill.sources.tables import read_records

ADULT_AGE = 18
MAX_AGE = 119
ADDRESS_KEY = ("postal_code", "premises")


def count_age_bands(records: DataFrame) -> DataFrame:
    """Count individual entries by notification year and ten-year age band at notification, excluding invalid ages."""
    before_birthday = (month("notified_on") < col("birth_month")).cast("int")
    age = try_subtract(year("notified_on") - before_birthday, col("birth_year"))
    return (
        parse_dates(
            latest_entries(records, "kind", "notified_on", "birth_month", "birth_year")
        )
        .filter(
            (col("kind") == "individual")
            & col("birth_month").between(1, 12)
            & age.between(0, MAX_AGE)
        )
        .select(
            year("notified_on").alias("notified_year"), age.cast("int").alias("age")
        )
        .groupBy("notified_year", (col("age") - col("age") % 10).alias("age_band"))
        .agg(
            count("*").alias("entries"),
            count_if(col("age") < ADULT_AGE).alias("minors"),
        )
        .withColumn(
            "year_share",
            col("entries") / F.sum("entries").over(Window.partitionBy("notified_year")),
        )
    )


def rank_portfolios(records: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the `top_n` people ranked by the number of companies they actively control."""
    sort_order = [desc("companies"), asc("person_key")]
    return (
        get_active_records(records)
        .withColumn("person_key", person_key())
        .filter(col("person_key").isNotNull())
        .groupBy("person_key")
        .agg(
            count_distinct("company_number").alias("companies"),
            count_distinct(compact_text("postal_code")).alias("postal_codes"),
            F.min(try_parse_date("notified_on")).alias("first_notified"),
        )
        .orderBy(*sort_order)
        .limit(top_n)
        .withColumn("position", row_number().over(Window.orderBy(*sort_order)))
        .select("person_key", "position", "companies", "postal_codes", "first_notified")
    )


def find_shared_addresses(records: DataFrame, min_companies: int = 5) -> DataFrame:
    """Return addresses shared by at least `min_companies` companies, with the locality used by the most companies."""
    addresses = (
        get_active_records(records)
        .select(
            compact_text("postal_code").alias("postal_code"),
            normalize_text("premises").alias("premises"),
            normalize_text("locality").alias("locality"),
            "company_number",
            person_key().alias("person_key"),
        )
        .dropna(subset=ADDRESS_KEY)
    )
    # Grouping sets compute the address totals and per-locality counts in one pass.
    counts = addresses.groupingSets(
        [ADDRESS_KEY, [*ADDRESS_KEY, "locality"]], *ADDRESS_KEY, "locality"
    ).agg(
        count_distinct("company_number").alias("companies"),
        count_distinct("person_key").alias("people"),
    )
    locality_sort_key = when(
        col("locality").isNotNull(), struct(-col("companies"), "locality")
    )
    return (
        counts.groupBy(*ADDRESS_KEY)
        .agg(
            F.max("companies").alias("companies"),
            F.max("people").alias("people"),
            min_by("locality", locality_sort_key).alias("locality"),
        )
        .filter(col("companies") >= min_companies)
    )


def controller_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age distribution of people when they took control, by year, including the number of minors."""
    return count_age_bands(read_records(spark, data_dir))


def top_person_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 100 people who control the most companies."""
    return rank_portfolios(read_records(spark, data_dir))


def mass_registration_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses shared by the controllers of many companies, such as formation agents and mail drops."""
    return find_shared_addresses(read_records(spark, data_dir))
