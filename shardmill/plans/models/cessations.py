"""Predict which active controllers will have ceased by the next snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, floor, log2, struct

from shardmill.functions.control import (
    address_key,
    has_nature_of_control,
    is_active,
    share_floor,
)
from shardmill.functions.dates import date_literal, try_parse_date
from shardmill.functions.text import normalize_text
from shardmill.operators.joins import skew_aware_join
from shardmill.operators.snapshots import (
    entries,
    flatten_records,
    next_snapshot_date,
    get_snapshot_dates,
)
from shardmill.plans.models.logistic import feature_array, fit_logistic_regression
from shardmill.scratch import stage
from shardmill.sources.tables import read_records

_TENURE_THRESHOLDS_DAYS = (365, 548, 730, 1095)
_SHARED_ADDRESS_THRESHOLD = 20
# Cessations are rare, so a small register needs strong regularization.
_PRIOR_STRENGTH = 30


def _extract_entry_attributes(records: DataFrame) -> DataFrame:
    return entries(
        flatten_records(records),
        "company_number",
        "kind",
        is_active().alias("active"),
        datediff("snapshot_date", try_parse_date("notified_on")).alias("tenure"),
        share_floor().alias("share_floor"),
        has_nature_of_control("appoint").alias("appoints"),
        normalize_text("country_of_residence").alias("residence"),
        address_key().alias("address"),
    )


def _with_features(active_entries: DataFrame) -> DataFrame:
    """Build features from tenure, shareholding, appointment rights, kind, foreign residence and entries per address."""
    address_counts = active_entries.groupBy("snapshot_date", "address").agg(
        count("*").alias("at_address")
    )
    home_country = active_entries.groupBy("snapshot_date", "residence").agg(
        count("residence").alias("residents")
    )
    home_country = home_country.groupBy("snapshot_date").agg(
        F.max(struct("residents", "residence"))["residence"].alias("home")
    )
    features = feature_array(
        [
            *(col("tenure") < days for days in _TENURE_THRESHOLDS_DAYS),
            col("share_floor") < 50,
            col("share_floor") >= 50,
            col("appoints"),
            col("kind") == "individual",
            col("kind") == "corporate",
            col("residence") != col("home"),
            col("at_address") >= _SHARED_ADDRESS_THRESHOLD,
            floor(log2("at_address")),
        ]
    )
    enriched = skew_aware_join(
        skew_aware_join(active_entries, address_counts, ["snapshot_date", "address"]),
        home_country,
        "snapshot_date",
    )
    return enriched.select("snapshot_date", "link", "company_number", features)


def forecast_cessations(records: DataFrame, as_of: date) -> DataFrame:
    """Predict the cessation probability of each entry active in the `as_of` snapshot. Later snapshots are not read.

    An earlier active entry is used as a training example if it also appears in the next snapshot, active or not.
    """
    history = stage(
        _extract_entry_attributes(
            records.filter(col("snapshot_date") <= date_literal(as_of))
        )
    )
    active_entries = stage(_with_features(history.filter("active")))
    labels = history.select("snapshot_date", "link", (~col("active")).alias("label"))
    examples = active_entries.withColumn(
        "snapshot_date", next_snapshot_date(get_snapshot_dates(history))
    )
    probability = fit_logistic_regression(
        examples.join(labels, ["snapshot_date", "link"]), _PRIOR_STRENGTH
    )
    return active_entries.filter(col("snapshot_date") == date_literal(as_of)).select(
        "link", "company_number", probability.alias("cease_probability")
    )


def predict_cessations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast cessations as of the second-latest snapshot, holding out the latest for evaluation."""
    records = read_records(spark, data_dir)
    dates = get_snapshot_dates(records)
    return forecast_cessations(records, dates[-2] if len(dates) > 1 else date.min)
