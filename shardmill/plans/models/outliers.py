"""Rank companies for review by anomaly score, with the contributing signals.

Each signal is a count. A company's tail probability for a signal is the fraction of companies with a count at least
as high, and its score is the sum of its negative log tail probabilities (Li et al., "ECOD", 2022). This needs no
labels, scaling or distributional assumptions, and one extreme outlier does not compress the other scores.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    greatest,
    lit,
    log,
    sort_array,
    struct,
    when,
)

from shardmill.functions.control import (
    address_key,
    is_active,
    is_controller,
    parent_number,
    person_key,
    share_floor,
    spell,
)
from shardmill.functions.text import normalize_text
from shardmill.operators.joins import skew_aware_join
from shardmill.operators.snapshots import latest_entries
from shardmill.scratch import stage
from shardmill.sources.tables import read_records

SIGNALS = (
    "active_controllers",
    "opaque_controllers",
    "residence_countries",
    "controller_portfolio",
    "address_companies",
    "recent_cessations",
    "short_spells",
    "excess_shares",
    "companies_held",
)

_RECENT_DAYS = 365
_SHORT_TENURE_DAYS = 90
# A signal is reported as a reason when its tail probability is at or below this threshold.
_REASON_SHARE = 0.05


def company_signals(records: DataFrame) -> DataFrame:
    """Compute the `SIGNALS` for each company in the latest snapshot.

    Opaque controllers are those that are not named individuals. `controller_portfolio` and `address_companies` are the
    maximum number of other companies sharing one of its active controllers or one of their addresses, respectively.
    """
    is_active_controller = is_active() & is_controller()
    entry_attributes = latest_entries(
        records,
        "company_number",
        is_active_controller.alias("active"),
        (is_active_controller & (col("kind") != "individual")).alias("opaque"),
        when(is_active_controller, normalize_text("country_of_residence")).alias(
            "residence"
        ),
        when(is_active_controller, coalesce(person_key(), parent_number())).alias(
            "controller"
        ),
        when(is_active_controller, address_key()).alias("address"),
        when(is_active_controller, share_floor()).alias("share_floor"),
        spell().alias("spell"),
    )
    entry_attributes = stage(
        entry_attributes.filter(col("company_number").isNotNull()).drop("link")
    )

    def count_companies_by(key: str) -> DataFrame:
        keyed_entries = entry_attributes.filter(col(key).isNotNull())
        return keyed_entries.groupBy(key).agg(
            count_distinct("company_number").alias(f"{key}_reach")
        )

    days_since_end = datediff("snapshot_date", "spell.end")
    tenure_days = datediff("spell.end", "spell.start")
    signals = (
        skew_aware_join(
            skew_aware_join(
                entry_attributes, count_companies_by("controller"), "controller"
            ),
            count_companies_by("address"),
            "address",
        )
        .groupBy("company_number")
        .agg(
            count_if("active").alias("active_controllers"),
            count_if("opaque").alias("opaque_controllers"),
            count_distinct("residence").alias("residence_countries"),
            (F.max("controller_reach") - 1).alias("controller_portfolio"),
            (F.max("address_reach") - 1).alias("address_companies"),
            count_if(days_since_end.between(0, _RECENT_DAYS)).alias(
                "recent_cessations"
            ),
            count_if(tenure_days <= _SHORT_TENURE_DAYS).alias("short_spells"),
            greatest(F.sum("share_floor") - 100, lit(0)).alias("excess_shares"),
        )
    )
    subsidiary_counts = count_companies_by("controller").toDF(
        "company_number", "companies_held"
    )
    return signals.join(subsidiary_counts, "company_number", "left").fillna(0)


def rank_by_anomaly_score(signals: DataFrame) -> DataFrame:
    """Add `review_rank` (1-based, shared by tied scores), `score` and `reasons` (most anomalous first).

    Tail probabilities and ranks are computed from histograms to avoid a global sort of the companies. Both histograms
    are small: counts summing to n take at most about sqrt(2n) distinct values, and scores are rounded to three places.
    """
    signals = stage(signals)
    signal_values = signals.unpivot("company_number", list(SIGNALS), "signal", "value")
    signal_window = Window.partitionBy("signal")
    tail_probability = F.sum("companies").over(
        signal_window.orderBy(desc("value"))
    ) / F.sum("companies").over(signal_window)
    histogram = (
        signal_values.groupBy("signal", "value")
        .agg(count("*").alias("companies"))
        .withColumn("share", tail_probability)
    )

    reasons = collect_list(
        when(col("share") <= _REASON_SHARE, struct("share", "signal"))
    )
    scores = stage(
        skew_aware_join(signal_values, histogram, ["signal", "value"])
        .groupBy("company_number")
        .agg(
            F.round(F.sum(log(1 / col("share"))), 3).alias("score"),
            array_join(sort_array(reasons)["signal"], ",").alias("reasons"),
        )
    )
    higher_score_count = F.sum("companies").over(Window.orderBy(desc("score"))) - col(
        "companies"
    )
    ranks = (
        scores.groupBy("score")
        .agg(count("*").alias("companies"))
        .withColumn("review_rank", higher_score_count + 1)
    )
    ranked = skew_aware_join(scores, ranks, "score").join(signals, "company_number")
    return ranked.select("company_number", "review_rank", "score", "reasons", *SIGNALS)


def score_unusual_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies for review by anomalies in their controllers, addresses, controller turnover and holdings."""
    return rank_by_anomaly_score(company_signals(read_records(spark, data_dir)))
