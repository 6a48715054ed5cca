"""Approximate statistics from mergeable sketches, using one scan and a shuffle size independent of cardinality."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    datediff,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from shardmill.functions.control import person_key
from shardmill.functions.text import compact_text
from shardmill.operators.snapshots import flatten_records
from shardmill.plans.reports.timelines import get_control_periods
from shardmill.scratch import output_folder
from shardmill.sources.partitioned import read_partitions, write_partitions
from shardmill.sources.tables import read_records

DISTINCT_COUNTS = ("companies", "entries", "people", "postal_codes")
TENURE_PERCENTS = (10, 25, 50, 75, 90, 99)
FREQUENT_FIELDS = ("company_number", "name", "postal_code", "registration_number")

# 2^14 registers take 16 KB and give a standard error below 1%.
_HLL_BITS = 14
# Keeps the error of each estimated count below 3.5 / 10,000 of the row count.
_TRACKED_VALUES = 10_000
_QUANTILE_ACCURACY = 10_000
_TASKS_PER_MERGE = 256


def _merge_bucket() -> Column:
    """Return the bucket for a two-stage merge, so no task receives a sketch from every partition of a large scan."""
    return floor(spark_partition_id() / _TASKS_PER_MERGE)


def sketch_snapshots(records: DataFrame) -> DataFrame:
    """Return one row per date with its `record_count` and a HyperLogLog sketch for each of `DISTINCT_COUNTS`."""
    metrics = zip(
        DISTINCT_COUNTS,
        ("company_number", "link", person_key(), compact_text("postal_code")),
        strict=True,
    )
    return (
        flatten_records(records)
        .withColumn("merge_group", _merge_bucket())
        .groupBy("snapshot_date", "merge_group")
        .agg(
            count("*").alias("rows"),
            *(hll_sketch_agg(expr, _HLL_BITS).alias(name) for name, expr in metrics),
        )
        .groupBy("snapshot_date")
        .agg(
            F.sum("rows").alias("record_count"),
            *(hll_union_agg(name).alias(name) for name in DISTINCT_COUNTS),
        )
    )


def _estimate_columns() -> list[Column]:
    counts = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in DISTINCT_COUNTS
    ]
    return [coalesce(F.sum("record_count"), lit(0)).alias("record_count"), *counts]


def estimate_range(
    sketches: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Merge the stored sketches from `start` to `end`, inclusive, into one row of estimates."""
    snapshot_date = col("snapshot_date")
    in_range = snapshot_date.between(
        snapshot_date if start is None else start, snapshot_date if end is None else end
    )
    return sketches.filter(in_range).agg(*_estimate_columns())


def estimate_tenures(records: DataFrame) -> DataFrame:
    """Estimate the `TENURE_PERCENTS` percentiles of tenure in days for ceased entries, per kind."""
    quantiles = [percent / 100 for percent in TENURE_PERCENTS]
    return (
        get_control_periods(records)
        .filter(col("end").isNotNull())
        .groupBy("kind")
        .agg(
            count("*").alias("entries"),
            percentile_approx(
                datediff("end", "start"), quantiles, _QUANTILE_ACCURACY
            ).alias("tenure_days"),
        )
        .withColumn("percent", lit(list(TENURE_PERCENTS)))
        .select("kind", "entries", inline(arrays_zip("percent", "tenure_days")))
        .select("kind", "percent", "entries", "tenure_days")
    )


def find_frequent_values(records: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Return `FREQUENT_FIELDS` values found in at least `min_support` of the rows. Slightly rarer values may appear."""
    cutoff = min_support - 3.5 / _TRACKED_VALUES
    if cutoff < 1 / _TRACKED_VALUES:
        raise ValueError(
            f"A share of {min_support} is too small to tell from the sketch's error."
        )
    # The sketch also counts null as a value, so request one more item than can reach the cutoff.
    top_k = min(int(1 / cutoff) + 1, _TRACKED_VALUES)
    return (
        flatten_records(records)
        .withColumn("merge_group", _merge_bucket())
        .unpivot("merge_group", list(FREQUENT_FIELDS), "field", "value")
        .groupBy("field", "merge_group")
        .agg(
            count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(value, {_TRACKED_VALUES})").alias(
                "sketch"
            ),
        )
        .groupBy("field")
        .agg(
            F.sum("rows").alias("rows"),
            F.expr(f"approx_top_k_combine(sketch, {_TRACKED_VALUES})").alias("sketch"),
        )
        .select(
            "field", "rows", inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .filter(col("item").isNotNull() & (col("count") >= col("rows") * cutoff))
        .select(
            "field",
            col("item").alias("field_value"),
            col("count").alias("estimated_count"),
        )
    )


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct counts of companies, entries, people and postal codes, per snapshot and overall."""
    path = f"{output_folder(spark, output)}/snapshot_sketches"
    new_sketches = sketch_snapshots(read_records(spark, data_dir))
    write_partitions(new_sketches, path)
    sketches = read_partitions(spark, path, new_sketches.schema)
    per_date = sketches.groupBy(col("snapshot_date").cast("string").alias("scope")).agg(
        *_estimate_columns()
    )
    return per_date.unionByName(
        estimate_range(sketches).withColumn("scope", lit("all"))
    )


def approx_tenure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tenure quantiles for ceased entries, by controller kind."""
    return estimate_tenures(read_records(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent company numbers, names, postal codes and registration numbers in the register."""
    return find_frequent_values(read_records(spark, data_dir))
