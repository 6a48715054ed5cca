"""Cluster companies with similar control structures."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_repeat,
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
)

from shardmill.functions.control import is_active
from shardmill.operators.snapshots import latest_entries
from shardmill.scratch import stage
from shardmill.sources.tables import read_records

FEATURES = (
    "log_entries",
    "active_share",
    "individual_share",
    "corporate_share",
    "appoint_share",
)

_MAX_SHARE_PER_ROW = 0.0001


def company_profiles(records: DataFrame) -> DataFrame:
    """Compute `FEATURES` for each company in the latest snapshot."""

    def fraction_where(condition: Column) -> Column:
        return count_if(condition) / count("*")

    can_appoint = array_contains("natures_of_control", "appoint").alias("appoints")
    return (
        latest_entries(
            records, "company_number", "kind", is_active().alias("active"), can_appoint
        )
        .filter(col("company_number").isNotNull())
        .groupBy("company_number")
        .agg(
            log(count("*")).alias("log_entries"),
            fraction_where(col("active")).alias("active_share"),
            fraction_where(col("kind") == "individual").alias("individual_share"),
            fraction_where(col("kind") == "corporate").alias("corporate_share"),
            fraction_where(col("appoints")).alias("appoint_share"),
        )
    )


def assign_clusters(
    profiles: DataFrame, num_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Add a `cluster` column with each company's k-means cluster.

    Most companies share a few profiles, so the model is fitted on distinct profiles, weighted by company count.
    Spark ignores weights when initializing centroids, so common profiles are split into several lower-weight rows.
    """
    feature_vector = array_to_vector(array(*FEATURES))
    profiles = stage(profiles)
    points = stage(
        profiles.groupBy(*FEATURES)
        .agg(count("*").alias("companies"))
        .sortWithinPartitions(*FEATURES)
    )
    company_count = profiles.count()
    if not company_count:
        return profiles.withColumn("cluster", lit(0))
    num_splits = ceil(col("companies") / company_count / _MAX_SHARE_PER_ROW).cast("int")
    weight = explode(array_repeat(col("companies") / num_splits, num_splits))
    points = points.select(feature_vector.alias("features"), weight.alias("weight"))
    model = KMeans(
        k=num_clusters,
        seed=seed,
        initSteps=4,
        weightCol="weight",
        predictionCol="cluster",
    ).fit(points)
    return model.transform(profiles.withColumn("features", feature_vector)).drop(
        "features"
    )


def cluster_company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies by control structure."""
    return assign_clusters(company_profiles(read_records(spark, data_dir)))
