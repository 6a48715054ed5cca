"""Fuzzy matching of person and company names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    greatest,
    least,
    length,
    lit,
    md5,
    unhex,
)

from shardmill.functions.control import birth_month_key, person_key, person_name_key
from shardmill.functions.text import compact_text, fingerprint, normalize_text, trigrams
from shardmill.operators.graph.components import connected_components
from shardmill.operators.joins import skew_aware_join
from shardmill.operators.pairs import find_single_edit_edges, find_similar_sets
from shardmill.operators.snapshots import flatten_records
from shardmill.scratch import stage
from shardmill.sources.tables import read_records


def resolve_identities(records: DataFrame) -> DataFrame:
    """Map each person key to an identity, defined as a connected component of linked keys.

    Two keys are linked if their names are one edit apart and they share a blocking key: the birth month and year
    plus any postal code that both appear with.
    """
    occurrences = stage(
        flatten_records(records)
        .select(
            person_key().alias("person_key"),
            person_name_key().alias("text"),
            concat(birth_month_key(), lit("|"), compact_text("postal_code")).alias(
                "block"
            ),
            "company_number",
        )
        .filter(col("person_key").isNotNull())
        .distinct()
        .withColumn("id", fingerprint("person_key"))
    )
    spellings = (
        occurrences.select("id", "block", "text")
        .filter(col("block").isNotNull())
        .distinct()
    )
    components = connected_components(
        find_single_edit_edges(spellings)
    ).withColumnRenamed("node", "id")
    labelled = skew_aware_join(occurrences, components, "id").withColumn(
        "component", coalesce("component", "id")
    )
    identities = labelled.groupBy("component").agg(
        F.min("person_key").alias("identity_key"),
        count_distinct("person_key").alias("spellings"),
        count_distinct("company_number").alias("companies"),
    )
    return skew_aware_join(
        labelled.select("person_key", "component").distinct(), identities, "component"
    ).drop("component")


def match_corporate_names(records: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Return all pairs of normalized corporate names whose trigram Jaccard similarity is at least `threshold`."""
    names = stage(
        flatten_records(records)
        .filter(col("kind") == "corporate")
        .select(normalize_text("name").alias("name"))
        .filter(length("name") >= 3)
        .distinct()
        .withColumn("id", unhex(md5("name")))
    )
    return (
        find_similar_sets(
            names.select("id", trigrams("name").alias("tokens")), threshold
        )
        .join(names.toDF("left_name", "left"), "left")
        .join(names.toDF("right_name", "right"), "right")
        .select(
            least("left_name", "right_name").alias("name_a"),
            greatest("left_name", "right_name").alias("name_b"),
            "similarity",
        )
    )


def resolve_person_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve variants of the same person's name to one identity, since the register has no person ID."""
    return resolve_identities(read_records(spark, data_dir))


def similar_corporate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corporate controller names that likely refer to the same company."""
    return match_corporate_names(read_records(spark, data_dir))
