"""Predict whether two records refer to the same person, using manually reviewed pairs as training data."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, levenshtein, struct, when

from shardmill.functions.dates import date_literal
from shardmill.functions.text import compact_text, normalize_text
from shardmill.operators.snapshots import flatten_records
from shardmill.plans.models.logistic import feature_array, fit_logistic_regression
from shardmill.scratch import stage
from shardmill.sources.tables import read_records, read_table

TRAINING_CUTOFF = date(2025, 12, 27)

_MAX_EDIT_DISTANCE = 2


def _extract_person_attributes(records: DataFrame) -> DataFrame:
    text_columns = ("surname", "forename", "middle_name", "nationality")
    person = struct(
        *(normalize_text(name).alias(name) for name in text_columns),
        compact_text("postal_code").alias("postal_code"),
        "birth_year",
        "birth_month",
    )
    return flatten_records(records).select("record_id", person.alias("person"))


def _comparison_features(left: Column, right: Column) -> list[Column]:
    """Encode field comparisons as 1 for a match, -1 for a mismatch and null if missing values leave it unknown."""

    def is_fuzzy_match(left_field: str, right_field: str) -> Column:
        return (
            levenshtein(left[left_field], right[right_field], _MAX_EDIT_DISTANCE) >= 0
        )

    def is_exact_match(field: str) -> Column:
        return left[field] == right[field]

    surname_match = is_fuzzy_match("surname", "surname")
    forename_match = is_fuzzy_match("forename", "forename")
    name_match = (surname_match & forename_match) | (
        is_fuzzy_match("surname", "forename") & is_fuzzy_match("forename", "surname")
    )
    birth_match = is_exact_match("birth_year") & is_exact_match("birth_month")
    field_matches = (
        is_exact_match(field)
        for field in (
            "birth_year",
            "birth_month",
            "middle_name",
            "postal_code",
            "nationality",
        )
    )
    return [
        is_match.cast("int") * 2 - 1
        for is_match in (
            surname_match,
            forename_match,
            name_match,
            birth_match,
            name_match & birth_match,
            *field_matches,
        )
    ]


def score_pairs(
    pairs: DataFrame, records: DataFrame, training_cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on the pairs labelled before `training_cutoff` and score the rest without using their labels."""
    people = _extract_person_attributes(records)
    pair_features = stage(
        pairs.distinct()
        .join(people.toDF("left_record_id", "left"), "left_record_id")
        .join(people.toDF("right_record_id", "right"), "right_record_id")
        .select(
            "pair_id",
            when(
                col("reviewed_on") < date_literal(training_cutoff), col("same_person")
            ).alias("label"),
            feature_array(_comparison_features(col("left"), col("right"))),
        )
    )
    probability = fit_logistic_regression(
        pair_features.filter(col("label").isNotNull())
    )
    return (
        pair_features.filter(col("label").isNull())
        .select("pair_id", probability.alias("match_probability"))
        .withColumn("predicted_same", col("match_probability") >= 0.5)
    )


def learn_person_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a person-matching model on manually reviewed pairs, then score newer and unlabelled pairs."""
    return score_pairs(
        read_table(spark, data_dir, "reviewed_pairs"), read_records(spark, data_dir)
    )
