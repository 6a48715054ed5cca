"""Classify a controller as an individual, a company or another legal entity based on its name."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    concat_ws,
    count_if,
    isnull,
    least,
    lit,
    lower,
    regexp_extract_all,
    right,
    size,
    trim,
    try_element_at,
)

from shardmill.operators.snapshots import get_latest_records
from shardmill.scratch import stage
from shardmill.sources.tables import read_records

NAMED_KINDS = ("individual", "corporate", "legal")

_HASH_BUCKETS = 1 << 14


def _with_features(names: DataFrame) -> DataFrame:
    """Hash each name's tokens, first and last token, token count and suffix. The suffix adds robustness to typos."""
    tokens = col("words")
    derived_features = {
        "first": try_element_at(tokens, lit(1)),
        "last": try_element_at(tokens, lit(-1)),
        "ending": right(try_element_at(tokens, lit(-1)), lit(3)),
        "count": least(size(tokens), lit(6)).cast("string"),
    }
    terms = concat(
        tokens,
        array(
            *(
                concat_ws("=", lit(feature), value)
                for feature, value in derived_features.items()
            )
        ),
    )
    tokenized = names.withColumn(
        "words", regexp_extract_all(lower("name"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
    hashing_tf = HashingTF(
        numFeatures=_HASH_BUCKETS, binary=True, inputCol="terms", outputCol="features"
    )
    return hashing_tf.transform(tokenized.withColumn("terms", terms))


def classify_names(examples: DataFrame, names: DataFrame) -> DataFrame:
    """Train a classifier on the `name` and `kind` of the examples and add `predicted_kind` to `names`.

    Examples are deduplicated and class weights are balanced, so neither a frequently listed controller nor the
    majority class (individuals) dominates training.
    """
    examples = stage(
        examples.filter(col("kind").isin(*NAMED_KINDS))
        .select("name", "kind")
        .distinct()
    )
    class_counts = (
        examples.agg(
            *(count_if(col("kind") == kind).alias(kind) for kind in NAMED_KINDS)
        )
        .first()
        .asDict()
    )
    kinds = [kind for kind in NAMED_KINDS if class_counts[kind]]
    if len(kinds) < 2:
        return names.withColumn("predicted_kind", lit((kinds or NAMED_KINDS)[0]))

    label = (array_position(lit(kinds), col("kind")) - 1).cast("int")
    weight = lit([sum(class_counts.values()) / class_counts[kind] for kind in kinds])[
        label
    ]
    training = _with_features(examples).select(
        "features", label.alias("label"), weight.alias("weight")
    )
    model = LogisticRegression(
        regParam=0.001, standardization=False, weightCol="weight", maxIter=30
    ).fit(training)
    predicted_kind = lit(kinds)[col("prediction").cast("int")]
    return model.transform(_with_features(names)).select(
        *names.columns, predicted_kind.alias("predicted_kind")
    )


def predict_kinds(records: DataFrame) -> DataFrame:
    """Predict the kind for the latest records that lack one, and for a holdout set of about 20% of companies."""
    has_name = trim("name") != ""
    named_records = get_latest_records(records).filter(
        has_name & (isnull("kind") | col("kind").isin(*NAMED_KINDS))
    )
    is_held_out = isnull("kind") | right("company_number", lit(1)).isin(
        "0", "1"
    ).eqNullSafe(True)
    to_classify = named_records.filter(is_held_out).select(
        "record_id", col("kind").alias("filed_kind"), "name"
    )
    return classify_names(named_records.filter(~is_held_out), to_classify).drop("name")


def infer_missing_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a controller's kind from its name to fill in records that were filed without one."""
    return predict_kinds(read_records(spark, data_dir))
