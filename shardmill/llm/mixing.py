"""Mix sources to target weights with exact word counts, using only built-in Spark functions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    split,
    try_divide,
    try_mod,
    when,
    xxhash64,
)

from shardmill.llm.documents import doc_id, join_decisions, text_hash, text_or_empty
from shardmill.llm.prefix_sums import with_prefix_sum
from shardmill.scratch import stage

_WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up each source by name, falling back to `default`."""
    weight_cases = [
        when(col("source").eqNullSafe(source), weight)
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*weight_cases, lit(default))
    )


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns `weights` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_prefix_sum(sources, "rank", lit(1), [asc_nulls_last("source")])
        return ranked.withColumn(
            "weight", lit(list(weights))[(col("rank") % len(weights)).cast("int")]
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    volume: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document.

    The total budget, `volume` times the corpus word count, is split across sources by weight. Each target is capped
    at `max_epochs` times the source size, and the excess is redistributed to the other sources. A source is repeated
    for as many full epochs as its target allows. For the remainder, its documents are shuffled by a hash seeded with
    `seed` and truncated where the cumulative word count reaches the rounded target.

    Returns one row per document: `doc_id`, `size` in words, `source_size`, `target`, `taken`, `source` and `text_hash`.
    Null is treated as a regular source. Null or blank texts have zero words, and duplicate rows are separate documents.
    Texts are read in full regardless of length, other columns are ignored, and empty input returns no rows.
    """
    word_count = regexp_count(text_or_empty(), lit(f"[^{_WHITESPACE_CHARS}]+")).cast(
        "bigint"
    )
    doc_sizes = stage(
        docs.select(doc_id(), text_hash(), "source", word_count.alias("size"))
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stage(
        weights(source_sizes).withColumn("source_no", monotonically_increasing_id())
    )
    targets = sources.select(
        col("source").alias("name"),
        "source_no",
        "source_size",
        _compute_target_words(sources, volume, max_epochs).alias("target"),
    )
    docs_with_targets = doc_sizes.join(
        targets, col("source").eqNullSafe(col("name"))
    ).withColumn("ticket", xxhash64(lit(seed), "doc_id", "text_hash"))
    docs_with_offsets = with_prefix_sum(
        docs_with_targets,
        "before",
        col("size"),
        ["ticket", "doc_id"],
        groups=["source_no"],
    )

    budget = F.round("target").cast("bigint")
    remainder = try_mod(budget, col("source_size"))
    full_epochs = try_divide(budget - remainder, col("source_size")).cast("bigint")
    sampled_words = full_epochs * col("size") + least(
        "size", greatest(remainder - col("before"), lit(0))
    )
    return docs_with_offsets.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        coalesce(sampled_words, lit(0)).alias("taken"),
        "source",
        "text_hash",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each document once per epoch it is sampled in, truncating the one that crosses its source's budget.

    Documents with no sampled words are dropped. If an `n_chars` column exists, it is updated for truncated texts.
    """
    selected_docs = join_decisions(docs, plan.filter(col("taken") > 0), "source")
    repeated_docs = selected_docs.withColumn(
        "words_left", explode(sequence("taken", lit(1), -col("size")))
    )
    words = split(
        "document.text", f"(?<=[^{_WHITESPACE_CHARS}])(?=[{_WHITESPACE_CHARS}])"
    )
    truncated_text = array_join(F.slice(words, 1, col("words_left").cast("int")), "")
    truncated_doc = col("document").withField("text", truncated_text)
    if "n_chars" in docs.columns:
        truncated_doc = truncated_doc.withField(
            "n_chars", length(truncated_text).cast(docs.schema["n_chars"].dataType)
        )
    output_doc = when(col("words_left") < col("size"), truncated_doc).otherwise(
        col("document")
    )
    return repeated_docs.select(output_doc.alias("copy")).select("copy.*")


def _compute_target_words(sources: DataFrame, volume: float, max_epochs: int) -> Column:
    """Compute per-source word targets, redistributing the excess of capped sources until no more reach their cap."""
    cap = col("source_size") * max_epochs
    words_per_weight = 0.0
    prev_num_capped = -1
    while True:
        is_capped = col("weight") * words_per_weight > cap
        num_capped, corpus_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return least(col("weight") * words_per_weight, cap.cast("double"))
        words_per_weight = (volume * corpus_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped
