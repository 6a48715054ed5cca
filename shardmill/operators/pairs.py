"""Exact similarity and co-occurrence joins that avoid all-pairs comparisons within a group."""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shardmill.functions.text import code_points
from shardmill.operators.joins import skew_aware_join
from shardmill.scratch import stage

# Maximum set sizes for three-token and two-token signatures. Larger sets are matched on single tokens.
_MAX_SIZE_FOR_TRIPLES = 48
_MAX_SIZE_FOR_PAIRS = 256

_MEMBERS_PER_TILE = 1_000
_STRIDE = 64


def find_single_edit_edges(texts: DataFrame) -> DataFrame:
    """Return edges between `id`s in the same `block` whose `text` values have a Levenshtein distance of one.

    Two such texts share a prefix and suffix around a gap of at most one character. All texts with that prefix and
    suffix match each other, so each is only linked to the smallest `id`. There is at most one such text per character
    of the alphabet, regardless of block size.
    """
    candidate_blocks = (
        texts.groupBy("block").agg(count("*").alias("texts")).filter(col("texts") > 1)
    )
    min_id = F.min("id").over(Window.partitionBy("block", "head", "tail"))
    return (
        _hash_prefixes_and_suffixes(
            skew_aware_join(texts, candidate_blocks, "block", "left_semi")
        )
        .select(col("id").alias("source"), min_id.alias("target"))
        .filter(col("source") != col("target"))
    )


def _hash_prefixes_and_suffixes(texts: DataFrame) -> DataFrame:
    """Hash each text's prefix (`head`) and suffix (`tail`) at every position, for gaps of zero and one character.

    Hashing each from scratch would take quadratic time on long texts. Instead, prefixes and suffixes are hashed once
    per multiple of `_STRIDE`, and each position only adds the characters beyond its last full stride.
    """
    stride_lengths = sequence(lit(0), F.length("text"), lit(_STRIDE))
    prehashed = texts.select(
        "id",
        "block",
        code_points("text").alias("letters"),
        transform(
            stride_lengths, lambda length: xxhash64(F.left("text", length))
        ).alias("heads"),
        transform(
            stride_lengths, lambda length: xxhash64(F.right("text", length))
        ).alias("tails"),
    )
    text_length = F.size("letters")
    prefix_length = col("before")
    suffix_length = col("after")

    def hash_affix(
        hashes_column: str, length: Column, remainder_offset: Column
    ) -> Column:
        remainder = F.slice("letters", remainder_offset + 1, length % _STRIDE)
        return xxhash64(get(hashes_column, (length / _STRIDE).cast("int")), remainder)

    return (
        prehashed.withColumn("before", explode(sequence(lit(0), text_length)))
        .withColumn(
            "after",
            explode(
                array(text_length - prefix_length, text_length - prefix_length - 1)
            ),
        )
        .filter(suffix_length >= 0)
        .select(
            "id",
            "block",
            hash_affix(
                "heads", prefix_length, prefix_length - prefix_length % _STRIDE
            ).alias("head"),
            hash_affix("tails", suffix_length, text_length - suffix_length).alias(
                "tail"
            ),
        )
    )


def find_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return all `id` pairs (`left`, `right`) whose distinct `tokens` have a Jaccard `similarity` >= `threshold`.

    Uses prefix filtering with multi-token signatures (Xiao et al., 2008; Wang et al., 2016). With tokens sorted by
    ascending frequency, the first k tokens that two similar sets share fall in a short prefix of both. Sets are joined
    on these combinations, which are far more selective than single tokens, and only the candidate pairs are compared.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    # Minimum number of shared tokens, as a fraction of the sum of both set sizes.
    min_overlap_ratio = min_similarity / (1 + min_similarity)

    def get_signature_length(size: Column) -> Column:
        max_length = (
            when(size <= _MAX_SIZE_FOR_TRIPLES, 3)
            .when(size <= _MAX_SIZE_FOR_PAIRS, 2)
            .otherwise(1)
        )
        return least(max_length, _ceil_fraction(size, 2 * min_overlap_ratio))

    def get_candidate_signature_lengths(size: Column) -> Column:
        return array_distinct(
            transform(
                sequence(_ceil_fraction(size, min_similarity), size),
                get_signature_length,
            )
        )

    sorted_sets = stage(_sort_tokens_by_frequency(sets))
    smaller = _generate_signatures(
        sorted_sets,
        2 * min_overlap_ratio,
        lambda size: array(get_signature_length(size)),
    ).alias("a")
    larger = _generate_signatures(
        sorted_sets, min_similarity, get_candidate_signature_lengths
    ).alias("b")
    max_overlap = col("a.length") + least("a.remaining", "b.remaining")
    candidates = (
        smaller.join(larger, "signature")
        .filter(struct("a.size", "a.id") < struct("b.size", "b.id"))
        .filter(
            max_overlap
            >= _ceil_fraction(col("a.size") + col("b.size"), min_overlap_ratio)
        )
        .select(col("a.id").alias("left"), col("b.id").alias("right"))
        .distinct()
    )
    overlap = F.size(array_intersect("left_tokens", "right_tokens"))
    return (
        candidates.join(sorted_sets.toDF("left", "left_tokens"), "left")
        .join(sorted_sets.toDF("right", "right_tokens"), "right")
        .withColumn(
            "similarity",
            overlap / (F.size("left_tokens") + F.size("right_tokens") - overlap),
        )
        .select("left", "right", "similarity")
        .filter(col("similarity") >= threshold)
    )


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    """Multiply `size` by `fraction` and round up."""
    return ceil(size.cast("bigint") * fraction.numerator / fraction.denominator).cast(
        "int"
    )


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    tokens = sets.select("id", explode("tokens").alias("token"))
    frequencies = tokens.groupBy("token").agg(count("*").alias("frequency"))
    sorted_tokens = sort_array(collect_list(struct("frequency", "token")))["token"]
    return (
        skew_aware_join(tokens, frequencies, "token", "inner")
        .groupBy("id")
        .agg(sorted_tokens.alias("tokens"))
    )


def _generate_signatures(
    sorted_sets: DataFrame,
    min_overlap_ratio: Fraction,
    get_lengths: Callable[[Column], Column],
) -> DataFrame:
    """Hash every combination of `length` tokens that could be the first tokens a set shares with a similar set."""
    signatures = (
        sorted_sets.withColumn("size", F.size("tokens"))
        .withColumn("length", explode(get_lengths(col("size"))))
        .withColumn(
            "unshared",
            col("size")
            - greatest(_ceil_fraction(col("size"), min_overlap_ratio), "length"),
        )
        .withColumns({"position": lit(0), "signature": lit(0)})
    )
    for slot in (1, 2, 3):
        positions = sequence(col("position") + 1, col("unshared") + slot)
        signatures = signatures.withColumn(
            "position",
            explode(
                when(col("length") >= slot, positions).otherwise(array("position"))
            ),
        ).withColumn(
            "signature", xxhash64("signature", element_at("tokens", col("position")))
        )
    remaining = (col("size") - col("position")).alias("remaining")
    # Force a sort-merge join. Spark's size estimate ignores the explode fan-out, so it would broadcast these rows.
    return signatures.select("id", "size", "length", remaining, "signature").hint(
        "merge"
    )


def find_cooccurring_pairs(memberships: DataFrame) -> DataFrame:
    """Return the `member` pairs (`left` < `right`) that co-occur in two or more `group`s.

    `shared` is the number of common groups, and `first_group` is the minimum `group` value among them.

    The self-join excludes each member's largest group. At most one of a pair's common groups is the largest of
    either member, so every qualifying pair is still generated, and one lookup per pair checks the excluded group.
    A very large group therefore generates no pairs unless its members also belong to a larger one.
    """
    memberships = memberships.select("member", "group").distinct()
    multi_group_members = (
        memberships.groupBy("member")
        .agg(count("*").alias("groups"))
        .filter(col("groups") > 1)
    )
    memberships = stage(
        skew_aware_join(memberships, multi_group_members, "member", "left_semi")
    )
    group_sizes = (
        memberships.groupBy("group")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    with_sizes = skew_aware_join(memberships, group_sizes, "group", "inner")
    largest_groups = with_sizes.groupBy("member").agg(
        F.max(struct("size", "group")).alias("largest")
    )
    pruned = stage(
        skew_aware_join(with_sizes, largest_groups, "member", "inner").filter(
            col("group") != col("largest.group")
        )
    )

    # Salt large groups to spread pair generation across tasks.
    num_salts = ceil(col("size") / _MEMBERS_PER_TILE)
    num_partitions = int(
        memberships.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    left = pruned.withColumn("tile", pmod(xxhash64("member"), num_salts)).repartition(
        num_partitions, "group", "tile"
    )
    right = pruned.withColumn(
        "tile", explode(sequence(lit(0).cast("bigint"), num_salts - 1))
    ).hint("merge")
    candidates = (
        left.alias("a")
        .join(right.alias("b"), ["group", "tile"])
        .filter(col("a.member") < col("b.member"))
        .groupBy(
            col("a.member").alias("left"),
            col("b.member").alias("right"),
            least("a.largest", "b.largest")["group"].alias("open_group"),
            expr("if(a.largest < b.largest, b.member, a.member)").alias("asked"),
        )
        .agg(count("*").alias("shared"), F.min("group").alias("first_group"))
    )
    is_in_excluded_group = (col("member") == col("asked")) & (
        col("group") == col("open_group")
    )
    joined = candidates.join(memberships, is_in_excluded_group, "left")
    return joined.select(
        "left",
        "right",
        (col("shared") + col("group").isNotNull().cast("int")).alias("shared"),
        least("first_group", "group").alias("first_group"),
    ).filter(col("shared") > 1)
