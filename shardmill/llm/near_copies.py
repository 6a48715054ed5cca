"""Exact Jaccard self-join on word shingles, using the size-aware method of Deng, Tao and Li (2018).

Two similar sets share two shingles early in their prefixes. Light sets, which share few prefix shingles with other
sets, find candidates by enumerating their two-element subsets. Heavy sets scan the posting lists of their shingles
and count matches. The size boundary between the two is chosen to minimize the estimated cost.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from shardmill.llm.documents import (
    doc_id,
    join_decisions,
    run_and_materialize,
    text_hash,
    text_or_empty,
)
from shardmill.llm.shingles import (
    find_frequent_shingles,
    with_prefixes,
    with_shingle_sets,
)
from shardmill.operators.graph.components import connected_components
from shardmill.operators.joins import skew_aware_join
from shardmill.scratch import stage, stage_result

_PREFIX_OVERLAP = 2
_LONG_POSTING_LIST_SIZE = 32
_MEMBERS_PER_TILE = 512
# Larger sets have too many subsets to explode from a single row, so they are always treated as heavy.
_MAX_SMALL_SET_SIZE = 256
# Broadcast up to this many join keys (three numbers each). Above the limit, the join shuffles the texts.
_MAX_BROADCAST_KEYS = 1_000_000
_SUBSET, _LIGHT_SHINGLE, _HEAVY_SHINGLE = range(3)


def find_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
    ranked_shingles: int = 500_000,
) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity of at least `threshold`.

    Each document is represented by its set of `width`-word shingles, split on ASCII whitespace with A-Z lowercased; a
    shorter text is a single shingle. Null or blank texts have an empty set and never match, even their own duplicates.
    `boundary` overrides the maximum size of a light set, and `ranked_shingles` limits the broadcast table of
    frequent shingles. Both affect performance only, not the result.
    Texts are read in full regardless of length, other columns are ignored, and empty input returns no rows.

    Returns one row per document: `doc_id`, `n_shingles`, `component_id` (the smallest non-null `doc_id` in its group),
    `kept` (true for one row per group, which has that id) and `text_hash`.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"The threshold must be above 0 and at most 1: {threshold}")
    texts = docs.select(doc_id(), text_hash(), text_or_empty())
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)

    def compute_duplicate_groups() -> DataFrame:
        doc_prefixes = with_prefixes(
            texts,
            width,
            exact_threshold,
            _PREFIX_OVERLAP,
            find_frequent_shingles(texts, width, ranked_shingles),
        )
        rows = stage(doc_prefixes.withColumn("row", monotonically_increasing_id()))
        distinct_sets = (
            rows.filter(col("size") > 0)
            .groupBy("fingerprint")
            .agg(F.min("row").alias("set_id"))
        )
        sets = rows.withColumnRenamed("row", "set_id")
        verifier = _JaccardVerifier(texts, sets, width, exact_threshold)

        postings = stage(
            _build_shared_postings(sets.join(distinct_sets, "set_id", "left_semi"))
        )
        star_edges = _build_star_edges(postings, sets, verifier)
        clustered_postings = postings.join(
            star_edges.toDF("set_id", "star"), "set_id", "left"
        )
        candidates = _generate_candidate_pairs(
            clustered_postings.withColumn("star", coalesce("star", "set_id")),
            exact_threshold,
            boundary,
        )
        components = connected_components(
            star_edges.unionByName(verifier.links(stage(candidates)))
        )
        set_components = distinct_sets.join(
            components.toDF("set_id", "component"), "set_id", "left"
        )
        return _label_duplicate_groups(
            skew_aware_join(rows, set_components, "fingerprint")
        )

    return run_and_materialize(docs.sparkSession, compute_duplicate_groups)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one document from each group found by `find_near_duplicates`."""
    return join_decisions(
        docs, find_near_duplicates(docs, width, threshold).filter("kept")
    ).select("document.*")


class _JaccardVerifier:
    """Verify candidate pairs on their full shingle sets, which are larger than the texts and so rebuilt on demand."""

    def __init__(
        self, texts: DataFrame, sets: DataFrame, width: int, threshold: Fraction
    ):
        self._texts = texts
        self._sets = sets
        self._width = width
        self._threshold = threshold

    def links(self, pairs: DataFrame) -> DataFrame:
        """Stage and return the (`source`, `target`) pairs that meet the similarity threshold."""
        return (
            pairs
            if pairs.isEmpty()
            else stage_result(pairs.sparkSession, lambda: self._compare(pairs))
        )

    def _compare(self, pairs: DataFrame) -> DataFrame:
        threshold = self._threshold

        @arrow_udf("boolean")
        def are_similar(sources: pa.Array, targets: pa.Array) -> pa.Array:
            results = []
            for source, target in zip(sources, targets, strict=True):
                merged = np.sort(
                    np.frombuffer(source.as_py() + target.as_py(), np.int64),
                    kind="stable",
                )
                overlap = int(np.count_nonzero(merged[1:] == merged[:-1]))
                results.append(overlap >= threshold * (len(merged) - overlap))
            return pa.array(results, pa.bool_())

        join_key = struct("doc_id", "text_hash").alias("key")
        candidate_ids = pairs.select(
            explode(array("source", "target")).alias("set_id")
        ).distinct()
        candidate_keys = stage(
            self._sets.join(candidate_ids, "set_id", "left_semi").select(
                "set_id", join_key
            )
        )
        if candidate_keys.count() <= _MAX_BROADCAST_KEYS:
            candidate_keys = broadcast(candidate_keys)
        texts = (
            self._texts.select(join_key, "text")
            .join(candidate_keys, "key")
            .select("set_id", "text")
            .dropDuplicates(["set_id"])
        )
        sets = stage(with_shingle_sets(texts, self._width))
        pairs_with_sets = pairs.join(sets.toDF("source", "one"), "source").join(
            sets.toDF("target", "other"), "target"
        )
        return pairs_with_sets.filter(are_similar("one", "other")).select(
            "source", "target"
        )


def _build_shared_postings(sets: DataFrame) -> DataFrame:
    """Build the posting lists with at least two sets. `rest` counts a set's shingles from this position onward."""
    prefix_shingles = sets.select(
        "set_id", "size", posexplode("prefix").alias("place", "signature")
    )
    list_sizes = (
        prefix_shingles.groupBy("signature")
        .agg(count("*").alias("listed"))
        .filter(col("listed") > 1)
    )
    postings = prefix_shingles.select(
        "signature", "set_id", "size", (col("size") - col("place")).alias("rest")
    )
    return skew_aware_join(postings, list_sizes, "signature", "inner")


def _build_star_edges(
    postings: DataFrame, sets: DataFrame, verifier: _JaccardVerifier
) -> DataFrame:
    """Build verified edges from each set in long posting lists to the set with the highest `typicality` in them.

    This connects a large group of near duplicates into a star cluster with one comparison per member, so the join can
    skip pairs within it. Unmatched sets are retried against each other while the match rate stays high enough.
    """
    long_list_postings = postings.filter(col("listed") >= _LONG_POSTING_LIST_SIZE).join(
        sets.select("set_id", "typicality"), "set_id"
    )
    star_edges = postings.select(
        col("set_id").alias("source"), col("set_id").alias("target")
    ).limit(0)
    while True:
        leader = F.max(struct("typicality", "set_id")).alias("leader")
        leaders = (
            long_list_postings.groupBy("signature")
            .agg(leader, count("*").alias("left"))
            .filter(col("left") >= _LONG_POSTING_LIST_SIZE)
        )
        leaders_by_set = skew_aware_join(
            long_list_postings, leaders, "signature", "inner"
        ).groupBy(col("set_id").alias("source"))
        pairs = stage(
            leaders_by_set.agg(F.max("leader")["set_id"].alias("target")).filter(
                "source != target"
            )
        )
        edges = verifier.links(pairs)
        star_edges = star_edges.unionByName(edges)
        num_pairs = pairs.count()
        num_matched = edges.count()
        if num_pairs - num_matched < _MEMBERS_PER_TILE or 4 * num_matched < num_pairs:
            return star_edges
        long_list_postings = long_list_postings.join(
            edges.select(explode(array("source", "target")).alias("set_id")),
            "set_id",
            "anti",
        )


def _find_cross_cluster_postings(postings: DataFrame) -> DataFrame:
    """Keep the posting lists that span multiple clusters, adding their size and count outside the largest cluster."""
    cluster_sizes = postings.groupBy("signature", "star").agg(
        count("*").alias("members")
    )
    list_stats = cluster_sizes.groupBy("signature").agg(
        F.sum("members").alias("listed"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.max(struct("members", "star"))["star"].alias("main_star"),
    )
    cross_cluster = skew_aware_join(
        postings.drop("listed"),
        list_stats.filter(col("outsiders") > 0),
        "signature",
        "inner",
    )
    return cross_cluster.withColumn(
        "is_outsider", col("star") != col("main_star")
    ).drop("main_star")


def _choose_size_boundary(postings: DataFrame) -> int:
    """Choose the size cutoff that generates the fewest rows. Sets up to it enumerate subsets; larger ones scan lists."""
    scan_cost = when(col("is_outsider"), col("listed")).otherwise(col("outsiders"))
    rows_saved = F.sum(scan_cost - (col("shared") - 1) / 2)
    savings_by_size = sorted(
        postings.filter(col("shared") <= _MAX_SMALL_SET_SIZE)
        .groupBy("shared")
        .agg(rows_saved)
        .collect()
    )
    sizes, savings = zip((0, 0.0), *savings_by_size, strict=True)
    return sizes[np.cumsum(savings).argmax()]


def _generate_candidate_pairs(
    postings: DataFrame, threshold: Fraction, boundary: int | None
) -> DataFrame:
    """Generate pairs of potentially similar sets from different star clusters."""
    # Tiny sets can meet the threshold with a single shared shingle, so they must scan posting lists.
    is_tiny = col("size") * threshold.numerator <= threshold.denominator
    postings_with_counts = _find_cross_cluster_postings(postings).withColumn(
        "shared", count("*").over(Window.partitionBy("set_id"))
    )
    postings = stage(
        postings_with_counts.filter((col("shared") >= _PREFIX_OVERLAP) | is_tiny)
    )
    is_light = (
        col("shared")
        <= (_choose_size_boundary(postings) if boundary is None else boundary)
    ) & ~is_tiny
    shingle_postings = postings.withColumn(
        "kind", when(is_light, _LIGHT_SHINGLE).otherwise(_HEAVY_SHINGLE)
    ).drop("shared")
    subset_postings = stage(
        _find_cross_cluster_postings(_build_subset_postings(postings.filter(is_light)))
    ).withColumn("kind", lit(_SUBSET))
    matches_by_pair = _scan_posting_lists(
        shingle_postings.unionByName(subset_postings), threshold
    ).groupBy("source", "target")
    return (
        matches_by_pair.agg((F.sum("common") >= F.min("needed")).alias("enough"))
        .filter("enough")
        .drop("enough")
    )


def _build_subset_postings(postings: DataFrame) -> DataFrame:
    """Build a posting for each pair of shingles in a set, taking `rest` from the later shingle."""
    reversed_shingles = array_sort(collect_list(struct("rest", "signature"))).alias(
        "shingles"
    )
    sets = postings.groupBy("set_id", "size", "star").agg(reversed_shingles)
    exploded = sets.select("*", posexplode("shingles").alias("place", "later"))
    earlier_signatures = F.slice(
        "shingles.signature", col("place") + 2, size("shingles")
    )
    pairs = exploded.withColumn("earlier", explode(earlier_signatures))
    signature = xxhash64("earlier", "later.signature")
    return pairs.select(
        signature.alias("signature"), "set_id", "size", "later.rest", "star"
    )


def _scan_posting_lists(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a row for each posting list in which a pair of sets co-occurs and passes the positional filter.

    Only sets outside a list's largest cluster probe it, and long lists are split into tiles for parallelism. Pairs of
    light sets are matched only through subset postings.
    """
    num_tiles = ceil(col("listed") / _MEMBERS_PER_TILE)
    kinds_to_probe = {
        _SUBSET: [_SUBSET],
        _LIGHT_SHINGLE: [_HEAVY_SHINGLE],
        _HEAVY_SHINGLE: [_LIGHT_SHINGLE, _HEAVY_SHINGLE],
    }
    tiled_postings = postings.withColumn("tile", pmod(xxhash64("set_id"), num_tiles))
    probes = (
        postings.filter("is_outsider")
        .withColumn(
            "kind",
            explode(
                lit([kinds_to_probe[kind] for kind in sorted(kinds_to_probe)])[
                    col("kind")
                ]
            ),
        )
        .withColumn("tile", explode(sequence(lit(0).cast("bigint"), num_tiles - 1)))
    )
    # At threshold t, similar sets overlap by at least t / (1 + t) of their combined size.
    overlap_ratio = threshold / (1 + threshold)
    min_overlap = ceil(
        (col("a.size") + col("b.size"))
        * overlap_ratio.numerator
        / overlap_ratio.denominator
    )
    max_overlap = least(
        "a.size", "b.size", least("a.rest", "b.rest") + _PREFIX_OVERLAP - 1
    )
    is_canonical_pair = ~col("b.is_outsider") | (col("a.set_id") < col("b.set_id"))
    joined = probes.alias("a").join(
        tiled_postings.hint("merge").alias("b"), ["signature", "kind", "tile"]
    )
    return joined.filter(
        (col("a.star") != col("b.star"))
        & is_canonical_pair
        & (max_overlap >= min_overlap)
    ).select(
        least("a.set_id", "b.set_id").alias("source"),
        greatest("a.set_id", "b.set_id").alias("target"),
        when(col("kind") == _SUBSET, _PREFIX_OVERLAP).otherwise(1).alias("common"),
        least(min_overlap, lit(_PREFIX_OVERLAP)).alias("needed"),
    )


def _label_duplicate_groups(rows: DataFrame) -> DataFrame:
    grouped = rows.withColumn("group", coalesce("component", "set_id", "row"))
    representative = F.min(struct(col("doc_id").isNull(), "doc_id", "text_hash", "row"))
    return skew_aware_join(
        grouped,
        grouped.groupBy("group").agg(representative.alias("first")),
        "group",
        "inner",
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        (col("row") == col("first.row")).alias("kept"),
        "text_hash",
    )
