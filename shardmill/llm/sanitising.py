"""Detect and redact PII and the terms that disclose it, using only built-in Spark functions.

Protected entities are detected with regular expressions. Masking them is not enough if another word in the document,
such as a surname, rarely occurs elsewhere. Following Sanchez and Batet (2016), a term discloses the fraction

    PMI(entity; term) / IC(entity) = log(p(entity | term) / p(entity)) / -log p(entity)

of an entity's information content, with probabilities estimated from document frequencies over the whole corpus.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_sort,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    forall,
    format_string,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    substr,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shardmill.llm.documents import doc_id, text_or_empty
from shardmill.operators.joins import skew_aware_join, union_all
from shardmill.scratch import stage

# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic backtracking and
# stack overflows on long runs of characters.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SPAN_KINDS = (*PII_PATTERNS, "generalised", "removed")

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SPAN_FIELDS = ("kind", "start", "end")
_BLOCK_SIZE = 1024
_ROUNDING_MARGIN = 1 + 1e-9


def sanitise(
    docs: DataFrame,
    generalise_at: float = 0.9,
    remove_at: float = 0.99,
    min_documents: int = 2,
) -> DataFrame:
    """Redact PII and return each document's `doc_id`, detected `spans` and `sanitised` text.

    A span has a `kind`, and `start` and exclusive `end` offsets in code points. Spans are sorted in `SPAN_KINDS` order,
    then by start. An entity is the text of a PII match. A term co-occurs with an entity if both are in the same document,
    and the pair is scored only if it co-occurs in at least `min_documents` documents. In every document containing the
    entity, a term is replaced by its class if its disclosure score reaches `generalise_at`, and removed if the score
    also reaches `remove_at`.

    Documents without a match, including null and empty ones, have no spans and a null `sanitised`. Duplicate rows count
    as separate documents. An entity present in every document has no information content, so no term can disclose it.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    rows = stage(_flag_pii(docs))
    flagged = rows.filter(col("text").isNotNull())
    mentions = stage(_extract_mentions(flagged))
    entity_docs = stage(_find_entity_documents(mentions, rows.count(), min_documents))
    pairs = stage(
        _generate_candidate_pairs(
            docs, flagged, entity_docs, generalise_at, min_documents
        )
    )
    disclosures = _compute_disclosure_scores(pairs, min_documents).filter(
        col("disclosure") >= generalise_at
    )
    risky_terms = stage(
        skew_aware_join(pairs, disclosures, ["entity", "term"], "inner")
        .groupBy("row", "term")
        .agg(F.max("disclosure").alias("disclosure"))
    )
    pii_spans = mentions.select(
        "row", "kind", "start", "end", format_string("[%s]", "kind").alias("mask")
    )
    spans = _collect_spans_per_row(
        pii_spans.unionByName(_find_term_spans(flagged, risky_terms, remove_at))
    )
    sorted_spans = transform(
        array_sort("spans"),
        lambda s: struct(*(s[name].alias(name) for name in _SPAN_FIELDS)),
    )
    sanitised = rows.join(spans, "row", "left").withColumn("sanitised", _mask_spans())
    return sanitised.select(
        "doc_id", coalesce(sorted_spans, array()).alias("spans"), "sanitised"
    )


def _extract_matches(pattern: str) -> Column:
    return regexp_extract_all("text", lit(pattern), 0)


def _get_validator(kind: str) -> Callable[[Column], Column]:
    def is_valid(match: Column) -> Column:
        digits = regexp_replace(match, "[^0-9]", "")
        if kind == "ip":
            return forall(
                split(match, r"\."),
                lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
            )
        if kind == "card":
            return F.length(digits).between(16, 19) & _passes_luhn(digits)
        return F.length(digits).between(8, 15) if kind == "phone" else lit(True)

    return is_valid


def _passes_luhn(digits: Column) -> Column:
    weighted = transform(
        split(reverse(digits), ""), lambda digit, i: digit.try_cast("int") * (i % 2 + 1)
    )
    return (
        aggregate(
            weighted,
            lit(0),
            lambda total, value: total + value - (value > 9).cast("int") * 9,
        )
        % 10
        == 0
    )


def _flag_pii(docs: DataFrame) -> DataFrame:
    """Add a row id and a flag for each PII kind, and set `text` to null in rows without PII."""
    required_chars = {"email": "@", "ip": ".", "card": "", "phone": "+"}
    pii_flags = {
        kind: col("text").contains(required_chars[kind])
        & exists(_extract_matches(pattern), _get_validator(kind))
        for kind, pattern in PII_PATTERNS.items()
    }
    with_flags = docs.select(doc_id(), text_or_empty()).withColumns(
        {"row": monotonically_increasing_id(), **pii_flags}
    )
    return with_flags.withColumn("text", when(greatest(*PII_PATTERNS), col("text")))


def _split_at_matches(texts: DataFrame, pattern: str) -> DataFrame:
    """Return one row per `match`, with its index (`place`) and the text since the previous match (`before`)."""
    parts = texts.select(
        "row",
        split("text", pattern).alias("before"),
        _extract_matches(pattern).alias("match"),
    )
    exploded = parts.select(
        "row", posexplode(arrays_zip("before", "match")).alias("place", "part")
    )
    matches = exploded.select("row", "place", "part.*").filter(col("match").isNotNull())
    return matches.withColumn("advance", F.length("before") + F.length("match"))


def _with_offsets(matches: DataFrame, *partition_cols: str) -> DataFrame:
    end = F.sum("advance").over(
        Window.partitionBy("row", *partition_cols).orderBy("place")
    )
    return matches.withColumn("end", end).withColumn(
        "start", col("end") - F.length("match")
    )


def _extract_mentions(flagged: DataFrame) -> DataFrame:
    matches = union_all(
        _split_at_matches(flagged.filter(col(kind)), pattern)
        .withColumns(
            {"kind": lit(kind), "is_valid": _get_validator(kind)(col("match"))}
        )
        .drop("before")
        for kind, pattern in PII_PATTERNS.items()
    )
    valid_matches = _with_offsets(matches, "kind").filter("is_valid")
    return valid_matches.select(
        "row", "kind", "start", "end", xxhash64("kind", "match").alias("entity")
    )


def _find_entity_documents(
    mentions: DataFrame, corpus_size: int, min_documents: int
) -> DataFrame:
    """Return (`row`, `entity`) pairs, with `entity_documents` and `prior`, for entities that a term could disclose.

    Entities that occur in exactly the same documents have identical disclosure scores, so only one representative is
    kept. Otherwise, duplicates of a long contact list would produce a cross product of addresses and names.
    """
    row_entities = mentions.select("row", "entity").distinct()
    entity_stats = (
        row_entities.groupBy("entity")
        .agg(
            count("*").alias("entity_documents"),
            bit_xor(xxhash64("row")).alias("rows_hash"),
        )
        .filter(col("entity_documents").between(min_documents, corpus_size - 1))
        .groupBy("entity_documents", "rows_hash")
        .agg(F.min("entity").alias("entity"))
        .select(
            "entity",
            "entity_documents",
            (col("entity_documents") / corpus_size).alias("prior"),
        )
    )
    return skew_aware_join(row_entities, entity_stats, "entity", "inner")


def _generate_candidate_pairs(
    docs: DataFrame,
    flagged: DataFrame,
    entity_docs: DataFrame,
    threshold: float,
    min_documents: int,
) -> DataFrame:
    """Pair each row's entities with its distinct terms that are rare enough to reach the disclosure `threshold`.

    This requires `with_term <= with_both * prior ** (threshold - 1)`, where `with_both` is at most `entity_documents`.
    """
    term = explode(array_distinct(_extract_matches(_TERM_PATTERN))).alias("term")
    doc_freqs = (
        docs.select(text_or_empty())
        .select(term)
        .groupBy("term")
        .agg(count("*").alias("with_term"))
    )
    terms = flagged.join(entity_docs, "row", "left_semi").select("row", term)
    terms_with_freq = skew_aware_join(
        terms, doc_freqs.filter(col("with_term") >= min_documents), "term", "inner"
    )
    bound = col("entity_documents") * F.pow("prior", threshold - 1) * _ROUNDING_MARGIN
    pairs = terms_with_freq.join(entity_docs.withColumn("bound", bound), "row").filter(
        col("with_term") <= col("bound")
    )
    return pairs.select("row", "entity", "term", "with_term", "prior")


def _compute_disclosure_scores(pairs: DataFrame, min_documents: int) -> DataFrame:
    """Compute the `disclosure` score of each (`entity`, `term`) pair found in at least `min_documents` documents."""
    counts = (
        pairs.groupBy("entity", "term", "with_term", "prior")
        .agg(count("*").alias("with_both"))
        .filter(col("with_both") >= min_documents)
    )
    mutual_information = log(col("with_both") / col("with_term") / col("prior"))
    return counts.select(
        "entity",
        "term",
        try_divide(mutual_information, -log("prior")).alias("disclosure"),
    )


def _find_term_spans(
    flagged: DataFrame, risky_terms: DataFrame, remove_at: float
) -> DataFrame:
    terms = _with_offsets(
        _split_at_matches(flagged.join(risky_terms, "row", "left_semi"), _TERM_PATTERN)
    )
    occurrences = terms.withColumnRenamed("match", "term").join(
        risky_terms, ["row", "term"]
    )
    term = col("term")
    is_removed = col("disclosure") >= remove_at
    mask = (
        when(is_removed, "")
        .when(term.rlike(r"^\p{N}+$"), "[number]")
        .when(term.rlike(r"^\p{Lu}"), "[name]")
    )
    kind = when(is_removed, "removed").otherwise("generalised")
    return occurrences.select(
        "row",
        kind.alias("kind"),
        "start",
        "end",
        mask.otherwise("[word]").alias("mask"),
    )


def _collect_spans_per_row(spans: DataFrame) -> DataFrame:
    """Collect each row's spans into an array, dropping term spans that are already covered by a PII span.

    Each span's `covered` field is the maximum end offset of the preceding spans.
    """
    ranked = spans.withColumn(
        "kind_no", array_position(lit(list(SPAN_KINDS)), col("kind"))
    )
    preceding_window = (
        Window.partitionBy("row")
        .orderBy("start", "kind_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranked.withColumn(
            "covered", coalesce(F.max("end").over(preceding_window), lit(0))
        )
        .filter(col("kind").isin(*PII_PATTERNS) | (col("end") > col("covered")))
        .groupBy("row")
        .agg(
            collect_list(
                struct("kind_no", "kind", "start", "end", "covered", "mask")
            ).alias("spans")
        )
    )


def _mask_spans() -> Column:
    """Return the text with each span replaced by its mask.

    `substring` scans a UTF-8 string from the start, so the text is split into blocks to keep each scan short.
    """

    def apply_masks(blocks: Column) -> Column:
        def build_segment(span: Column) -> Column:
            start = span["covered"].cast("int")
            length = greatest(span["start"] - span["covered"], lit(0))
            gap_blocks = F.slice(
                blocks,
                (start / _BLOCK_SIZE).cast("int") + 1,
                (length / _BLOCK_SIZE).cast("int") + 2,
            )
            gap_text = substring(
                array_join(gap_blocks, ""), start % _BLOCK_SIZE + 1, length.cast("int")
            )
            return struct(
                span["end"].alias("end"), concat(gap_text, span["mask"]).alias("text")
            )

        segments = array_sort(
            transform(
                F.filter("spans", lambda span: span["end"] > span["covered"]),
                build_segment,
            )
        )
        return concat(
            array_join(segments["text"], ""),
            substr("text", array_max("spans.end").cast("int") + 1),
        )

    return transform(array(_extract_matches(f"(?s).{{1,{_BLOCK_SIZE}}}")), apply_masks)[
        0
    ]
