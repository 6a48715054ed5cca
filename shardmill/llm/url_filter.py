"""Classify URLs using explicit rules and a tree of path templates learned for each host."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    md5,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from shardmill.operators.joins import skew_aware_join
from shardmill.scratch import stage

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Numbers, dates, and long hexadecimal keys, with or without a file extension.
_IDENTIFIER_PATTERN = r"\A(?:[0-9][0-9_-]*+|[0-9a-fA-F-]{16,}+)(?:\.[A-Za-z]{2,5})?\z"
_WILDCARD = "*"
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)


class UrlRule(NamedTuple):
    """Matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


class TreeSettings(NamedTuple):
    # Minimum support: a segment found in fewer of a host's URLs at the same depth becomes a wildcard.
    min_urls: int = 3
    # A branch is not merged if it is unlabelled or its bad-page rate differs by more than this many standard errors.
    significance: float = 2.5
    # Pseudo-count for smoothing a template's rate towards the rest of its host, and that rate towards the global one.
    prior_pages: float = 4.0
    # Templates with a smoothed good-page rate below this threshold are blocked.
    min_purity: float = 0.5


def is_junk_page(html: Column, max_symbol_ratio: float = 0.12) -> Column:
    """Return a weak label: whether the visible text's symbol ratio exceeds the limit. Null if no text is visible."""
    visible_text = regexp_replace(regexp_replace(html, _MARKUP_PATTERN, ""), r"\s+", "")
    symbols = regexp_replace(visible_text, r"[\p{L}\p{M}\p{N}.,]+", "")
    return try_divide(length(symbols), length(visible_text)) > max_symbol_ratio


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Iterable[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Allow or block the `url` of each `page_id` by the longest matching rule, falling back to its path template.

    `is_bad` is the page label, or null for unlabelled pages. Each host's paths form a tree. Rare and identifier-like
    segments become wildcards. Branches whose labels do not differ significantly from their most labelled sibling's
    also become wildcards, which merges them. The resulting path is a template, and its purity is its smoothed
    good-page rate.

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity`. A null URL, or one without `://`, has
    an empty host and path. Block rules win ties on length. Duplicate rows are counted separately. Without labels,
    templates block nothing. Paths may be of any depth, extra columns not used by `is_bad` are ignored, and empty
    input returns no rows.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.select(
        "page_id",
        translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()).alias("host"),
        path.alias("path"),
        is_bad.alias("is_bad"),
    )
    segments = transform(
        split("path", "/"),
        lambda part: regexp_replace(part, _IDENTIFIER_PATTERN, _WILDCARD),
    )
    urls = stage(
        parsed.withColumn("segments", segments).withColumn(
            "shape", _hash_url_path("host", "segments")
        )
    )
    shapes = urls.groupBy("shape", "host", "segments").agg(
        count("*").alias("urls"),
        count("is_bad").alias("labelled"),
        count_if("is_bad").alias("bad"),
    )
    templates = stage(
        _merge_branches(stage(_build_path_tree(shapes, settings)), settings)
    )
    rule = _match_longest_rule(rules)
    template_verdict = when(col("purity") < settings.min_purity, BLOCK).otherwise(ALLOW)
    return skew_aware_join(
        urls, _compute_template_purity(templates, settings), "shape", "inner"
    ).select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def _hash_url_path(host_col: str, segments_col: str) -> Column:
    return unhex(md5(concat_ws("/", host_col, segments_col)))


def _match_longest_rule(rules: Iterable[UrlRule]) -> Column:
    match_exprs = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )


def _build_path_tree(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return one row per segment of each path shape, with its tree `node` and that node's `parent`."""
    segments = shapes.select(
        "*", posexplode("segments").alias("depth", "segment")
    ).drop("segments")
    keys = ["host", "depth", "segment"]
    with_support = skew_aware_join(
        segments,
        segments.groupBy(*keys).agg(F.sum("urls").alias("support")),
        keys,
        "inner",
    )
    generalized = with_support.withColumn(
        "segment",
        when(col("support") >= settings.min_urls, col("segment")).otherwise(_WILDCARD),
    )
    edge_hash = xxhash64("depth", "segment")
    node_hash = bit_xor(edge_hash).over(Window.partitionBy("shape").orderBy("depth"))
    return generalized.withColumn("node", node_hash).withColumn(
        "parent", col("node").bitwiseXOR(edge_hash)
    )


def _merge_branches(path_tree: DataFrame, settings: TreeSettings) -> DataFrame:
    """Derive each shape's `template` with a two-proportion z-test of each branch against its most labelled sibling."""
    nodes = path_tree.groupBy("host", "parent", "node").agg(
        F.sum("labelled").alias("pages"), F.sum("bad").alias("bad")
    )
    baselines = nodes.groupBy("host", "parent").agg(
        F.max(struct("pages", "bad")).alias("main")
    )
    pooled_rate = try_divide(
        col("bad") + col("main.bad"), col("pages") + col("main.pages")
    )
    rate_diff = col("bad") / col("pages") - col("main.bad") / col("main.pages")
    std_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / col("pages") + 1 / col("main.pages"))
    )
    can_merge = when(
        col("pages") > 0, F.abs(rate_diff) <= settings.significance * std_error
    )
    tested = skew_aware_join(nodes, baselines, ["host", "parent"], "inner").select(
        "host", "node", can_merge.alias("merges")
    )
    segment = when(col("merges"), _WILDCARD).otherwise(col("segment"))
    indexed_segment = struct(
        "depth", when(col("depth") > 0, segment).otherwise("").alias("segment")
    )
    paths = skew_aware_join(path_tree, tested, ["host", "node"], "inner").groupBy(
        "shape", "host", "labelled", "bad"
    )
    return paths.agg(
        array_join(array_sort(collect_list(indexed_segment))["segment"], "/").alias(
            "template"
        )
    )


def _compute_template_purity(templates: DataFrame, settings: TreeSettings) -> DataFrame:
    def smooth_rate(
        bad_count: Column, page_count: Column, prior_rate: Column
    ) -> Column:
        return (bad_count + settings.prior_pages * prior_rate) / (
            page_count + settings.prior_pages
        )

    counts = struct(F.sum("labelled").alias("pages"), F.sum("bad").alias("bad"))
    (totals,) = templates.agg(counts).first()
    stats = skew_aware_join(
        templates, templates.groupBy("host").agg(counts.alias("site")), "host", "inner"
    )
    stats = skew_aware_join(
        stats,
        templates.groupBy("host", "template").agg(counts.alias("own")),
        ["host", "template"],
    )
    global_rate = lit(totals.bad / totals.pages if totals.pages else 0.0)
    host_prior = smooth_rate(
        col("site.bad") - col("own.bad"),
        col("site.pages") - col("own.pages"),
        global_rate,
    )
    purity = 1 - smooth_rate(col("own.bad"), col("own.pages"), host_prior)
    return stats.select("shape", "template", purity.alias("purity"))
