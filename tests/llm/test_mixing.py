from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc

from shardmill.llm.jobs import plan_training_mix
from shardmill.llm.mixing import apply_mix, weights_by_name, plan_mix
from shardmill.llm.prefix_sums import with_prefix_sum
from shardmill.scratch import stage
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sorted_rows,
    generate_text,
    split_words,
)

SOURCES = ["hot", "hot", "Z", "a", "b", "\uffff", "😀", None]
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    (-9, "", "blank"),
    *((n, generate_text(n, 150 + n), SOURCES[n % 8]) for n in range(240)),
]


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        targets |= {source: 2 * sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }


def sum_by_key(pairs):
    sums = Counter()
    for key, amount in pairs:
        sums[key] += amount
    return sums


@pytest.fixture(scope="module")
def plan(spark):
    return stage(plan_training_mix(documents(spark, ROWS)))


def test_each_source_meets_its_target_word_count(plan):
    rows = plan.collect()
    sizes = sum_by_key((source, len(split_words(text))) for _, text, source in ROWS)
    targets = expected_targets(sizes)
    assert sorted_rows(row[:2] for row in rows) == sorted_rows(
        (n, len(split_words(text))) for n, text, _ in ROWS
    )
    assert all(
        (row.source_size, row.target)
        == (sizes[row.source], pytest.approx(targets[row.source]))
        for row in rows
    )
    assert dict(sum_by_key((row.source, row.taken) for row in rows)) == pytest.approx(
        targets, abs=0.5
    )
    assert all(0 <= row.taken <= 2 * row.size for row in rows)
    assert set(
        Counter(
            row.source for row in rows if row.size and row.taken % row.size
        ).values()
    ) == {1}


def test_plan_is_independent_of_input_order_and_partitioning(spark, plan):
    rerun_plan = plan_training_mix(documents(spark, ROWS[::-1], partitions=2))
    assert sorted_rows(rerun_plan.collect()) == sorted_rows(plan.collect())


def test_mix_matches_planned_word_counts(spark, plan):
    docs = documents(spark, ROWS)
    mixed_docs = apply_mix(docs, plan)
    rows = mixed_docs.collect()
    assert mixed_docs.dtypes == docs.dtypes
    planned_counts = sum_by_key(
        ((row.doc_id, row.source), row.taken) for row in plan.collect()
    )
    assert (
        sum_by_key(
            ((row.doc_id, row.source), len(split_words(row.text))) for row in rows
        )
        == planned_counts
    )
    assert all(row.n_chars == len(row.text) and row.taken == "taken" for row in rows)
    assert all(
        any(
            doc_id == row.doc_id and text.startswith(row.text)
            for doc_id, text, _ in ROWS
        )
        for row in rows
    )


def test_unweighted_source_is_excluded_even_when_others_are_exhausted(spark):
    docs = documents(
        spark, [(1, "one two", None), (2, generate_text(1, 99), "unwanted")]
    )
    plan = plan_mix(docs, weights_by_name({None: 1}), max_epochs=3)
    assert dict(plan.select("doc_id", "taken").collect()) == {1: 6, 2: 0}


def test_prefix_sum_accumulates_across_range_partitions(spark):
    rows = (
        with_prefix_sum(spark.range(5_000), "before", col("id"), [desc("id")])
        .orderBy(desc("id"))
        .collect()
    )
    assert [row.before for row in rows] == list(
        accumulate(range(4_999, 0, -1), initial=0)
    )


def test_apply_mix_shuffles_texts_once(spark, plan):
    docs = stage(documents(spark, ROWS))
    physical_plan = (
        apply_mix(docs, plan.hint("merge"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    # One of the two exchanges only shuffles the mix plan's narrow rows.
    assert physical_plan.count("Exchange") == 2
