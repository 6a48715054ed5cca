from collections import Counter
from datetime import date

import pytest

from shardmill.plans.reports.estimates import (
    DISTINCT_COUNTS,
    FREQUENT_FIELDS,
    approx_distinct_counts,
    approx_frequent_values,
    approx_tenure_quantiles,
    estimate_range,
    find_frequent_values,
)
from tests.support.compare import run_statement

DISTINCT_COUNT_COLUMNS = dict(
    zip(
        DISTINCT_COUNTS,
        ("company_number", "link", "person_key", "compact_postal_code"),
        strict=True,
    )
)


@pytest.fixture(scope="module")
def records(data_dir):
    return run_statement("described_records", data_dir)


def assert_close_counts(estimate, records):
    assert estimate.record_count == len(records)
    for name, field in DISTINCT_COUNT_COLUMNS.items():
        assert estimate[name] == pytest.approx(
            len({row[field] for row in records} - {None}), rel=0.05, abs=2
        )


def test_distinct_counts_per_date_overall_and_for_date_range(
    spark, data_dir, records, tmp_path
):
    estimates = approx_distinct_counts(spark, data_dir, str(tmp_path)).collect()
    assert sorted(row.scope for row in estimates) == [
        *sorted({str(row["snapshot_date"]) for row in records}),
        "all",
    ]
    for estimate in estimates:
        assert_close_counts(
            estimate,
            [
                row
                for row in records
                if estimate.scope in ("all", str(row["snapshot_date"]))
            ],
        )

    start_date = date(2025, 10, 1)
    end_date = date(2025, 11, 30)
    estimate = estimate_range(
        spark.read.parquet(str(tmp_path / "snapshot_sketches")), start_date, end_date
    ).first()
    assert_close_counts(
        estimate,
        [row for row in records if start_date <= row["snapshot_date"] <= end_date],
    )


def test_tenure_quantiles_are_within_rank_error_bound(spark, data_dir):
    ceased_entries = [
        row
        for row in run_statement("latest_entries", data_dir)
        if row["has_spell"] and not row["active"]
    ]
    quantiles = approx_tenure_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 6 * len({row["kind_or_default"] for row in ceased_entries})
    for kind, percentile, entry_count, days in quantiles:
        kind_entries = [row for row in ceased_entries if row["kind_or_default"] == kind]
        tenures = sorted(
            (row["ceased_day"] - row["notified_day"]).days for row in kind_entries
        )
        rank_errors = [
            abs(rank - entry_count * percentile / 100)
            for rank, tenure in enumerate(tenures, 1)
            if tenure == days
        ]
        assert entry_count == len(tenures)
        assert min(rank_errors) <= 0.01 * entry_count + 1


def test_finds_frequent_values_and_excludes_rare_values(spark, data_dir, records):
    exact_counts = Counter(
        (field, row[field])
        for row in records
        for field in FREQUENT_FIELDS
        if row[field] is not None
    )
    estimates = {
        (field, value): count
        for field, value, count in approx_frequent_values(spark, data_dir).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * len(records)
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.004 * len(records)
        assert abs(estimate - exact_counts[key]) <= 0.001 * len(records)


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 1000 < 5 THEN 'often' WHEN id % 10000 > 9960 THEN 'seldom' ELSE string(id) END"
    records_df = spark.range(400_000).selectExpr(
        *(f"{value_expr} AS {field}" for field in FREQUENT_FIELDS)
    )
    frequent_values = find_frequent_values(records_df).collect()
    assert sorted(row[:2] for row in frequent_values) == sorted(
        (field, "often") for field in FREQUENT_FIELDS
    )
    assert all(abs(row.estimated_count - 2_000) <= 400 for row in frequent_values)
