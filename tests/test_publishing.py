"""Tests that only complete snapshots are visible to readers. All input lines are synthetic."""

import json
from datetime import date

import pytest

from shardmill.plans.ingest.publishing import publish_snapshots, read_published
from shardmill.sources import keyed_table
from tests.support.tables import SNAPSHOT_DATE, make_table_df, line, make_line_rows

PREVIOUS_DATE = date(2026, 1, 5)


def summary(record_count):
    return json.dumps({"data": {"kind": "summary", "record_count": record_count}})


COMPLETE_PREVIOUS_SNAPSHOT = make_line_rows(
    [line("old"), " ", "{cut", summary(7), summary(2)], PREVIOUS_DATE
)
INCOMPLETE_SNAPSHOT = make_line_rows(
    [line("new"), summary(2)], SNAPSHOT_DATE, first_id=10
)
LATE_ARRIVING_ROWS = make_line_rows([line("late")], SNAPSHOT_DATE, first_id=20)


@pytest.fixture
def publish(spark, tmp_path):
    def publish_and_read(rows):
        publish_snapshots(make_table_df(spark, "snapshot_lines", rows), str(tmp_path))
        return read_published_rows(spark, tmp_path)

    return publish_and_read


def read_published_rows(spark, output_dir):
    return sorted(
        (row.company_number, row.days_behind)
        for row in read_published(spark, str(output_dir)).collect()
    )


def test_incomplete_snapshot_is_not_published_until_late_lines_arrive(
    spark, tmp_path, publish
):
    assert publish(COMPLETE_PREVIOUS_SNAPSHOT + INCOMPLETE_SNAPSHOT) == [("old", 1)]
    (incomplete,) = spark.read.parquet(f"{tmp_path}/incomplete").collect()
    assert (
        incomplete.snapshot_date,
        incomplete.declared_count,
        incomplete.found_count,
    ) == (SNAPSHOT_DATE, 2, 1)
    assert (
        spark.read.parquet(f"{tmp_path}/quarantine")
        .filter("reason = 'malformed'")
        .first()
        .line_text
        == "{cut"
    )

    assert publish(INCOMPLETE_SNAPSHOT + LATE_ARRIVING_ROWS) == [
        ("late", 0),
        ("new", 0),
    ]
    assert spark.read.parquet(f"{tmp_path}/incomplete").isEmpty()


def test_publishing_same_or_older_snapshot_leaves_release_unchanged(tmp_path, publish):
    def list_published_paths():
        return {*tmp_path.glob("releases/**/*"), *tmp_path.glob("_snapshots/**/*")}

    rows = publish(INCOMPLETE_SNAPSHOT + LATE_ARRIVING_ROWS)
    initial_paths = list_published_paths()
    assert (
        publish(INCOMPLETE_SNAPSHOT + LATE_ARRIVING_ROWS)
        == publish(COMPLETE_PREVIOUS_SNAPSHOT)
        == rows
    )
    assert list_published_paths() == initial_paths


def test_failure_before_release_commit_preserves_previous_snapshot(
    spark, tmp_path, publish, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    publish(COMPLETE_PREVIOUS_SNAPSHOT)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(keyed_table, "create_empty_file", raise_interrupted)
        publish(INCOMPLETE_SNAPSHOT + LATE_ARRIVING_ROWS)
    assert read_published_rows(spark, tmp_path) == [("old", 0)]
    assert publish(INCOMPLETE_SNAPSHOT + LATE_ARRIVING_ROWS) == [
        ("late", 0),
        ("new", 0),
    ]


def test_complete_snapshot_without_valid_lines_clears_only_its_own_feed(publish):
    other_feed = [
        row | {"feed_id": 2}
        for row in make_line_rows(
            [line("other"), summary(1)], PREVIOUS_DATE, first_id=30
        )
    ]
    feed_without_summary = [row | {"feed_id": 3} for row in LATE_ARRIVING_ROWS]
    assert publish(COMPLETE_PREVIOUS_SNAPSHOT + other_feed + feed_without_summary) == [
        ("old", 0),
        ("other", 0),
    ]
    assert publish(make_line_rows([summary(0)], SNAPSHOT_DATE, first_id=40)) == [
        ("other", 0)
    ]
