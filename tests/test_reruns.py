"""Tests that a full or partial rerun of a job overwrites only its own output."""

import csv
from datetime import date

import pytest
from pyspark.sql.functions import col

from shardmill.operators.records import get_valid_records
from shardmill.operators.reshape import ColumnNameCollisionError
from shardmill.plans.history.current import (
    get_current_table,
    upsert_records,
    seed_current_table,
    with_merge_action,
)
from shardmill.plans.history.increments import load_increments
from shardmill.plans.history.versions import update_history
from shardmill.plans.ingest.curated import curate_shards, ingest_curated
from shardmill.plans.ingest.exploded import explode_shards, ingest_exploded
from shardmill.plans.ingest.landing import (
    PER_FEED,
    PER_SHARD,
    list_landed,
    make_requests,
    deduplicate_requested_shards,
)
from shardmill.schema import CURATED_COLUMNS
from shardmill.sources.archives import list_archives
from shardmill.sources.partitioned import read_processed
from shardmill.sources.publisher import RecordedPublisher
from shardmill.sources.tables import read_lines, read_records
from tests.support.compare import assert_same_rows, run_statement
from tests.support.messy_register import LINE_DATES
from tests.support.tables import (
    SNAPSHOT_DATE,
    answer,
    make_archives_df,
    make_table_df,
    line,
    make_lines_df,
    make_record,
    make_records_df,
    make_shard_filename,
)

PREVIOUS_DATE = date(2026, 1, 5)


def read_csv_company_numbers(root):
    company_numbers = []
    for path in root.rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert tuple(header) == CURATED_COLUMNS
        company_numbers += [row[0] for row in rows]
    return sorted(company_numbers)


def shards(spark, *shard_numbers):
    return deduplicate_requested_shards(
        make_requests(spark, "https://files.example", [SNAPSHOT_DATE], shard_numbers)
    )


def make_publisher(spark, *responses):
    return RecordedPublisher(make_table_df(spark, "shard_archives", responses))


def test_curated_rerun_overwrites_its_date_partition(spark, tmp_path):
    responses = [
        answer(1, [line("eve")], PREVIOUS_DATE),
        answer(1, [line("old"), "no record"]),
        answer(2, [], content=b"no zip"),
    ]
    ingest_curated(make_archives_df(spark, responses), str(tmp_path))
    ledger_df = spark.read.parquet(str(tmp_path / "curated_ledger")).filter(
        "problem IS NOT NULL"
    )
    assert [(row.file_name, row.problem) for row in ledger_df.collect()] == [
        (make_shard_filename(2), "not_zip")
    ]

    ingest_curated(make_archives_df(spark, [answer(1, [line("new")])]), str(tmp_path))
    assert read_csv_company_numbers(tmp_path) == ["eve", "new"]
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 0


def test_curated_ingest_reads_archives_from_directory(spark, tmp_path):
    (tmp_path / make_shard_filename(1)).write_bytes(
        answer(1, [line("from disk"), "no record"])["content"]
    )
    ledger_df = ingest_curated(
        list_archives(spark, str(tmp_path)), str(tmp_path / "output")
    ).ledger
    assert [
        (row.snapshot_date, row.curated_rows, row.rejected_lines)
        for row in ledger_df.collect()
    ] == [(SNAPSHOT_DATE, 1, 1)]
    assert read_csv_company_numbers(tmp_path) == ["from disk"]


def test_exploded_ingest_preserves_rare_fields_and_other_partitions(spark, tmp_path):
    ingest_exploded(
        make_archives_df(
            spark, [answer(1, [line("eve")], PREVIOUS_DATE), answer(1, [line("old")])]
        ),
        str(tmp_path),
    )
    ingest_exploded(
        make_archives_df(spark, [answer(1, [line("new", extra={"tags": [1, 2]})])]),
        str(tmp_path),
    )
    processed_df = read_processed(spark, str(tmp_path)).select(
        "day", "company_number", "tags"
    )
    assert sorted(map(tuple, processed_df.collect())) == [
        ("05", "eve", None),
        ("06", "new", 1),
        ("06", "new", 2),
    ]


def test_string_address_does_not_drop_struct_addresses_in_other_records(
    spark, tmp_path
):
    raw_lines = [
        line("1", address="1 Test Street", name="Al"),
        line("2", address={"premises": 2}),
    ]
    exploded_df = ingest_exploded(
        make_archives_df(spark, [answer(1, raw_lines)]), str(tmp_path)
    ).rows
    actual = exploded_df.select("company_number", "premises", "name").collect()
    assert sorted(map(tuple, actual)) == [("1", None, "Al"), ("2", "2", None)]


def test_exploded_ingest_preserves_case_variant_keys_and_birth_day(spark, tmp_path):
    raw_line = line(
        Name="shown", name="filed", extra={"NAME": "loud"}, date_of_birth={"day": 9}
    )
    exploded_df = ingest_exploded(
        make_archives_df(spark, [answer(1, [raw_line])]), str(tmp_path)
    ).rows
    assert tuple(
        exploded_df.select("name", "Name_2", "NAME_3", "birth_day").first()
    ) == ("filed", "shown", "loud", 9)


def test_exploded_ingest_raises_on_leaf_name_collision(spark, tmp_path):
    archives_df = make_archives_df(
        spark, [answer(1, [line(name="Al", agent={"name": "Bo"})])]
    )
    with pytest.raises(
        ColumnNameCollisionError, match=r"data\.name and data\.agent\.name"
    ):
        ingest_exploded(archives_df, str(tmp_path))


@pytest.mark.parametrize("folders", [PER_FEED, PER_SHARD])
def test_daily_job_can_be_run_shard_by_shard(spark, tmp_path, folders):
    root = str(tmp_path)
    publisher = make_publisher(
        spark,
        answer(1, [line("1")]),
        answer(2, [line("2")]),
        answer(3, [line("3"), "no record"]),
    )
    for shard_numbers in ((1,), (2, 3, 4), (2, 3, 4)):
        outcomes_df = explode_shards(
            shards(spark, *shard_numbers), publisher, root, folders=folders
        )
    assert dict(outcomes_df.select("shard", "status").collect()) == {
        2: "done",
        3: "failed",
        4: "unavailable",
    }
    assert sorted(
        row.company_number for row in read_processed(spark, root).collect()
    ) == ["1", "2"]
    assert spark.read.parquet(f"{root}/exploded_ledger").count() == 4
    assert len(list(tmp_path.rglob("*.zip"))) == 3


def test_rerun_without_valid_records_clears_date_partition(spark, tmp_path):
    root = str(tmp_path)
    for responses in (
        [answer(1, [line("eve")], PREVIOUS_DATE), answer(1, [line("old")])],
        [answer(1, ["no record"])],
    ):
        ingest_curated(make_archives_df(spark, responses), root)
        exploded_df = ingest_exploded(make_archives_df(spark, responses), root).rows
    assert exploded_df.count() == 0
    assert [
        row.company_number for row in spark.read.parquet(f"{root}/processed").collect()
    ] == ["eve"]
    assert read_csv_company_numbers(tmp_path) == ["eve"]


@pytest.mark.parametrize(
    ("folders", "still_sound"), [(PER_FEED, []), (PER_SHARD, ["2"])]
)
def test_rerun_removes_stale_rows_of_failed_shard(
    spark, tmp_path, folders, still_sound
):
    root = str(tmp_path)
    shard2_response = answer(2, map(line, still_sound))
    for shard1_response in (answer(1, [line("old")]), answer(1, [], content=b"no zip")):
        for job in (explode_shards, curate_shards):
            job(
                shards(spark, 1, 2),
                make_publisher(spark, shard1_response, shard2_response),
                root,
                folders=folders,
            )
    assert [
        row.company_number for row in spark.read.parquet(f"{root}/processed").collect()
    ] == still_sound
    assert read_csv_company_numbers(tmp_path) == still_sound


def test_rerun_preserves_rows_of_shard_removed_by_publisher(spark, tmp_path):
    root = str(tmp_path)
    requested_df = shards(spark, 1, 2)
    curate_shards(
        requested_df,
        make_publisher(spark, answer(1, [line("withdrawn")]), answer(2, [line("old")])),
        root,
    )
    ledger_df = curate_shards(
        requested_df, make_publisher(spark, answer(2, [line("new")])), root
    )
    assert dict(ledger_df.select("shard", "action").collect()) == {
        1: "reused",
        2: "fetched",
    }
    assert read_csv_company_numbers(tmp_path) == ["new", "withdrawn"]


def test_restart_reuses_landed_archives_instead_of_refetching(spark, tmp_path):
    root = str(tmp_path)
    requested_df = shards(spark, 1, 2)
    curate_shards(
        requested_df, make_publisher(spark, answer(1, [line("landed")])), root
    )
    publisher = make_publisher(
        spark, answer(1, [line("republished")]), answer(2, [line("late")])
    )
    for expected_actions in ({1: "reused", 2: "fetched"}, {1: "reused", 2: "reused"}):
        ledger_df = curate_shards(
            requested_df, publisher, root, list_landed(requested_df, root)
        )
        assert dict(ledger_df.select("shard", "action").collect()) == expected_actions
        assert read_csv_company_numbers(tmp_path) == ["landed", "late"]


def test_late_records_close_history_gaps_and_late_snapshots_open_them(spark, tmp_path):
    arrivals = [("a", 1), ("b", 3), ("a", 5), ("a", 3), ("b", 2), ("a", 7)]
    records_df = make_records_df(
        spark,
        [
            make_record("1", link, date(2026, 1, day), etag="same")
            for link, day in arrivals
        ],
    )
    expected = {
        3: [("a", 1, 3), ("a", 5, None), ("b", 3, 5)],
        4: [("a", 1, None), ("b", 3, 5)],
        5: [("a", 1, 2), ("a", 3, None), ("b", 2, 5)],
        6: [("a", 1, 2), ("a", 3, None), ("b", 2, 5)],
    }
    for max_record_id, versions in expected.items():
        rows = update_history(
            records_df.filter(col("record_id") <= max_record_id), str(tmp_path)
        ).collect()
        assert [
            (row.link, row.valid_from.day, row.valid_to and row.valid_to.day)
            for row in sorted(rows)
        ] == versions


def test_upserts_are_order_independent_and_idempotent(spark, messy_dir, tmp_path):
    records_df = get_valid_records(read_lines(spark, messy_dir))
    table = get_current_table(spark, str(tmp_path))
    for snapshot_date in (*reversed(LINE_DATES), LINE_DATES[-1]):
        seed_current_table(table, read_records(spark, messy_dir))
        upsert_records(table, records_df.filter(col("snapshot_date") == snapshot_date))
    assert_same_rows(
        with_merge_action(table.read()),
        run_statement("merge_current_records", messy_dir),
    )


def test_daily_incremental_loads_are_idempotent(spark, messy_dir, tmp_path):
    for snapshot_date in (*LINE_DATES, LINE_DATES[1]):
        increments_df = load_increments(
            read_lines(spark, messy_dir), str(tmp_path / "increments"), [snapshot_date]
        )
    assert_same_rows(increments_df, run_statement("incremental_line_ingest", messy_dir))


def test_backfill_removes_duplicate_from_later_increment(spark, tmp_path):
    latest_df = make_lines_df(spark, [line()])
    path = str(tmp_path / "increments")
    load_increments(latest_df, path)
    load_increments(
        latest_df.union(make_lines_df(spark, [line()], PREVIOUS_DATE, first_id=2)), path
    )
    assert [
        (row.line_id, row.snapshot_date) for row in spark.read.parquet(path).collect()
    ] == [(2, PREVIOUS_DATE)]
