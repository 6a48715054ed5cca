"""Tests for erasing withdrawn entries' personal data from a stored table. All personal data is synthetic."""

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from shardmill.plans.history import erasure
from shardmill.plans.history.erasure import (
    PERSONAL_FIELDS,
    IncompleteFilesError,
    erase_withdrawn,
    find_withdrawn_links,
)
from shardmill.sources.blanking import blank_fields
from tests.support.compare import rows_of
from tests.support.tables import NOON, make_record, make_records_df

DAYS = [date(2025, month, 6) for month in (9, 10, 11, 12)]


def person(link, day):
    details = {
        "name_elements": {"surname": "Ash"},
        "date_of_birth": {"year": 1970},
        "address": {"premises": "1"},
    }
    return make_record(
        "1",
        link,
        day,
        name=f"name of {link}",
        nationality="x",
        natures_of_control=["a", None],
        **details,
    )


RECORDS = [
    person("gone", DAYS[0]),
    person("gone", DAYS[0]),
    person("gone", DAYS[1]),
    person("Gone", DAYS[0]),
    person("Gone", DAYS[2]),
    person("stays", DAYS[3]),
    person(None, DAYS[0]),
    {"snapshot_date": DAYS[0], "company_number": None, "data": None},
]


@pytest.fixture
def table(spark, tmp_path):
    records_df = make_records_df(spark, RECORDS).withColumn("loaded_at", lit(NOON))
    records_df.coalesce(1).write.partitionBy("snapshot_date").parquet(
        f"{tmp_path}/records"
    )
    return tmp_path / "records"


def read_stored_rows(spark, table):
    return rows_of(spark.read.parquet(str(table)).orderBy("record_id"))


def redact_withdrawn_rows(rows):
    def is_withdrawn(row):
        return row["data"] and row["data"]["links"]["self"] == "gone"

    return [
        (
            row | {"data": row["data"] | dict.fromkeys(PERSONAL_FIELDS)}
            if is_withdrawn(row)
            else row
        )
        for row in rows
    ]


def get_file_mtimes(table):
    return {path: path.stat().st_mtime_ns for path in table.rglob("*.parquet")}


def run_erasure(spark, table):
    erase_withdrawn(spark, str(table), f"{table.parent}/log")


def test_redacts_only_withdrawn_personal_fields_and_rewrites_only_affected_files(
    spark, table
):
    rows = read_stored_rows(spark, table)
    mtimes_before = get_file_mtimes(table)
    run_erasure(spark, table)
    mtimes_after = get_file_mtimes(table)
    assert read_stored_rows(spark, table) == redact_withdrawn_rows(rows) != rows
    rewritten_partitions = {
        path.parent.name
        for path in mtimes_after
        if mtimes_after[path] != mtimes_before[path]
    }
    assert rewritten_partitions == {f"snapshot_date={day}" for day in DAYS[:2]}

    run_erasure(spark, table)
    assert get_file_mtimes(table) == mtimes_after
    assert rows_of(spark.read.parquet(f"{table.parent}/log")) == [
        {"link": "gone", "records": 3, "as_of": DAYS[3]}
    ]
    assert sorted(path.name for path in table.parent.iterdir()) == ["log", "records"]


def test_resumes_after_interruption_between_files(spark, table, monkeypatch):
    def stop_after_one_file(rows, fields, workspace):
        blank_fields(rows.filter(col("path").contains(str(DAYS[0]))), fields, workspace)
        raise InterruptedError

    rows = read_stored_rows(spark, table)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(erasure, "blank_fields", stop_after_one_file)
        run_erasure(spark, table)
    assert read_stored_rows(spark, table) == redact_withdrawn_rows(rows[:2]) + rows[2:]
    run_erasure(spark, table)
    assert read_stored_rows(spark, table) == redact_withdrawn_rows(rows)


def test_table_remains_readable_if_interrupted_after_checksum_rename(spark, table):
    rows = read_stored_rows(spark, table)
    (checksum_file,) = table.glob(f"snapshot_date={DAYS[0]}/.*.parquet.crc")
    checksum_file.rename(f"{checksum_file}.parked")
    assert read_stored_rows(spark, table) == rows
    run_erasure(spark, table)
    assert checksum_file.exists() and read_stored_rows(
        spark, table
    ) == redact_withdrawn_rows(rows)


def test_redacts_hidden_temp_files_and_reports_truncated_files(spark, table):
    (data_file,) = table.glob(f"snapshot_date={DAYS[1]}/*.parquet")
    (table / "_temporary").mkdir()
    temp_file = shutil.copy(data_file, table / "_temporary/.attempt")
    (table / "_temporary/torn").write_bytes(data_file.read_bytes()[:200])
    with pytest.raises(IncompleteFilesError, match="1, such as .*_temporary/torn"):
        run_erasure(spark, table)
    for path in (data_file, temp_file):
        assert [
            row["data"]["name"] for row in pq.ParquetFile(path).read().to_pylist()
        ] == [None]


def test_redacts_rows_across_record_batches_in_large_file(spark, tmp_path):
    date_expr = "date_add(DATE'2025-01-01', CASE id WHEN 0 THEN 1 WHEN 1 THEN 2 ELSE 0 END) AS snapshot_date"
    data_expr = "named_struct('name', 'n', 'links', named_struct('self', if(id % 7 = 3, string(id), 'stays'))) AS data"
    table = tmp_path / "records"
    spark.range(150_000, numPartitions=1).selectExpr(
        "id", date_expr, data_expr
    ).write.parquet(str(table))
    run_erasure(spark, table)
    assert (
        spark.read.parquet(str(table))
        .filter("(data.name IS NULL) = (id % 7 = 3)")
        .count()
        == 150_000
    )


def test_finds_no_withdrawn_links_with_only_two_snapshots(spark):
    assert find_withdrawn_links(
        make_records_df(spark, [person("a", DAYS[0]), person("b", DAYS[1])])
    ).isEmpty()
