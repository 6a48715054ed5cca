"""Tests for fetching, landing and unzipping files. The URLs and corrupt archives are synthetic."""

import hashlib
import os
from datetime import timedelta
from io import BytesIO
from types import SimpleNamespace
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.errors import PythonException

from shardmill.plans.ingest.landing import (
    land_responses,
    list_landed,
    make_requests,
    find_missing_shards,
    deduplicate_requested_shards,
)
from shardmill.sources.archives import list_archives, repartition_lines, unzip_lines
from shardmill.sources.publisher import RecordedPublisher, WebPublisher
from shardmill.sources.raw_zone import transfer_files
from tests.support.tables import (
    SNAPSHOT_DATE,
    NOON,
    answer,
    make_archives_df,
    make_table_df,
    make_shard_filename,
    make_zip_bytes,
)

RAW_PARTITION_PATH = "raw/year=2026/month=01/day=06"


def read_files(root):
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def make_shards_df(spark, base_url, shard_numbers):
    return deduplicate_requested_shards(
        make_requests(spark, base_url, [SNAPSHOT_DATE], shard_numbers)
    )


def test_landing_is_idempotent(spark, tmp_path):
    responses = [
        answer(1, [], content=b"first feed"),
        answer(1, [], content=b"", feed_id=2, archive_id=2),
        answer(2, [], http_status=404),
    ]
    for _ in range(2):
        results_df = land_responses(
            make_table_df(spark, "shard_archives", responses),
            str(tmp_path / "a zone 100%"),
        )
        assert read_files(tmp_path / "a zone 100%") == {
            f"feed=1/{RAW_PARTITION_PATH}/{make_shard_filename(1)}": b"first feed",
            f"feed=2/{RAW_PARTITION_PATH}/{make_shard_filename(1)}": b"",
        }
    assert (
        results_df.filter("feed_id = 1").first().sha256
        == hashlib.sha256(b"first feed").hexdigest()
    )


def test_lands_latest_successful_response(spark, tmp_path):
    rows = [
        answer(
            1, [], archive_id=age, content=b"%d" % age, served_at=NOON - timedelta(age)
        )
        for age in range(9)
    ]
    responses_df = make_table_df(
        spark, "shard_archives", [{**rows[0], "http_status": 503}, *rows[1:]]
    )
    land_responses(responses_df, str(tmp_path / "all"))
    RecordedPublisher(responses_df).fetch(
        make_shards_df(spark, "https://files.example", [1]), str(tmp_path / "requested")
    )
    assert list(read_files(tmp_path).values()) == [b"1", b"1"]


def test_worker_crash_during_write_leaves_no_partial_file(spark, tmp_path):
    def iter_chunks(content):
        yield content[:2]
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        yield content[2:]

    files_df = spark.createDataFrame(
        [(1, "raw/a.zip", b"whole")], "feed_id long, object_key string, content binary"
    )
    results_df = transfer_files(
        files_df,
        str(tmp_path),
        "content",
        lambda content, save: save(iter_chunks(content)),
    )
    assert [row.size_bytes for row in results_df.collect()] == [5]
    assert read_files(tmp_path) == {"feed=1/raw/a.zip": b"whole"}


def test_rejects_path_traversal_in_file_name(spark, tmp_path):
    responses_df = make_table_df(
        spark,
        "shard_archives",
        [answer(1, [], file_name="../../../../../../outside.zip")],
    )
    with pytest.raises(PythonException, match="must stay inside"):
        land_responses(responses_df, str(tmp_path / "root"))
    assert read_files(tmp_path) == {}


def test_fetch_preserves_bytes_and_reports_missing_shards(spark, tmp_path):
    source_dir = tmp_path / "site"
    root = tmp_path / "root"
    source_dir.mkdir()
    bodies = {
        make_shard_filename(1): bytes(range(256)) * 9_000,
        make_shard_filename(2): b"",
    }
    for name, body in bodies.items():
        (source_dir / name).write_bytes(body)
    shards_df = make_shards_df(spark, source_dir.as_uri(), [1, 2, 3])
    results_df = WebPublisher(backoff_seconds=0).fetch(shards_df, str(root))
    assert read_files(root) == {
        f"feed=1/{RAW_PARTITION_PATH}/{name}": body for name, body in bodies.items()
    }
    assert [
        (row.shard, row.path)
        for row in results_df.filter("error IS NOT NULL").collect()
    ] == [(3, None)]
    assert [
        row.shard
        for row in find_missing_shards(
            shards_df, list_landed(shards_df, str(root))
        ).collect()
    ] == [3]


def test_lands_only_complete_successful_responses(spark, tmp_path):
    calls = []

    def open_url(url, timeout):
        calls.append(url)
        if "_1of" in url or ("_2of" in url and calls.count(url) < 3):
            raise HTTPError(url, 404 if "_1of" in url else 503, "refused", {}, None)
        headers = {"Content-Length": "9" if "_3of" in url else "4"}
        return addinfourl(BytesIO(b"body"), headers, url, 204 if "_4of" in url else 200)

    publisher = WebPublisher(backoff_seconds=0, open_url=open_url)
    results_df = publisher.fetch(
        make_shards_df(spark, "https://files.example", [1, 2, 3, 4]), str(tmp_path)
    )
    errors = dict(results_df.select("shard", "error").collect())
    assert errors == {1: "HTTP 404", 2: None, 3: "received 4 of 9 bytes", 4: "HTTP 204"}
    assert read_files(tmp_path) == {
        f"feed=1/{RAW_PARTITION_PATH}/{make_shard_filename(2)}": b"body"
    }


def test_connection_limit_applies_per_host(spark, tmp_path):
    def open_url(url, timeout):
        return addinfourl(
            BytesIO(b"task %d" % TaskContext.get().partitionId()), {}, url, 200
        )

    host1_df, host2_df = (
        make_requests(
            spark, f"https://host{feed_id}.example", [SNAPSHOT_DATE], feed_id=feed_id
        )
        for feed_id in (1, 2)
    )
    WebPublisher(connections_per_host=5, open_url=open_url).fetch(
        deduplicate_requested_shards(host1_df.union(host2_df)), str(tmp_path)
    )
    tasks = [
        set(read_files(tmp_path / f"feed={feed_id}").values()) for feed_id in (1, 2)
    ]
    assert (len(tasks[0]), len(tasks[1]), len(tasks[0] | tasks[1])) == (5, 5, 10)


def test_fetch_supports_object_store_source_and_destination(
    spark, tmp_path, monkeypatch
):
    # Hadoop accesses the fake bucket through a ViewFs mount table; Arrow accesses it through a stub.
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.bucket.link./zone", (tmp_path / "zone").as_uri()
    )
    filesystem = arrow_fs.SubTreeFileSystem(
        str(tmp_path.parent), arrow_fs.LocalFileSystem()
    )
    buckets = {"viewfs://bucket/": (filesystem, tmp_path.name)}
    monkeypatch.setattr(
        "shardmill.storage.arrow_fs",
        SimpleNamespace(FileSystem=SimpleNamespace(from_uri=buckets.get)),
    )
    content = answer(1, ["only line"])["content"]
    (tmp_path / make_shard_filename(1)).write_bytes(content)

    shards_df = make_shards_df(spark, "viewfs://bucket", [1, 2])
    results_df = WebPublisher().fetch(shards_df, "viewfs://bucket/zone")
    assert read_files(tmp_path / "zone") == {
        f"feed=1/{RAW_PARTITION_PATH}/{make_shard_filename(1)}": content
    }
    assert [
        row.shard
        for row in find_missing_shards(
            shards_df, list_landed(shards_df, "viewfs://bucket/zone")
        ).collect()
    ] == [2]
    lines = (
        unzip_lines(results_df.select("file_name", "path"), "named")
        .orderBy("file_name")
        .collect()
    )
    assert [(row.raw_line, row.problem) for row in lines] == [
        ("only line", None),
        (None, "no_answer"),
    ]


def test_unsupported_url_scheme_fails_job(spark, tmp_path):
    with pytest.raises(PythonException, match="nosuch"):
        WebPublisher().fetch(
            make_shards_df(spark, "nosuch://files.example", [1]), str(tmp_path)
        )


def test_all_shards_are_missing_when_storage_root_does_not_exist(spark, tmp_path):
    shards_df = deduplicate_requested_shards(
        make_requests(spark, "https://files.example")
    )
    assert (
        find_missing_shards(
            shards_df, list_landed(shards_df, str(tmp_path / "nowhere"))
        ).count()
        == 31
    )


@pytest.mark.parametrize(
    ("members", "expected"),
    [
        ("first", ["note"]),
        ("named", ["a\r", "", "b\rc\r"]),
        ("all", ["note", "a\r", "", "b\rc\r"]),
    ],
)
def test_selects_archive_members_by_position_or_name(
    spark, tmp_path, members, expected
):
    archive_dir = tmp_path / "a zone 100%"
    archive_dir.mkdir()
    content = make_zip_bytes(
        {
            "notes.txt": "note\n",
            make_shard_filename(1, extension="txt"): "a\r\r\n\nb\rc\r",
        }
    )
    (archive_dir / make_shard_filename(1)).write_bytes(content)
    lines = (
        unzip_lines(list_archives(spark, str(archive_dir)), members)
        .orderBy("member_no", "line_no")
        .collect()
    )
    assert [(row.snapshot_date, row.raw_line) for row in lines] == [
        (SNAPSHOT_DATE, text) for text in expected
    ]


def test_reports_invalid_and_truncated_archives_without_raising(spark, tmp_path):
    for shard, body in enumerate(
        (b"x", b"<p>not found</p>" * 9, make_zip_bytes({"a.txt": "a"})[:-5]), 1
    ):
        (tmp_path / make_shard_filename(shard)).write_bytes(body)
    rows = unzip_lines(list_archives(spark, str(tmp_path)), "first").collect()
    assert [row.problem for row in rows] == ["not_zip"] * 3


def test_storage_read_error_fails_task(spark, tmp_path):
    archives_df = spark.createDataFrame(
        [("gone.zip", (tmp_path / "gone.zip").as_uri())],
        "file_name string, path string",
    )
    with pytest.raises(PythonException, match="gone.zip"):
        unzip_lines(archives_df, "first").collect()


def test_large_archive_member_keeps_line_numbers_across_partitions(spark):
    texts = [f"{number} {'é' * 90}" for number in range(1, 60_001)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines_df = repartition_lines(
        unzip_lines(make_archives_df(session, [answer(1, texts)]), "named"),
        ["archive_id"],
        1_000,
    )
    assert lines_df.filter(
        "raw_line = concat(line_no, ' ', repeat('é', 90))"
    ).count() == len(texts)
    partition_counts_df = (
        lines_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(count for _, count in partition_counts_df.collect()) < len(texts) / 3
