"""Tests for bucket repair. The archives and their corrupted copies are synthetic."""

import hashlib
from datetime import timedelta

import pytest
from pyspark.sql.functions import concat, lit

from shardmill.plans.ingest import repair
from shardmill.sources.raw_zone import land_files
from shardmill.sources.stored_files import list_tree, move_files
from tests.support.tables import NOON, answer, make_table_df, make_shard_filename

SHARD_RESPONSES = [
    *(answer(shard, [], content=b"served %d" % shard) for shard in (1, 2, 3, 4)),
    answer(
        1,
        [],
        archive_id=9_999,
        served_at=NOON - timedelta(hours=1),
        content=b"outdated",
    ),
    answer(5, [], http_status=404),
]


def key(shard, day="06"):
    return f"raw/year=2026/month=01/day={day}/{make_shard_filename(shard)}"


def write_files(root, files):
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)


def read_files(root):
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def run_repair(spark, root):
    return repair.repair_buckets(
        make_table_df(spark, "shard_archives", SHARD_RESPONSES), str(root)
    ).collect()


def test_repair_applies_expected_actions_and_is_idempotent(spark, tmp_path):
    misplaced = {key(4, "07"): b"served 4", f"{key(2)}.tmp": b"ser"}
    unrelated = {
        key(5): b"error page",
        f"{key(2)}.tmp.tmp": b"",
        f"processed/{make_shard_filename(1)}": b"x",
    }
    write_files(
        tmp_path / "feed=1",
        {
            key(1): b"served 1",
            key(2): b"",
            key(3): b"SERVED 3",
            **misplaced,
            **unrelated,
        },
    )
    write_files(tmp_path / "feed=2", {key(1, "07"): b"not served to this feed"})

    rows = run_repair(spark, tmp_path)
    actions = {
        key(1): "kept",
        key(2): "replaced",
        key(3): "replaced",
        key(4): "uploaded",
        key(1, "07"): "untouched",
    }
    actions |= dict.fromkeys(misplaced, "set_aside") | dict.fromkeys(
        unrelated, "untouched"
    )
    assert {row.object_key: row.action for row in rows} == actions
    served = {key(shard): b"served %d" % shard for shard in (1, 2, 3, 4)}
    assert read_files(tmp_path / "feed=1") == served | unrelated | {
        f"quarantine/{name}": misplaced[name] for name in misplaced
    }
    file_metadata = {
        row.final_key: (row.size_bytes, row.sha256) for row in rows if row.sha256
    }
    assert file_metadata == {
        name: (len(body), hashlib.sha256(body).hexdigest())
        for name, body in served.items()
    }

    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.glob("feed=*/**/*")}
    assert {row.action for row in run_repair(spark, tmp_path)} == {"kept", "untouched"}
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("feed=*/**/*")
    } == mtimes
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "feed=1",
        "feed=2",
        "repair_log",
    ]
    assert spark.read.parquet(f"{tmp_path}/repair_log").count() == 2 * len(rows)


def test_previously_quarantined_file_is_not_overwritten(spark, tmp_path):
    temp_key = f"{key(1)}.tmp"
    write_files(
        tmp_path / "feed=1", {temp_key: b"second", f"quarantine/{temp_key}": b"first"}
    )
    (quarantined,) = (
        row for row in run_repair(spark, tmp_path) if row.action == "set_aside"
    )
    stored_files = read_files(tmp_path / "feed=1")
    assert (
        stored_files[f"quarantine/{temp_key}"],
        stored_files[quarantined.final_key],
    ) == (b"first", b"second")


def test_nothing_is_quarantined_when_upload_verification_fails(
    spark, tmp_path, monkeypatch
):
    def land_corrupted_files(files_df, root):
        return land_files(files_df.withColumn("content", lit(b"garbled")), root)

    write_files(tmp_path / "feed=1", {key(4, "07"): b"served 4"})
    monkeypatch.setattr(repair, "land_files", land_corrupted_files)
    with pytest.raises(repair.UploadMismatchError):
        run_repair(spark, tmp_path)
    assert read_files(tmp_path / "feed=1")[key(4, "07")] == b"served 4"


def test_list_tree_finds_all_files_and_move_files_is_idempotent(spark, tmp_path):
    files = {"top": b"", "a/_hidden": b"1", "a/b c/%41/.deep/er.gz": b"22"}
    write_files(tmp_path, files)
    files_df = list_tree(spark, str(tmp_path), strides=(1, 1))
    assert {row.key: row.size_bytes for row in files_df.collect()} == {
        name: len(body) for name, body in files.items()
    }
    for _ in range(2):
        move_files(files_df.withColumn("target", concat("path", lit(".moved"))))
    assert read_files(tmp_path) == {
        f"{name}.moved": body for name, body in files.items()
    }
