"""Tests that streaming results are unaffected by micro-batch boundaries or by batch replay after a restart."""

import shutil
from random import Random

import pyarrow.parquet as pq
import pytest

from shardmill.catalog import discover_jobs
from shardmill.sources.partitioned import read_processed, write_partitions
from shardmill.sources.tables import read_table, stream_table
from shardmill.streaming.ingest import stream_curate_lines, stream_ingest_archives
from shardmill.streaming.monitors import start_completion
from tests.support.compare import assert_same_rows, rows_of, run_statement

STREAMED_TABLES = ("snapshot_lines", "shard_archives", "ingest_requests")
NUM_BATCHES = 3


def write_input_batch(source_dir, input_dir, batch_index):
    """Write one random split of each streamed table to the input directory."""
    for name in STREAMED_TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        shuffled_indices = Random(name).sample(range(table.num_rows), table.num_rows)
        (input_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.take(shuffled_indices[batch_index::NUM_BATCHES]),
            input_dir / f"{name}.parquet" / f"{batch_index}.parquet",
        )
    shutil.copy(f"{source_dir}/control_records.parquet", input_dir)


def remove_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a failure between writing a batch and committing it."""
    (commits_dir,) = output_dir.glob("_checkpoints/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_restarts(job, spark, source_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    for batch_index in range(NUM_BATCHES):
        if batch_index == NUM_BATCHES - 1:
            remove_last_commit(output_dir)
        write_input_batch(source_dir, input_dir, batch_index)
        result_df = job(spark, str(input_dir), str(output_dir))
    return result_df


@pytest.mark.parametrize(
    "name",
    [
        "stream_upsert_records",
        "stream_distinct_versions",
        "stream_cessation_alerts",
        "stream_hourly_rejects",
        "stream_snapshot_completion",
        "stream_request_fulfilment",
    ],
)
def test_restarts_do_not_change_results(spark, messy_dir, tmp_path, name):
    assert_same_rows(
        run_with_restarts(discover_jobs()[name], spark, messy_dir, tmp_path),
        run_statement(name, messy_dir),
    )


def test_each_line_is_curated_or_quarantined_exactly_once(spark, messy_dir, tmp_path):
    curated_df = run_with_restarts(stream_curate_lines, spark, messy_dir, tmp_path)
    assert_same_rows(curated_df, run_statement("stream_curate_lines", messy_dir))
    rejected_df = spark.read.parquet(str(tmp_path / "output/rejected_lines")).drop(
        "batch_id", "faulty_field"
    )
    assert_same_rows(rejected_df, run_statement("quarantine_rejected_lines", messy_dir))


def test_each_archive_is_landed_and_exploded_exactly_once(spark, messy_dir, tmp_path):
    expected = rows_of(stream_ingest_archives(spark, messy_dir))
    assert_same_rows(
        run_with_restarts(stream_ingest_archives, spark, messy_dir, tmp_path), expected
    )
    assert read_processed(spark, str(tmp_path / "output")).count() == sum(
        row["row_count"] or 0 for row in expected
    )
    assert len(list(tmp_path.rglob("*.zip"))) == sum(
        row["status"] != "unavailable" for row in expected
    )


def test_date_partitioned_table_can_be_streamed(spark, messy_dir, tmp_path):
    write_partitions(
        read_table(spark, messy_dir, "snapshot_lines"),
        str(tmp_path / "snapshot_lines.parquet"),
    )
    assert_same_rows(
        stream_curate_lines(spark, str(tmp_path)),
        run_statement("stream_curate_lines", messy_dir),
    )


def test_running_stream_picks_up_new_files(spark, messy_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    write_input_batch(messy_dir, input_dir, 0)
    lines_df = stream_table(spark, str(input_dir), "snapshot_lines")
    job = start_completion(lines_df, str(tmp_path / "output"), every="1 second")
    try:
        for batch_index in range(1, NUM_BATCHES):
            job.query.processAllAvailable()
            staging_dir = tmp_path / f"staging-{batch_index}"
            write_input_batch(messy_dir, staging_dir, batch_index)
            relative_path = f"snapshot_lines.parquet/{batch_index}.parquet"
            (staging_dir / relative_path).rename(input_dir / relative_path)
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert_same_rows(
        job.result(), run_statement("stream_snapshot_completion", messy_dir)
    )
