import pytest

from shardmill.cli import main
from tests.support.compare import assert_same_rows, run_statement
from tests.support.tables import SNAPSHOT_DATE, answer, line, make_shard_filename


def test_list_prints_job_descriptions(capsys):
    assert main(["list"]) == 0
    assert "pending_shards: Find the requested shards" in capsys.readouterr().out


def test_run_writes_result_and_output_tables(spark, messy_dir, tmp_path):
    path_args = [
        "--data",
        messy_dir,
        "--output",
        str(tmp_path / "tables"),
        "--save",
        str(tmp_path / "result"),
    ]
    assert main(["run", "curate_snapshot_lines", *path_args]) == 0
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        run_statement("curate_snapshot_lines", messy_dir),
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "tables/quarantine"))
    assert_same_rows(
        quarantine_df.drop("faulty_field"),
        run_statement("quarantine_rejected_lines", messy_dir),
    )


def test_run_rejects_output_dir_for_job_without_output_tables(capsys):
    with pytest.raises(SystemExit):
        main(["run", "control_gaps", "--data", "tables", "--output", "out"])
    assert "stores no tables" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("table", "written"),
    [("exploded", "processed/**/*.parquet"), ("curated", "curated/**/*.csv")],
)
def test_ingest_exits_nonzero_on_shard_failure(spark, tmp_path, table, written):
    (tmp_path / make_shard_filename(1)).write_bytes(answer(1, [line()])["content"])
    (tmp_path / make_shard_filename(2)).write_bytes(b"no archive")
    command = [
        "ingest",
        table,
        "--base-url",
        tmp_path.as_uri(),
        "--root",
        str(tmp_path / "root"),
        "--date",
        str(SNAPSHOT_DATE),
    ]
    assert main([*command, "--shards", "1"]) == 0
    assert main([*command, "--shards", "1-2", "--resume"]) == 1
    assert len(list((tmp_path / "root").glob(written))) == 1
