import csv
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import StructType

from shardmill.operators.reshape import ColumnNameCollisionError
from shardmill.scratch import scratch_scope, shared_folder, stage
from shardmill.sources.csv_files import read_csv, write_csv
from shardmill.sources.keyed_table import KeyedTable
from shardmill.sources.partitioned import read_processed, replace_rows, write_processed
from tests.support.compare import assert_same_rows, rows_of
from tests.support.tables import SNAPSHOT_DATE

PREVIOUS_DATE = date(2026, 1, 5)


def test_csv_is_quoted_only_where_needed(spark, tmp_path):
    rows = [
        (SNAPSHOT_DATE, "007", 'Café "Nord", Ltd', True, date(2020, 2, 29)),
        (SNAPSHOT_DATE, "#8", "", False, SNAPSHOT_DATE),
        (SNAPSHOT_DATE, "", " a\\b ", False, SNAPSHOT_DATE),
    ]
    df = spark.createDataFrame(
        rows, "snapshot_date date, number string, name string, ceased boolean, day date"
    )
    write_csv(df.coalesce(1), str(tmp_path))
    (file,) = tmp_path.glob("snapshot_date=2026-01-06/*.csv")
    assert file.read_bytes().decode() == (
        "number,name,ceased,day\n"
        '007,"Café ""Nord"", Ltd",true,2020-02-29\n'
        "#8,,false,2026-01-06\n"
        ", a\\b ,false,2026-01-06\n"
    )


null_markers = st.sampled_from(["NULL", "\\N", '""'])
edge_case_text = (
    st.text('a",\\\n\r\t #\0é\N{ZERO WIDTH NO-BREAK SPACE}', max_size=5) | null_markers
)


@given(st.lists(st.tuples(edge_case_text, edge_case_text), min_size=200, max_size=200))
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, pairs):
    output_dir = tmp_path_factory.mktemp("csv")
    df = spark.createDataFrame(
        [(SNAPSHOT_DATE, a, 0, b) for a, b in pairs],
        "snapshot_date date, a string, n int, b string",
    )
    write_csv(df, str(output_dir))
    written_pairs = []
    for path in output_dir.rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            written_pairs += [(row["a"], row["b"]) for row in csv.DictReader(file)]
    assert sorted(written_pairs) == sorted(pairs)
    assert_same_rows(read_csv(spark, str(output_dir), df.schema), rows_of(df))


def test_overwriting_date_partition_preserves_other_partitions(spark, tmp_path):
    root = str(tmp_path)
    write_processed(
        spark.createDataFrame(
            [(PREVIOUS_DATE, "old"), (SNAPSHOT_DATE, "old")],
            "snapshot_date date, value string",
        ),
        root,
    )
    write_processed(
        spark.createDataFrame(
            [(SNAPSHOT_DATE, "new", 1)], "snapshot_date date, value string, added int"
        ),
        root,
    )
    processed_df = read_processed(spark, root).select(
        "year", "month", "day", "value", "added"
    )
    assert sorted(map(tuple, processed_df.collect())) == [
        ("2026", "01", "05", "old", None),
        ("2026", "01", "06", "new", 1),
    ]
    assert (tmp_path / "processed/year=2026/month=01/day=05").is_dir()


def test_write_processed_raises_on_partition_column_collision(spark, tmp_path):
    with pytest.raises(ColumnNameCollisionError, match="Year"):
        write_processed(
            spark.createDataFrame(
                [(SNAPSHOT_DATE, 1975)], "snapshot_date date, Year int"
            ),
            str(tmp_path),
        )


def test_replace_rows_overwrites_its_scope_even_with_empty_input(spark, tmp_path):
    path = str(tmp_path / "report")
    schema = StructType.fromDDL("shard int, snapshot_date date, note string")

    def replace_and_read(rows, scope):
        replace_rows(
            spark.createDataFrame(rows, schema),
            path,
            spark.createDataFrame(scope, schema[:2]),
        )
        return sorted(
            map(tuple, spark.read.parquet(path).select(*schema.names).collect())
        )

    replace_and_read(
        [(1, PREVIOUS_DATE, "a"), (1, SNAPSHOT_DATE, "b"), (2, SNAPSHOT_DATE, "c")],
        [(1, PREVIOUS_DATE), (1, SNAPSHOT_DATE), (2, SNAPSHOT_DATE)],
    )
    assert replace_and_read([(1, SNAPSHOT_DATE, "again")], [(1, SNAPSHOT_DATE)]) == [
        (1, PREVIOUS_DATE, "a"),
        (1, SNAPSHOT_DATE, "again"),
        (2, SNAPSHOT_DATE, "c"),
    ]
    assert replace_and_read([], [(1, PREVIOUS_DATE), (2, SNAPSHOT_DATE)]) == [
        (1, SNAPSHOT_DATE, "again")
    ]


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark,
        str(tmp_path / "table"),
        ["key"],
        StructType.fromDDL("key int, value int"),
    )


def test_upserts_match_reference_dict_across_compactions(spark, table):
    expected = {}
    assert table.read().count() == 0
    for version in range(5):
        changes = {version: version, 0: -version}
        table.upsert(spark.createDataFrame(changes.items(), table.schema))
        expected |= changes
        assert dict(table.read().collect()) == expected
    assert dict(table.read(as_of=3).collect()) == {0: -3, 1: 1, 2: 2, 3: 3}
    with pytest.raises(LookupError):
        table.read(as_of=2)


def test_small_upserts_do_not_rewrite_large_table_and_use_bounded_storage(spark, table):
    table.upsert(
        spark.range(100_000, numPartitions=1).selectExpr(
            "int(id) AS key", "int(id) AS value"
        )
    )
    initial_files = set(Path(table.path).rglob("*.parquet"))
    for key in range(30):
        table.upsert(spark.sql(f"SELECT {key} AS key, -1 AS value"))
    assert initial_files <= set(Path(table.path).rglob("*.parquet"))
    assert len(list(Path(table.path).iterdir())) <= 8 and table.superseded() == []
    assert tuple(
        table.read().selectExpr("count(*)", "count_if(value = -1)").first()
    ) == (100_000, 30)


def test_superseded_layers_from_previous_run_are_listed_but_not_deleted(spark, table):
    updates_df = spark.sql("SELECT 1 AS key, 1 AS value")
    table.upsert(updates_df)
    (first_layer,) = Path(table.path).iterdir()
    reopened_table = KeyedTable(spark, table.path, table.keys, table.schema)
    for _ in range(3):
        reopened_table.upsert(updates_df)
    assert reopened_table.superseded() == [str(first_layer)]


def test_upsert_skips_already_committed_version(spark, table):
    assert table.upsert(spark.createDataFrame([(1, 1)], table.schema), number=7)
    assert not table.upsert(spark.createDataFrame([(1, 2)], table.schema), number=7)
    assert (table.version(), dict(table.read().collect())) == (7, {1: 1})


def test_failed_upsert_leaves_table_readable(spark, table):
    updates_df = spark.createDataFrame([(1, 1), (2, 2)], table.schema)
    table.upsert(updates_df)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            updates_df.withColumn(
                "value", when(col("key") == 1, 9).otherwise(raise_error("stopped"))
            )
        )
    assert dict(table.read().collect()) == {1: 1, 2: 2}
    table.upsert(updates_df.withColumn("value", lit(9)))
    assert dict(table.read().collect()) == {1: 9, 2: 9}


def test_scratch_scope_cleans_up_only_its_own_staged_data(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = stage(spark.range(3))
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        assert all(
            str(checkpoint_dir) in file for file in stage(spark.range(3)).inputFiles()
        )
        assert set(checkpoint_dir.iterdir()) > initial_paths
    assert set(checkpoint_dir.iterdir()) == initial_paths
    assert outer_df.count() == 3


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
