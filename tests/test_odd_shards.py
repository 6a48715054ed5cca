"""Tests that edge-case lines in one shard do not fail ingestion or affect other shards. The lines are synthetic."""

import json

import pytest

from shardmill.operators.discovery import discover_field_paths
from shardmill.operators.records import parse_records
from shardmill.plans.ingest.exploded import explode_shards, ingest_exploded_parquet
from shardmill.plans.ingest.landing import make_requests, deduplicate_requested_shards
from shardmill.sources.partitioned import read_processed
from shardmill.sources.publisher import RecordedPublisher
from tests.support.tables import (
    SNAPSHOT_DATE,
    answer,
    make_table_df,
    line,
    make_lines_df,
    write_table,
)

LONG_KEY = json.dumps("k" * 50_001)


def make_line_with_member(member):
    return f'{{"data":{{{member},"name":"Al"}},"company_number":"1"}}'


def nested(inner, depth):
    return f'"deep":{"[" * depth}{inner}{"]" * depth}'


OVERSIZED_LINES = [
    make_line_with_member(member)
    for member in (f'"huge":{"9" * 1_001}', nested(r'"a\"]"', 1_000), f"{LONG_KEY}:1")
]


def run_daily_job(spark, root, *shards):
    publisher = RecordedPublisher(
        make_table_df(
            spark,
            "shard_archives",
            [answer(*indexed_shard) for indexed_shard in enumerate(shards, 1)],
        )
    )
    requested_df = deduplicate_requested_shards(
        make_requests(
            spark, "https://files.example", [SNAPSHOT_DATE], range(1, len(shards) + 1)
        )
    )
    return [
        (row.status, row.row_count)
        for row in explode_shards(requested_df, publisher, str(root))
        .orderBy("shard")
        .collect()
    ]


def test_validates_lines_exceeding_parser_limits(spark):
    cases = [
        ("valid", nested('{"a":[1],"b":{}}', 20_000)),
        ("valid", nested("[1],[2]", 497) + f',"fraction":-1.{"5" * 2_000}e{"1" * 900}'),
        ("malformed", nested('{"a":1,"a":2}', 1_500)),
        ("malformed", nested("1,", 1_500)),
        ("malformed", nested("[", 1_500)),
        ("malformed", nested("[1][2]", 497)),
        ("malformed", f"{LONG_KEY}:1,{LONG_KEY}:2".replace("k", "\\u006b", 1)),
        ("malformed", f"{LONG_KEY}:1".replace("k", "\\x", 1)),
        ("malformed", f'"huge":0{"9" * 1_001}'),
        ("wrong_type", f'"date_of_birth":{{"year":{"9" * 1_001}}}'),
        ("wrong_type", nested("", 1_500).replace("deep", "natures_of_control")),
    ]
    texts = [*OVERSIZED_LINES, *(make_line_with_member(member) for _, member in cases)]
    rows = parse_records(make_lines_df(spark, texts)).orderBy("line_id").collect()
    assert [row.verdict for row in rows] == ["valid"] * 3 + [
        verdict for verdict, _ in cases
    ]
    assert {(row.company_number, row.name) for row in rows[:5]} == {("1", "Al")}


def test_discovers_field_paths_in_deeply_nested_json(spark):
    lines_df = spark.createDataFrame(
        [(make_line_with_member(nested("1", 20_000)),)], "line_text string"
    )
    paths = discover_field_paths(lines_df, [], enter_lists=False).collect()
    assert sorted(row.path for row in paths) == [
        "company_number",
        "data",
        "data.deep",
        "data.name",
    ]


def test_daily_job_ingests_edge_case_shards_alongside_normal_shard(spark, tmp_path):
    name_collision_lines = [
        line(file_name="own.zip", agent={"name": "Bo"}),
        '{"shard":"own"}',
    ]
    array_lines = [
        line(
            nationality=["a", "b"],
            name=["c", "d", "e"],
            exemptions={"exempt_to": "one"},
        )
    ]
    shards = (
        [line(name="Sound")],
        OVERSIZED_LINES,
        name_collision_lines,
        [line(region={"code": 7})],
        array_lines,
    )
    assert run_daily_job(spark, tmp_path, *shards) == [
        ("done", 1),
        ("done", 3),
        ("done", 2),
        ("done", 1),
        ("done", 6),
    ]
    rows = (
        read_processed(spark, str(tmp_path)).orderBy("shard", "record_shard").collect()
    )
    assert [row.name for row in rows[:5]] == ["Sound", "Al", "Al", "Al", None]
    assert (rows[4].data_file_name, rows[4].data_agent_name, rows[5].record_shard) == (
        "own.zip",
        "Bo",
        "own",
    )
    assert (rows[6].code, rows[6].region, rows[7].exemptions.exempt_to) == (
        7,
        None,
        "one",
    )


def test_daily_job_has_no_field_count_limit(spark, tmp_path):
    wide_line = line(**{f"key{i}": i for i in range(10_001)})
    assert run_daily_job(spark, tmp_path, [line()], [wide_line]) == [
        ("done", 1),
        ("done", 1),
    ]


@pytest.mark.parametrize(("moved", "region"), [({"code": 7}, None), (7, "7")])
def test_stable_columns_keep_their_types_under_schema_drift(
    spark, tmp_path, moved, region
):
    texts = [
        line("1", name=["a", "b"], natures_of_control="appoint", file_name="own.zip"),
        line("2", name='["c"]', natures_of_control=["x", "y"], region=moved),
        '{"company_number":"3","data":{"name":12345678.50,"natures_of_control":[1e5]}}',
    ]
    write_table(tmp_path, "shard_archives", [answer(1, texts)])
    exploded_df = ingest_exploded_parquet(spark, str(tmp_path))
    assert sorted(
        map(
            tuple,
            exploded_df.select(
                "company_number", "name", "natures_of_control", "region"
            ).collect(),
        )
    ) == [
        ("1", "a", "appoint", None),
        ("1", "b", "appoint", None),
        ("2", '["c"]', "x", region),
        ("2", '["c"]', "y", region),
        ("3", "12345678.50", "1e5", None),
    ]
