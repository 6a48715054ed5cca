"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shardmill.catalog import discover_jobs
from shardmill.operators.clean import curate, flatten_and_cast_records
from shardmill.operators.joins import skew_aware_join
from shardmill.operators.records import get_valid_records
from shardmill.operators.reshape import explode_arrays
from shardmill.plans.history import changes
from shardmill.plans.history.increments import find_new_line_ids
from shardmill.plans.reports.companies import overallocated_shares
from shardmill.sources.publisher import latest_response_ids, with_content
from shardmill.sources.tables import read_records, read_table
from tests.support.messy_register import LINE_DATES

REPORT_JOBS = sorted(
    name for name, job in discover_jobs().items() if ".reports." in job.__module__
)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that plans queries as if all tables were large and prints untruncated plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


def test_curate_parses_each_line_once_in_jvm_without_shuffle(large, messy_dir):
    records_df = get_valid_records(read_table(large, messy_dir, "snapshot_lines"))
    plan = get_physical_plan(
        curate(records_df.filter("link IS NOT NULL AND birth_year > 0"))
    )
    assert plan.count("regexp_replace(") == plan.count("parseJson(") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_explode_arrays_does_not_shuffle(large, messy_dir):
    exploded_df = explode_arrays(
        flatten_and_cast_records(read_records(large, messy_dir))
    )
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(exploded_df))


def test_report_filters_snapshot_at_scan_and_prunes_columns(large, messy_dir):
    plan = get_physical_plan(overallocated_shares(large, messy_dir))
    assert re.search(r"DataFilters: \[[^\]]*snapshot_date#\d+ = Subquery", plan)
    assert (
        "<ceased_on:string,ceased:boolean,natures_of_control:array<string>,links:struct<self:string>>"
        in plan
    )


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_avoid_forced_broadcasts_and_cross_joins(large, messy_dir, name):
    assert not re.search(
        "Broadcast|Cartesian|Python",
        get_physical_plan(discover_jobs()[name](large, messy_dir)),
    )


def test_skew_aware_join_splits_skewed_partition(large):
    skewed_df = large.range(300_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 5000) AS key"
    )
    joined_df = skew_aware_join(skewed_df, skewed_df.groupBy("key").count(), "key").agg(
        F.max(col("id") + col("count"))
    )
    assert joined_df.collect()[0][0] == 299_997 + 100_000
    assert "skew=true" in get_physical_plan(joined_df)


def get_shuffled_columns(df):
    """Return the name and type of every column that passes through a shuffle exchange."""
    columns = set()
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    for node in nodes:
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
        if node.nodeName() == "Exchange":
            columns |= {
                (field.name(), field.dataType().catalogString())
                for field in node.schema().fields()
            }
    return columns


def test_archive_content_is_neither_aggregated_nor_shuffled(spark, large, messy_dir):
    shuffled_columns = get_shuffled_columns(
        latest_response_ids(read_table(large, messy_dir, "shard_archives"))
    )
    assert shuffled_columns and not any(
        "binary" in data_type for _, data_type in shuffled_columns
    )
    responses_df = read_table(spark, messy_dir, "shard_archives")
    content_df = with_content(responses_df.select("feed_id", "file_name"), responses_df)
    assert "Aggregate" not in get_physical_plan(
        content_df
    ) and not get_shuffled_columns(content_df)


def test_find_new_line_ids_compares_hashes_with_previous_snapshot(large, messy_dir):
    new_ids_df = find_new_line_ids(
        read_table(large, messy_dir, "snapshot_lines"), [LINE_DATES[1]]
    )
    assert {data_type for _, data_type in get_shuffled_columns(new_ids_df)} == {
        "date",
        "binary",
        "bigint",
    }
    assert sorted(
        re.findall(r"EqualTo\(snapshot_date,([\d-]+)\)", get_physical_plan(new_ids_df))
    ) == list(map(str, LINE_DATES[:2]))


def test_detects_changed_entries_by_hash(large, messy_dir, monkeypatch):
    staged_dfs = []
    monkeypatch.setattr(changes, "stage", lambda df: staged_dfs.append(df) or df)
    changes.changed_fields(large, messy_dir)
    assert [
        name
        for name, data_type in get_shuffled_columns(staged_dfs[0])
        if "string" in data_type
    ] == ["link"]
