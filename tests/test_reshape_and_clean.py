from datetime import date

import pytest

from shardmill.operators.clean import (
    cast_integers,
    fill_dates,
    fill_scalars,
    fill_strings,
    parse_dates,
    flatten_and_cast_records,
)
from shardmill.operators.reshape import (
    ColumnNameCollisionError,
    explode_arrays,
    flatten_structs,
    flatten_and_explode,
    project_paths,
)
from shardmill.plans.ingest.nested import cast_and_count_failures
from tests.support.compare import rows_of


def test_flatten_structs_preserves_column_order_and_is_idempotent(spark):
    flat_df = flatten_structs(
        spark.sql(
            "SELECT 1 AS id, named_struct('x', 2, 'b', named_struct('p.`q', 3)) AS a, 4 AS z"
        )
    )
    assert (
        flat_df.columns == flatten_structs(flat_df).columns == ["id", "x", "p.`q", "z"]
    )
    assert tuple(flatten_structs(flat_df).first()) == (1, 2, 3, 4)


def test_leaf_name_collision_error_reports_both_paths(spark):
    with pytest.raises(ColumnNameCollisionError, match=r"a\.x and b\.X"):
        flatten_structs(
            spark.sql("SELECT named_struct('x', 1) AS a, named_struct('X', 2) AS b")
        )


def test_null_struct_projects_to_null_fields(spark):
    nested_df = spark.sql(
        "SELECT 1 AS id, CAST(NULL AS struct<links: struct<self: string>>) AS data"
    )
    projected_df = project_paths(
        nested_df, {"link": ("data", "links", "self"), "id": ("id",)}
    )
    assert rows_of(projected_df) == [{"link": None, "id": 1}]


def test_explode_arrays_yields_cartesian_product_and_keeps_rows_with_empty_arrays(
    spark,
):
    rows = [(1, ["a", "a"], [1, None, 3]), (2, [], None)]
    exploded_df = explode_arrays(
        spark.createDataFrame(rows, "id int, `l.x` array<string>, r array<int>")
    )
    assert sorted(map(tuple, exploded_df.collect()), key=str) == sorted(
        [(1, "a", 1), (1, "a", None), (1, "a", 3)] * 2 + [(2, None, None)], key=str
    )


def test_flatten_and_explode_unnests_only_one_array_level(spark):
    nested_df = spark.sql(
        "SELECT named_struct('s', array(named_struct('x', 1)), 'l', array(array(1, 2))) AS data"
    )
    assert flatten_and_explode(nested_df).dtypes == [
        ("s", "struct<x:int>"),
        ("l", "array<int>"),
    ]


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def test_invalid_or_out_of_range_integers_become_null(either_ansi_mode):
    expected = {"127": 127, "-128": -128, "+7": 7, "007": 7} | dict.fromkeys(
        ["128", "1975", "x", "7.0", " 7", ""]
    )
    input_df = either_ansi_mode.createDataFrame(
        [(text, text) for text in expected], "text string, month string"
    )
    assert (
        dict(cast_integers(input_df, {"month": "tinyint", "absent": "int"}).collect())
        == expected
    )


def test_parse_dates_accepts_only_complete_valid_dates(either_ansi_mode):
    expected = {
        "2016-04-06": date(2016, 4, 6),
        "2016-4-6": date(2016, 4, 6),
        "1582-10-10": date(1582, 10, 10),
    }
    expected |= dict.fromkeys(
        [
            "2023-02-30",
            "2016",
            "06/04/2016",
            "",
            "2016-04-06 ",
            "2016-04-06T10:00",
            "16-04-06",
        ]
    )
    input_df = either_ansi_mode.createDataFrame(
        [(text, text) for text in expected], "text string, ceased_on string"
    )
    assert dict(parse_dates(input_df).collect()) == expected


def test_birth_year_integer_type_is_configurable(spark):
    records_df = spark.sql(
        "SELECT named_struct('month', 7L, 'year', 1975L) AS date_of_birth"
    )
    assert rows_of(flatten_and_cast_records(records_df)) == [
        {"birth_month": 7, "birth_year": 1975}
    ]
    assert (
        flatten_and_cast_records(records_df, {"birth_year": "tinyint"})
        .first()
        .birth_year
        is None
    )


def test_fields_missing_from_input_are_skipped(spark):
    records_df = spark.sql(
        "SELECT 1L AS record_id, named_struct('ceased_on', 'soon', 'name', 'Al') AS data"
    )
    assert rows_of(cast_and_count_failures(records_df)) == [
        {"record_id": 1, "ceased_on": None, "lost_values": 1}
    ]


def test_fill_functions_only_fill_columns_of_matching_type(spark):
    nulls_df = spark.createDataFrame(
        [(None,) * 5],
        "text string, day date, number int, flag boolean, unlisted string",
    )
    fill_columns = nulls_df.columns[:-1]
    assert tuple(fill_strings(nulls_df, fill_columns).first()) == (
        "No data provided",
        None,
        None,
        None,
        None,
    )
    assert tuple(fill_dates(nulls_df, fill_columns).first()) == (
        None,
        date(1970, 1, 1),
        None,
        None,
        None,
    )
    assert tuple(fill_scalars(nulls_df, fill_columns).first()) == (
        None,
        None,
        0,
        False,
        None,
    )
