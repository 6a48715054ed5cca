"""Tests for schema inference and the lenient JSON reader that uses it. The corrupted lines are synthetic."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from shardmill.functions.json_text import is_json_object, extract_json_shape
from shardmill.operators.discovery import discover_schema
from shardmill.sources.json_lines import (
    nested_records,
    read_json_lines,
    read_text_lines,
)
from tests.support.compare import rows_of
from tests.support.damaged_lines import damaged_lines

tricky_text = st.text('ab1":,[]\\ é', max_size=5)
numbers = st.integers(-(2**65), 2**65) | st.sampled_from(
    [0, 10**17, 2**63 - 1, 2**63, 12.5, 1e30]
)
documents = st.dictionaries(
    tricky_text,
    st.recursive(
        st.none() | st.booleans() | numbers | tricky_text,
        lambda children: st.lists(children, max_size=3)
        | st.dictionaries(tricky_text, children, max_size=3),
        max_leaves=5,
    ),
    max_size=3,
)


def make_texts_df(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "line_text string")


def outline(value):
    if isinstance(value, dict):
        return frozenset((key, outline(child)) for key, child in value.items())
    if isinstance(value, list):
        return "list", frozenset(map(outline, value))
    return type(value), type(value) is int and -(2**63) <= value < 2**63


def is_object(text):
    try:
        return text.startswith("{") and isinstance(json.loads(text), dict)
    except ValueError:
        return False


@given(st.lists(documents, min_size=60, max_size=60))
def test_json_shape_preserves_fields_and_types(spark, values):
    texts = [
        json.dumps(value, separators=separators)
        for value in values
        for separators in ((",", ":"), (", ", ": "))
    ]
    for text, shape in (
        make_texts_df(spark, texts)
        .select("line_text", extract_json_shape("line_text"))
        .collect()
    ):
        assert outline(json.loads(shape)) == outline(json.loads(text))


def test_json_shape_ignores_value_differences(spark):
    texts = [
        '{"name":"Al","tags":["x","y"],"born":{"year":1975}}',
        '{"name":"Bo","tags":["z"],"born":{"year":1980}}',
    ]
    assert (
        make_texts_df(spark, texts)
        .select(extract_json_shape("line_text"))
        .distinct()
        .count()
        == 1
    )


@given(st.lists(damaged_lines(), min_size=300, max_size=300))
def test_is_json_object_matches_python_reference(spark, texts):
    texts = [
        *texts,
        "{},{}",
        "{}]",
        '{},{"__seal":"0"}]',
        '{"a":1,"a":2}',
        '{"__seal":[1]}',
        "[]",
        "{'a':1}",
    ]
    for text, accepted in (
        make_texts_df(spark, texts)
        .select("line_text", is_json_object("line_text"))
        .collect()
    ):
        assert accepted == is_object(text), text


def test_widens_conflicting_types(spark):
    lines_df = make_texts_df(
        spark,
        [
            '{"count":1,"ratio":1,"mixed":1,"flag":true,"unset":null,"box":"flat","tags":"one","void":{},"none":[]}',
            '{"count":2,"ratio":0.5,"mixed":"x","box":{"deep":[[1]]},"tags":[{"name":"a"}]}',
        ],
    )
    schema = discover_schema(lines_df)
    assert schema.simpleString() == (
        "struct<box:struct<deep:array<array<bigint>>>,count:bigint,flag:boolean,mixed:string,none:array<string>,"
        "ratio:double,tags:array<struct<name:string>>,unset:string,void:string>"
    )
    first_row = rows_of(nested_records(lines_df, schema).orderBy("count"))[0]
    assert (
        first_row["box"],
        first_row["tags"],
        first_row["mixed"],
        first_row["none"],
    ) == (None, None, "1", [])


def test_preserves_declared_field_types_and_order(spark):
    declared_schema = StructType.fromDDL("number string, data struct<absent: string>")
    schema = discover_schema(
        make_texts_df(spark, ['{"number":7,"data":{"added":7}}']), declared_schema
    )
    assert (
        schema.simpleString()
        == "struct<number:string,data:struct<absent:string,added:bigint>>"
    )


def test_moved_declared_field_is_not_duplicated(spark):
    declared_schema = StructType.fromDDL("old struct<due_on: string>, absent string")
    schema = discover_schema(
        make_texts_df(spark, ['{"new":{"due_on":"2026-01-06"}}']), declared_schema
    )
    assert schema.simpleString() == "struct<absent:string,new:struct<due_on:string>>"


def test_json_shape_ignores_escapes_signs_fractions_and_array_lengths(spark):
    values = [
        {
            "name": f'é"{n}',
            "debt": -n,
            "share": n / 7,
            "nanos": 2**63 - n,
            "huge": 2**63 + n,
            "seen": [n] * (1 + n % 9),
        }
        | {"flags": [n % 2 == 0] * (2 + n % 5), "a b": [f"\\{n}"] * (1 + n % 3)}
        for n in range(1, 5_001)
    ]
    assert (
        make_texts_df(spark, map(json.dumps, values))
        .select(extract_json_shape("line_text"))
        .distinct()
        .count()
        == 1
    )


def test_infers_field_present_only_in_last_line(spark, tmp_path):
    (tmp_path / "shard.txt").write_text('{"a":1}\n' * 5_000 + '\n{"a":2,"rare":"yes"}')
    records_df = read_json_lines(spark, str(tmp_path))
    assert records_df.count() == 5_001
    assert rows_of(records_df.filter("rare IS NOT NULL")) == [{"a": 2, "rare": "yes"}]


def test_malformed_line_raises_error_with_file_name(spark, tmp_path):
    (tmp_path / "shard.txt").write_text('{"a":1}\n{"a":2} junk\n')
    with pytest.raises(PySparkException, match="shard.txt"):
        read_json_lines(spark, str(tmp_path))


def test_text_reader_splits_on_line_feeds_and_requires_utf8(spark, tmp_path):
    (tmp_path / "sound.txt").write_bytes(b"a\rb\nc")
    (tmp_path / "latin.txt").write_bytes(b"caf\xe9\n")
    assert [
        row.raw_line
        for row in read_text_lines(spark, str(tmp_path / "sound.txt")).collect()
    ] == ["a\rb", "c"]
    with pytest.raises(PySparkException, match="UTF8"):
        read_text_lines(spark, str(tmp_path / "latin.txt")).collect()
