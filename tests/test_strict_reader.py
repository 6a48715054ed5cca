"""Tests for strict JSON parsing and schema validation. The corrupted lines are synthetic."""

import json
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from shardmill.operators.clean import curate
from shardmill.operators.layout import build_record_layout
from shardmill.operators.records import (
    drop_blank_lines,
    parse_records,
    get_valid_records,
)
from shardmill.plans.ingest.lines import quarantine
from shardmill.schema import PUBLISHED_RECORD, STRICT_RECORD
from shardmill.sources.tables import read_lines
from tests.support import plain_python as plain
from tests.support.compare import assert_same_rows, rows_of
from tests.support.damaged_lines import VALID_LINE, TYPICAL_LINE, damaged_lines
from tests.support.tables import line, make_lines_df

VALIDATION_CASES = r"""
valid {"company_number":"1","data":{}}
valid { "data" : {"name":null,"address":null,"natures_of_control":[]} , "company_number" : "" }
valid {"company_number":"1","data":{"Name":5,"extra":{"any":[1,{"thing":1e999}]},"date_of_birth":{"month":-0}}}
valid {"company_number":"1","data":{"notified_on":"2016-4-6","verification_details":{"identity_verified_on":"soon"}}}
valid {"company_number":"1","data":{"date_of_birth":{"month":-2147483648,"year":2147483647}}}
malformed {"company_number":"1","data":{
malformed {'company_number':'1','data':{}}
malformed {"company_number":"1","data":{}} junk
malformed {"company_number":"1","data":{}}]
malformed {"company_number":"1","data":{}},0]
malformed {"company_number":"1","data":{}},
malformed {"company_number":"1","data":{},}
malformed {"company_number":"1","data":{}}{"company_number":"2","data":{}}
malformed {"company_number":"1","data":{}},{"company_number":"2","data":{}}
malformed {"company_number":"1","company_number":"2","data":{}}
malformed {"company_number":"1","data":{"extra":[{"a":1,"a":2}]}}
malformed {"company_number":"1","data":{"extra":NaN}}
malformed {"company_number":"1","data":{"extra":01}}
malformed {"company_number":"1","data":{"name":"\x"}}
malformed {"company_number":"1",/* note */"data":{}}
wrong_type null
wrong_type "text"
wrong_type [{"company_number":"1","data":{}}]
wrong_type {"company_number":1,"data":{}}
wrong_type {"data":[]}
wrong_type {"company_number":"1","data":{"name":{"x":1}}}
wrong_type {"company_number":"1","data":{"nationality":5}}
wrong_type {"company_number":"1","data":{"ceased":"true"}}
wrong_type {"company_number":"1","data":{"ceased":1}}
wrong_type {"company_number":"1","data":{"ceased_on":2016,"notified_on":"never"}}
wrong_type {"company_number":"1","data":{"address":"1 Test Street"}}
wrong_type {"company_number":"1","data":{"date_of_birth":{"month":"7"}}}
wrong_type {"company_number":"1","data":{"date_of_birth":{"month":7.0}}}
wrong_type {"company_number":"1","data":{"date_of_birth":{"month":7e0}}}
wrong_type {"company_number":"1","data":{"date_of_birth":{"year":2147483648}}}
wrong_type {"company_number":"1","data":{"natures_of_control":"a"}}
wrong_type {"company_number":"1","data":{"natures_of_control":["a",null]}}
wrong_type {"company_number":"1","data":{"natures_of_control":["a",1]}}
missing_required {"data":{"kind":"summary","notified_on":"never"}}
missing_required {"company_number":null,"data":{}}
missing_required {"Company_Number":"1","data":{}}
missing_required {"company_number":"1"}
missing_required {"company_number":"1","data":null}
bad_date {"company_number":"1","data":{"notified_on":"2023-02-30"}}
bad_date {"company_number":"1","data":{"notified_on":"2016"}}
bad_date {"company_number":"1","data":{"notified_on":"2016-04-06T10:00:00"}}
bad_date {"company_number":"1","data":{"notified_on":"2016-04-06\n"}}
bad_date {"company_number":"1","data":{"ceased_on":""}}
"""


def collect_verdicts(spark, raw_lines):
    return [
        row.verdict
        for row in parse_records(make_lines_df(spark, raw_lines))
        .orderBy("line_id")
        .collect()
    ]


def test_verdict_reports_first_validation_failure(spark):
    expected, raw_lines = zip(
        *(entry.split(" ", 1) for entry in VALIDATION_CASES.strip().splitlines()),
        strict=True
    )
    assert dict(
        zip(raw_lines, collect_verdicts(spark, raw_lines), strict=True)
    ) == dict(zip(raw_lines, expected, strict=True))


def test_quarantine_reports_invalid_field(spark, tmp_path):
    raw_lines = [
        line(address={"locality": 5}, ceased_on="never"),
        '{"data":{}}',
        line(notified_on="x"),
        "[]",
        "{",
    ]
    rejected_rows = (
        quarantine(parse_records(make_lines_df(spark, raw_lines)), str(tmp_path))
        .orderBy("line_id")
        .collect()
    )
    expected_fields = [
        "data.address.locality",
        "company_number",
        "data.notified_on",
        None,
        None,
    ]
    assert [row.faulty_field for row in rejected_rows] == expected_fields


def test_only_unicode_whitespace_is_trimmed(spark):
    whitespace = (
        " \t\r\x85\N{NO-BREAK SPACE}\N{EM SPACE}\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}"
    )
    malformed_lines = [
        "\N{ZERO WIDTH NO-BREAK SPACE}" + VALID_LINE,
        "\x1c",
        "\N{ZERO WIDTH SPACE}",
    ]
    raw_lines = ["", whitespace, whitespace + VALID_LINE + whitespace, *malformed_lines]
    assert collect_verdicts(spark, raw_lines) == [
        "blank",
        "blank",
        "valid",
        "malformed",
        "malformed",
        "malformed",
    ]
    non_blank_df = drop_blank_lines(make_lines_df(spark, raw_lines)).orderBy("line_id")
    assert [row.line_text for row in non_blank_df.collect()] == [
        VALID_LINE,
        *malformed_lines,
    ]


def test_defaults_fill_only_missing_values(spark):
    raw_line = line(
        name="",
        kind=None,
        etag=" padded ",
        ceased_on="2019-3-5",
        date_of_birth={"month": 13},
    )
    (row,) = rows_of(curate(get_valid_records(make_lines_df(spark, [raw_line]))))
    assert len(row) == 27
    assert None not in row.values()
    assert (row["name"], row["etag"]) == ("", " padded ")
    assert row["kind"] == row["link"] == "No data provided"
    assert (row["ceased"], row["ceased_on"], row["notified_on"]) == (
        False,
        date(2019, 3, 5),
        date(1970, 1, 1),
    )
    assert (row["birth_month"], row["birth_year"]) == (13, 0)


def test_most_published_lines_use_fast_path(spark, test_data):
    captures = build_record_layout(STRICT_RECORD, PUBLISHED_RECORD).capture(
        col("raw_line")
    )
    assert make_lines_df(spark, [TYPICAL_LINE]).select(captures).first()[0] is not None
    assert (
        read_lines(spark, str(test_data / "sf0.01"))
        .select(count(captures) / count("*"))
        .first()[0]
        > 0.9
    )


def test_custom_schema_is_enforced(spark):
    schema = StructType.fromDDL(
        "id bigint NOT NULL, box struct<`a.b`: string NOT NULL, sizes: array<int>>"
    )
    documents = [
        {"id": 2**40, "box": {"a.b": "x", "sizes": [1]}},
        {"id": 1},
        {"id": 1, "box": {}},
        {"id": "1"},
    ]
    rows = (
        parse_records(make_lines_df(spark, map(json.dumps, documents)), schema)
        .orderBy("line_id")
        .collect()
    )
    assert [row.verdict for row in rows] == [
        "valid",
        "valid",
        "missing_required",
        "wrong_type",
    ]
    assert (rows[0].id, rows[0]["a.b"], rows[0].sizes) == (2**40, "x", [1])


def test_unsupported_schema_type_raises_type_error(spark):
    with pytest.raises(TypeError, match="timestamp"):
        parse_records(make_lines_df(spark, []), StructType.fromDDL("at timestamp"))


@given(st.lists(damaged_lines(), min_size=300, max_size=300))
def test_parsing_randomly_corrupted_lines_matches_python_reference(spark, raw_lines):
    assert collect_verdicts(spark, raw_lines) == [
        plain.verdict(text) for text in raw_lines
    ]
    expected = [
        plain.build_curated_row(text)
        for text in raw_lines
        if plain.verdict(text) == "valid"
    ]
    assert_same_rows(
        curate(get_valid_records(make_lines_df(spark, raw_lines))), expected
    )
