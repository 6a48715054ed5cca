"""Tests for validation error reporting on rejected lines. The corrupted lines defined here are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import inline

from shardmill.operators.faults import describe_syntax_error, with_validation_errors
from shardmill.operators.records import is_rejected, parse_records
from shardmill.plans.quality.rejects import diagnose_lines, diagnose_rejected_lines
from tests.support import plain_python as plain
from tests.support.damaged_lines import damaged_lines
from tests.support.tables import line, make_line_rows, make_lines_df, read_table_rows
from tests.test_strict_reader import VALIDATION_CASES


def collect_faults(spark, texts):
    rejected_df = parse_records(make_lines_df(spark, texts)).filter(is_rejected())
    return (
        with_validation_errors(rejected_df.select("line_id", "line_text"))
        .select("line_id", inline("faults"))
        .collect()
    )


def assert_faults_match_reference(actual, line_rows):
    expected = [
        (row["line_id"], *fault)
        for row in line_rows
        for fault in plain.faults(row["raw_line"])
    ]
    assert expected and sorted(row[:4] for row in actual) == sorted(expected)
    assert all(
        row.message and (row.fault != "malformed" or "character" in row.message)
        for row in actual
    )


def test_reports_all_errors_except_those_nested_in_wrong_type_values(spark):
    text = """{"data": {"natures_of_control": ["a", null, [1]], "address": [{"premises": 1}], "name": null,
        "date_of_birth": {"month": 7.0, "year": 2147483647}, "ceased_on": "2023-02-30", "notified_on": 2016}}"""
    assert {
        row.path: (row.fault, row.found_type) for row in collect_faults(spark, [text])
    } == {
        "$.company_number": ("missing_required", "absent"),
        "$.data.natures_of_control[1]": ("wrong_type", "null"),
        "$.data.natures_of_control[2]": ("wrong_type", "array"),
        "$.data.address": ("wrong_type", "array"),
        "$.data.date_of_birth.month": ("wrong_type", "number"),
        "$.data.ceased_on": ("bad_date", "string"),
        "$.data.notified_on": ("wrong_type", "number"),
    }


def test_rejected_line_errors_match_python_reference(spark, data_dir):
    actual = diagnose_rejected_lines(spark, data_dir).collect()
    assert_faults_match_reference(actual, read_table_rows(data_dir, "snapshot_lines"))


@settings(max_examples=2)
@given(st.lists(damaged_lines(), min_size=300, max_size=300))
def test_corrupted_line_errors_match_python_reference(spark, corrupted_lines):
    texts = [
        *corrupted_lines,
        *(entry.split(" ", 1)[1] for entry in VALIDATION_CASES.strip().splitlines()),
    ]
    assert_faults_match_reference(collect_faults(spark, texts), make_line_rows(texts))


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ('{"a":1}{"a":2}', "Extra data at character 8"),
        ('{"a":"b', "Unterminated string starting at character 6"),
        (
            '{"a":{"b":"}"},"b":1,"\\u0061":2}',
            'The key "\\u0061" is repeated at character 22',
        ),
        ('{"NaN":-Infinity}', "-Infinity at character 8 is no JSON number"),
    ],
)
def test_syntax_error_message_includes_position(text, message):
    assert describe_syntax_error(text) == message


def test_rerun_on_corrected_lines_clears_errors(spark, tmp_path):
    (error_row,) = diagnose_lines(
        make_lines_df(spark, [" [] "]), str(tmp_path)
    ).collect()
    assert (
        error_row.feed_id,
        error_row.shard,
        error_row.line_no,
        error_row.line_text,
    ) == (1, 1, 1, "[]")
    assert diagnose_lines(make_lines_df(spark, [line()]), str(tmp_path)).isEmpty()
