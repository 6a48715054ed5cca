"""Report every validation error in a rejected line with a human-readable message.

The strict reader stops at a line's first error. This second pass is intended for the few lines it rejects.
"""

import json
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    StringType,
    StructField,
    StructType,
)

from shardmill.functions.dates import try_parse_date_sql
from shardmill.operators.records import with_parsed_document
from shardmill.operators.reshape import with_columns_evaluated_once
from shardmill.schema import STRICT_RECORD, walk_fields

# Maps each Spark type to its expected JSON type and the description used in error messages.
_EXPECTED_TYPES = {
    "string": ("string", "a string"),
    "date": ("string", "a date in a string"),
    "boolean": ("boolean", "true or false"),
    "integer": ("number", "a 32-bit integer without fraction or exponent"),
    "long": ("number", "a 64-bit integer without fraction or exponent"),
    "array": ("array", "a list"),
    "struct": ("object", "an object"),
}
_JSON_TOKEN_PATTERN = re.compile(
    r'(?P<string>"(?:[^"\\]++|\\.)*+")(?P<colon>\s*+:)?|(?P<constant>NaN|-?Infinity)|[{}]'
)


def with_validation_errors(
    rejects: DataFrame, schema: StructType = STRICT_RECORD
) -> DataFrame:
    """Add a `faults` array with the `path`, `fault`, `found_type` and `message` of every error in `line_text`.

    Error codes match the strict reader's verdicts. Paths look like `$.data.natures_of_control[0]`. Errors nested
    inside a malformed line or a value of the wrong type are not reported.
    """
    is_malformed = col("document").isNull()
    # Spark's parser detects malformed JSON but does not report the error position.
    syntax_error_udf = arrow_udf(_describe_syntax_errors, StringType())
    parsed = with_parsed_document(rejects, col("line_text"))
    annotated = parsed.withColumn(
        "_syntax_error", syntax_error_udf(when(is_malformed, col("line_text")))
    )

    syntax_error = _error_struct_sql(
        "'$'", "malformed", "CAST(NULL AS string)", "_syntax_error"
    )
    checks = [_validate_values_sql("array(document)", "'$'", schema, "false", "true")]
    checks += [
        check
        for path, field in walk_fields(schema)
        for check in _build_field_checks(path, field)
    ]
    errors_sql = f"if(document IS NULL, array({syntax_error}), filter(concat({', '.join(checks)}), f -> f IS NOT NULL))"
    return with_columns_evaluated_once(
        annotated.withColumn("faults", expr(errors_sql)).drop(
            "document", "_syntax_error"
        ),
        "faults",
    )


def describe_syntax_error(text: str) -> str:
    """Describe why `text` is not a single strict JSON value, including the 1-based character position."""
    try:
        json.JSONDecoder(parse_int=str).decode(text)
        return (
            _find_strict_json_error(text)
            or "The value at character 1 is too large to read"
        )
    except json.JSONDecodeError as error:
        return f"{error.msg.removesuffix(' at')} at character {error.pos + 1}"
    except RecursionError:
        return "The value at character 1 is malformed, and nested too deeply to say where in it"


def _describe_syntax_errors(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and describe_syntax_error(text) for text in texts.to_pylist()],
        pa.string(),
    )


def _find_strict_json_error(text: str) -> str | None:
    """Describe the first duplicate key or non-finite number, if any. Python's JSON parser accepts both."""
    keys_stack: list[set[str]] = []
    for match in _JSON_TOKEN_PATTERN.finditer(text):
        if match["constant"]:
            return f"{match[0]} at character {match.start() + 1} is no JSON number"
        if match[0] == "{":
            keys_stack.append(set())
        elif match[0] == "}":
            keys_stack.pop()
        elif match["colon"]:
            key = json.loads(match["string"])
            if key in keys_stack[-1]:
                return f"The key {match['string']} is repeated at character {match.start() + 1}"
            keys_stack[-1].add(key)
    return None


def _build_field_checks(path: Sequence[str], field: StructField) -> list[str]:
    path_sql = repr(".".join(["$", *path]))
    is_required = (
        "false"
        if field.nullable
        else f"{_json_type_sql(_value_at_path_sql(path[:-1]))} = 'object'"
    )
    checks = [
        _validate_values_sql(
            f"array({_value_at_path_sql(path)})",
            path_sql,
            field.dataType,
            is_required,
            "false",
        )
    ]
    if isinstance(field.dataType, ArrayType):
        elements = f"coalesce({_value_at_path_sql(path, 'array<variant>')}, array())"
        checks.append(
            _validate_values_sql(
                elements,
                f"{path_sql} || '[' || n || ']'",
                field.dataType.elementType,
                "false",
                "true",
            )
        )
    return checks


def _validate_values_sql(
    values: str,
    path: str,
    data_type: DataType,
    is_required: str,
    null_is_type_error: str,
) -> str:
    """Build SQL that maps each variant in the `values` array to an error or null. `path` may use the index `n`."""
    json_type, type_description = _EXPECTED_TYPES[data_type.typeName()]
    type_matches = f"it.found = '{json_type}'"
    if json_type == "number":
        in_range = f"try_cast(it.value AS {data_type.simpleString()}) IS NOT NULL"
        type_matches = f"schema_of_variant(it.value) = 'BIGINT' AND {in_range}"
    missing_error = _error_struct_sql(
        path,
        "missing_required",
        "it.found",
        "'The field is required, but is ' || it.found",
    )
    actual = "if(it.found IN ('object', 'array'), 'an ' || it.found, coalesce(to_json(it.value), 'null'))"
    type_error = _error_struct_sql(
        path,
        "wrong_type",
        "it.found",
        f"'Expected {type_description}, but found ' || {actual}",
    )
    cases = f"""WHEN it.found IN ('absent', 'null') AND NOT {null_is_type_error} THEN if({is_required}, {missing_error}, NULL)
        WHEN NOT ({type_matches}) THEN {type_error}"""
    if isinstance(data_type, DateType):
        date_error = _error_struct_sql(
            path,
            "bad_date",
            "it.found",
            f"{actual} || ' is no existing day written as year-month-day'",
        )
        cases += (
            f" WHEN {try_parse_date_sql('string(it.value)')} IS NULL THEN {date_error}"
        )
    typed_values = f"transform({values}, v -> named_struct('value', v, 'found', {_json_type_sql('v')}))"
    return f"transform({typed_values}, (it, n) -> CASE {cases} END)"


def _error_struct_sql(path: str, error_code: str, found_type: str, message: str) -> str:
    return f"named_struct('path', {path}, 'fault', '{error_code}', 'found_type', {found_type}, 'message', {message})"


def _value_at_path_sql(path: Sequence[str], target_type: str = "variant") -> str:
    subscripts = "".join(f'["{name}"]' for name in path)
    return f"try_variant_get(document, '${subscripts}', '{target_type}')"


def _json_type_sql(value: str) -> str:
    return f"""element_at(
        map('', 'absent', 'VOID', 'null', 'STRING', 'string', 'BOOLEAN', 'boolean', 'ARRAY', 'array',
            'OBJECT', 'object', 'BIGINT', 'number', 'DECIMAL', 'number', 'DOUBLE', 'number'),
        regexp_extract(coalesce(schema_of_variant({value}), ''), '^[A-Z]*', 0))"""
