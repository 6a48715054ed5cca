"""Strict reader that parses JSON lines into typed records, with a validation status for every line.

`from_json` is too permissive: it coerces numbers and objects to strings, and accepts duplicate keys and trailing
text. Instead, each line is parsed into a variant, which preserves every value's JSON type, and the checks and casts
are generated from the record schema. Lines in the publisher's standard layout use the fast path in `layout`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnull,
    lit,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    StringType,
    StructType,
    VariantType,
)

from shardmill.functions.dates import try_parse_date
from shardmill.functions.json_limits import to_parser_safe_array
from shardmill.functions.text import trim_line
from shardmill.operators.layout import build_record_layout
from shardmill.operators.reshape import with_columns_evaluated_once
from shardmill.schema import (
    COLUMN_NAMES,
    PUBLISHED_RECORD,
    STRICT_RECORD,
    leaf_fields,
    map_leaves,
    quoted,
    walk_fields,
)

VALID = "valid"
BLANK = "blank"

_VALIDATION_COLUMNS = ("verdict", "faulty_field", "bad_dates", "line_text")

# Maps each supported Spark leaf type to the variant type it accepts.
_ACCEPTED_VARIANT_TYPES = {
    "string": "STRING",
    "date": "STRING",
    "boolean": "BOOLEAN",
    "int": "BIGINT",
    "bigint": "BIGINT",
}


def is_valid() -> Column:
    return col("verdict") == VALID


def is_blank() -> Column:
    return col("verdict") == BLANK


def is_rejected() -> Column:
    return ~col("verdict").isin(VALID, BLANK)


def line_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count total, blank, rejected and valid lines."""
    return [
        count("*").alias("total_lines"),
        count_if(is_blank()).alias("blank_lines"),
        count_if(is_rejected()).alias("rejected_lines"),
        count_if(is_valid()).alias("valid_lines"),
    ]


def trim_lines(lines: DataFrame) -> DataFrame:
    """Replace `raw_line` with `line_text`, stripped of leading and trailing whitespace."""
    return lines.withColumn("line_text", trim_line("raw_line")).drop("raw_line")


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Apply `trim_lines` and drop empty lines."""
    return trim_lines(lines).filter(col("line_text") != "")


def with_parsed_document(lines: DataFrame, text: Column) -> DataFrame:
    """Parse `text` into a variant column, `document`; null unless it is exactly one JSON value without duplicate keys.

    Trailing text is detected by appending a sentinel hash after the value, as in `is_json_object`.
    """
    wrapped = lines.withColumn("_json", text).withColumn(
        "document", try_parse_json(to_parser_safe_array("_json", "xxhash64(_json)"))
    )
    hash_matches = try_variant_get("document", "$[1]", "bigint") == xxhash64("_json")
    return wrapped.withColumn(
        "document", when(hash_matches, try_variant_get("document", "$[0]", "variant"))
    ).drop("_json")


def parse_records(
    lines: DataFrame,
    schema: StructType = STRICT_RECORD,
    aliases: Mapping[str, str] = COLUMN_NAMES,
) -> DataFrame:
    """Parse and validate every `raw_line` against `schema`. No line is dropped, and other columns pass through.

    Each leaf field becomes a typed column, renamed if it appears in `aliases`. Fields outside the schema are
    ignored. Four validation columns are added:

    - `verdict`: `valid`, `blank`, or the first error among `malformed`, `wrong_type`, `missing_required` and
      `bad_date`.
    - `faulty_field`: for field-level errors, the path of the first field with that error.
    - `bad_dates`: the names of the date fields that could not be parsed.
    - `line_text`: the trimmed text of a rejected line, otherwise null.
    """
    columns = {
        aliases.get(field.name, field.name): (path, field.dataType)
        for path, field in leaf_fields(schema)
    }
    date_columns = sorted(
        name
        for name, (_, data_type) in columns.items()
        if isinstance(data_type, DateType)
    )
    extracted = _read_values(trim_lines(lines), schema, list(columns))
    with_dates = extracted.withColumn(
        "_days", array(*(try_parse_date(quoted(name)) for name in date_columns))
    )

    parsed_dates = {
        name: col("_days")[index] for index, name in enumerate(date_columns)
    }
    invalid_date_names = (
        when(col(quoted(name)).isNotNull() & parsed.isNull(), name)
        for name, parsed in parsed_dates.items()
    )
    invalid_date_paths = (
        when(substring_index("bad_dates", ",", 1) == name, ".".join(columns[name][0]))
        for name in date_columns
    )
    validated = (
        with_dates.withColumns(
            parsed_dates | {"bad_dates": concat_ws(",", *invalid_date_names)}
        )
        .withColumn(
            "verdict",
            coalesce(
                "verdict", when(col("bad_dates") != "", "bad_date").otherwise(VALID)
            ),
        )
        .withColumn("faulty_field", coalesce("faulty_field", *invalid_date_paths))
        .withColumn("line_text", when(is_rejected(), col("line_text")))
    )
    return with_columns_evaluated_once(
        validated.drop("_days"), *columns, *_VALIDATION_COLUMNS
    )


def get_valid_records(lines: DataFrame) -> DataFrame:
    """Parse the lines and return the valid ones as typed records."""
    return parse_records(lines).filter(is_valid()).drop(*_VALIDATION_COLUMNS)


def rejected_lines(parsed: DataFrame, lineage_columns: Sequence[str]) -> DataFrame:
    """Return the rejected lines with their `lineage_columns`, `reason`, `faulty_field` and `line_text`."""
    return parsed.filter(is_rejected()).select(
        *lineage_columns, col("verdict").alias("reason"), "faulty_field", "line_text"
    )


def _read_values(
    lines: DataFrame, schema: StructType, columns: Sequence[str]
) -> DataFrame:
    """Extract leaf fields as `columns`, leaving dates as strings, and flag all errors except invalid dates."""
    text = col("line_text")
    layout = build_record_layout(schema, PUBLISHED_RECORD)
    string_date_schema = map_leaves(
        schema, lambda leaf: StringType() if isinstance(leaf, DateType) else leaf
    )
    captured = lines.withColumn("_captures", layout.capture(text))
    matches_layout = col("_captures").isNotNull()
    documents = with_parsed_document(captured, when(~matches_layout, text)).withColumns(
        {
            "_leaves": col("document").try_cast(
                map_leaves(schema, lambda _: VariantType())
            ),
            "_values": col("document").try_cast(string_date_schema),
        }
    )
    checks = {
        "_mistyped": _first_type_mismatch_sql(schema),
        "_missing": _first_missing_field_sql(schema),
    }
    checked = documents.withColumns(
        {name: when(~isnull("_leaves"), expr(sql)) for name, sql in checks.items()}
    )
    status = (
        when(matches_layout, None)
        .when(coalesce(text, lit("")) == "", BLANK)
        .when(col("document").isNull(), "malformed")
        .when(isnull("_leaves") | col("_mistyped").isNotNull(), "wrong_type")
        .when(col("_missing").isNotNull(), "missing_required")
    )
    value_exprs = (
        f"coalesce({layout.value('_captures', path, field.dataType)}, {quoted('_values', *path)}) AS {quoted(name)}"
        for name, (path, field) in zip(
            columns, leaf_fields(string_date_schema), strict=True
        )
    )
    validated = checked.withColumns(
        {"verdict": status, "faulty_field": coalesce("_mistyped", "_missing")}
    )
    return validated.selectExpr(
        *map(quoted, lines.columns), "verdict", "faulty_field", *value_exprs
    )


def _variant_type_sql(path: Sequence[str]) -> str:
    """Build SQL for the variant type at `path` in the document. Null and missing values both give `VOID`."""
    json_path = "".join(f'["{name}"]' for name in path)
    return f"coalesce(schema_of_variant(try_variant_get(document, '${json_path}')), 'VOID')"


def _type_mismatch_sql(value: str, data_type: DataType) -> str:
    """Build a SQL predicate that is true when a variant does not hold a JSON value of the given scalar type."""
    type_name = data_type.simpleString()
    if type_name not in _ACCEPTED_VARIANT_TYPES:
        raise TypeError(
            f"The strict reader takes fields and lists of {', '.join(_ACCEPTED_VARIANT_TYPES)}, not of {type_name}."
        )
    overflow_check = (
        f" OR try_cast({value} AS int) IS NULL" if type_name == "int" else ""
    )
    return f"(schema_of_variant({value}) != '{_ACCEPTED_VARIANT_TYPES[type_name]}'{overflow_check})"


def _first_type_mismatch_sql(schema: StructType) -> str:
    checks = []
    for path, field in walk_fields(schema):
        value = quoted("_leaves", *path)
        data_type = field.dataType
        if isinstance(data_type, StructType | ArrayType):
            condition = f"{value} IS NULL AND {_variant_type_sql(path)} != 'VOID'"
        else:
            condition = f"{value} IS NOT NULL AND NOT is_variant_null({value}) AND {_type_mismatch_sql(value, data_type)}"
        if isinstance(data_type, ArrayType):
            condition += f" OR exists({value}, element -> element IS NULL OR {_type_mismatch_sql('element', data_type.elementType)})"
        checks.append((path, condition))
    return _first_matching_path_sql(checks)


def _first_missing_field_sql(schema: StructType) -> str:
    checks = []
    for path, field in walk_fields(schema):
        if not field.nullable:
            value = quoted("_leaves", *path)
            parent = quoted("_leaves", *path[:-1])
            is_json_null = (
                "false"
                if isinstance(field.dataType, StructType | ArrayType)
                else f"is_variant_null({value})"
            )
            checks.append(
                (path, f"{parent} IS NOT NULL AND ({value} IS NULL OR {is_json_null})")
            )
    return _first_matching_path_sql(checks)


def _first_matching_path_sql(checks: Sequence[tuple[Sequence[str], str]]) -> str:
    """Build SQL that returns the dotted path for the first true condition, or null if none is true."""
    cases = " ".join(
        f"WHEN {condition} THEN {'.'.join(path)!r}" for path, condition in checks
    )
    return f"CASE {cases} END" if checks else "CAST(NULL AS string)"
