"""Read and parse uncompressed newline-delimited JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    from_json,
    raise_error,
    validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    StringType,
    StructField,
    StructType,
)

from shardmill.functions.json_limits import stringify_deep_values
from shardmill.functions.json_text import (
    STRICT_JSON_OPTIONS,
    is_json_object,
    quote_doubles,
)
from shardmill.operators.discovery import discover_schema
from shardmill.operators.records import drop_blank_lines
from shardmill.operators.reshape import (
    WIDE_SCHEMA_THRESHOLD,
    with_columns_evaluated_once,
)
from shardmill.schema import FieldPath, leaf_fields, map_leaves, quoted, walk_fields

RECORD = "_record"

_CORRUPT_RECORD_COLUMN = "__misfit"
_CORRUPT_RECORD_OPTIONS = STRICT_JSON_OPTIONS | {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN
}


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as `file_name` and `raw_line`. Lines are split on LF only, and invalid UTF-8 fails the job."""
    lines = spark.read.text(path, lineSep="\n")
    return lines.select(
        col("_metadata.file_name"), validate_utf8("value").alias("raw_line")
    )


def enforce_parser_limits(lines: DataFrame) -> DataFrame:
    """Rewrite `line_text` in the rare case that valid JSON exceeds Spark's key length or nesting depth limits."""
    return lines.withColumn("line_text", stringify_deep_values("line_text"))


def with_record(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse the JSON object in `line_text` into the struct column `RECORD` and drop `line_text`.

    String fields accept any value and preserve a number's original digits. A single value where an array is expected
    becomes a one-element array. Other type mismatches become null. JSON keys are case-sensitive but Spark column names
    are not, so if both `name` and `Name` occur, the latter is renamed to `Name_2`.
    """
    read_schema = map_leaves(
        schema, lambda leaf: StringType() if isinstance(leaf, FractionalType) else leaf
    )
    target_schema = _disambiguate_field_names(schema, {})
    corrupt_field = StructField(_CORRUPT_RECORD_COLUMN, StringType())
    primary = from_json(
        "line_text", StructType([*read_schema, corrupt_field]), _CORRUPT_RECORD_OPTIONS
    )
    # Only lines with a type mismatch are parsed again, with array types replaced by their element types.
    fallback = from_json(
        "line_text", _unwrap_array_type(read_schema), STRICT_JSON_OPTIONS
    ).try_cast(_unwrap_array_type(target_schema))
    merged_sql = _scalar_fallback_sql(target_schema)
    if len(leaf_fields(schema)) > WIDE_SCHEMA_THRESHOLD:
        merged_sql = f"transform(array({RECORD}), {RECORD} -> {merged_sql})[0]"
    parsed = (
        lines.withColumn("line_text", quote_doubles("line_text"))
        .withColumn(
            RECORD, primary.try_cast(StructType([*target_schema, corrupt_field]))
        )
        .withColumn(
            "_single", when(col(RECORD)[_CORRUPT_RECORD_COLUMN].isNotNull(), fallback)
        )
        .withColumn(RECORD, expr(merged_sql))
    )
    return with_columns_evaluated_once(parsed.drop("line_text", "_single"), RECORD)


def nested_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Replace `line_text` with the top-level fields of its JSON object, as parsed by `with_record`."""
    return with_record(lines, schema).select(
        *lines.drop("line_text").columns, f"{RECORD}.*"
    )


def _scalar_fallback_sql(data_type: DataType, path: FieldPath = ()) -> str:
    """Build SQL for the record's value at `path`, filling null arrays from the scalar fallback parse."""
    value = quoted(RECORD, *path)
    fallback = quoted("_single", *path)
    if isinstance(data_type, ArrayType):
        return f"coalesce({value}, if({fallback} IS NULL, NULL, array({fallback})))"
    leaves = leaf_fields(data_type) if isinstance(data_type, StructType) else []
    if path and not any(isinstance(leaf.dataType, ArrayType) for _, leaf in leaves):
        return value
    fields = (
        f"{_scalar_fallback_sql(f.dataType, (*path, f.name))} AS {quoted(f.name)}"
        for f in data_type
    )
    return f"if({value} IS NULL, NULL, struct({', '.join(fields)}))"


def _unwrap_array_type(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _unwrap_array_type(field.dataType))
                for field in data_type
            ]
        )
    return data_type.elementType if isinstance(data_type, ArrayType) else data_type


def _disambiguate_field_names(
    data_type: DataType, aliases: dict[str, dict[str, str]]
) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_disambiguate_field_names(data_type.elementType, {}))
    if not isinstance(data_type, StructType):
        return data_type
    # Process lowercase variants first so the publisher's standard fields keep their names.
    for name in sorted(
        {field.name for _, field in walk_fields(data_type)}, reverse=True
    ):
        case_variants = aliases.setdefault(name.lower(), {})
        case_variants.setdefault(
            name, f"{name}_{len(case_variants) + 1}" if case_variants else name
        )
    names = (aliases[name.lower()][name] for name in data_type.names)
    types = (_disambiguate_field_names(field.dataType, aliases) for field in data_type)
    return StructType(list(map(StructField, names, types)))


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read nested records using `schema`, or infer the schema from all lines. A malformed line fails the job."""
    lines = drop_blank_lines(read_text_lines(spark, path))
    error = raise_error(
        format_string(
            "%s holds a line that is no JSON object: %s", "file_name", "line_text"
        )
    )
    validated_text = when(is_json_object("line_text"), col("line_text")).otherwise(
        error
    )
    valid_lines = enforce_parser_limits(lines.select(validated_text.alias("line_text")))
    return nested_records(
        valid_lines, discover_schema(valid_lines) if schema is None else schema
    )
