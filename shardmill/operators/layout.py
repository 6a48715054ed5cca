"""Regex fast path for lines in the publisher's standard layout.

Nearly every line is compact JSON with sorted keys, known fields and no escapes. A single regex, generated from the
record schema, validates the syntax and types of such a line and extracts its values, several times faster than
parsing it and checking each field. The regex never rejects a line: anything unmatched falls back to the full parser.
"""

import json
import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import nullif, regexp_replace, split
from pyspark.sql.types import ArrayType, DataType, StructType

from shardmill.schema import FieldPath

# JSON forbids unescaped control characters, so this separator cannot appear in a value.
_SEPARATOR = "\x01"

# Empty strings fall back to the full parser, so that an empty capture always means a missing value.
_TEXT_PATTERN = r'[^"\\\x00-\x1f]++'
_CAPTURE_PATTERNS = {
    "string": f'"({_TEXT_PATTERN})"',
    "date": f'"({_TEXT_PATTERN})"',
    "boolean": "(true|false)",
    "int": "(0|[1-9][0-9]{0,8})",
    "bigint": "(0|[1-9][0-9]{0,17})",
    "array<string>": rf'(\[(?:"{_TEXT_PATTERN}"(?:,"{_TEXT_PATTERN}")*+)?+\])',
}
_NEVER_MATCH_PATTERN = "(?!)"


class RecordLayout(NamedTuple):
    pattern: str
    paths: list[FieldPath]

    def capture(self, text: Column) -> Column:
        """Extract the text at each of `paths` into an array for `value` to read; null if the line does not match."""
        replacement = _SEPARATOR.join(
            f"${group}" for group in range(1, len(self.paths) + 1)
        )
        return split(
            nullif(regexp_replace(text, rf"\A{self.pattern}\z", replacement), text),
            _SEPARATOR,
        )

    def value(self, captures_column: str, path: FieldPath, data_type: DataType) -> str:
        """Build SQL for the value at `path`, which is null if the field is missing or the line does not match."""
        if path not in self.paths:
            return "NULL"
        capture_sql = f"nullif({captures_column}[{self.paths.index(path)}], '')"
        if isinstance(data_type, ArrayType):
            return f"""regexp_extract_all({capture_sql}, '"([^"]+)"')"""
        return f"CAST({capture_sql} AS {data_type.simpleString()})"


def build_record_layout(schema: StructType, ignored_schema: StructType) -> RecordLayout:
    """Build a layout that captures the fields of `schema` and allows, but skips, extra fields from `ignored_schema`."""
    paths: list[FieldPath] = []
    return RecordLayout(_build_object_pattern(schema, ignored_schema, (), paths), paths)


def _build_object_pattern(
    schema: StructType,
    ignored_schema: StructType,
    parent: FieldPath,
    paths: list[FieldPath],
) -> str:
    """Build the regex for a JSON object, appending each captured field's path to `paths` in capture group order."""
    field_patterns = []
    for name in sorted({*schema.names, *ignored_schema.names}):
        ignored_type = (
            ignored_schema[name].dataType if name in ignored_schema.names else None
        )
        if name not in schema.names:
            value = _build_skip_pattern(ignored_type)
        elif isinstance(data_type := schema[name].dataType, StructType):
            value = _build_object_pattern(
                data_type,
                ignored_type if isinstance(ignored_type, StructType) else StructType(),
                (*parent, name),
                paths,
            )
        elif (
            value := _CAPTURE_PATTERNS.get(
                data_type.simpleString(), _NEVER_MATCH_PATTERN
            )
        ) != _NEVER_MATCH_PATTERN:
            paths.append((*parent, name))
        key = re.escape(json.dumps(name))
        delimiter = r'(?:,(?=")|(?=\}))'
        is_required = name in schema.names and not schema[name].nullable
        field_patterns.append(
            f"{key}:{value}{delimiter}"
            if is_required
            else f"(?:{key}:(?:{value}|null){delimiter})?+"
        )
    return r"\{" + "".join(field_patterns) + r"\}"


def _build_skip_pattern(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return _build_object_pattern(StructType(), data_type, (), [])
    if isinstance(data_type, ArrayType):
        element = _build_skip_pattern(data_type.elementType)
        return rf"\[(?:{element}(?:,{element})*+)?+\]"
    return f'"{_TEXT_PATTERN}"'
