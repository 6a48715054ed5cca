"""Pure-Python reference implementation of the per-line and per-archive ingest rules, used to verify the Spark jobs."""

import io
import json
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date
from itertools import product
from typing import Any

from pyspark.sql.types import DataType, StructType

from shardmill.schema import (
    COLUMN_NAMES,
    CURATED_COLUMNS,
    DATE_FIELDS,
    STRICT_RECORD,
    leaf_fields,
)

_SURROUNDING_WHITESPACE = re.compile(r"\A[^\S\x1c-\x1f]+|[^\S\x1c-\x1f]+\Z")
_DEFAULTS = {
    "string": "No data provided",
    "date": date(1970, 1, 1),
    "int": 0,
    "boolean": False,
}
_JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


class ParseError(Exception):
    pass


def trimmed(text: str) -> str:
    return _SURROUNDING_WHITESPACE.sub("", text)


def as_date(value: Any) -> date | None:
    try:
        return date(
            *map(
                int, re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", value, re.ASCII).groups()
            )
        )
    except (TypeError, AttributeError, ValueError):
        return None


def _reject_json_constant(constant: str) -> None:
    raise ValueError(constant)


def _reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    if len(dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return dict(pairs)


def _matches_type(value: Any, data_type: DataType) -> bool:
    if value is None:
        return True
    if isinstance(data_type, StructType):
        return type(value) is dict and all(
            _matches_type(value.get(field.name), field.dataType) for field in data_type
        )
    return {
        "array<string>": type(value) is list
        and all(type(element) is str for element in value),
        "int": type(value) is int and -(2**31) <= value < 2**31,
        "boolean": type(value) is bool,
    }.get(data_type.simpleString(), type(value) is str)


def _iter_schema_values(document: dict[str, Any]) -> Iterator[tuple[str, str, Any]]:
    for path, field in leaf_fields(STRICT_RECORD):
        value = document
        for key in path:
            value = (value or {}).get(key)
        yield COLUMN_NAMES.get(
            field.name, field.name
        ), field.dataType.simpleString(), value


def verdict(text: str) -> str:
    if not trimmed(text):
        return "blank"
    try:
        document = json.loads(
            trimmed(text),
            object_pairs_hook=_reject_duplicate_keys,
            parse_constant=_reject_json_constant,
        )
    except ValueError:
        return "malformed"
    if document is None or not _matches_type(document, STRICT_RECORD):
        return "wrong_type"
    if document.get("company_number") is None or document.get("data") is None:
        return "missing_required"
    dates = [
        value
        for _, type_name, value in _iter_schema_values(document)
        if type_name == "date" and value is not None
    ]
    return "valid" if all(map(as_date, dates)) else "bad_date"


def faults(text: str) -> list[tuple[str, str, str | None]]:
    """Return the JSON path, error code and actual type for each validation error in a line."""
    if verdict(text) in ("blank", "valid"):
        return []
    if verdict(text) == "malformed":
        return [("$", "malformed", None)]
    return list(_iter_faults("$", json.loads(trimmed(text)), STRICT_RECORD))


def _iter_faults(
    path: str, value: Any, data_type: DataType
) -> Iterator[tuple[str, str, str]]:
    if isinstance(data_type, StructType) and type(value) is dict:
        for field in data_type:
            if value.get(field.name) is not None:
                yield from _iter_faults(
                    f"{path}.{field.name}", value[field.name], field.dataType
                )
            elif not field.nullable:
                yield f"{path}.{field.name}", "missing_required", (
                    "null" if field.name in value else "absent"
                )
    elif data_type.typeName() == "array" and type(value) is list:
        for index, element in enumerate(value):
            yield from _iter_faults(f"{path}[{index}]", element, data_type.elementType)
    elif value is None or not _matches_type(value, data_type):
        yield path, "wrong_type", _JSON_TYPES.get(type(value), "null")
    elif data_type.typeName() == "date" and not as_date(value):
        yield path, "bad_date", "string"


def build_curated_row(text: str) -> dict[str, Any]:
    return {
        name: (
            _DEFAULTS[type_name]
            if value is None
            else as_date(value) if type_name == "date" else value
        )
        for name, type_name, value in _iter_schema_values(json.loads(trimmed(text)))
        if name in CURATED_COLUMNS
    }


def open_zip(content: bytes | None) -> zipfile.ZipFile:
    if content is None:
        raise ParseError("no_answer")
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile as error:
        raise ParseError("not_zip") from error


def member_lines(content: bytes | None, name: str | None = None) -> list[str]:
    """Return the lines of the named ZIP member, defaulting to the first member."""
    archive = open_zip(content)
    if not archive.namelist():
        raise ParseError("no_member")
    try:
        *lines, last_line = re.split(
            r"\r?\n", archive.read(name or archive.infolist()[0]).decode()
        )
    except KeyError as error:
        raise ParseError("named_missing") from error
    except (zipfile.BadZipFile, zlib.error) as error:
        raise ParseError("damaged") from error
    except UnicodeDecodeError as error:
        raise ParseError("not_utf8") from error
    return [*lines, last_line] if last_line else lines


def named_documents(archive: dict[str, Any]) -> list[dict[str, Any]]:
    """Return the archive's JSON objects, or raise ParseError if the exploded ingest would reject the archive."""
    lines = member_lines(
        archive["content"], archive["file_name"].replace(".zip", ".txt")
    )
    try:
        documents = [
            json.loads(text, parse_constant=_reject_json_constant)
            for text in map(trimmed, lines)
            if text
        ]
    except ValueError as error:
        raise ParseError("malformed_line") from error
    if not all(type(document) is dict for document in documents):
        raise ParseError("malformed_line")
    return documents


def _flatten_document(document: dict[str, Any]) -> dict[str, Any]:
    leaves = {}
    for key, value in document.items():
        leaves |= _flatten_document(value) if type(value) is dict else {key: value}
    return leaves


def _int_or_none(value: Any, bits: int) -> int | None:
    if type(value) is str and re.fullmatch(r"[+-]?[0-9]+", value):
        value = int(value)
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def explode_document(document: dict[str, Any]) -> list[dict[str, Any]]:
    flattened = _flatten_document(document)
    row = {
        name: str(value) if type(value) is int else value
        for name, value in flattened.items()
    }
    row |= {name: as_date(flattened.get(name)) for name in DATE_FIELDS}
    row |= {
        "birth_month": _int_or_none(flattened.get("month"), 8),
        "birth_year": _int_or_none(flattened.get("year"), 16),
        "birth_year_8bit": _int_or_none(flattened.get("year"), 8),
        "record_count": _int_or_none(flattened.get("record_count"), 64),
    }
    array_fields = {
        name: value or [None]
        for name, value in flattened.items()
        if type(value) is list
    }
    return [
        row | dict(zip(array_fields, elements, strict=True))
        for elements in product(*array_fields.values())
    ]


def iter_leaf_values(value: Any, path: str = "") -> Iterator[tuple[str, Any]]:
    if type(value) is dict:
        for key, child in value.items():
            yield from iter_leaf_values(child, f"{path}.{key}" if path else key)
    elif type(value) is list:
        for element in value:
            yield from iter_leaf_values(element, f"{path}[]")
    elif value is not None:
        yield path, value
