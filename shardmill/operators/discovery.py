"""Schema discovery for JSON lines. Every line is scanned, so even a field that occurs only once is found.

Spark first deduplicates the lines by shape; only the distinct shapes are traversed in Python.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, count, inline
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from shardmill.functions.json_text import extract_json_shape

SCALAR_TYPES = ("boolean", "bigint", "double", "string")

# The path of keys to a value. None denotes an array element.
KeyPath = tuple[str | None, ...]

# Spark cannot plan arbitrarily deep types. Values at this depth are kept as raw JSON strings.
_MAX_TYPED_DEPTH = 24
_SHAPE_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[\[\]{}]|[^\s"\[\]{},:]++')
_STRING_LIST_TYPE = pa.list_(pa.string())
_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    float: "double",
    type(None): "null",
}


def discover_field_paths(
    lines: DataFrame, by: Sequence[str], enter_lists: bool
) -> DataFrame:
    """List the fields in `line_text`, which must contain JSON objects. Returns one row per group, shape and path.

    `path` is dot-separated and marks arrays with `[]`, `json_types` lists the types observed at that path, and `lines`
    counts the group's lines with that shape.
    """
    paths = _apply_shape_udf(
        lambda shape: _collect_types_by_path(shape, enter_lists),
        path=pa.string(),
        json_types=_STRING_LIST_TYPE,
    )
    return _count_shapes(lines, by).select(*by, "lines", inline(paths))


def discover_schema(lines: DataFrame, declared: StructType | None = None) -> StructType:
    """Infer a schema covering every field of the JSON objects in `line_text`. Only distinct fields are collected.

    Fields in `declared` keep their type, except that a scalar is promoted to an array of that type if any line has an
    array there. They are included even if absent from the data, unless they have moved to another object. For other
    fields, type conflicts resolve as array over object, object over scalar, and string over numeric and boolean.
    """
    typed_keys = _apply_shape_udf(
        lambda shape: list(set(_walk_shape(shape, True, _MAX_TYPED_DEPTH))),
        keys=_STRING_LIST_TYPE,
        type=pa.string(),
    )
    fields = _count_shapes(lines, by=[]).select(inline(typed_keys)).distinct().collect()
    observed = [(tuple(keys), json_type) for keys, json_type in fields]
    paths_outside_arrays = {keys for keys, _ in observed if None not in keys}
    leaf_names = {
        keys[-1]
        for keys in paths_outside_arrays - {keys[:-1] for keys in paths_outside_arrays}
    }
    return _infer_struct_type(
        observed,
        _drop_moved_fields(declared or StructType(), paths_outside_arrays, leaf_names),
    )


def _count_shapes(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    shapes = lines.groupBy(*by, extract_json_shape("line_text").alias("shape")).agg(
        count("*").alias("lines")
    )
    # Shapes compress so well that size-based partition coalescing would otherwise put them all in one task.
    return shapes.repartition(lines.sparkSession.sparkContext.defaultParallelism)


def _apply_shape_udf(
    func: Callable[[str], list[tuple]], **fields: pa.DataType
) -> Column:
    """Apply `func` to the `shape` column in an Arrow UDF that returns an array of structs with the given fields."""
    result_type = pa.list_(pa.struct(fields))

    @arrow_udf(from_arrow_type(result_type))
    def describe_shapes(shapes: pa.Array) -> pa.Array:
        encoded = shapes.dictionary_encode()
        return pa.array(map(func, encoded.dictionary.to_pylist()), result_type).take(
            encoded.indices
        )

    return describe_shapes("shape")


def _infer_type_name(value: Any) -> str:
    return _TYPE_NAMES.get(type(value)) or (
        "bigint" if -(2**63) <= value < 2**63 else "double"
    )


def _parse_shape(shape: str) -> Any:
    """Parse a shape, falling back to an iterative parser if `json.loads` hits the recursion limit."""
    with suppress(RecursionError):
        return json.loads(shape)
    stack: list[list] = [[]]
    for token in _SHAPE_TOKEN_PATTERN.findall(shape):
        if token in ("[", "{"):
            stack.append([])
        elif token in ("]", "}"):
            items = stack.pop()
            stack[-1].append(
                items
                if token == "]"
                else dict(zip(items[::2], items[1::2], strict=True))
            )
        else:
            stack[-1].append(json.loads(token))
    return stack[0][0]


def _walk_shape(
    shape: str, enter_lists: bool, max_depth: float = math.inf
) -> Iterator[tuple[KeyPath, str]]:
    stack: list[tuple[KeyPath, Any]] = [((), _parse_shape(shape))]
    while stack:
        keys, value = stack.pop()
        if len(keys) >= max_depth:
            value = ""
        if keys:
            yield keys, _infer_type_name(value)
        if isinstance(value, dict):
            # A JSON escape can put an unpaired surrogate in a key, which Arrow rejects and Spark reads as "?".
            stack.extend(
                ((*keys, key.encode(errors="replace").decode()), child)
                for key, child in value.items()
            )
        elif isinstance(value, list) and enter_lists:
            stack.extend(((*keys, None), element) for element in value)


def _collect_types_by_path(
    shape: str, enter_lists: bool
) -> list[tuple[str, list[str]]]:
    types_by_path = defaultdict(set)
    for keys, json_type in _walk_shape(shape, enter_lists):
        types_by_path[
            "".join("[]" if key is None else f".{key}" for key in keys)[1:]
        ].add(json_type)
    return [(path, sorted(json_types)) for path, json_types in types_by_path.items()]


def _drop_moved_fields(
    declared: StructType,
    observed_paths: set[KeyPath],
    leaf_names: set[str],
    parent: KeyPath = (),
) -> StructType:
    """Drop declared leaf fields that were observed only as leaves at other paths, and any structs left empty."""
    pruned_schema = StructType()
    for field in declared:
        keys = (*parent, field.name)
        if not isinstance(field.dataType, StructType):
            if keys in observed_paths or field.name not in leaf_names:
                pruned_schema.add(field)
        elif nested_schema := _drop_moved_fields(
            field.dataType, observed_paths, leaf_names, keys
        ):
            pruned_schema.add(field.name, nested_schema)
    return pruned_schema


def _infer_struct_type(
    observed: Iterable[tuple[KeyPath, str]], declared: StructType
) -> StructType:
    """Infer an object's struct type from its `observed` fields, whose paths are relative to that object."""
    children = defaultdict(list)
    for keys, json_type in observed:
        if keys and keys[0] is not None:
            children[keys[0]].append((keys[1:], json_type))
    known_types = {field.name: field.dataType for field in declared}
    types = {
        name: _infer_data_type(children[name], known_types.get(name))
        for name in [*known_types, *sorted(children)]
    }
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _infer_element_type(
    observed: list[tuple[KeyPath, str]], declared: DataType | None
) -> DataType:
    """Infer a type covering both an array's elements and any non-array values observed at the same path."""
    if declared is not None and not isinstance(declared, StructType | ArrayType):
        return declared
    elements = [
        (keys[1:], json_type) for keys, json_type in observed if keys[:1] == (None,)
    ]
    non_arrays = [
        (keys, json_type)
        for keys, json_type in observed
        if keys[:1] != (None,) and (keys or json_type != "array")
    ]
    return _infer_data_type(elements + non_arrays, declared)


def _infer_data_type(
    observed: list[tuple[KeyPath, str]], declared: DataType | None
) -> DataType:
    json_types = {json_type for keys, json_type in observed if not keys} - {"null"}
    if isinstance(declared, ArrayType) or (
        "array" in json_types and not isinstance(declared, StructType)
    ):
        return ArrayType(
            _infer_element_type(
                observed,
                declared.elementType if isinstance(declared, ArrayType) else declared,
            )
        )
    if isinstance(declared, StructType) or (
        declared is None and any(keys for keys, _ in observed)
    ):
        return _infer_struct_type(observed, declared or StructType())
    if declared is not None:
        return declared
    if json_types == {"boolean"}:
        return BooleanType()
    if json_types == {"bigint"}:
        return LongType()
    return (
        DoubleType()
        if json_types and json_types <= {"bigint", "double"}
        else StringType()
    )
