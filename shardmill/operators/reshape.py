"""Reshape nested DataFrames of any schema. All transformations run in the JVM without a shuffle."""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer, posexplode
from pyspark.sql.types import ArrayType, StructType

from shardmill.schema import FieldPath, leaf_fields, quoted

# Catalyst's nested field pruning takes quadratic time. Above this many fields, read them inside a lambda to bypass it.
WIDE_SCHEMA_THRESHOLD = 500


class ColumnNameCollisionError(ValueError):
    """Raised when two fields map to the same column name."""


def with_columns_evaluated_once(df: DataFrame, *columns: str) -> DataFrame:
    """Evaluate expensive columns once per row, however often they are used downstream. The columns move to the end.

    Catalyst inlines an expression into every filter that references it, but a generator is an optimization barrier.
    """
    other_columns = (quoted(name) for name in df.columns if name not in columns)
    return df.selectExpr(
        *other_columns, f"inline(array(struct({', '.join(map(quoted, columns))})))"
    )


def project_paths(df: DataFrame, paths: Mapping[str, Sequence[str]]) -> DataFrame:
    """Select nested fields under new names, in the mapping's order. A null struct yields null for all its fields."""
    fields = [f"{quoted(*path)} AS {quoted(name)}" for name, path in paths.items()]
    if len(fields) <= WIDE_SCHEMA_THRESHOLD:
        return df.selectExpr(*fields)
    return df.selectExpr(
        f"inline(transform(array(struct(*)), row -> struct(row.{', row.'.join(fields)})))"
    )


def flatten_structs(
    df: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Recursively flatten structs into their leaf fields, preserving column order. Arrays are left as they are.

    Each column takes its leaf field's name, or its entry in `aliases`. Duplicate names raise
    `ColumnNameCollisionError`. Names are compared case-insensitively, as in Spark.
    """
    check_name_collisions(df.schema, aliases or {})
    return project_paths(df, resolve_leaf_columns(df.schema, aliases or {}))


def check_name_collisions(schema: StructType, aliases: Mapping[str, str]) -> None:
    paths_by_name = defaultdict(list)
    for path, field in leaf_fields(schema):
        paths_by_name[aliases.get(field.name, field.name).lower()].append(
            ".".join(path)
        )
    collisions = [
        " and ".join(paths) for paths in paths_by_name.values() if len(paths) > 1
    ]
    if collisions:
        raise ColumnNameCollisionError(
            f"Fields share a leaf name: {'; '.join(collisions)}"
        )


def resolve_leaf_columns(
    schema: StructType,
    aliases: Mapping[str, str],
    reserved: Collection[str] = (),
    preferred: Collection[FieldPath] = (),
) -> dict[str, FieldPath]:
    """Assign each leaf field a unique column name: its own name or alias, falling back to its full path on collision.

    `reserved` names are never assigned. On a collision, a `preferred` field keeps the name, or else the least nested.
    """
    paths = [path for path, _ in leaf_fields(schema)]
    leaf_names = {path: aliases.get(path[-1], path[-1]) for path in paths}
    path_by_name = dict.fromkeys(name.lower() for name in reserved)
    for path in sorted(paths, key=lambda path: (path not in preferred, len(path))):
        path_by_name.setdefault(leaf_names[path].lower(), path)
    columns = {}
    for path in paths:
        name = (
            leaf_names[path]
            if path_by_name[leaf_names[path].lower()] == path
            else "_".join(path)
        )
        while path_by_name.setdefault(name.lower(), path) != path:
            name = f"record_{name}"
        columns[name] = path
    return columns


def get_array_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, ArrayType)]


def explode_arrays(df: DataFrame) -> DataFrame:
    """Explode all array columns into one row per combination of elements. A null or empty array yields one null."""
    for name in get_array_columns(df):
        df = df.withColumn(name, explode_outer(quoted(name)))
    return df


def flatten_and_explode(df: DataFrame) -> DataFrame:
    """Flatten structs, then explode arrays once. Elements that are themselves structs or arrays stay nested."""
    return explode_arrays(flatten_structs(df))


def split_array_tables(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Split a flat DataFrame into a parent table without arrays and one child table per array column.

    Each child table holds `keys`, a 1-based `position` and `element`.
    """
    array_columns = get_array_columns(df)
    child_tables = {
        name: df.select(
            *keys, posexplode(quoted(name)).alias("position", "element")
        ).withColumn("position", col("position") + 1)
        for name in array_columns
    }
    return df.drop(*array_columns), child_tables
