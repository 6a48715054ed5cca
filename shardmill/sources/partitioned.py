"""Date-partitioned Parquet tables. Writes overwrite only the affected partitions."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat, date_format, lit, url_encode
from pyspark.sql.types import StringType, StructField, StructType

from shardmill.functions.naming import DATE_PARTITION_FORMATS
from shardmill.operators.reshape import ColumnNameCollisionError
from shardmill.schema import PROCESSED_ZONE
from shardmill.scratch import stage
from shardmill.storage import child_names, exists

BY_DATE = ("snapshot_date",)


def write_partitions(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str] = BY_DATE,
    scope: DataFrame | None = None,
    save: Callable[[DataFrameWriter, str], None] = DataFrameWriter.parquet,
) -> None:
    """Overwrite the partitions present in `df` or listed in `scope` (date or numeric values of `partition_cols`).

    Dynamic partition overwrite only replaces partitions that receive rows. Any partition in `scope` that still has
    its old files after the write is overwritten with an empty DataFrame.
    """
    if not partition_cols:
        raise ValueError(
            "Name the columns to partition by; without any, the whole output folder would be replaced."
        )
    spark = df.sparkSession
    scope_folders = (
        _folders(scope.select(*partition_cols), path)
        if scope is not None and exists(spark, path)
        else []
    )
    old_files = {folder: child_names(spark, folder) for folder in scope_folders}
    save(
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols),
        path,
    )
    for folder, files in old_files.items():
        if files and child_names(spark, folder) == files:
            save(df.drop(*partition_cols).limit(0).write.mode("overwrite"), folder)


def _folders(scope: DataFrame, path: str) -> list[str]:
    segments = (
        concat(lit(f"/{name}="), url_encode(col(name).cast("string")))
        for name in scope.columns
    )
    return [
        path + folder
        for (folder,) in scope.dropna().distinct().select(concat(*segments)).collect()
    ]


def read_partitions(
    spark: SparkSession, path: str, schema: StructType, folders: Sequence[str] = ("",)
) -> DataFrame:
    """Read a table, or selected partition `folders`, with the given schema. Missing paths are treated as empty."""
    existing_paths = [
        f"{path}/{folder}" for folder in folders if exists(spark, f"{path}/{folder}")
    ]
    if not existing_paths:
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*existing_paths)
        .to(schema.toNullable())
    )


def write_processed(
    df: DataFrame,
    root: str,
    subpartition_cols: Sequence[str] = (),
    scope: DataFrame | None = None,
) -> None:
    """Write rows to `processed/year=YYYY/month=MM/day=DD` partitions derived from `snapshot_date`.

    With `subpartition_cols`, each day is partitioned further, and only subpartitions in `df` or `scope` are replaced.
    Columns that collide with a date partition column are rejected, because their values would be silently overwritten.
    """
    collisions = [name for name in df.columns if name.lower() in DATE_PARTITION_FORMATS]
    if collisions:
        raise ColumnNameCollisionError(
            f"Rename {', '.join(collisions)}: the zone's folders are called {', '.join(DATE_PARTITION_FORMATS)}."
        )
    date_cols = {
        name: date_format("snapshot_date", pattern)
        for name, pattern in DATE_PARTITION_FORMATS.items()
    }
    partition_scope = None if scope is None else scope.withColumns(date_cols)
    write_partitions(
        df.withColumns(date_cols),
        f"{root}/{PROCESSED_ZONE}",
        [*DATE_PARTITION_FORMATS, *subpartition_cols],
        partition_scope,
    )


def read_processed(
    spark: SparkSession,
    root: str,
    schema: StructType | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Read the processed zone, with the date partition columns as zero-padded strings.

    If `schema` is omitted, the schemas of all files are merged. If `days` is given, only those partitions are listed.
    """
    path = f"{root}/{PROCESSED_ZONE}"
    if schema is None:
        schema = spark.read.option("mergeSchema", True).parquet(path).schema
    fields = [field for field in schema if field.name not in DATE_PARTITION_FORMATS]
    fields += [StructField(name, StringType()) for name in DATE_PARTITION_FORMATS]
    folders = (
        [""]
        if days is None
        else [f"year={day.year:04d}/month={day:%m}/day={day:%d}" for day in days]
    )
    return read_partitions(spark, path, StructType(fields), folders)


def replace_rows(df: DataFrame, path: str, scope: DataFrame) -> None:
    """Replace the rows matching `scope` with `df` in a table partitioned by `snapshot_date`, keeping all other rows.

    `scope` lists what the run processed: dates, optionally combined with other table columns such as the shard.
    """
    spark = df.sparkSession
    if scope.columns != list(BY_DATE) and exists(spark, path):
        scope = stage(scope.distinct())
        existing_df = read_partitions(spark, path, df.schema).join(
            scope, "snapshot_date", "left_semi"
        )
        df = stage(df.unionByName(existing_df.join(scope, scope.columns, "left_anti")))
    write_partitions(df, path, scope=scope)
