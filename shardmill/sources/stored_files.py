"""List, checksum and move stored files on the executors, with one DataFrame row per file."""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import islice
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substr
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from shardmill.scratch import stage
from shardmill.storage import qualify, task_filesystem

FileRow = dict[str, Any]

_CHUNK_BYTES = 1 << 20
_BATCH_ROWS = 10_000


def list_tree(
    spark: SparkSession, root: str, strides: Sequence[int] = (1,)
) -> DataFrame:
    """List the `path`, `key` (relative to `root`) and `size_bytes` of every file, including hidden and empty files.

    Each stride descends that many directory levels and then repartitions, so large subtrees are split across tasks.
    """
    root = qualify(spark, root)
    entries = spark.range(1, numPartitions=1).select(
        lit(root).alias("path"), lit(None).cast("bigint").alias("size_bytes")
    )
    for levels in strides:
        entries = repartition_by_path(_map_rows(entries, partial(_walk_tree, levels)))
    files = _map_rows(entries, partial(_walk_tree, None))
    return stage(files.withColumn("key", substr("path", lit(len(root) + 2))))


def repartition_by_path(files: DataFrame) -> DataFrame:
    """Repartition by `path`. The rows are tiny, so Spark would otherwise run all file I/O in a single task."""
    return files.repartition(files.sparkSession.sparkContext.defaultParallelism, "path")


def with_stored_digest(files: DataFrame) -> DataFrame:
    """Eagerly hash the file at each `path` and add the checksum as `stored_sha256`."""
    return stage(
        _map_rows(
            repartition_by_path(files), _hash_file, {"stored_sha256": pa.string()}
        )
    )


def move_files(moves: DataFrame) -> None:
    """Eagerly move each `path` to its `target`. Files are never overwritten, and retried tasks skip completed moves."""
    _map_rows(
        repartition_by_path(moves.select("path", "target")), _move_file
    ).write.format("noop").mode("append").save()


def _map_rows(
    files: DataFrame,
    map_fn: Callable[[FileRow], Iterable[FileRow]],
    extra_fields: Mapping[str, pa.DataType] | None = None,
) -> DataFrame:
    schema = pa.schema([*to_arrow_schema(files.schema), *(extra_fields or {}).items()])

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in map_fn(row)
        )
        while rows := list(islice(results, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return files.mapInArrow(map_partition, from_arrow_schema(schema))


def _walk_tree(levels: int | None, entry: FileRow) -> Iterator[FileRow]:
    """Walk `entry` up to `levels` deep (None for no limit), yielding files and unexpanded directories (null size)."""
    if levels == 0 or entry["size_bytes"] is not None:
        yield entry
        return
    filesystem, folder = task_filesystem(entry["path"])
    for info in filesystem.get_file_info(FileSelector(folder, allow_not_found=True)):
        child = {
            "path": f"{entry['path']}/{info.base_name}",
            "size_bytes": info.size if info.is_file else None,
        }
        yield from _walk_tree(None if levels is None else levels - 1, child)


def _hash_file(file: FileRow) -> Iterator[FileRow]:
    filesystem, path = task_filesystem(file["path"])
    digest = hashlib.sha256()
    with filesystem.open_input_stream(path, compression=None) as source:
        while chunk := source.read(_CHUNK_BYTES):
            digest.update(chunk)
    yield file | {"stored_sha256": digest.hexdigest()}


def _move_file(file: FileRow) -> Iterator[FileRow]:
    filesystem, source = task_filesystem(file["path"])
    _, target = task_filesystem(file["target"])
    if not filesystem.get_file_info(target).is_file:
        filesystem.create_dir(target.rpartition("/")[0])
        filesystem.move(source, target)
    elif filesystem.get_file_info(source).is_file:
        raise FileExistsError(f"Moving {file['path']} would overwrite {file['target']}")
    yield file
