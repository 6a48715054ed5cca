"""The raw zone: archives exactly as published, at `<root>/feed=<feed_id>/<object_key>`.

Executors write each file to a temporary path outside the zone and then move it into place, so readers never see
partial files and writes are idempotent under retried or duplicate tasks.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, when
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from shardmill.scratch import stage
from shardmill.storage import qualify, task_filesystem, temporary_folder

Receipt = dict[str, Any]
SaveFn = Callable[[Iterable[bytes]], Receipt]

_RECEIPT_SCHEMA = pa.schema(
    {"size_bytes": pa.int64(), "sha256": pa.string(), "error": pa.string()}
)
_LISTING_SCHEMA = pa.schema(
    {
        "feed_id": pa.int64(),
        "object_key": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
        "path": pa.string(),
    }
)


def land_files(files: DataFrame, root: str) -> DataFrame:
    """Write each row's `content` unchanged under its `feed_id` and `object_key`. Return `transfer_files` receipts."""
    return transfer_files(files, root, "content", lambda content, save: save([content]))


def transfer_files(
    files: DataFrame,
    root: str,
    source_col: str,
    transfer: Callable[[Any, SaveFn], Receipt],
) -> DataFrame:
    """Eagerly call `transfer` once on each row's `source_col` value and return one receipt per row.

    `transfer` passes the file's bytes to the supplied save callback and returns its result, or `{"error": ...}`.
    A receipt is the input row without `source_col`, plus either `path`, `size_bytes` and `sha256`, or an `error`.
    """
    spark = files.sparkSession
    root = qualify(spark, root)
    targets = files.withColumn("path", concat(feed_bucket(root), "object_key"))
    passthrough_schema = targets.drop(source_col).schema

    with temporary_folder(spark, root, "_incoming") as staging_dir:

        def transfer_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                receipts = [
                    transfer(value.as_py(), _make_saver(staging_dir, path.as_py()))
                    for value, path in zip(
                        batch[source_col], batch["path"], strict=True
                    )
                ]
                receipt_batch = pa.RecordBatch.from_pylist(
                    receipts, schema=_RECEIPT_SCHEMA
                )
                columns = [
                    *batch.select(passthrough_schema.names).columns,
                    *receipt_batch.columns,
                ]
                yield pa.record_batch(
                    columns,
                    names=[*passthrough_schema.names, *receipt_batch.column_names],
                )

        schema = StructType([*passthrough_schema, *from_arrow_schema(_RECEIPT_SCHEMA)])
        receipts = stage(targets.mapInArrow(transfer_partition, schema))
    return receipts.withColumn("path", when(col("error").isNull(), col("path")))


def list_files(prefixes: DataFrame, root: str) -> DataFrame:
    """List files under each `feed_id` and key `prefix` on the executors. Spark's own sources would skip empty files."""

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            yield pa.RecordBatch.from_pylist(
                list(_list_prefix(**row)), schema=_LISTING_SCHEMA
            )

    spark = prefixes.sparkSession
    folders = prefixes.select(
        "feed_id", feed_bucket(qualify(spark, root)).alias("bucket"), "prefix"
    ).distinct()
    partitioned_df = folders.repartition(spark.sparkContext.defaultParallelism)
    return stage(
        partitioned_df.mapInArrow(list_partition, from_arrow_schema(_LISTING_SCHEMA))
    )


def feed_bucket(root: str) -> Column:
    """Build the storage path for each row's `feed_id`, with a trailing slash."""
    return concat(lit(f"{root}/feed="), col("feed_id").cast("string"), lit("/"))


def _make_saver(staging_dir: str, uri: str) -> SaveFn:
    if ".." in uri.split("/"):
        raise ValueError(f"An object key must stay inside its feed's storage: {uri}")

    def save(chunks: Iterable[bytes]) -> Receipt:
        filesystem, temp_path = task_filesystem(f"{staging_dir}/{uuid4().hex}")
        _, target_path = task_filesystem(uri)
        digest, size = hashlib.sha256(), 0
        with filesystem.open_output_stream(temp_path) as output:
            for chunk in chunks:
                output.write(chunk)
                digest.update(chunk)
                size += len(chunk)
        filesystem.create_dir(target_path.rpartition("/")[0])
        filesystem.move(temp_path, target_path)
        return {"size_bytes": size, "sha256": digest.hexdigest()}

    return save


def _list_prefix(feed_id: int, bucket: str, prefix: str) -> Iterator[dict[str, Any]]:
    filesystem, base_path = task_filesystem(bucket)
    selector = FileSelector(
        (base_path + prefix).rstrip("/"), allow_not_found=True, recursive=True
    )
    for info in filesystem.get_file_info(selector):
        if info.is_file:
            key = info.path.removeprefix(base_path)
            yield {
                "feed_id": feed_id,
                "object_key": key,
                "size_bytes": info.size,
                "modified_at": info.mtime,
                "path": bucket + key,
            }
