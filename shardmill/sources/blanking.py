"""Nullify fields of selected rows in existing Parquet files.

A task streams each file to a temporary copy with those values nulled, then atomically replaces the original, so an
interrupted run never loses or duplicates a file. Each file's name, schema and row order are preserved.
"""

import zlib
from collections.abc import Iterator, Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from shardmill.schema import FieldPath
from shardmill.sources.stored_files import repartition_by_path
from shardmill.storage import task_filesystem, temporary_folder

_PARQUET_MAGIC = b"PAR1"
_POPULATED_ROWS_SCHEMA = pa.schema(
    {"path": pa.string(), "row": pa.int64(), "key": pa.string()}
)
_BATCH_ROWS = 1 << 16
# Hadoop's local checksum format: a header with the chunk size in bytes, followed by the CRC-32 of each chunk.
_CHECKSUM_CHUNK = 512
_CHECKSUM_HEADER = b"crc\0" + _CHECKSUM_CHUNK.to_bytes(4, "big")


def find_populated_rows(
    files: DataFrame, key: FieldPath, fields: Sequence[FieldPath]
) -> DataFrame:
    """Return the `path`, `row` index and string `key` of each row where any of `fields` is non-null.

    Unlike Spark's reader, this also scans hidden files. Non-Parquet files are skipped, and a partially written file
    produces a single row with `is_torn` set to true.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            yield from _scan_file(uri, key, fields)

    rows = repartition_by_path(files.select("path")).mapInArrow(
        scan_partition, from_arrow_schema(_POPULATED_ROWS_SCHEMA)
    )
    return rows.withColumn("is_torn", col("row").isNull())


def blank_fields(rows: DataFrame, fields: Sequence[FieldPath], workspace: str) -> None:
    """Eagerly set `fields` to null for each (`path`, `row`) pair. `workspace` must be a URI on the same filesystem."""
    with temporary_folder(rows.sparkSession, workspace, "_rewriting") as temp_dir:

        def rewrite(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            _rewrite_file(
                key[0].as_py(),
                np.sort(group["row"].to_numpy()),
                fields,
                f"{temp_dir}/{uuid4().hex}",
            )
            return group.select(["path"]).slice(0, 1)

        rewritten = (
            repartition_by_path(rows.select("path", "row"))
            .groupBy("path")
            .applyInArrow(rewrite, "path string")
        )
        rewritten.write.format("noop").mode("append").save()


def _scan_file(
    uri: str, key: FieldPath, fields: Sequence[FieldPath]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = task_filesystem(uri)
    with filesystem.open_input_file(path) as source:
        if source.read(4) != _PARQUET_MAGIC:
            return
        try:
            parquet = pq.ParquetFile(source)
        except pa.ArrowInvalid:
            yield pa.RecordBatch.from_pylist(
                [{"path": uri}], schema=_POPULATED_ROWS_SCHEMA
            )
            return
        offset = 0
        for batch in parquet.iter_batches(
            _BATCH_ROWS, columns=[".".join(field) for field in (key, *fields)]
        ):
            indices = np.flatnonzero(
                np.any(
                    [
                        np.asarray(_get_nested_field(batch, field).is_valid())
                        for field in fields
                    ],
                    axis=0,
                )
            )
            keys = _get_nested_field(batch, key).take(indices).cast(pa.string())
            yield pa.record_batch(
                [pa.repeat(uri, len(indices)), indices + offset, keys],
                schema=_POPULATED_ROWS_SCHEMA,
            )
            offset += len(batch)


def _get_nested_field(batch: pa.RecordBatch, path: FieldPath) -> pa.Array:
    """Return the nested field at `path`, or an all-null array if the file has no such field."""
    values = batch.to_struct_array()
    for name in path:
        if not pa.types.is_struct(values.type) or values.type.get_field_index(name) < 0:
            return pa.nulls(len(batch))
        values = values.flatten()[values.type.get_field_index(name)]
    return values


def _rewrite_file(
    uri: str, row_indices: np.ndarray, fields: Sequence[FieldPath], temp_uri: str
) -> None:
    (filesystem, path), (_, temp_path) = task_filesystem(uri), task_filesystem(temp_uri)
    with pq.ParquetFile(
        path, filesystem=filesystem, coerce_int96_timestamp_unit="us"
    ) as parquet:
        has_int96 = any(column.physical_type == "INT96" for column in parquet.schema)
        options = {
            "filesystem": filesystem,
            "use_deprecated_int96_timestamps": has_int96,
        }
        schema = pa.schema(
            _make_nullable(parquet.schema_arrow, fields), parquet.schema_arrow.metadata
        )
        with pq.ParquetWriter(temp_path, schema, **options) as writer:
            offset = 0
            for batch in parquet.iter_batches(_BATCH_ROWS):
                start, end = np.searchsorted(row_indices, [offset, offset + len(batch)])
                mask = np.zeros(len(batch), bool)
                mask[row_indices[start:end] - offset] = True
                writer.write_batch(
                    pa.RecordBatch.from_struct_array(
                        _nullify_fields(batch.to_struct_array(), fields, mask)
                    )
                )
                offset += len(batch)
    _replace_file(filesystem, temp_path, path)


def _nullify_fields(
    values: pa.Array, fields: Sequence[FieldPath], mask: np.ndarray
) -> pa.Array:
    if () in fields:
        return values.take(pa.array(np.arange(len(values)), mask=mask))
    if not fields or not pa.types.is_struct(values.type):
        return values
    children = [
        _nullify_fields(values.field(i), _child_field_paths(child, fields), mask)
        for i, child in enumerate(values.type)
    ]
    return pa.StructArray.from_arrays(
        children, fields=_make_nullable(values.type, fields), mask=values.is_null()
    )


def _make_nullable(
    parent: pa.Schema | pa.StructType, fields: Sequence[FieldPath]
) -> list[pa.Field]:
    """Return the children of `parent` with `fields` marked nullable, even if the file declared them required."""
    children = []
    for child in parent:
        child_paths = _child_field_paths(child, fields)
        if () in child_paths:
            child = child.with_nullable(True)
        elif pa.types.is_struct(child.type):
            child = child.with_type(pa.struct(_make_nullable(child.type, child_paths)))
        children.append(child)
    return children


def _child_field_paths(child: pa.Field, fields: Sequence[FieldPath]) -> list[FieldPath]:
    return [path[1:] for path in fields if path[0] == child.name]


def _replace_file(filesystem: FileSystem, temp_path: str, path: str) -> None:
    """Replace `path` with `temp_path`. Spark verifies local `.crc` sidecars, so they are renamed until recomputed."""
    parent_dir, _, name = path.rpartition("/")
    crc_path = f"{parent_dir}/.{name}.crc"
    temp_crc_path = f"{parent_dir}/.{name}.crc.parked"
    if filesystem.get_file_info(crc_path).is_file:
        filesystem.move(crc_path, temp_crc_path)
    filesystem.move(temp_path, path)
    if filesystem.get_file_info(temp_crc_path).is_file:
        with filesystem.open_input_file(path) as source, filesystem.open_output_stream(
            temp_crc_path
        ) as output:
            chunks = iter(lambda: source.read(_CHECKSUM_CHUNK), b"")
            output.write(
                _CHECKSUM_HEADER
                + b"".join(zlib.crc32(chunk).to_bytes(4, "big") for chunk in chunks)
            )
        filesystem.move(temp_crc_path, crc_path)
