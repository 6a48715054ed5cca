"""Read ZIP archives into DataFrames of lines.

Each archive is a row with a `file_name` and either its bytes in `content` or its URI in `path`. Files are opened
by the task that reads them, so they may be of any size. All other columns are lineage metadata and are passed
through; together they must uniquely identify the archive.
"""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any, Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, substring_index, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from shardmill.functions.naming import parse_archive_date
from shardmill.storage import task_filesystem

Members = Literal["first", "named", "all"]

LINES_PER_CHUNK = 20_000

_COLOCATED_HEAD_LINES = 1_000
_TASKS_PER_CORE = 2
_BLOCK_BYTES = 4 << 20
_PAYLOAD_COLUMNS = ("content", "path")

_LINE_SCHEMA = pa.schema(
    {
        "problem": pa.string(),
        "member_no": pa.int32(),
        "member_name": pa.string(),
        "line_no": pa.int64(),
        "raw_line": pa.string(),
    }
)
_INSPECTION_SCHEMA = pa.schema(
    {"verdict": pa.string(), "member_count": pa.int32(), "unpacked_bytes": pa.int64()}
)

# Exceptions raised by zipfile and its codecs on corrupt, encrypted or unsupported input.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class StorageError(Exception):
    """A storage read failed. This does not imply a corrupt archive, so the task fails and is retried."""


def lineage_columns(archives: DataFrame) -> list[str]:
    return [name for name in archives.columns if name not in _PAYLOAD_COLUMNS]


def list_archives(spark: SparkSession, root_dir: str) -> DataFrame:
    """Recursively list non-empty `.zip` files in `root_dir` without opening them, parsing dates from their names."""
    files = spark.read.load(
        root_dir, "binaryFile", pathGlobFilter="*.zip", recursiveFileLookup=True
    )
    file_name = substring_index("path", "/", -1)
    return files.select("path").withColumns(
        {
            "archive_uri": col("path"),
            "snapshot_date": parse_archive_date(file_name),
            "file_name": file_name,
        }
    )


def unzip_lines(archives: DataFrame, members: Members) -> DataFrame:
    """Read lines from each archive's first member, the member matching the archive name, or all members.

    Lines are split on LF or CRLF. Reads are all-or-nothing per archive. An archive that produces no lines still
    emits one row, with a null `line_no` and an error code in `problem`, if applicable:
    `no_answer`, `not_zip`, `no_member`, `named_missing`, `damaged` or `not_utf8`.
    """
    if members not in ("first", "named", "all"):
        raise ValueError(f"members must be first, named or all, not {members!r}")
    return _map_archives(
        archives, _LINE_SCHEMA, lambda row: _read_line_batches(row, members)
    )


def repartition_archives(archives: DataFrame) -> DataFrame:
    """Distribute archives across tasks. Path rows are tiny, so Spark would use one task regardless of file size."""
    return archives.repartition(
        _TASKS_PER_CORE * archives.sparkSession.sparkContext.defaultParallelism
    )


def repartition_lines(
    lines: DataFrame,
    lineage_cols: Sequence[str],
    lines_per_chunk: int = LINES_PER_CHUNK,
) -> DataFrame:
    """Repartition lines by chunk, so an archive decompressed by a single task can be parsed in parallel.

    The first lines of archives with the same feed and snapshot date are colocated, so that small archives do not
    produce many small output files.
    """
    key = xxhash64(*lineage_cols, floor(col("line_no") / lines_per_chunk))
    if {"feed_id", "snapshot_date", "shard"} <= set(lineage_cols):
        key = when(col("line_no") > _COLOCATED_HEAD_LINES, key).otherwise(
            xxhash64("feed_id", "snapshot_date")
        )
    return lines.repartition(key)


def inspect_archives(archives: DataFrame) -> DataFrame:
    """Return one row per archive with its `verdict`, `member_count` and declared `unpacked_bytes`."""
    return _map_archives(archives, _INSPECTION_SCHEMA, _inspect_archive)


def _map_archives(
    archives: DataFrame,
    result_schema: pa.Schema,
    read: Callable[[dict[str, Any]], Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Call `read` on every archive and prepend the archive's lineage columns to each batch it yields."""
    lineage_cols = lineage_columns(archives)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                row = batch.slice(index, 1)
                for result in read(row.to_pylist()[0]):
                    lineage = [
                        pa.repeat(row[name][0], result.num_rows)
                        for name in lineage_cols
                    ]
                    yield pa.record_batch(
                        [*lineage, *result.columns],
                        names=[*lineage_cols, *result_schema.names],
                    )

    if "content" not in archives.columns:
        archives = repartition_archives(archives)
    schema = StructType(
        [*archives.select(*lineage_cols).schema, *from_arrow_schema(result_schema)]
    )
    return archives.mapInArrow(read_partition, schema)


class _UnreadableArchiveError(Exception):
    def __init__(self, problem: str):
        super().__init__(problem)
        self.problem = problem


class _StoredFile(io.RawIOBase):
    """File wrapper that raises `StorageError` on read failures to distinguish them from archive corruption."""

    def __init__(self, file: pa.NativeFile):
        self._file = file

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def read(self, size: int = -1) -> bytes:
        try:
            return self._file.read(None if size < 0 else size)
        except OSError as error:
            raise StorageError(str(error)) from error

    def close(self) -> None:
        self._file.close()


@contextmanager
def _open_archive(row: dict[str, Any]) -> Iterator[zipfile.ZipFile]:
    if row.get("content") is not None:
        source = io.BytesIO(row["content"])
    elif row.get("path") is not None:
        filesystem, path = task_filesystem(row["path"])
        source = _StoredFile(filesystem.open_input_file(path))
    else:
        raise _UnreadableArchiveError("no_answer")
    with source:
        try:
            archive = zipfile.ZipFile(source)
        except _ZIP_ERRORS as error:
            raise _UnreadableArchiveError("not_zip") from error
        with archive:
            yield archive


def _expected_member_name(file_name: str) -> str:
    return (
        file_name.removesuffix(".zip") + ".txt"
        if file_name.endswith(".zip")
        else file_name
    )


def _read_blocks(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> Iterator[bytes]:
    """Yield the member's bytes in line-aligned blocks. The checksum is verified when the last block is read."""
    with archive.open(member) as stream:
        while block := stream.read(_BLOCK_BYTES):
            yield block + stream.readline()


def _find_content_error(
    archive: zipfile.ZipFile, members: list[zipfile.ZipInfo]
) -> str | None:
    error_code = None
    try:
        for block in (
            block for member in members for block in _read_blocks(archive, member)
        ):
            try:
                block.decode()
            except UnicodeDecodeError:
                error_code = "not_utf8"
    except _ZIP_ERRORS:
        return "damaged"
    return error_code


def _validate_members(
    archive: zipfile.ZipFile, file_name: str, members: Members
) -> list[tuple[int, zipfile.ZipInfo]]:
    """Validate the selected members in a streaming pass and return them with their 1-based member numbers."""
    selected = list(enumerate(archive.infolist(), start=1))
    if not selected:
        raise _UnreadableArchiveError("no_member")
    if members == "first":
        selected = selected[:1]
    elif members == "named":
        # For duplicate member names, keep the last one, as extracting the archive would.
        selected = [
            (member_no, member)
            for member_no, member in selected
            if member.filename == _expected_member_name(file_name)
        ][-1:]
    error_code = (
        _find_content_error(archive, [member for _, member in selected])
        if selected
        else "named_missing"
    )
    if error_code:
        raise _UnreadableArchiveError(error_code)
    return selected


def _read_member_lines(
    archive: zipfile.ZipFile, member_no: int, member: zipfile.ZipInfo
) -> Iterator[pa.RecordBatch]:
    line_no = 1
    for block in _read_blocks(archive, member):
        lines = block.replace(b"\r\n", b"\n").removesuffix(b"\n").split(b"\n")
        count = len(lines)
        columns = [
            [None] * count,
            [member_no] * count,
            [member.filename] * count,
            range(line_no, line_no + count),
            lines,
        ]
        yield pa.record_batch(columns, schema=_LINE_SCHEMA)
        line_no += count


def _read_line_batches(
    row: dict[str, Any], members: Members
) -> Iterator[pa.RecordBatch]:
    error_code, has_lines = None, False
    try:
        with _open_archive(row) as archive:
            for member_no, member in _validate_members(
                archive, row["file_name"], members
            ):
                for batch in _read_member_lines(archive, member_no, member):
                    has_lines = True
                    yield batch
    except _UnreadableArchiveError as error:
        error_code = error.problem
    if not has_lines:
        yield pa.RecordBatch.from_pylist([{"problem": error_code}], schema=_LINE_SCHEMA)


def _inspect_archive(row: dict[str, Any]) -> Iterator[pa.RecordBatch]:
    try:
        with _open_archive(row) as archive:
            members = archive.infolist()
            result = {
                "verdict": _find_content_error(archive, members)
                or _classify_layout(archive.namelist(), row["file_name"]),
                "member_count": len(members),
                "unpacked_bytes": sum(member.file_size for member in members),
            }
    except _UnreadableArchiveError as error:
        result = {"verdict": error.problem}
    yield pa.RecordBatch.from_pylist([result], schema=_INSPECTION_SCHEMA)


def _classify_layout(member_names: list[str], file_name: str) -> str:
    if not member_names:
        return "no_member"
    if _expected_member_name(file_name) not in member_names:
        return "named_missing"
    return (
        "ok"
        if member_names[0] == _expected_member_name(file_name)
        else "named_not_first"
    )
