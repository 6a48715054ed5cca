"""Filesystem access. The driver uses the Hadoop FileSystem API, as Spark does; Python tasks use Arrow."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so every task resolves it to the same location."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getFileStatus(hadoop_path).isFile()


def child_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names directly under `folder` that match the glob `pattern`, or [] if `folder` is missing."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    statuses = filesystem.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return sorted(status.getPath().getName() for status in statuses)


def stored_bytes(spark: SparkSession, folder: str) -> int:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    return filesystem.getContentSummary(hadoop_path).getLength()


def create_empty_file(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.createNewFile(hadoop_path)


class FolderTracker:
    """Generates unique directory paths and restricts deletion to the paths it generated."""

    def __init__(self, spark: SparkSession):
        self._spark, self._named = spark, set()

    def new(self, parent: str, label: str) -> str:
        folder = f"{parent}/{label}-{uuid4().hex}"
        self._named.add(folder)
        return folder

    def remove_among(self, folders: Iterable[str]) -> None:
        for folder in self._named.intersection(folders):
            filesystem, hadoop_path = _resolve_hadoop_path(self._spark, folder)
            filesystem.delete(hadoop_path, True)
            self._named.remove(folder)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named directory under `parent` and delete only that directory on exit."""
    tracker = FolderTracker(spark)
    folder = tracker.new(parent, label)
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        tracker.remove_among([folder])


def task_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a URI returned by `qualify` to an Arrow filesystem and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    filesystem, base_path = arrow_fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, f"{base_path.rstrip('/')}/{path}"
