"""Archive sources: the publisher's download site, or a table of recorded HTTP responses."""

import re
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.request import urlopen

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    row_number,
    struct,
)

from shardmill.scratch import stage
from shardmill.sources.raw_zone import Receipt, SaveFn, land_files, transfer_files
from shardmill.sources.tables import HTTP_OK
from shardmill.storage import task_filesystem

_CHUNK_BYTES = 1 << 20
_RETRYABLE_STATUSES = frozenset({408, 429, 500, 502, 503, 504})
_STORAGE_URI = re.compile(r"(?!(?:https?|ftp|file):)[a-z][a-z0-9+.-]*:", re.IGNORECASE)


def is_served() -> Column:
    """Check that a recorded response has status 200 and a body. The body itself is not validated."""
    return col("http_status").eqNullSafe(HTTP_OK) & col("content").isNotNull()


class Publisher(Protocol):
    def fetch(self, shards: DataFrame, root: str) -> DataFrame:
        """Land the available shards in the raw zone and return their receipts; see `raw_zone.transfer_files`.

        `shards` has one row per file, with `feed_id`, `file_name`, `url` and `object_key`.
        """


@dataclass(frozen=True)
class RecordedPublisher:
    """Serves files from a table of recorded responses, such as `shard_archives`."""

    answers: DataFrame

    def fetch(self, shards: DataFrame, root: str) -> DataFrame:
        return land_files(with_content(shards, self.answers.filter(is_served())), root)


def latest_response_ids(responses: DataFrame) -> DataFrame:
    """Return the `archive_id` of the latest response with a body per `feed_id` and `file_name`, preferring HTTP 200."""
    latest_id = F.max(struct(is_served(), "served_at", "archive_id"))["archive_id"]
    return (
        responses.filter(col("content").isNotNull())
        .groupBy("feed_id", "file_name")
        .agg(latest_id.alias("archive_id"))
    )


def attach_content(files: DataFrame, responses: DataFrame) -> DataFrame:
    """Replace each file's `archive_id` with the `content` of the matching response.

    Stage `files` first so Spark can tell when it is small enough to broadcast, which avoids shuffling response bodies.
    """
    return files.join(responses.select("archive_id", "content"), "archive_id").drop(
        "archive_id"
    )


def with_content(files: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the response `content` to each file, dropping files that have no response with a body."""
    return attach_content(
        stage(files.join(latest_response_ids(responses), ["feed_id", "file_name"])),
        responses,
    )


@dataclass(frozen=True)
class WebPublisher:
    """Downloads each shard's `url` directly to storage, using at most `connections_per_host` connections per host.

    Only complete, successful responses are landed. A failed download is reported without affecting other shards.
    Storage URIs such as `hdfs:` or `s3:` are also accepted. An unsupported URI scheme fails the job.
    """

    connections_per_host: int = 8
    attempts: int = 3
    timeout_seconds: float = 60
    backoff_seconds: float = 2
    open_url: Callable = urlopen

    def fetch(self, shards: DataFrame, root: str) -> DataFrame:
        retry_delays = [
            self.backoff_seconds * 2**retry for retry in range(self.attempts - 1)
        ]
        download = partial(
            _download,
            partial(self.open_url, timeout=self.timeout_seconds),
            retry_delays,
        )
        return transfer_files(
            _partition_by_host(shards, self.connections_per_host), root, "url", download
        )


def _partition_by_host(shards: DataFrame, connections_per_host: int) -> DataFrame:
    """Repartition into one task per host and connection slot. The window is small: one row per shard, not per line."""
    host = lower(regexp_extract("url", "://([^/?#]*)", 1))
    slot = (
        row_number().over(Window.partitionBy("host").orderBy("url"))
        % connections_per_host
    )
    assigned_df = stage(
        shards.withColumn("host", host).withColumn(
            "lane", struct("host", slot.alias("turn"))
        )
    )
    tasks = stage(
        assigned_df.select("lane")
        .distinct()
        .coalesce(1)
        .withColumn("task", monotonically_increasing_id())
    )
    partitioned_df = assigned_df.join(tasks, "lane").repartitionById(
        max(tasks.count(), 1), col("task").cast("int")
    )
    return partitioned_df.select(*shards.columns)


class _DownloadError(Exception):
    def __init__(self, message: str, worth_retrying: bool):
        super().__init__(message)
        self.worth_retrying = worth_retrying


def _download(
    open_url: Callable, pauses: Sequence[float], url: str, save: SaveFn
) -> Receipt:
    try:
        return save(
            _read_storage_chunks(url)
            if _STORAGE_URI.match(url)
            else _read_url_chunks(open_url, url)
        )
    except _DownloadError as error:
        if not (pauses and error.worth_retrying):
            return {"error": str(error)}
    time.sleep(pauses[0])
    return _download(open_url, pauses[1:], url, save)


def _read_storage_chunks(uri: str) -> Iterator[bytes]:
    filesystem, path = task_filesystem(uri)
    try:
        with filesystem.open_input_stream(path, compression=None) as source:
            yield from iter(partial(source.read, _CHUNK_BYTES), b"")
    except FileNotFoundError as error:
        raise _DownloadError(str(error), worth_retrying=False) from error


def _read_url_chunks(open_url: Callable, url: str) -> Iterator[bytes]:
    received_bytes = 0
    try:
        with open_url(url) as response:
            # Responses for file and FTP URLs have no status code.
            if response.status not in (HTTP_OK, None):
                raise _DownloadError(f"HTTP {response.status}", worth_retrying=False)
            while chunk := response.read(_CHUNK_BYTES):
                received_bytes += len(chunk)
                yield chunk
            expected_bytes = int(response.headers.get("Content-Length", received_bytes))
    except HTTPError as error:
        raise _DownloadError(
            f"HTTP {error.code}", error.code in _RETRYABLE_STATUSES
        ) from error
    except (OSError, HTTPException) as error:
        raise _DownloadError(str(error), worth_retrying=True) from error
    except ValueError as error:
        raise _DownloadError(str(error), worth_retrying=False) from error
    if received_bytes != expected_bytes:
        raise _DownloadError(
            f"received {received_bytes} of {expected_bytes} bytes", worth_retrying=True
        )
