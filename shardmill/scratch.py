"""Staging of intermediate tables in the cluster's shared directory.

A staged table is materialized once, survives executor loss and truncates lineage. Spark also gets accurate size
statistics, so downstream joins broadcast it only when it is small.
"""

import atexit
import logging
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shardmill.storage import temporary_folder

_log = logging.getLogger(__name__)
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="shardmill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(f"file:{temp_dir}")
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    parent_dir = (
        _scope_folder.get()
        or f"{shared_folder(spark)}/shardmill-{spark.sparkContext.applicationId}"
    )
    return f"{parent_dir}/{prefix}-{uuid4().hex}"


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given; otherwise generate and log a new path for the job's tables."""
    if output_dir:
        return output_dir
    default_dir = new_folder(spark, "output")
    _log.info("No output folder was given; writing tables to %s", default_dir)
    return default_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables staged inside the block on exit. Results must be written or collected before then."""
    with temporary_folder(spark, shared_folder(spark), "shardmill") as scratch_dir:
        token = _scope_folder.set(scratch_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def stage(frame: DataFrame) -> DataFrame:
    """Materialize `frame` in the shared directory and read it back."""
    return store(frame, new_folder(frame.sparkSession, "stage"))


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `compute` and delete any intermediate tables it staged."""
    path = new_folder(spark, "stage")
    with scratch_scope(spark):
        return store(compute(), path)


def store(frame: DataFrame, path: str) -> DataFrame:
    """Write `frame` as a new Parquet table and read it back."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
