"""Readers for the input tables, each a Parquet file or directory at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shardmill.storage import is_file

HTTP_OK = 200

# Streaming reads cannot infer a schema, so streamed tables need an explicit one.
DECLARED_SCHEMAS = {
    "snapshot_lines": (
        "line_id bigint, feed_id bigint, snapshot_date date, shard int, line_no bigint,"
        " received_at timestamp, raw_line string"
    ),
    "shard_archives": (
        "archive_id bigint, feed_id bigint, snapshot_date date, file_name string, served_at timestamp,"
        " http_status int, content binary"
    ),
    "ingest_requests": (
        "request_id bigint, feed_id bigint, base_url string, snapshot_date date, first_shard int, last_shard int,"
        " requested_at timestamp"
    ),
}

_BATCH_BYTES_PER_CORE = 512 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = (
        spark.read.schema(DECLARED_SCHEMAS[name])
        if name in DECLARED_SCHEMAS
        else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "control_records")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "snapshot_lines")
    return ensure_parallelism(lines, lines.rdd.getNumPartitions())


def read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the content and identifying columns of archives served with HTTP 200."""
    responses = read_table(spark, data_dir, "shard_archives").filter(
        col("http_status") == HTTP_OK
    )
    return responses.select(
        "archive_id", "feed_id", "snapshot_date", "file_name", "content"
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream, processing any backlog in micro-batches sized to the cluster."""
    path = f"{data_dir}/{name}.parquet"
    return (
        spark.readStream.schema(DECLARED_SCHEMAS[name]).option(
            "maxBytesPerTrigger",
            _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
        # By default, Spark ignores files modified more than a week before the newest file.
        .option("maxFileAge", "36500d")
        # The streaming file source only accepts a single file as a glob pattern.
        .parquet(f"{data_dir}/{{{name}.parquet}}" if is_file(spark, path) else path)
    )


def stream_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    num_partitions = read_table(
        spark, data_dir, "snapshot_lines"
    ).rdd.getNumPartitions()
    return ensure_parallelism(
        stream_table(spark, data_dir, "snapshot_lines"), num_partitions
    )


def ensure_parallelism(
    df: DataFrame, num_partitions: int, key: str = "line_id"
) -> DataFrame:
    """Repartition small inputs across all cores, since parsing text costs far more than reading it."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores, key) if num_partitions <= num_cores else df
