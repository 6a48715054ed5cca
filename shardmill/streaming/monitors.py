"""Streaming monitors for reject rates, missing shards and unfulfilled requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    size,
    struct,
    transform,
    try_divide,
    when,
    window,
)

from shardmill.operators.joins import union_all
from shardmill.operators.records import line_count_aggregates, parse_records
from shardmill.plans.ingest.landing import expand_requests
from shardmill.schema import SHARDS_PER_SNAPSHOT
from shardmill.scratch import output_folder
from shardmill.sources.tables import HTTP_OK, stream_lines, stream_table
from shardmill.streaming.running import StreamJob, start_appending, start_upserting

# A response fulfils a request if it was served at most this many hours before or after the request.
HOURS_BEFORE = 24
HOURS_AFTER = 6

_REQUEST_SALTS = 8


def start_hourly_rejects(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Upsert line counts and the reject rate per feed and UTC arrival hour to `<output>/hourly_rejects`."""
    rejected_count = col("rejected_lines")
    valid_count = col("valid_lines")
    hourly_df = (
        parse_records(lines)
        .groupBy("feed_id", window("received_at", "1 hour").alias("window_start"))
        .agg(*line_count_aggregates())
        .withColumn("window_start", col("window_start.start"))
        .withColumn(
            "reject_share", try_divide(rejected_count, rejected_count + valid_count)
        )
    )
    return start_upserting(
        hourly_df, ["feed_id", "window_start"], output, "hourly_rejects", every
    )


def start_completion(
    lines: DataFrame,
    output: str,
    every: str | None = None,
    num_shards: int = SHARDS_PER_SNAPSHOT,
) -> StreamJob:
    """Track received and missing shards per feed and snapshot date in `<output>/snapshot_completion`."""
    arrivals = array(
        *(
            F.min(when(col("shard") == shard, col("received_at")))
            for shard in range(1, num_shards + 1)
        )
    )
    missing = array_compact(
        transform("arrivals", lambda arrival, index: when(arrival.isNull(), index + 1))
    )
    is_complete = size(missing) == 0
    completion_df = (
        lines.filter(col("shard").between(1, num_shards))
        .groupBy("feed_id", "snapshot_date")
        .agg(arrivals.alias("arrivals"), count("*").alias("line_count"))
        .select(
            "feed_id",
            "snapshot_date",
            (num_shards - size(missing)).alias("shards_seen"),
            is_complete.alias("is_complete"),
            array_join(missing.cast("array<string>"), ",").alias("missing_shards"),
            when(is_complete, array_max("arrivals")).alias("completed_at"),
            "line_count",
        )
    )
    return start_upserting(
        completion_df,
        ["feed_id", "snapshot_date"],
        output,
        "snapshot_completion",
        every,
    )


def start_fulfilment(
    requests: DataFrame, responses: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Append each requested shard, and each response that fulfils it, to `<output>/fulfilment_log`.

    The job's result has one row per request and shard, with the earliest matching response. A stream-stream outer
    join would drop responses behind its watermark; the log lets late-arriving responses still fulfil their requests.
    """
    # Salt the join key to spread requests for the same file across tasks. Responses are replicated for every salt.
    salt = pmod(F.hash("request_id"), _REQUEST_SALTS).alias("salt")
    # Deduplicate requests first, or each duplicate would add one row per shard to the join state.
    shards = expand_requests(requests.dropDuplicates())
    requested_df = shards.select(
        "request_id", "shard", "feed_id", "file_name", "requested_at", salt
    )
    served_df = responses.filter(col("http_status") == HTTP_OK).select(
        "feed_id",
        "file_name",
        "archive_id",
        "served_at",
        explode(lit(list(range(_REQUEST_SALTS)))).alias("salt"),
    )
    delay = col("served_at") - col("requested_at")
    within_window = delay.between(
        expr(f"INTERVAL -{HOURS_BEFORE} HOURS"), expr(f"INTERVAL {HOURS_AFTER} HOURS")
    )
    matched_df = requested_df.join(served_df, ["feed_id", "file_name", "salt"]).filter(
        within_window
    )
    log_job = start_appending(
        union_all([matched_df, requested_df]).drop("salt"),
        output,
        "fulfilment_log",
        every,
    )
    return StreamJob(log_job.query, lambda: _summarize_fulfilment(log_job.result()))


def _summarize_fulfilment(log_df: DataFrame) -> DataFrame:
    earliest_response = F.min(
        when(col("archive_id").isNotNull(), struct("served_at", "archive_id"))
    )
    return log_df.groupBy("request_id", "shard", "feed_id", "file_name").agg(
        earliest_response.isNotNull().alias("fulfilled"),
        earliest_response["archive_id"].alias("archive_id"),
        earliest_response["served_at"].alias("served_at"),
    )


def stream_hourly_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the line reject rate per feed and hour as shards arrive."""
    return start_hourly_rejects(
        stream_lines(spark, data_dir), output_folder(spark, output)
    ).finish()


def stream_snapshot_completion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report when all shards of a snapshot have arrived, or which are still missing."""
    lines = stream_table(spark, data_dir, "snapshot_lines")
    return start_completion(lines, output_folder(spark, output)).finish()


def stream_request_fulfilment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the shard request and publisher response streams, and flag shards that were not served in time."""
    requests, responses = (
        stream_table(spark, data_dir, name)
        for name in ("ingest_requests", "shard_archives")
    )
    return start_fulfilment(requests, responses, output_folder(spark, output)).finish()
