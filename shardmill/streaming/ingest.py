"""Streaming ingestion of snapshot lines and shard archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from shardmill.operators.clean import curate
from shardmill.operators.records import is_valid, parse_records, rejected_lines
from shardmill.operators.snapshots import get_snapshot_dates
from shardmill.plans.ingest.exploded import (
    accept_lines,
    explode_lines,
    with_ingest_status,
)
from shardmill.plans.ingest.landing import land_responses
from shardmill.plans.ingest.lines import LINE_LINEAGE_COLUMNS
from shardmill.schema import PUBLISHED_RECORD
from shardmill.scratch import output_folder, stage
from shardmill.sources.partitioned import (
    BY_DATE,
    read_partitions,
    read_processed,
    write_processed,
)
from shardmill.sources.publisher import is_served
from shardmill.sources.tables import stream_lines, stream_table
from shardmill.streaming.running import StreamJob, append_batch, start_batches

_LEDGER_SCHEMA = (
    "archive_id bigint, feed_id bigint, snapshot_date date, file_name string, status string, problem string,"
    " record_count bigint, row_count bigint"
)


def start_curating(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Append valid lines to `<output>/curated_lines` and rejects to `<output>/rejected_lines`, partitioned by date."""
    path = f"{output}/curated_lines"

    def curate_valid_records(parsed_df: DataFrame) -> DataFrame:
        return curate(parsed_df.filter(is_valid()), keep=["line_id", "snapshot_date"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = stage(batch)
        append_batch(curate_valid_records(batch), batch_id, path, BY_DATE)
        append_batch(
            rejected_lines(batch, LINE_LINEAGE_COLUMNS),
            batch_id,
            f"{output}/rejected_lines",
            BY_DATE,
        )

    records = parse_records(lines.select(*LINE_LINEAGE_COLUMNS, "raw_line"))
    query = start_batches(records, write_batch, output, "curated_lines", every)
    return StreamJob(
        query,
        lambda: read_partitions(
            lines.sparkSession, path, curate_valid_records(records).schema
        ),
    )


def start_exploding(
    responses: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Land and explode each archive, and record its status in `<output>/archive_ledger`, which is the job's result."""
    path = f"{output}/archive_ledger"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        land_responses(batch, output)
        content = when(is_served(), col("content")).alias("content")
        lines, ledger = accept_lines(
            batch.select("archive_id", "feed_id", "snapshot_date", "file_name", content)
        )
        exploded_df = explode_lines(lines, PUBLISHED_RECORD).withColumn(
            "batch_id", lit(batch_id)
        )
        write_processed(exploded_df, output, ["batch_id"])
        processed_df = read_processed(
            batch.sparkSession, output, exploded_df.schema, get_snapshot_dates(ledger)
        )
        append_batch(
            with_ingest_status(
                ledger, processed_df.filter(col("batch_id") == batch_id), ["archive_id"]
            ),
            batch_id,
            path,
        )

    query = start_batches(responses, write_batch, output, "archive_ledger", every)
    return StreamJob(
        query,
        lambda: read_partitions(
            responses.sparkSession, path, StructType.fromDDL(_LEDGER_SCHEMA)
        ),
    )


def stream_curate_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Curate incoming lines, appending each valid line exactly once to the date-partitioned curated table."""
    return start_curating(
        stream_lines(spark, data_dir), output_folder(spark, output)
    ).finish()


def stream_ingest_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land, unzip and explode each archive on arrival, and record its ingest status in a ledger."""
    job = start_exploding(
        stream_table(spark, data_dir, "shard_archives"), output_folder(spark, output)
    )
    return job.finish().drop("file_name", "problem")
