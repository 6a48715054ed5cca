"""Starting streams, and the two ways in which they store their results exactly once."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from shardmill.scratch import scratch_scope
from shardmill.sources.keyed_table import KeyedTable
from shardmill.sources.partitioned import read_partitions, write_partitions


class StreamJob(NamedTuple):
    """A started query, and a function that reads what it has stored so far."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        self.query.awaitTermination()
        return self.result()


def start_batches(
    stream: DataFrame,
    write: Callable[[DataFrame, int], None],
    output: str,
    name: str,
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Pass each batch and its id to `write`, which may get a batch again after a stop and must not mind.

    With `every`, such as `"5 minutes"`, the query keeps running. Without, it ends once it has caught up.
    """

    def write_and_tidy(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            write(batch, batch_id)

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output}/_checkpoints/{name}"
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).foreachBatch(write_and_tidy).start()


def append_batch(
    rows: DataFrame, batch_id: int, path: str, by: Sequence[str] = ()
) -> None:
    """Add rows to a table in folders of their batch's own, so that writing the batch again replaces them."""
    write_partitions(
        rows.withColumn("batch_id", lit(batch_id)), path, [*by, "batch_id"]
    )


def start_appending(
    stream: DataFrame,
    output: str,
    name: str,
    every: str | None = None,
    mode: str = "append",
) -> StreamJob:
    """Append the stream's rows to the table `<output>/<name>`."""
    path = f"{output}/{name}"
    query = start_batches(
        stream, partial(append_batch, path=path), output, name, every, mode
    )
    return StreamJob(
        query, lambda: read_partitions(stream.sparkSession, path, stream.schema)
    )


def start_upserting(
    aggregate: DataFrame,
    keys: Sequence[str],
    output: str,
    name: str,
    every: str | None = None,
) -> StreamJob:
    """Keep the table `<output>/<name>` equal to a streaming aggregate by upserting the rows each batch changes."""
    table = KeyedTable(
        aggregate.sparkSession, f"{output}/{name}", keys, aggregate.schema
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch, batch_id):
            # The table has this batch already, but the query's state is only saved by running it.
            batch.write.format("noop").mode("append").save()

    return StreamJob(
        start_batches(aggregate, upsert, output, name, every, "update"), table.read
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Each distinct row once, in the batch that first holds it. For queries in update mode.

    `dropDuplicates` would send every copy of a row to one task; an aggregate merges copies before the shuffle. In a
    stream, `current_timestamp` is the time of the batch, also when it is replayed, so a row is new while the first
    and the last time it was seen are the same.
    """
    return (
        stream.withColumn("_seen_at", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_seen_at") == F.max("_seen_at")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
