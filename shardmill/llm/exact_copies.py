"""Exact deduplication using an extendible hash index (Fagin et al., 1979) on shared storage.

The index consists of three Parquet tables:

- `heap`: one row per document with its hash `key`. Duplicates detected within a task share an `entry`, and only the
  first of them stores the `body` (the text without whitespace).
- `directory`: maps each `slot` (the leading bits of a key) to its `bucket`.
- `buckets`: each entry's position (`link`) in its key's collision chain. Entries share a key and link if and only if
  their bodies are byte-identical, so hash collisions cannot cause false matches.
"""

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lower, shiftright, struct
from pyspark.sql.pandas.types import from_arrow_schema

from shardmill.llm.documents import (
    doc_id,
    join_decisions,
    run_and_materialize,
    text_hash,
    text_or_empty,
)
from shardmill.llm.tasks import slice_batches_by_bytes
from shardmill.operators.joins import skew_aware_join
from shardmill.scratch import new_folder, store

_ASCII_SPACES = b" \t\n\v\f\r"
_MAX_CHAIN_BYTES_PER_TASK = 64 << 20
# Cap the directory at 2**22 slots to bound its broadcast size. Beyond that, buckets exceed their target size.
_MAX_DEPTH = 22
_HEAP_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["doc_id", "text_hash", "n_chars", "row", "entry", "key", "body_bytes"],
            pa.int64(),
        ),
        **dict.fromkeys(["sha256", "body"], pa.binary()),
    }
)


class _ChainedHashTable:
    """Hash table of distinct document bodies that resolves collisions by separate chaining."""

    def __init__(self):
        self._chains: dict[int, list[tuple[bytes, int]]] = {}
        self.size = 0

    def find_or_add(self, key: int, body: bytes, entry: int) -> tuple[int, int]:
        """Insert `body` if absent, and return its chain position and the entry that first inserted it."""
        chain = self._chains.setdefault(key, [])
        for position, (stored_body, first_entry) in enumerate(chain):
            if stored_body == body:
                return position, first_entry
        chain.append((body, entry))
        self.size += len(body) + 200
        return len(chain) - 1, entry


def find_exact_duplicates(
    docs: DataFrame,
    index_dir: str | None = None,
    bucket_bytes: int = 4 << 20,
    key_bits: int = 63,
) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Each group keeps the row with the most code points, breaking ties by smallest `doc_id`, nulls last. Null, empty
    and blank texts form one group, and exactly one occurrence of a repeated row is kept. The index is persisted to
    `index_dir` if provided. `bucket_bytes` and `key_bits` affect performance only, not the result.
    Texts of any length are read in full, other columns are ignored, and empty input produces empty output.

    Returns one row per document with `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` (the digest of the
    compared bytes) and `text_hash`.
    """
    spark = docs.sparkSession

    def compute() -> DataFrame:
        index_path = index_dir or new_folder(spark, "index")
        heap = store(_build_heap_table(docs, key_bits), f"{index_path}/heap")
        entries = heap.where(col("row") == col("entry"))
        depth, slots = _build_hash_directory(entries, bucket_bytes, key_bits)
        directory = store(spark.createDataFrame(slots), f"{index_path}/directory")
        bucketed = entries.withColumn("slot", shiftright("key", key_bits - depth)).join(
            broadcast(directory), "slot"
        )
        by_bucket = bucketed.select("bucket", "key", "entry", "body").groupBy("bucket")
        buckets = by_bucket.applyInArrow(
            _deduplicate_bucket, "bucket bigint, key bigint, entry bigint, link bigint"
        )
        return _select_canonical_docs(
            heap.join(
                store(buckets, f"{index_path}/buckets").select("entry", "link"), "entry"
            )
        )

    return run_and_materialize(spark, compute)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs`, keeping the canonical rows selected by `find_exact_duplicates`."""
    return join_decisions(docs, find_exact_duplicates(docs).where("kept")).select(
        "document.*"
    )


def _build_heap_table(docs: DataFrame, key_bits: int) -> DataFrame:
    """Build the heap table, deduplicating within each task so a heavily duplicated text does not skew its bucket."""

    def build_heap_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hash_table = _ChainedHashTable()
        row_ids = count(TaskContext.get().partitionId() << 33)
        for batch in slice_batches_by_bytes(batches):
            if hash_table.size > _MAX_CHAIN_BYTES_PER_TASK:
                hash_table = _ChainedHashTable()
            rows = []
            for text, row_id in zip(
                batch["text"].cast(pa.binary()).to_pylist(), row_ids, strict=False
            ):
                body = text.translate(None, _ASCII_SPACES)
                digest = hashlib.sha256(body).digest()
                key = int.from_bytes(digest[:8], "big") >> 64 - key_bits
                _, entry_id = hash_table.find_or_add(key, body, row_id)
                rows.append(
                    (
                        row_id,
                        entry_id,
                        key,
                        len(body),
                        digest,
                        body if entry_id == row_id else None,
                    )
                )
            doc_columns = [
                batch["doc_id"],
                batch["text_hash"],
                pc.utf8_length(batch["text"]).cast(pa.int64()),
            ]
            yield pa.record_batch(
                [*doc_columns, *zip(*rows, strict=True)], schema=_HEAP_SCHEMA
            )

    return docs.select(doc_id(), text_hash(), text_or_empty()).mapInArrow(
        build_heap_batches, from_arrow_schema(_HEAP_SCHEMA)
    )


def _build_hash_directory(
    entries: DataFrame, bucket_bytes: int, key_bits: int
) -> tuple[int, pa.Table]:
    """Return the global depth and slot table, doubling the directory to split overfull buckets up to a depth limit."""
    total_bytes = entries.agg(F.sum("body_bytes")).first()[0] or 0
    max_depth = min(
        (total_bytes // bucket_bytes).bit_length() + 3, key_bits, _MAX_DEPTH
    )
    prefix_sizes = (
        entries.groupBy(shiftright("key", key_bits - max_depth))
        .agg(F.sum("body_bytes"))
        .toArrow()
    )
    slot_bytes = np.bincount(
        prefix_sizes[0].to_numpy(), prefix_sizes[1].to_numpy(), minlength=1 << max_depth
    )
    depth, local_depths = 0, np.zeros(1, np.int64)
    while (
        depth < max_depth
        and (
            overfull := slot_bytes.reshape(1 << depth, -1).sum(axis=1) > bucket_bytes
        ).any()
    ):
        depth = depth + 1
        local_depths = np.repeat(local_depths + overfull, 2)
    slots = np.arange(1 << depth)
    unused_bits = depth - local_depths
    return depth, pa.table(
        {
            "slot": slots,
            "bucket": slots >> unused_bits << unused_bits,
            "local_depth": local_depths,
        }
    )


def _deduplicate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign a chain position to each entry in a bucket. Entries are streamed; only distinct bodies stay in memory."""
    hash_table = _ChainedHashTable()
    for batch in batches:
        positions = [
            hash_table.find_or_add(**row)[0]
            for row in batch.select(["key", "body", "entry"]).to_pylist()
        ]
        yield batch.drop_columns("body").append_column(
            "link", pa.array(positions, pa.int64())
        )


def _select_canonical_docs(df: DataFrame) -> DataFrame:
    sort_key = struct(
        -col("n_chars"), col("doc_id").isNull(), "doc_id", "text_hash", "row"
    )
    groups = df.groupBy("key", "link").agg(
        F.min(sort_key).alias("best"), F.count("*").alias("group_size")
    )
    return skew_aware_join(df, groups, ["key", "link"], "inner").select(
        "doc_id",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("best.row")).alias("kept"),
        lower(F.hex("sha256")).alias("text_sha256"),
        "text_hash",
    )
