"""Read and write a corpus as compressed files of token ids.

A corpus folder contains `*.tok` files and a Parquet `manifest` with each file's token offset. The file layout is

    "TOK2" | document count | crc32 of the table | table of (doc_id, has_id, n_tokens) | range-coded blocks

in little-endian byte order. A document never spans files, but blocks can cross document boundaries.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shardmill.llm.documents import doc_id, text_hash, text_or_empty
from shardmill.llm.prefix_sums import with_prefix_sum
from shardmill.llm.range_coder import (
    IDS_PER_BLOCK,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
    split_blocks,
)
from shardmill.llm.tasks import WorkerSingleton, to_binary_array, slice_batches_by_bytes
from shardmill.llm.tokenizing import Encoder
from shardmill.scratch import stage, store
from shardmill.storage import exists, qualify, task_filesystem, temporary_folder

# Blocks can only be decoded by the model that encoded them, so bump this version whenever the model changes.
_MAGIC = b"TOK2"
_HEADER, _HEADER_BYTES = "<4s2I", 12
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_BLOCKS_PER_BATCH = 2048
_DOCUMENTS_PER_BATCH = 512


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_json: str,
    end_id: int,
    ids_per_file: int = 7_000_000,
) -> DataFrame:
    """Tokenize each text using `tokenizer_json`, append `end_id`, and write the token ids in ascending `doc_id` order.

    Each task writes one range partition and rolls over to a new file after reaching `ids_per_file`. Files are committed
    by rename and the manifest is written last, so task retries and aborted runs never expose partial output to readers.

    Returns the manifest: `file`, `documents`, `n_tokens`, `n_bytes` and `start`, the file's token offset in the corpus.
    A null or empty text is encoded as just `end_id`. Null document ids sort first, and ties are broken by text hash.
    A document is never split across files, other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = qualify(spark, folder)
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a corpus.")
    encoder = WorkerSingleton(spark, Encoder, tokenizer_json)
    keys = ["doc_id", "text_hash"]
    sorted_docs = (
        docs.select(doc_id(), text_hash(), text_or_empty())
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
    )

    with temporary_folder(spark, folder, "_incoming") as staging_folder:

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for file_index, (table, ids) in enumerate(
                _iter_file_contents(batches, encoder, end_id, ids_per_file)
            ):
                file_name = (
                    f"{TaskContext.get().partitionId():08d}-{file_index:06d}.tok"
                )
                file_size = _write_file(
                    f"{staging_folder}/{uuid4().hex}",
                    f"{folder}/{file_name}",
                    table,
                    ids,
                )
                entry = {
                    "file": file_name,
                    "documents": len(table),
                    "n_tokens": len(ids),
                    "n_bytes": file_size,
                }
                yield pa.RecordBatch.from_pylist([entry])

        files = stage(
            sorted_docs.mapInArrow(
                write_partition,
                "file string, documents bigint, n_tokens bigint, n_bytes bigint",
            )
        )
    return store(
        with_prefix_sum(files, "start", col("n_tokens"), ["file"]), f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the corpus, `n_tokens` and `ids` (little-endian 32-bit integers).

    A corrupt file fails the job with `CorruptBlockError`.
    """
    folder = qualify(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            table, ids = _read_file(f"{folder}/{entry['file']}")
            doc_offsets = np.append(0, np.cumsum(table["n_tokens"], dtype=np.int64))
            for start in range(0, len(table), _DOCUMENTS_PER_BATCH):
                rows = table[start : start + _DOCUMENTS_PER_BATCH]
                offsets = doc_offsets[start : start + len(rows) + 1]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(rows["doc_id"].copy(), mask=~rows["has_id"]),
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(
                            ids[offsets[0] : offsets[-1]], offsets - offsets[0]
                        ).cast(pa.binary()),
                    }
                )

    manifest = spark.read.parquet(f"{folder}/manifest")
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    files = manifest.select("file", "start").repartitionByRange(num_partitions, "file")
    return files.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _iter_file_contents(
    batches: Iterable[pa.RecordBatch],
    encoder: WorkerSingleton[Encoder],
    end_id: int,
    ids_per_file: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    table_bytes, id_bytes = bytearray(), bytearray()
    for batch in slice_batches_by_bytes(batches, limit=min(2 << 20, ids_per_file)):
        ids, doc_offsets = encoder.get().encode(batch["text"], end_id)
        rows = np.empty(len(batch), _DOCUMENT_DTYPE)
        rows["doc_id"], rows["has_id"] = (
            batch["doc_id"].fill_null(0),
            batch["doc_id"].is_valid(),
        )
        rows["n_tokens"] = np.diff(doc_offsets)
        table_bytes += rows.tobytes()
        id_bytes += ids.tobytes()
        if len(id_bytes) >= 4 * ids_per_file:
            yield np.frombuffer(table_bytes, _DOCUMENT_DTYPE), np.frombuffer(
                id_bytes, "<u4"
            )
            table_bytes, id_bytes = bytearray(), bytearray()
    if table_bytes:
        yield np.frombuffer(table_bytes, _DOCUMENT_DTYPE), np.frombuffer(
            id_bytes, "<u4"
        )


def _write_file(staging_uri: str, uri: str, table: np.ndarray, ids: np.ndarray) -> int:
    filesystem, staging_path = task_filesystem(staging_uri)
    with filesystem.open_output_stream(staging_path) as output:
        output.write(
            struct.pack(_HEADER, _MAGIC, len(table), zlib.crc32(table.tobytes()))
            + table.tobytes()
        )
        for start in range(0, len(ids), _BLOCKS_PER_BATCH * IDS_PER_BLOCK):
            output.write(
                b"".join(
                    encode_blocks(
                        ids[start : start + _BLOCKS_PER_BATCH * IDS_PER_BLOCK]
                    )
                )
            )
        file_size = output.tell()
    filesystem.move(staging_path, task_filesystem(uri)[1])
    return file_size


def _read_file(uri: str) -> tuple[np.ndarray, np.ndarray]:
    filesystem, path = task_filesystem(uri)
    with filesystem.open_input_stream(path) as source:
        data = memoryview(source.read())
    magic, num_documents, checksum = struct.unpack(
        _HEADER, bytes(data[:_HEADER_BYTES]).ljust(_HEADER_BYTES)
    )
    table_end = _HEADER_BYTES + num_documents * _DOCUMENT_DTYPE.itemsize
    if magic != _MAGIC:
        raise CorruptBlockError(
            f"{uri} is damaged or in another format than {_MAGIC.decode()}."
        )
    if zlib.crc32(data[_HEADER_BYTES:table_end]) != checksum:
        raise CorruptBlockError(f"The document table of {uri} is damaged.")
    table = np.frombuffer(data[_HEADER_BYTES:table_end], _DOCUMENT_DTYPE)
    blocks = list(split_blocks(data[table_end:]))
    ids = np.empty(table["n_tokens"].sum(dtype=np.int64), "<u4")
    if len(blocks) != -(-len(ids) // IDS_PER_BLOCK):
        raise CorruptBlockError(
            f"{uri} does not hold the blocks that its documents need."
        )
    for start in range(0, len(blocks), _BLOCKS_PER_BATCH):
        for block_index, block in enumerate(
            decode_blocks(blocks[start : start + _BLOCKS_PER_BATCH]), start
        ):
            ids[block_index * IDS_PER_BLOCK : (block_index + 1) * IDS_PER_BLOCK] = block
    return table, ids
