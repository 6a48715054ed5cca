"""Hierarchical packing of documents into training sequences of several lengths (based on Yao et al., 2025)."""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shardmill.llm.documents import doc_id, text_or_empty
from shardmill.llm.tasks import WorkerSingleton, to_binary_array, slice_batches_by_bytes
from shardmill.llm.tokenizing import Encoder, get_min_id_dtype

_INTEGER_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "tier",
    "step_id",
    "rank",
)
_CHUNK_SCHEMA = pa.schema(
    {**dict.fromkeys(_INTEGER_COLUMNS, pa.int64()), "ids": pa.binary()}
)


class _Piece(NamedTuple):
    """A chunk of a document. Chunks sort by length first, and the other fields make the order deterministic."""

    length: int
    ids: bytes
    start: int
    doc_tokens: int
    has_id: bool
    doc_id: int | None

    def cut(self, length: int) -> tuple["_Piece", "_Piece"]:
        byte_offset = length * len(self.ids) // self.length
        tail = self._replace(
            length=self.length - length,
            ids=self.ids[byte_offset:],
            start=self.start + length,
        )
        return self._replace(length=length, ids=self.ids[:byte_offset]), tail


class _ContextWindow(NamedTuple):
    tier: int
    pieces: list[_Piece]

    @property
    def attention_cost(self) -> int:
        return sum(chunk.length**2 for chunk in self.pieces)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    tiers: Sequence[int] = (512, 1024, 2048),
    ranks: int = 8,
    max_padding: int = 8,
    pool_bytes: int = 4 << 20,
    epochs: int = 1,
) -> DataFrame:
    """Tokenize each text with the `tokenizer` definition, append `end_id`, and pack all tokens into sequences.

    Documents are chunked at the longest tier and hash-partitioned into pools of about `pool_bytes` of text, which
    tasks pack independently. Each chunk is assigned to the shortest tier it fits in. Tiers are packed longest first,
    and leftover space in their windows is filled from shorter tiers. If no whole chunk fits, one is split to fill the
    window, except that the longest tier allows up to `max_padding` padding tokens. Only a pool's last sequence can be
    shorter.

    Sequences with the same tier and similar attention cost form a step, in which each of the `ranks` trains on as many
    tokens as the longest tier holds. A pool's last step of each tier may be incomplete. For mixes that repeat
    documents, each pool is split into `epochs` smaller pools, so that up to that many duplicates of a chunk never share
    a sequence or a step.

    Returns one row per chunk: `doc_id`, its `start` and `length` within the document's `doc_tokens`, its `sequence_id`
    and `offset` in that sequence, the sequence's `tier`, `step_id` and `rank`, and its `ids` as little-endian 32-bit
    integers. Null or empty texts encode to just `end_id`, and duplicate rows are packed once per occurrence.
    Texts are read in full regardless of length, other columns are ignored, and empty input returns no rows.
    """
    tiers = sorted(tiers)
    if any(tier < 1 or tiers[-1] % tier for tier in tiers):
        raise ValueError(f"Every tier must divide the longest: {tiers}")
    if epochs < 1:
        raise ValueError(f"There must be at least one epoch: {epochs}")
    texts = docs.select(doc_id(), text_or_empty())
    encoder = WorkerSingleton(docs.sparkSession, Encoder, tokenizer)
    id_dtype = get_min_id_dtype(tokenizer, end_id)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            ids, doc_offsets = encoder.get().encode(batch["text"], end_id)
            yield _chunk_documents(
                batch["doc_id"], ids.astype(id_dtype), doc_offsets, tiers[-1]
            )

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sequence_ids = count(key[0].as_py() << 32)
        step_ids = count(key[0].as_py() << 32)
        for sorted_chunks in _separate_duplicates(
            _buffer_chunks(batches, 2 * pool_bytes), epochs
        ):
            steps = _balance_steps(
                _pack_windows(sorted_chunks, tiers, max_padding), tiers[-1], ranks
            )
            rows = [
                row
                for step in steps
                for row in _generate_step_rows(
                    step, next(step_ids), sequence_ids, id_dtype
                )
            ]
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=_CHUNK_SCHEMA)

    corpus_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    pool_id = pmod(
        xxhash64("doc_id", "start", "ids"), lit(math.ceil(corpus_bytes / pool_bytes))
    )
    chunks = texts.mapInArrow(
        tokenize_and_chunk,
        "length bigint, ids binary, start bigint, doc_tokens bigint, doc_id bigint",
    )
    return (
        chunks.withColumn("pool", pool_id)
        .groupBy("pool")
        .applyInArrow(pack_pool, from_arrow_schema(_CHUNK_SCHEMA))
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per packed sequence, with its unpadded `ids` and the chunk `lengths` for the attention mask."""
    sorted_chunks = array_sort(collect_list(struct("offset", "length", "ids")))
    sequences = chunks.groupBy("sequence_id", "tier", "step_id", "rank").agg(
        sorted_chunks.alias("pieces")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return sequences.withColumns({"lengths": col("pieces.length"), "ids": ids}).drop(
        "pieces"
    )


def _chunk_documents(
    doc_ids: pa.Array, ids: np.ndarray, doc_offsets: np.ndarray, max_length: int
) -> pa.RecordBatch:
    doc_tokens = np.diff(doc_offsets)
    doc_indices = np.repeat(np.arange(len(doc_tokens)), -(-doc_tokens // max_length))
    starts = (
        np.arange(len(doc_indices)) - np.searchsorted(doc_indices, doc_indices)
    ) * max_length
    chunk_offsets = np.append(doc_offsets[doc_indices] + starts, len(ids))
    return pa.record_batch(
        {
            "length": np.diff(chunk_offsets),
            "ids": to_binary_array(ids, chunk_offsets).cast(pa.binary()),
            "start": starts,
            "doc_tokens": doc_tokens[doc_indices],
            "doc_id": doc_ids.take(doc_indices),
        }
    )


def _buffer_chunks(
    batches: Iterable[pa.RecordBatch], max_tokens: int
) -> Iterator[list[_Piece]]:
    """Buffer a pool's chunks, flushing at `max_tokens` because identical rows hash to one pool and can overfill it."""
    buffer, num_tokens = [], 0
    for row in (
        row for batch in batches for row in batch.drop_columns("pool").to_pylist()
    ):
        buffer.append(_Piece(has_id=row["doc_id"] is not None, **row))
        num_tokens += row["length"]
        if num_tokens >= max_tokens:
            yield buffer
            buffer, num_tokens = [], 0
    if buffer:
        yield buffer


def _separate_duplicates(
    buffers: Iterable[list[_Piece]], epochs: int
) -> Iterator[list[_Piece]]:
    """Sort each buffer and split it round-robin. Duplicates are adjacent after sorting, so this separates them."""
    for sorted_chunks in map(sorted, buffers):
        yield from (
            sorted_chunks[epoch::epochs]
            for epoch in range(min(epochs, len(sorted_chunks)))
        )


def _pack_windows(
    sorted_chunks: list[_Piece], tiers: Sequence[int], max_padding: int
) -> Iterator[_ContextWindow]:
    while sorted_chunks:
        tier = tiers[bisect_left(tiers, sorted_chunks[-1].length)]
        window_chunks, free_space = [], tier
        while num_fitting := bisect_left(sorted_chunks, (free_space + 1,)):
            window_chunks.append(sorted_chunks.pop(num_fitting - 1))
            free_space -= window_chunks[-1].length
        if sorted_chunks and free_space > (max_padding if tier == tiers[-1] else 0):
            head, tail = sorted_chunks.pop(0).cut(free_space)
            window_chunks.append(head)
            insort(sorted_chunks, tail)
        yield _ContextWindow(tier, window_chunks)


def _balance_steps(
    windows: Iterable[_ContextWindow], tokens_per_rank: int, num_ranks: int
) -> Iterator[list[tuple[int, _ContextWindow]]]:
    """Yield each step's (rank, window) pairs, assigned by cost in snake order to balance the load across ranks."""
    for tier, tier_windows in groupby(windows, lambda window: window.tier):
        windows_by_cost = sorted(
            tier_windows, key=lambda window: -window.attention_cost
        )
        rank_order = [
            rank
            for round_idx in range(tokens_per_rank // tier)
            for rank in range(num_ranks)[:: -1 if round_idx % 2 else 1]
        ]
        for start in range(0, len(windows_by_cost), len(rank_order)):
            yield list(
                zip(
                    rank_order,
                    windows_by_cost[start : start + len(rank_order)],
                    strict=False,
                )
            )


def _generate_step_rows(
    step: list[tuple[int, _ContextWindow]],
    step_id: int,
    sequence_ids: Iterator[int],
    id_dtype: np.dtype,
) -> Iterator[tuple]:
    for rank, (tier, chunks) in step:
        sequence_id, offset = next(sequence_ids), 0
        for length, ids, start, doc_tokens, _, document_id in chunks:
            uint32_ids = np.frombuffer(ids, id_dtype).astype("<u4").tobytes()
            yield document_id, start, length, doc_tokens, sequence_id, offset, tier, step_id, rank, uint32_ids
            offset += length
