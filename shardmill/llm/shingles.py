"""Build sets of 64-bit word shingle hashes, and their rarest-first prefixes for prefix filtering."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from shardmill.llm.tasks import factorize_values, slice_batches_by_bytes
from shardmill.scratch import stage

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COUNTING_BYTES = 16 << 20
_FILTER_BITS = 24
_PREFIX_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["doc_id", "text_hash", "size"], pa.int64()),
        "fingerprint": pa.binary(),
        "typicality": pa.float64(),
        "prefix": pa.list_(pa.int64()),
    }
)


def iter_shingle_sets(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each `text`.

    A text with fewer than `width` words produces a single shingle, or an empty set if it has no words.
    """
    for chunk in slice_batches_by_bytes([batch]):
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(chunk["text"]))
        words = word_lists.flatten().cast(pa.binary())
        is_word = pc.binary_length(words).to_numpy() > 0
        vocabulary, indices = factorize_values(words)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[indices[is_word]]
        for start, end in pairwise(
            np.append(0, np.cumsum(is_word))[word_lists.offsets.to_numpy()].tolist()
        ):
            effective_width = min(width, end - start)
            shingles = hashes[start : end - max(effective_width - 1, 0)]
            for offset in range(1, effective_width):
                shingles = (
                    shingles * _HASH_MULTIPLIER
                    + hashes[start + offset : start + offset + len(shingles)]
                )
            sorted_shingles = np.sort(shingles.view(np.int64))
            yield sorted_shingles[_find_run_starts(sorted_shingles)]


def find_frequent_shingles(
    texts: DataFrame, width: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `limit` of the most frequent shingles, sorted by hash, and lower bounds on their document counts.

    All texts are scanned, but tasks emit only shingles that repeat within a batch, which avoids shuffling the rest.
    """

    def count_repeated_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, _COUNTING_BYTES):
            sorted_shingles = np.sort(
                np.concatenate(list(iter_shingle_sets(batch, width)))
            )
            shingles, repeats = np.unique(
                sorted_shingles[~_find_run_starts(sorted_shingles)], return_counts=True
            )
            yield pa.record_batch({"shingle": shingles, "documents": repeats + 1})

    partial_counts = texts.select("text").mapInArrow(
        count_repeated_shingles, "shingle bigint, documents bigint"
    )
    totals = stage(
        partial_counts.groupBy("shingle").agg(F.sum("documents").alias("documents"))
    )
    # Derive a cutoff from the histogram to avoid sending every partition's top `limit` rows to a single task.
    histogram = sorted(totals.groupBy("documents").count().collect(), reverse=True)
    ranks = accumulate(num_shingles for _, num_shingles in histogram)
    cutoff = next(
        (
            row.documents
            for row, rank in zip(histogram, ranks, strict=True)
            if rank > limit
        ),
        0,
    )
    top_shingles = totals.where(col("documents") > cutoff).toArrow().sort_by("shingle")
    return top_shingles["shingle"].to_numpy(), top_shingles["documents"].to_numpy()


def with_prefixes(
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    overlap: int,
    frequencies: tuple[np.ndarray, np.ndarray],
) -> DataFrame:
    """Replace `text` with the `size`, 128-bit `fingerprint`, `typicality` and `prefix` of its shingle set.

    Prefixes are just long enough to contain the first `overlap` shingles shared by any two sets that meet the similarity
    `threshold`. This holds for any consistent global ordering, so `frequencies` affects only the number of candidates.
    """
    frequencies_broadcast = texts.sparkSession.sparkContext.broadcast(frequencies)

    def compute_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_shingles, top_counts = frequencies_broadcast.value
        membership_filter = np.zeros(1 << _FILTER_BITS, bool)
        membership_filter[top_shingles >> 64 - _FILTER_BITS] = True
        for batch in slice_batches_by_bytes(batches):
            rows = []
            for shingles in iter_shingle_sets(batch, width):
                (filter_hits,) = membership_filter[
                    shingles >> 64 - _FILTER_BITS
                ].nonzero()
                indices = top_shingles[:-1].searchsorted(shingles[filter_hits])
                counts = np.ones(len(shingles), np.int64)
                counts[filter_hits] = np.where(
                    top_shingles[indices] == shingles[filter_hits],
                    top_counts[indices],
                    1,
                )
                prefix_length = (
                    len(shingles) - ceil(threshold * len(shingles)) + overlap
                )
                prefix = shingles[counts.argsort(kind="stable")[:prefix_length]]
                typicality = np.log(counts[filter_hits]).sum() / max(len(shingles), 1)
                rows.append(
                    (
                        len(shingles),
                        xxhash.xxh3_128_digest(shingles.tobytes()),
                        typicality,
                        prefix,
                    )
                )
            yield pa.record_batch(
                [batch["doc_id"], batch["text_hash"], *zip(*rows, strict=True)],
                schema=_PREFIX_SCHEMA,
            )

    return texts.mapInArrow(compute_prefixes, from_arrow_schema(_PREFIX_SCHEMA))


def with_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each `set_id` with `shingles`, the sorted shingle set of its `text` serialized as bytes."""

    def serialize_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            shingle_sets = pa.array(
                [shingles.tobytes() for shingles in iter_shingle_sets(batch, width)],
                pa.binary(),
            )
            yield pa.record_batch({"set_id": batch["set_id"], "shingles": shingle_sets})

    return texts.mapInArrow(serialize_shingle_sets, "set_id bigint, shingles binary")


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start
