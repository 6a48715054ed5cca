"""Shared utilities for operator code that runs on Python workers."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

T = TypeVar("T")


class WorkerSingleton(Generic[T]):
    """An object built lazily from broadcast data, once per Python worker, and cached across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[[Any], T], source: Any):
        self._build = factory
        self._shelf = spark.sparkContext.broadcast({"source": source})

    def get(self) -> T:
        cache = self._shelf.value
        if "built" not in cache:
            cache["built"] = self._build(cache["source"])
        return cache["built"]


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most `limit` bytes of `text` plus one row, to bound the size of arrays derived from them."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array over `items`, with one value for each pair of consecutive `bounds`."""
    offsets = np.asarray(bounds, np.int64) * items.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(items)],
    )


def factorize_values(values: pa.Array) -> tuple[list, np.ndarray]:
    """Dictionary-encode `values`, returning the distinct values and each input value's index into them."""
    encoded = values.dictionary_encode()
    return (
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
    )
