"""Encode texts to token IDs that exactly match the output of the `tokenizers` library.

Words repeat across a corpus, so texts are split at boundaries no token can span and only cache misses are tokenized.
"""

import json
import os
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shardmill.llm.tasks import to_binary_array, flatten_bytes

# Direct-mapped cache with 2**21 slots, each holding one word of up to 15 bytes and 7 token IDs.
_CACHE_BITS, _KEY_BYTES, _CACHED_IDS = 21, 15, 7
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * min(count, 8)) - 1 for count in range(_KEY_BYTES + 2)], np.uint64
)
_HIGH_BYTE_MASKS = np.append(np.zeros(8, np.uint64), _LOW_BYTE_MASKS[[*range(8), 7]])
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORDS_PER_RUN, _RUNS_PER_CALL = 128, 1024

_ASCII_SPACES = b" \t\n\v\f\r"
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_UNICODE_SPACE_MARKERS = b"\x80\x81\x9a\xc2"
_PROBE_TEXT = "The cat's  hat, it is said,\n\n costs 1234.5  euros.\tÉtonnant: éh!! (New York) don't.\n"


def load_tokenizer_definition(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON file from `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


def get_min_id_dtype(definition: str, *extra_ids: int) -> np.dtype:
    config = json.loads(definition)
    vocabulary = config["model"]["vocab"]
    max_id = (
        max(vocabulary.values()) if isinstance(vocabulary, dict) else len(vocabulary)
    )
    return np.min_scalar_type(
        max([max_id, *(token["id"] for token in config["added_tokens"]), *extra_ids])
    )


class Encoder:
    """Batch text encoder with a word cache. Falls back to encoding whole texts if tokens can span words."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._id_type = np.min_scalar_type(max(vocabulary.values()))
        self._token_bytes = _token_bytes(json.loads(definition), vocabulary)
        slot_dtype = [
            ("low", "u8"),
            ("high", "u8"),
            ("count", self._id_type),
            ("ids", self._id_type, _CACHED_IDS),
        ]
        self._cache = np.zeros(1 << _CACHE_BITS, slot_dtype)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._cuts = _build_word_boundary_table("".join(added_tokens).encode())
        probe = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        if (
            self.encode(pa.array([probe]))[0].tolist()
            != self._tokenizer.encode(probe, add_special_tokens=False).ids
        ):
            self._cuts[:], self._token_bytes, self._cache = (
                False,
                None,
                np.zeros_like(self._cache),
            )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of 32-bit token IDs and per-text offsets, appending `end_id` to each text if given."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = self._may_cut(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids, id_offsets = self._encode_words(data, word_offsets)
        ids = ids.astype("<u4")
        offsets = id_offsets[np.searchsorted(word_offsets, text_offsets)]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a word boundary mask with one entry before each byte and one after the last."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
        is_boundary[
            after_multibyte[
                np.isin(data[after_multibyte - 2], list(_UNICODE_SPACE_MARKERS))
            ]
        ] = False
        return is_boundary

    def _encode_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        low, high, slots = _compute_cache_keys(data, offsets)
        cached = self._cache.take(slots)
        misses = np.flatnonzero((cached["low"] != low) | (cached["high"] != high))
        counts = cached["count"].astype(np.int64)
        counts[misses] = 0
        cached_ids = cached["ids"][
            np.tri(_CACHED_IDS + 1, _CACHED_IDS, -1, bool).take(counts, axis=0)
        ]

        new_words = to_binary_array(data, offsets).take(misses).dictionary_encode()
        new_bytes, new_offsets = flatten_bytes(
            to_binary_array(*self._ask(new_words.dictionary)).take(new_words.indices)
        )
        new_ids = new_bytes.view(self._id_type)
        new_offsets = new_offsets // self._id_type.itemsize
        new_counts = np.diff(new_offsets)
        ids = np.insert(
            cached_ids, np.repeat(np.cumsum(counts)[misses], new_counts), new_ids
        )
        counts[misses] = new_counts

        entries = np.empty(len(misses), self._cache.dtype)
        entries["low"], entries["high"], entries["count"] = (
            low[misses],
            high[misses],
            new_counts,
        )
        entries["ids"] = np.pad(new_ids, (0, _CACHED_IDS))[
            new_offsets[:-1, None] + np.arange(_CACHED_IDS)
        ]
        is_cacheable = (new_counts <= _CACHED_IDS) & (
            offsets[misses + 1] - offsets[misses] <= _KEY_BYTES
        )
        self._cache.put(slots[misses[is_cacheable]], entries.compress(is_cacheable))
        return ids, np.append(0, np.cumsum(counts))

    def _ask(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and per-word offsets. For speed, encode runs of words if the output can be split by word."""
        data, offsets = flatten_bytes(words)
        can_concat = self._may_cut(data)[offsets] & (self._token_bytes is not None)
        can_concat[::_WORDS_PER_RUN] = False
        runs = to_binary_array(data, offsets[~can_concat]).to_numpy(
            zero_copy_only=False
        )
        encoded = []
        for start in range(0, len(runs), _RUNS_PER_CALL):
            texts = [
                run.decode(errors="replace")
                for run in runs[start : start + _RUNS_PER_CALL]
            ]
            encoded += [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        ids = np.fromiter(chain.from_iterable(encoded), self._id_type)
        if self._token_bytes is None:
            return ids, np.cumsum([0, *map(len, encoded)])
        return ids, np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )


def _compute_cache_keys(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack each word's first 15 bytes and length into two 64-bit integers and return them with its cache slot."""
    uint64_windows = np.ndarray(
        len(data) + 9, "<u8", np.pad(data, (0, 16)), strides=(1,)
    )
    starts = offsets[:-1]
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES + 1)
    low = uint64_windows[starts] & _LOW_BYTE_MASKS.take(lengths)
    high = uint64_windows[starts + 8] & _HIGH_BYTE_MASKS.take(lengths) | lengths.view(
        np.uint64
    ) << np.uint64(56)
    mixed = (low ^ high * _HASH_MULTIPLIER) * _HASH_MULTIPLIER
    return (
        low,
        high,
        (
            (mixed ^ mixed >> np.uint64(32)) * _HASH_MULTIPLIER
            >> np.uint64(64 - _CACHE_BITS)
        ).view(np.int64),
    )


def _token_bytes(config: dict, vocabulary: dict[str, int]) -> np.ndarray | None:
    """Return each token's byte length by ID, or None unless the tokenizer is byte-level and preserves its input."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
    ):
        return None
    return np.bincount(list(vocabulary.values()), list(map(len, vocabulary))).astype(
        np.int64
    )


def _build_word_boundary_table(added_tokens: bytes) -> np.ndarray:
    """Build a byte-pair lookup table of word boundaries: before whitespace, or between a letter and punctuation."""
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[ord("!") :, list(_ASCII_SPACES)] = True
    is_boundary[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    is_boundary[list(added_tokens[:-1]), list(added_tokens[1:])] = False
    return is_boundary.ravel()
