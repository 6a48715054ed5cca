"""Count tokens without materializing them."""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from shardmill.llm.documents import doc_id, text_or_empty
from shardmill.llm.tasks import (
    WorkerSingleton,
    to_binary_array,
    factorize_values,
    slice_batches_by_bytes,
)
from shardmill.llm.transducers import (
    SPACE,
    SPLIT_PATTERN,
    Alphabet,
    BpeMerger,
    PreTokenizer,
)

_WINDOW_CHARACTERS = 3 << 20
_REMEMBERED_PIECES = 500_000
_LONGEST_REMEMBERED = 16


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Return each document's `doc_id`, `n_bytes` and `n_tokens` under the tokenizer defined by `tokenizer_json`.

    The tokenizer must be a lowercasing byte-level BPE with an end-of-word suffix. It is compiled into transducers once
    per worker, and no shuffle is needed. Special tokens are not added, but any that appear in a text count as one token
    each. Null, empty and blank texts have zero tokens, and duplicate rows are counted separately.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    _validate_tokenizer(json.loads(tokenizer_json))
    counter = WorkerSingleton(docs.sparkSession, TokenCounter, tokenizer_json)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            n_tokens = counter.get().count(batch["text"].to_pylist())
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(n_tokens)
            )

    texts = docs.select(
        doc_id(),
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        text_or_empty(),
    )
    return texts.mapInArrow(
        count_partition_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


class TokenCounter:
    """Counts tokens by running a batch of texts through the transducers as a single space-delimited stream."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        self._alphabet = Alphabet(Tokenizer.from_str(tokenizer_json))
        self._splitter = PreTokenizer()
        self._merger = BpeMerger(
            config["model"]["merges"], config["model"]["end_of_word_suffix"]
        )
        self._counted: dict[bytes, int] = {}

    def count(self, texts: list[str]) -> np.ndarray:
        plain_texts, added_token_counts = zip(
            *(self._added.subn(" ", text) for text in texts), strict=True
        )
        normalized = [self._alphabet.composed(text) + " " for text in plain_texts]
        stream = "".join(normalized)
        text_offsets = np.cumsum([0, *map(len, normalized)])
        counts = np.array(added_token_counts, np.int64)
        start = 0
        while start < len(stream):
            end = (
                stream.index(" ", min(start + _WINDOW_CHARACTERS, len(stream) - 1)) + 1
            )
            piece_starts, piece_counts = self._count_pieces(stream[start:end])
            counts += np.diff(
                np.append(0, np.cumsum(piece_counts))[
                    np.searchsorted(start + piece_starts, text_offsets)
                ]
            )
            start = end
        return counts

    def _count_pieces(self, window: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and token count of each pre-tokenized piece in `window`."""
        code_points, char_classes = self._alphabet.read(window)
        is_start = self._splitter.piece_starts(char_classes)
        is_non_space = char_classes != SPACE
        bounds = np.flatnonzero(np.append(is_start[is_non_space], True))
        pieces, indices = factorize_values(
            to_binary_array(code_points[is_non_space], bounds)
        )
        if len(self._counted) > _REMEMBERED_PIECES:
            self._counted.clear()
        token_counts = np.array(
            [self._counted.get(piece) or self._count_piece(piece) for piece in pieces],
            np.int64,
        )
        return np.flatnonzero(is_start), token_counts[indices]

    def _count_piece(self, code_points: bytes) -> int:
        token_count = self._merger.count(code_points.decode("utf-32-le").encode())
        if len(code_points) <= 4 * _LONGEST_REMEMBERED:
            self._counted[code_points] = token_count
        return token_count


def _validate_tokenizer(config: dict) -> None:
    normalizers = [
        step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
    ]
    splitters = [
        step.get("pattern", step["type"])
        for step in (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    ]
    if (
        normalizers != ["NFC", "Replace", "Lowercase"]
        or splitters != [{"Regex": SPLIT_PATTERN}, "ByteLevel"]
        or not config["model"].get("end_of_word_suffix")
    ):
        raise ValueError(
            "Only a lower-casing byte-level BPE tokenizer with word ends can be compiled."
        )
