"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from shardmill.llm.tokenizing import load_tokenizer_definition

Document = tuple[int | None, str | None, str | None]

# Column names that the operators also use, included to catch name collisions.
CONFLICTING_COLUMNS = "key row size start length score kept weight taken document text_hash occurrence kind pool copy".split()

_SYLLABLES = "ka lo mi nu re sa ti vo é ber tion ing".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


EDGE_CASE_DOCUMENTS: list[Document] = [
    (-5, None, "a"),
    (-4, "", None),
    (-3, " \t\r\n\v\f", "b"),
    (-2, "word", "é"),
    (
        -1,
        "İstanbul's  CAFE\u0301\u00a0 \u2003x 😀 12.5<|endoftext|>we'll 'rest\x00",
        None,
    ),
    (None, generate_text(1, 30), "a"),
    (2**40, generate_text(2, 40_000), "b"),
    (-7, generate_text(3, 50), "a"),
    (-7, generate_text(3, 50), "a"),
    (-7, generate_text(4, 60), "b"),
]


def documents(
    spark: SparkSession, rows: Iterable[Document], partitions: int = 3
) -> DataFrame:
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
        | dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
    )
    full_rows = [(*row, len(row[1] or ""), *CONFLICTING_COLUMNS) for row in rows]
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in full_rows], schema
    )
    return spark.createDataFrame(table).repartition(partitions)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_token_ids(
    tokenizer_name: str, texts: Iterable[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(load_tokenizer_definition(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def sorted_rows(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
