"""Tests for token encoding, counting and storage against the `tokenizers` library. Corrupt files are synthetic."""

import json
import random
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from shardmill.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from shardmill.llm.range_coder import (
    IDS_PER_BLOCK,
    CorruptBlockError,
    _MixtureModel,
    decode_blocks,
    encode_blocks,
    split_blocks,
)
from shardmill.llm.token_counts import TokenCounter, count_tokens
from shardmill.llm.token_files import _read_file, read_token_files, write_token_files
from shardmill.llm.tokenizing import Encoder, load_tokenizer_definition
from shardmill.llm.transducers import BpeMerger
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sorted_rows,
    reference_token_ids,
    generate_text,
    unpack_token_ids,
)

FRAGMENTS = [
    *"'''' srevltmdSRLa1.,!|<>\n\n\t\r\x00\x1c\x85\xa0\u2003\u3000\u1680\u0301\u0338\ufeffİΣßéÀ²漢😀\u1100\u1161",
    *[
        "  ",
        "<|endoftext|>",
        "<|startoftext|>",
        "</w>",
        "the",
        "internationalization",
        "ing",
    ],
]


def edge_case_texts():
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(6_000)
    ]
    code_points = [
        code_point
        for code_point in range(0, 0x20000, 3)
        if not 0xD800 <= code_point < 0xE000
    ]
    unicode_texts = [
        " a".join(map(chr, code_points[start : start + 200]))
        for start in range(0, len(code_points), 200)
    ]
    return [
        *random_texts,
        *unicode_texts,
        "a" * 20_001,
        "ab" * 999 + "!" * 777,
        generate_text(1, 3_000).replace(" ", ""),
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_token_ids_match_reference_with_cold_and_warm_cache(name):
    texts = edge_case_texts()
    encoder = Encoder(load_tokenizer_definition(name))
    expected = reference_token_ids(name, texts)
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
    assert encoder.encode(pa.array(["", ""]), end_id=7)[0].tolist() == [7, 7]


def test_context_dependent_tokenizer_encodes_whole_texts():
    config = json.loads(load_tokenizer_definition(BYTE_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "One,\ntwo. Three"
    definition = json.dumps(config)
    assert (
        Encoder(definition).encode(pa.array([text]))[0].tolist()
        == Tokenizer.from_str(definition).encode(text).ids
    )


def test_transducer_token_counts_match_reference():
    texts = edge_case_texts()
    counts = TokenCounter(load_tokenizer_definition(WORD_TOKENIZER)).count(texts)
    assert counts.tolist() == list(map(len, reference_token_ids(WORD_TOKENIZER, texts)))


def test_counts_all_tokens_in_text_longer_than_window():
    chunk = generate_text(1, 1_000) + " "
    (expected,) = map(len, reference_token_ids(WORD_TOKENIZER, [chunk]))
    counts = TokenCounter(load_tokenizer_definition(WORD_TOKENIZER)).count(
        [chunk, chunk * 1_200, chunk]
    )
    assert counts.tolist() == [expected, expected * 1_200, expected]


def test_transition_cache_eviction_does_not_change_counts():
    model = json.loads(load_tokenizer_definition(WORD_TOKENIZER))["model"]
    words = ["internationalization", "zzqx", "a"] * 3
    merger = BpeMerger(model["merges"], model["end_of_word_suffix"], max_transitions=7)
    assert [merger.count(word.encode()) for word in words] == list(
        map(len, reference_token_ids(WORD_TOKENIZER, words))
    )


def test_counts_tokens_in_edge_case_documents(spark):
    encoded = reference_token_ids(
        WORD_TOKENIZER, [text for _, text, _ in EDGE_CASE_DOCUMENTS]
    )
    expected = [
        (row[0], len((row[1] or "").encode()), len(ids))
        for row, ids in zip(EDGE_CASE_DOCUMENTS, encoded, strict=True)
    ]
    counts = count_tokens(
        documents(spark, EDGE_CASE_DOCUMENTS), load_tokenizer_definition(WORD_TOKENIZER)
    )
    assert sorted_rows(counts.collect()) == sorted_rows(expected)


def test_count_tokens_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(documents(spark, []), load_tokenizer_definition(BYTE_TOKENIZER))


@pytest.mark.parametrize("length", [1, 64, IDS_PER_BLOCK, 5 * IDS_PER_BLOCK + 1])
def test_range_coder_round_trips_arbitrary_ids(length):
    rng = np.random.default_rng(length)
    distinct_ids = rng.permutation(200_000)[:IDS_PER_BLOCK]
    skewed_ids = rng.zipf(1.5, 9_000) % 999
    ids = np.concatenate(
        [distinct_ids, np.zeros(5_000), np.arange(5_000) % 7, skewed_ids]
    )[:length].astype("<u4")
    assert np.array_equal(np.concatenate(list(decode_blocks(encode_blocks(ids)))), ids)


def test_blocks_are_encoded_and_decoded_independently():
    ids = (np.random.default_rng(0).zipf(1.5, 3 * IDS_PER_BLOCK) % 999).astype("<u4")
    middle_block = encode_blocks(ids)[1]
    assert encode_blocks(ids[IDS_PER_BLOCK : 2 * IDS_PER_BLOCK]) == [middle_block]
    assert np.array_equal(
        next(decode_blocks([middle_block])), ids[IDS_PER_BLOCK : 2 * IDS_PER_BLOCK]
    )


@pytest.mark.parametrize(
    "ids",
    [
        np.random.default_rng(0).random(IDS_PER_BLOCK) < 0.03,
        np.arange(IDS_PER_BLOCK) % 16,
        np.array([0, 0, 1, 1] * (IDS_PER_BLOCK // 4)),
    ],
    ids=["order 0", "order 1", "order 2"],
)
def test_each_context_order_improves_compression(ids):
    (block,) = encode_blocks(ids.astype("<u4"))
    assert 8 * len(block) / IDS_PER_BLOCK < 0.45


def test_mixture_model_adapts_after_every_token():
    model = _MixtureModel(np.array([50]))
    widths = [model.consume(np.zeros(1, np.int16))[1].item() for _ in range(30)]
    assert all(earlier < later for earlier, later in pairwise(widths))


def test_model_counts_refresh_when_token_count_doubles():
    model = _MixtureModel(np.array([2]))
    counts = set()
    for _ in range(IDS_PER_BLOCK):
        model.consume(np.zeros(1, np.int16))
        counts.add(int(model._counts[0]) - 1)
    assert sorted(counts) == [0, 64, 128, 256, 512, 1024, 2048]


def test_order_2_model_distinguishes_contexts_in_large_alphabet():
    def get_encoded_size(context_id):
        ids = np.concatenate(
            [np.arange(600), np.tile([0, 1, 2, context_id, 1, 3], 580)]
        )
        return len(encode_blocks(ids.astype("<u4"))[0])

    assert get_encoded_size(512) < 1.05 * get_encoded_size(511)


def test_detects_corrupt_and_truncated_blocks():
    (block,) = encode_blocks(np.arange(50, dtype="<u4"))
    bit_flipped_blocks = [
        block[:i] + bytes([block[i] ^ 4]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in (*bit_flipped_blocks, block[:-1], block[:3]):
        with pytest.raises(CorruptBlockError):
            list(split_blocks(memoryview(corrupt_block)))


def test_token_files_round_trip_all_documents_in_order(spark, tmp_path):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((doc_id, generate_text(doc_id, 300), "a") for doc_id in range(60)),
    ]
    docs = documents(spark, rows)
    tokenizer = load_tokenizer_definition(BYTE_TOKENIZER)
    manifest = write_token_files(
        docs, str(tmp_path), tokenizer, end_id=2, ids_per_file=4_000
    )
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )

    encoded = reference_token_ids(BYTE_TOKENIZER, [text for _, text, _ in rows])
    expected = [(row[0], [*ids, 2]) for row, ids in zip(rows, encoded, strict=True)]
    assert sorted_rows(
        (row.doc_id, unpack_token_ids(row.ids)) for row in actual
    ) == sorted_rows(expected)
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    files = sorted(tmp_path.glob("*.tok"))
    assert [path.name for path in files] == sorted(
        row.file for row in manifest.collect()
    )
    assert len(files) > 8

    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), tokenizer, end_id=2)
    files[0].write_bytes(files[0].read_bytes()[:-1])
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_rejects_token_file_in_older_format(tmp_path):
    (tmp_path / "old.tok").write_bytes(b"TOK1" + bytes(8))
    with pytest.raises(CorruptBlockError, match="another format"):
        _read_file(f"file:{tmp_path}/old.tok")
