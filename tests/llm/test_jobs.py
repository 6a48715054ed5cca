"""End-to-end tests for the jobs and the corpus pipeline. The junk texts and addresses are synthetic."""

import hashlib
import struct
import zlib
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shardmill.llm import jobs
from shardmill.scratch import stage
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    reference_token_ids,
    generate_text,
    split_words,
)
from tests.support.compare import assert_same_rows, run_statement

COLUMNS = {
    jobs.packed_sequences: "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    jobs.token_counts: "doc_id n_bytes n_tokens over_limit:boolean",
    jobs.source_mix: "doc_id size source_size target:double taken",
    jobs.personal_data: "doc_id n_email n_ip n_card n_phone base_sha256:string spans:string",
    jobs.quality_scores: "doc_id held_out:boolean score:double predicted:int",
    jobs.token_id_files: "doc_id start n_tokens ids_crc32",
    jobs.near_copy_groups: "doc_id n_shingles component_id",
    jobs.exact_copy_groups: "doc_id keep_id group_size kept:boolean text_sha256:string",
    jobs.url_verdicts: "page_id host:string path:string rule:string verdict:string",
    jobs.nearest_vectors: "query_id rank:int vec_id score:double",
    corpus_pipeline.run: "doc_id start length ids_crc32 doc_tokens sequence_id offset",
}


@pytest.fixture(scope="module")
def on_empty_tables(spark, test_data, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(test_data / f"sf0.001/{name}.parquet").empty_table(),
            input_dir / f"{name}.parquet",
        )
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(lambda job: job(spark, str(input_dir)), job)
            for job in COLUMNS
        }


@pytest.mark.parametrize("job", COLUMNS)
def test_empty_input_returns_empty_result_with_expected_schema(on_empty_tables, job):
    result = on_empty_tables[job].result()
    expected = [
        tuple(f"{column}:bigint".split(":")[:2]) for column in COLUMNS[job].split()
    ]
    assert result.dtypes[: len(expected)] == expected
    assert result.collect() == []


@pytest.mark.parametrize("job", [jobs.exact_copy_groups, jobs.near_copy_groups])
def test_job_matches_reference_sql(spark, test_data, job):
    input_dir = str(test_data / "sf0.01")
    assert_same_rows(job(spark, input_dir), run_statement(job.__name__, input_dir))


def test_checksums_and_span_lists_match_outputs(spark, tmp_path):
    text = "😀 10.0.0.1 a@b.example"
    documents(spark, [(1, None, "a"), (2, text, "a")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def collect_rows(job, num_columns):
        return sorted(row[:num_columns] for row in job(spark, str(tmp_path)).collect())

    def compute_lengths_and_checksums(tokenizer_name, end_id):
        encoded = [
            [*ids, end_id] for ids in reference_token_ids(tokenizer_name, [None, text])
        ]
        return [
            (len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
            for ids in encoded
        ]

    empty, non_empty = compute_lengths_and_checksums(jobs.WORD_TOKENIZER, 1)
    assert collect_rows(jobs.packed_sequences, 4) == [
        (1, 0, *empty),
        (2, 0, *non_empty),
    ]
    empty, non_empty = compute_lengths_and_checksums(jobs.BYTE_TOKENIZER, 2)
    assert collect_rows(jobs.token_id_files, 4) == [(1, 0, *empty), (2, 1, *non_empty)]
    no_spans, two_spans = (
        (hashlib.sha256(spans.encode()).hexdigest(), spans)
        for spans in ("", "email:11:22,ip:2:10")
    )
    assert collect_rows(jobs.personal_data, 7) == [
        (1, 0, 0, 0, 0, *no_spans),
        (2, 1, 1, 0, 0, *two_spans),
    ]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    good_rows = [
        (doc_id, generate_text(doc_id, 150), f"source {doc_id % 4}")
        for doc_id in range(100, 200)
    ]
    junk_rows = [
        (doc_id, generate_text(doc_id, 80).upper().replace(" ", "!! "), "junk")
        for doc_id in range(200, 300)
    ]
    duplicate_rows = [
        (300, generate_text(100, 150) + "\n", "a"),
        (301, generate_text(101, 150) + " more", "a"),
    ]
    labels = [(doc_id, int(doc_id < 200)) for doc_id in range(100, 300)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = documents(
        spark, [*EDGE_CASE_DOCUMENTS, *good_rows, *junk_rows, *duplicate_rows]
    )
    outputs = {}
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name, step in corpus_pipeline.STAGES:
        assert docs.dtypes == documents(spark, []).dtypes
        docs = stage(step(spark, docs, str(tmp_path)))
        outputs[name] = docs.collect()

    def get_doc_ids(stage_name):
        return sorted(
            row.doc_id
            for row in outputs[stage_name]
            if row.doc_id not in (None, -1, -2, -3)
        )

    assert get_doc_ids("quality") == [-7, -7, -7, *range(100, 200), 300, 301, 2**40]
    assert get_doc_ids("exact_dedup") == [-7, -7, *range(101, 200), 300, 301, 2**40]
    assert get_doc_ids("near_dedup") == [-7, -7, *range(101, 200), 300, 2**40]
    assert None in {row.doc_id for row in outputs["near_dedup"]}
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in outputs[name])
        for name in ("near_dedup", "mix_sources")
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=4)
    encoded = reference_token_ids(
        jobs.WORD_TOKENIZER, [row.text for row in outputs["mix_sources"]]
    )
    assert sum(chunk.length for chunk in outputs["packing"]) == sum(
        len(ids) + 1 for ids in encoded
    )
