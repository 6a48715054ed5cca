"""Tests for the quality classifier. The junk texts are synthetic."""

import pytest
from pyspark.sql.functions import col, crc32, when

from shardmill.llm.jobs import fit_quality_model, quality_scores
from shardmill.llm.quality import filter_by_quality, quality_score, train_quality_model
from shardmill.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, sorted_rows, generate_text


def junk(seed):
    return generate_text(seed, 80).upper().replace(" ", "!! ")


def labels_frame(spark, pairs):
    return spark.createDataFrame(pairs, "doc_id bigint, label int")


def test_held_out_scores_are_accurate_and_calibrated(spark, test_data):
    input_dir = str(test_data / "sf0.1")
    rows = (
        quality_scores(spark, input_dir)
        .filter("held_out")
        .join(read_table(spark, input_dir, "labels"), "doc_id")
        .collect()
    )
    for label, min_recall in ((1, 0.97), (0, 0.93)):
        is_correct = [row.predicted == label for row in rows if row.quality == label]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0
    assert sum((row.score - row.quality) ** 2 for row in rows) / len(rows) < 0.02


def test_held_out_labels_do_not_leak_into_training(spark, test_data, tmp_path):
    input_dir = str(test_data / "sf0.001")
    flipped_label = when(
        crc32(col("doc_id").cast("string")) % 4 == 2, 1 - col("quality")
    ).otherwise(col("quality"))
    read_table(spark, input_dir, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, input_dir, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert fit_quality_model(spark, input_dir) == fit_quality_model(
        spark, str(tmp_path)
    )


def test_scores_edge_case_documents_and_preserves_schema(spark):
    examples = [
        (doc_id, generate_text(doc_id, 80) if doc_id % 2 else junk(doc_id), "a")
        for doc_id in range(100, 300)
    ]
    labels = [
        *((doc_id, doc_id % 2) for doc_id, _, _ in examples),
        (101, 1),
        (None, 0),
        (-5, 0),
        (-2, None),
        (-1, 7),
    ]
    docs = documents(spark, [*EDGE_CASE_DOCUMENTS, *examples])
    model = train_quality_model(docs, labels_frame(spark, labels), sample_size=150)
    assert all(
        0 <= score <= 1 for (score,) in docs.select(quality_score(model)).collect()
    )
    filtered_docs = filter_by_quality(docs, model, 0.7)
    assert filtered_docs.dtypes == docs.dtypes
    unambiguous_ids = [
        (row.doc_id,)
        for row in filtered_docs.collect()
        if row.doc_id not in (-1, -2, -3)
    ]
    assert sorted_rows(unambiguous_ids) == sorted_rows(
        (n,) for n in (None, 2**40, -7, -7, -7, *range(101, 300, 2))
    )


@pytest.mark.parametrize(
    ("label", "least", "most"), [(None, 0.5, 0.5), (1, 0.9, 1), (0, 0, 0.1)]
)
def test_single_class_or_null_labels_give_near_constant_scores(
    spark, label, least, most
):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 80), "a") for doc_id in range(60)]
    )
    model = train_quality_model(
        docs, labels_frame(spark, [(doc_id, label) for doc_id in range(60)])
    )
    assert all(
        least <= score <= most
        for (score,) in docs.select(quality_score(model)).collect()
    )
