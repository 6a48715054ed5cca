"""A quality classifier that compares how well two zstandard dictionaries compress a text."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    exp,
    explode,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    when,
    xxhash64,
)

from shardmill.llm.documents import doc_id, text_hash, text_or_empty
from shardmill.operators.joins import union_all
from shardmill.scratch import stage

GOOD, BAD = 1, 0

# Compress in blocks so back-references within a long text don't outweigh the dictionary. All blocks are scored.
_BLOCK_SIZE = 1024
_DICTIONARY_BYTES = 64 << 10
_COMPRESSION_LEVEL = 3


class QualityModel(NamedTuple):
    good_dictionary: bytes
    bad_dictionary: bytes
    # Log odds of good quality: the intercept, then one weight per feature from `_compute_compression_features`.
    calibration: tuple[float, float, float]


def train_quality_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 8000
) -> QualityModel:
    """Fit a model on at most `sample_size` documents, sampled by hash from those with a `label` of 0 or 1 in `labels`.

    Half of the sample supplies up to `sample_size` blocks for each dictionary. The other half, which has no texts in
    common with the first, is held out for calibration. Other labels and null ids are ignored. With no labels every
    score is 0.5, and with a single class it is that class's smoothed prior.
    """
    valid_labels = labels.filter(col("label").isin(GOOD, BAD)).select(
        doc_id(), col("label").cast("int")
    )
    shuffled_labels = valid_labels.join(
        docs.select(doc_id()), "doc_id", "left_semi"
    ).orderBy(xxhash64("doc_id"), "label")
    texts = docs.select(doc_id(), text_or_empty(), text_hash())
    sample = stage(
        texts.join(broadcast(shuffled_labels.limit(sample_size).distinct()), "doc_id")
    )
    is_holdout = pmod("text_hash", lit(2)) == 1

    block = explode(regexp_extract_all("text", lit(f"(?s).{{1,{_BLOCK_SIZE}}}"), 0))
    blocks = (
        sample.filter(~is_holdout)
        .select("label", block.alias("block"))
        .distinct()
        .orderBy(xxhash64("block"))
    )
    training_blocks = union_all(
        blocks.filter(col("label") == class_label).limit(sample_size)
        for class_label in (GOOD, BAD)
    ).collect()
    good_dictionary, bad_dictionary = (
        _build_dictionary(
            sorted(
                text.encode() for label, text in training_blocks if label == class_label
            )
        )
        for class_label in (GOOD, BAD)
    )

    holdout_features = sample.filter(is_holdout).select(
        "text_hash",
        "label",
        _compute_compression_features(good_dictionary, bad_dictionary).alias(
            "features"
        ),
    )
    examples = (
        holdout_features.distinct()
        .orderBy("text_hash", "label")
        .limit(sample_size)
        .collect()
    )
    features = np.array([[1.0, *example.features] for example in examples]).reshape(
        -1, 3
    )
    is_good = np.array([example.label == GOOD for example in examples], bool)
    return QualityModel(good_dictionary, bad_dictionary, _calibrate(features, is_good))


def quality_score(model: QualityModel) -> Column:
    """Return the probability that a row is good. Only its full `text` is used, so identical texts get the same score.

    Null and empty texts carry no signal and score 0.
    """
    intercept, savings_weight, ratio_weight = model.calibration
    features = _compute_compression_features(
        model.good_dictionary, model.bad_dictionary
    )
    log_odds = intercept + savings_weight * features[0] + ratio_weight * features[1]
    return when(octet_length("text") > 0, 1 / (1 + exp(-log_odds))).otherwise(0.0)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep rows that score at least `threshold`. Duplicates are scored independently; empty input returns no rows."""
    return docs.filter(quality_score(model) >= threshold)


def _compute_compression_features(
    good_dictionary: bytes, bad_dictionary: bytes
) -> Column:
    """Compute the good dictionary's savings over the bad one and its compressed size, both per byte of text.

    The savings are near zero both for very short texts, which neither dictionary compresses, and for highly repetitive
    texts, which both do. The compression ratio distinguishes these cases.
    """

    @arrow_udf("array<double>")
    def compute_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        good_compressor = _create_compressor(good_dictionary)
        bad_compressor = _create_compressor(bad_dictionary)
        for texts in batches:
            rows = []
            for text in (value.as_py() for value in texts):
                blocks = [
                    text[start : start + _BLOCK_SIZE]
                    for start in range(0, len(text), _BLOCK_SIZE)
                ]
                good_ratio = sum(
                    len(good_compressor.compress(block)) for block in blocks
                ) / max(len(text), 1)
                bad_ratio = sum(
                    len(bad_compressor.compress(block)) for block in blocks
                ) / max(len(text), 1)
                rows.append([bad_ratio - good_ratio, min(good_ratio, 1.0)])
            yield pa.array(rows, pa.list_(pa.float64()))

    return compute_features(text_or_empty().cast("binary"))


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=dict_data,
        write_dict_id=False,
        write_content_size=False,
    )


def _build_dictionary(blocks: list[bytes]) -> bytes:
    """Concatenate the blocks if they fit in a dictionary; otherwise train a zstandard dictionary on them."""
    if sum(map(len, blocks)) <= _DICTIONARY_BYTES:
        return b"".join(blocks)
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, blocks, k=200, d=8, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _calibrate(features: np.ndarray, is_good: np.ndarray) -> tuple[float, float, float]:
    """Fit Platt scaling with Newton's method. Smoothed targets keep the weights finite if the classes are separable."""
    targets = np.where(is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2))
    weights, ridge = np.zeros(3), 1e-4 * np.eye(3)
    for _ in range(50):
        scores = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = features.T * (scores * (1 - scores)) @ features + ridge
        weights -= (
            np.linalg.solve(hessian, features.T @ (scores - targets) + ridge @ weights)
            / 2
        )
    return tuple(weights.tolist())
