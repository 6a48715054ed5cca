"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All stages except the last preserve their input columns, regardless
of name. Texts of any length are read in full, null ids and sources are passed through, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from shardmill.llm.exact_copies import drop_exact_duplicates
from shardmill.llm.jobs import (
    MAX_EPOCHS,
    MIN_QUALITY,
    fit_quality_model,
    pack_for_training,
    plan_training_mix,
    read_documents,
)
from shardmill.llm.mixing import apply_mix
from shardmill.llm.near_copies import drop_near_duplicates
from shardmill.llm.quality import filter_by_quality
from shardmill.scratch import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, null and empty texts using a classifier trained on the labelled documents in `sf_dir`."""
    return filter_by_quality(docs, fit_quality_model(spark, sf_dir), MIN_QUALITY)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated rows and documents that differ only in whitespace, keeping the longest of each group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, Jaccard >= 0.8) and all texts without words."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample, repeat and truncate documents to meet each source's target size. Texts without words are dropped."""
    return apply_mix(docs, plan_training_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows and return the chunk placements. Documents repeated by the mix go to different training steps."""
    return pack_for_training(docs, MAX_EPOCHS)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage for the next stage."""
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
