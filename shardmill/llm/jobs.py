"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from shardmill.llm.exact_copies import find_exact_duplicates
from shardmill.llm.mixing import round_robin_weights, plan_mix
from shardmill.llm.near_copies import find_near_duplicates
from shardmill.llm.neighbours import build_index, find_nearest_neighbours
from shardmill.llm.packing import pack_documents
from shardmill.llm.quality import QualityModel, quality_score, train_quality_model
from shardmill.llm.sanitising import PII_PATTERNS, sanitise
from shardmill.llm.token_counts import count_tokens
from shardmill.llm.token_files import read_token_files, write_token_files
from shardmill.llm.tokenizing import load_tokenizer_definition
from shardmill.llm.url_filter import ALLOW, BLOCK, UrlRule, is_junk_page, classify_urls
from shardmill.scratch import output_folder
from shardmill.sources.tables import ensure_parallelism, read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TIERS = (512, 1024, 2048)
MIN_QUALITY = 0.7
MAX_EPOCHS = 2
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    return ensure_parallelism(docs, docs.rdd.getNumPartitions(), "doc_id")


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the labelled documents in `data_dir`, excluding the 25% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    return train_quality_model(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5x the corpus size, with round-robin source weights of 5, 2 and 1 and at most two epochs each."""
    return plan_mix(
        docs, round_robin_weights([5, 2, 1]), volume=1.5, max_epochs=MAX_EPOCHS
    )


def pack_for_training(docs: DataFrame, epochs: int = 1) -> DataFrame:
    """Pack documents into training sequences and return the chunks, with a checksum in place of their token ids."""
    chunks = pack_documents(
        docs,
        load_tokenizer_definition(WORD_TOKENIZER),
        end_id=1,
        tiers=CONTEXT_TIERS,
        epochs=epochs,
    )
    placement_columns = [
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step_id",
        "rank",
    ]
    return chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), *placement_columns
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 512, 1,024 and 2,048 tokens, and return each chunk's placement."""
    return pack_for_training(read_documents(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the maximum context length."""
    counts = count_tokens(
        read_documents(spark, data_dir), load_tokenizer_definition(WORD_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TIERS[-1])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_training_mix(read_table(spark, data_dir, "documents")).drop("text_hash")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate each document's PII (emails, IP addresses, card and phone numbers) and terms that reveal it."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PII_PATTERNS
        ),
        sha2(format_spans(filter_spans(*PII_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, and flag those in the holdout set."""
    score = quality_score(fit_quality_model(spark, data_dir))
    scored = read_documents(spark, data_dir).select(
        "doc_id", _is_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def token_id_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token files, read them back, and return each document's offset and checksum."""
    output_dir = output_folder(spark, output)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        load_tokenizer_definition(BYTE_TOKENIZER),
        end_id=2,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose 4-word shingle sets have a Jaccard similarity of at least 0.85."""
    return find_near_duplicates(
        read_documents(spark, data_dir), width=4, threshold=0.85
    ).drop("text_hash")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, and identify the canonical document of each group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the junk page rate of its path template."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), is_junk_page(col("html")), URL_RULES
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings), embeddings.filter(col("vec_id") % 50 == 0), k=5
    )


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
