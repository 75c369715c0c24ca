"""Predefined jobs that apply each operator to a directory of corpus tables.

The directory contains `documents`, `labels` and `embeddings`, each as `<name>.parquet`. Vocabulary
files are read from `tokenizer_dir`, falling back to the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliolog.llm import (
    byte_bpe,
    embedding_dedup,
    exact_dedup,
    line_dedup,
    mixing,
    near_dedup,
    sharding,
    token_counts,
    token_files,
    toxicity,
)
from heliolog.llm.minhash import SimilarityConfig
from heliolog.workspace import new_scratch_path

BYTE_BPE_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
N_SHARDS = 64

LOW_QUALITY = "low_quality"
# Downsample English and low-quality text relative to a raw crawl, and weight sources by the square
# root of their size so that large ones do not dominate.
TRAINING_MIX = mixing.MixTargets(
    domain_weights={"en": 0.45, "de": 0.18, "fr": 0.18, "es": 0.14, LOW_QUALITY: 0.05},
    source_exponent=0.5,
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose toxicity labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~is_held_out())


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Derive `domain` from quality labels: LOW_QUALITY for 0, and the document's language for 1."""
    domain = F.when(F.col("quality") == 0, LOW_QUALITY).when(
        F.col("quality") == 1, F.col("lang")
    )
    quality_labels = labels.select("doc_id", "quality").distinct()
    return (
        docs.select("doc_id", "lang")
        .join(quality_labels, "doc_id")
        .withColumn("domain", domain)
    )


def boilerplate_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without the lines that appear in five or more sources."""
    cleaned = line_dedup.remove_boilerplate(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_lines_removed")


def byte_bpe_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its IDs and decoded text."""
    vocabulary = byte_bpe.Vocabulary.read(
        get_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    )
    tokenized = byte_bpe.round_trip(
        read_table(spark, folder, "documents"), vocabulary, packed=True
    )
    return tokenized.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate component at a Jaccard similarity threshold of 0.85."""
    docs = read_table(spark, folder, "documents")
    return near_dedup.find_near_duplicates(docs, SimilarityConfig(threshold=0.85))


def token_file_contents(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    path = new_scratch_path(spark, "tokens")
    docs = read_table(spark, folder, "documents")
    tokenizer_path = get_tokenizer_path(WORD_BPE_FILE, tokenizer_dir)
    token_files.write_token_files(
        docs, path, tokenizer_path, EOS_TOKEN_ID, word_by_word=True
    )
    stored = token_files.read_token_files(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("packed_ids").alias("ids_crc32")
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to 64 shards, then read them back with their slot and shard."""
    sharded_docs = sharding.assign_shards(
        read_table(spark, folder, "documents"), range(N_SHARDS)
    )
    return sharding.write_shards(sharded_docs, new_scratch_path(spark, "shards"))


def unigram_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's word count and unigram token count."""
    piece_scores = token_counts.read_piece_scores(
        get_tokenizer_path(SENTENCEPIECE_FILE, tokenizer_dir)
    )
    docs = read_table(spark, folder, "documents")
    counts = token_counts.with_token_counts(
        docs, token_counts.UnigramModel.of(piece_scores)
    )
    return counts.select("doc_id", "lang", "source", "n_words", "n_tokens")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return toxicity scores, with predictions at the default and per-language thresholds."""
    docs = read_table(spark, folder, "documents")
    return toxicity.classify_toxicity(
        docs, toxicity_training_labels(spark, folder)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the ID of the document to keep."""
    return exact_dedup.find_exact_duplicates(read_table(spark, folder, "documents"))


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's domain posterior, sampling rate and copy count for TRAINING_MIX."""
    docs = read_table(spark, folder, "documents")
    domain_labels = labelled_domains(docs, read_table(spark, folder, "labels"))
    rates = mixing.compute_mixing_rates(docs, domain_labels, TRAINING_MIX)
    return rates.withColumn("posterior", F.map_entries("posterior"))


def embedding_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's neighbour count and component at a cosine similarity threshold of 0.95."""
    return embedding_dedup.embedding_duplicates(read_table(spark, folder, "embeddings"))
