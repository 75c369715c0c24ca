"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory.
Each result is written to Parquet and read back, so no stage is recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliolog.llm import byte_bpe, line_dedup, mixing, near_dedup, queries, toxicity
from heliolog.workspace import Scratch, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language.

    Null and empty texts score as non-toxic, and a null language uses the global threshold.
    """
    return toxicity.drop_toxic(docs, queries.toxicity_training_labels(spark, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources, and update `n_chars`.

    Documents containing only boilerplate are dropped. Null and empty texts pass through unchanged.
    """
    cleaned_df = line_dedup.remove_boilerplate(docs)
    is_modified = F.col("n_lines_removed") > 0
    return (
        cleaned_df.filter(~is_modified | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        )
        .drop(*cleaned_df.columns[len(docs.columns) :])
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each cluster.

    Documents are clustered at a five-word shingle similarity threshold of 0.8. Texts without words
    never match and are kept. Duplicate rows are reduced to one.
    """
    return near_dedup.drop_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that domains and sources reach their target token shares.

    Upsampled documents keep their id. Null sources keep their share, and empty texts have zero
    weight.
    """
    labelled_df = queries.labelled_domains(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return mixing.resample_corpus(docs, labelled_df, queries.TRAINING_MIX)


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with byte-level BPE, adding `token_ids`, `n_tokens` and `round_trip_ok`.

    `round_trip_ok` is true if the ids decode to the original text. A null or empty text has no ids.
    """
    vocabulary = byte_bpe.Vocabulary.read(
        queries.get_tokenizer_path(queries.BYTE_BPE_FILE)
    )
    is_match = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return (
        byte_bpe.round_trip(docs, vocabulary)
        .withColumn("round_trip_ok", is_match)
        .drop("decoded")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_boilerplate),
    ("minhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_to_targets),
    ("byte_bpe", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply STAGES to the `documents` table in `sf_dir`.

    Extra columns pass through, and empty input produces empty output.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    with Scratch(spark, "corpus") as scratch:
        for name, stage in intermediate_stages:
            docs = scratch.table(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
