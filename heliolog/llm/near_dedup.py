"""Near-duplicate detection with MinHash LSH and sequential Bayesian verification.

1. Compute MinHash signatures in one scan, and collapse identical shingle sets into one node.
2. Group nodes whose signatures match on an LSH band into candidate groups.
3. Within each group, compare signatures batch by batch and prune pairs unlikely to match.
4. Fetch text only for the remaining candidates, and verify matches on the full shingle sets.

Pairs are never shuffled and group size is not capped; see `group_links` for how large groups are
split.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliolog.llm.batches import apply_in_chunks
from heliolog.llm.columns import unique_column_name, sanitized_text
from heliolog.llm.components import connected_components
from heliolog.llm.group_links import BlockLimits, connect_within_groups
from heliolog.llm.minhash import (
    SKETCH_SCHEMA,
    SimilarityConfig,
    plausible_pairs,
    similar_pairs,
    sketch,
)
from heliolog.workspace import Scratch, materialize


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    limits: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row.

    `component_id` is the smallest ID in the connected component, and that document is kept. The
    similarity threshold is inclusive. Texts are shingled without truncation; null, empty or blank
    texts never match. Rows with the same ID are treated as one document and get the same component.
    A row with a null ID never matches, has a null component and is kept. Empty input gives empty
    output.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )
    sketch_col = apply_in_chunks(
        texts.text, lambda: partial(sketch, similarity=similarity), SKETCH_SCHEMA
    )
    min_matches = similarity.least_matches()
    prune_pairs = partial(plausible_pairs, least_matches=min_matches)
    verify_pairs = partial(
        similar_pairs, least_matches=min_matches, similarity=similarity
    )

    with Scratch(docs.sparkSession, "near-dedup") as scratch:
        sketches = texts.select("doc_id", sketch_col.alias("sketch")).select(
            "doc_id", "sketch.*"
        )
        sketches = scratch.table(sketches, "sketches")
        nodes = scratch.table(_deduplicate_shingle_sets(sketches), "nodes")
        signatures = nodes.select("node", "signature")

        candidates = _build_lsh_groups(nodes, similarity, scratch)
        filtered_candidates = connect_within_groups(
            candidates, signatures, prune_pairs, limits, scratch
        )
        candidate_texts = signatures.join(
            filtered_candidates, "node", "left_semi"
        ).join(texts.toDF("node", "text"), "node")
        candidate_texts = scratch.table(candidate_texts.distinct(), "evidence")
        verified_groups = connect_within_groups(
            filtered_candidates, candidate_texts, verify_pairs, limits, scratch
        )

        components = connected_components(
            verified_groups.withColumnRenamed("group", "other"), scratch
        )
        return materialize(
            _join_components_to_rows(sketches, nodes, components), "near-duplicates"
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by `find_near_duplicates`, deduplicated on `doc_id` and `text`."""
    dropped_id_col = unique_column_name(docs, "dropped")
    duplicate_ids = (
        find_near_duplicates(docs, similarity)
        .filter(~F.col("kept"))
        .select("doc_id")
        .toDF(dropped_id_col)
    )
    remaining = docs.join(
        duplicate_ids, F.col("doc_id") == F.col(dropped_id_col), "left_anti"
    )
    return remaining.dropDuplicates(["doc_id", "text"])


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    by_shingle_set = valid_sketches.groupBy(
        "set_hash", "signature", F.col("n_shingles").alias("weight")
    )
    return by_shingle_set.agg(F.min("doc_id").alias("node"))


def _build_lsh_groups(
    nodes: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return the members of LSH buckets with multiple nodes, keyed by each bucket's smallest node.

    Near-duplicates collide in most bands, so this key merges those buckets into one group.
    """
    n_bands, band_width = similarity.banding()
    band_starts = range(1, n_bands * band_width + 1, band_width)
    band_hashes = (
        F.xxhash64(F.lit(start), nodes.signature.substr(start, band_width))
        for start in band_starts
    )
    node_buckets = nodes.select(
        "node", "weight", F.explode(F.array(*band_hashes)).alias("bucket")
    )
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("group"), F.count("*").alias("n")
    )
    shared_buckets = scratch.table(buckets.filter("n > 1").drop("n"), "buckets")
    return scratch.table(
        node_buckets.join(shared_buckets, "bucket").drop("bucket").distinct(),
        "candidates",
    )


def _join_components_to_rows(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    doc_id = F.col("doc_id")
    component_id = F.when(doc_id.isNotNull(), F.coalesce("component_id", "node"))
    return (
        sketches.join(nodes.select("set_hash", "node"), "set_hash", "left")
        .withColumn("node", F.coalesce("node", "doc_id"))
        .join(components, "node", "left")
        .select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            doc_id.eqNullSafe(component_id).alias("kept"),
        )
    )
