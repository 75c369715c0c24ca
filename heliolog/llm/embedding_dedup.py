"""Near-duplicate detection for embeddings using learned binary codes.

Identical vectors are collapsed into one node. Each node's code is indexed in several hash tables,
keyed by substrings of the code. Candidate pairs within a bucket are found by Hamming distance on
the codes alone; vectors are fetched only for nodes with a candidate, then reranked by exact cosine
similarity. Large buckets are split into tiles, with each pair assigned to exactly one tile. Tiles
emit link counts and spanning edges instead of every pair.

A dense cluster of near-identical vectors would need too many tiles, so cluster centroids (hubs) are
detected in the sample. Any two vectors within half the threshold angle of the same hub are
guaranteed to link, so they can be counted without a pairwise comparison.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliolog.llm.batches import Block, apply_in_chunks, map_blocks, sizes_to_offsets
from heliolog.llm.binary_codes import CodeBook, fit_code_book
from heliolog.llm.components import connected_components
from heliolog.llm.samples import bounded_sample
from heliolog.workspace import Scratch, materialize

_BUCKET_KEYS = ["table", "length", "key"]
_TILE_KEYS = [*_BUCKET_KEYS, "low", "high"]
_HUB_PROBES = 1_000
_LEAST_SAMPLED_PER_HUB = 5
_NO_HUB = -1


def embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    sample_rows: int = 10_000,
    tile_rows: int = 512,
) -> DataFrame:
    """Find near-duplicate vectors in a DataFrame of `vec_id` and `embedding`.

    Returns `vec_id`, `n_links`, `component_id` and `kept` for each input row.

    Two vectors are linked only if their double-precision cosine similarity is at least `threshold`.
    A pair exactly at the threshold is found with probability of about `recall`, and more similar
    pairs with higher probability. The codes are trained on at most `sample_rows` distinct vectors,
    but every row is indexed.

    A row is kept and has no links if its id is null, or if its vector is null, empty, all zeros or
    contains a null or non-finite element. Vectors of different lengths are never linked. Identical
    vectors, including duplicate rows, are all linked to each other. Empty input gives empty output.
    """
    with Scratch(embeddings.sparkSession, "embedding-dedup") as scratch:
        rows = _with_fingerprint(embeddings)
        nodes = scratch.table(
            rows.filter(F.col("fingerprint").isNotNull())
            .groupBy("fingerprint", "embedding")
            .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
            "nodes",
        )
        book, hubs = _fit_code_book_and_hubs(
            nodes, threshold, recall, sample_rows, tile_rows
        )
        encode = partial(_encode, book=book, hubs=hubs, threshold=threshold)
        code_and_hub = apply_in_chunks(
            nodes.embedding, lambda: encode, "code array<long>, hub long"
        )
        coded = nodes.withColumns(
            {"length": F.size("embedding"), "place": code_and_hub}
        )
        coded = scratch.table(
            coded.select("node", "copies", "length", "place.*"), "codes"
        )
        tiles = _in_tiles(coded, book, tile_rows, scratch)
        candidates = map_blocks(
            tiles,
            _TILE_KEYS,
            partial(_filter_rows_with_candidates, book=book),
            tiles.schema.toDDL(),
        )
        candidate_vectors = candidates.join(nodes.drop("fingerprint"), "node")
        rerank = partial(_rerank, book=book, threshold=threshold)
        links = map_blocks(
            candidate_vectors, _TILE_KEYS, rerank, "node long, other long, n_links long"
        )
        links = scratch.table(links.union(_links_within_hubs(coded)), "links")
        node_results = scratch.table(
            nodes.drop("embedding")
            .join(
                links.groupBy("node").agg(F.sum("n_links").alias("n_links")),
                "node",
                "left",
            )
            .join(connected_components(links, scratch), "node", "left"),
            "verdicts",
        )
        return materialize(
            _join_results_to_rows(rows, node_results), "embedding-duplicates"
        )


def _with_fingerprint(embeddings: DataFrame) -> DataFrame:
    """Add a 128-bit `fingerprint` column, which is null for rows with an invalid id or vector."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    fingerprint = F.struct(
        F.xxhash64(vector).alias("a"), F.xxhash64(F.lit(1), vector).alias("b")
    )
    return embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        "embedding",
        F.when(is_valid, fingerprint).alias("fingerprint"),
    )


def _fit_code_book_and_hubs(
    nodes: DataFrame, threshold: float, recall: float, sample_rows: int, tile_rows: int
) -> tuple[CodeBook, np.ndarray]:
    """Fit the code book and find the centroids (hubs) of clusters too large for one tile."""
    n_nodes, unit_vectors = nodes.count(), np.eye(2)
    if n_nodes:
        sample = bounded_sample(nodes, "node", sample_rows, n_nodes).toArrow()[
            "embedding"
        ]
        most_common_length = pc.mode(pc.list_value_length(sample))[0]["mode"].as_py()
        unit_vectors = _resize_and_normalize(
            sample.combine_chunks(), most_common_length
        )
    min_cluster_size = max(
        _LEAST_SAMPLED_PER_HUB, tile_rows * len(unit_vectors) / max(n_nodes, 1)
    )
    hubs, unassigned = [], unit_vectors
    for probe in unit_vectors[:_HUB_PROBES]:
        is_near = unassigned @ probe >= threshold
        if is_near.sum() >= min_cluster_size:
            hubs.append(unassigned[is_near].mean(axis=0))
            unassigned = unassigned[~is_near]
    hubs = _normalize_vectors(np.reshape(hubs, (-1, unit_vectors.shape[1])))
    # Represent each dense cluster by one vector so that it does not bias the code book's centre.
    return (
        fit_code_book(
            np.vstack([unassigned, hubs]), max(n_nodes, 1), threshold, recall
        ),
        hubs,
    )


def _links_within_hubs(coded: DataFrame) -> DataFrame:
    members = coded.filter(F.col("hub") != _NO_HUB)
    hubs = members.groupBy("hub").agg(
        F.min("node").alias("other"), F.sum("copies").alias("size")
    )
    # Safe to broadcast: there are at most _HUB_PROBES hubs.
    return members.join(F.broadcast(hubs), "hub").selectExpr(
        "node", "other", "size - copies"
    )


def _in_tiles(
    coded: DataFrame, book: CodeBook, tile_rows: int, scratch: Scratch
) -> DataFrame:
    """Replicate each code per hash table and, in large buckets, per block it is compared with.

    If a bucket has exactly one hub, that hub's members are assigned to separate blocks, which do
    not need to be compared with each other.
    """
    bucket_keys = (
        F.xxhash64(*(coded.code[i].bitwiseAND(word) for i, word in enumerate(mask)))
        for mask in book.masks.tolist()
    )
    entries = coded.select(
        "*", F.posexplode(F.array(*bucket_keys)).alias("table", "key")
    )
    hub = F.nullif("hub", F.lit(_NO_HUB))
    n_hub_rows = F.when(F.min(hub) == F.max(hub), F.count(hub)).otherwise(0)
    bucket_sizes = (
        entries.groupBy(*_BUCKET_KEYS)
        .agg(n_hub_rows.alias("inside"), (F.count("*") - n_hub_rows).alias("outside"))
        .filter("outside > 0 AND inside + outside > 1")
    )
    n_hub_blocks, n_other_blocks = (
        F.ceil(F.col(name) / tile_rows) for name in ("inside", "outside")
    )
    in_hub = hub.isNotNull() & (n_hub_blocks > 0)
    node_hash = F.xxhash64("node")
    block_id = F.when(
        in_hub, n_other_blocks + F.pmod(node_hash, n_hub_blocks)
    ).otherwise(F.pmod(node_hash, n_other_blocks))
    n_partners = F.when(in_hub, n_other_blocks).otherwise(n_other_blocks + n_hub_blocks)
    return (
        entries.join(scratch.table(bucket_sizes, "buckets"), _BUCKET_KEYS)
        .withColumn("own", block_id)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .withColumns(
            {"low": F.least("own", "partner"), "high": F.greatest("own", "partner")}
        )
        .select(*_TILE_KEYS, "own", "node", "code", "hub")
    )


def _join_results_to_rows(rows: DataFrame, node_results: DataFrame) -> DataFrame:
    n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce(
        F.col("copies") - 1, F.lit(0)
    )
    component_id = F.coalesce("component_id", "node", "vec_id")
    return rows.join(node_results, "fingerprint", "left").select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row, scaling by its largest magnitude first to avoid over- or underflow."""
    epsilon = np.finfo(np.float64).smallest_subnormal
    scaled = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True), epsilon)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _resize_and_normalize(vectors: pa.Array, length: int) -> np.ndarray:
    """Resize vectors to `length` and L2-normalise them.

    Shorter vectors are zero-padded. Longer ones are folded by summing positions modulo `length`.
    """
    sizes = pc.list_value_length(vectors).to_numpy()
    positions = np.arange(sizes.sum()) - np.repeat(sizes_to_offsets(sizes)[:-1], sizes)
    flat_indices = np.repeat(np.arange(len(sizes)) * length, sizes) + positions % length
    resized = np.bincount(
        flat_indices, vectors.flatten().to_numpy(), len(sizes) * length
    )
    return _normalize_vectors(resized.reshape(-1, length))


def _encode(
    vectors: pa.Array, book: CodeBook, hubs: np.ndarray, threshold: float
) -> pa.Array:
    unit_vectors = _resize_and_normalize(vectors, len(book.centre))
    has_expected_length = pc.list_value_length(vectors).to_numpy() == len(book.centre)
    # Compare against the cosine of half the threshold angle, with a margin for rounding error.
    in_hub = (
        unit_vectors @ hubs.T >= np.sqrt((1 + threshold) / 2) + 1e-9
    ) & has_expected_length[:, None]
    hub_ids = np.where(in_hub, np.arange(len(hubs)), _NO_HUB).max(
        axis=1, initial=_NO_HUB
    )
    return pa.record_batch(
        {"code": list(book.encode(unit_vectors)), "hub": hub_ids}
    ).to_struct_array()


def _find_candidate_pairs(tile: Block, book: CodeBook) -> np.ndarray:
    """Return a boolean matrix of the tile's candidate pairs, excluding pairs in the same hub.

    A two-block tile covers only cross-block pairs; a single-block tile covers the pairs within it.
    """
    side_ids = tile["node"] if tile["low"][0] == tile["high"][0] else tile["own"]
    hub_ids = tile["hub"]
    pair_mask = (side_ids[:, None] != side_ids) & (
        (hub_ids[:, None] != hub_ids) | (hub_ids == _NO_HUB)
    )
    return book.candidates(np.stack(tile["code"]), pair_mask, tile["table"][0])


def _filter_rows_with_candidates(tile: Block, book: CodeBook) -> Block:
    has_candidate = _find_candidate_pairs(tile, book).any(axis=1)
    return {name: column[has_candidate] for name, column in tile.items()}


def _rerank(tile: Block, book: CodeBook, threshold: float) -> Block:
    unit_vectors = _normalize_vectors(np.stack(tile["embedding"]).astype(np.float64))
    adjacency = _find_candidate_pairs(tile, book) & (
        unit_vectors @ unit_vectors.T >= threshold
    )
    order = np.argsort(tile["node"])
    roots = order[_label_components(adjacency[np.ix_(order, order)])]
    n_links = adjacency @ tile["copies"]
    return {
        "node": tile["node"][order],
        "other": tile["node"][roots],
        "n_links": n_links[order],
    }


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]
