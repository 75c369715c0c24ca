from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from heliolog.llm import embedding_dedup, queries
from heliolog.llm.binary_codes import fit_code_book, fit_rotation
from heliolog.llm.embedding_dedup import embedding_duplicates
from tests.llm.corpus import collect_multiset, with_conflicting_columns
from tests.llm.test_near_dedup import label_connected_components


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_neighbours(unit_vectors, cosine, rng):
    """Generate a random neighbour of each unit vector with exactly the given cosine similarity."""
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize(
        noise - (noise * unit_vectors).sum(axis=-1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(ids, vectors):
    unit_vectors = normalize(np.asarray(vectors, np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(ids), dtype=bool)
    components = label_connected_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    return Counter(
        (n, degree, components[n], n == components[n])
        for n, degree in zip(ids, adjacency.sum(axis=1))
    )


def test_rotation_reduces_quantisation_error():
    data = np.random.default_rng(0).standard_normal((500, 32)) * np.linspace(0.1, 3, 32)
    initial, learned = (
        fit_rotation(data, np.random.default_rng(1), steps) for steps in (0, 30)
    )
    assert learned @ learned.T == pytest.approx(np.eye(32))
    assert np.abs(data @ learned).sum() > 1.02 * np.abs(data @ initial).sum()


@pytest.mark.parametrize(
    "length, offset, n_vectors", [(64, 0, 10**9), (64, 1, 10**5), (8, 0, 999)]
)
def test_codes_are_balanced_with_high_recall_at_threshold(length, offset, n_vectors):
    rng = np.random.default_rng(0)
    train, holdout = normalize(rng.standard_normal((2, 1_000, length)) + offset)
    code_book = fit_code_book(train, n_vectors, 0.95, 0.99)
    codes = code_book.encode(holdout)
    assert (
        np.abs(np.unpackbits(codes.view(np.uint8), axis=1).mean(axis=0) - 0.5).max()
        < 0.1
    )
    differing_bits = codes ^ code_book.encode(generate_neighbours(holdout, 0.95, rng))
    shares_bucket = (
        ((differing_bits[:, None] & code_book.masks) == 0).all(axis=2).any(axis=1)
    )
    in_radius = (
        np.bitwise_count(differing_bits.view(np.uint64)).sum(axis=1) <= code_book.radius
    )
    assert (shares_bucket & in_radius).mean() > 0.97


def test_clusters_duplicates_and_chains_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base_vectors = normalize(rng.standard_normal((300, 48)))
    chain = [base_vectors[1]]
    for _ in range(6):
        chain.append(generate_neighbours(chain[-1], 0.96, rng))
    vector_groups = [
        base_vectors,
        generate_neighbours(np.tile(base_vectors[0], (120, 1)), 0.975, rng),
        generate_neighbours(
            np.tile(base_vectors[2], (150, 1)), rng.uniform(0.98, 1, (150, 1)), rng
        ),
        generate_neighbours(np.tile(base_vectors[2], (20, 1)), 0.96, rng),
        chain,
        generate_neighbours(base_vectors[10:50], 0.951, rng) * 7,
        generate_neighbours(base_vectors[50:90], 0.949, rng),
        np.tile(base_vectors[10], (25, 1)),
    ]
    vectors = np.vstack(vector_groups).astype(np.float32)
    ids = rng.permutation(len(vectors)).tolist()
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": list(vectors)})
    )
    result_df = embedding_duplicates(embeddings_df, recall=1 - 1e-6, tile_rows=30)
    assert collect_multiset(result_df) == brute_force_dedup(ids, vectors)


def test_dense_cluster_tile_rows_do_not_exceed_vector_count(spark, monkeypatch):
    rng = np.random.default_rng(0)
    base_vectors = normalize(rng.standard_normal((200, 32)))
    vectors = np.vstack(
        [
            generate_neighbours(np.tile(base_vectors[0], (3_000, 1)), 0.995, rng),
            base_vectors[1:],
        ]
    )
    original_in_tiles = embedding_dedup._in_tiles
    rows_per_table = []

    def spy_in_tiles(encoded_df, code_book, *args):
        tiles_df = original_in_tiles(encoded_df, code_book, *args)
        rows_per_table.append(tiles_df.count() / len(code_book.masks))
        return tiles_df

    monkeypatch.setattr(embedding_dedup, "_in_tiles", spy_in_tiles)
    table = pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    result_df = embedding_duplicates(spark.createDataFrame(table), tile_rows=200)
    assert collect_multiset(
        result_df.filter("n_links > 0"), "n_links", "component_id"
    ) == {(2_999, 0): 3_000}
    assert rows_per_table[0] <= len(vectors)


def test_handles_edge_case_vectors_and_empty_input(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    rows = list(enumerate(invalid_vectors, start=10))
    rows += [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [1e300, 2e300]),
        (3, [1e-300, 2e-300]),
    ]
    rows += [
        (None, [1.0, 2.0]),
        (4, [1.0, 2.0, 0.0]),
        (5, [1.0, 2.0, 0.01]),
        (6, [-1.0, -2.0]),
    ]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert collect_multiset(
        embedding_duplicates(with_conflicting_columns(embeddings_df))
    ) == Counter(
        [(n, 0, n, True) for n in (*range(10, 22), 6, None)]
        + [(n, 3, 1, n == 1) for n in (1, 1, 2, 3)]
        + [(4, 1, 4, True), (5, 1, 4, False)]
    )
    assert embedding_duplicates(embeddings_df.limit(0)).isEmpty()


def test_corpus_duplicate_groups_match_brute_force(spark, corpus_dir):
    embeddings = pq.read_table(f"{corpus_dir}/embeddings.parquet").to_pydict()
    result_df = queries.embedding_duplicate_groups(spark, corpus_dir)
    assert collect_multiset(result_df) == brute_force_dedup(
        embeddings["vec_id"], embeddings["embedding"]
    )
