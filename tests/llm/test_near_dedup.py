import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from heliolog.llm.components import connected_components
from heliolog.llm.group_links import BlockLimits, connect_within_groups
from heliolog.llm.minhash import SimilarityConfig, plausible_pairs, sketch
from heliolog.llm.near_dedup import find_near_duplicates
from heliolog.workspace import Scratch
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    generate_text,
)


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)) if words}


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_dedup(rows, threshold):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a]
        and Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        >= threshold
    ]
    labels = label_connected_components(shingle_sets, edges)
    return Counter(
        (n, len(shingle_sets[n]), labels[n], n == labels[n]) for n in shingle_sets
    )


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_near_threshold_clusters_and_chains_match_brute_force(spark):
    rng = random.Random(1)
    original = generate_text(200, "flood")
    texts = [
        apply_random_edits(original, rng.choice([1, 1, 2, 2, 4]), rng)
        for _ in range(150)
    ]
    chain_words = generate_text(400, "chain").split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 6)]
    numbered_words = [f"w{n}" for n in range(24)]
    # Sharing 17 of 20 shingles is exactly at the Jaccard threshold; 16 of 20 is below it.
    texts += [
        " ".join(numbered_words),
        " ".join(numbered_words[:21]),
        " ".join(numbered_words[4:]),
    ]
    texts += ["Few  WORDS", "few\twords", "words few", "ÉTÉ", "été", "", " ", None]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-20))
    small_limits = BlockLimits(block_rows=10, tile_rows=25)
    actual_df = find_near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(0.85), small_limits
    )
    expected = brute_force_dedup(rows, Fraction(85, 100))
    assert collect_multiset(actual_df) == expected
    assert 20 < sum(is_canonical for *_, is_canonical in expected) < 100


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    expected = Counter(
        (row[0], len(shingles(row[1])), row[0], True) for row in EDGE_CASE_ROWS
    )
    assert collect_multiset(find_near_duplicates(odd_docs)) == expected
    assert find_near_duplicates(no_docs).isEmpty()


def test_large_group_with_outliers_uses_linear_comparisons_and_bounded_blocks(spark):
    n_comparisons = spark.sparkContext.accumulator(0)
    limits = BlockLimits(block_rows=50, tile_rows=50)

    def build_matcher(block):
        """Match node 1 with no node, node 0 with every 100th node, and the rest with each other."""
        nodes = block["node"]
        if len(nodes) > 2 * limits.block_rows:
            raise MemoryError

        def find_matches(row, candidates):
            n_comparisons.add(len(candidates))
            low = np.minimum(nodes[row], nodes[candidates])
            high = np.maximum(nodes[row], nodes[candidates])
            return candidates[(low > 1) | ((low == 0) & (high % 100 == 0))]

        return find_matches

    nodes_df = spark.range(20_000).toDF("node")
    members_df = nodes_df.withColumns(
        {"group": F.lit(0).cast("long"), "weight": F.lit(1).cast("long")}
    )
    with Scratch(spark, "test") as scratch:
        components_df = connect_within_groups(
            members_df, nodes_df, build_matcher, limits, scratch
        )
        assert collect_multiset(nodes_df, "node") - collect_multiset(
            components_df.filter("group = 0"), "node"
        ) == {(1,): 1}
    assert n_comparisons.value < 6 * 20_000


def test_connected_components_of_path_and_star_graphs(spark):
    rng = random.Random(2)
    path = rng.sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(100, 200)), (300, 300)]
    labels = label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with Scratch(spark, "test") as scratch:
        actual_df = connected_components(
            spark.createDataFrame(edges, "node long, other long"), scratch
        )
        assert collect_multiset(actual_df) == Counter(
            (n, min_node) for n, min_node in labels.items() if n != min_node
        )


@pytest.mark.parametrize("shared, survives", [(170, True), (100, False)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, survives):
    config = SimilarityConfig(0.85, shingle_words=1)
    n_unique = (200 - shared) // 2
    n_bands, band_width = config.banding()
    min_matches = config.least_matches()
    match_rates = []
    for pair_id in range(200):
        words = [f"{pair_id}-{n}" for n in range(200)]
        texts = pa.array([" ".join(words[n_unique:]), " ".join(words[:-n_unique])])
        signatures = sketch(texts, config).field("signature").to_pylist()
        assert (
            len(
                plausible_pairs({"signature": signatures}, min_matches)(
                    0, np.array([1])
                )
            )
            == survives
        )
        matches = np.equal(
            *(np.frombuffer(signature, np.uint8) for signature in signatures)
        )
        assert (
            not survives
            or matches[: n_bands * band_width]
            .reshape(n_bands, band_width)
            .all(axis=1)
            .any()
        )
        match_rates.append(matches.mean())
    jaccard = shared / 200
    assert np.mean(match_rates) == pytest.approx(jaccard, abs=0.01)
    assert np.var(match_rates) == pytest.approx(jaccard * (1 - jaccard) / 256, rel=0.3)
