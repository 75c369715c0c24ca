"""Shingle sets, MinHash signatures and the pairwise predicates that compare them within a task."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from heliolog.llm.batches import Block, sizes_to_offsets
from heliolog.llm.group_links import PairPredicate
from heliolog.llm.words import hash_words, splitmix64, split_words

SKETCH_SCHEMA = "n_shingles long, set_hash binary, signature binary"

# Signatures store one byte per minimum (b-bit MinHash, Li and König 2010), so values can collide.
_COLLISION_PROBABILITY = 1 / 256
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false negative rate for near-duplicate detection.

    A pair with a Jaccard similarity of exactly `threshold` is missed with probability at most about
    `miss_probability`, split evenly between LSH banding and candidate pruning. More similar pairs
    are missed far less often.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-6
    n_hashes: int = 256
    batch_hashes: int = 32

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability must lie between 0 and 1."
            )
        if self.n_hashes % self.batch_hashes:
            raise ValueError("A signature must consist of whole batches.")

    def banding(self) -> tuple[int, int]:
        """Return the count and width of the widest LSH bands within the false negative budget."""
        for width in range(self.n_hashes, 0, -1):
            for n_bands in range(1, self.n_hashes // width + 1):
                if (1 - self.threshold**width) ** n_bands <= self.miss_probability / 2:
                    return n_bands, width
        raise ValueError("This threshold and miss probability need more hashes.")

    def least_matches(self) -> list[int]:
        """Return the minimum cumulative matches a pair needs after each batch to avoid pruning.

        With fewer matches, the posterior probability that the pair meets the threshold is below
        that batch's share of the miss probability. Assumes a uniform prior (BayesLSH, Satuluri and
        Parthasarathy 2012).
        """
        similarity = (np.arange(2_000) + 0.5) / 2_000
        match_prob = similarity + (1 - similarity) * _COLLISION_PROBABILITY
        hash_counts = range(self.batch_hashes, self.n_hashes + 1, self.batch_hashes)
        min_matches = []
        for n in hash_counts:
            matches = np.arange(n + 1)[:, None]
            log_likelihood = matches * np.log(match_prob) + (n - matches) * np.log1p(
                -match_prob
            )
            posterior = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            tail_prob = posterior[:, similarity >= self.threshold].sum(
                1
            ) / posterior.sum(1)
            min_matches.append(
                int(
                    np.argmax(tail_prob >= self.miss_probability / 2 / len(hash_counts))
                )
            )
        return min_matches


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `width` words as sorted 64-bit hashes.

    Only ASCII letters are lowercased. A text with fewer than `width` words has one shingle, and a
    text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    weights = splitmix64(np.arange(width)) | np.uint64(1)
    shingle_sets = []
    for hashes in np.split(
        hash_words(words.distinct)[words.index], words.offsets[1:-1]
    ):
        if len(hashes):
            hashes = np.sort(np.correlate(hashes, weights[: len(hashes)]))
            hashes = hashes[np.append(True, hashes[1:] != hashes[:-1])]
        shingle_sets.append(hashes)
    return shingle_sets


def sketch(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    """Return a SKETCH_SCHEMA struct for each text."""
    shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
    multipliers = (
        splitmix64(np.arange(similarity.n_hashes) + 1_000).astype(np.uint32) | 1
    )
    columns = {
        "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
        "set_hash": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
        "signature": pa.array(
            [_compute_signature(shingles, multipliers) for shingles in shingle_sets]
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _compute_signature(shingles: np.ndarray, multipliers: np.ndarray) -> bytes:
    """Compute the MinHash signature of a shingle set.

    The shingles are already uniformly hashed, so each odd multiplier acts as a new permutation.
    """
    values = (shingles >> np.uint64(32)).astype(np.uint32) | 1
    minima = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        permuted = values[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
        np.minimum(minima, permuted.min(axis=0), out=minima)
    return splitmix64(minima).astype(np.uint8).tobytes()


def plausible_pairs(block: Block, least_matches: list[int]) -> PairPredicate:
    """Build a predicate that compares signatures batch by batch.

    A candidate is pruned as soon as its match count is below that batch's entry in `least_matches`.
    """
    shape = len(block["signature"]), len(least_matches), -1
    batches = (
        np.frombuffer(b"".join(block["signature"]), np.uint8)
        .reshape(shape)
        .swapaxes(0, 1)
    )

    def filter_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in zip(batches, least_matches):
            matches += (batch[candidates] == batch[row]).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
            if not len(candidates):
                break
        return candidates

    return filter_candidates


def similar_pairs(
    block: Block, least_matches: list[int], similarity: SimilarityConfig
) -> PairPredicate:
    """Build a predicate that prunes by signature, then verifies the exact Jaccard similarity.

    Verification uses the full shingle sets and integer arithmetic.
    """
    prefilter = plausible_pairs(block, least_matches)
    threshold = Fraction(str(similarity.threshold))
    shingle_sets = compute_shingle_sets(
        pa.array(block["text"], pa.string()), similarity.shingle_words
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
    shingle_ids = np.split(encoded.indices.to_numpy(), np.cumsum(sizes[:-1]))
    last_row_by_shingle = np.full(len(encoded.dictionary), -1, np.int32)

    def verify_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
        candidates = prefilter(row, candidates)
        if not (len(candidates) and sizes[row]):
            return candidates[:0]
        last_row_by_shingle[shingle_ids[row]] = row
        is_shared = (
            last_row_by_shingle[
                np.concatenate([shingle_ids[i] for i in candidates.tolist()])
            ]
            == row
        )
        intersection = np.diff(
            sizes_to_offsets(is_shared)[sizes_to_offsets(sizes[candidates])]
        )
        union = sizes[row] + sizes[candidates] - intersection
        return candidates[
            intersection * threshold.denominator >= union * threshold.numerator
        ]

    return verify_candidates
