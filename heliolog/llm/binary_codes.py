"""Binary hash codes for unit vectors, using iterative quantisation (Gong and Lazebnik 2011)."""

from dataclasses import dataclass
from math import asin, ceil, comb, log2, pi, sqrt

import numpy as np

CODE_BITS = 256
MAX_TABLES = 128

_ROTATION_ITERATIONS = 30
_TARGET_BUCKET_ROWS = 64
_KEY_BITS_RANGE = range(8, 33)


@dataclass(frozen=True)
class CodeBook:
    """Parameters for encoding vectors as binary codes and finding candidate neighbours.

    Each row of `masks` selects the substring used as the key of one hash table. Two codes are a
    candidate pair if they match on any substring and their Hamming distance is at most `radius`.
    """

    centre: np.ndarray
    rotation: np.ndarray
    masks: np.ndarray
    radius: int

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of 64-bit words."""
        return _pack_bits((unit_vectors - self.centre) @ self.rotation > 0)

    def candidates(
        self, codes: np.ndarray, wanted: np.ndarray, table: int
    ) -> np.ndarray:
        """Filter the `wanted` pair mask to candidates whose first hash collision is in `table`."""
        distances = np.zeros(wanted.shape, np.uint16)
        for word in codes.view(np.uint64).T:
            distances += np.bitwise_count(word[:, None] ^ word)
        is_candidate = wanted & (distances <= self.radius)
        for table_index, mask in enumerate(self.masks[: table + 1]):
            if not is_candidate.any():
                break
            keys = np.unique(
                (codes & mask).view(f"V{CODE_BITS // 8}"), return_inverse=True
            )[1]
            is_candidate &= (keys == keys.T) == (table_index == table)
        return is_candidate


def fit_code_book(
    sample: np.ndarray, n_vectors: int, threshold: float, recall: float
) -> CodeBook:
    """Fit a code book on a sample of unit vectors, sizing the hash tables for `n_vectors` in total.

    A pair with cosine similarity exactly `threshold` is found with probability of about `recall`.
    """
    rng = np.random.default_rng(0)
    centre = sample.mean(axis=0)
    centred = sample - centre
    # After centring, the angle between neighbours is largest for the vectors with the lowest norm.
    low_norm = np.quantile(np.linalg.norm(centred, axis=1), 0.05)
    chord = sqrt(2 - 2 * threshold)
    flip_prob = asin(chord / low_norm) / pi if chord < low_norm else 0.5

    distances = np.arange(CODE_BITS + 1)
    binomial_coeffs = np.array([float(comb(CODE_BITS, n)) for n in distances])
    distance_pmf = (
        binomial_coeffs
        * flip_prob**distances
        * (1 - flip_prob) ** (CODE_BITS - distances)
    )
    radius = int(np.searchsorted(np.cumsum(distance_pmf), 1 - (1 - recall) / 10))
    key_bits, n_tables = _choose_table_params(
        distance_pmf[: radius + 1], n_vectors, recall
    )
    masks = _build_substring_masks(key_bits, n_tables, rng)
    return CodeBook(centre, fit_rotation(centred, rng), masks, radius)


def fit_rotation(
    centred: np.ndarray,
    rng: np.random.Generator,
    n_iterations: int = _ROTATION_ITERATIONS,
) -> np.ndarray:
    """Fit the rotation by alternating sign quantisation and orthogonal Procrustes updates.

    Vectors with fewer than CODE_BITS dimensions are rotated as if zero-padded.
    """
    rotation = _nearest_rotation(rng.standard_normal((centred.shape[1], CODE_BITS)))
    for _ in range(n_iterations):
        rotation = _nearest_rotation(centred.T @ np.sign(centred @ rotation))
    return rotation


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


def _choose_table_params(
    distance_pmf: np.ndarray, n_vectors: int, recall: float
) -> tuple[int, int]:
    """Choose the key length in bits and the number of hash tables.

    Keys are long enough to keep buckets small, but are shortened as needed to reach `recall` with
    at most MAX_TABLES tables.
    """
    max_key_bits = int(
        np.clip(
            ceil(log2(n_vectors / _TARGET_BUCKET_ROWS)),
            _KEY_BITS_RANGE[0],
            _KEY_BITS_RANGE[-1],
        )
    )
    bit_match_prob = 1 - np.arange(len(distance_pmf)) / CODE_BITS
    for key_bits in range(max_key_bits, 0, -1):
        for n_tables in range(1, MAX_TABLES + 1):
            if (
                distance_pmf @ (1 - (1 - bit_match_prob**key_bits) ** n_tables)
                >= recall
            ):
                return key_bits, n_tables
    raise ValueError(f"A recall of {recall} cannot be reached.")


def _build_substring_masks(
    key_bits: int, n_tables: int, rng: np.random.Generator
) -> np.ndarray:
    """Randomly split the code bits into disjoint substrings, repeating until each table has one."""
    masks_per_split = CODE_BITS // key_bits
    splits = [
        rng.permutation(CODE_BITS) // key_bits
        for _ in range(ceil(n_tables / masks_per_split))
    ]
    return _pack_bits(
        np.vstack([split == np.arange(masks_per_split)[:, None] for split in splits])[
            :n_tables
        ]
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.int64)
