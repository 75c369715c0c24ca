"""Vectorized word splitting and hashing for batches of texts."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from heliolog.llm.batches import get_string_buffers, sizes_to_offsets

CODE_POINT_BITS = 21
WHOLE_WORD = 1 << 40


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text `i` consists of `distinct[index[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Given one integer per distinct word, return the sum over the words of each text."""
        return np.diff(sizes_to_offsets(values[self.index])[self.offsets])

    def concatenate(self, word_lists: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct word, concatenate the lists for each text in word order."""
        gathered = word_lists.take(self.index)
        return pa.ListArray.from_arrays(
            gathered.offsets.take(self.offsets), gathered.values
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on runs of ASCII whitespace."""
    parts = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(parts.values).to_numpy() > 0
    return Words.of(
        parts.values.filter(non_empty),
        sizes_to_offsets(non_empty)[parts.offsets.to_numpy()],
    )


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all strings as a flat array, and each string's offset into it."""
    joined = get_string_buffers(strings)[0].tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets(pc.utf8_length(strings).to_numpy())


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 bits using one step of the SplitMix64 generator."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def hash_prefixes(words: pa.Array, lengths: Sequence[int]) -> np.ndarray:
    """Return a row of 64-bit prefix hashes per word, with `lengths` capped at the word's length."""
    code_points, offsets = to_code_points(words)
    starts = offsets[:-1]
    word_lengths = np.diff(offsets)
    positions = np.arange(len(code_points)) - np.repeat(starts, word_lengths)
    prefix_sums = sizes_to_offsets(
        splitmix64(positions << CODE_POINT_BITS | code_points), np.uint64
    )
    ends = starts[:, None] + np.minimum(word_lengths[:, None], lengths)
    return splitmix64(
        prefix_sums[ends] - prefix_sums[starts, None] + np.array(lengths, np.uint64)
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return hash_prefixes(words, [WHOLE_WORD])[:, 0]
