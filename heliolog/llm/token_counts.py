"""Count tokens under a unigram model without materializing them.

The distinct pre-tokens of a batch are inserted into a trie. The best segmentation of a prefix is
independent of the suffix, so its Viterbi score is computed once per node and shared across words.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from heliolog.llm.batches import BoundedCache, apply_in_chunks, sizes_to_offsets
from heliolog.llm.columns import unique_column_name, sanitized_text
from heliolog.llm.words import CODE_POINT_BITS, to_code_points, split_words

WORD_START = "▁"

# Longer words are split into consecutive pre-tokens to bound the depth of the trie.
MAX_PRE_TOKEN_CHARS = 1_000

# Scores are quantized to this step so that sums are exact and ties are detected reliably.
SCORE_STEP = 2.0**-16

_UNKNOWN_PENALTY = 10
_UTF8_LENGTH_BOUNDARIES = [0x80, 0x800, 0x10000]
_ROOT, _NO_PIECE = 1, 0


@dataclass(frozen=True)
class UnigramModel:
    """The vocabulary as an automaton: sorted (state, code point) `edges` and a score per state."""

    edges: np.ndarray
    targets: np.ndarray
    scores: np.ndarray
    unknown_score: float

    @classmethod
    def of(cls, log_probabilities: Mapping[str, float]) -> "UnigramModel":
        """Build a model from piece scores. Unknown characters fall back to one token per byte."""
        transitions: dict[int, int] = {}
        terminal_scores: dict[int, float] = {}
        for piece, score in log_probabilities.items():
            state = _ROOT
            for char in piece:
                state = transitions.setdefault(
                    state << CODE_POINT_BITS | ord(char), len(transitions) + 2
                )
            terminal_scores[state] = round(score / SCORE_STEP) * SCORE_STEP
        scores = np.full(len(transitions) + 2, -np.inf)
        scores[list(terminal_scores)] = list(terminal_scores.values())
        edges, states = np.array(sorted(transitions.items())).T.copy()
        return cls(
            edges, states, scores, min(terminal_scores.values()) - _UNKNOWN_PENALTY
        )

    def step(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Advance the states in each column by that column's code point."""
        active = states != _NO_PIECE
        edge_keys = (states << CODE_POINT_BITS | code_points)[active]
        edge_idx = np.minimum(
            np.searchsorted(self.edges, edge_keys), len(self.edges) - 1
        )
        next_states = np.zeros_like(states)
        next_states[active] = np.where(
            self.edges[edge_idx] == edge_keys, self.targets[edge_idx], _NO_PIECE
        )
        return next_states


def read_piece_scores(model_file: str) -> dict[str, float]:
    """Return the log probability of each non-special piece in a SentencePiece model.

    Unigram models store these directly. BPE models store integer scores and list pieces by
    descending frequency, so their probabilities are estimated with Zipf's law. Token counts then
    come from a unigram model over the same vocabulary and only approximate the true BPE counts.
    """
    model = SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i
        for i in range(len(model))
        if not any(is_special(i) for is_special in special_checks)
    ]
    scores = np.array(model.get_score(ids))
    if np.all(scores == np.round(scores)):
        weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(weights / weights.sum())
    return dict(zip(model.id_to_piece(ids), scores.tolist()))


def with_token_counts(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add `n_words` and `n_tokens`, the length of the most likely segmentation of the full `text`.

    Text is pre-tokenized on ASCII whitespace; each word is prefixed with WORD_START and split every
    MAX_PRE_TOKEN_CHARS characters. Ties go to the segmentation with the fewest tokens. Null,
    empty and blank texts have zero words and tokens. Rows are processed independently, so ids may
    be null or duplicated, and no shuffle is needed.
    """
    output_cols = ["n_words", "n_tokens"]

    def make_counter():
        count_cache = BoundedCache(partial(count_in_trie, model=model), pa.int64())

        def count_batch(texts: pa.Array) -> pa.Array:
            words = split_words(texts)
            n_tokens = words.total(count_cache(words.distinct).to_numpy())
            return pa.StructArray.from_arrays(
                [np.diff(words.offsets), n_tokens], output_cols
            )

        return count_batch

    result_col = unique_column_name(docs, "result")
    counts = apply_in_chunks(
        sanitized_text(), make_counter, "n_words long, n_tokens long"
    )
    counted_df = docs.withColumn(result_col, counts)
    return counted_df.withColumns(
        {name: F.col(result_col)[name] for name in output_cols}
    ).drop(result_col)


def count_in_trie(words: pa.Array, model: UnigramModel) -> pa.Array:
    """Return each word's token count, summed over the terminal trie nodes of its pre-tokens.

    The trie is built breadth-first, keeping only the current level in memory.
    """
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise(WORD_START, words, "")
    )
    n_pre_tokens = -(-np.diff(offsets) // MAX_PRE_TOKEN_CHARS)
    word_idx = np.repeat(np.arange(len(words)), n_pre_tokens)
    pre_token_idx = np.arange(len(word_idx)) - sizes_to_offsets(n_pre_tokens)[word_idx]
    positions = offsets[word_idx] + MAX_PRE_TOKEN_CHARS * pre_token_idx
    stops = np.append(positions[1:], len(code_points))
    counts, nodes = np.zeros(len(words), np.int64), np.zeros(len(word_idx), np.int64)
    level = _Level(np.full((1, 1), _ROOT), np.zeros((1, 1)), np.zeros((1, 1), np.int64))
    while len(word_idx):
        children, nodes = np.unique(
            nodes << CODE_POINT_BITS | code_points[positions], return_inverse=True
        )
        level = level.below(*np.divmod(children, 1 << CODE_POINT_BITS), model)
        finished = positions + 1 == stops
        np.add.at(counts, word_idx[finished], level.counts[0, nodes[finished]])
        word_idx, positions, stops, nodes = (
            arr[~finished] for arr in (word_idx, positions + 1, stops, nodes)
        )
    return pa.array(counts)


@dataclass(frozen=True)
class _Level:
    """The trie nodes at a single depth, one per column.

    Each row tracks a candidate piece starting at one of the node's ancestors: its automaton state,
    and that ancestor's Viterbi score and token count. Row 0 is the node itself.
    """

    states: np.ndarray
    scores: np.ndarray
    counts: np.ndarray

    def below(
        self, parents: np.ndarray, code_points: np.ndarray, model: UnigramModel
    ) -> "_Level":
        states = model.step(self.states.take(parents, axis=1), code_points)
        scores = self.scores.take(parents, axis=1)
        counts = self.counts.take(parents, axis=1)
        path_scores = scores + model.scores[states]
        path_lengths = counts + 1
        unknown_idx = np.flatnonzero(np.isinf(path_scores[0]))
        path_scores[0, unknown_idx] = scores[0, unknown_idx] + model.unknown_score
        path_lengths[0, unknown_idx] += np.searchsorted(
            _UTF8_LENGTH_BOUNDARIES, code_points[unknown_idx], "right"
        )
        best_scores = path_scores.max(axis=0)
        min_lengths = np.where(
            path_scores == best_scores, path_lengths, np.iinfo(np.int64).max
        ).min(axis=0)
        active_rows = states.any(axis=1)
        return _Level(
            np.vstack([np.full(len(parents), _ROOT), states[active_rows]]),
            np.vstack([best_scores, scores[active_rows]]),
            np.vstack([min_lengths, counts[active_rows]]),
        )
