"""A NumPy CNN text classifier (Kim 2014) using hashed word embeddings.

A word's embedding is the sum of the hashed embeddings of the word and its prefixes, so inflected
forms share parameters. Filters of several widths are convolved over the full text and
max-pooled, so a short passage is detected regardless of document length.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from heliolog.llm.batches import get_string_buffers, sizes_to_offsets, iter_chunks
from heliolog.llm.words import WHOLE_WORD, Words, hash_prefixes, split_words

KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
EMBEDDING_DIM = 8

_PREFIX_LENGTHS = (3, 4, 5, 6, WHOLE_WORD)
_BUCKETS_PER_PREFIX = 1 << 20
_N_BUCKETS = len(_PREFIX_LENGTHS) * _BUCKETS_PER_PREFIX
_MIN_DOC_FREQUENCY = 2
_CLASS_PRIORS = (0.9, 0.1)
_BATCH_SIZE = 32
_EPOCHS, _MAX_STEPS = 20, 300
_SHRINKAGE_STANDARD_ERRORS = 2
_STEP_SIZE, _EMBEDDING_STEP_SIZE = 0.03, 0.01
# Quantizing weights to this step makes all sums exact, so scores do not depend on batching.
_WEIGHT_STEP = 2.0**-7

_PUNCTUATION_TO_SPACE = np.array(
    [n if n > 127 or chr(n).isalnum() else 32 for n in range(256)], np.uint8
)
_UNICODE_PUNCTUATION = "¡¿«»‹›‘’‚“”„…–—、。，！？"


@dataclass
class TextCnn:
    """CNN weights. Only `buckets` seen in training have embeddings; others map to all-zero row 0."""

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    @cached_property
    def _row_of_bucket(self) -> np.ndarray:
        return _build_embedding_index(self.buckets)

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the positive-class probability of each text, without truncating it."""
        words, buckets = _tokenize_and_hash(texts)
        vectors = _embed(self.embeddings, self._row_of_bucket[buckets]).take(
            words.index, axis=0
        )
        pooled = _max_pool(
            _convolve(_sliding_windows(vectors, words.offsets), self.filters),
            words.offsets,
        )
        return pa.array(_sigmoid(pooled.astype(np.float64) @ self.output + self.bias))


def train(texts: pa.Array | pa.ChunkedArray, labels: np.ndarray) -> TextCnn:
    """Train deterministically on binary (0/1) labels with minibatch gradient descent.

    If either class has no examples, the model predicts the smoothed positive-class prior for
    every text.
    """
    rng = np.random.default_rng(0)
    examples = [
        (buckets, word_indices)
        for words, buckets in map(_tokenize_and_hash, iter_chunks(texts))
        for word_indices in np.split(words.index, words.offsets[1:-1])
    ]
    buckets, counts = _count_buckets_by_class(examples, labels)
    prior = (np.bincount(labels, minlength=2) + _CLASS_PRIORS) / (len(labels) + 1)
    log_odds = _log_odds_embeddings(buckets, counts, prior)
    model = _initialize_model(buckets, log_odds, prior, rng)
    if not 0 < labels.sum() < len(labels):
        model.output[:] = 0
        return model
    embedding_index = _build_embedding_index(buckets)
    # Leave out each example's own contribution to the log odds to avoid target leakage.
    leave_one_out_deltas = [
        log_odds
        - _log_odds_embeddings(buckets, np.maximum(counts - one_hot[:, None], 0), prior)
        for one_hot in np.eye(2)
    ]
    optimizer = _Adam([*model.filters, model.output, model.bias])
    order = np.concatenate([rng.permutation(len(labels)) for _ in range(_EPOCHS)])
    batches = np.array_split(order, max(len(order) // _BATCH_SIZE, _EPOCHS))[
        :_MAX_STEPS
    ]
    for step, batch in enumerate(batches):
        rows = [
            embedding_index.take(examples[i][0].take(examples[i][1], axis=0))
            for i in batch
        ]
        vectors = [
            _embed(model.embeddings, text_rows)
            - _embed(leave_one_out_deltas[label], text_rows)
            for text_rows, label in zip(rows, labels[batch])
        ]
        offsets = sizes_to_offsets([len(text_rows) for text_rows in rows])
        dense_grads, positions, word_grads = compute_gradients(
            model, np.concatenate(vectors), offsets, labels[batch]
        )
        lr_decay = 1 - step / len(batches)
        optimizer.step(dense_grads, _STEP_SIZE * lr_decay)
        for update_rows in np.concatenate(rows)[positions].T:
            np.subtract.at(
                model.embeddings,
                update_rows,
                _EMBEDDING_STEP_SIZE * lr_decay * word_grads,
            )
        model.embeddings[0] = 0
    for weights in (model.embeddings, *model.filters, model.output):
        weights[:] = np.round(weights / _WEIGHT_STEP) * _WEIGHT_STEP
    return model


def compute_gradients(
    model: TextCnn, vectors: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Compute gradients of the mean cross-entropy loss for texts given as word vectors.

    Returns the filter, output and bias gradients, indices into `vectors`, and a gradient per index.
    """
    windows = _sliding_windows(vectors, offsets)
    activations = _convolve(windows, model.filters)
    pooled = _max_pool(activations, offsets)
    logit_grads = (_sigmoid(pooled @ model.output + model.bias) - labels) / len(labels)

    # Max pooling backpropagates only to the argmax window of each text and filter.
    max_positions = np.zeros(pooled.shape, np.int64)
    for i in np.flatnonzero(np.diff(offsets)):
        start, stop = offsets[i : i + 2]
        max_positions[i] = start + activations[:, start:stop].argmax(axis=1)
    text_idx, filter_idx = np.nonzero(pooled > 0)
    max_positions = max_positions[text_idx, filter_idx]
    pooled_grads = logit_grads[text_idx] * model.output[filter_idx]
    padded_grads = np.zeros((len(model.output), windows.shape[1]))
    np.add.at(padded_grads, filter_idx, pooled_grads[:, None] * windows[max_positions])
    grads_by_width = np.split(padded_grads, len(KERNEL_WIDTHS))
    filter_grads = [
        grad[:, : width * EMBEDDING_DIM]
        for grad, width in zip(grads_by_width, KERNEL_WIDTHS)
    ]

    positions = max_positions[:, None] + np.arange(max(KERNEL_WIDTHS))
    in_bounds = positions < offsets[text_idx + 1, None]
    word_grads = (
        pooled_grads[:, None] * _pad_and_stack_filters(model.filters)[filter_idx]
    ).reshape(*positions.shape, EMBEDDING_DIM)
    return (
        [*filter_grads, logit_grads @ pooled, logit_grads.sum(keepdims=True)],
        positions[in_bounds],
        word_grads[in_bounds],
    )


def _tokenize_and_hash(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Split on whitespace and punctuation; return the words and each distinct word's buckets."""
    data, offsets = get_string_buffers(texts)
    buffers = pa.py_buffer(offsets), pa.py_buffer(_PUNCTUATION_TO_SPACE[data])
    words = split_words(pa.StringArray.from_buffers(len(texts), *buffers))
    normalized = pc.utf8_lower(pc.utf8_trim(words.distinct, _UNICODE_PUNCTUATION))
    hashes = hash_prefixes(normalized, _PREFIX_LENGTHS).astype(np.int32) & (
        _BUCKETS_PER_PREFIX - 1
    )
    return words, hashes + np.arange(0, _N_BUCKETS, _BUCKETS_PER_PREFIX, dtype=np.int32)


def _count_buckets_by_class(
    examples: list, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets meeting the minimum document frequency, and their frequency per class."""
    counts = np.zeros((2, _N_BUCKETS), np.int32)
    for (buckets, word_indices), label in zip(examples, labels):
        counts[label][buckets.take(word_indices, axis=0)] += 1
    frequent_buckets = np.flatnonzero(
        counts[0] + counts[1] >= _MIN_DOC_FREQUENCY
    ).astype(np.int32)
    return frequent_buckets, counts[:, frequent_buckets]


def _log_odds_embeddings(
    buckets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Embed each bucket as its shrunken log odds ratio, using one dimension per prefix length."""
    negative, positive = counts / prior[:, None] + 1
    log_odds = np.log(positive / negative) - _SHRINKAGE_STANDARD_ERRORS / np.sqrt(
        counts[1] + 1
    )
    embeddings = np.zeros((len(buckets) + 1, EMBEDDING_DIM), np.float32)
    embeddings[np.arange(len(buckets)) + 1, buckets // _BUCKETS_PER_PREFIX] = (
        np.maximum(log_odds, 0)
    )
    return embeddings


def _initialize_model(
    buckets: np.ndarray,
    log_odds: np.ndarray,
    prior: np.ndarray,
    rng: np.random.Generator,
) -> TextCnn:
    """Create a model with embeddings initialized from the class counts (Li et al. 2017).

    With purely random initialization, max pooling overfits rare words before finding predictive ones.
    """
    embeddings = log_odds.copy()
    embeddings[1:] += rng.normal(0, 0.01, (len(buckets), EMBEDDING_DIM))
    shapes = [(FILTERS_PER_WIDTH, width * EMBEDDING_DIM) for width in KERNEL_WIDTHS]
    filters = [rng.normal(0.1, 0.1, shape) for shape in shapes]
    output = np.full(len(KERNEL_WIDTHS) * FILTERS_PER_WIDTH, 0.1)
    return TextCnn(buckets, embeddings, filters, output, np.diff(np.log(prior)))


def _build_embedding_index(buckets: np.ndarray) -> np.ndarray:
    rows = np.zeros(_N_BUCKETS, np.int32)
    rows[buckets] = np.arange(1, len(buckets) + 1)
    return rows


def _embed(embeddings: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return sum(embeddings.take(column, axis=0) for column in rows.T)


def _sliding_windows(vectors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the flattened window starting at each word, zero-padded past the end of its text."""
    windows = np.zeros((len(vectors), max(KERNEL_WIDTHS), EMBEDDING_DIM), vectors.dtype)
    for shift in range(max(KERNEL_WIDTHS)):
        windows[: len(vectors[shift:]), shift] = vectors[shift:]
    for shift in range(1, max(KERNEL_WIDTHS)):
        windows[offsets[1:][np.diff(offsets) >= shift] - shift, shift:] = 0
    return windows.reshape(len(vectors), max(KERNEL_WIDTHS) * EMBEDDING_DIM)


def _pad_and_stack_filters(filters: list[np.ndarray]) -> np.ndarray:
    padded_size = max(KERNEL_WIDTHS) * EMBEDDING_DIM
    return np.vstack(
        [
            np.pad(weights, ((0, 0), (0, padded_size - weights.shape[1])))
            for weights in filters
        ]
    )


def _convolve(windows: np.ndarray, filters: list[np.ndarray]) -> np.ndarray:
    return _pad_and_stack_filters(filters).astype(windows.dtype) @ windows.T


def _max_pool(activations: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Max-pool each filter's activations over each text, then apply ReLU."""
    non_empty = np.diff(offsets) > 0
    pooled = np.zeros((len(non_empty), len(activations)), activations.dtype)
    pooled[non_empty] = np.maximum.reduceat(
        activations, offsets[:-1][non_empty], axis=1
    ).T
    return np.maximum(pooled, 0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class _Adam:
    def __init__(self, parameters: list[np.ndarray]):
        self._state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        self._steps = 0

    def step(self, grads: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= np.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        for (parameter, first_moment, second_moment), grad in zip(self._state, grads):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
