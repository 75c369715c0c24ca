"""Softmax classifier that predicts a posterior distribution over domains for each text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from heliolog.llm.batches import iter_chunks
from heliolog.llm.words import Words, hash_words, split_words

MEMBERSHIP_SCHEMA = "n_tokens long, posterior array<double>"
MAX_DOMAINS = 256

_WORD_BUCKETS = 512
_STEPS, _MOMENTUM, _RIDGE = 300, 0.9, 1e-3


@dataclass(frozen=True)
class DomainModel:
    """Linear model over standardised text features, with one weight column per domain."""

    domains: list[str]
    mean: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def memberships(self, texts: pa.Array) -> pa.Array:
        """Return a MEMBERSHIP_SCHEMA struct for each text. `n_tokens` is the word count."""
        words = split_words(pc.ascii_lower(texts))
        posteriors = _softmax(
            (_extract_features(words) - self.mean) @ self.weights + self.bias
        )
        columns = {"n_tokens": np.diff(words.offsets), "posterior": list(posteriors)}
        return pa.record_batch(columns).to_struct_array()


def train_domain_model(
    texts: pa.Array | pa.ChunkedArray, labels: list[str]
) -> DomainModel:
    """Train the classifier with Nesterov accelerated gradient descent.

    If there are no training examples, the model has a single domain, `unknown`.
    """
    if not labels:
        return train_domain_model(pa.array([""]), ["unknown"])
    domains, label_ids = np.unique(labels, return_inverse=True)
    if len(domains) > MAX_DOMAINS:
        raise ValueError(
            f"The labels name {len(domains)} domains; at most {MAX_DOMAINS} can be."
        )
    features = np.vstack(
        [
            _extract_features(split_words(pc.ascii_lower(chunk)))
            for chunk in iter_chunks(texts)
        ]
    )
    mean = features.mean(axis=0)
    features -= mean
    # Use one scale for all word frequencies to avoid amplifying noise in rare hash buckets.
    variance = features.var(axis=0)
    variance[:_WORD_BUCKETS] = variance[:_WORD_BUCKETS].sum() / 16
    scale = np.sqrt(variance + 1e-6)
    features /= scale

    inputs = np.column_stack([features, np.ones(len(features), np.float32)])
    targets = np.eye(len(domains), dtype=np.float32)[label_ids]
    step_size = 1 / (np.linalg.eigvalsh(inputs.T @ inputs / len(inputs))[-1] + _RIDGE)
    weights = velocity = np.zeros((inputs.shape[1], len(domains)), np.float32)
    for _ in range(_STEPS):
        lookahead = weights + _MOMENTUM * velocity
        gradient = (
            inputs.T @ (_softmax(inputs @ lookahead) - targets) / len(inputs)
            + _RIDGE * lookahead
        )
        velocity = _MOMENTUM * velocity - step_size * gradient
        weights = weights + velocity
    weights = weights.astype(np.float64)
    return DomainModel(
        domains.tolist(), mean, weights[:-1] / scale[:, None], weights[-1]
    )


def _extract_features(words: Words) -> np.ndarray:
    """Build the feature matrix, with one row per text.

    The features are the square roots of hashed word frequencies, followed by measures of text
    length, lexical diversity and the fraction of non-alphabetic words.
    """
    word_counts = np.diff(words.offsets)
    buckets = (hash_words(words.distinct) % np.uint64(_WORD_BUCKETS)).astype(np.int64)
    flat_indices = (
        np.repeat(np.arange(len(word_counts)) * _WORD_BUCKETS, word_counts)
        + buckets[words.index]
    )
    bucket_counts = np.bincount(
        flat_indices, minlength=len(word_counts) * _WORD_BUCKETS
    ).reshape(len(word_counts), -1)
    sqrt_freqs = np.sqrt(bucket_counts / np.maximum(word_counts, 1)[:, None])
    is_alpha = pc.utf8_is_alpha(pc.ascii_rtrim(words.distinct, ".,;:"))
    n_non_alpha = word_counts - words.total(is_alpha.to_numpy(zero_copy_only=False))
    text_stats = [
        np.log1p(word_counts),
        np.log1p(sqrt_freqs.sum(axis=1)),
        n_non_alpha / np.maximum(word_counts, 1),
    ]
    return np.column_stack(
        [sqrt_freqs, *text_stats, 1 / np.sqrt(word_counts + 1)]
    ).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
