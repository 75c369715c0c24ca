"""Resample a corpus to target mixture weights, given each document's posterior over domains.

A document with `t` tokens, posterior `p` and sampling rate `r` is expected to contribute
`r * t * p[d]` tokens to domain `d`, and `r * t` tokens to its source. The rates are the
least-squares fit of those totals to their targets, found by projected gradient descent starting
from uniform rates.

A document's gradient is the dot product of its posterior and a short vector shared by all
documents, plus a per-source scalar. Each step therefore needs only one aggregation over a narrow
table, and rates are recomputed by replaying the steps. Per-source state stays in a DataFrame, so
the number of sources is unbounded.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliolog.llm.batches import apply_in_chunks
from heliolog.llm.columns import array_literal, unique_column_name, sanitized_text
from heliolog.llm.domains import MEMBERSHIP_SCHEMA, DomainModel, train_domain_model
from heliolog.llm.samples import fit_on_sample
from heliolog.operators.keyed import join_lookup
from heliolog.workspace import Scratch, materialize

MAX_BROADCAST_BYTES = 32 << 20

_SOURCE_ROW_BYTES = 80
_RIDGE_PENALTY = 1e-3
_CHECKPOINT_INTERVAL = 8


@dataclass(frozen=True)
class MixTargets:
    """Target composition and size of the data mixture.

    Unweighted domains and sources keep their current share of the tokens, and weighted ones split
    the remainder. Weights for domains or sources with no tokens are ignored. If `source_weights` is
    None, each source is weighted by its token count raised to `source_exponent`.
    `budget` is the mixture size as a multiple of the corpus size. Rates are capped at `max_rate`.
    """

    domain_weights: Mapping[str, float]
    source_weights: Mapping[str, float] | None = None
    source_exponent: float = 1.0
    budget: float = 1.0
    max_rate: float = 4.0

    def __post_init__(self):
        weights = [*self.domain_weights.values(), *(self.source_weights or {}).values()]
        if min(weights, default=0) < 0 or not 0 < self.budget <= self.max_rate:
            raise ValueError(
                "Weights cannot be negative, and the budget must fit the rates."
            )


@dataclass(frozen=True)
class RatePlan:
    """Gradient descent steps, with each domain's target and fitted share of the corpus tokens.

    Each step has one value per domain in `steps`, and one value per source in the `shifts` column
    of `sources`. That table also holds the target (`wanted`) and `fitted` tokens of each `source`.
    """

    model: DomainModel
    sources: DataFrame
    targets: MixTargets
    steps: list[list[float]]
    wanted: np.ndarray
    fitted: np.ndarray

    def rated(self, memberships: DataFrame, start_step: int = 0) -> DataFrame:
        """Compute each row's `rate` from `posterior` and `source` by replaying the gradient steps.

        If `start_step` is nonzero, resume from the existing `rate`, saved after that many steps.
        """
        key_col = unique_column_name(memberships, "key")
        shifts_col = unique_column_name(memberships, "shifts")
        joined = join_lookup(
            memberships.withColumn(key_col, _source_key()),
            self.sources.select("key", "shifts").toDF(key_col, shifts_col),
            key_col,
            max_broadcast_rows=MAX_BROADCAST_BYTES
            // (_SOURCE_ROW_BYTES + 8 * len(self.steps)),
            salt_by=("doc_id", "n_tokens"),
        )

        def compute_gradient(step: Column, index: Column) -> Column:
            return _dot_with_posterior(step) + F.zeroifnull(
                F.get(shifts_col, start_step + index)
            )

        def apply_gradient(rate: Column, gradient: Column) -> Column:
            return F.least(
                F.greatest(rate - gradient, F.lit(0.0)),
                F.lit(float(self.targets.max_rate)),
            )

        gradients = F.transform(
            array_literal(self.steps[start_step:], "array<array<double>>"),
            compute_gradient,
        )
        initial_rate = (
            F.col("rate") if start_step else F.lit(float(self.targets.budget))
        )
        return joined.withColumn(
            "rate", F.aggregate(gradients, initial_rate, apply_gradient)
        ).drop(key_col, shifts_col)

    def after(self, step: list[float]) -> "RatePlan":
        """Return a plan with `step` appended, plus per-source shifts to correct the remaining excess."""
        excess_rate = (F.col("fitted") - F.col("wanted")) / F.col("n_tokens")
        shift = excess_rate - _dot_with_posterior(array_literal(step, "array<double>"))
        sources = self.sources.withColumn(
            "shifts", F.array_append("shifts", shift / (1 + _RIDGE_PENALTY))
        )
        return replace(self, sources=sources, steps=[*self.steps, step])


def fit_domain_model(
    docs: DataFrame,
    domain_labels: DataFrame,
    max_rows: int = 6_000,
    max_bytes: int = 32 << 20,
) -> DomainModel:
    """Train a domain classifier from labels with `doc_id` and `domain` columns.

    The training sample is limited to `max_rows` texts and `max_bytes` in total.
    """
    labels = domain_labels.select(
        "doc_id", F.col("domain").cast("string").alias("label")
    )

    def fit(sample: pa.Table) -> dict:
        return vars(train_domain_model(sample["text"], sample["label"].to_pylist()))

    return DomainModel(**fit_on_sample(docs, labels, max_rows, max_bytes, fit))


def with_memberships(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Add `n_tokens` (the word count of the full `text`) and `posterior` over `model.domains`."""
    result_col = unique_column_name(docs, "result")
    membership = apply_in_chunks(
        sanitized_text(), lambda: model.memberships, MEMBERSHIP_SCHEMA
    )
    columns = {name: F.col(result_col)[name] for name in ("n_tokens", "posterior")}
    return docs.withColumn(result_col, membership).withColumns(columns).drop(result_col)


def fit_rates(
    memberships: DataFrame,
    model: DomainModel,
    targets: MixTargets,
    tolerance: float = 1e-4,
    max_steps: int = 50,
) -> RatePlan:
    """Fit sampling rates for a materialized table of `doc_id`, `source`, `n_tokens`, `posterior`.

    Residuals are preconditioned with the inverse of the memberships' Gram matrix, which makes 1 a
    safe step size. The source block of that matrix is diagonal, so only the domain-by-domain Schur
    complement is inverted. Iteration stops when all residuals, or all changes in them, are below
    `tolerance`, or after `max_steps`. Infeasible targets are approximated as closely as the rate
    bounds allow; compare the plan's `fitted` with `wanted` to check.
    """
    n_domains = len(model.domains)
    gram = _gram_matrix(memberships, n_domains)
    domain_tokens = gram.sum(axis=1)
    n_tokens = domain_tokens.sum() or 1
    target_shares = targets.budget * _compute_target_shares(
        model.domains, domain_tokens / n_tokens, targets.domain_weights
    )

    with Scratch(memberships.sparkSession, "descent") as scratch:
        source_sizes = scratch.table(
            _expected_tokens_by_source(
                memberships.withColumn("rate", F.lit(1.0)), n_domains
            ),
            "sizes",
        )
        sources = _initialize_source_stats(source_sizes, targets)
        schur_complement = gram - _gram_matrix(sources, n_domains) / (
            1 + _RIDGE_PENALTY
        )
        preconditioner = np.linalg.inv(
            schur_complement
            + _RIDGE_PENALTY * np.diag(np.where(domain_tokens > 0, domain_tokens, 1))
        )

        plan = RatePlan(
            model,
            sources,
            targets,
            [],
            target_shares,
            targets.budget * domain_tokens / n_tokens,
        )
        checkpoint_step, prev_residuals = 0, np.inf
        while True:
            fitted_tokens, source_excess, misallocated_tokens = _compute_token_totals(
                plan.sources, n_domains
            )
            residuals = np.append(
                fitted_tokens / n_tokens - target_shares, misallocated_tokens / n_tokens
            )
            has_converged = (
                min(np.abs(residuals).max(), np.abs(residuals - prev_residuals).max())
                < tolerance
            )
            if has_converged or len(plan.steps) == max_steps:
                sources = materialize(plan.sources, "source-targets")
                return replace(plan, sources=sources, fitted=fitted_tokens / n_tokens)
            if len(plan.steps) - checkpoint_step == _CHECKPOINT_INTERVAL:
                memberships, checkpoint_step = scratch.table(
                    plan.rated(memberships, checkpoint_step), "rates"
                ), len(plan.steps)
            step = preconditioner @ (
                fitted_tokens
                - target_shares * n_tokens
                - source_excess / (1 + _RIDGE_PENALTY)
            )
            plan, prev_residuals = plan.after(step.tolist()), residuals
            expected_tokens = _expected_tokens_by_source(
                plan.rated(memberships, checkpoint_step), n_domains
            )
            sources = plan.sources.drop("source", "fitted", "by_domain").hint("merge")
            plan = replace(
                plan,
                sources=scratch.table(sources.join(expected_tokens, "key"), "sources"),
            )


def with_rates(memberships: DataFrame, plan: RatePlan, seed: int = 0) -> DataFrame:
    """Add `rate` and `n_copies`, its unbiased rounding based on a hash of `doc_id` and `n_tokens`."""
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "n_tokens", F.lit(seed)), 11)
        / 2.0**53
    )
    return plan.rated(memberships).withColumn(
        "n_copies", F.floor(F.col("rate") + uniform_hash).cast("int")
    )


def compute_mixing_rates(
    docs: DataFrame, domain_labels: DataFrame, targets: MixTargets
) -> DataFrame:
    """Return `doc_id`, `source`, `n_tokens`, `posterior` by domain, `rate` and `n_copies` per row.

    A null or empty text has no tokens: it gets a rate but does not affect the fit. A null source is
    treated as an unweighted source. Duplicate rows are each counted and get the same `n_copies`;
    IDs may be null. Without labels, only sources are reweighted. Empty input gives empty output.
    """
    memberships, plan = _fit_mixture(docs, domain_labels, targets)
    posterior_by_domain = F.map_from_arrays(F.lit(plan.model.domains), "posterior")
    return with_rates(memberships, plan).withColumn("posterior", posterior_by_domain)


def resample_corpus(
    docs: DataFrame, domain_labels: DataFrame, targets: MixTargets
) -> DataFrame:
    """Repeat each row, unchanged, `n_copies` times, as determined by `compute_mixing_rates`.

    Text is not shuffled unless the source table is too large to broadcast.
    """
    _, plan = _fit_mixture(docs, domain_labels, targets)
    rows = docs.select("doc_id", "source", "text", F.struct("*").alias("row"))
    rates = with_rates(with_memberships(rows, plan.model), plan)
    return rates.select(F.inline(F.array_repeat("row", "n_copies")))


def _fit_mixture(
    docs: DataFrame, domain_labels: DataFrame, targets: MixTargets
) -> tuple[DataFrame, RatePlan]:
    model = fit_domain_model(docs, domain_labels)
    memberships = with_memberships(docs, model).select(
        "doc_id", "source", "n_tokens", "posterior"
    )
    memberships = materialize(memberships, "memberships")
    return memberships, fit_rates(memberships, model, targets)


def _source_key() -> Column:
    """Return a fixed-width, null-safe join key for `source`."""
    return F.md5(F.concat_ws("/", F.lit("source"), F.col("source").cast("string")))


def _dot_with_posterior(vector: Column) -> Column:
    products = F.zip_with("posterior", vector, lambda p, x: p * x)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _weighted_vector_sum(vector_col: str, weight: Column | int, length: int) -> Column:
    return F.array(
        *(F.zeroifnull(F.sum(F.col(vector_col)[i] * weight)) for i in range(length))
    )


def _expected_tokens_by_source(rates: DataFrame, n_domains: int) -> DataFrame:
    """Aggregate expected tokens per source, in total (`fitted`) and per domain (`by_domain`)."""
    tokens = F.col("n_tokens") * F.col("rate")
    by_domain = _weighted_vector_sum("posterior", tokens, n_domains)
    return (
        rates.filter(F.col("n_tokens") > 0)
        .groupBy(F.col("source").cast("string").alias("source"))
        .agg(F.sum(tokens).alias("fitted"), by_domain.alias("by_domain"))
        .withColumn("key", _source_key())
    )


def _initialize_source_stats(source_sizes: DataFrame, targets: MixTargets) -> DataFrame:
    """Build the initial per-source state, including the token target and mean `posterior`.

    `source_sizes` is the output of `_expected_tokens_by_source` for the original corpus.
    """
    size = F.col("fitted")
    return source_sizes.select(
        "key",
        "source",
        size.alias("n_tokens"),
        F.transform("by_domain", lambda tokens: tokens / size).alias("posterior"),
        (targets.budget * _source_token_targets(source_sizes, targets)).alias("wanted"),
        (targets.budget * size).alias("fitted"),
        F.transform("by_domain", lambda tokens: targets.budget * tokens).alias(
            "by_domain"
        ),
        F.array().cast("array<double>").alias("shifts"),
    )


def _source_token_targets(source_sizes: DataFrame, targets: MixTargets) -> Column:
    """Return each source's target token count, using the same rule as `_compute_target_shares`."""
    source = F.col("source")
    size = F.col("fitted")
    source_weights = targets.source_weights
    if source_weights is None:
        weight = F.when(source.isNotNull(), size**targets.source_exponent)
    else:
        names = array_literal(list(source_weights), "array<string>")
        weights = array_literal(
            list(map(float, source_weights.values())), "array<double>"
        )
        weight = F.try_element_at(F.map_from_arrays(names, weights), source)
    sum_exprs = weight, F.when(weight.isNotNull(), size), F.when(weight.isNull(), size)
    total_weight, weighted_tokens, unweighted_tokens = source_sizes.agg(
        *(F.zeroifnull(F.sum(x)) for x in sum_exprs)
    ).first()
    if total_weight:
        return F.coalesce(weight / total_weight * weighted_tokens, size)
    if unweighted_tokens:
        return F.when(
            weight.isNull(), size * (1 + weighted_tokens / unweighted_tokens)
        ).otherwise(0.0)
    return size


def _compute_target_shares(
    names: list, current_shares: np.ndarray, weights: Mapping[str, float]
) -> np.ndarray:
    weight_values = np.array([weights.get(name, np.nan) for name in names], float)
    is_weighted = ~np.isnan(weight_values) & (current_shares > 0)
    shares = current_shares.copy()
    if weight_values[is_weighted].sum():
        shares[is_weighted] = (
            current_shares[is_weighted].sum()
            * weight_values[is_weighted]
            / weight_values[is_weighted].sum()
        )
    elif current_shares[~is_weighted].sum():
        shares = np.where(
            is_weighted, 0, current_shares / current_shares[~is_weighted].sum()
        )
    return shares


def _compute_token_totals(
    sources: DataFrame, n_domains: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return tokens per domain, source excess per domain, and tokens misallocated across sources."""
    excess = F.col("fitted") - F.col("wanted")
    fitted_tokens, source_excess, total_abs_error = sources.agg(
        _weighted_vector_sum("by_domain", 1, n_domains),
        _weighted_vector_sum("posterior", excess, n_domains),
        F.zeroifnull(F.sum(F.abs(excess))),
    ).first()
    return np.array(fitted_tokens), np.array(source_excess), total_abs_error / 2


def _gram_matrix(rows: DataFrame, n_domains: int) -> np.ndarray:
    """Compute the Gram matrix: the sum of `posterior` outer products, weighted by `n_tokens`."""
    cells = rows.select(
        "n_tokens", "posterior", F.posexplode("posterior").alias("row", "p")
    )
    cells = cells.select(
        "n_tokens", "row", "p", F.posexplode("posterior").alias("column", "q")
    )
    sums = (
        cells.groupBy("row", "column")
        .agg(F.sum(cells.n_tokens * cells.p * cells.q))
        .toArrow()
    )
    row_indices, col_indices, values = (column.to_numpy() for column in sums.columns)
    gram = np.zeros((n_domains, n_domains))
    gram[row_indices, col_indices] = values
    return gram
