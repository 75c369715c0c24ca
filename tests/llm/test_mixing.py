from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from heliolog.llm import mixing, queries
from heliolog.llm.domains import train_domain_model
from heliolog.llm.mixing import MixTargets
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, collect_multiset, generate_text


@pytest.fixture(scope="module")
def model():
    texts = [generate_text(60, n, SYLLABLES[n % 3 * 4 :][:8]) for n in range(150)]
    return train_domain_model(pa.array(texts), ["abc"[n % 3] for n in range(150)])


@pytest.fixture(scope="module")
def members(spark):
    rng = np.random.default_rng(0)
    columns = {
        "doc_id": np.arange(3_000),
        "source": rng.choice(
            ["hot", "cool", "unnamed", None], 3_000, p=[0.7, 0.1, 0.1, 0.1]
        ),
        "n_tokens": rng.integers(0, 500, 3_000),
        "posterior": list(rng.dirichlet([0.6, 0.2, 0.1], 3_000)),
    }
    return spark.createDataFrame(pa.table(columns))


def compute_domain_shares(rates_pdf, weight_col):
    posteriors = pd.DataFrame(list(rates_pdf.posterior))
    return (
        (rates_pdf[weight_col] * rates_pdf.n_tokens)
        @ posteriors
        / rates_pdf.n_tokens.sum()
    )


def test_posteriors_predict_domain_of_unseen_texts(model):
    texts = [generate_text(60, -n, SYLLABLES[n % 3 * 4 :][:8]) for n in range(300, 390)]
    posteriors = np.array(
        model.memberships(pa.array(texts)).field("posterior").to_pylist()
    )
    assert posteriors.sum(axis=1) == pytest.approx(1)
    assert posteriors.argmax(axis=1).tolist() == [n % 3 for n in range(90)]


def test_expected_tokens_meet_domain_and_source_targets(members, model):
    targets = MixTargets(
        {"a": 3, "b": 4, "c": 3, "absent": 9}, {"hot": 3, "cool": 1}, budget=0.8
    )
    rates_pdf = mixing.with_rates(
        members, mixing.fit_rates(members, model, targets)
    ).toPandas()
    assert rates_pdf.rate.min() == 0 and rates_pdf.rate.max() <= targets.max_rate
    assert list(compute_domain_shares(rates_pdf, "rate")) == pytest.approx(
        [0.24, 0.32, 0.24], abs=1e-3
    )
    assert list(compute_domain_shares(rates_pdf, "n_copies")) == pytest.approx(
        [0.24, 0.32, 0.24], abs=0.02
    )
    assert ((rates_pdf.n_copies - rates_pdf.rate).abs() < 1).all()
    tokens = rates_pdf.rate * rates_pdf.n_tokens
    tokens_by_source = tokens.groupby(rates_pdf.source).sum()
    assert tokens_by_source["hot"] == pytest.approx(
        3 * tokens_by_source["cool"], rel=0.01
    )
    is_unweighted = ~rates_pdf.source.isin(["hot", "cool"])
    assert tokens[is_unweighted].sum() == pytest.approx(
        0.8 * rates_pdf.n_tokens[is_unweighted].sum(), rel=0.01
    )


def test_approaches_infeasible_target_within_rate_bounds(members, model):
    targets = MixTargets({"a": 0, "b": 0, "c": 1}, max_rate=2)
    plan = mixing.fit_rates(members, model, targets, max_steps=10)
    rates_pdf = mixing.with_rates(members, plan).toPandas()
    assert (rates_pdf.rate.min(), rates_pdf.rate.max()) == (0, 2)
    assert list(compute_domain_shares(rates_pdf, "rate")) == pytest.approx(
        plan.fitted[:3]
    )
    assert (
        1.7 * compute_domain_shares(rates_pdf.assign(once=1), "once")[2]
        < plan.fitted[2]
        < plan.wanted[2]
    )


@pytest.mark.parametrize("broadcast_bytes", [mixing.MAX_BROADCAST_BYTES, 0])
def test_meets_per_source_targets_with_many_sources(
    members, model, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", broadcast_bytes)
    source_col = F.expr("if(doc_id < 1000, 'hot', concat('site', doc_id % 400))")
    map_col = F.create_map(F.lit("a"), F.lit(1))
    many_sources_df = members.withColumns(
        {"source": source_col, "key": map_col, "shifts": F.lit("mine")}
    )
    plan = mixing.fit_rates(many_sources_df, model, MixTargets({}, source_exponent=0.5))
    rates_pdf = mixing.with_rates(many_sources_df, plan).toPandas()
    assert (
        list(rates_pdf.columns) == [*many_sources_df.columns, "rate", "n_copies"]
        and len(rates_pdf) == 3_000
    )

    source_weights = rates_pdf.n_tokens.groupby(rates_pdf.source).sum() ** 0.5
    target_tokens = source_weights / source_weights.sum() * rates_pdf.n_tokens.sum()
    fitted_tokens = (
        (rates_pdf.rate * rates_pdf.n_tokens).groupby(rates_pdf.source).sum().to_dict()
    )
    assert fitted_tokens == pytest.approx(target_tokens.to_dict(), rel=0.01)
    assert dict(plan.sources.select("source", "fitted").collect()) == pytest.approx(
        fitted_tokens
    )


def test_unclipped_rates_match_least_squares_solution(members, model):
    targets = MixTargets({"a": 60, "b": 25, "c": 15}, {"hot": 5, "cool": 1})
    plan = mixing.fit_rates(members, model, targets, tolerance=1e-6)
    rates_pdf = mixing.with_rates(members, plan).toPandas()
    one_hot_sources = pd.get_dummies(rates_pdf.source.fillna("none"))[
        ["hot", "cool", "unnamed", "none"]
    ]
    memberships = np.hstack(
        [list(rates_pdf.posterior), one_hot_sources.to_numpy(float)]
    )
    weighted = (
        memberships.T * (rates_pdf.n_tokens / rates_pdf.n_tokens.sum()).to_numpy()
    )
    current_shares = weighted.sum(axis=1)
    configured_share = current_shares[3:5].sum()
    target_shares = np.array(
        [
            0.6,
            0.25,
            0.15,
            configured_share * 5 / 6,
            configured_share / 6,
            *current_shares[5:],
        ]
    )
    multipliers = np.linalg.lstsq(
        weighted @ memberships, target_shares - current_shares, rcond=1e-10
    )[0]
    assert rates_pdf.rate.to_numpy() == pytest.approx(
        1 + memberships @ multipliers, abs=1e-4
    )


def test_redistributes_share_of_zero_weight_source(members, model):
    plan = mixing.fit_rates(members, model, MixTargets({}, {"cool": 0}), max_steps=0)
    sources_pdf = plan.sources.toPandas()
    other_sources_pdf = sources_pdf[sources_pdf.source != "cool"]
    scale_factor = sources_pdf.n_tokens.sum() / other_sources_pdf.n_tokens.sum()
    assert list(other_sources_pdf.wanted) == pytest.approx(
        list(scale_factor * other_sources_pdf.n_tokens)
    )
    assert list(sources_pdf.wanted[sources_pdf.source == "cool"]) == [0]


def test_handles_edge_case_rows_without_valid_labels(spark, odd_docs, no_docs):
    labels_df = spark.sql("VALUES (14, NULL), (NULL, 'a')").toDF("doc_id", "domain")
    rates_df = mixing.compute_mixing_rates(odd_docs, labels_df, MixTargets({"a": 1}))
    assert collect_multiset(rates_df, "doc_id", "n_copies") == Counter(
        (row[0], 1) for row in EDGE_CASE_ROWS
    )
    assert mixing.compute_mixing_rates(
        no_docs, labels_df, MixTargets({"a": 1})
    ).isEmpty()


def test_corpus_domain_shares_match_training_mix(spark, corpus_dir):
    rates_pdf = queries.mixture_rates(spark, corpus_dir).toPandas()
    shares = compute_domain_shares(
        rates_pdf.assign(posterior=rates_pdf.posterior.map(dict)), "rate"
    )
    assert shares.to_dict() == pytest.approx(
        queries.TRAINING_MIX.domain_weights, abs=0.002
    )
