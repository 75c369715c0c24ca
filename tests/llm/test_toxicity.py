import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from heliolog.llm import queries, toxicity
from heliolog.llm.samples import fit_on_sample
from heliolog.llm.text_cnn import EMBEDDING_DIM, KERNEL_WIDTHS, compute_gradients, train
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    generate_text,
)

# Synthetic words used as placeholders for insults.
INSULTS = ["grobnak", "grobnaks", "zwelt", "zweltish"]


def generate_examples(n_examples, seed):
    rng = random.Random(seed)
    for i in range(n_examples):
        words = generate_text(rng.randint(5, 150), f"{seed}-{i}").split()
        is_toxic = i % 6 == 0
        for _ in range(2 * is_toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        yield " ".join(words), int(is_toxic)


@pytest.fixture(scope="module")
def network():
    texts, labels = zip(*generate_examples(400, "train"))
    return train(pa.array(texts), np.array(labels))


def test_classifies_unseen_texts_regardless_of_word_position(network):
    texts, labels = zip(*generate_examples(300, "test"))
    assert np.mean((network.score(pa.array(texts)).to_numpy() >= 0.3) == labels) > 0.98
    long_text = generate_text(50_000, "long")
    scores = network.score(
        pa.array([long_text, f"{long_text} «GROBNAK», you zwelt!", ""])
    ).to_numpy()
    assert (scores >= 0.3).tolist() == [False, True, False]


def test_batch_scores_match_individual_scores(network):
    texts = ["an", "", "grobnak", "be ci", "zwelt do zwelt", ""]
    texts += [text for text, _ in generate_examples(200, "neighbours")]
    individual_scores = [network.score(pa.array([text]))[0].as_py() for text in texts]
    assert network.score(pa.array(texts)).to_pylist() == individual_scores


def test_gradients_match_finite_differences(network):
    embeddings = np.random.default_rng(0).normal(0, 0.3, (12, EMBEDDING_DIM))
    offsets = np.array([0, 1, 1, 7, 12])
    labels = np.array([1, 0, 1, 0])

    def compute_loss():
        total = 0.0
        for sequence, label in zip(np.split(embeddings, offsets[1:-1]), labels):
            padded, pooled = np.pad(sequence, ((0, max(KERNEL_WIDTHS)), (0, 0))), []
            for width, weights in zip(KERNEL_WIDTHS, network.filters):
                windows = [
                    padded[n : n + width].ravel() for n in range(len(sequence) + 1)
                ]
                pooled.extend((windows @ weights.T).max(axis=0))
            logit = pooled @ network.output + network.bias[0]
            total += np.logaddexp(0, logit) - label * logit
        return total / len(labels)

    dense_grads, word_indices, sparse_grads = compute_gradients(
        network, embeddings, offsets, labels
    )
    embedding_grads = np.zeros_like(embeddings)
    np.add.at(embedding_grads, word_indices, sparse_grads)
    parameters = [*network.filters, network.output, network.bias, embeddings]
    for parameter, grad in zip(
        parameters, [*dense_grads, embedding_grads], strict=True
    ):
        perturbation = np.random.default_rng(1).normal(0, 1e-7, parameter.shape)
        base_loss = compute_loss()
        parameter += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (grad * perturbation).sum(), rel=1e-3
        )
        parameter -= perturbation


def test_calibrates_threshold_per_language(spark, network):
    scores = {"en": (0.05, 0.9), "de": (0.555, 0.8), "fr": (0.01, 0.125)}
    rows = [
        (lang, pair[n % 2], n % 2) for lang, pair in scores.items() for n in range(60)
    ]
    rows += [("rare", 0.5, 1), (None, 0.1, 0), ("en", 0.2, 1)]
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    scored_df = spark.createDataFrame(
        rows_with_ids, "doc_id long, lang string, score double, toxic int"
    )
    trained_on_last_row = toxicity.ToxicityClassifier(
        network, pa.table({"doc_id": [len(rows) - 1]})
    )
    flagged_df = toxicity.with_rejection_flag(
        scored_df,
        toxicity.calibrate_thresholds(scored_df, scored_df, trained_on_last_row),
    )
    expected = {"en": 0.3, "de": 0.56, "fr": 0.12, "rare": 0.12, None: 0.12}
    assert dict(collect_multiset(flagged_df, "lang", "threshold").keys()) == expected


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = create_documents_df(spark, [(n, f"{n:0100}") for n in range(1_000)])
    labels_df = docs_df.selectExpr("doc_id", "1 AS label")
    row_limited_sample = fit_on_sample(
        docs_df, labels_df, 50, 10**6, lambda sample: sample
    )
    assert len(row_limited_sample) == 50
    assert (
        fit_on_sample(
            docs_df.repartition(3), labels_df, 50, 2_050, lambda sample: sample
        )
        == row_limited_sample[:20]
    )


def test_handles_edge_case_rows_without_positive_labels(spark, odd_docs, no_docs):
    labels_df = spark.sql(
        "VALUES (10, 0), (13, 0), (13, 0), (14, NULL), (NULL, 1), (15, 7)"
    )
    labels_df = labels_df.toDF("doc_id", "toxic")
    classified_df = toxicity.classify_toxicity(odd_docs, labels_df)
    assert collect_multiset(classified_df, "doc_id", "rejected") == Counter(
        (row[0], False) for row in EDGE_CASE_ROWS
    )
    assert toxicity.classify_toxicity(no_docs, labels_df).isEmpty()


def test_predicts_held_out_labels_without_leakage(spark, corpus_dir, tmp_path):
    labels_pdf = pq.read_table(f"{corpus_dir}/labels.parquet").to_pandas()
    is_held_out = labels_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    # Invert the held-out labels so that any leakage into training degrades the predictions.
    labels_pdf.assign(toxic=labels_pdf.toxic ^ is_held_out).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    scores_pdf = queries.toxicity_scores(spark, str(tmp_path)).toPandas()
    assert (
        scores_pdf.score.between(0, 1).all()
        and (scores_pdf.predicted == (scores_pdf.score >= 0.3)).all()
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(labels_pdf)
    assert len(held_out_pdf) == is_held_out.sum()
    toxic_scores, clean_scores = (
        held_out_pdf.score[held_out_pdf.toxic == label].to_numpy() for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.9
    assert (held_out_pdf.predicted == held_out_pdf.toxic).mean() > 0.9
