"""Score documents for toxicity and filter them using per-language thresholds.

`labels` has the columns `doc_id` and `toxic` (0 or 1); any other value is treated as unlabelled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliolog.llm.batches import apply_in_chunks
from heliolog.llm.columns import unique_column_name, sanitized_text
from heliolog.llm.samples import fit_on_sample
from heliolog.llm.text_cnn import TextCnn, train
from heliolog.operators.keyed import broadcast_if_small
from heliolog.workspace import materialize

DEFAULT_THRESHOLD = 0.3

_CALIBRATION_FOLDS = 5
_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicityClassifier:
    """A trained network and the `doc_id` of each training example."""

    network: TextCnn
    seen: pa.Table


@dataclass(frozen=True)
class LanguageThresholds:
    """A lookup table of `lang` and `threshold`, with a fallback for unlisted languages."""

    by_language: DataFrame
    otherwise: float


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 12_000,
    max_bytes: int = 48 << 20,
) -> ToxicityClassifier:
    """Train on at most `max_rows` labelled texts totalling at most `max_bytes`.

    One fifth of the labels is always held out for calibration. Identical texts are deduplicated.
    """
    is_holdout = (
        F.pmod(F.xxhash64("doc_id", F.lit("calibration")), _CALIBRATION_FOLDS) == 0
    )
    weights, train_ids = fit_on_sample(
        docs,
        _filter_valid_labels(labels).filter(~is_holdout),
        max_rows,
        max_bytes,
        _train_on_sample,
    )
    return ToxicityClassifier(TextCnn(**weights), pa.table({"doc_id": train_ids}))


def with_scores(docs: DataFrame, classifier: ToxicityClassifier) -> DataFrame:
    """Add a `score` between 0 and 1, computed solely from the full `text`.

    Null and empty texts score the same as fully out-of-vocabulary text. No shuffle is needed.
    """
    network = classifier.network
    return docs.withColumn(
        "score", apply_in_chunks(sanitized_text(), lambda: network.score, "double")
    )


def calibrate_thresholds(
    scored_df: DataFrame,
    labels: DataFrame,
    classifier: ToxicityClassifier,
    min_examples: int = 30,
) -> LanguageThresholds:
    """Select the per-language threshold that maximizes F1 on labelled rows not used in training.

    Ties go to the threshold closest to DEFAULT_THRESHOLD. A null language, or one with fewer than
    `min_examples` rows of either class, falls back to the global threshold across all languages. If
    there are too few examples overall, the global threshold is DEFAULT_THRESHOLD.
    """
    train_ids_df = scored_df.sparkSession.createDataFrame(classifier.seen)
    holdout_df = _filter_valid_labels(labels).join(
        F.broadcast(train_ids_df), "doc_id", "left_anti"
    )
    holdout_df = holdout_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    # A null language represents the rollup across all languages.
    lang_groups = F.array_distinct(F.array(F.col("lang").cast("string"), F.lit(None)))
    histogram_df = (
        scored_df.select("doc_id", "lang", "score")
        .join(holdout_df, "doc_id")
        .withColumn("lang", F.explode(lang_groups))
        .groupBy("lang", F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step"))
        .agg(F.count("*").alias("rows"), F.sum("label").alias("toxic"))
    )
    thresholds_df = materialize(
        _select_best_thresholds(histogram_df, min_examples), "thresholds"
    )
    global_row = thresholds_df.filter(F.col("lang").isNull()).first()
    return LanguageThresholds(
        thresholds_df, global_row.threshold if global_row else DEFAULT_THRESHOLD
    )


def with_rejection_flag(
    scored_df: DataFrame, thresholds: LanguageThresholds
) -> DataFrame:
    """Add the `threshold` for each row's `lang`, and `rejected`, true if `score >= threshold`."""
    lang_col = unique_column_name(scored_df, "language")
    threshold_col = unique_column_name(scored_df, "own_threshold")
    lookup_df = broadcast_if_small(thresholds.by_language.toDF(lang_col, threshold_col))
    threshold = F.coalesce(threshold_col, F.lit(thresholds.otherwise))
    return (
        scored_df.join(
            lookup_df, F.col("lang").cast("string") == F.col(lang_col), "left"
        )
        .withColumns({"threshold": threshold, "rejected": F.col("score") >= threshold})
        .drop(lang_col, threshold_col)
    )


def classify_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit, score and calibrate; return `doc_id`, `lang`, `score`, `threshold` and `rejected` per row.

    Rows with null or duplicate ids are scored normally, and empty input gives empty output. If
    either class has no labels, all scores are equal; with no toxic labels, nothing is rejected.
    """
    classifier = fit_classifier(docs, labels)
    scored_df = materialize(
        with_scores(docs, classifier).select("doc_id", "lang", "score"), "scores"
    )
    return with_rejection_flag(
        scored_df, calibrate_thresholds(scored_df, labels, classifier)
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows that `classify_toxicity` would not reject, unchanged."""
    classifier = fit_classifier(docs, labels)
    row_key = F.struct(
        F.xxhash64("doc_id", "lang").alias("id"), F.xxhash64("text").alias("text")
    )
    scored_df = with_scores(docs, classifier).select(
        "doc_id", "lang", "score", row_key.alias("key")
    )
    scored_df = materialize(scored_df, "scores")
    flagged_df = with_rejection_flag(
        scored_df, calibrate_thresholds(scored_df, labels, classifier)
    )
    key_col = unique_column_name(docs, "rejected_row")
    rejected_df = flagged_df.filter("rejected").select(F.col("key").alias(key_col))
    return docs.join(
        materialize(rejected_df.distinct(), "toxic"),
        row_key == F.col(key_col),
        "left_anti",
    )


def _train_on_sample(sample: pa.Table) -> tuple[dict, np.ndarray]:
    return (
        vars(train(sample["text"], sample["label"].to_numpy())),
        sample["doc_id"].to_numpy(),
    )


def _filter_valid_labels(labels: DataFrame) -> DataFrame:
    typed_df = labels.select("doc_id", F.col("toxic").try_cast("int").alias("label"))
    return typed_df.filter(F.col("label").isin(0, 1))


def _select_best_thresholds(histogram_df: DataFrame, min_examples: int) -> DataFrame:
    """Maximize F1 per language. There is one row per score bin, so window partitions are small."""
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(F.desc("step"))
    n_toxic = F.sum("toxic").over(lang_window)
    n_rows = F.sum("rows").over(lang_window)
    f1 = (
        2
        * F.sum("toxic").over(desc_window)
        / (F.sum("rows").over(desc_window) + n_toxic)
    )
    # All thresholds between this bin and the next lower non-empty bin reject the same rows.
    min_step = F.lead("step", default=-1).over(desc_window) + 1
    default_step = round(DEFAULT_THRESHOLD * _THRESHOLD_STEPS)
    step = F.least("step", F.greatest(min_step, F.lit(default_step)))
    candidates_df = histogram_df.select(
        "lang",
        (step / _THRESHOLD_STEPS).alias("threshold"),
        F.struct(f1, -F.abs(step - default_step), step).alias("merit"),
        (F.least(n_toxic, n_rows - n_toxic) >= min_examples).alias("enough"),
    )
    best_threshold = F.max_by("threshold", "merit").alias("threshold")
    return candidates_df.filter("enough").groupBy("lang").agg(best_threshold)
