"""Bounded, deterministic sampling for model training. All such sampling in this package is here."""

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from heliolog.llm.columns import sanitized_text
from heliolog.workspace import Scratch

MAX_EXAMPLE_BYTES = 1 << 20

_SEED = 20_240_611


def bounded_sample(df: DataFrame, key: str, max_rows: int, n_rows: int) -> DataFrame:
    """Sample at most `max_rows` of the `n_rows` rows by hashing `key`, regardless of partitioning."""
    key_hash = F.xxhash64(key, F.lit(_SEED))
    # Pre-filter so that each task does not send its own top `max_rows` rows to the global limit.
    fraction = (1.2 * max_rows + 100) / max(n_rows, 1)
    return (
        df.where(key_hash / 2.0**64 + 0.5 <= fraction).orderBy(key_hash).limit(max_rows)
    )


def fit_on_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
    fit: Callable[[pa.Table], Any],
) -> Any:
    """Run `fit` in a single task on at most `max_rows` distinct texts and `max_bytes` in total.

    `fit` receives a table of `doc_id`, `label` and `text`, and must return plain data such as
    arrays. `labels` has `doc_id` and `label` columns; rows with a null in either are dropped. If an
    ID or text has multiple labels, or an ID has multiple texts, the maximum is used. Texts are
    never truncated; those larger than MAX_EXAMPLE_BYTES are skipped.
    """
    with Scratch(docs.sparkSession, "sample") as scratch:
        valid_labels = labels.dropna(subset=["doc_id", "label"])
        valid_labels = scratch.table(
            valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")), "labels"
        )
        sampled_labels = bounded_sample(
            valid_labels, "doc_id", max_rows, valid_labels.count()
        )
        examples = scratch.table(
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.max(sanitized_text()).alias("text"))
            .groupBy("text")
            .agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
            .withColumns(
                {"n_bytes": F.octet_length("text"), "turn": F.xxhash64("doc_id")}
            )
            .where(F.col("n_bytes") <= min(max_bytes, MAX_EXAMPLE_BYTES)),
            "examples",
        )
        sizes = examples.select("turn", "n_bytes").toArrow().sort_by("turn")
        over_budget_hashes = sizes["turn"].to_numpy()[
            np.cumsum(sizes["n_bytes"].to_numpy()) > max_bytes
        ]
        if len(over_budget_hashes):
            examples = examples.where(F.col("turn") < int(over_budget_hashes[0]))
        sorted_examples = examples.repartition(1).sortWithinPartitions("turn")
        return _fit_in_single_task(
            sorted_examples.select("doc_id", "label", "text"), fit
        )


def _fit_in_single_task(sample: DataFrame, fit: Callable[[pa.Table], Any]) -> Any:
    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            yield pa.record_batch(
                {"fitted": [pickle.dumps(fit(pa.Table.from_batches(batch_list)))]}
            )

    results = sample.mapInArrow(fit_partition, "fitted binary").toArrow()["fitted"]
    if not len(results):
        return fit(to_arrow_schema(sample.schema).empty_table())
    return pickle.loads(results[0].as_buffer())
