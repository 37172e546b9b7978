"""Bounded sampling of labelled texts for classifier training."""

import pickle
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.llm.frames import select_id_and_text
from freightlens.session import stage


@dataclass(frozen=True)
class LabelledSample:
    """Distinct texts in reproducible random order, their labels, and the document count per label before sampling."""

    texts: pa.Array
    labels: np.ndarray
    population: tuple[int, int]

    def has_both_labels(self) -> bool:
        return 0 < self.labels.sum() < len(self.labels)

    def prior_log_odds(self) -> float:
        """Return the smoothed log odds of label 1 among all labelled documents."""
        return float(np.log((self.population[1] + 1) / (self.population[0] + 1)))


def held_out(doc_id: Column) -> Column:
    """Check whether a document is in the 25% holdout test split. Null ids are never held out."""
    return (F.crc32(doc_id.cast("string")) % 4).eqNullSafe(2)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_on_sample(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_label: int,
    bytes_per_label: int,
    fit: Callable[[LabelledSample], object],
) -> dict:
    """Run ``fit`` on a bounded sample in a single task and collect only the model's attributes to the driver.

    ``labels`` maps each ``doc_id`` to a ``label``. For each label, the sample holds at most ``rows_per_label``
    untruncated texts and ``bytes_per_label`` bytes. Labels other than 0 and 1, ids with conflicting labels, labels
    without a matching document, and texts larger than 1/16 of ``bytes_per_label`` are ignored.
    """
    sample_df, label_counts = _draw(documents, labels, rows_per_label, bytes_per_label)

    def fit_model(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        model = fit(
            LabelledSample(
                table["text"].combine_chunks(), table["label"].to_numpy(), label_counts
            )
        )
        return pa.table({"model": [pickle.dumps(vars(model))]})

    models = sample_df.groupBy().applyInArrow(fit_model, "model binary").toArrow()
    return pickle.loads(
        (models or fit_model(sample_df.limit(0).toArrow()))["model"][0].as_py()
    )


def _draw(
    documents: DataFrame, labels: DataFrame, rows_per_label: int, bytes_per_label: int
) -> tuple[DataFrame, tuple[int, int]]:
    texts = select_id_and_text(documents)
    labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
    )
    labels = labels.agg(
        F.min("label").alias("label"), F.max("label").alias("other")
    ).filter("label = other")
    labels = stage(labels.join(texts, "doc_id", "left_semi").select("doc_id", "label"))
    label_counts = dict(labels.groupBy("label").count().collect())

    def sample_label(label: int) -> DataFrame:
        return (
            labels.filter(F.col("label") == label)
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(rows_per_label)
        )

    sample_df = texts.join(
        F.broadcast(sample_label(0).union(sample_label(1))), "doc_id"
    ).select("label", "text")
    sample_df = sample_df.filter(
        F.octet_length("text") <= bytes_per_label // 16
    ).distinct()
    sample_df = stage(
        sample_df.withColumns(
            {"place": F.xxhash64("text", "label"), "size": F.octet_length("text")}
        )
    )
    cumulative_bytes = F.sum("size").over(Window.partitionBy("label").orderBy("place"))
    within_budget_df = sample_df.select(
        "place", cumulative_bytes.alias("so_far")
    ).filter(F.col("so_far") <= bytes_per_label)
    return sample_df.join(F.broadcast(within_budget_df), "place", "left_semi"), (
        label_counts.get(0, 0),
        label_counts.get(1, 0),
    )
