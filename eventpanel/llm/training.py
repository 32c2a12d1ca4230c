"""Shared classifier training utilities: size-bounded sampling of labelled texts and an Adam optimiser."""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventpanel.llm.texts import select_ids_and_bytes


@dataclass(frozen=True)
class SampleLimits:
    """Per-label row and byte limits for a binary classifier's training sample.

    Texts larger than a quarter of ``bytes_per_label`` are excluded from the sample but are still scored in full.
    """

    rows_per_label: int = 2_000
    bytes_per_label: int = 6 << 20


class TrainingSample(NamedTuple):
    """Untruncated UTF-8 texts, their labels, and the log odds of label 1 across all labelled documents."""

    texts: list[bytes]
    labels: np.ndarray
    prior_log_odds: float

    @property
    def has_both_labels(self) -> bool:
        """Whether the sample contains both classes."""
        return len(set(self.labels)) == 2


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits, seed: int
) -> TrainingSample:
    """Sample labelled documents deterministically by hashing their ids.

    ``labels`` must contain ``doc_id`` and the column named by ``label_col``. Rows whose label is not 0 or 1, or that
    match no document, are dropped. Texts are deduplicated within each label.
    """
    texts = select_ids_and_bytes(docs)
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("double").alias("label")
    ).filter("label IN (0, 1)")
    valid_labels = valid_labels.join(
        texts.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    valid_labels = valid_labels.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    label_counts = dict(valid_labels.groupBy("label").count().collect())

    negatives, positives = (
        valid_labels.filter(F.col("label") == value)
        .orderBy("draw")
        .limit(limits.rows_per_label)
        for value in (0, 1)
    )
    sampled = texts.join(F.broadcast(negatives.union(positives)), "doc_id").filter(
        F.length("text") <= limits.bytes_per_label // 4
    )
    deduplicated = sampled.groupBy("label", "text").agg(F.min("draw").alias("draw"))
    cumulative_bytes = F.sum(F.length("text")).over(
        Window.partitionBy("label").orderBy("draw", "text")
    )
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy("draw", "text")
    )
    flagged = deduplicated.withColumn(
        "fits",
        (cumulative_bytes <= limits.bytes_per_label)
        & (row_number <= limits.rows_per_label),
    )
    rows = sorted(flagged.filter("fits").select("draw", "label", "text").collect())
    return TrainingSample(
        texts=[bytes(row.text) for row in rows],
        labels=np.array([row.label for row in rows]),
        prior_log_odds=math.log(
            (label_counts.get(1, 0) + 0.5) / (label_counts.get(0, 0) + 0.5)
        ),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) whose learning rate decays linearly to zero over ``steps``."""

    def __init__(self, parameters: list[np.ndarray], rate: float, steps: int) -> None:
        self._parameters = parameters
        self._rate = rate
        self._steps = steps
        self._taken = 0
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]

    def step(self, gradients: list[np.ndarray]) -> None:
        """Run one optimisation step, updating the parameters in place."""
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= math.sqrt(1 - 0.99**self._taken) / (1 - 0.9**self._taken)
        for param, first_moment, second_moment, gradient in zip(
            self._parameters, self._means, self._squares, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
