"""Shared utilities for the text classifiers: training set sampling and score calibration."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckwright.llm.columns import sanitize_text
from deckwright.session import materialize, get_parallelism

MAX_EXAMPLES = 40_000

_NEWTON_STEPS = 100


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Sample up to `max_examples` documents as rows of `text` and a `label` of 0 or 1.

    The tables are joined on `doc_id` and sampled deterministically by its hash. Null labels and ids
    are dropped, and null text becomes empty. Duplicate ids resolve to the maximum label and the
    minimum text.
    """
    sampled_labels = (
        labels.filter(F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col(label_col).cast("boolean")).cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return materialize(
        docs.select("doc_id", sanitize_text("text").alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .repartition(get_parallelism(docs.sparkSession), "doc_id")
        .select("text", "label")
    )


def assign_fold(num_folds: int) -> Column:
    """Assign folds by text hash, so duplicates cannot leak between training and held-out sets."""
    return F.pmod(F.xxhash64("text"), F.lit(num_folds))


@dataclass(frozen=True)
class Calibration:
    """An increasing logistic curve mapping a classifier's raw score to the probability of label 1."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit Platt scaling with damped Newton steps. With no examples, every score maps to 0.5."""
        positives = np.sum(labels == 1)
        negatives = np.sum(labels == 0)
        targets = np.where(
            labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        inputs = np.column_stack([scores, np.ones(len(scores))])

        def loss(weights: np.ndarray) -> float:
            return cls(*weights).log_loss(scores, targets)

        weights = prior = np.array([0, np.log((positives + 1) / (negatives + 1))])
        for _ in range(_NEWTON_STEPS):
            probabilities = (1 + np.tanh(inputs @ weights / 2)) / 2
            hessian = (
                inputs.T * probabilities * (1 - probabilities)
            ) @ inputs + 1e-9 * np.eye(2)
            step = np.linalg.solve(hessian, inputs.T @ (targets - probabilities))
            while loss(weights + step) > loss(weights):
                step /= 2
            if np.abs(step).max() < 1e-8:
                break
            weights = weights + step
        return cls(*(weights if weights[0] > 0 else prior).tolist())

    def log_loss(self, scores: np.ndarray, labels: np.ndarray) -> float:
        logits = scores * self.slope + self.intercept
        return np.sum(np.logaddexp(0, logits) - labels * logits)

    def probability(self, score: Column) -> Column:
        return (1 + F.tanh((score * self.slope + self.intercept) / 2)) / 2
