"""Fitting of small text classifiers on a bounded sample of labelled rows, and their calibration.

Features are made in Spark tasks; only the sample's sparse feature rows reach the driver, where a
model is fitted by minibatch AdaGrad.  A fifth of the sample is held back to turn margins into
probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegerType, StructField, StructType

FEATURES = StructType([StructField("slots", ArrayType(IntegerType())), StructField("values", ArrayType(FloatType()))])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Documents with a 0/1 ``label``, at most ``rows`` of them, chosen by a hash of ``doc_id``.

    A document labelled twice takes the lower label.  The chosen ids are broadcast: ``rows`` bounds them.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).cast("double").alias("label"))
    )
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.drop("label").join(F.broadcast(chosen), "doc_id")


@dataclass
class SparseRows:
    """Rows of feature slots and values; row i holds the entries ``starts[i]:starts[i + 1]``."""

    starts: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def take(self, rows: np.ndarray) -> SparseRows:
        sizes = np.diff(self.starts)[rows]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(starts[-1]) + np.repeat(self.starts[rows] - starts[:-1], sizes)
        return SparseRows(starts, self.slots[at], self.values[at])

    def row_sums(self, x: np.ndarray) -> np.ndarray:
        """Sum of ``x``, which has one entry (or vector) for each feature entry, over each row."""
        total = np.zeros((len(x) + 1, *x.shape[1:]))
        np.cumsum(x, axis=0, out=total[1:])
        return total[self.starts[1:]] - total[self.starts[:-1]]

    def entry_rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.starts))


def collect_rows(features: DataFrame) -> tuple[SparseRows, np.ndarray]:
    """The feature rows and labels of a bounded sample, in an order that no partitioning changes."""
    table = features.select("doc_id", "label", "slots", "values").toArrow().sort_by([("doc_id", "ascending")]).combine_chunks()
    slots, values = (table.column(c).combine_chunks() for c in ("slots", "values"))
    if isinstance(slots, pa.ChunkedArray):  # no rows
        return SparseRows(np.zeros(1, np.int64), np.zeros(0, np.int32), np.zeros(0, np.float32)), np.zeros(0)
    sizes = np.concatenate([[0], np.cumsum(slots.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    return SparseRows(sizes, slots.flatten().to_numpy(), values.flatten().to_numpy()), table.column("label").to_numpy()


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class AdaGrad:
    """Steps on chosen entries of a parameter array, each scaled by the gradients it has seen."""

    def __init__(self, parameter: np.ndarray, rate: float):
        self.parameter, self.rate, self.seen = parameter, rate, np.full(parameter.shape, 1e-8, np.float32)

    def step(self, at, gradient) -> None:
        self.seen[at] += gradient * gradient
        self.parameter[at] -= self.rate * gradient / np.sqrt(self.seen[at])


def fit(model, rows: SparseRows, labels: np.ndarray, epochs: int, seed: int = 7, batch: int = 64) -> tuple[float, float]:
    """Train ``model`` in place on four fifths of the rows; return the calibration fitted on the rest.

    With fewer than two rows of either class nothing is learned: the calibration then gives the
    smoothed share of label 1 whatever the margin.
    """
    positive = float(labels.sum())
    if min(positive, len(labels) - positive) < 2:
        return 0.0, float(np.log((positive + 1) / (len(labels) - positive + 1)))
    order = np.random.default_rng(seed).permutation(len(labels))
    order = order[np.argsort(np.arange(len(order)) % 5 == 0, kind="stable")]
    held = order[-((len(order) + 4) // 5) :]
    if len(np.unique(labels[held])) < 2:
        held = order
    train = order[: len(order) - (len(order) + 4) // 5]
    generator = np.random.default_rng(seed + 1)
    for _ in range(epochs):
        for part in np.array_split(generator.permutation(train), max(1, len(train) // batch)):
            model.learn(rows.take(part), labels[part])
    return calibrate(model.margins(rows.take(held)), labels[held])


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept for which ``sigmoid(slope * margin + intercept)`` is the chance of label 1 (Platt scaling)."""
    n1 = labels.sum()
    goal = np.where(labels > 0, (n1 + 1) / (n1 + 2), 1 / (len(labels) - n1 + 2))
    x = np.stack([margins, np.ones(len(margins))], 1)
    # A small pull towards slope 1 and intercept 0 keeps separable rows from an unbounded slope.
    beta, pull = np.array([1.0, 0.0]), 1e-2
    for _ in range(50):
        p = sigmoid(x @ beta)
        gradient = x.T @ (p - goal) + pull * (beta - [1, 0])
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(2), gradient)
        beta = beta - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return max(float(beta[0]), 0.0), float(beta[1])
