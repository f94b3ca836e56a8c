"""Quality classifier: a factorisation machine over hashed words, structure statistics and metadata.

Each feature has a weight and a short factor vector; two features interact by the product of their
factors.  All pairs together cost one pass over the features, since the sum over pairs is half of
(the square of the sum) less (the sum of the squares).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from feedload.llm.linear_training import FEATURES, AdaGrad, SparseRows, collect_rows, fit, labelled_sample, sigmoid
from feedload.llm.quality_rules import text_counts
from feedload.llm.text_arrays import TextPiece, add_columns, keyed, sums_between

SLOT_BITS = 17
FACTORS = 8
# Labelled documents that the classifier is fitted on, at most.
SAMPLE_ROWS = 8000
VERDICT = StructType([StructField("score", DoubleType()), StructField("predicted", IntegerType())])

# Structure statistics are shares cut into steps; each (statistic, step) is a feature of its own.
STEPS = 16
_UPPER = np.isin(np.arange(256), range(65, 91))
_DIGIT = np.isin(np.arange(256), range(48, 58))
_MARKS = np.isin(np.arange(256), list(b"!\"'(),-./:;?[]_{}~"))


def structure_steps(rows: pa.RecordBatch, texts: TextPiece) -> np.ndarray:
    """One row of step numbers for each text: its size, word shape, symbols, repetition and stated length."""
    counts = text_counts(texts)
    begin, end, first = texts.offsets[:-1], texts.offsets[1:], texts.first_word
    words = np.maximum(counts["n_words"], 1)
    chars = np.maximum(counts["word_chars"], 1)
    distinct = np.bincount((np.unique(keyed(texts.word_hashes, texts.word_text)) >> np.uint64(52)).astype(np.int64), minlength=len(texts))
    lone = sums_between(texts.word_ends - texts.word_starts == 1, first[:-1], first[1:])
    stated = pc.fill_null(rows.column("n_chars").cast(pa.float64()), 0).to_numpy(zero_copy_only=False) if "n_chars" in rows.schema.names else np.zeros(len(texts))
    share = lambda mask: sums_between(mask[texts.data], begin, end) / chars
    columns = [
        np.log2(1 + counts["n_words"]),
        chars / words,
        STEPS * np.sqrt(np.minimum(counts["n_symbols"] / words / 3, 1)),
        STEPS * counts["n_repeat_words"] / words,
        STEPS * distinct / words,
        STEPS * share(_UPPER),
        STEPS * np.sqrt(share(_DIGIT)),
        STEPS * share(_MARKS),
        STEPS * lone / words,
        np.log2(1 + counts["n_dup_lines"]),
        np.log2(1 + np.maximum(stated, 0)),
    ]
    return np.clip(np.stack(columns, 1), 0, STEPS - 1).astype(np.int64)


def feature_rows(rows: pa.RecordBatch, texts: TextPiece) -> SparseRows:
    """Hashed words weighted by the root of their share of the text, then the structure features."""
    keys, counts = np.unique(keyed((texts.word_hashes >> np.uint64(64 - SLOT_BITS)) << np.uint64(12), texts.word_text), return_counts=True)
    owner = (keys >> np.uint64(52)).astype(np.int64)
    slots = (keys & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)
    steps = structure_steps(rows, texts)
    width = steps.shape[1]
    extra = (1 << SLOT_BITS) + np.arange(width) * STEPS + steps
    sizes = np.bincount(owner, minlength=len(texts))
    starts = np.concatenate([[0], np.cumsum(sizes + width)])
    out_slots, values = np.zeros(starts[-1], np.int32), np.full(starts[-1], 0.5, np.float32)
    at = np.arange(len(owner)) + owner * width
    out_slots[at] = slots
    values[at] = np.sqrt(counts / np.maximum(np.diff(texts.first_word), 1)[owner])
    out_slots[((starts[1:] - width)[:, None] + np.arange(width)).ravel()] = extra.ravel()
    return SparseRows(starts, out_slots, values)


class FactorisationMachine:
    """Weights and factors of every feature slot."""

    def __init__(self, rate: float = 0.05, seed: int = 3):
        size = (1 << SLOT_BITS) + STEPS * 11
        self.bias, self.weights = np.zeros(1, np.float32), np.zeros(size, np.float32)
        self.factors = np.random.default_rng(seed).normal(0, 0.01, (size, FACTORS)).astype(np.float32)
        self._steps = AdaGrad(self.bias, rate), AdaGrad(self.weights, rate), AdaGrad(self.factors, rate)

    def margins(self, rows: SparseRows) -> np.ndarray:
        scaled = self.factors[rows.slots] * rows.values[:, None]
        pairs = (rows.row_sums(scaled) ** 2 - rows.row_sums(scaled * scaled)).sum(1) / 2
        return self.bias[0] + rows.row_sums(self.weights[rows.slots] * rows.values) + pairs

    def learn(self, rows: SparseRows, labels: np.ndarray) -> None:
        of, x = rows.entry_rows(), rows.values[:, None]
        scaled = self.factors[rows.slots] * x
        error = ((sigmoid(self.margins(rows)) - labels) / len(labels))[of].astype(np.float32)
        at, entry = np.unique(rows.slots, return_inverse=True)
        for_factors = error[:, None] * x * (rows.row_sums(scaled)[of] - scaled)
        self._steps[0].step(slice(None), np.array([(error / np.diff(rows.starts)[of]).sum()], np.float32))
        self._steps[1].step(at, np.bincount(entry, error * rows.values, minlength=len(at)).astype(np.float32))
        self._steps[2].step(at, np.stack([np.bincount(entry, g, minlength=len(at)) for g in for_factors.T], 1).astype(np.float32))


@dataclass
class QualityClassifier:
    machine: FactorisationMachine
    slope: float
    intercept: float

    def scores(self, rows: pa.RecordBatch, texts: TextPiece) -> np.ndarray:
        return sigmoid(self.slope * self.machine.margins(feature_rows(rows, texts)) + self.intercept)


def _reads(docs: DataFrame) -> list[str]:
    return ["text", *[c for c in ("n_chars",) if c in docs.columns]]


def fit_quality_classifier(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, epochs: int = 8) -> QualityClassifier:
    """Fit on at most ``sample_rows`` documents that ``labels.quality`` marks 0 or 1.

    Without labels of both kinds every document gets the smoothed share of label 1.
    """

    def features(batch: pa.RecordBatch, texts: TextPiece):
        made = feature_rows(batch, texts)
        starts = pa.array(made.starts, pa.int32())
        return pa.ListArray.from_arrays(starts, made.slots), pa.ListArray.from_arrays(starts, made.values)

    sample = labelled_sample(docs, labels, "quality", sample_rows)
    rows, marks = collect_rows(add_columns(sample, FEATURES, features, ["doc_id", "label"], _reads(docs)))
    machine = FactorisationMachine()
    slope, intercept = fit(machine, rows, marks, epochs)
    return QualityClassifier(machine, slope, intercept)


def score_quality(docs: DataFrame, classifier: QualityClassifier, carry: list[str] | None = None) -> DataFrame:
    """Add ``score``, the chance that a document is good, and ``predicted``, 1 from a score of 0.5 on.

    A null text counts as empty and gets a score as well.  Only the text and its stated length
    ``n_chars`` (0 if null or absent) are read.  A column named like a new one gives way to it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def judge(rows: pa.RecordBatch, texts: TextPiece):
        scores = shared.value.scores(rows, texts)
        return scores, scores >= 0.5

    return add_columns(docs, VERDICT, judge, carry, _reads(docs))


def held_out():
    """True for the third of the documents whose labels are kept for measuring."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1


def trained_classifier(spark, sf_dir: str) -> QualityClassifier:
    """The classifier that the labelled documents of a table folder give, held-out ones left aside."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "n_chars")
    return fit_quality_classifier(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out()))


def quality_scores(spark, sf_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "n_chars")
    scored = score_quality(docs, trained_classifier(spark, sf_dir), carry=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
