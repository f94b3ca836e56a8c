"""Quality rules: counts of words, symbols, repeated lines and phrases, and a learned n-gram rule.

A text fails the fixed rules if it is short or mostly repeated phrases.  What passes is judged by a
logistic regression on hashed word and character n-grams, trained on labelled rows, whose calibrated
probability is held against a fixed threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from feedload.llm.linear_training import FEATURES, AdaGrad, SparseRows, collect_rows, fit, labelled_sample, sigmoid
from feedload.llm.text_arrays import TextPiece, add_columns, keyed, sums_between

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MIN_PROBABILITY = 0.5
# Labelled documents that the rule is fitted on, at most.
SAMPLE_ROWS = 4000

SLOT_BITS = 18
WORD_RUNS = (1, 2)
BYTE_RUNS = (2, 3, 4)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RULES = StructType(
    [StructField(c, LongType()) for c in COUNTS]
    + [StructField("base_failed", BooleanType()), StructField("kept", BooleanType()), StructField("quality", DoubleType())]
)

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def repeated(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def text_counts(texts: TextPiece) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for each text."""
    begin, end, first = texts.offsets[:-1], texts.offsets[1:], texts.first_word

    # Lines that hold a word, each found through its first word.
    breaks = np.flatnonzero(texts.data == 10)
    line = np.searchsorted(breaks, texts.word_starts)
    opens = np.ones(len(line), bool)
    opens[1:] = (line[1:] != line[:-1]) | (texts.word_text[1:] != texts.word_text[:-1])
    line, owner = line[opens], texts.word_text[opens]
    edges = np.concatenate([[-1], breaks, [len(texts.data)]])
    lines = keyed(texts.span_hashes(np.maximum(edges[line] + 1, begin[owner]), np.minimum(edges[line + 1], end[owner])), owner)
    distinct = np.bincount((np.unique(lines) >> np.uint64(52)).astype(np.int64), minlength=len(texts))

    # Words covered by a run of three that occurs again in the text.
    hashes, of = texts.runs(3)
    again = np.flatnonzero(texts.word_text[:-2] == texts.word_text[2:])[repeated(keyed(hashes, of))] if len(hashes) else np.zeros(0, np.int64)
    cover = np.zeros(len(texts.word_starts) + 1, np.int64)
    cover[again] += 1
    np.subtract.at(cover, again + 3, 1)
    covered = np.cumsum(cover[:-1]) > 0

    return {
        "n_words": np.diff(first),
        "word_chars": sums_between(texts.solid & ((texts.data & 0xC0) != 0x80), begin, end),
        "n_symbols": sums_between(_SYMBOLS[texts.data], begin, end),
        "n_dup_lines": np.bincount(owner, minlength=len(texts)) - distinct,
        "n_repeat_words": sums_between(covered, first[:-1], first[1:]),
    }


def _windows(edges: np.ndarray, n: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the windows of ``n`` within each text begin and end among all ``count`` windows."""
    begin = np.minimum(edges[:-1], count)
    return begin, np.maximum(np.minimum(edges[1:] - n + 1, count), begin)


def ngram_slots(texts: TextPiece):
    """For each kind of n-gram: the hashed slot of every one, and where each text's begin and end.

    Word n-grams are runs of one and two words; character n-grams are windows of two to four UTF-8 bytes.
    """
    shift = np.uint64(64 - SLOT_BITS)
    first = texts.first_word
    for n in WORD_RUNS:
        count = max(len(texts.word_starts) - n + 1, 0)
        total = np.full(count, n, np.uint64)
        for k in range(n):
            total = total * np.uint64(0xD6E8FEB86659FD93) + texts.word_hashes[k : k + count]
        yield (total * np.uint64(0x9E3779B97F4A7C15)) >> shift, *_windows(first, n, count)
    for n in BYTE_RUNS:
        count = max(len(texts.data) - n + 1, 0)
        total = np.full(count, n, np.uint32)
        for k in range(n):
            total = total * np.uint32(257) + texts.data[k : k + count]
        slots = (total * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS)
        yield slots, *_windows(texts.offsets, n, count)


class NgramRegression:
    """Logistic regression; each kind of n-gram contributes the mean weight of its slots."""

    def __init__(self, rate: float = 0.3):
        self.weights, self.bias = np.zeros(1 << SLOT_BITS, np.float32), np.zeros(1, np.float32)
        self._steps = AdaGrad(self.weights, rate), AdaGrad(self.bias, rate)

    def margins(self, rows: SparseRows) -> np.ndarray:
        return self.bias[0] + rows.row_sums(self.weights[rows.slots] * rows.values)

    def learn(self, rows: SparseRows, labels: np.ndarray) -> None:
        error = (sigmoid(self.margins(rows)) - labels) / len(labels)
        at, entry = np.unique(rows.slots, return_inverse=True)
        gradient = np.bincount(entry, error[rows.entry_rows()] * rows.values, minlength=len(at))
        self._steps[0].step(at, gradient.astype(np.float32))
        self._steps[1].step(slice(None), np.array([error.sum()], np.float32))


@dataclass
class QualityRule:
    """A fitted rule: slot weights, and the slope and intercept that make a margin a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    intercept: float

    def probabilities(self, texts: TextPiece) -> np.ndarray:
        margin = np.full(len(texts), self.bias, np.float64)
        for slots, starts, ends in ngram_slots(texts):
            margin += sums_between(self.weights[slots], starts, ends) / np.maximum(ends - starts, 1)
        return sigmoid(self.slope * margin + self.intercept)


def _features(rows: pa.RecordBatch, texts: TextPiece):
    kinds = list(ngram_slots(texts))
    slots, values = [], []
    for i in range(len(texts)):
        own = [(*np.unique(s[a[i] : b[i]], return_counts=True), b[i] - a[i]) for s, a, b in kinds if b[i] > a[i]]
        slots.append(np.concatenate([x[0] for x in own]).astype(np.int32) if own else np.zeros(0, np.int32))
        values.append(np.concatenate([x[1] / x[2] for x in own]).astype(np.float32) if own else np.zeros(0, np.float32))
    return slots, values


def fit_quality_rule(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, epochs: int = 5) -> QualityRule:
    """Fit the learned rule on at most ``sample_rows`` documents that ``labels.quality`` marks 0 or 1."""
    sample = labelled_sample(docs, labels, "quality", sample_rows)
    rows, marks = collect_rows(add_columns(sample, FEATURES, _features, carry=["doc_id", "label"]))
    model = NgramRegression()
    slope, intercept = fit(model, rows, marks, epochs)
    return QualityRule(model.weights, float(model.bias[0]), slope, intercept)


def apply_quality_rules(docs: DataFrame, rule: QualityRule, min_probability: float = MIN_PROBABILITY, carry: list[str] | None = None) -> DataFrame:
    """Add the counts, ``base_failed``, ``kept`` and ``quality`` (the learned probability) to each document.

    A null or empty text has no words, so it fails.  ``carry`` names the columns of ``docs`` to keep, all
    unless given; a column named like a new one gives way to it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rule)

    def judge(_: pa.RecordBatch, texts: TextPiece):
        counts = text_counts(texts)
        failed = (counts["n_words"] < MIN_WORDS) | (counts["n_repeat_words"] > MAX_REPEATED_SHARE * counts["n_words"])
        quality = shared.value.probabilities(texts)
        return [*(counts[c] for c in COUNTS), failed, ~failed & (quality >= min_probability), quality]

    return add_columns(docs, RULES, judge, carry)


def quality_rules(spark, sf_dir: str) -> DataFrame:
    """Which documents are good enough to train on, and the counts that say why."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality"))
    return apply_quality_rules(docs, fit_quality_rule(docs, labels), carry=["doc_id"])
