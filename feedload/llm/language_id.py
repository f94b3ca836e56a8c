"""Language identification by character language models, one per language.

Runs of four characters are counted over all training texts, and every run is kept: rare ones set the
discount, and their number grows far more slowly than the corpus.  From them an interpolated Kneser-Ney
model of each language gives every character a probability after the three before it: lower orders
count in how many different contexts a run occurs, not how often.  Runs are packed into 64-bit keys
and looked up in sorted arrays.  The language whose model needs the fewest bits per character wins;
a calibrated chance of being right tells when to reject that answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from feedload.llm.linear_training import calibrate, sigmoid
from feedload.llm.text_arrays import TextPiece, add_columns, pieces

ORDER = 4
UNKNOWN = "und"
# Training texts that the chance of being right is calibrated on, at most.  They are a tenth of the
# texts, chosen by a hash, and are scored by models that haven't counted them.
CALIBRATION_ROWS = 4000
MIN_CHANCE = 0.5

ANSWER = StructType(
    [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("accepted", BooleanType())]
)
_codes: list[np.ndarray] = []
_BITS = np.uint64(16)


def letter_codes() -> np.ndarray:
    """A 16-bit code for each code point that is a letter, 0 for all others."""
    if not _codes:
        points = np.arange(0x110000, dtype=np.uint32)
        letter = np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)
        _codes.append(np.where(letter, np.maximum((points ^ (points >> 16) * 40503) & 0xFFFF, 1), 0).astype(np.uint64))
    return _codes[0]


def runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Packed runs of ``ORDER`` characters, one ending at each character, and the number of each text's runs.

    Letters are lower-cased; anything between words counts as one gap.  Before a text stand only gaps.
    """
    lowered = [(t or "").lower() for t in texts]
    points = np.frombuffer("\n".join(["", *lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = letter_codes()[points]
    keep = codes > 0
    keep[1:] |= keep[:-1]  # the first gap after a word
    ends = np.cumsum([len(t) + 1 for t in lowered])
    total = np.cumsum(keep)
    sizes = np.diff(total[np.concatenate([[0], ends])])
    padded = np.zeros(int(sizes.sum()) + (ORDER - 1) * len(texts) + 1, np.uint64)
    at = np.arange(int(sizes.sum())) + np.repeat((ORDER - 1) * np.arange(1, len(texts) + 1), sizes)
    padded[at] = codes[keep]
    keys = padded[at]
    for back in range(1, ORDER):
        keys |= padded[at - back] << np.uint64(16 * back)
    return keys, sizes


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value stands in the sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class Order:
    """Runs of one length with their log probabilities, and contexts with the log weight of the shorter order."""

    runs: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    log_rest: np.ndarray


class CharacterModels:
    """Kneser-Ney models of several languages over one set of runs; columns are languages."""

    def __init__(self, languages: list[str], keys: np.ndarray, counts: np.ndarray):
        """``keys`` are sorted and distinct; ``counts`` has a row for each and a column for each language."""
        self.languages = languages
        self.orders: list[Order] = []
        if not languages:
            return
        tables = [(keys, counts.astype(np.float64))]
        for length in range(ORDER - 1, 0, -1):
            longer, n = tables[0]
            shorter, of = np.unique(longer & np.uint64((1 << 16 * length) - 1), return_inverse=True)
            tables.insert(0, (shorter, np.stack([np.bincount(of, n[:, k] > 0, len(shorter)) for k in range(n.shape[1])], 1)))
        self.floor = np.full((1, len(languages)), 1 / max(len(tables[0][0]) + 1, 2))
        for length, (runs_, n) in enumerate(tables, 1):
            contexts, of = np.unique(runs_ >> _BITS, return_inverse=True)
            one, two = (n == 1).sum(0), (n == 2).sum(0)
            discount = np.where(one > 0, one / np.maximum(one + 2 * two, 1), 0.5).clip(0.1, 0.95)
            total = np.stack([np.bincount(of, n[:, k], len(contexts)) for k in range(n.shape[1])], 1)
            kinds = np.stack([np.bincount(of, n[:, k] > 0, len(contexts)) for k in range(n.shape[1])], 1)
            rest = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1)
            lower = np.exp(self.orders[-1].log_p[find(self.orders[-1].runs, runs_ & np.uint64((1 << 16 * (length - 1)) - 1))[0]]) if length > 1 else self.floor
            p = np.maximum(n - discount, 0) / np.maximum(total, 1)[of] + rest[of] * lower
            self.orders.append(Order(runs_, np.log(p), contexts, np.log(rest)))

    def log_probabilities(self, keys: np.ndarray, length: int = ORDER) -> np.ndarray:
        """For each run the log probability of its last character after the others, in every language."""
        if not length:
            return np.broadcast_to(np.log(self.floor), (len(keys), len(self.languages)))
        order = self.orders[length - 1]
        at, known = find(order.runs, keys)
        out = order.log_p[at] if len(order.runs) else np.zeros((len(keys), len(self.languages)))
        rest = np.flatnonzero(~known)
        if len(rest):
            shorter = self.log_probabilities(keys[rest] & np.uint64((1 << 16 * (length - 1)) - 1), length - 1)
            context, seen = find(order.contexts, keys[rest] >> _BITS)
            out[rest] = shorter + (np.where(seen[:, None], order.log_rest[context], 0) if len(order.contexts) else 0)
        return out

    def cross_entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text under each language, and the number of characters."""
        keys, sizes = runs(texts)
        total = np.zeros((len(keys) + 1, len(self.languages)))
        np.cumsum(self.log_probabilities(keys), axis=0, out=total[1:])
        ends = np.cumsum(sizes)
        return -(total[ends] - total[ends - sizes]) / np.maximum(sizes, 1)[:, None], sizes


def _lead(entropies: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How far the best language leads: the log of its total lead over the next best, in nats."""
    if entropies.shape[1] < 2:
        return np.log1p(sizes.astype(float))
    best = np.partition(entropies, 1, axis=1)
    return np.log1p((best[:, 1] - best[:, 0]) * sizes)


@dataclass
class LanguageIdentifier:
    models: CharacterModels
    slope: float
    intercept: float

    def identify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and the chance that it is right; no letter gives ``und`` and 0."""
        if not self.models.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        entropies, sizes = self.models.cross_entropies(texts)
        names = [self.models.languages[k] if n else UNKNOWN for k, n in zip(entropies.argmin(1), sizes)]
        return names, np.where(sizes > 0, sigmoid(self.slope * _lead(entropies, sizes) + self.intercept), 0)


def count_runs(training: DataFrame) -> DataFrame:
    """Counts of character runs by ``lang`` and ``held`` over all training texts: columns lang, held, run, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _ in pieces(batch):
                texts, sizes = runs(rows.column("text").to_pylist())
                groups = np.char.add(np.array(rows.column("lang").to_pylist(), str), np.where(rows.column("held").to_numpy(zero_copy_only=False), "1", "0"))
                owner = np.repeat(np.arange(len(groups)), sizes)
                for group in np.unique(groups):
                    keys, n = np.unique(texts[(groups == group)[owner]], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([str(group[:-1])] * len(keys), pa.string()), pa.array([group[-1] == "1"] * len(keys)), pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))],
                        names=["lang", "held", "run", "n"],
                    )

    counted = training.select("text", "lang", "held").mapInArrow(count, "lang string, held boolean, run long, n long")
    return counted.groupBy("lang", "held", "run").agg(F.sum("n").alias("n"))


def fit_language_identifier(training: DataFrame, calibration_rows: int = CALIBRATION_ROWS) -> LanguageIdentifier:
    """Learn the values of ``lang`` from ``text``; rows with a null in either are left out."""
    training = (
        training.select("text", F.col("lang").cast("string").alias("lang"))
        .where(F.col("text").isNotNull() & F.col("lang").isNotNull())
        .withColumn("held", F.pmod(F.xxhash64("text"), F.lit(10)) == 0)
    )
    counted = count_runs(training)
    others = F.coalesce(F.sum(F.when(~F.col("held"), F.col("n"))), F.lit(0))
    table = counted.groupBy("lang", "run").agg(F.sum("n").alias("n"), others.alias("others")).toArrow()

    names = np.array(table.column("lang").to_pylist(), str)
    languages = sorted(set(names.tolist()))
    keys, at = np.unique(table.column("run").to_numpy().view(np.uint64), return_inverse=True)
    n, others = np.zeros((2, len(keys), len(languages)))
    column = np.searchsorted(languages, names) if languages else np.zeros(0, np.int64)
    n[at, column], others[at, column] = table.column("n").to_numpy(), table.column("others").to_numpy()
    models = CharacterModels(languages, keys, n)

    slope, intercept = 1.0, 0.0
    # Only hashes are sorted; of equal texts one is taken.
    hashed = training.where("held").select("text", "lang", F.xxhash64("text", F.lit(1)).alias("hash"))
    chosen = hashed.select("hash").distinct().orderBy("hash").limit(calibration_rows)
    sample = hashed.join(F.broadcast(chosen), "hash").groupBy("hash").agg(F.min(F.struct("lang", "text")).alias("one")).select("one.text", "one.lang")
    if len(languages) > 1:
        seen = others.sum(1) > 0
        blind = training.sparkSession.sparkContext.broadcast(CharacterModels(languages, keys[seen], others[seen]))

        def lead(rows: pa.RecordBatch, _: TextPiece):
            entropies, sizes = blind.value.cross_entropies(rows.column("text").to_pylist())
            best = np.array([*languages])[entropies.argmin(1)]
            return _lead(entropies, sizes), [x == y and n > 0 for x, y, n in zip(best.tolist(), rows.column("lang").to_pylist(), sizes)]

        fields = StructType([StructField("lead", DoubleType()), StructField("correct", BooleanType())])
        leads = add_columns(sample, fields, lead, carry=[], reads=("text", "lang")).toArrow()
        if leads.num_rows:
            order = np.lexsort([leads.column("correct").to_numpy(), leads.column("lead").to_numpy()])
            slope, intercept = calibrate(leads.column("lead").to_numpy()[order], leads.column("correct").to_numpy()[order].astype(float))
    return LanguageIdentifier(models, slope, intercept)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier, min_chance: float = MIN_CHANCE, carry: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (the chance that it is right) and ``accepted`` (a chance of ``min_chance`` or more).

    A text that is null or has no letter gets ``und``, 0 and false.  Only the text is read.  ``carry`` names
    the columns of ``docs`` to keep, all unless given; a column named like a new one gives way to it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(identifier)

    def answer(rows: pa.RecordBatch, _: TextPiece):
        names, chances = shared.value.identify(rows.column("text").to_pylist())
        return names, chances, (chances >= min_chance) & (np.array(names) != UNKNOWN)

    return add_columns(docs, ANSWER, answer, carry)


def held_out():
    """True for the quarter of the documents whose languages are kept for measuring."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def document_languages(spark, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the stated languages of three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    identifier = fit_language_identifier(docs.where(~held_out()))
    found = identify_languages(docs.select("doc_id", "text"), identifier, carry=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
