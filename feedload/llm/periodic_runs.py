"""Periodic runs: stretches of words that repeat with some period at least four times over.

A run of period q that is four periods long holds a whole aligned block of L words, for the power of two
L with L <= q < 2 L, and that block stands again q words on.  So the blocks of every such length are
looked up in the words that follow them: the sum of squared differences between a block and what stands
d words on is zero exactly where the two agree.  These sums, for all distances d at once, come from
number-theoretic transforms, in whole numbers.  The distances found are the seeds of runs, which are then
extended word by word in both directions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from feedload.llm.text_arrays import TextPiece, add_columns

LEAST_PERIODS, LEAST_WORDS = 4, 6
# Primes p with a root of unity for every transform of up to 2**26 values, and a generator of each.
PRIMES = ((3 * 2**30 + 1, 5), (15 * 2**27 + 1, 31), (7 * 2**26 + 1, 3))
# Values transformed side by side.
VALUES_AT_ONCE = 1 << 19

RUN = StructType([StructField(c, LongType()) for c in ("start", "length", "period")])
RUNS = StructType([StructField("n_words", LongType()), StructField("runs", ArrayType(RUN)), StructField("collapsed_text", StringType())])


def _remainder(x: np.ndarray, prime: int) -> np.ndarray:
    p = np.uint64(prime)
    return x - x // p * p


def _factors(root: int, size: int, prime: int) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, _remainder(powers * np.uint64(pow(root, len(powers), prime)), prime)])
    return powers


def transform(rows: np.ndarray, prime: int, generator: int) -> np.ndarray:
    """The number-theoretic transform of each row, its values in bit-reversed order."""
    count, size = rows.shape
    p, width = np.uint64(prime), size
    rows = rows.copy()
    while width > 1:
        halves = rows.reshape(count, size // width, 2, width // 2)
        a, b = halves[:, :, 0].copy(), halves[:, :, 1].copy()
        factors = _factors(pow(generator, (prime - 1) // width, prime), width, prime)
        halves[:, :, 0] = _remainder(a + b, prime)
        halves[:, :, 1] = _remainder(_remainder(a + (p - b), prime) * factors, prime)
        width //= 2
    return rows


def restore(rows: np.ndarray, prime: int, generator: int) -> np.ndarray:
    """Undo ``transform``."""
    count, size = rows.shape
    p, width = np.uint64(prime), 2
    rows = rows.copy()
    while width <= size:
        halves = rows.reshape(count, size // width, 2, width // 2)
        factors = _factors(pow(generator, prime - 1 - (prime - 1) // width, prime), width, prime)
        a, b = halves[:, :, 0].copy(), _remainder(halves[:, :, 1] * factors, prime)
        halves[:, :, 0] = _remainder(a + b, prime)
        halves[:, :, 1] = _remainder(a + (p - b), prime)
        width *= 2
    return _remainder(rows * np.uint64(pow(size, -1, prime)), prime)


def agreeing_distances(words: np.ndarray, blocks: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a block's start and a distance from ``length`` to ``2 * length - 1`` at which it stands again.

    ``words`` holds a number for each word, and at least ``3 * length`` more values after the last block.
    """
    found = []
    largest = int(words.max(initial=0)) ** 2 * length
    for part in np.array_split(blocks, max(1, len(blocks) * 2 * length // VALUES_AT_ONCE)):
        zero = np.ones((len(part), length), bool)
        bound = 1
        for prime, generator in PRIMES:
            if bound > largest:
                break
            # A sum of squares below the product of the primes is zero if every prime divides it.
            bound *= prime
            own = _remainder(words[part[:, None] + np.arange(length)], prime)
            later = _remainder(words[part[:, None] + np.arange(length, 3 * length)], prime)
            mirrored = np.zeros_like(later)
            mirrored[:, -np.arange(length)] = own
            product = _remainder(transform(mirrored, prime, generator) * transform(later, prime, generator), prime)
            common = restore(product, prime, generator)[:, :length]
            squares = np.zeros((len(part), 2 * length + 1), np.uint64)
            np.cumsum(_remainder(later * later, prime), axis=1, out=squares[:, 1:])
            total = squares[:, length : 2 * length] - squares[:, :length] + _remainder(own * own, prime).sum(1)[:, None]
            zero &= _remainder(total, prime) == _remainder(common + common, prime)
        row, distance = np.nonzero(zero)
        found.append((part[row], distance + length))
    return np.concatenate([b for b, _ in found]), np.concatenate([d for _, d in found])


def _same_words(words: np.ndarray, first: np.ndarray, distance: np.ndarray, limit: int, step: int) -> np.ndarray:
    """How many words from ``first`` on, going by ``step``, equal the word ``distance`` after them; ``limit`` at most."""
    counts = np.zeros(len(first), np.int64)
    for part in np.array_split(np.arange(len(first)), max(1, len(first) * limit // VALUES_AT_ONCE)):
        at = first[part, None] + step * np.arange(limit)
        inside = (at >= 0) & (at + distance[part, None] < len(words))
        at = np.where(inside, at, 0)
        same = inside & (words[at] == words[np.where(inside, at + distance[part, None], 0)])
        counts[part] = np.where(same.all(1), limit, same.argmin(1))
    return counts


def find_runs(words: np.ndarray) -> np.ndarray:
    """Every run in a sequence of word numbers, as rows of start, length and period, by start, then period.

    A run has its smallest period, is at least ``LEAST_PERIODS`` periods and ``LEAST_WORDS`` words long, and
    can't be extended.  The last word must occur only once; so texts can be joined with a number of its own
    between each two.
    """
    count = len(words)
    order = np.argsort(words, kind="stable")
    again = np.full(count, 2 * count + 1)  # how far on the same word stands again
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    runs = np.zeros((0, 3), np.int64)
    length, farthest = 1, again
    while LEAST_PERIODS * length <= count:
        starts = np.arange(len(farthest)) * length
        # A block can't stand again where one of its words doesn't, nor need it within a run already found.
        open_ = farthest < 2 * length
        open_ &= ~_within(runs, starts, starts + 3 * length)
        if open_.any():
            padded = np.concatenate([words, np.full(3 * length, words.max() + 1)]).astype(np.uint64)
            block, distance = agreeing_distances(padded, starts[open_], length)
            new = ~_within(runs, block, block + distance + length)
            runs = np.concatenate([runs, _extend(words, block[new], distance[new], length)])
        even = farthest[: len(farthest) // 2 * 2]
        length, farthest = 2 * length, np.maximum(even[::2], even[1::2])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _within(runs: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether each stretch lies within one of the runs."""
    order = np.argsort(runs[:, 0], kind="stable")
    ends = np.concatenate([[-1], np.maximum.accumulate((runs[:, 0] + runs[:, 1])[order])])
    return ends[np.searchsorted(runs[order, 0], start, "right")] >= end


def _extend(words: np.ndarray, block: np.ndarray, distance: np.ndarray, length: int) -> np.ndarray:
    """The runs that blocks belong to, given the distances at which they stand again."""
    if not len(block):
        return np.zeros((0, 3), np.int64)
    order = np.lexsort((block, distance))
    block, distance = block[order], distance[order]
    # Neighbouring blocks with one distance belong together, so a run ends less than a block beyond them.
    first = np.append(True, (distance[1:] != distance[:-1]) | (block[1:] != block[:-1] + length))
    last = np.append(first[1:], True)
    start, end, period = block[first], block[last] + length, distance[first]
    start = start - _same_words(words, start - 1, period, length, -1)
    end = end + _same_words(words, end, period, length, 1) + period
    long_enough = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    return np.stack([start, end - start, period], 1)[long_enough]


def _joined(texts: TextPiece, kept: np.ndarray) -> pa.Array:
    """The words marked in ``kept``, joined by one space, for each text."""
    sizes = (texts.word_ends - texts.word_starts)[kept]
    owner = texts.word_text[kept]
    follows = np.append(owner[1:] == owner[:-1], False)[: len(owner)]  # another word of the text comes after
    marks = np.zeros(len(texts.data) + 1, np.int8)
    marks[texts.word_starts[kept]] = 1
    marks[texts.word_ends[kept]] -= 1
    solid = np.repeat(np.tile([True, False], len(sizes)), np.stack([sizes, follows], 1).ravel())
    data = np.full(len(solid), 0x20, np.uint8)
    data[solid] = texts.data[np.cumsum(marks[:-1], dtype=np.int8).astype(bool)]
    ends = np.cumsum(np.bincount(owner, sizes + follows, len(texts)).astype(np.int64))
    offsets = np.concatenate([[0], ends])
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _describe(texts: TextPiece):
    counts = np.diff(texts.first_word)
    # Each text's words are followed by a number found nowhere else.
    ends = np.cumsum(counts + 1) - 1
    words = np.zeros(counts.sum() + len(counts), np.int64)
    is_word = np.ones(len(words), bool)
    is_word[ends] = False
    words[is_word] = texts.word_numbers
    words[ends] = texts.word_numbers.max(initial=-1) + 1 + np.arange(len(counts))
    runs = find_runs(words)

    owner = np.searchsorted(ends, runs[:, 0], "right")
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edges[:-1])[is_word] == 0
    own_start = runs[:, 0] - (ends - counts)[owner]
    columns = [pa.array(c) for c in (own_start, runs[:, 1], runs[:, 2])]
    offsets = np.searchsorted(owner, np.arange(len(counts) + 1)).astype(np.int32)
    listed = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, RUN.names))
    return pa.array(counts), listed, _joined(texts, kept)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed_text`` to every document.

    ``runs`` lists the periodic runs of words by start, then period: number of the first word (from 0), length
    and smallest period in words.  ``collapsed_text`` has the words joined by one space, without those that
    some run holds after its first period.  A null or blank text has no words, no runs and an empty
    ``collapsed_text``.  One row for each row of ``docs``; own columns with these names give way.
    """
    return add_columns(docs, RUNS, lambda _, texts: _describe(texts))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of runs with the greatest length the first counts, then that with the smallest period; a document without
    runs has nulls there.  ``exponent_milli`` says how often the longest run's period fits into it, in thousandths.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = periodic_runs(docs.select("doc_id", "text")).withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.shorter")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed_text").cast("binary"), 256).alias("collapsed_sha256"),
    )
