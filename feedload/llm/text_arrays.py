"""Texts of an Arrow batch as flat numpy arrays: their bytes, words, and hashes of words and word runs.

Work on whole batches at a time keeps Python out of the loop over words.  Batches are cut into
pieces of about two megabytes of text, so memory stays bounded; a longer text is a piece of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 << 20
# A row number within a piece must fit in the upper bits of `TextPiece.keyed`.
CHUNK_ROWS = 4096
ROW_BITS = 12

# Spans of more bytes than this are hashed one by one.  Polynomials modulo 2**64 have equal values for some
# regular texts of 512 letters and more, whatever the base.
LONG_SPAN = 256

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(length: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64, up to ``length``."""
    if len(_powers[0]) <= length:
        for k, factor in enumerate((_BASE, _INVERSE)):
            table = np.full(length + 1, factor, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sums_between(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values[start:end]`` for each pair; an empty or reversed span gives 0."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[np.maximum(starts, ends)] - total[starts]


class TextPiece:
    """Some texts of one batch: ``data`` holds their UTF-8 bytes, text i at ``offsets[i]:offsets[i + 1]``.

    Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def solid(self) -> np.ndarray:
        """True at bytes that belong to words."""
        return ~_SPACE[self.data]

    @cached_property
    def word_starts(self) -> np.ndarray:
        first = self.solid.copy()
        first[1:] &= ~self.solid[:-1]
        edges = self.offsets[:-1][self.offsets[:-1] < len(self.data)]
        first[edges] = self.solid[edges]
        return np.flatnonzero(first)

    @cached_property
    def word_ends(self) -> np.ndarray:
        last = self.solid.copy()
        last[:-1] &= ~self.solid[1:]
        edges = self.offsets[1:][self.offsets[1:] > 0] - 1
        last[edges] = self.solid[edges]
        return np.flatnonzero(last) + 1

    @cached_property
    def first_word(self) -> np.ndarray:
        """Text i holds the words numbered ``first_word[i]:first_word[i + 1]``."""
        return np.searchsorted(self.word_starts, self.offsets)

    @cached_property
    def word_text(self) -> np.ndarray:
        """The number of the text that holds each word."""
        return np.repeat(np.arange(len(self)), np.diff(self.first_word))

    @cached_property
    def word_numbers(self) -> np.ndarray:
        """A number for each word, from 0; words have the same number if and only if they are equal."""
        offsets = np.concatenate([[0], np.cumsum(self.word_ends - self.word_starts)])
        data = self.data[self.solid]
        words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        return words.dictionary_encode().indices.to_numpy().astype(np.int64)

    @cached_property
    def _prefix(self) -> np.ndarray:
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _power_tables(len(self.data))[0][: len(self.data)], out=total[1:])
        return total

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes in each span; equal bytes hash alike wherever they stand."""
        hashes = mix((self._prefix[ends] - self._prefix[starts]) * _power_tables(len(self.data))[1][starts])
        long, data = np.flatnonzero(ends - starts > LONG_SPAN), memoryview(self.data)
        for k, start, end in zip(long.tolist(), starts[long].tolist(), ends[long].tolist()):
            hashes[k] = int.from_bytes(blake2b(data[start:end], digest_size=8).digest(), "little")
        return hashes

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(self.word_starts, self.word_ends)

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text number of every run of ``n`` words within one text."""
        count = len(self.word_starts) - n + 1
        if count <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        inside = np.flatnonzero(self.word_text[:count] == self.word_text[n - 1 :])
        total = np.full(len(inside), n, np.uint64)
        for k in range(n):
            total = total * np.uint64(_BASE) + self.word_hashes[inside + k]
        return mix(total), self.word_text[inside]


def keyed(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Hashes told apart by text: the text's number above the upper 52 bits of the hash."""
    return (texts.astype(np.uint64) << np.uint64(64 - ROW_BITS)) | (hashes >> np.uint64(ROW_BITS))


def pieces(batch: pa.RecordBatch, column: str = "text", lower: bool = False, size: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, TextPiece]]:
    """Cut a batch into row ranges of bounded size, each with its texts; a null text is empty."""
    if not batch.num_rows:
        return
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        stop = min(max(stop, start + 1), start + CHUNK_ROWS, len(texts))
        own = offsets[start : stop + 1]
        yield batch.slice(start, stop - start), TextPiece(data[own[0] : own[-1]], own - own[0], lower)
        start = stop


def add_columns(
    docs: DataFrame,
    fields: StructType,
    compute: Callable[[pa.RecordBatch, TextPiece], Sequence],
    carry: Sequence[str] | None = None,
    reads: Sequence[str] = ("text",),
    lower: bool = False,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """``docs`` with the columns of ``fields``, which ``compute`` makes for one piece of texts at a time.

    ``carry`` names the columns of ``docs`` to keep (all, unless given).  A column of ``docs`` with the
    name of a new one gives way to it.  ``size`` is about how many bytes of text a piece has.
    """
    new = {name.lower() for name in fields.names}
    kept = [c for c in (docs.columns if carry is None else carry) if c.lower() not in new]
    schema = StructType([docs.schema[c] for c in kept] + list(fields))
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in pieces(batch, reads[0], lower, size):
                made = compute(rows, texts)
                columns = [rows.column(c) for c in kept] + [
                    x if isinstance(x, pa.Array) else pa.array(x, arrow.field(len(kept) + k).type) for k, x in enumerate(made)
                ]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return docs.select(*dict.fromkeys([*kept, *reads])).mapInArrow(run, schema)
