"""Byte-level BPE: texts to token ids by a rank file, and ids back to bytes.

A text is cut by the split pattern and each piece is encoded by itself: the adjacent pair of lowest
rank merges first, the leftmost among equals.  A segment tree over the byte positions of a piece
holds the lowest (rank, position) at its root; a merge changes three leaves, so it costs a few steps
up the tree.  Many pieces are merged at a time, one merge of each piece per step.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import cached_property
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from feedload.llm.text_arrays import TextPiece, add_columns

# How a text is cut into pieces; `split` follows this pattern on arrays.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENS = StructType([StructField("token_ids", ArrayType(IntegerType()))])

# Pieces whose tokens a task remembers; beyond that it starts afresh.
REMEMBERED_PIECES = 200_000
# Leaves of all trees that are merged side by side.
LEAVES_AT_ONCE = 1 << 17
DECODED_TOKENS_AT_ONCE = 1 << 20

_NONE = np.int64(1) << np.int64(62)
_kinds: list[np.ndarray] = []


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a file with one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class BytePairs:
    """The vocabulary as arrays: ranks of mergeable pairs, and the bytes of each token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        by_id = dict(sorted((rank, token) for token, rank in ranks.items()))
        sizes = np.zeros(max(by_id) + 2, np.int64)
        sizes[np.array(list(by_id)) + 1] = [len(t) for t in by_id.values()]
        self.byte_starts, self.bytes = np.cumsum(sizes), np.frombuffer(b"".join(by_id.values()), np.uint8)

    @cached_property
    def _mergeable(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of tokens that make up a token, in order, and the ranks of those; decoding needs none."""
        keys, ranks = array("q"), array("q")
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    keys.append(left << 32 | right)
                    ranks.append(rank)
        order = np.argsort(np.array(keys))
        return np.array(keys)[order], np.array(ranks)[order]

    @cached_property
    def single(self) -> np.ndarray:
        """The token of each single byte."""
        return np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)

    def _leaves(self, left: np.ndarray, right: np.ndarray, position: np.ndarray, size: int) -> np.ndarray:
        """What the tree holds for a pair: its rank, then its position; nothing if the pair doesn't merge."""
        key = left << 32 | right
        pairs, ranks = self._mergeable
        at = np.minimum(np.searchsorted(pairs, key), len(pairs) - 1)
        return np.where(pairs[at] == key, ranks[at] * size + position, _NONE)

    def _merge(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge each row of ``tokens`` in place as far as ranks allow; -1 marks what a merge took up."""
        rows, size = tokens.shape
        after = np.tile(np.arange(1, size + 1), (rows, 1))
        before = np.tile(np.arange(-1, size), (rows, 1))
        tree = np.full((rows, 2 * size), _NONE)
        own, at = np.nonzero(np.arange(size - 1) < lengths[:, None] - 1)
        tree[own, size + at] = self._leaves(tokens[own, at], tokens[own, at + 1], at, size)
        level = size // 2
        while level:
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
            level //= 2
        live = np.arange(rows)
        while True:
            lowest = tree[live, 1]
            live = live[lowest < _NONE]
            if not len(live):
                return tokens
            rank, left = np.divmod(lowest[lowest < _NONE], size)
            right = after[live, left]
            follower, leader = after[live, right], before[live, left]
            tokens[live, left], tokens[live, right] = rank, -1
            after[live, left] = follower
            before[live, follower] = left
            follows, leads = follower < lengths[live], leader >= 0
            tree[live, size + right] = tree[live, size + left] = _NONE
            a, x, y = live[follows], left[follows], follower[follows]
            tree[a, size + x] = self._leaves(rank[follows], tokens[a, y], x, size)
            b, z = live[leads], leader[leads]
            tree[b, size + z] = self._leaves(tokens[b, z], rank[leads], z, size)
            own, node = np.concatenate([live, live, b]), size + np.concatenate([left, right, z])
            for _ in range(size.bit_length() - 1):
                node >>= 1
                tree[own, node] = np.minimum(tree[own, 2 * node], tree[own, 2 * node + 1])

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, one after another, and the number of tokens of each."""
        counts = np.ones(len(pieces), np.int64)
        whole = np.array([self.ranks.get(p, -1) for p in pieces], np.int64)
        sizes = np.array([len(p) for p in pieces], np.int64)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        size = 2
        while (open_ := np.flatnonzero((whole < 0) & (sizes > size // 2) & (sizes <= size))).size or size < sizes.max(initial=0):
            for part in np.array_split(open_, max(1, len(open_) * size // LEAVES_AT_ONCE)) if len(open_) else []:
                lengths = sizes[part]
                inside = np.arange(size) < lengths[:, None]
                tokens = np.full((len(part), size), -1, np.int64)
                tokens[inside] = self.single[np.frombuffer(b"".join(pieces[i] for i in part), np.uint8)]
                tokens = self._merge(tokens, lengths)
                counts[part] = (tokens >= 0).sum(1)
                found.append((part, tokens[tokens >= 0]))
            size *= 2
        starts = np.concatenate([[0], np.cumsum(counts)])
        ids = np.zeros(starts[-1], np.int32)
        ids[starts[:-1][whole >= 0]] = whole[whole >= 0]
        for part, tokens in found:
            ids[spans(starts[part], counts[part])] = tokens
        return ids, counts

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens, one after another, and the number of bytes of each."""
        starts = self.byte_starts[ids]
        sizes = self.byte_starts[ids + 1] - starts
        return self.bytes[spans(starts, sizes)], sizes


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes ``start, ..., start + size - 1`` of every span, one span after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def character_kinds() -> np.ndarray:
    """The kind of each code point: 0 white space, 1 letter, 2 number, 3 anything else."""
    if not _kinds:
        groups = {"L": 1, "N": 2}
        kinds = np.fromiter((groups.get(category(chr(p))[0], 3) for p in range(0x110000)), np.uint8, 0x110000)
        kinds[[*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = 0
        _kinds.append(kinds)
    return _kinds[0]


def split(texts: TextPiece) -> np.ndarray:
    """Byte positions at which the pieces that ``SPLIT_PATTERN`` matches begin, for all texts at once."""
    leads = np.flatnonzero((texts.data & 0xC0) != 0x80)
    points = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    kind = character_kinds()[points]
    opens = np.zeros(len(points) + 1, bool)  # a text begins here, or the last one has ended
    opens[np.searchsorted(leads, texts.offsets)] = True
    inner, opens = ~opens[:-1], opens[1:]
    inner[:1] = False
    # A piece begins where the kind changes, and at the last white space before something else ...
    begins = ~inner
    begins[1:] |= kind[1:] != kind[:-1]
    begins[:-1] |= (kind[:-1] == 0) & (kind[1:] != 0) & ~opens[:-1]
    # ... but a plain space goes with what follows.
    begins[1:] &= ~((points[:-1] == 32) & (kind[1:] != 0) & inner[1:])
    # An apostrophe that begins a piece takes the letters of a contraction with it.
    padded = np.concatenate([points, [0, 0]])
    room = np.concatenate([inner, [False, False]])
    quote = np.flatnonzero((points == 39) & begins)
    quote = quote[room[quote + 1]]
    first, second = padded[quote + 1], np.where(room[quote + 2], padded[quote + 2], 0)
    short = np.isin(first, [ord(c) for c in "stmd"])
    long = ((second == ord("e")) & np.isin(first, [ord("r"), ord("v")])) | ((first == ord("l")) & (second == ord("l")))
    begins[quote[short | long] + 1] = False
    after = np.concatenate([quote[short] + 2, quote[long] + 3])
    begins[after[after < len(begins)]] = True
    return leads[begins]


class TextEncoder:
    """Encodes texts, remembering the tokens of pieces it has met by a 64-bit hash of their bytes."""

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        ids, counts = self.pairs.encode(pieces)
        number = np.arange(len(self.number), len(self.number) + len(pieces))
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.number = np.insert(self.hashes, at, hashes), np.insert(self.number, at, number)
        self.ids, self.starts = np.concatenate([self.ids, ids]), np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])

    def encode(self, texts: TextPiece) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after another, and where each text's begin (and the last ends)."""
        starts = split(texts)
        ends = np.append(starts[1:], len(texts.data))[: len(starts)]
        distinct, first, piece = np.unique(texts.span_hashes(starts, ends), return_index=True, return_inverse=True)
        if len(self.number) + len(distinct) > REMEMBERED_PIECES:
            self._forget()
        new = np.flatnonzero(~np.isin(distinct, self.hashes, assume_unique=True))
        if len(new):
            data = texts.data.tobytes()
            self._learn(distinct[new], [data[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
        number = self.number[np.searchsorted(self.hashes, distinct)][piece]
        counts = self.starts[number + 1] - self.starts[number]
        totals = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[spans(self.starts[number], counts)], totals[np.searchsorted(starts, texts.offsets)]


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], carry: list[str] | None = None) -> DataFrame:
    """Add ``token_ids``: the tokens of each whole text, without special tokens; none for a null or empty text.

    ``carry`` names the columns of ``docs`` to keep, all unless given; an own ``token_ids`` gives way.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    encoders: list[TextEncoder] = []

    def encode(_: pa.RecordBatch, texts: TextPiece):
        if not encoders:
            encoders.append(TextEncoder(BytePairs(shared.value)))
        ids, starts = encoders[0].encode(texts)
        return [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids))]

    return add_columns(docs, TOKENS, encode, carry)


def decode_tokens(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for; null for null ids.  An own ``decoded`` gives way."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)
    kept = [c for c in tokens.columns if c.lower() != "decoded"]
    schema = StructType([tokens.schema[c] for c in kept] + [StructField("decoded", BinaryType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(shared.value)
        for batch in batches:
            sizes = batch.column("token_ids").value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            ends, start = np.cumsum(sizes), 0
            while start < batch.num_rows:
                limit = (ends[start - 1] if start else 0) + DECODED_TOKENS_AT_ONCE
                stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
                rows = batch.slice(start, stop - start)
                ids = rows.column("token_ids")
                data, widths = pairs.decode(ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64))
                cuts = np.concatenate([[0], np.cumsum(widths)])[np.concatenate([[0], np.cumsum(sizes[start:stop])]).astype(np.int64)]
                texts = pa.Array.from_buffers(
                    pa.binary(), len(rows), [ids.is_valid().buffers()[1], pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)]
                )
                columns = [rows.column(c).cast(arrow.field(c).type) for c in kept]
                yield pa.RecordBatch.from_arrays([*columns, texts.cast(arrow.field("decoded").type)], schema=arrow)
                start = stop

    return tokens.mapInArrow(run, schema)


def token_round_trip(spark, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again: its number of tokens, and digests of ids and bytes."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return decode_tokens(encode_texts(docs, ranks, carry=["doc_id"]), ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
