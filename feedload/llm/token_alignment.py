"""Cross-tokenizer alignment: which tokens of two tokenizers stand for the same bytes, and how often they do.

Both tokenizers cut the same bytes.  Where tokens of both end together, a group ends.  To label the groups,
every token points to the farthest-reaching token that overlaps it, and all pointers are doubled at once
until each leads to the last token of its group.  With the usual tokenizers no token reaches over a single
space into the next word, so each different word of some documents is encoded and grouped once, wherever it stands.

The pairs of ids linked within groups are then counted over all documents.  Documents processed together
share one list of pairs, so the shuffle carries a frequent pair once for each such block, not for each text.
"""

from __future__ import annotations

import json
import os
import uuid
from functools import cache, lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from feedload.llm.byte_pairs import SPLIT_PATTERN
from feedload.llm.staging import staged
from feedload.llm.text_arrays import TextPiece, add_columns

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# A pair of ids as one number: the first above this many bits.
ID_BITS = 20
LINKS_AT_ONCE = 1 << 22
LETTERS_AT_ONCE = 1 << 17
# Bytes that surely begin no white space when they follow a space; some lead bytes begin such characters.
_BEGINS_WORD = np.arange(256) > 0x20
_BEGINS_WORD[[0xC2, 0xE1, 0xE2, 0xE3]] = False
# Bytes of text aligned together; the arrays for them take about a hundred times as much.
BLOCK_BYTES = 1 << 20

IDS = ArrayType(IntegerType())
GROUP = StructType([StructField("a", IDS), StructField("b", IDS)])
ALIGNED = StructType(
    [StructField(c, LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")]
    + [StructField("groups_sha256", StringType()), StructField("groups", ArrayType(GROUP))]
    + [StructField("pairs", ArrayType(LongType())), StructField("times", ArrayType(LongType()))]
    + [StructField("block", StringType())]
)


def _byte_of_character() -> dict[str, int]:
    """How byte-level vocabularies write bytes: printable ones as themselves, the others from code point 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """The bytes of each token id, as one array."""

    def __init__(self, tokens: dict[int, bytes]):
        sizes = np.zeros(max(tokens) + 2, np.int64)
        for i, token in tokens.items():
            sizes[i + 1] = len(token)
        self.starts, self.bytes = np.cumsum(sizes), np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), np.uint8)

    def sizes(self, ids: np.ndarray) -> np.ndarray:
        return self.starts[ids + 1] - self.starts[ids]

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all tokens, one after another."""
        sizes = self.sizes(ids)
        ends = np.cumsum(sizes)
        return self.bytes[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[ids] - (ends - sizes), sizes)]


def _merges_by_id(tokenizer, settings: dict) -> bool:
    """Whether a tokenizer cuts texts by the usual pattern and then always merges the two tokens that give the least id.

    Merging by id alone gives the same tokens if merges are listed in the order of the ids they make, and if
    every token's own text is encoded as that token.
    """
    usual = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    model, cut = settings["model"], settings["pre_tokenizer"] or {}
    if model["type"] != "BPE" or settings["normalizer"] or any(cut.get(k) != v for k, v in usual.items()):
        return False
    if any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")):
        return False
    vocabulary = model["vocab"]
    made = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    special = {t["content"] for t in settings["added_tokens"]}
    whole = all([t.id for t in tokenizer.model.tokenize(text)] == [i] for text, i in vocabulary.items() if text not in special)
    return whole and all(a < b for a, b in zip(made, made[1:]))


class TokenizerPair:
    """The two tokenizers, made from the contents of their files.

    ``by_words`` says that neither has tokens that reach over a single space into the next word.
    """

    def __init__(self, byte_level: bytes, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(byte_level.decode()), SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True
        as_byte = _byte_of_character()
        spelled = {i: bytes(map(as_byte.get, token)) for token, i in self.a.get_vocab().items() if all(c in as_byte for c in token)}
        self.bytes_a = Vocabulary(spelled)
        pieces_b = {i: self._piece(i) for i in range(self.b.get_piece_size())}
        self.bytes_b = Vocabulary(pieces_b)
        self.by_words = _merges_by_id(self.a, json.loads(byte_level)) and not any(b" " in p.lstrip(b" ") for p in pieces_b.values())
        if self.by_words:
            special = self.a.get_added_tokens_decoder()
            self.ranked = Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in spelled.items() if i not in special}, special_tokens={})

    def _piece(self, i: int) -> bytes:
        text = self.b.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if self.b.is_byte(i) else text.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of a space and each text by both tokenizers; the general one returns far more than ids and so gets some texts at a time."""
        if self.by_words:
            return [self.ranked.encode_ordinary(" " + t) for t in texts], self.b.encode(texts, num_threads=1)
        ends = np.cumsum([len(t) for t in texts])
        first, at = [], 0
        while at < len(texts):
            stop = max(at + 1, int(np.searchsorted(ends, ends[at] - len(texts[at]) + LETTERS_AT_ONCE, "right")))
            first += [e.ids for e in self.a.encode_batch_fast([" " + t for t in texts[at:stop]], add_special_tokens=False)]
            at = stop
        return first, self.b.encode(texts, num_threads=1)


@lru_cache(1)
def _tokenizers(byte_level: bytes, pieces: bytes) -> TokenizerPair:
    """The pair made from these files, kept for the next task of the same process."""
    return TokenizerPair(byte_level, pieces)


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.int64, counts.sum()), counts


def group_labels(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of both kinds, numbered in order.

    Takes where the tokens end in the same run of bytes; both kinds cover all of it, without gaps.
    """
    count = len(ends_a)
    # The token of the other kind that holds a token's last byte reaches as far or farther.
    points = np.concatenate([count + np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)])
    reach = np.concatenate([ends_a, ends_b])
    last = np.arange(count, len(reach))
    final = reach[points[count:]] == ends_b
    points[last[final]] = last[final]
    while True:
        farther = points[points]
        if np.array_equal(farther, points):
            break
        points = farther
    groups = (np.cumsum(final) - 1)[points - count]
    return groups[:count], groups[count:]


def _counted(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their ``times``."""
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(times, first) if len(first) else times


def linked_pairs(ids_a: np.ndarray, group_a: np.ndarray, ids_b: np.ndarray, group_b: np.ndarray, text: np.ndarray, texts: int):
    """Distinct pairs of ids linked in each text, how often each is, and where each text's pairs begin.

    ``text`` gives the text of each group.  Equal ids of a group count together before they are paired.
    """
    keys_a, times_a = _counted(group_a << ID_BITS | ids_a, np.ones(len(ids_a), np.int64))
    keys_b, times_b = _counted(group_b << ID_BITS | ids_b, np.ones(len(ids_b), np.int64))
    mask = (1 << ID_BITS) - 1
    starts_b = np.searchsorted(keys_b >> ID_BITS, np.arange(len(text) + 1))
    owner = keys_a >> ID_BITS
    partners = np.diff(starts_b)[owner]
    found, bounds = [], [0]
    edges = np.searchsorted(text[owner], np.arange(texts + 1))
    links = np.concatenate([[0], np.cumsum(partners)])[edges]
    at = 0
    while at < texts:  # some texts at a time
        stop = max(at + 1, int(np.searchsorted(links, links[at] + LINKS_AT_ONCE, "right")) - 1)
        part = slice(edges[at], edges[stop])
        n = partners[part]
        ends = np.cumsum(n)
        b = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts_b[owner[part]] - (ends - n), n)
        pair = np.repeat(keys_a[part] & mask, n) << ID_BITS | (keys_b[b] & mask)
        times = np.repeat(times_a[part], n) * times_b[b]
        of = np.repeat(text[owner[part]] - at, n)
        keys, times = _counted(of << 2 * ID_BITS | pair, times)
        found.append((keys & ((1 << 2 * ID_BITS) - 1), times))
        bounds += (bounds[-1] + np.cumsum(np.bincount(keys >> 2 * ID_BITS, minlength=stop - at))).tolist()
        at = stop
    return np.concatenate([p for p, _ in found]), np.concatenate([t for _, t in found]), np.array(bounds)


def _lists(values: np.ndarray, starts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values, kind))


def distinct_words(texts: list[bytes], cut: bool = True) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The different words of texts that each begin with a space; which of them all texts consist of, and how many each has.

    Joined in order, the words are the texts.  A word begins at a single space that no white space follows: there
    both tokenizers begin a new token, whatever stands around it.  Without ``cut`` each text is a word.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    space = data == 0x20
    cuts = np.flatnonzero(space[1:-1] & ~space[:-2] & _BEGINS_WORD[data[2:]]) + 1
    # The second tokenizer takes U+2581 for a space.
    cuts = cuts[(cuts < 3) | (data[cuts - 1] != 0x81) | (data[cuts - 2] != 0x96) | (data[cuts - 3] != 0xE2)]
    begins = np.zeros(len(data), bool)
    begins[cuts] = cut
    begins[offsets[:-1]] = True
    starts = np.flatnonzero(begins)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]).dictionary_encode()
    return words.dictionary.to_pylist(), words.indices.to_numpy(), np.diff(np.searchsorted(starts, offsets))


def _places(counts: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Where the items of the chosen lists stand, if lists of these lengths lie one after another."""
    n = counts[chosen]
    ends = np.cumsum(n)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat((np.cumsum(counts) - counts)[chosen] - (ends - n), n)


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of each list's values, for lists of these lengths one after another."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], np.cumsum(counts)])])


def _kept(vocabulary: Vocabulary, lists: list[list[int]], texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids, one text after another, the number of each text's, and whether they spell the text."""
    ids, counts = _flat(lists)
    spelled = vocabulary.spell(ids).tobytes()
    ends = np.concatenate([[0], np.cumsum(vocabulary.sizes(ids))])[np.concatenate([[0], np.cumsum(counts)])].tolist()
    return ids, counts, np.array([spelled[a:b] == t for a, b, t in zip(ends, ends[1:], texts)], bool)


@cache
def _decimals(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The digits of every number of so many bits, right-aligned with room for a mark, and which places are used."""
    numbers = np.arange(1 << bits)[:, None]
    powers = 10 ** np.arange(len(str(1 << bits)) - 1, -1, -1)
    digits = np.append(numbers // powers % 10 + ord("0"), numbers * 0, axis=1).astype(np.uint8)
    return digits, np.append((numbers >= powers) | (powers == 1), numbers >= 0, axis=1)


def _written(ids_a: np.ndarray, group_a: np.ndarray, ids_b: np.ndarray, group_b: np.ndarray, last: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids of all groups as text, such as ``5,8|7;1|2``, and where each group's text ends.

    No ``;`` follows the groups marked in ``last``.
    """
    ends_a, ends_b = (np.cumsum(np.bincount(g, minlength=len(last))) for g in (group_a, group_b))
    # Each group has its ids of the first kind, then those of the second.
    place_a = np.arange(len(ids_a)) + np.concatenate([[0], ends_b])[group_a]
    place_b = np.arange(len(ids_b)) + ends_a[group_b]
    ids, mark = np.zeros(len(ids_a) + len(ids_b), np.int64), np.full(len(ids_a) + len(ids_b), ord(","), np.uint8)
    ids[place_a], ids[place_b] = ids_a, ids_b
    mark[place_a[ends_a - 1]], mark[place_b[ends_b - 1]] = ord("|"), ord(";")
    digits, used = _decimals(int(ids.max(initial=0)).bit_length())
    signs, shown = digits[ids], used[ids]
    signs[:, -1] = mark
    shown[place_b[ends_b - 1][last], -1] = False
    return signs[shown].tobytes(), np.cumsum(shown.sum(1))[place_b[ends_b - 1]]


def _align(pair: TokenizerPair, texts: TextPiece):
    data, offsets = texts.data.tobytes(), texts.offsets.tolist()
    words, of, n_words = distinct_words([b" " + data[a:b] for a, b in zip(offsets, offsets[1:])], pair.by_words)
    sides = [_kept(v, lists, words) for v, lists in zip((pair.bytes_a, pair.bytes_b), pair.encode([w[1:].decode() for w in words]))]
    spelled = sides[0][2] & sides[1][2]
    (ids_a, n_a), (ids_b, n_b) = ((ids[np.repeat(spelled, n)], n * spelled) for ids, n, _ in sides)
    group_a, group_b = group_labels(np.cumsum(pair.bytes_a.sizes(ids_a)), np.cumsum(pair.bytes_b.sizes(ids_b)))
    in_a, in_b = np.bincount(group_a), np.bincount(group_b)
    word = np.repeat(np.arange(len(words)), n_a)[np.cumsum(in_a) - 1]
    groups = np.bincount(word, minlength=len(words))
    written, ends = _written(ids_a, group_a, ids_b, group_b, np.append(word[1:] != word[:-1], True)[: len(word)])
    ends = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(groups)])].tolist()
    written = [written[a:b] for a, b in zip(ends, ends[1:])]

    # From here on all words of the texts, not only different ones.
    whole = (_sums(~spelled[of], n_words) == 0) & (np.diff(texts.offsets) > 0)
    of, n_words = of[np.repeat(whole, n_words)], n_words * whole
    ids_a, ids_b, placed = ids_a[_places(n_a, of)], ids_b[_places(n_b, of)], _places(groups, of)
    in_a, in_b = in_a[placed], in_b[placed]
    n_a, n_b, n_groups = (_sums(n[of], n_words) for n in (n_a, n_b, groups))
    numbers = np.arange(len(placed))
    pairs, times, bounds = linked_pairs(ids_a, np.repeat(numbers, in_a), ids_b, np.repeat(numbers, in_b), np.repeat(np.arange(len(texts)), n_groups), len(texts))
    shown, ends = [written[w] for w in of.tolist()], np.concatenate([[0], np.cumsum(n_words)]).tolist()
    digests = [sha256(b";".join(shown[a:b])).hexdigest() if b > a else "" for a, b in zip(ends, ends[1:])]
    listed = [_lists(ids, np.concatenate([[0], np.cumsum(n)]), pa.int32()) for ids, n in ((ids_a, in_a), (ids_b, in_b))]
    listed = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n_groups)]), pa.int32()), pa.StructArray.from_arrays(listed, ["a", "b"]))
    block = [uuid.uuid4().hex] * len(texts)
    return n_a, n_b, n_groups, _sums(in_a * in_b, n_groups), digests, listed, _lists(pairs, bounds, pa.int64()), _lists(times, bounds, pa.int64()), block


def align_tokens(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """Encode each text with both tokenizers and group the tokens that cover the same bytes.

    ``byte_level`` and ``pieces`` are the contents of the tokenizers' files.  The first encodes a space and the
    text, the second puts the space there itself.  Adds n_a, n_b, n_groups, n_links; ``groups``, the ids of both
    in each group, and ``groups_sha256``, a digest of them written as ``a1,a2|b1;a3|b2``; ``pairs``, the distinct pairs of ids linked by a group, with ``times``; and ``block``, which
    texts encoded together share.  A text that is null or empty, or that a tokenizer doesn't give back byte for
    byte, has no tokens.  One row for each row of ``docs``; own columns with these names give way.
    """
    files = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def align(_: pa.RecordBatch, texts: TextPiece):
        return _align(_tokenizers(*files.value), texts)

    return add_columns(docs, ALIGNED, align, size=BLOCK_BYTES)


def count_links(aligned: DataFrame) -> DataFrame:
    """How many rows hold each pair of ids linked: ``pair``, ``documents``, and ``best`` if no pair of the first id has more."""
    in_blocks = aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("documents"))
    counts = staged(in_blocks.groupBy("pair").agg(F.sum("documents").alias("documents")), "pair-counts")
    first = F.shiftright("pair", ID_BITS).alias("a")
    most = counts.groupBy(first).agg(F.max("documents").alias("most"))
    return counts.withColumn("a", F.shiftright("pair", ID_BITS)).join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def _score(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Add up the counts of the pairs that each document of a block has."""
    order = np.argsort(counts.column("pair").to_numpy())
    known, documents, best = (counts.column(c).to_numpy()[order] for c in ("pair", "documents", "best"))
    pairs, times = (docs.column(c).combine_chunks() for c in ("pairs", "times"))
    starts = np.concatenate([[0], np.cumsum(pairs.value_lengths().to_numpy())])
    at = np.searchsorted(known, pairs.flatten().to_numpy())
    times = times.flatten().to_numpy()
    totals = [np.concatenate([[0], np.cumsum(times * x[at])])[starts] for x in (best, documents)]
    return docs.drop_columns(["block", "pairs", "times"]).append_column("n_best", pa.array(np.diff(totals[0]))).append_column("count_sum", pa.array(np.diff(totals[1])))


def score_links(aligned: DataFrame, carry: list[str]) -> DataFrame:
    """Per document: ``n_best``, its links whose pair is the commonest of its first id, and ``count_sum`` over all.

    ``aligned`` is the written result of ``align_tokens``; ``carry`` names the columns to keep.
    """
    wanted = aligned.select("block", F.explode("pairs").alias("pair")).distinct()
    counts = wanted.join(count_links(aligned), "pair").select(F.col("block").alias("held_by"), "pair", "documents", "best")
    docs = aligned.select(*carry, "block", "pairs", "times")
    schema = StructType([aligned.schema[c] for c in carry] + [StructField("n_best", LongType()), StructField("count_sum", LongType())])
    return docs.groupBy("block").cogroup(counts.groupBy("held_by")).applyInArrow(_score, schema)


def token_links(spark, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the tokens of every document, and measure how common its links are among all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = []
    for name in (BYTE_LEVEL_FILE, PIECE_FILE):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    numbers = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    aligned = staged(align_tokens(docs, *files).drop("text", "groups"), "token-pairs")
    return score_links(aligned, [*numbers, "groups_sha256"]).select(*numbers, "n_best", "count_sum", "groups_sha256")
