"""Sharding: documents in contiguous shards of nearly equal bytes, equal texts never parted.

Texts stand in the order of their hash.  The largest shard is made as small as this order allows:
a binary search finds the least capacity with which a greedy pass fills all shards.  The search runs
over sums of hash ranges, and only the ranges in which a cut may fall are split further, down to
single texts.  So the driver sees a bounded number of sums, and the result is that of a search over
every single text.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedload.llm.staging import staged

SHARDS = 16
# Bits of the hash by which ranges are told apart, first and in each further step.
KEY_BITS, FIRST_BITS, MORE_BITS = 63, 16, 10


class Ranges:
    """Ranges of hashes in order, with their total sizes; a range is whole if it holds one text."""

    def __init__(self, low: np.ndarray, high: np.ndarray, size: np.ndarray):
        order = np.argsort(low)
        self.low, self.high, self.size = low[order], high[order], size[order]
        self.whole = self.low == self.high
        self.ends = np.concatenate([[0], np.cumsum(self.size)])

    def fill(self, capacity: int, shards: int, parting: bool) -> np.ndarray:
        """Where the shards end if each takes as much as it may; ``parting`` lets it cut ranges that aren't whole."""
        at, ends = 0, []
        for _ in range(shards):
            k = int(np.searchsorted(self.ends, at + capacity, "right")) - 1
            inside = parting and k < len(self.size) and not self.whole[k]
            at = at + capacity if inside else int(self.ends[k])
            ends.append(at)
        return np.array(ends)

    def least_capacity(self, shards: int, parting: bool) -> int:
        low, high = 0, int(self.ends[-1])
        while low < high:
            middle = (low + high) // 2
            if self.fill(middle, shards, parting)[-1] >= self.ends[-1]:
                high = middle
            else:
                low = middle + 1
        return low

    def open_ranges(self, shards: int) -> np.ndarray:
        """Ranges that must be split before the cuts are certain."""
        first = self.fill(self.least_capacity(shards, True), shards, False)
        last = self.fill(self.least_capacity(shards, False), shards, True)
        touched = np.zeros(len(self.size), bool)
        for a, b in zip(first, last):
            touched[np.searchsorted(self.ends, a, "right") - 1 : np.searchsorted(self.ends, b, "right")] = True
        return np.flatnonzero(touched & ~self.whole)


def _sums(sizes: DataFrame, bits: int) -> list[np.ndarray]:
    table = sizes.groupBy(F.shiftright("key", KEY_BITS - bits)).agg(F.min("key"), F.max("key"), F.sum("size")).toArrow()
    return [table.column(k).to_numpy() for k in (1, 2, 3)]


def shard_starts(sizes: DataFrame, shards: int) -> list[int]:
    """The first ``key`` of every shard but the first, for rows of ``key`` (63 bits) and ``size``."""
    bits = FIRST_BITS
    ranges = Ranges(*_sums(sizes, bits))
    while len(split := ranges.open_ranges(shards)):
        within = F.shiftright("key", KEY_BITS - bits).isin((ranges.low[split] >> (KEY_BITS - bits)).tolist())
        bits = min(bits + MORE_BITS, KEY_BITS)
        finer = _sums(sizes.where(within), bits)
        kept = np.ones(len(ranges.size), bool)
        kept[split] = False
        ranges = Ranges(*(np.concatenate([x[kept], y]) for x, y in zip((ranges.low, ranges.high, ranges.size), finer)))
    ends = ranges.fill(ranges.least_capacity(shards, False), shards, False)
    cuts = np.unique(np.searchsorted(ranges.ends, ends))
    return ranges.low[cuts[cuts < len(ranges.low)]].tolist()


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Give every document its ``shard`` and its ``slot`` there, counted from 0 without gaps.

    Returns doc_id, size (bytes of the text plus 1), text_crc32, law, shard, slot and grown_shard, which is
    null, since this law keeps sizes even instead of places fixed.  A null text counts as empty.  One text
    larger than an even share makes its shard that large; some shards may then stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    sizes = staged(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(text), 64 - KEY_BITS).alias("key"),
        ),
        "text-sizes",
    )
    starts = shard_starts(sizes, shards)
    shard = sum((F.when(F.col("key") >= s, 1).otherwise(0) for s in starts), F.lit(0))

    # Rows are numbered by range partition, so that no shard or text has to fit in one task.
    index = F.monotonically_increasing_id()
    ordered = sizes.withColumn("shard", shard).repartitionByRange("shard", "key", "doc_id").sortWithinPartitions("shard", "key", "doc_id")
    placed = staged(ordered.withColumn("part", F.shiftright(index, 33)).withColumn("at", index.bitwiseAND((1 << 33) - 1)), "text-order")
    parts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    offsets = parts.select("shard", "part", (before - F.col("first")).alias("offset"))
    # One row for each partition and shard that meet.
    return placed.join(F.broadcast(offsets), ["shard", "part"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("at") + F.col("offset")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark, sf_dir: str) -> DataFrame:
    """All documents in sixteen shards of nearly equal bytes."""
    return shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
