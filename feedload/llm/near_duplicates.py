"""Near-duplicate documents: groups linked by a high share of common word shingles.

1. Each text becomes the set of its runs of five words, and that set a SuperMinHash signature.
2. Documents with equal sets count as one from here on.
3. Documents that agree in a band of their signatures fall into one cluster.
4. Within each cluster the full sets are compared, and union-find joins what is similar enough.

Large clusters are compared in blocks, so no task holds a whole one.  Tasks pass on one link for each
document at most, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from feedload.llm.components import connected_components
from feedload.llm.staging import staged
from feedload.llm.text_arrays import TextPiece, add_columns, keyed, mix, pieces

SHINGLE_WORDS = 5
# Sets are linked from this percentage of common shingles on, unless another is given.
SIMILARITY = 85
# There are enough bands of this many values that a pair just similar enough shares none once in 120,000 times.
BAND_VALUES, MISSED = 5, 1 / 120_000
# A block of a cluster holds about this many shingles; each document counts as some more.
BLOCK_SHINGLES, DOCUMENT_WEIGHT = 400_000, 250
# Shingles in more documents than this are compared by matrix product, others pair by pair.
FEW_DOCUMENTS = 24

SETS = StructType([StructField(c, LongType()) for c in ("n_shingles", "set_a", "set_b")] + [StructField("bands", ArrayType(LongType()))])
_HASH = np.uint64((1 << 52) - 1)


def band_count(similarity: int) -> int:
    """Bands that a signature needs for pairs with this percentage of common shingles: 20 for 85, 30 for 80."""
    if not 50 <= similarity < 100:
        raise ValueError(f"similarity must be a percentage from 50 to 99, not {similarity}")
    return math.ceil(math.log(MISSED) / math.log1p(-((similarity / 100) ** BAND_VALUES)))


def shingle_sets(texts: TextPiece) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts as 52-bit hashes, and the number of the text of each, in order.

    A text with fewer words than a shingle has its whole sequence of words as its only one.
    """
    hashes, owner = texts.runs(SHINGLE_WORDS)
    counts = np.diff(texts.first_word)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    total = counts[short].astype(np.uint64)
    for k in range(SHINGLE_WORDS - 1):
        here = k < counts[short]
        word = texts.word_hashes[np.where(here, texts.first_word[short] + k, 0)] if len(short) else total
        total = np.where(here, mix(total + word), total)
    keys = np.unique(keyed(np.concatenate([hashes, total]), np.concatenate([owner, short])))
    return keys & _HASH, (keys >> np.uint64(52)).astype(np.int64)


def super_minhash(elements: np.ndarray, owner: np.ndarray, sets: int, size: int) -> np.ndarray:
    """SuperMinHash signatures, one row of ``size`` values for each set.

    Every element walks the places of the signature in an order of its own, a random permutation made step
    by step; its value grows with each step.  Once all places of a set are taken, later steps can't lower
    them, so large sets need few steps.
    """
    signature = np.full(sets * size, np.iinfo(np.uint64).max)
    swapped: list[np.ndarray] = []  # what the earlier steps exchanged: the place, and what was put there
    put: list[np.ndarray] = []

    def at(place: np.ndarray) -> np.ndarray:
        value = place
        for s, p in zip(swapped, put):
            value = np.where(s == place, p, value)
        return value

    for step in range(size):
        if not len(elements):
            break
        random = mix(elements + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        other = step + ((random & np.uint64(0xFFFFFFFF)) % np.uint64(size - step)).astype(np.int64)
        own, taken = at(np.full(len(elements), step)), at(other)
        np.minimum.at(signature, owner * size + taken, (np.uint64(step) << np.uint64(32)) | (random >> np.uint64(32)))
        full = (signature.reshape(sets, size) < np.uint64(step + 1) << np.uint64(32)).all(1)
        going = ~full[owner]
        swapped, put = [s[going] for s in [*swapped, other]], [p[going] for p in [*put, own]]
        elements, owner = elements[going], owner[going]
    return signature.reshape(sets, size)


def _describe(texts: TextPiece, band_total: int):
    elements, owner = shingle_sets(texts)
    counts = np.bincount(owner, minlength=len(texts))
    ends = np.cumsum(counts)
    sums = []
    for salt in (1, 2):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(elements * np.uint64(2) + np.uint64(salt)))])
        sums.append((total[ends] - total[ends - counts]).view(np.int64))
    values = super_minhash(elements, owner, len(texts), band_total * BAND_VALUES).reshape(len(texts), band_total, BAND_VALUES)
    bands = np.broadcast_to(np.arange(band_total, dtype=np.uint64), (len(texts), band_total))
    for k in range(BAND_VALUES):
        bands = mix(bands + values[:, :, k])
    starts = np.concatenate([[0], np.cumsum(np.where(counts > 0, band_total, 0))])
    return counts, *sums, pa.ListArray.from_arrays(pa.array(starts, pa.int32()), bands[counts > 0].ravel().view(np.int64))


def join_links(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """Union-find over all links at once: the smallest member of the group of each of ``count`` items."""
    parent = np.arange(count)
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return parent
        np.minimum.at(parent, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (parent[parent] != parent).any():
            parent = parent[parent]


def similar_groups(elements: np.ndarray, owner: np.ndarray, count: int, similarity: int) -> np.ndarray:
    """Join the sets that share ``similarity`` percent of their union: for each set, the first of its group."""
    sizes = np.bincount(owner, minlength=count)
    order = np.argsort(elements, kind="stable")
    elements, owner = elements[order], owner[order]
    starts = np.flatnonzero(np.append(True, elements[1:] != elements[:-1]))
    spread = np.diff(np.append(starts, len(elements)))
    common = np.zeros((count, count), np.float32)
    for n in np.unique(spread[(spread > 1) & (spread <= FEW_DOCUMENTS)]):
        holders = owner[starts[spread == n][:, None] + np.arange(n)]
        for i in range(n):
            for j in range(i + 1, n):
                np.add.at(common.reshape(-1), holders[:, i] * count + holders[:, j], 1)
    wide = np.flatnonzero(spread > FEW_DOCUMENTS)
    for part in np.array_split(wide, max(1, len(wide) * count // 4_000_000)) if len(wide) else []:
        held = np.zeros((count, len(part)), np.float32)
        column = np.repeat(np.arange(len(part)), spread[part])
        held[owner[np.arange(len(column)) + np.repeat(starts[part] - (np.cumsum(spread[part]) - spread[part]), spread[part])], column] = 1
        common += np.triu(held @ held.T, 1)
    a, b = np.nonzero(common)
    shared = common[a, b].astype(np.int64)
    linked = 100 * shared >= similarity * (sizes[a] + sizes[b] - shared)
    return join_links(a[linked], b[linked], count)


def _link_cluster(table: pa.Table, similarity: int) -> pa.Table:
    """Links within one block or pair of blocks: each document to the smallest of its group."""
    table = table.sort_by("rep")
    # The texts are cut into pieces of bounded size; their shingles are then numbered as one list.
    elements, owner, done = [], [], 0
    for batch in table.combine_chunks().to_batches():
        for rows, texts in pieces(batch, lower=True):
            own, text = shingle_sets(texts)
            elements.append(own)
            owner.append(text + done)
            done += len(rows)
    first = similar_groups(np.concatenate(elements), np.concatenate(owner), done, similarity)
    reps = table.column("rep").to_numpy()
    moved = first != np.arange(done)
    return pa.table({"a": pa.array(reps[moved], pa.int64()), "b": pa.array(reps[first[moved]], pa.int64())})


def near_duplicate_groups(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Group the documents: doc_id, n_shingles, component_id (the smallest doc_id of the group) and kept.

    Documents are linked if they have ``similarity`` percent of their shingles in common.  ``kept`` marks the document that stands for its group.  Letters A to Z count as lower case.  A null text
    or one without words has no shingles and is linked with nothing.  One row for each row of ``docs``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    bands = band_count(similarity)
    sets = staged(add_columns(docs, SETS, lambda _, texts: _describe(texts, bands), carry=["doc_id"], lower=True), "shingle-sets")
    key = ["n_shingles", "set_a", "set_b"]
    reps = staged(sets.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*key).agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands")), "distinct-sets")

    places = reps.select("rep", F.explode("bands").alias("band"))
    shared = places.groupBy("band").agg(F.min("rep").alias("least"), F.count("*").alias("n")).where("n > 1").select("band", "least")
    clusters = connected_components(places.join(shared, "band").select(F.col("rep").alias("a"), F.col("least").alias("b")))
    members = clusters.select(F.col("a").alias("rep"), F.col("b").alias("cluster")).unionByName(clusters.select(F.col("b").alias("rep"), F.col("b").alias("cluster")).distinct())
    members = members.join(reps.select("rep", "n_shingles"), "rep")
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum(F.col("n_shingles") + DOCUMENT_WEIGHT) / BLOCK_SHINGLES).cast("int").alias("blocks"))
    dealt = (
        members.join(blocks, "cluster")
        .withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
        .select("rep", "cluster", "block", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
        .select("rep", "cluster", F.least("block", "other").alias("block"), F.greatest("block", "other").alias("other"))
    )
    texts = docs.dropDuplicates(["doc_id"]) if docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").limit(1).count() else docs
    links = (
        texts.join(dealt, texts["doc_id"] == dealt["rep"])
        .select("rep", "cluster", "block", "other", "text")
        .groupBy("cluster", "block", "other")
        .applyInArrow(lambda table: _link_cluster(table, similarity), "a long, b long")
    )
    groups = connected_components(links)
    found = reps.join(groups.withColumnRenamed("a", "rep"), "rep", "left").select(*key, F.coalesce("b", "rep").alias("component_id"))
    return sets.join(found, key, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("component_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """One document of each group, with all its columns; rows that share a ``doc_id`` count as one."""
    kept = near_duplicate_groups(docs, similarity).where("kept").select("doc_id").distinct()
    with_id = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return with_id.unionByName(docs.where("doc_id IS NULL")).select(*docs.columns)


def near_duplicates(spark, sf_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
