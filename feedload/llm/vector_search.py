"""Approximate nearest neighbours by multiprobe p-stable hashing, with exact distances at the end.

A hash table sends a vector to a bucket by a few random projections, each cut into steps of one width.
A query also visits neighbouring buckets, those first that its neighbours most likely fell into.  What the
tables' buckets hold is compared with the query by exact distance.  A sample tells how wide the steps
should be and how many buckets to visit for the wanted recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedload.llm.staging import staged

NEIGHBOURS = 10
TABLES, PROJECTIONS = 4, 5
# Vectors that the index is fitted on, at most, and the share of true neighbours to be found among them.
SAMPLE_ROWS, SAMPLE_QUERIES, RECALL = 4000, 200, 0.95
# Step widths tried, as multiples of the spread of a projection.
WIDTHS = (0.7, 1.0, 1.5, 2.5)
# A bucket is compared in blocks of so many vectors and queries.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 1000

_SHIFTS = np.array(list(product((-1, 0, 1), repeat=PROJECTIONS)))
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(1, PROJECTIONS + 1)], np.uint64)


@dataclass
class Hashing:
    """Projections and offsets of all tables; ``visits`` buckets are probed in each."""

    projections: np.ndarray  # table, dimension, projection
    offsets: np.ndarray
    width: float
    visits: int

    def _places(self, vectors: np.ndarray, table: int) -> np.ndarray:
        return (vectors @ self.projections[table]) / self.width + self.offsets[table]

    def _key(self, steps: np.ndarray, table: int) -> np.ndarray:
        return ((steps.astype(np.int64).view(np.uint64) * _FACTORS).sum(-1) * np.uint64(TABLES) + np.uint64(table)).view(np.int64)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """One bucket in each table for every vector."""
        return np.stack([self._key(np.floor(self._places(vectors, t)), t) for t in range(len(self.projections))], 1)

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """The buckets to visit for every vector, in each table the most promising first.

        A neighbour's projection differs by a normal amount, so a step across a near border is likelier;
        the chance of a combination falls with the sum of the squared distances to the borders crossed.
        """
        out = []
        for t in range(len(self.projections)):
            place = self._places(vectors, t)
            step = np.floor(place)
            inside = place - step
            cost = np.stack([inside**2, np.zeros_like(inside), (1 - inside) ** 2], -1)
            total = sum(cost[:, m, _SHIFTS[:, m] + 1] for m in range(PROJECTIONS))
            best = np.argsort(total, 1, kind="stable")[:, : self.visits]
            out.append(self._key(step[:, None, :] + _SHIFTS[best], t))
        return np.concatenate(out, 1)


def one_bucket(dimensions: int) -> Hashing:
    """Hashing that sends everything to one bucket: an exact search."""
    return Hashing(np.zeros((1, dimensions, PROJECTIONS)), np.full((1, PROJECTIONS), 0.5), 1.0, 1)


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows with an id and a vector that isn't null or zero and holds no null, infinite or undefined number."""
    x = F.col(column).cast("array<double>")
    finite = F.forall(x, lambda v: F.coalesce((v > float("-inf")) & (v < float("inf")), F.lit(False)))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(x, lambda v: v != 0)).select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("vector"))


def fit_hashing(vectors: DataFrame, recall: float = RECALL, seed: int = 11) -> Hashing:
    """Choose width and visits on a sample: the fewest comparisons that find ``recall`` of the true neighbours.

    In the whole table neighbours are nearer than in the sample, so they are found more often.  Vectors
    without any structure need visits to most buckets.
    """
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow().column("vector").to_pylist()
    if not sample:
        return one_bucket(0)
    points = np.array(sample)
    count, dimensions = points.shape
    generator = np.random.default_rng(seed)
    projections = generator.normal(size=(TABLES, dimensions, PROJECTIONS))
    offsets = generator.uniform(size=(TABLES, PROJECTIONS))
    scale = float((points @ projections[0]).std()) or 1.0

    queries = points[:SAMPLE_QUERIES]
    distances = (points**2).sum(1) - 2 * queries @ points.T
    distances[np.arange(len(queries)), np.arange(len(queries))] = np.inf
    true = np.argsort(distances, 1, kind="stable")[:, : min(NEIGHBOURS, count - 1)]
    best, least = Hashing(projections, offsets, WIDTHS[-1] * scale, len(_SHIFTS)), 1.0
    for width in WIDTHS:
        hashing = Hashing(projections, offsets, width * scale, len(_SHIFTS))
        own, probes = hashing.buckets(points), hashing.probes(queries).reshape(len(queries), TABLES, -1)
        # The visit at which each table first reaches each point.
        reached = np.full((len(queries), count), len(_SHIFTS))
        for i, t in product(range(len(queries)), range(TABLES)):
            order = np.argsort(probes[i, t])
            at = np.minimum(np.searchsorted(probes[i, t], own[:, t], sorter=order), len(order) - 1)
            hit = probes[i, t][order[at]] == own[:, t]
            reached[i] = np.minimum(reached[i], np.where(hit, order[at], len(_SHIFTS)))
        for visits in (1, 2, 3, 5, 8, 12, 20, 32, 50, 80):
            seen = reached < visits
            if true.size and np.take_along_axis(seen, true, 1).mean() >= recall:
                if seen.mean() < least:
                    best, least = replace(hashing, visits=visits), seen.mean()
                break
    return best


def _hashed(vectors: DataFrame, compute, name: str) -> DataFrame:
    """Rows of name, bucket and vector, one for each bucket that ``compute`` gives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = batch.column("vector").flatten().to_numpy().reshape(len(batch), -1)
                made = compute(points)
                starts = pa.array(np.arange(len(batch) + 1) * made.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(starts, made.ravel())], names=["vec_id", "vector", "buckets"])

    hashed = vectors.select("vec_id", "vector").mapInArrow(run, "vec_id long, vector array<double>, buckets array<long>")
    return hashed.select(F.col("vec_id").alias(name), "vector", F.explode(F.array_distinct("buckets")).alias("bucket"))


def _compare(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` vectors of a block nearest to each query, by exact distance, ties to smaller ids."""
    ids, wanted = vectors.column("vec_id").to_numpy(), queries.column("query_id").to_numpy()
    found = []
    if len(ids) and len(wanted):
        matrix = lambda t: t.column("vector").combine_chunks().flatten().to_numpy().reshape(len(t), -1)
        points = matrix(vectors)
        for query, at in zip(wanted, matrix(queries)):
            distance = np.sqrt(((points - at) ** 2).sum(1))
            distance[ids == query] = np.inf
            near = np.flatnonzero(distance <= np.partition(distance, min(k, len(ids)) - 1)[min(k, len(ids)) - 1])
            near = near[np.lexsort([ids[near], distance[near]])][:k]
            near = near[distance[near] < np.inf]
            found.append((np.full(len(near), query), ids[near], distance[near]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0)] * 3
    return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "vec_id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()))})


def _search(vectors: DataFrame, queries: DataFrame, hashing: Hashing, k: int) -> DataFrame:
    shared = vectors.sparkSession.sparkContext.broadcast(hashing)
    entries = _hashed(vectors, lambda x: shared.value.buckets(x), "vec_id")
    probes = _hashed(queries, lambda x: shared.value.probes(x), "query_id")
    blocks = lambda rows, size, name: rows.groupBy("bucket").agg(F.ceil(F.count("*") / size).cast("int").alias(name))
    # A bucket with very many vectors or queries is dealt out in blocks, each pair of blocks a group.
    plan = blocks(entries, BLOCK_VECTORS, "v").join(blocks(probes, BLOCK_QUERIES, "q"), "bucket")

    def dealt(rows: DataFrame, name: str, own: str, other: str) -> DataFrame:
        placed = rows.join(plan, "bucket").withColumn(f"{own}_block", F.pmod(F.xxhash64(name), F.col(own)).cast("int"))
        return placed.select(name, "vector", "bucket", f"{own}_block", F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_block"))

    group = ["bucket", "v_block", "q_block"]
    pairs = dealt(entries, "vec_id", "v", "q").groupBy(*group).cogroup(dealt(probes, "query_id", "q", "v").groupBy(*group))
    near = pairs.applyInArrow(lambda a, b: _compare(a, b, k), "query_id long, vec_id long, score double")
    best = near.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, hashing: Hashing | None = None, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank from 1, vec_id and score, the Euclidean distance.

    Both tables have vec_id and vector, as ``usable`` gives them; a query's own id is no candidate.  Ties go
    to smaller ids.  Vectors of another length than most take no part.  Queries for which the buckets hold too
    few vectors are compared with all of them.
    """
    length = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    fits = F.size("vector") == (length["length"] if length else 0)
    vectors, queries = vectors.where(fits), queries.where(fits)
    # Of equal vectors only the smallest ids can be among the nearest, one more than k as a query skips itself.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = vectors.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy")
    hashing = hashing or fit_hashing(vectors)
    found = _search(distinct, queries, hashing, k)
    found = staged(found, "neighbours")
    enough = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = queries.join(enough, "vec_id", "left_anti")
    if short.isEmpty():
        return found
    return found.join(enough.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(
        _search(distinct, short, one_bucket(length["length"]), k)
    )


def embedding_neighbours(spark, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    vectors = usable(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
