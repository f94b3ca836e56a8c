"""Mixing sources to target weights by Poisson replication.

Every document is repeated as often as a Poisson distribution says whose mean is its source's target
rate.  The draw inverts that distribution at a number hashed from the document and a seed, so a rerun
gives the same copies on any cluster.  The copies are then dealt out and ordered by another hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedload.llm.staging import staged

SEED = 17
# Without stated weights, a source's weight is its size to this power: small sources gain, large ones lose.
EXPONENT = 0.7
# A higher mean is drawn as a sum of several draws, each with at most this mean.
MEAN_AT_ONCE = 16.0
# Above this a draw with that mean is less likely than 1e-19.
MOST_AT_ONCE = 64


def uniform(*values: Column) -> Column:
    """A number from 0 to below 1, hashed from the values."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) * F.lit(2.0**-53)


def poisson_steps(mean: Column) -> Column:
    """Chances that a Poisson number of this mean is at most 0, 1, 2, ... ``MOST_AT_ONCE``."""
    first = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("steps"))

    def add(so_far: Column, k: Column) -> Column:
        p = so_far["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(so_far["steps"], F.array(F.element_at(so_far["steps"], -1) + p)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(MOST_AT_ONCE)), first, add)["steps"]


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, exponent: float = EXPONENT, epochs: float = 1.0) -> DataFrame:
    """For each source its mean number of copies: columns source, rate.

    ``weights`` (source, weight) states what share of the output each source should have; sources it
    doesn't name get none.  The output is expected to be ``epochs`` times as large as the input, measured
    in characters plus one for each document.  A null source is a source of its own.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(exponent)))
    else:
        wanted = weights.groupBy(F.col("source").alias("named")).agg(F.sum("weight").alias("weight"))
        weighted = sizes.join(wanted, F.col("source").eqNullSafe(F.col("named"))).where("weight > 0").drop("named")
    weighted = staged(weighted, "source-sizes")
    total = weighted.agg(F.sum("weight").alias("weight")).first()["weight"] or 1.0
    everything = sizes.agg(F.sum("size")).first()[0] if weights is not None else weighted.agg(F.sum("size")).first()[0]
    return weighted.select("source", (F.col("weight") / total * float(everything or 0) * epochs / F.col("size")).alias("rate"))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = SEED) -> DataFrame:
    """Copies of the documents in random order, each with its number ``copy`` from 1.

    Documents are drawn independently; equal rows get equal numbers of copies.  An own column ``copy``
    gives way.  The table of rates is broadcast only if it is small enough for the session's threshold.
    """
    draws = F.ceil(F.col("rate") / MEAN_AT_ONCE).cast("int")
    steps = staged(rates.where("rate > 0").select(F.col("source").alias("_source"), draws.alias("_draws"), poisson_steps(F.col("rate") / draws).alias("_steps")), "source-rates")
    columns = [c for c in docs.columns if c.lower() != "copy"]

    def add(count: Column, k: Column) -> Column:
        at = uniform(F.col("_row"), k)
        return count + F.size(F.filter("_steps", lambda step: step <= at))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("_draws")), F.lit(0), add)
    drawn = (
        docs.select(*columns, F.xxhash64(F.lit(seed), "doc_id", "text").alias("_row"))
        .join(steps, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_copies", copies)
        .where("_copies > 0")
        .select(*columns, "_row", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"))
        .withColumn("_place", F.xxhash64(F.lit(seed + 1), "_row", "copy"))
    )
    return drawn.repartition("_place").sortWithinPartitions("_place").select(*columns, "copy")


def mixed_documents(spark, sf_dir: str) -> DataFrame:
    """The documents resampled so that large sources take less of the whole, in random order."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix_sources(docs, repetition_rates(docs))
