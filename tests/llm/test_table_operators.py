"""Near-duplicates, sharding, mixing, vector search and revisits against plain versions on small rows."""

import math
import random
import re
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedload.llm import near_duplicates, revisits, sharding, source_mixing, vector_search
from feedload.llm.components import connected_components
from tests.llm.rows import documents, no_documents, odd_documents, sentence


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def groups(links, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def near_copies(generator, copies, words=120):
    base = sentence(generator, words).split()
    for _ in range(copies):
        own = list(base)
        for _ in range(generator.randrange(4)):
            own[generator.randrange(words)] = f"new{generator.randrange(10**6)}"
        yield " ".join(own)


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 4000])
def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    generator = random.Random(4)
    texts = [t for copies in (60, 7, 2, 2, 1) for t in near_copies(generator, copies)] + [sentence(generator, 30) for _ in range(20)]
    docs = documents(spark, texts).unionByName(odd_documents(spark).withColumn("doc_id", F.col("doc_id") + 1000))
    sets = {r["doc_id"]: shingles(r["text"]) for r in docs.collect() if r["doc_id"] is not None}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = groups(links, sets)
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        if row["doc_id"] is not None:
            assert (row["n_shingles"], row["component_id"]) == (len(sets[row["doc_id"]]), expected[row["doc_id"]])
        assert row["kept"] == (row["doc_id"] == row["component_id"])
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert Counter(r["doc_id"] for r in left.where("doc_id IS NOT NULL").collect()) == Counter(set(expected.values()))


def test_the_similarity_decides_what_is_linked(spark):
    words = [f"w{k}" for k in range(120)]
    # Two changed words alter 10 of 116 shingles: 106 of 126 are in common, 84 %.
    docs = documents(spark, [" ".join(words), " ".join("new" if k in (30, 80) else w for k, w in enumerate(words))]).where("doc_id IS NOT NULL")
    assert near_duplicates.drop_near_duplicates(docs, 80).count() == 1
    assert near_duplicates.drop_near_duplicates(docs, 85).count() == 2


@pytest.mark.parametrize("similarity", [50, 80, 85, 99])
def test_similar_pairs_hardly_ever_miss_every_band(similarity):
    missed = (1 - (similarity / 100) ** near_duplicates.BAND_VALUES) ** near_duplicates.band_count(similarity)
    assert missed <= 1 / 120_000


def test_no_documents_no_groups(spark):
    assert near_duplicates.near_duplicate_groups(no_documents(spark)).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(200 + k, 200 + (k + 1) % 9) for k in range(9)] + [(5, 5), (None, 3)]
    found = {r["a"]: r["b"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = groups([x for x in links if None not in x], {n for x in links for n in x if n is not None})
    assert found == {n: r for n, r in expected.items() if n != r}


def test_shards_are_as_even_as_the_order_allows(spark):
    generator = random.Random(8)
    docs = documents(spark, [sentence(generator, generator.randrange(60)) for _ in range(400)] + ["same text"] * 50).unionByName(odd_documents(spark))
    rows = sharding.shard_documents(docs, 7).collect()
    assert len(rows) == docs.count()
    used = Counter()
    for shard in {r["shard"] for r in rows}:
        own = [r for r in rows if r["shard"] == shard]
        used[shard] = sum(r["size"] for r in own)
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
    assert max(Counter(c for c, _ in {(r["text_crc32"], r["shard"]) for r in rows}).values()) == 1
    text = F.coalesce("text", F.lit(""))
    sizes = [r[1] for r in docs.groupBy(F.shiftrightunsigned(F.xxhash64(text), 1).alias("k")).agg(F.sum(F.octet_length(text) + 1)).orderBy("k").collect()]

    def shards_needed(capacity):
        count, room = 1, capacity
        for s in sizes:
            if s > room:
                count, room = count + 1, capacity
            room -= s
        return count

    best = max(used.values())
    assert shards_needed(best) <= 7 and (best == max(sizes) or shards_needed(best - 1) > 7)
    assert sharding.shard_documents(no_documents(spark)).count() == 0


def test_mixing_reaches_the_weights(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.when(F.col("id") % 3 > 0, "big").otherwise(F.when(F.col("id") % 2 == 0, "small")).alias("source"))
    weights = spark.createDataFrame([("big", 1.0), (None, 3.0)], "source string, weight double")
    rates = {r["source"]: r["rate"] for r in source_mixing.repetition_rates(docs, weights).collect()}
    assert rates == pytest.approx({"big": 0.25 * 6000 / 4000, None: 0.75 * 6000 / 1000})
    mixed = source_mixing.mix_sources(docs, source_mixing.repetition_rates(docs, weights))
    counts = Counter(r["source"] for r in mixed.collect())
    assert abs(counts["big"] - 1500) < 5 * math.sqrt(1500) and abs(counts[None] - 4500) < 5 * math.sqrt(4500) and not counts["small"]
    again = source_mixing.mix_sources(docs.repartition(5), source_mixing.repetition_rates(docs, weights))
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, mixed.collect()))


@pytest.mark.parametrize("rate", [0.3, 2.0, 40.0])
def test_copies_follow_a_poisson_distribution(spark, rate):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text"), F.lit("s").alias("source"))
    rates = spark.createDataFrame([("s", rate)], "source string, rate double")
    counts = np.zeros(4000)
    for row in source_mixing.mix_sources(docs, rates).groupBy("doc_id").count().collect():
        counts[row["doc_id"]] = row["count"]
    assert abs(counts.mean() - rate) < 5 * math.sqrt(rate / 4000)
    assert 0.85 < counts.var() / rate < 1.15


def test_mixing_bears_odd_rows(spark):
    docs = odd_documents(spark)
    mixed = source_mixing.mix_sources(docs, source_mixing.repetition_rates(docs))
    assert set(mixed.columns) == set(docs.columns) and dict(mixed.dtypes)["copy"] == "int"
    assert mixed.count() > 0
    assert source_mixing.mix_sources(no_documents(spark), source_mixing.repetition_rates(no_documents(spark))).count() == 0


def test_neighbours_are_nearly_all_found(spark):
    generator = np.random.default_rng(2)
    points = generator.normal(size=(30, 16))[generator.integers(0, 30, 1500)] + generator.normal(size=(1500, 16)) * 0.3
    points[700:900] = points[700]
    rows = [(k, p) for k, p in enumerate(points.tolist())]
    odd = [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] + [1.0] * 15), (5300, [None] + [1.0] * 15), (5400, [1.0] * 3), (None, [1.0] * 16)]
    vectors = vector_search.usable(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    found = vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).collect()
    hits = 0
    for query in range(0, 1500, 100):
        distance = np.sqrt(((points - points[query]) ** 2).sum(1))
        distance[query] = np.inf
        best = np.lexsort([np.arange(1500), distance])[:10]
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert [r["score"] for r in own] == pytest.approx([distance[r["vec_id"]] for r in own])
        hits += len({r["vec_id"] for r in own} & set(best.tolist()))
    assert hits >= 0.9 * 150 and {r["query_id"] for r in found} == set(range(0, 1500, 100))


def test_a_query_with_few_candidates_gets_them_all(spark):
    vectors = vector_search.usable(spark.createDataFrame([(k, [float(k + 1), 1.0]) for k in range(4)], "vec_id long, embedding array<double>"))
    found = vector_search.nearest_neighbours(vectors, vectors.where("vec_id = 0")).collect()
    assert [(r["rank"], r["vec_id"]) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 1), (2, 2), (3, 3)]
    assert vector_search.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


START = datetime(2025, 6, 1)


def captures(spark, rows):
    """Rows of (record_id, url, hours, status, headers, body); invented crawl records."""
    return spark.createDataFrame(
        [(i, u, None if h is None else START + timedelta(hours=h), s, m, b, "own") for i, u, h, s, m, b in rows],
        "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, body string, outcome string",
    )


def test_revisits_take_the_latest_earlier_content(spark):
    generator = random.Random(9)
    rows = [(k, f"http://h{generator.randrange(3)}.org/", generator.randrange(40), generator.choice([200, 304, 304]), None, "x") for k in range(300)]
    found = {r["record_id"]: r["original_id"] for r in revisits.resolve_revisits(captures(spark, rows)).collect()}
    for k, url, hour, status, _, _ in rows:
        if status == 304:
            earlier = [(h, i) for i, u, h, s, _, _ in rows if s == 200 and u == url and h < hour]
            assert found.pop(k) == (max(earlier)[1] if earlier else None)
    assert not found


def test_validators_and_headers(spark):
    page = {"ETag": 'W/"1"', "Content-Type": "text/html", "Date": "then"}
    rows = [
        (1, "https://WWW.a.org:443/p/?utm_source=x#top", 0, 200, page, "body"),
        (2, "http://a.org/p", 1, 304, {"etag": '"1"', "date": "now", "Server": "s"}, None),
        (3, "http://a.org/p", 2, 304, {"etag": '"2"'}, None),
        (4, "http://a.org/p", 3, 304, None, None),
        (5, None, 3, 304, None, None),
        (6, "http://a.org/p", None, 304, None, None),
        (7, "http://a.org/q?b=1&ref=z", 3, 304, None, None),
    ]
    found = {r["record_id"]: r for r in revisits.resolve_revisits(captures(spark, rows)).collect()}
    assert {k: r["outcome"] for k, r in found.items()} == {2: "match", 3: "mismatch", 4: "unchecked", 5: "no_original", 6: "no_original", 7: "no_original"}
    assert found[2]["headers"] == {"etag": '"1"', "content-type": "text/html", "date": "now"}
    assert found[2]["body"] == "body" and found[3]["body"] is None
    assert revisits.resolve_revisits(captures(spark, [])).count() == 0


def test_repeated_captures_do_not_multiply(spark):
    rows = [(1, "http://a.org/", 0, 200, {"etag": "1"}, "body"), (2, "http://a.org/", 1, 304, {"etag": "1"}, None)] * 2
    rows += [(1, "http://a.org/", 5, 200, {"etag": "1"}, "later"), (None, None, None, 304, None, None), (None, None, None, None, None, None)]
    found = [(r["record_id"], r["outcome"], r["body"]) for r in revisits.resolve_revisits(captures(spark, rows)).orderBy("record_id").collect()]
    assert found == [(None, "no_original", None), (2, "match", "body"), (2, "match", "body")]


def plain_poisson(mean, u):
    """The least count whose cumulated chance exceeds u."""
    count, p = 0, math.exp(-mean)
    total = p
    while u >= total and count < 64:
        count += 1
        p *= mean / count
        total += p
    return count


def test_copies_equal_the_inverted_distribution_row_by_row(spark):
    docs = spark.range(800).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.concat(F.lit("s"), F.col("id") % 4).alias("source"))
    rates = {"s0": 0.3, "s1": 2.5, "s2": 40.0}
    table = spark.createDataFrame(list(rates.items()), "source string, rate double")
    copies = Counter(r["doc_id"] for r in source_mixing.mix_sources(docs, table, seed=3).collect())
    draws = [source_mixing.uniform(F.xxhash64(F.lit(3), "doc_id", "text"), F.lit(k)) for k in (1, 2, 3)]
    for doc_id, source, *u in docs.select("doc_id", "source", *draws).collect():
        times = math.ceil(rates.get(source, 0) / source_mixing.MEAN_AT_ONCE)
        assert copies[doc_id] == sum(plain_poisson(rates[source] / times, x) for x in u[:times])
