"""Resolving "not modified" captures of a web crawl to the page content that they stand for.

A crawler that meets an unchanged page stores only the server's 304 answer.  Its content is that of the
latest earlier full response for the same canonical URL, provided the validators (entity tag or date of
last change) agree.  The 304 answer may renew some headers; the others stay those of the full response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedload.llm.staging import staged

# Headers that a 304 answer may renew (RFC 9110, section 15.4.5).
RENEWED_HEADERS = ["cache-control", "content-location", "date", "etag", "expires", "vary"]
# The captures' time span is cut into this many slices, so that one page's history needn't fit in a task.
TIME_SLICES = 2000


def canonical_url(url: Column) -> Column:
    """One spelling for addresses of the same page.

    Drops the scheme, a leading ``www.``, the default port, the fragment, tracking parameters (``utm_...``,
    ``ref``, ``fbclid``, ``gclid``) and a final slash; host names become lower case.
    """
    address = F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://(www\.)?|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(address, r"^[^/?]*", 0)), r":(80|443)$", "")
    rest = F.regexp_replace(F.regexp_extract(address, r"^[^/?]*(.*)$", 1), r"(?<=[?&])(utm_[^&=]*|ref|fbclid|gclid)(=[^&]*)?(&|$)", "")
    return F.concat(host, F.regexp_replace(rest, r"[?&/]+$", ""))


def lower_names(headers: Column) -> Column:
    """Headers with lower-case names; of names that differ only in case, the first counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    return F.map_from_entries(F.transform(names, lambda n: F.filter(entries, lambda e: e["key"] == n)[0]))


def validator_verdict(revisit: Column, original: Column) -> Column:
    """``match``, ``mismatch``, or ``unchecked`` where the two have no validator in common.

    Entity tags decide if both have one, weak ones by value; else the dates of last change.
    """
    tag = lambda headers: F.regexp_replace(headers["etag"], "^W/", "")
    same = F.coalesce(tag(revisit) == tag(original), revisit["last-modified"] == original["last-modified"])
    return F.when(same, "match").when(~same, "mismatch").otherwise("unchecked")


def latest_earlier(captures: DataFrame, slices: int = TIME_SLICES) -> DataFrame:
    """For each revisit the record_id of the latest earlier full response for its page, as ``original_id``.

    ``captures`` has record_id, page, captured_at and full; the first three come back, repeated rows once.  Each page's history is searched slice by slice
    of time; what the earlier slices hold comes in as one row for each slice.  Of full responses at one time
    the larger record_id counts; one at the revisit's own time isn't earlier.
    """
    seconds = F.unix_micros(F.col("captured_at").cast("timestamp"))
    span = captures.agg(F.min(seconds), F.max(seconds)).first()
    width = max(1, ((span[1] or 0) - (span[0] or 0)) // slices + 1)
    timed = captures.distinct().select("record_id", "page", "captured_at", "full", seconds.alias("at")).withColumn("slice", F.floor((F.col("at") - (span[0] or 0)) / width))
    answer = F.when(F.col("full"), F.struct("at", "record_id"))

    in_slice = Window.partitionBy("page", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    newest = timed.groupBy("page", "slice").agg(F.max(answer).alias("newest"))
    carried = newest.select("page", "slice", F.max("newest").over(before).alias("carried"))
    found = timed.withColumn("near", F.max(answer).over(in_slice)).where(~F.col("full")).join(carried, ["page", "slice"])
    return found.select("record_id", "page", "captured_at", F.coalesce("near.record_id", "carried.record_id").alias("original_id"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Every 304 capture with the content that it stands for.

    ``captures`` has record_id, url, captured_at, status, headers (map of text) and body.  Returns
    record_id, url, captured_at, original_id, outcome, headers and body.  ``outcome`` is ``match`` or
    ``unchecked`` (no validator in common), both with merged headers and the original's body; ``mismatch``,
    if the page had changed in between; or ``no_original``, also for a null url or time.  The last two have
    the revisit's own headers and no body.  A full response is one with status 200 and a body.
    Each row of a revisit gives one row, repeated ones too.  If several full responses share a record_id, the
    earliest counts, and of several at that time always the same one.
    """
    headers = F.coalesce(lower_names(F.col("headers")), F.create_map().cast("map<string,string>"))
    known = captures.withColumn("page", canonical_url(F.col("url"))).withColumn("headers", headers)
    full = (F.col("status") == 200) & F.col("body").isNotNull()
    placed = known.where((full | (F.col("status") == 304)) & F.col("page").isNotNull() & F.col("captured_at").isNotNull() & F.col("record_id").isNotNull())
    pairs = staged(latest_earlier(placed.select("record_id", "page", "captured_at", F.coalesce(full, F.lit(False)).alias("full"))).where("original_id IS NOT NULL"), "revisit-pairs")

    revisits = known.where("status = 304").select("record_id", "url", "page", "captured_at", "headers").join(pairs, ["record_id", "page", "captured_at"], "left")
    # A page that never changes may be the original of very many revisits; adaptive execution splits such a key.
    content = F.struct(F.col("headers").alias("stored"), F.col("body").alias("stored_body"))
    first = F.min_by(content, F.struct("captured_at", F.xxhash64("body", F.array_sort(F.map_entries("headers")))))
    originals = known.where(full).groupBy(F.col("record_id").alias("original_id")).agg(first.alias("original")).select("original_id", "original.*")
    both = revisits.join(originals, "original_id", "left")
    outcome = F.when(F.col("stored").isNull(), "no_original").otherwise(validator_verdict(F.col("headers"), F.col("stored")))
    good = F.col("outcome").isin("match", "unchecked")
    renewed = F.map_filter("headers", lambda name, _: name.isin(RENEWED_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda name, _: ~F.map_contains_key(renewed, name)), renewed)
    return both.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "captured_at",
        "original_id",
        "outcome",
        F.when(good, merged).otherwise(F.col("headers")).alias("headers"),
        F.when(good, F.col("stored_body")).alias("body"),
    )
