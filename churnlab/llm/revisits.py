"""Resolve "not modified" captures of a web archive to the full response they refer to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.llm.stored import stored

SLICE_SECONDS = 6 * 3600  # captures of one URL in one slice of time are ordered by one task

# Headers that a "304 Not Modified" answer may carry to update those of the stored response.
UPDATES = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]
# Query parameters that only track where a visitor comes from.
TRACKING = "utm_[a-z]+|fbclid|gclid|ref"


def canonical_url(url: Column) -> Column:
    """The address without scheme, user, default port, leading ``www.``, fragment, tracking parameters and closing slash,
    its host in lower case and its parameters in order. NULL stays NULL."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^(?i)[a-z][a-z0-9+.-]*://(?:[^/?@]*@)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), r"^www\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"),
                     lambda p: (p != "") & ~p.rlike(rf"^(?i)(?:{TRACKING})(?:=|$)"))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(query), "&"))).otherwise(""))


def lower_names(headers: Column) -> Column:
    """Header names in lower case; of names that then repeat, the last one's value."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.transform(entries, lambda e: e["key"])
    return F.map_from_entries(F.filter(entries, lambda e, i: ~F.array_contains(F.slice(
        names, i + 2, F.greatest(F.size(names) - i - 1, F.lit(0))), e["key"])))


def one_of_each(responses: DataFrame) -> DataFrame:
    """``responses`` without those that repeat the address, moment and record_id of another; only repeated ones are grouped."""
    same = ["record_id", "key", "at"]
    repeated = stored(responses.groupBy(*same).count().where("count > 1").select(*[F.col(c).alias(f"{c}_again") for c in same]))
    if repeated.isEmpty():
        return responses
    again = F.col("record_id").eqNullSafe(F.col("record_id_again")) & (F.col("key") == F.col("key_again")) & (F.col("at") == F.col("at_again"))
    content = F.struct("headers", "payload")
    picked = responses.join(repeated, again, "left_semi").groupBy(*same).agg(
        F.max_by(content, F.struct("payload", F.array_sort(F.map_entries("headers")))).alias("content"))
    return responses.join(repeated, again, "left_anti").union(picked.select(*same, "content.headers", "content.payload"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit of ``captures``: ``record_id``, ``url``, ``captured_at``, ``source_id``, ``resolution``, ``headers``
    and ``payload``.

    ``captures`` has ``record_id``, ``url``, ``captured_at`` (timestamp), ``status`` (200 for full responses, 304 for revisits;
    others are ignored), ``headers`` (a map) and ``payload``; more columns are ignored. A revisit refers to the latest
    full response of the same canonical URL captured before it; of several at that moment, the one with the largest
    record_id. ``resolution`` is ``resolved`` if the validators agree: the entity tag (weak comparison) where the revisit
    names one, else the date of the last change. Then the payload is the response's, and so are the headers, updated by
    those that a revisit may change. Otherwise it is ``changed``, ``no validator`` or, without an earlier response or
    without URL or time, ``no response``; such revisits keep their own headers and have no payload. A revisit that is listed
    repeatedly gives as many rows. Of responses that repeat address, moment and record_id, one counts, always the same.

    Captures of one URL are cut into slices of time, and each slice only learns the latest response of the slices
    before, so a page captured very often is spread over many tasks. Payloads are joined after the search.
    """
    known = captures.where("status in (200, 304)").select(
        "record_id", canonical_url(F.col("url")).alias("key"), F.unix_micros("captured_at").alias("at"),
        (F.col("status") == 200).alias("full")).where("key is not null and at is not null")
    known = known.withColumn("slice", F.floor(F.col("at") / (SLICE_SECONDS * 1_000_000)))
    response = F.when(F.col("full"), F.struct("at", "record_id"))
    earlier = Window.partitionBy("key", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    slices = known.groupBy("key", "slice").agg(F.max(response).alias("latest"))
    before = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.withColumn("carried", F.max("latest").over(before)).where("carried is not null").select(
        "key", "slice", "carried")
    within = known.withColumn("found", F.max(response).over(earlier)).where("not full")
    source = F.coalesce("found", "carried")
    found = within.join(carried, ["key", "slice"], "left").select(
        F.col("key").alias("revisit_key"), F.col("at").alias("revisit_at"), source["record_id"].alias("source_id"), source["at"].alias("source_at"))
    found = stored(found.where("source_at is not null").dropDuplicates(["revisit_key", "revisit_at"]))
    placed = [canonical_url(F.col("url")).alias("key"), F.unix_micros("captured_at").alias("at")]
    sources = one_of_each(captures.where("status = 200").select("record_id", *placed, "headers", "payload").where("key is not null and at is not null"))
    sources = sources.select(F.col("record_id").alias("full_id"), F.col("key").alias("full_key"), F.col("at").alias("full_at"),
                             lower_names(F.col("headers")).alias("old"), F.col("payload").alias("body"))
    revisits = captures.where("status = 304").select("record_id", "url", "captured_at", *placed, lower_names(F.col("headers")).alias("new"))
    joined = revisits.join(found, (F.col("key") == F.col("revisit_key")) & (F.col("at") == F.col("revisit_at")), "left").join(
        sources, F.col("source_id").eqNullSafe(F.col("full_id")) & (F.col("revisit_key") == F.col("full_key")) & (F.col("source_at") == F.col("full_at")), "left")
    tag = [F.regexp_replace(F.col(c)["etag"], "^W/", "") for c in ("new", "old")]
    changed = [F.col(c)["last-modified"] for c in ("new", "old")]
    agree = F.when(tag[0].isNotNull(), F.coalesce(tag[0] == tag[1], F.lit(False))).when(
        changed[0].isNotNull(), F.coalesce(changed[0] == changed[1], F.lit(False)))
    resolution = F.when(F.col("source_at").isNull(), "no response").when(agree.isNull(), "no validator").when(
        agree, "resolved").otherwise("changed")
    updates = F.map_filter("new", lambda k, v: k.isin(UPDATES))
    kept = F.map_filter("old", lambda k, v: ~F.array_contains(F.map_keys(updates), k))
    resolved = F.col("resolution") == "resolved"
    return joined.withColumn("resolution", resolution).select(
        "record_id", "url", "captured_at", "source_id", "resolution",
        F.when(resolved, F.map_concat(kept, updates)).otherwise(F.col("new")).alias("headers"),
        F.when(resolved, F.col("body")).alias("payload"))
