"""Resolving not-modified revisits of web captures to the response they stand for.

A revisit record says that a page had not changed.  It is resolved to the
latest earlier full response of the same canonical URL; the validators of the
two must agree, and the headers that a not-modified answer may update replace
the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Headers that a 304 answer may carry to update the stored response.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary", "last-modified")
#: Parameters that name a session or a campaign, not a page.
IGNORED_PARAMETERS = "utm_[a-z]+|sessionid|sid|phpsessid|jsessionid|ref"
#: Captures of one URL are first searched within a day.
SPAN_SECONDS = 86_400


def canonical_url(url: Column) -> Column:
    """Host and path in one form: no scheme, ``www.``, default port, fragment, final slash or session
    parameters, the host in lower case and parameters in order."""
    rest = F.regexp_replace(F.trim(url), r"(?i)^https?://(www\d*\.)?|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.regexp_extract(rest, r"\?(.*)$", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(f"(?i)^({IGNORED_PARAMETERS})=")))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _lower_keys(headers: Column) -> Column:
    """Header names in lower case; of names that differ only in case the last in order stays."""
    entries = F.array_sort(F.map_entries(headers))
    return F.aggregate(entries, F.expr("cast(map() as map<string,string>)"), lambda seen, e: F.map_concat(
        F.map_filter(seen, lambda k, _: k != F.lower(e["key"])), F.create_map(F.lower(e["key"]), e["value"])))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: the response it stands for, how they agree, and the merged headers.

    ``records`` has record_id, record_type (``response`` or ``revisit``),
    target_uri, captured_at, status and headers (a string map).  A response
    counts if its status is 200.  ``outcome`` is ``resolved``, ``changed``
    where both have an entity tag, or else a modification time, and these
    differ, ``unproved`` where they share no validator, and ``missing``
    without an earlier response; only resolved rows have headers.  Among
    captures at one time responses come first, then the larger record_id.  A
    revisit without a URL or time is missing its response.

    Captures are searched per URL and day; the last response of each day is
    then carried forward, so a URL with very many captures is many groups.
    """
    rows = records.select(
        F.col("record_id"), F.col("record_type"), canonical_url(F.col("target_uri")).alias("page"), "captured_at",
        _lower_keys(F.coalesce("headers", F.expr("cast(map() as map<string,string>)"))).alias("headers"), "status")
    usable = F.col("page").isNotNull() & F.col("captured_at").isNotNull()
    is_full = F.coalesce((F.col("record_type") == "response") & (F.col("status") == 200), F.lit(False))
    full = F.when(is_full, F.struct("captured_at", "record_id", "headers"))
    known = rows.where(usable & (is_full | (F.col("record_type") == "revisit"))).select(
        "*", full.alias("full"), F.floor(F.unix_timestamp("captured_at") / SPAN_SECONDS).alias("span"))

    order = Window.partitionBy("page", "span").orderBy("captured_at", "record_type", "record_id")
    seen = known.withColumn("near", F.last("full", ignorenulls=True).over(order)).where("record_type = 'revisit'")
    last = known.groupBy("page", "span").agg(F.max_by("full", F.when(F.col("full").isNotNull(), F.struct(
        "captured_at", "record_id"))).alias("last"))
    carried = last.withColumn("before", F.last("last", ignorenulls=True).over(
        Window.partitionBy("page").orderBy("span").rowsBetween(Window.unboundedPreceding, -1))).drop("last")
    found = seen.join(carried, ["page", "span"], "left").withColumn("origin", F.coalesce("near", "before"))

    old = F.col("origin.headers")
    tag = lambda h: F.regexp_replace(h["etag"], "^W/", "")
    agree = F.coalesce(tag(F.col("headers")) == tag(old), F.col("headers")["last-modified"] == old["last-modified"])
    outcome = (F.when(F.col("origin").isNull(), "missing").when(agree.isNull(), "unproved")
               .when(agree, "resolved").otherwise("changed"))
    update = F.map_filter("headers", lambda k, _: k.isin(*UPDATED_HEADERS))
    merged = F.map_concat(F.map_filter(old, lambda k, _: ~F.array_contains(F.map_keys(update), k)), update)
    resolved = found.withColumn("outcome", outcome).select(
        "record_id", F.col("page").alias("canonical_url"), "captured_at", "outcome",
        F.col("origin.record_id").alias("response_id"), F.col("origin.captured_at").alias("response_at"),
        F.when(F.col("outcome") == "resolved", F.to_json(F.map_from_entries(F.array_sort(F.map_entries(merged)))))
        .alias("headers"))
    bad = rows.where(~usable & (F.col("record_type") == "revisit"))
    none = F.lit(None)
    return resolved.union(bad.select("record_id", "page", "captured_at", F.lit("missing"), none, none, none))
