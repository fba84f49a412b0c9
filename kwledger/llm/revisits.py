"""Not-modified captures resolved to the full response that they confirm.

A crawler that is told "not modified" stores only headers. Each such revisit is
joined as of its time to the latest earlier full response of the same canonical
URL. If the validators agree, the stored headers are updated with those that a
not-modified answer may change. The body stays with the full response, whose
record id the result names.

Captures are range-partitioned by URL and time, so a URL with very many captures is
spread out; the latest full response before a partition is carried in from
a table with one row for each partition.

Captures without a URL or a time can't be placed: their revisits have no earlier response. Of
captures of one time the greater record id is the later one; repeated rows
change nothing. Header names ignore case, and the first of equal names counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kwledger.session import work_dir

# Header fields that describe the stored body or one connection; a not-modified answer doesn't change them.
KEPT_FIELDS = (
    "connection", "content-encoding", "content-length", "content-md5", "content-range", "content-type",
    "keep-alive", "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)

REVISIT_STATUS = 304


def canonical_url(url: Column) -> Column:
    """Without scheme, `www.`, default port, fragment and closing slash; host in lower case, parameters sorted."""
    plain = F.regexp_replace(F.trim(url), "(?i)^https?://(www\\d?\\.)?|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, "^[^/?]*", 0)), ":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(plain, "^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(plain, "\\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _headers(headers: Column) -> Column:
    """Entries with names in lower case, the first of each name."""
    lower = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    entries = F.coalesce(lower, F.array().cast("array<struct<key:string,value:string>>"))
    return F.map_from_entries(F.filter(entries, lambda e, i: F.array_position(entries["key"], e["key"]) == i + 1))


def _merged(stored: Column, update: Column) -> Column:
    """Stored headers with the permitted ones of the update in place of their own."""
    allowed = F.map_filter(update, lambda k, v: ~k.isin(*KEPT_FIELDS))
    return F.map_concat(F.map_filter(stored, lambda k, v: ~F.map_contains_key(allowed, k)), allowed)


def _outcome(stored: Column, update: Column) -> Column:
    """Entity tags decide if both have one, then modification times."""
    tag = lambda h: F.regexp_replace(h["etag"], "^W/", "")
    by_tag = tag(stored) == tag(update)
    by_time = stored["last-modified"] == update["last-modified"]
    agree = F.coalesce(by_tag, by_time)
    return F.when(stored.isNull(), "no earlier response").when(agree, "resolved").when(~agree, "changed").otherwise("no validator")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Resolve the revisits among captures (record_id, url, captured_at, status, headers).

    Returns record_id, canonical url, captured_at, outcome, and for resolved ones
    the `body_record` and the merged `headers`. Full responses have status 200.
    """
    work_dir(captures.sparkSession)
    placed = (
        captures.select("record_id", canonical_url(F.col("url")).alias("url"), "captured_at", "status", _headers(F.col("headers")).alias("headers"))
        .where(F.col("status").isin(200, REVISIT_STATUS))
        .repartitionByRange("url", "captured_at", "record_id")
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    usable = (F.col("status") == 200) & F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    full = F.when(usable, F.struct("captured_at", "record_id", F.map_entries("headers").alias("headers")))
    rows = placed.withColumn("full", full)
    # Only a partition's last URL can go on in later ones: one row for each partition.
    last_urls = placed.groupBy("part").agg(F.max("url").alias("url"))
    carried = rows.join(last_urls, ["part", "url"]).groupBy("part", "url").agg(F.max("full").alias("full"))
    first_urls = placed.groupBy("part").agg(F.min("url").alias("url"))
    earlier = Window.partitionBy("url").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    entries = carried.join(first_urls.withColumn("begins", F.lit(True)), ["part", "url"], "full")
    entering = entries.withColumn("entering", F.max("full").over(earlier)).where("begins").select("part", "url", "entering")
    before = Window.partitionBy("part", "url").orderBy("captured_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    found = (
        rows.withColumn("found", F.last("full", ignorenulls=True).over(before))
        .where((F.col("status") == REVISIT_STATUS))
        .join(entering, ["part", "url"], "left")
        .withColumn("found", F.when(F.col("captured_at").isNotNull(), F.coalesce("found", "entering")))
        .withColumn("stored", F.map_from_entries("found.headers"))
        .withColumn("outcome", _outcome(F.col("stored"), F.col("headers")))
    )
    resolved = lambda column: F.when(F.col("outcome") == "resolved", column)
    return found.select(
        "record_id", "url", "captured_at", "outcome",
        resolved(F.col("found.record_id")).alias("body_record"),
        resolved(_merged(F.col("stored"), F.col("headers"))).alias("headers"),
    )
