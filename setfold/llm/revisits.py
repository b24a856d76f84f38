"""Web archive revisits: records that say "not modified" instead of holding the page.

Such a record stands for the latest earlier full response to the same address. The
two are brought together by an as-of join over canonical URLs, the validators that
both name (ETag, Last-Modified, payload digest) must agree, and the stored headers
are updated with those that a 304 answer may change.

All records of one address may be a large share of an archive, so the join does not
need them in one place: time is cut into ranges at quantiles, each range finds its own
latest response, and only that one response is carried on to the ranges after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from setfold.llm.tables import quantile_range, stored

#: Headers that describe the message or its stored body, which a 304 answer does not replace.
KEPT_HEADERS = (
    "connection content-encoding content-length content-range content-type keep-alive proxy-authenticate "
    "proxy-authorization proxy-connection te trailer transfer-encoding upgrade"
).split()
TIME_RANGES = 64


def canonical_url(url: Column) -> Column:
    """Address without scheme, ``www.``, default port, fragment and closing slash, host in lower case, parameters in order."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.lower(F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?@]*@)?([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r":(?:80|443)$", ""), r"^www\d*\.", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_join(F.sort_array(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(F.lit("")))


def _lower_names(headers: Column) -> Column:
    """Header map with names in lower case; of names that differ in case only the last in code point order counts."""
    pairs = F.sort_array(F.map_entries(headers))
    lowered = F.transform(pairs, lambda p: F.struct(F.lower(p["key"]).alias("key"), p["value"].alias("value")))
    last = F.filter(lowered, lambda p, k: ~F.exists(F.slice(lowered, k + 2, F.size(lowered)), lambda q: q["key"] == p["key"]))
    return F.map_from_entries(F.coalesce(last, F.array().cast("array<struct<key:string,value:string>>")))


def _agree(a: Column, b: Column) -> Column:
    """Weak and strong tags of the same value agree; a validator that one side lacks says nothing."""
    plain = [F.regexp_replace(F.trim(v), r"^W/", "") for v in (a, b)]
    return F.coalesce(plain[0] == plain[1], F.lit(True))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: what it stands for.

    ``records`` has record_id, url, fetched_at (timestamp), kind (``response`` or ``revisit``), status,
    headers (map) and payload_digest; other columns are ignored. A full response is one with status 200.
    Result: record_id, url_key, outcome, response_id, payload_digest, headers. The outcome is
    ``resolved``, ``changed`` if a validator differs from the latest earlier response's, or ``missing``
    if there is none; only a resolved revisit has the last three columns. Of responses fetched at the same
    time the largest id counts. A null url or time is never matched. Repeated rows are resolved each.
    """
    rows = records.select(
        "record_id", canonical_url(F.col("url")).alias("url_key"), F.unix_micros("fetched_at").alias("at"), "kind", "status",
        _lower_names(F.col("headers")).alias("headers"), "payload_digest",
    ).where("kind = 'revisit' or (kind = 'response' and status = 200)")
    rows = stored(rows, "records")
    part, _ = quantile_range(rows, "at", TIME_RANGES)
    rows = rows.withColumn("part", part)
    full = F.when((F.col("kind") == "response") & F.col("at").isNotNull(), F.struct("record_id", "headers", "payload_digest"))
    newest = F.struct("at", "record_id")
    # Responses of the same range first: those strictly earlier than the revisit.
    before = Window.partitionBy("url_key", "part").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("found", F.max_by(full, F.when(full.isNotNull(), newest)).over(before))
    last = rows.where(full.isNotNull()).groupBy("url_key", "part").agg(F.max_by(full, newest).alias("last"))
    # At most one row per address and range: the latest response is handed to the next range that has any.
    spans = last.withColumn("until", F.lead("part", 1, TIME_RANGES).over(Window.partitionBy("url_key").orderBy("part")))
    carried = spans.select("url_key", "last", F.explode(F.sequence(F.col("part") + 1, F.greatest("until", F.col("part") + 1))).alias("part"))
    revisits = rows.where("kind = 'revisit'").join(carried, ["url_key", "part"], "left")
    response = F.when(F.col("at").isNotNull() & F.col("url_key").isNotNull(), F.coalesce("found", "last"))
    revisits = revisits.withColumn("response", response)
    stored_headers = F.col("response.headers")
    same = _agree(F.col("payload_digest"), F.col("response.payload_digest"))
    for name in ("etag", "last-modified"):
        same = same & _agree(F.try_element_at("headers", F.lit(name)), F.try_element_at(stored_headers, F.lit(name)))
    fresh = F.map_filter("headers", lambda name, _: ~name.isin(KEPT_HEADERS))
    merged = F.map_concat(F.map_filter(stored_headers, lambda name, _: ~F.map_contains_key(fresh, name)), fresh)
    outcome = F.when(F.col("response").isNull(), "missing").when(same, "resolved").otherwise("changed")
    resolved = F.col("outcome") == "resolved"
    return revisits.withColumn("outcome", outcome).select(
        "record_id", "url_key", "outcome", F.when(resolved, F.col("response.record_id")).alias("response_id"),
        F.when(resolved, F.coalesce("response.payload_digest", "payload_digest")).alias("payload_digest"), F.when(resolved, merged).alias("headers"),
    )
