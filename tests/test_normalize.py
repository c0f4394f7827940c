"""Repaired tags and page paths, by hand and over a whole table."""

from __future__ import annotations

import re

import duckdb
from pyspark.sql import functions as F

from visitlens.sources.normalize import normal_path, normal_site, normal_tag, normalized_pageviews, normalized_sessions

PATHS = {
    "/HOME/ ": "/home", "/home?gclid=x": "/home", "/": "/", " / ": "/", "": None, "  ": None, None: None, "?a=1": None, "#top": None, "//": "/",
    "\t/Cart //\n": "/cart", "/a b/C": "/a b/c", "/É": "/É", "/x\n?y\nz": "/x", "/home/#x?y": "/home",
}
TAGS = {" GSearch\t": "gsearch", "non brand ": "non brand", "": None, " \r\n": None, None: None, "ÉA": "Éa", "\u00a0x": "\u00a0x"}
SITES = {
    "https://www.GSearch.com/search?q=a b": "https://www.gsearch.com", "https://shop.example#x": "https://shop.example", "plain/path?x": "plain/path?x",
    " https://a.example ": "https://a.example", "https://a\n/b\nc": "https://a", "://": "://", None: None, "x://y?u://z/": "x://y",
}


def test_by_hand_and_again(spark):
    for function, cases in ((normal_path, PATHS), (normal_tag, TAGS), (normal_site, SITES)):
        rows = spark.createDataFrame(list(cases.items()), "raw string, want string")
        rows = rows.withColumn("got", function(F.col("raw"))).withColumn("again", function(F.col("got")))
        for r in rows.collect():
            assert r.got == r.want and r.again == r.got, r


def test_whole_tables(spark, sf001, scratch):
    def tag(text):
        text = "".join(c.lower() if c.isascii() else c for c in text or "").strip(" \t\n\r")
        return text or None

    rows = duckdb.sql(f"FROM '{sf001}/website_sessions.parquet'").fetchall()
    want = {(*r[:4], *map(tag, r[4:8]), tag(re.sub(r"(?s)(://[^/?#]*).*", r"\1", r[8] or "", count=1))) for r in rows}
    found = normalized_sessions(spark, sf001, target=f"{scratch}/s").collect()
    assert {tuple(r) for r in found} == want and len(found) == len(rows)
    views = normalized_pageviews(spark, sf001, target=f"{scratch}/v")
    ids = duckdb.sql(f"SELECT count(DISTINCT website_pageview_id) FROM '{sf001}/website_pageviews.parquet'").fetchall()[0][0]
    assert views.count() == ids == views.select("website_pageview_id").distinct().count()
    assert not [r[0] for r in views.select("pageview_url").distinct().collect() if r[0] and not re.fullmatch(r"/|/[a-z0-9-]+", r[0])]
