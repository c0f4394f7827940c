"""Loaders: every raw row is either in the clean table or in the quarantine with a reason."""

from __future__ import annotations

import datetime as dt

import edge
from pyspark.sql import functions as F

from visitlens.sources import load
from visitlens.sources.tables import PAGEVIEWS, PAGEVIEWS_SCHEMA, SESSIONS, SESSIONS_SCHEMA

T0 = dt.datetime(2012, 6, 19, 10, 0)


def _write_csv(spark, folder: str, name: str, header: list[str], rows: list[tuple]):
    df = spark.createDataFrame(rows, ", ".join(f"{h} string" for h in header))
    writer = df.coalesce(1).write.option("header", "true")
    writer = writer.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    writer.csv(f"{folder}/{name}")
    return f"{folder}/{name}"


def test_sessions_csv_with_bad_rows(spark, scratch):
    # Raw rows invented for the test: a repeat, a conflict, a NULL key, an unreadable time and id.
    header = [f.name for f in SESSIONS_SCHEMA.fields]
    rows = [
        ("1", "2012-06-19 10:00:00", "7", "0", "gsearch", "nonbrand", "g_ad_1", "desktop", "https://www.gsearch.com"),
        ("1", "2012-06-19 10:00:00", "7", "0", "gsearch", "nonbrand", "g_ad_1", "desktop", "https://www.gsearch.com"),
        ("2", "2012-06-19 11:00:00", "8", "0", " GSearch", "nonbrand ", None, None, None),
        ("3", "2012-06-19 12:00:00", "9", "0", "bsearch", "brand", None, "mobile", None),
        ("3", "2012-06-19 12:00:00", "9", "1", "bsearch", "brand", None, "mobile", None),
        (None, "2012-06-19 12:00:00", "9", "0", None, None, None, "mobile", None),
        ("4", "not a time", "9", "0", None, None, None, "mobile", None),
        ("x5", "2012-06-19 12:00:00", "9", "0", None, None, None, "mobile", None),
        ("6", None, "9", "0", None, None, None, "desktop", None),
    ]
    path = _write_csv(spark, scratch, "raw_sessions", header, rows)
    clean, quarantine = load.clean_table(load.read_raw(spark, path, SESSIONS, fmt="csv"), SESSIONS)
    got = {r["website_session_id"]: r for r in clean.collect()}
    assert sorted(got) == [1, 2]
    assert got[2]["utm_source"] == " GSearch" and got[2]["utm_campaign"] == "nonbrand "
    assert got[2]["device_type"] is None
    reasons = sorted(r["reason"] for r in quarantine.collect())
    assert reasons == sorted(
        [load.CONFLICT, load.CONFLICT, "missing website_session_id", "unreadable created_at",
         "unreadable website_session_id", "missing created_at"]
    )
    # Each raw row is represented (the two rows of id 1 and the row of id 2) or quarantined.
    assert quarantine.count() == len(rows) - 3


def test_pageview_loader_drops_repeats_keeps_odd_urls(spark, scratch):
    # Pageviews invented for the test, with a NULL URL, odd case and a repeated delivery.
    rows = [
        (101, T0, 1, "/home"),
        (101, T0, 1, "/home"),
        (102, T0, 1, None),
        (103, T0, 2, "/HOME/ "),
        (104, T0, None, "/cart"),
        (105, None, 3, "/cart"),
        (106, T0, 4, "/cart"),
        (106, T0, 4, "/cart?x=1"),
    ]
    raw = spark.createDataFrame(rows, PAGEVIEWS_SCHEMA)
    raw.write.parquet(f"{scratch}/{PAGEVIEWS}.parquet")
    clean = load.load_website_pageviews(spark, scratch, target=f"{scratch}/out")
    assert sorted(tuple(r) for r in clean.select("website_pageview_id", "pageview_url").collect()) == [
        (101, "/home"), (102, None), (103, "/HOME/ ")
    ]
    q = load.quarantine_of(spark, scratch, PAGEVIEWS, target=f"{scratch}/out")
    assert sorted(r["reason"] for r in q.collect()) == sorted(
        ["missing website_session_id", "missing created_at", load.CONFLICT, load.CONFLICT]
    )
    # Rerun: the committed tables are found and read back unchanged.
    again = load.load_website_pageviews(spark, scratch, target=f"{scratch}/out")
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in clean.collect())


def test_loader_result_does_not_depend_on_row_order(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/website_pageviews.parquet").withColumn("_source_file", F.lit("x"))
    a, qa = load.clean_table(raw, PAGEVIEWS)
    b, qb = load.clean_table(raw.orderBy(F.rand(3)).repartition(7), PAGEVIEWS)
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
    assert qa.count() == qb.count() == 0
    assert a.count() == raw.select("website_pageview_id").distinct().count()


def test_new_files_are_read_and_columns_go_by_header(spark, scratch, tmp_path):
    rows = edge.tables(spark).sessions
    path = f"{scratch}/website_sessions.parquet"
    rows.where("website_session_id <= 6").write.parquet(path)
    assert load.load_website_sessions(spark, scratch, target=f"{scratch}/out").count() == 6
    rows.where("website_session_id > 6").write.mode("append").parquet(path)
    assert load.load_website_sessions(spark, scratch, target=f"{scratch}/out").count() == 12
    rows.select(*reversed(rows.columns)).write.option("header", True).csv(str(tmp_path / "csv"))
    read = load.load_table(spark, str(tmp_path / "csv"), "website_sessions", target=f"{scratch}/csv", fmt="csv")
    assert {r.website_session_id for r in read.where("device_type in ('mobile', 'desktop')").collect()} == set(range(1, 13))
