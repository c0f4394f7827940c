"""Reports against their DuckDB statements on randomly generated shop logs with odd rows.

The generated rows are made up for the test.  They are dated so that every
report's window catches some sessions, and they include what real logs hold:
NULL and odd-case URLs, tags with stray spaces, repeated view and order rows,
tied view times, views loaded late with high ids, views of unknown sessions,
sessions without views and orders without a session.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from compare import build, diff, duck, rows_of_duck, rows_of_spark, same_rows

from visitlens.plans import operator_reports, reports
from visitlens.plans.sql import oracle_queries
from visitlens.sources.tables import ORDER_ITEMS_SCHEMA, ORDERS_SCHEMA, PAGEVIEWS_SCHEMA, SESSIONS_SCHEMA

ORACLES = oracle_queries()
SEEDS = (11, 29)

URLS = ["/home", "/lander-1", "/lander-2", "/products", "/the-original-mr-fuzzy", "/cart", "/shipping",
        "/billing", "/billing-2", "/thank-you-for-your-order", None, "/HOME", "/cart/", "/products ",
        "/home?gclid=abc"]
TAGS = [("gsearch", "nonbrand", "g_ad_1", "https://www.gsearch.com"), ("bsearch", "nonbrand", "b_ad_1", "https://www.bsearch.com"),
        ("gsearch", "brand", "g_ad_2", "https://www.gsearch.com"), ("bsearch", "brand", "b_ad_2", "https://www.bsearch.com"),
        (None, None, None, "https://www.gsearch.com"), (None, None, None, None), ("social", "pilot", "s_ad_1", "https://social.example"),
        ("GSearch", "nonbrand", "g_ad_1", "https://www.gsearch.com"), ("gsearch", "nonbrand ", None, None),
        (None, None, None, "https://blog.example")]
# Periods that the reports look at, so every window holds sessions.
ANCHORS = [dt.datetime(2012, 6, 18, 22), dt.datetime(2012, 6, 30), dt.datetime(2012, 7, 27, 23), dt.datetime(2012, 8, 20),
           dt.datetime(2012, 9, 1), dt.datetime(2012, 9, 17, 23), dt.datetime(2012, 11, 9, 23), dt.datetime(2012, 11, 29, 22),
           dt.datetime(2012, 12, 30), dt.datetime(2013, 1, 1), dt.datetime(2014, 1, 15), dt.datetime(2014, 1, 31, 23)]


def generate(seed: int, n_sessions: int = 400):
    rnd = random.Random(seed)
    sessions, views, orders = [], [], []
    pid, oid = 50000, 1
    for sid in range(1, n_sessions + 1):
        start = rnd.choice(ANCHORS) + dt.timedelta(minutes=rnd.randrange(0, 180))
        src, camp, content, ref = rnd.choice(TAGS)
        device = rnd.choice(["desktop", "mobile", "mobile", None if rnd.random() < 0.05 else "desktop"])
        if rnd.random() > 0.03:
            sessions.append((sid, start, 1000 + sid % 97, int(rnd.random() < 0.2), src, camp, content, device, ref))
        depth = rnd.choice([0, 1, 1, 2, 3, 4, 6])
        t = start
        for i in range(depth):
            pid += 1
            url = URLS[0] if i == 0 and rnd.random() < 0.5 else rnd.choice(URLS)
            if rnd.random() > 0.2:
                t = t + dt.timedelta(seconds=rnd.choice([0, 30, 600]))
            row = (pid, t, sid, url)
            views.append(row)
            if rnd.random() < 0.05:
                views.append(row)
        if depth and rnd.random() < 0.08:
            # A view loaded late: a high id with an early time.
            views.append((900000 + sid, start - dt.timedelta(minutes=1), sid, rnd.choice(URLS)))
        for _ in range(rnd.choice([0, 0, 0, 1, 1, 2])):
            row = (oid, start + dt.timedelta(minutes=20), sid, 1000 + sid, rnd.choice([1, 2, 3]), rnd.choice([1, 2]),
                   rnd.choice([49.99, 29.99, 59.99]), 19.49)
            orders.append(row)
            if rnd.random() < 0.05:
                orders.append(row)
            oid += 1
    views.append((990000, ANCHORS[0], n_sessions + 50, "/home"))
    orders.append((oid, ANCHORS[3], None, 1, 1, 1, 49.99, 19.49))
    return sessions, views, orders


def items_of(orders):
    """The items of each order row, a repeated one too; every seventh order lacks its first item."""
    items = []
    for oid, at, _, _, product, n, price, cogs in orders:
        for k in range(oid % 7 == 0, n):
            items.append((10 * oid + k, at, oid, product if k == 0 else 4, int(k == 0), price if k == 0 else 29.99, cogs))
    return items


@pytest.fixture(scope="module", params=SEEDS)
def folder(request, spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp(f"random-{request.param}"))
    s, v, o = generate(request.param)
    spark.createDataFrame(s, SESSIONS_SCHEMA).coalesce(1).write.parquet(f"{out}/website_sessions.parquet")
    spark.createDataFrame(v, PAGEVIEWS_SCHEMA).repartition(3).write.parquet(f"{out}/website_pageviews.parquet")
    spark.createDataFrame(o, ORDERS_SCHEMA).coalesce(1).write.parquet(f"{out}/web_orders.parquet")
    spark.createDataFrame(items_of(o), ORDER_ITEMS_SCHEMA).coalesce(1).write.parquet(f"{out}/web_order_items.parquet")
    return out


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(n for n in ORACLES if not n.startswith("streaming_")))
def test_random_log_matches_oracle(spark, folder, con, scratch, name):
    df = build(name, spark, folder, scratch)
    cols, want = rows_of_duck(con, ORACLES[name])
    got = rows_of_spark(df)
    assert list(df.columns) == cols
    assert same_rows(got, want), diff(got, want)


@pytest.fixture(scope="module")
def with_summary(spark, folder):
    import dataclasses

    from visitlens.operators.landing import session_view_summary
    from visitlens.sources.tables import Tables

    t = Tables.read(spark, folder)
    return dataclasses.replace(t, session_views=session_view_summary(t.pageviews).cache())


@pytest.mark.parametrize("name", sorted(n for n in ORACLES if hasattr(reports, n) and not hasattr(operator_reports, n)))
def test_reports_from_shared_summary_match_oracle(spark, with_summary, con, name):
    df = getattr(reports, name)(spark, with_summary)
    cols, want = rows_of_duck(con, ORACLES[name])
    got = rows_of_spark(df)
    assert list(df.columns) == cols
    assert same_rows(got, want), diff(got, want)
