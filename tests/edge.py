"""A hand-made twelve-session shop log with known answers.

The rows are invented for the tests.  A pageview's id is ``10 * session +
position``; minutes are offsets from the session start.  It covers window
bounds at midnight, a session starting before a view-time window, tied view
times, skipped funnel steps, both billing pages, a session with two orders,
a week spanning New Year, a session without views and a view without a
session.
"""

from __future__ import annotations

import datetime as dt

from visitlens.sources.tables import ORDERS_SCHEMA, PAGEVIEWS_SCHEMA, SESSIONS_SCHEMA, Tables

G = "https://www.gsearch.com"
B = "https://www.bsearch.com"

# session id: start, source, campaign, device, referer, [(url, minutes after start)]
SESSIONS = {
    1: ("2012-06-19 00:00", "gsearch", "nonbrand", "desktop", G,
        [("/home", 0), ("/products", 1), ("/the-original-mr-fuzzy", 2), ("/cart", 3),
         ("/shipping", 4), ("/billing", 5), ("/thank-you-for-your-order", 6)]),
    2: ("2012-06-23 10:00", "gsearch", "nonbrand", "mobile", G, [("/home", 0)]),
    3: ("2012-06-24 10:00", "gsearch", "nonbrand", "mobile", G, [("/lander-1", 0)]),
    4: ("2012-06-25 10:00", "gsearch", "nonbrand", "desktop", G, [("/lander-1", 0), ("/cart", 0)]),
    5: ("2012-07-28 00:00", "gsearch", "nonbrand", "desktop", G, [("/home", 0), ("/products", 1)]),
    6: ("2012-07-28 09:00", "gsearch", "nonbrand", "mobile", G, [("/home", 0)]),
    7: ("2012-06-18 23:59", "gsearch", "nonbrand", "desktop", G, [("/lander-1", 0), ("/home", 2)]),
    8: ("2012-09-10 12:00", "bsearch", "nonbrand", "desktop", B,
        [("/home", 0), ("/billing", 1), ("/billing-2", 2), ("/thank-you-for-your-order", 3)]),
    9: ("2012-09-11 12:00", "gsearch", "brand", "mobile", G, [("/home", 0), ("/billing-2", 1)]),
    10: ("2012-12-31 08:00", None, None, "desktop", G, [("/home", 0)]),
    11: ("2013-01-01 08:00", None, None, "mobile", None, []),
    12: ("2013-01-06 08:00", None, None, "desktop", "https://blog.example", [("/lander-2", 0)]),
}
# A view whose session is missing from the sessions table.
ORPHAN_VIEW = (990, "2012-06-20 12:00", 99, "/home")
# (order id, session id)
ORDERS = [(1, 1), (2, 1), (3, 8)]


def _t(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


def rows():
    sessions, views = [], []
    for sid, (start, src, camp, dev, ref, pages) in SESSIONS.items():
        t0 = _t(start)
        sessions.append((sid, t0, 100 + sid, 0, src, camp, None, dev, ref))
        for pos, (url, minutes) in enumerate(pages):
            views.append((10 * sid + pos, t0 + dt.timedelta(minutes=minutes), sid, url))
    pid, at, sid, url = ORPHAN_VIEW
    views.append((pid, _t(at), sid, url))
    start = {sid: _t(v[0]) for sid, v in SESSIONS.items()}
    orders = [
        (oid, start[sid] + dt.timedelta(minutes=30), sid, 100 + sid, 1, 1, 49.99, 19.49) for oid, sid in ORDERS
    ]
    return sessions, views, orders


def tables(spark, *, repeat: bool = False) -> Tables:
    """The fixture as DataFrames; with ``repeat`` every view and order row is delivered twice."""
    sessions, views, orders = rows()
    if repeat:
        views, orders = views + views, orders + orders
    return Tables(
        spark.createDataFrame(sessions, SESSIONS_SCHEMA),
        spark.createDataFrame(views, PAGEVIEWS_SCHEMA),
        spark.createDataFrame(orders, ORDERS_SCHEMA),
    )
