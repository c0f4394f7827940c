"""Journeys of a few made-up visitors, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from visitlens.plans import customers, reports, traffic_health
from visitlens.plans.products import price_changes, product_pairs
from visitlens.sources.tables import ORDER_ITEMS_SCHEMA, ORDERS_SCHEMA, PAGEVIEWS_SCHEMA, SESSIONS_SCHEMA, Tables

START = dt.datetime(2013, 1, 1)
TAGS = {"brand": ("gsearch", "brand"), "nonbrand": ("gsearch", "nonbrand"), "direct": (None, None)}


def _frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _tables(spark, sessions=(), views=(), orders=()):
    """Sessions (user, hour, tag), views (session, minutes, url), orders (user, hour)."""
    def at(hours):
        return START + dt.timedelta(hours=hours)

    visits = [{"website_session_id": i, "user_id": u, "created_at": at(h), "is_repeat_session": 0, "utm_source": TAGS[t][0], "utm_campaign": TAGS[t][1]} for i, (u, h, t) in enumerate(sessions, 1)]
    pages = [{"website_pageview_id": i, "website_session_id": s, "created_at": at(m / 60), "pageview_url": u} for i, (s, m, u) in enumerate(views, 1)]
    sales = [{"order_id": i, "user_id": u, "created_at": at(h), "price_usd": 10.0} for i, (u, h) in enumerate(orders, 1)]
    return Tables(_frame(spark, SESSIONS_SCHEMA, visits), _frame(spark, PAGEVIEWS_SCHEMA, pages + pages[:3]), _frame(spark, ORDERS_SCHEMA, sales + sales[:1]))


def test_removal_attribution(spark):
    # Visitor 1: brand, nonbrand, order, order; 2: nonbrand, order, direct; 3: direct; 4: an order alone.
    sessions = [(1, 0, "brand"), (1, 5, "nonbrand"), (2, 0, "nonbrand"), (2, 9, "direct"), (3, 0, "direct")]
    found = customers.removal_attribution(spark, _tables(spark, sessions, orders=[(1, 5), (1, 6), (2, 3), (4, 1)]))
    # From start: 1/4 brand, 1/4 nonbrand, 1/2 direct. Brand leads to nonbrand, nonbrand to an order, direct nowhere.
    effects = {"paid_brand": 0.5, "paid_nonbrand": 1.0, "direct_type_in": 0.0}
    got = {r.channel_group: (r.removal_effect, r.credited_orders) for r in found.collect()}
    assert {k: v[0] for k, v in got.items()} == pytest.approx(effects)
    assert {k: v[1] for k, v in got.items()} == pytest.approx({k: 4 * v / 1.5 for k, v in effects.items()})
    lost = customers.removal_attribution(spark, _tables(spark, sessions)).collect()
    assert len(lost) == 3 and all(r.removal_effect is None and r.credited_orders is None for r in lost)
    assert customers.removal_attribution(spark, _tables(spark)).collect() == []


def test_credits_add_up_to_all_orders(spark, sf001):
    t = Tables.read(spark, sf001)
    total = customers.removal_attribution(spark, t).agg(F.sum("credited_orders")).first()[0]
    assert total == pytest.approx(t.orders.select("order_id").distinct().count())


def test_time_to_first_order(spark):
    # Undecided after 1 and 4 days, bought after 0, 2 and 2 days; one bought before the first visit.
    sessions = [(1, 72, "brand"), (2, 0, "brand"), (3, 0, "brand"), (4, 0, "brand"), (5, 0, "brand"), (6, 9, "brand"), (2, 80, "direct"), (7, 96, "direct")]
    found = customers.time_to_first_order(spark, _tables(spark, sessions, orders=[(3, 23), (4, 48), (5, 71), (5, 90), (6, 8)]))
    assert [tuple(r) for r in found.orderBy("days").collect()] == [("paid_brand", 0, 5, 1, 0.8), ("paid_brand", 2, 3, 2, pytest.approx(0.8 / 3))]


def test_ordered_funnel(spark):
    steps = ["/products", "/the-original-mr-fuzzy", "/cart", "/shipping", "/billing-2", "/thank-you-for-your-order"]
    views = [(1, 5 * i, u) for i, u in enumerate(steps)]  # every step, 25 minutes in all
    views += [(2, 6 * i, u) for i, u in enumerate(steps)]  # exactly 30 minutes
    views += [(3, 7 * i, u) for i, u in enumerate(steps)]  # 28 minutes to the fifth step
    views += [(4, 29, steps[1]), (4, 30, steps[0]), (4, 31, steps[2])]  # out of order
    views += [(5, 0, steps[0]), (5, 20, steps[0]), (5, 45, steps[1]), (5, 50, steps[2]), (5, 51, steps[3])]  # the later start is in time for the third step
    views += [(6, 9, steps[0]), (6, 9, steps[1]), (7, 9, steps[1]), (7, 9, steps[0]), (8, 0, "/home")]  # at the same time, in order of their ids
    rows = reports.ordered_checkout_funnel(spark, _tables(spark, views=views)).orderBy("step_number").collect()
    assert [(r.step, r.sessions) for r in rows] == [("products", 7), ("mrfuzzy", 5), ("cart", 4), ("shipping", 3), ("billing", 3), ("thankyou", 2)]
    assert [r.rate_percent for r in rows] == [87.5, 71.43, 80.0, 75.0, 100.0, 66.67]
    nothing = reports.ordered_checkout_funnel(spark, _tables(spark)).collect()
    assert [(r.sessions, r.rate_percent) for r in nothing] == [(0, None)] * 6


def test_anomalies(spark):
    quiet = [(1, 24 * day + h, "brand") for day in range(70) for h in range(9) if day != 30]
    peak = [(2, 24 * 40, "brand")] * 40
    found = {(r.day - START.date()).days: r for r in traffic_health.traffic_anomalies(spark, _tables(spark, quiet + peak)).collect()}
    assert len(found) == 70 and {d: r.anomaly for d, r in found.items() if r.anomaly} == {40: "peak"}
    assert (found[30].sessions, found[30].expected, found[30].score) == (0, 9.0, -3.0)
    found = traffic_health.traffic_anomalies(spark, _tables(spark, quiet), threshold=2.9).where("anomaly is not null").collect()
    assert [r.anomaly for r in found] == ["drop"]
    assert [tuple(r)[1:] for r in traffic_health.traffic_anomalies(spark, _tables(spark, quiet[:1])).collect()] == [(1, None, None, None)]


def test_robots(spark):
    views = [(1, 20 * i, "/home") for i in range(100)] + [(2, 20 * i, "/home") for i in range(99)] + [(3, i, "/home") for i in range(200)]
    found = traffic_health.robot_sessions(spark, _tables(spark, views=views[::-1])).collect()
    assert [tuple(r) for r in found] == [(1, 100, START, START + dt.timedelta(minutes=1980), 1200.0, 0.0, 1200.0)]


@pytest.fixture()
def items(spark, scratch):
    def write(*rows):
        """Items (id, order, product, is_primary, day, price)."""
        rows = [{"order_item_id": i, "order_id": o, "product_id": p, "is_primary_item": k, "created_at": START + dt.timedelta(days=d), "price_usd": x, "cogs_usd": 1.0} for i, o, p, k, d, x in rows]
        _frame(spark, ORDER_ITEMS_SCHEMA, rows + rows[:2]).write.parquet(f"{scratch}/web_order_items.parquet")
        return scratch

    return write


def test_price_periods(spark, items):
    folder = items((1, 1, 1, 1, 0, 50.0), (2, 2, 1, 1, 0, 50.0), (3, 3, 1, 1, 0, 45.0), (4, 4, 1, 1, 3, 45.0), (5, 5, 1, 1, 9, 50.0), (6, 5, 1, 0, 9, 29.99))
    found = sorted(tuple(r) for r in price_changes(spark, folder).collect())
    day = [START + dt.timedelta(days=d) for d in range(10)]
    assert found == [(1, 0, 1, 29.99, day[9], day[9], 1), (1, 1, 1, 50.0, day[0], day[0], 2), (1, 1, 2, 45.0, day[0], day[3], 2), (1, 1, 3, 50.0, day[9], day[9], 1)]


def test_product_pairs(spark, items):
    folder = items((1, 1, 1, 1, 0, 50.0), (2, 1, 2, 0, 0, 30.0), (3, 2, 1, 1, 0, 50.0), (4, 3, 1, 1, 0, 50.0), (5, 3, 2, 0, 0, 30.0), (6, 3, 1, 0, 0, 30.0), (7, 4, 2, 0, 0, 30.0))
    assert sorted(tuple(r) for r in product_pairs(spark, folder).collect()) == [(1, 1, 1, 33.33), (1, 2, 2, 66.67)]
