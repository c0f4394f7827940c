"""Batch merges equal a single load of all batches, and are safe to rerun."""

from __future__ import annotations

import datetime as dt

import edge

from visitlens.plans.incremental import SessionFactsTable
from visitlens.plans.reports import session_facts_frame
from visitlens.sources import storage
from visitlens.sources.load import CONFLICT, clean_table
from visitlens.sources.merge import KeyedStore
from visitlens.sources.tables import (
    ORDERS,
    PAGEVIEWS,
    PAGEVIEWS_SCHEMA,
    SESSIONS,
    SESSIONS_SCHEMA,
    Tables,
)

T0 = dt.datetime(2012, 6, 19, 10, 0)


def _session(sid, src="gsearch", at=T0):
    return (sid, at, 7, 0, src, "nonbrand", None, "desktop", None)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_session_batches_merge_like_one_load(spark, scratch):
    # Batches invented for the test: a late session, a repeat, a conflict across batches, a bad row.
    b1 = [_session(1), _session(2), _session(3)]
    b2 = [_session(2), _session(4, at=T0 - dt.timedelta(days=3)), _session(3, src="bsearch")]
    b3 = [_session(5), (None, T0, 1, 0, None, None, None, None, None), _session(3)]
    batches = [(f"b{i}", spark.createDataFrame(rows, SESSIONS_SCHEMA)) for i, rows in enumerate([b1, b2, b3])]
    store = KeyedStore(spark, f"{scratch}/s", SESSIONS)
    for batch_id, raw in batches:
        assert store.apply(batch_id, raw)
    merged = _rows(store.clean())
    whole, _ = clean_table(spark.createDataFrame(b1 + b2 + b3, SESSIONS_SCHEMA), SESSIONS)
    assert merged == _rows(whole)
    assert [r[0] for r in merged] == [1, 2, 4, 5]
    reasons = sorted(r["reason"] for r in store.quarantine().collect())
    # Both batch rows of id 3 after the first, the withdrawn stored row, and the NULL key.
    assert reasons == sorted([CONFLICT] * 3 + ["missing website_session_id"])
    # Applying a batch again, by id or by content, changes nothing.
    assert not store.apply("b1", batches[1][1])
    store.apply("b1-again", batches[0][1])
    assert _rows(store.clean()) == merged


def test_pageview_batches_drop_stored_deliveries(spark, scratch):
    # Views invented for the test; view 13 arrives late with a high id but an early time.
    b1 = [(10, T0, 1, "/home"), (11, T0, 1, "/products")]
    b2 = [(11, T0, 1, "/products"), (12, T0, 2, "/home"), (13, T0 - dt.timedelta(hours=5), 1, "/lander-1")]
    store = KeyedStore(spark, f"{scratch}/p", PAGEVIEWS)
    store.apply("one", spark.createDataFrame(b1, PAGEVIEWS_SCHEMA))
    store.apply("two", spark.createDataFrame(b2, PAGEVIEWS_SCHEMA))
    assert [r[0] for r in _rows(store.clean())] == [10, 11, 12, 13]
    assert store.quarantine().count() == 0


def test_a_batch_meets_the_stored_rows_in_one_shuffle(spark, scratch, monkeypatch):
    plans, write = {}, storage.write_once

    def noted(df, target, **options):
        plans[target.rsplit("/", 1)[-1]] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, target, **options)

    monkeypatch.setattr(storage, "write_once", noted)
    store = KeyedStore(spark, f"{scratch}/once", SESSIONS)
    for i in (1, 2):
        store.apply(f"b{i}", spark.createDataFrame([_session(1), _session(i)], SESSIONS_SCHEMA))
    assert plans["rows"].count("hashpartitioning") == 1


def test_rejects_are_sought_only_where_files_hold_nulls(spark, scratch, monkeypatch):
    plans, write = {}, storage.write_once

    def noted(df, target, **options):
        plans[target.rsplit("/", 1)[-1]] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, target, **options)

    monkeypatch.setattr(storage, "write_once", noted)
    # Sessions invented for the test; one has no id.
    spark.createDataFrame([_session(1), _session(None)], SESSIONS_SCHEMA).write.parquet(f"{scratch}/raw")
    store = KeyedStore(spark, f"{scratch}/store", SESSIONS)
    store.apply("b", spark.read.parquet(f"{scratch}/raw"))
    assert [r.reason for r in store.quarantine().collect()] == ["missing website_session_id"]
    # One read for the rejects, by the files' own count of NULLs, and one of the rows just written.
    assert plans["quarantine"].count("FileScan") == 2
    assert "Or(IsNull(website_session_id),IsNull(created_at))" in plans["quarantine"]


def test_incremental_facts_match_full_build(spark, scratch):
    t = edge.tables(spark)
    sessions, views, orders = t.sessions, t.pageviews, t.orders
    # Views and orders of a session arrive before and after its session row.
    batches = [
        ("a", {PAGEVIEWS: views.where("website_pageview_id % 2 = 0"), ORDERS: orders.where("order_id = 1")}),
        ("b", {SESSIONS: sessions.where("website_session_id <= 6")}),
        ("c", {SESSIONS: sessions.where("website_session_id > 6"), PAGEVIEWS: views}),
        ("d", {ORDERS: orders}),
    ]
    table = SessionFactsTable(spark, f"{scratch}/f")
    received = {SESSIONS: sessions.limit(0), PAGEVIEWS: views.limit(0), ORDERS: orders.limit(0)}
    for batch_id, batch in batches:
        table.apply(batch_id, batch)
        for name, rows in batch.items():
            received[name] = received[name].unionByName(rows)
        so_far = Tables(received[SESSIONS], received[PAGEVIEWS], received[ORDERS])
        assert _rows(table.current()) == _rows(session_facts_frame(so_far))
    assert not table.apply("d", batches[3][1])
    assert table.current().count() == 12


def test_incremental_facts_rewrite_only_touched_months(spark, scratch):
    t = edge.tables(spark)
    table = SessionFactsTable(spark, f"{scratch}/f")
    table.apply("all", {SESSIONS: t.sessions, PAGEVIEWS: t.pageviews, ORDERS: t.orders})
    before = table._manifest(table._versions()[-1][2])
    assert sorted(before) == [
        "session_month=2012-06", "session_month=2012-07", "session_month=2012-09",
        "session_month=2012-12", "session_month=2013-01",
    ]
    # A late view of session 8 (September 2012) touches only that month.
    late = spark.createDataFrame([(84, T0, 8, "/products")], PAGEVIEWS_SCHEMA)
    assert table.apply("late", {PAGEVIEWS: late})
    after = table._manifest(table._versions()[-1][2])
    assert sorted(after) == sorted(before)
    assert {m for m in after if after[m] != before[m]} == {"session_month=2012-09"}
    facts = {r[0]: r for r in table.current().collect()}
    assert len(facts) == 12 and facts[8]["pageview_count"] == 5


def test_batch_resumed_after_another_keeps_ids_single(spark, scratch, monkeypatch):
    store = KeyedStore(spark, scratch, SESSIONS)
    rows = edge.tables(spark).sessions
    first, second = rows.where("website_session_id in (1, 2)"), rows.where("website_session_id in (2, 3)")
    with monkeypatch.context() as m:
        m.setattr(storage, "create_text", lambda spark, path, text, write=storage.create_text: None if path.endswith("_APPLIED") else write(spark, path, text))
        store.apply("a", first)
    store.apply("b", second)
    store.apply("a", first)
    assert sorted(r.website_session_id for r in store.clean().collect()) == [1, 2, 3]
