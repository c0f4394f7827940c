"""Streams give the batch results whatever the arrival order, and survive restarts."""

from __future__ import annotations

import datetime as dt

import edge
import pytest
from pyspark.sql import functions as F

from visitlens.functions.exprs import TimeWindow
from visitlens.plans import reports as R
from visitlens.streaming import sinks
from visitlens.streaming import streams as S


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _write_shuffled(t, folder: str, parts: int = 3) -> None:
    """Write each table as several files, rows shuffled and every view delivered twice."""
    t.sessions.orderBy(F.rand(1)).repartition(parts).write.parquet(f"{folder}/website_sessions.parquet")
    views = t.pageviews.unionByName(t.pageviews).orderBy(F.rand(2)).repartition(parts)
    views.write.parquet(f"{folder}/website_pageviews.parquet")
    t.orders.orderBy(F.rand(3)).repartition(parts).write.parquet(f"{folder}/web_orders.parquet")


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("stream-src"))
    _write_shuffled(edge.tables(spark), folder)
    return folder


def _run(start, spark, source, target):
    S._run(start(spark, source, target=target, max_files_per_trigger=1))


def test_session_landings(spark, source, scratch):
    _run(S.start_session_landings, spark, source, scratch)
    got = S.streaming_session_landings(spark, source, target=scratch)
    want = R.first_pageview(spark, edge.tables(spark)).select("website_session_id", "min_pageview_id", "landing_page")
    assert _rows(got) == _rows(want)


def test_weekly_sessions(spark, source, scratch):
    _run(S.start_weekly_sessions_by_source, spark, source, scratch)
    got = S.streaming_weekly_sessions_by_source(spark, source, target=scratch)
    want = R.weekly_sessions_by_source(spark, edge.tables(spark), window=TimeWindow())
    assert _rows(got) == _rows(want)
    assert _rows(got) == [
        (dt.date(2012, 6, 18), 3, 3, 0), (dt.date(2012, 6, 24), 2, 2, 0), (dt.date(2012, 7, 28), 2, 2, 0), (dt.date(2012, 9, 10), 1, 0, 1)
    ]


def test_monthly_conversion_orders_before_sessions(spark, source, scratch):
    _run(S.start_monthly_conversion, spark, source, scratch)
    got = S.streaming_monthly_conversion(spark, source, target=scratch)
    want = R.monthly_conversion(spark, edge.tables(spark), window=TimeWindow())
    assert _rows(got) == _rows(want)


def test_landing_bounce_revises_bounces(spark, source, scratch):
    _run(S.start_landing_bounce, spark, source, scratch)
    got = S.streaming_landing_bounce(spark, source, target=scratch)
    want = R.landing_page_bounce(spark, edge.tables(spark), window=TimeWindow())
    assert _rows(got) == _rows(want)
    # A restart from the checkpoint reads nothing twice.
    again = S.streaming_landing_bounce(spark, source, target=scratch)
    assert _rows(again) == _rows(want)


@pytest.mark.parametrize("name", ["landing_bounce", "monthly_conversion"])
def test_no_session_calls_python(spark, source, scratch, name):
    query = getattr(S, f"start_{name}")(spark, source, target=scratch)
    S._run(query)
    assert "InPandas" not in query._jsq.explainInternal(False)


def test_late_second_view_ends_a_bounce(spark, scratch, tmp_path):
    t = edge.tables(spark)
    folder = str(tmp_path)
    t.sessions.write.parquet(f"{folder}/website_sessions.parquet")
    first = t.pageviews.where("website_pageview_id != 51")
    first.write.parquet(f"{folder}/website_pageviews.parquet")
    before = {r[0]: r[1:] for r in S.streaming_landing_bounce(spark, folder, target=scratch).collect()}
    # Session 5's second view arrives late, in a new file.
    t.pageviews.where("website_pageview_id = 51").write.mode("append").parquet(f"{folder}/website_pageviews.parquet")
    after = {r[0]: r[1:] for r in S.streaming_landing_bounce(spark, folder, target=scratch).collect()}
    assert before["/home"][:2] == (7, 4)
    assert after["/home"][:2] == (7, 3)


@pytest.mark.parametrize("name", ["session_landings", "weekly_sessions_by_source", "monthly_conversion", "landing_bounce"])
def test_restart_after_a_stop_between_output_and_log(spark, source, scratch, name, monkeypatch):
    start, read = getattr(S, f"start_{name}"), getattr(S, f"streaming_{name}")
    want = _rows(read(spark, source, target=f"{scratch}/whole"))
    with monkeypatch.context() as m:
        for sink in (sinks.SnapshotSink, sinks.ChangeLogSink):
            def stopping(self, batch, batch_id, write=sink.__call__):
                write(self, batch, batch_id)
                raise RuntimeError("stopped after the output was written")

            m.setattr(sink, "__call__", stopping)
        with pytest.raises(Exception, match="stopped after"):
            _run(start, spark, source, f"{scratch}/stopped")
    assert _rows(read(spark, source, target=f"{scratch}/stopped")) == want
