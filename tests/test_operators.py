"""Operators against brute-force Python over the same generated rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from test_random_tables import generate

from visitlens.operators.funnel import variant_completion
from visitlens.operators.landing import (
    bounced_sessions,
    first_pageview,
    landing_by_time,
    page_popularity,
)
from visitlens.sources.tables import PAGEVIEWS_SCHEMA


@pytest.fixture(scope="module", params=(5, 17))
def rows(request):
    _, views, _ = generate(request.param, n_sessions=300)
    return views


@pytest.fixture(scope="module")
def views(spark, rows):
    return spark.createDataFrame(rows, PAGEVIEWS_SCHEMA).repartition(4)


def _distinct(rows):
    return {r[0]: r for r in rows}.values()


def _by_session(rows):
    out = defaultdict(list)
    for pid, at, sid, url in _distinct(rows):
        out[sid].append((pid, at, url))
    return out


def test_landing_by_time_keeps_every_tie(views, rows):
    want = Counter()
    for sid, vs in _by_session(rows).items():
        first = min(at for _, at, _ in vs)
        want.update((sid, first, url) for _, at, url in vs if at == first)
    assert Counter(tuple(r) for r in landing_by_time(views).collect()) == want


def test_first_pageview_and_bounces(views, rows):
    sessions = _by_session(rows)
    got = {r[0]: tuple(r[1:4]) for r in first_pageview(views).collect()}
    want = {sid: (min(vs)[0], min(vs)[2], min(at for _, at, _ in vs)) for sid, vs in sessions.items()}
    assert got == want
    bounced = {r[0]: (r[1], r[2]) for r in bounced_sessions(views).collect()}
    assert bounced == {sid: (vs[0][2], vs[0][1]) for sid, vs in sessions.items() if len(vs) == 1}


def test_page_popularity(views, rows):
    want = Counter(url for _, _, _, url in _distinct(rows))
    assert {r[0]: r[1] for r in page_popularity(views).collect()} == dict(want)


def test_variant_completion_counts_overlaps(views, rows):
    sessions = _by_session(rows)
    want = {}
    for label, url in ((1, "/billing"), (2, "/billing-2")):
        exposed = [sid for sid, vs in sessions.items() if any(u == url for _, _, u in vs)]
        done = [s for s in exposed if any(u == "/thank-you-for-your-order" for _, _, u in sessions[s])]
        if exposed:
            want[label] = (len(exposed), len(done))
    got = variant_completion(views, {"/billing": 1, "/billing-2": 2}).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == want


def test_session_depth_takes_more_tasks_for_more_views(spark, monkeypatch):
    from visitlens.operators import landing

    monkeypatch.setattr(landing, "VIEWS_PER_TASK", 10, raising=False)
    views = [(1, i % 40) for i in range(80)] + [(i, 100 + i) for i in range(2, 12)] + [(None, 200), (12, None)]
    found = landing.session_depth(spark.createDataFrame(views, "website_session_id long, website_pageview_id long"))
    assert {r[0]: r[1] for r in found.collect()} == {1: 40, **dict.fromkeys(range(2, 12), 1), None: 1, 12: 0}
    assert found.rdd.getNumPartitions() == 10
