"""The report suite and session facts resume after a stop without duplicate or partial tables."""

from __future__ import annotations

import edge

from visitlens.plans import jobs
from visitlens.sources import storage


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_suite_resumes_after_a_stop(spark, scratch):
    t = edge.tables(spark)
    clean_run = _rows(jobs.report_suite(spark, t, target=f"{scratch}/clean"))
    assert len(clean_run) == 26

    # A run that stopped half way: the first reports committed, the next one
    # written but never committed (as if the job died before its marker).
    stopped = f"{scratch}/stopped"
    for name, build in jobs.SUITE[:10]:
        storage.write_once(build(spark, t), f"{stopped}/{name}")
    name, build = jobs.SUITE[10]
    build(spark, t).write.parquet(f"{stopped}/{name}/attempt-unfinished")

    resumed = _rows(jobs.report_suite(spark, t, target=stopped))
    assert resumed == clean_run
    for name, _ in jobs.SUITE:
        a = _rows(jobs.suite_table(spark, t, name, target=f"{scratch}/clean"))
        b = _rows(jobs.suite_table(spark, t, name, target=stopped))
        assert a == b, name
    # A third start changes nothing.
    assert _rows(jobs.report_suite(spark, t, target=stopped)) == clean_run


def test_session_facts_written_once(spark, scratch):
    t = edge.tables(spark)
    first = _rows(jobs.session_facts(spark, t, target=scratch))
    second = _rows(jobs.session_facts(spark, t, target=scratch))
    assert first == second and len(first) == 12
