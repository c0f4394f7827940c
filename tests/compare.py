"""Helpers to compare a Spark result with a DuckDB oracle as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from visitlens.plans import customers, jobs, operator_reports, page_test_value, products, reports, traffic_health
from visitlens.sources import load
from visitlens.streaming import streams

TABLES = ("website_sessions", "website_pageviews", "web_orders", "web_order_items")


REPORTS = (operator_reports, reports, customers, page_test_value, products, traffic_health)
# Jobs that write tables take a target folder; reports do not.
WRITERS = (jobs, load, streams)


def build(name: str, spark, folder: str, scratch: str):
    """The result of the report or job called ``name``."""
    for module in REPORTS:
        if hasattr(module, name):
            return getattr(module, name)(spark, folder)
    for module in WRITERS:
        if hasattr(module, name):
            return getattr(module, name)(spark, folder, target=scratch)
    raise LookupError(name)


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def diff(a: list[tuple], b: list[tuple], limit: int = 10) -> str:
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"only in spark: {only_a}\nonly in oracle: {only_b}"


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    return Counter(a) == Counter(b)
