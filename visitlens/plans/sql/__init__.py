"""DuckDB statements stating what each report returns, one ``<report>.sql`` file per report.

They are written independently of the Spark plans, with joins and distinct
counts over views named ``website_sessions``, ``website_pageviews`` and
``web_orders``, and serve as test oracles.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}


def oracle_query(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
