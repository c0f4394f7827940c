"""visitlens: web-traffic analytics for an online shop, built on Spark DataFrames.

The library reads three clickstream tables (sessions, pageviews and orders) and
computes landing pages, bounce rates, checkout funnels, page-variant tests,
traffic-channel mixes and conversion trends.  Every report is a lazy
``DataFrame`` built only from Spark's built-in expressions, so Catalyst can push
filters and column selections into the Parquet scan and run partial
aggregation before each shuffle.

Packages:

* ``visitlens.sources``   - table schemas, readers, cleaning loaders, batch merges
* ``visitlens.functions`` - column expressions: time windows, weeks, months,
  exact half-up ratios, traffic-channel labels
* ``visitlens.operators`` - reusable per-session building blocks
  (landing pages, depth, funnels, conversion, segment pivots, checks)
* ``visitlens.plans``     - the reports themselves and the jobs that write tables
* ``visitlens.streaming`` - the same results maintained from streamed input
"""

from visitlens.sources.tables import Tables

__all__ = ["Tables"]
