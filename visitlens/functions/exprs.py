"""Column expressions: time windows, calendar buckets, exact ratios, channel labels.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and literals fold into Parquet filters.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Dates accepted as window bounds: ISO text ("2012-06-19" or with a time) or date objects.


def ts(value: "str | _dt.date | _dt.datetime") -> Column:
    """A zone-less timestamp literal.  A bare date means its midnight."""
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value if " " in value else f"{value} 00:00:00"
    return F.lit(text).cast(T.TimestampNTZType())


@dataclass(frozen=True)
class TimeWindow:
    """A range of times; either bound may be absent, open or closed.

    Bounds given as dates mean midnight, so a closed upper bound of
    ``2012-07-28`` includes only the instant 2012-07-28 00:00:00 of that day.
    The test is on the raw timestamp, never on a date cast of it, so Parquet
    min/max statistics can skip row groups.
    """

    lo: "str | _dt.date | None" = None
    hi: "str | _dt.date | None" = None
    lo_open: bool = False
    hi_open: bool = False

    def contains(self, col: "Column | str") -> Column:
        c = F.col(col) if isinstance(col, str) else col
        cond = F.lit(True)
        if self.lo is not None:
            cond = cond & ((c > ts(self.lo)) if self.lo_open else (c >= ts(self.lo)))
        if self.hi is not None:
            cond = cond & ((c < ts(self.hi)) if self.hi_open else (c <= ts(self.hi)))
        return cond

    @classmethod
    def closed(cls, lo, hi) -> "TimeWindow":
        return cls(lo, hi)

    @classmethod
    def open(cls, lo, hi) -> "TimeWindow":
        return cls(lo, hi, lo_open=True, hi_open=True)

    @classmethod
    def before(cls, hi) -> "TimeWindow":
        return cls(None, hi, hi_open=True)

    @classmethod
    def until(cls, hi) -> "TimeWindow":
        return cls(None, hi)


ALL_TIME = TimeWindow()


def epoch_minutes(col: "Column | str") -> Column:
    """Whole minutes from 1970 to a zone-less timestamp, whatever the session's time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_date(F.to_date(c)).cast("long") * 1440 + F.hour(c) * 60 + F.minute(c)


def epoch_seconds(col: "Column | str") -> Column:
    """Seconds from 1970 to a zone-less timestamp, to the microsecond, as a decimal."""
    c = F.col(col) if isinstance(col, str) else col
    return epoch_minutes(c) * 60 + F.extract(F.lit("SECOND"), c)


def week_start_monday(col: "Column | str") -> Column:
    """The Monday on or before the date of ``col``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(F.to_date(c), "week")


def week_start_sunday(col: "Column | str") -> Column:
    """The Sunday on or before the date of ``col``.

    Weeks run Sunday to Saturday and do not split at New Year.  Spark's
    ``dayofweek`` is 1 for Sunday.
    """
    d = F.to_date(F.col(col) if isinstance(col, str) else col)
    return F.date_sub(d, F.dayofweek(d) - 1)


def month_label(col: "Column | str") -> Column:
    """``yyyy-MM`` of a zone-less timestamp (via its date, so no zone shift)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(F.to_date(c), "yyyy-MM")


def ratio_half_up(num: "Column | str", den: "Column | str", places: int, scale: int = 1) -> Column:
    """``scale * num / den`` rounded half up to ``places`` decimals, as a double.

    The rounding is done on exact integers: with ``u = 10**places`` the result
    is ``floor((2*scale*u*num + den) / (2*den)) / u``.  Rounding a double
    quotient instead can land on the wrong side of a half (23/160 as a
    percentage is 14.375 exactly, but 14.37499... as a double).  A zero
    denominator gives NULL.  Counts must be non-negative.  The products are
    taken in ``decimal(38,0)`` and divided with Spark's integral ``div``, so
    nothing overflows for any 64-bit count.
    """
    n = (F.col(num) if isinstance(num, str) else num).cast("decimal(38,0)")
    d = F.nullif(F.col(den) if isinstance(den, str) else den, F.lit(0)).cast("decimal(38,0)")
    u = 10**places
    quotient = F.call_function("div", n * F.lit(2 * scale * u) + d, d * F.lit(2))
    return quotient.cast("double") / F.lit(float(u))


# Referers that mark a visit from a search engine when it carries no paid tag.
SEARCH_REFERERS = ("https://www.gsearch.com", "https://www.bsearch.com")


def channel_group(
    source: "Column | str" = "utm_source",
    campaign: "Column | str" = "utm_campaign",
    referer: "Column | str" = "http_referer",
    search_referers: tuple[str, ...] = SEARCH_REFERERS,
) -> Column:
    """Traffic channel of a session; the first rule that holds wins.

    1. ``organic_search``: no source tag and a search-engine referer
    2. ``paid_nonbrand``: campaign ``nonbrand``
    3. ``paid_brand``: campaign ``brand``
    4. ``direct_type_in``: neither a source tag nor a referer
    5. otherwise NULL

    Text is matched exactly, so case and spaces count.
    """
    s = F.col(source) if isinstance(source, str) else source
    c = F.col(campaign) if isinstance(campaign, str) else campaign
    r = F.col(referer) if isinstance(referer, str) else referer
    return (
        F.when(s.isNull() & r.isin(*search_referers), F.lit("organic_search"))
        .when(c == "nonbrand", F.lit("paid_nonbrand"))
        .when(c == "brand", F.lit("paid_brand"))
        .when(s.isNull() & r.isNull(), F.lit("direct_type_in"))
    )
