"""Sessions and pageviews with odd spellings repaired, for reports that match text exactly."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.sources import storage
from visitlens.sources.tables import PAGEVIEWS, SESSIONS, read_table, table_path

BLANKS = " \t\n\r"


def _lower(text: Column) -> Column:
    """A to Z in lower case; other letters stay."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normal_tag(text: Column) -> Column:
    """A tag without outer white space, in lower case; null if nothing is left."""
    return F.nullif(_lower(F.btrim(text, F.lit(BLANKS))), F.lit(""))


def normal_site(referer: Column) -> Column:
    """The referring site alone, without path and query, as a tag."""
    return normal_tag(F.regexp_replace(referer, r"(?s)^(.*?://[^/?#]*).*$", "$1"))


def normal_path(url: Column) -> Column:
    """A page's path in lower case, without query, fragment, outer white space and final slashes."""
    path = F.regexp_replace(url, r"(?s)[?#].*$", "")
    bare = F.rtrim(F.ltrim(path, F.lit(BLANKS)), F.lit(BLANKS + "/"))
    return F.when(bare != "", _lower(bare)).when(F.contains(path, F.lit("/")), F.lit("/"))


def _written(df: DataFrame, spark: SparkSession, job: str, source: str, table: str, target: str | None) -> DataFrame:
    root = target.rstrip("/") if target else storage.job_folder(spark, job, source)
    folder = f"{root}/{storage.input_version(spark, [table_path(source, table)])}"
    return spark.read.parquet(storage.write_once(df, folder))


def normalized_sessions(spark: SparkSession, source: str, *, target: str | None = None) -> DataFrame:
    """Write and return all sessions with repaired tags, devices and referring sites."""
    tags = {c: normal_tag(F.col(c)) for c in ("utm_source", "utm_campaign", "utm_content", "device_type")}
    rows = read_table(spark, source, SESSIONS).withColumns(tags | {"http_referer": normal_site(F.col("http_referer"))})
    return _written(rows, spark, "normalized_sessions", source, SESSIONS, target)


def normalized_pageviews(spark: SparkSession, source: str, *, target: str | None = None) -> DataFrame:
    """Write and return all pageviews, repeated rows once, with plain page paths."""
    views = read_table(spark, source, PAGEVIEWS)
    # Spread first, since a task that reads a large file would hold all of its views to compare them.
    rows = views.repartition(*views.columns).distinct().withColumn("pageview_url", normal_path(F.col("pageview_url")))
    return _written(rows, spark, "normalized_pageviews", source, PAGEVIEWS, target)
