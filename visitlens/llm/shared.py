"""Tables that the steps of a job hand to each other through the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.sources.storage import work_root

#: A side of a join is broadcast up to so many bytes; beyond, Spark shuffles both sides.
BROADCAST_BYTES = 64 << 20


def new_folder(spark, name: str) -> str:
    """A path for one run's files under ``spark.checkpoint.dir``."""
    return f"{work_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back: later steps neither repeat its work nor need its executors."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, row_bytes: int | Column) -> DataFrame:
    """``df`` (a saved table) marked for broadcast if its rows, of ``row_bytes`` each, are small enough together."""
    size = df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df
