"""Shared steps for searches over a table of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is not null and all of its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) != float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column's vectors as rows of doubles; shorter ones end in zeros."""
    column = column.cast(pa.list_(pa.float64()))
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy()
    if (sizes == width).all():
        return values.reshape(-1, width)
    table = np.zeros((len(column), width))
    table[np.arange(width) < sizes[:, None]] = values
    return table


def packed(table: np.ndarray) -> bytes:
    return np.ascontiguousarray(table).tobytes()


def best(found: DataFrame, k: int, *, largest: bool) -> DataFrame:
    """The k best of each query's (query_id, vec_id, score), ranked from 1, ties to the smaller vec_id."""
    order = [F.col("score").desc() if largest else F.col("score").asc(), F.col("vec_id").asc()]
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
