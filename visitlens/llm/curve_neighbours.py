"""Approximate nearest neighbours along several shifted Hilbert curves.

Vectors are projected on their strongest directions, which a bounded sample gives. Each of
CURVES curves runs through a rotated and shifted copy of that space; Spark orders all
vectors along each curve by a range partitioning. A query is compared with the vectors
within its window on every curve, by exact distance on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.llm.shared import saved
from visitlens.llm.vectors import best, matrix, packed, usable

CURVES = 8
DIRECTIONS = 8
BITS = 7
#: Vectors that fit the projection, at most, chosen by a hash of their ids.
SAMPLE = 10_000
#: The share of all vectors that a window reaches to either side of its query. Vectors that
#: spread evenly in many directions need wide windows; closer-knit ones do with less.
REACH = 0.12
#: A window holds at least so many blocks to either side, of BLOCK vectors at most.
STEPS = 4
BLOCK = 8192


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of points with whole coordinates below 2**bits (rows of ``cells``)."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    # Undo, from the coarsest level, the reflections and swaps that each sub-cube applies.
    level = 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for i in range(n):
            upper = (x[i] & level) != 0
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        turn ^= np.where(x[n - 1] & level, level - 1, 0)
        level >>= 1
    x ^= turn
    keys = np.zeros_like(turn)
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            keys = keys << 1 | (x[i] >> b & 1)
    return keys


class Curves:
    """The projection, rotations and shifts that give a vector its key on every curve."""

    def __init__(self, sample: np.ndarray, seed: int = 7):
        self.centre = sample.mean(0)
        directions = np.linalg.svd(sample - self.centre, full_matrices=False)[2][:DIRECTIONS]
        near = (sample - self.centre) @ directions.T
        self.radius = max(float(np.abs(near).max()) * np.sqrt(directions.shape[0]) / 2, 1e-300)
        draw = np.random.default_rng(seed)
        turns = [np.linalg.qr(draw.normal(size=(len(directions),) * 2))[0] for _ in range(CURVES)]
        self.axes = [directions.T @ t for t in turns]
        self.shifts = draw.uniform(0, 1, (CURVES, len(directions)))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        out = []
        for axes, shift in zip(self.axes, self.shifts, strict=True):
            place = ((vectors - self.centre) @ axes / self.radius + 1) / 3 + shift / 3
            out.append(hilbert_keys(np.clip(place * 2**BITS, 0, 2**BITS - 1).astype(np.int64), BITS))
        return np.stack(out, 1)


def _keyed(batches: Iterable[pa.RecordBatch], curves: Curves, width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            vectors = matrix(batch.column("vector"), width)
            keys = pa.FixedSizeListArray.from_arrays(pa.array(curves.keys(vectors).ravel()), CURVES).cast(pa.list_(pa.int64()))
            rows = pa.array([packed(v) for v in vectors], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), rows, keys], ["vec_id", "vector", "keys"])


def _blocks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """One row for every ``size`` neighbours on a curve, numbered within the partition."""
    part, number = TaskContext.get().partitionId(), 0

    def block(rows: pa.Table) -> pa.RecordBatch:
        ids, vectors = rows["vec_id"].combine_chunks().to_numpy(), b"".join(rows["vector"].to_pylist())
        values = [[part], [number], [rows["curve"][0].as_py()], [ids.tobytes()], [vectors]]
        kinds = (pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], ["part", "number", "curve", "ids", "vectors"])

    held = None
    for batch in batches:
        held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        while held.num_rows > size or held.num_rows and held["curve"][0] != held["curve"][-1]:
            same = int(np.searchsorted(held["curve"].to_numpy(), held["curve"][0].as_py(), side="right"))
            yield block(held.slice(0, min(size, same)))
            held, number = held.slice(min(size, same)), number + 1
    if held is not None and held.num_rows:
        yield block(held)


def _members(batches: Iterable[pa.RecordBatch], every: int, width: int) -> Iterator[pa.RecordBatch]:
    """The queries among the blocks' vectors."""
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.frombuffer(row["ids"], np.int64)
            vectors = np.frombuffer(row["vectors"]).reshape(len(ids), width)
            chosen = np.flatnonzero(ids % every == 0)
            columns = [np.full(len(chosen), row["curve"], np.int32), np.full(len(chosen), row["place"], np.int64), ids[chosen]]
            rows = pa.array([packed(v) for v in vectors[chosen]], pa.binary())
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), rows], ["curve", "place", "query_id", "query"])


def _nearest(batches: Iterable[pa.RecordBatch], k: int, width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.frombuffer(row["ids"], np.int64)
            vectors = np.frombuffer(row["vectors"]).reshape(len(ids), width)
            out = []
            for query in row["queries"]:
                score = np.sqrt(((vectors - np.frombuffer(query["query"])) ** 2).sum(1))
                at = np.flatnonzero(ids != query["query_id"])
                at = at[np.lexsort((ids[at], score[at]))[:k]]
                out.append((np.full(len(at), query["query_id"]), ids[at], score[at]))
            columns = [pa.array(np.concatenate(c)) for c in zip(*out, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, *, every: int = 100, k: int = 10, reach: float = REACH) -> DataFrame:
    """The k nearest vectors found for each query: query_id, rank, vec_id and score (Euclidean distance).

    Queries are the rows of ``vectors`` (vec_id, embedding) whose vec_id is divisible by
    ``every``; a query is not its own neighbour. Equal distances rank by vec_id. Vectors
    that are null, zero, or hold null or non-finite components take no part, nor do rows
    without a vec_id; shorter vectors end in zeros. Rows that share a vec_id count as one
    neighbour, at their smallest distance.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(usable(F.col("vector")) & F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0))
    n, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    if not n:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    curves = Curves(matrix(sample["vector"].combine_chunks(), width))
    size = int(min(max(n * reach / STEPS, 16), BLOCK))
    keyed = rows.mapInArrow(partial(_keyed, curves=curves, width=width), "vec_id long, vector binary, keys array<long>")
    keyed = keyed.select("vec_id", "vector", F.posexplode("keys").alias("curve", "key"))
    order = ["curve", "key", "vec_id"]
    ordered = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = saved(ordered.select("curve", "vec_id", "vector").mapInArrow(partial(_blocks, size=size), "part int, number long, curve int, ids binary, vectors binary"), "blocks")
    counts = blocks.groupBy("part").count()
    before = counts.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    blocks = blocks.join(before, "part").select("curve", (F.col("before") + F.col("number")).alias("place"), "ids", "vectors")

    steps = int(np.ceil(n * reach / size))
    queries = blocks.mapInArrow(partial(_members, every=every, width=width), "curve int, place long, query_id long, query binary")
    near = F.explode(F.sequence(F.col("place") - steps, F.col("place") + steps)).alias("place")
    queries = queries.select("curve", near, F.struct("query_id", "query").alias("q")).groupBy("curve", "place").agg(F.collect_list("q").alias("queries"))
    met = queries.join(blocks, ["curve", "place"]).select("ids", "vectors", "queries")
    found = met.mapInArrow(partial(_nearest, k=k, width=width), "query_id long, vec_id long, score double")
    return best(found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")), k, largest=False)


def neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Ten neighbours for every hundredth vector of the table ``embeddings``."""
    return nearest(spark.read.parquet(f"{source}/embeddings.parquet"))
