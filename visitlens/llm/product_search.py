"""Exact search for the largest inner products, with vectors bucketed by length.

Buckets hold vectors of similar length, longest first. A query's k-th best product with the
longest bucket is a first bound. Against another bucket's largest length the bound becomes
a local cosine threshold: above 1 the bucket is passed over, a high one prunes by the
query's strongest coordinate, a low one by the vectors' lengths. Products are computed for
what is left, so that the result is exact.

A task holds some of the queries while some of the buckets pass by, and raises each query's
bound as it finds better products. No table is sent to all machines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.shared import saved
from visitlens.llm.vectors import best, matrix, packed, usable

STEPS = 64
BUCKET = 4096
QUERIES = 512
#: Buckets are dealt to at most so many groups, each of which every query visits once.
GROUPS = 64
#: Bytes of queries that a task holds at once.
HELD = 64 << 20
#: From this local cosine threshold on, one coordinate prunes more than the lengths do.
STEEP = 0.8


def _buckets(batches: Iterable[pa.RecordBatch], width: int, size: int) -> Iterator[pa.RecordBatch]:
    """Rows of up to ``size`` vectors in the order they come, with their greatest length."""
    held: list[pa.RecordBatch] = []

    def rows(end: bool) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        held.clear()
        for lo in range(0, table.num_rows, size):
            part = table.slice(lo, size)
            if part.num_rows < size and not end:
                held.extend(part.to_batches())
                return
            vectors = matrix(part["vector"].combine_chunks(), width)
            top = float(np.sqrt((vectors**2).sum(1)).max())
            values = [[top], [part["vec_id"].combine_chunks().to_numpy().tobytes()], [packed(vectors)]]
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, (pa.float64(), pa.binary(), pa.binary()), strict=True)], ["top", "ids", "vectors"])

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= size:
            yield from rows(end=False)
    if held:
        yield from rows(end=True)


def _bounds(ids: np.ndarray, queries: np.ndarray, other: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Each query's k-th best product with ``vectors``, without itself."""
    products = queries @ vectors.T
    products[ids[:, None] == other] = -np.inf
    if products.shape[1] < k:
        return np.full(len(ids), -np.inf)
    return np.partition(products, products.shape[1] - k, axis=1)[:, products.shape[1] - k]


def candidates(query: np.ndarray, bound: float, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Places of the vectors, longest first, whose product with ``query`` may reach ``bound``."""
    own = float(np.sqrt(query @ query))
    if bound <= 0 or own == 0 or lengths[0] == 0:
        return np.arange(len(vectors) if bound <= 0 else 0)
    local = bound / (own * lengths[0]) * (1 - 1e-9)
    if local > 1:
        return np.arange(0)
    enough = int(np.searchsorted(-lengths, -bound / own * (1 - 1e-9), side="right"))
    if local < STEEP:
        return np.arange(enough)
    focus = int(np.abs(query).argmax())
    angle, spread = np.arccos(np.clip(query[focus] / own, -1, 1)), np.arccos(local)
    share = vectors[:enough, focus] / np.maximum(lengths[:enough], 1e-300)
    return np.flatnonzero((share >= np.cos(min(np.pi, angle + spread)) - 1e-9) & (share <= np.cos(max(0.0, angle - spread)) + 1e-9))


class _Queries:
    """A block of queries with their best products so far, as (place of the query, vec_id, score)."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, k: int):
        self.ids, self.vectors, self.bounds, self.k = ids, vectors, bounds.copy(), k
        self.lengths = np.sqrt((vectors**2).sum(1))
        self.best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def meet(self, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        """Look for better products in one bucket, whose vectors come longest first."""
        with np.errstate(divide="ignore", invalid="ignore"):
            local = self.bounds / (self.lengths * lengths[0])
        # Many queries that need all long vectors take them in one product of matrices.
        wide = np.flatnonzero((self.bounds <= 0) | (local < STEEP))
        found = [self.best]
        if len(wide):
            shortest = (self.bounds[wide] / np.maximum(self.lengths[wide], 1e-300)).min() * (1 - 1e-9)
            enough = len(lengths) if shortest <= 0 else int(np.searchsorted(-lengths, -shortest, side="right"))
            products = self.vectors[wide] @ vectors[:enough].T
            query, at = np.nonzero(products >= self.bounds[wide, None])
            found.append((wide[query], ids[at], products[query, at]))
        for query in np.flatnonzero((self.bounds > 0) & (local >= STEEP)):
            at = candidates(self.vectors[query], self.bounds[query], vectors, lengths)
            score = vectors[at] @ self.vectors[query]
            at, score = at[score >= self.bounds[query]], score[score >= self.bounds[query]]
            found.append((np.full(len(at), query), ids[at], score))
        query, other, score = (np.concatenate(c) for c in zip(*found, strict=True))
        if len(query) == len(self.best[0]):
            return
        keep = self.ids[query] != other
        query, other, score = query[keep], other[keep], score[keep]
        order = np.lexsort((other, -score, query))
        query, other, score = query[order], other[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.bounds[query[rank == self.k - 1]] = score[rank == self.k - 1]
        self.best = tuple(c[rank < self.k] for c in (query, other, score))


def _products(batches: Iterable[pa.RecordBatch], k: int, width: int) -> Iterator[pa.RecordBatch]:
    """The best products of each cell's queries, which come before its buckets."""
    cell, held = None, []

    def results() -> Iterator[pa.RecordBatch]:
        for block in held:
            query, other, score = block.best
            yield pa.RecordBatch.from_arrays([pa.array(block.ids[query]), pa.array(other), pa.array(score.astype(np.int64))], ["query_id", "vec_id", "score"])

    for batch in batches:
        for place in range(batch.num_rows):
            row = batch.slice(place, 1).to_pylist()[0]
            if row["cell"] != cell:
                yield from results()
                cell, held = row["cell"], []
            ids, vectors = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"]).reshape(-1, width)
            if row["bounds"] is not None:
                held.append(_Queries(ids, vectors, np.frombuffer(row["bounds"]), k))
                continue
            lengths = np.sqrt((vectors**2).sum(1))
            order = np.argsort(-lengths, kind="stable")
            ids, vectors, lengths = ids[order], vectors[order], lengths[order]
            for block in held:
                block.meet(ids, vectors, lengths)
    yield from results()


def largest_products(vectors: DataFrame, *, every: int = 20, k: int = 20, scale: int = 64) -> DataFrame:
    """The k largest inner products of each query: query_id, rank, vec_id and score.

    Components count as floor(scale * x). Queries are the rows of ``vectors`` (vec_id,
    embedding) whose vec_id is divisible by ``every``; a query is not its own result. Equal
    scores rank by vec_id. Vectors that are null or hold null or non-finite components take
    no part, nor do rows without a vec_id; shorter vectors end in zeros. Products are exact
    as long as they stay below 2**53.
    """
    whole = F.transform(F.col("embedding"), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    size = int(min(max(n // STEPS, 256), BUCKET))
    form = "top double, ids binary, vectors binary"
    ordered = rows.withColumn("length", length).repartitionByRange(F.desc("length"), F.col("vec_id")).sortWithinPartitions(F.desc("length"), "vec_id")
    buckets = saved(ordered.select("vec_id", "vector").mapInArrow(partial(_buckets, width=width, size=size), form), "buckets")
    # The longest bucket is found by narrow columns, so that only one bucket's vectors come here.
    longest_key = buckets.agg(F.max(F.struct("top", F.length("ids"), F.xxhash64("ids").alias("key")))["key"]).first()[0]
    first = buckets.where(F.xxhash64("ids") == longest_key).limit(1).collect() if longest_key is not None else []
    ids, longest = (np.frombuffer(first[0]["ids"], np.int64), np.frombuffer(first[0]["vectors"]).reshape(-1, width)) if first else (np.zeros(0, np.int64), np.zeros((0, width)))

    def bounded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _buckets(batches, width, QUERIES):
            own, queries = np.frombuffer(batch["ids"][0].as_py(), np.int64), np.frombuffer(batch["vectors"][0].as_py()).reshape(-1, width)
            bounds = _bounds(own, queries, ids, longest, k)
            yield pa.RecordBatch.from_arrays([batch["ids"], batch["vectors"], pa.array([bounds.tobytes()], pa.binary())], ["ids", "vectors", "bounds"])

    queries = saved(rows.where(F.col("vec_id") % every == 0).mapInArrow(bounded, "ids binary, vectors binary, bounds binary"), "queries")
    # Cells pair each part of the queries with each group of buckets.
    groups = min(max(buckets.count(), 1), GROUPS)
    parts = 1 + (queries.agg(F.sum(F.length("vectors"))).first()[0] or 0) // HELD

    def dealt(table: DataFrame, own: int, others: int, cell: Callable[[Column, Column], Column]) -> DataFrame:
        """Each row in one of ``own`` shares, once for each of the ``others``."""
        share = F.pmod(F.xxhash64("ids"), F.lit(own).cast("long"))
        every_other = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias("other")
        return table.select("*", every_other).withColumn("cell", cell(share, F.col("other"))).drop("other")

    visits = dealt(queries.withColumn("top", F.lit(None).cast("double")), parts, groups, lambda part, group: part * groups + group)
    visited = dealt(buckets.withColumn("bounds", F.lit(None).cast("binary")), groups, parts, lambda group, part: part * groups + group)
    cells = visits.unionByName(visited).repartition(parts * groups, "cell").sortWithinPartitions("cell", F.col("bounds").isNull(), F.desc("top"))
    found = cells.select("cell", "ids", "vectors", "bounds").mapInArrow(partial(_products, k=k, width=width), "query_id long, vec_id long, score long")
    return best(found, k, largest=True)


def products(spark: SparkSession, source: str) -> DataFrame:
    """The 20 largest products for every twentieth vector of the table ``embeddings``."""
    return largest_products(spark.read.parquet(f"{source}/embeddings.parquet"))
