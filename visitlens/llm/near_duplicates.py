"""Near-duplicate documents: SetSketch registers find candidate pairs, full shingle sets confirm them.

A text's set holds its distinct runs of five words (A-Z lower-cased); a shorter text is
one run. Its sketch holds, for each of REGISTERS hash functions, the smallest
exponential hash value of the set on a logarithmic scale, truncated to a fixed range.
The register of a union is the maximum of both registers, and two sets agree in a
register with a probability close to their similarity.

1. Texts with equal sets become one class, named for its smallest doc_id.
2. Each band of ROWS registers deals classes into buckets. Every class is paired with
   its bucket's smallest class, so a bucket of n classes gives n - 1 pairs.
3. A likelihood over the registers above, below and equal, with the known set sizes,
   estimates each pair's similarity; pairs far below the threshold go.
4. Each class's most promising pair is confirmed on full sets, then all pairs that still
   join two components.
5. Classes that share a bucket but no component yet are compared with each other, block by
   block, by FINE short hash values. That estimate is sharp enough to leave few pairs to
   confirm, even among thousands of texts just below the threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.components import components
from visitlens.llm.shared import saved, small
from visitlens.llm.texts import mix, parts, run_hashes, word_hashes

WORDS = 5
#: Two sets are near duplicates from this percentage of common to all shingles.
PERCENT = 75
#: At that similarity all 40 bands of 5 miss a pair with a probability of about 2 in 100,000.
BANDS, ROWS = 40, 5
REGISTERS = BANDS * ROWS
#: Registers hold 1 - log(value, SCALE) of values with rate RATE, truncated to 0 to TOP.
SCALE, RATE, TOP = 1.001, 20.0, 65534
#: Estimates err by about 0.03; pairs this far below the threshold are not confirmed.
MARGIN = 0.15

#: Text bytes whose shingles are hashed at once.
SLICE = 2 << 20
#: Hash values of one byte for the close comparison, whose estimates err by about 0.01.
FINE, FINE_MARGIN = 2000, 0.05
#: Classes of a bucket that one task compares with each other, or with as many others.
BLOCK = 1000

_KEYS = mix(np.arange(1, 2 * (REGISTERS + FINE) + 1, dtype=np.uint64))
_XOR, _FACTOR = (_KEYS[::2] >> np.uint64(32)).astype(np.uint32), _KEYS[1::2].astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; none for a text without words."""
    words, bounds = word_hashes(texts, lower=True)
    runs, first = run_hashes(words, bounds, WORDS)
    sets = []
    for i, n in enumerate(np.diff(bounds).tolist()):
        if n >= WORDS:
            run = np.sort(runs[first[i] : first[i + 1]])
            sets.append(run[np.concatenate([[True], run[1:] != run[:-1]])])
        elif n:
            short = run_hashes(words[bounds[i] : bounds[i + 1]], np.array([0, n]), n)[0]
            sets.append(mix(short + np.uint64(n)))
        else:
            sets.append(runs[:0])
    return sets


def _least(sets: list[np.ndarray], functions: range) -> np.ndarray:
    """The smallest value of each set that is not empty under each hash function."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    return np.stack([np.minimum.reduceat((values ^ _XOR[j]) * _FACTOR[j], starts) for j in functions], 1)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """The sketch of each set that is not empty: rows of REGISTERS unsigned 16-bit numbers."""
    exponential = -np.log1p(-(_least(sets, range(REGISTERS)) + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(SCALE)), 0, TOP).astype(np.uint16)


def _sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts(batches, SLICE):
        sets = shingle_sets(part.column("text"))
        full = [s for s in sets if len(s)]
        rows = iter(registers(full) if full else [])
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([next(rows).tobytes() if len(s) else None for s in sets], pa.binary()),
            ],
            ["doc_id", "n_shingles", "set_key", "sketch"],
        )


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """The bucket of each sketch in each band."""
    factor = _KEYS[:REGISTERS].reshape(BANDS, ROWS) | np.uint64(1)
    rows = sketches.reshape(-1, BANDS, ROWS).astype(np.uint64)
    return mix((rows * factor).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def _bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            keys = band_keys(_matrix(batch.column("sketch")))
            owner = np.repeat(batch.column("class_id").to_numpy(), BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(owner)], ["band", "class_id"])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The likeliest Jaccard similarity of pairs of sets, from the rows of their sketches and their sizes.

    Given the similarity, a register of a set is above, below or equal to the other
    set's with known probabilities; their counts are a multinomial sample. Its
    log-likelihood is concave, so a ternary search over the possible range finds the top.
    """
    above, below = (a > b).sum(1), (a < b).sum(1)
    equal = REGISTERS - above - below
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)

    def p(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-np.maximum(x, 0) * (SCALE - 1) / SCALE) / np.log(SCALE), 1e-12)

    def likelihood(j: np.ndarray) -> np.ndarray:
        more, less = p(u - v * j), p(v - u * j)
        return above * np.log(more) + below * np.log(less) + equal * np.log(np.maximum(1 - more - less, 1e-12))

    lo, hi = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(25):
        x, y = lo + (hi - lo) / 3, hi - (hi - lo) / 3
        rising = likelihood(x) < likelihood(y)
        lo, hi = np.where(rising, x, lo), np.where(rising, hi, y)
    return (lo + hi) / 2


def _estimates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            sizes = [batch.column(c).to_numpy().astype(float) for c in ("n_a", "n_b")]
            found = similarity(_matrix(batch.column("sketch_a")), _matrix(batch.column("sketch_b")), *sizes)
            near = pa.array(found >= PERCENT / 100 - MARGIN)
            out = [batch.column("a"), batch.column("b"), pa.array(found)]
            yield pa.RecordBatch.from_arrays(out, ["a", "b", "estimate"]).filter(near)


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts(batches, SLICE):
        sets = [s.view(np.int64) for s in shingle_sets(part.column("text"))]
        offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        values = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets)))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), values], ["id", "shingles"])


def _close_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts(batches, SLICE):
        sets = shingle_sets(part.column("text"))
        full = [i for i, s in enumerate(sets) if len(s)]
        part, sets = part.take(pa.array(full, pa.int64())), [sets[i] for i in full]
        if not sets:
            continue
        keys = band_keys(registers(sets))
        values = mix(_least(sets, range(REGISTERS, REGISTERS + FINE)).astype(np.uint64)).astype(np.uint8)
        rows = [part.column("doc_id"), *(pa.array([r.tobytes() for r in x], pa.binary()) for x in (keys, values))]
        yield pa.RecordBatch.from_arrays(rows, ["node", "keys", "values"])


def _compared(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of a bucket's block, or of two blocks, that differ in component and look near enough.

    Pairs that share several buckets are given in the first of them alone.
    """
    band, low, high = (k.as_py() for k in key)
    table = pa.Table.from_batches(batches)
    node, component, block = (table[c].to_numpy() for c in ("node", "component", "block"))
    keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.int64).reshape(-1, BANDS)
    values = np.frombuffer(b"".join(table["values"].to_pylist()), np.uint8).reshape(-1, FINE)
    least = FINE * (1 / 256 + (PERCENT / 100 - FINE_MARGIN) * 255 / 256)
    out = [np.zeros((0, 2), np.int64)]
    for i in np.flatnonzero(block == low):
        others = np.flatnonzero((component != component[i]) & ((block == high) if low != high else (np.arange(len(node)) > i)))
        others = others[np.count_nonzero(values[others] == values[i], axis=1) >= least]
        others = others[keys[i][(keys[others] == keys[i]).argmax(1)] == band]
        out.append(np.column_stack([np.full(len(others), node[i]), node[others]]))
    a, b = np.concatenate(out).T
    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def _apart(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Promising pairs among ``members`` (band, node, component) that share a band but no component."""
    split = members.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("n"))
    apart = saved(members.join(split.where("least < most").select("band", "n"), "band"), "apart")
    ids = saved(apart.select(F.col("node").alias("doc_id")).distinct(), "ids")
    texts = docs.join(small(ids, 16), "doc_id", "left_semi")
    sketches = saved(texts.mapInArrow(_close_sketches, "node long, keys binary, values binary"), "close")
    blocks = F.ceil(F.col("n") / BLOCK)
    rows = apart.withColumn("block", F.pmod(F.xxhash64("node"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    rows = rows.select("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "component")
    return rows.join(sketches, "node").groupBy("band", "low", "high").applyInArrow(_compared, "a long, b long")


def _promising(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs (a, b) whose estimated similarity comes near the threshold, with the estimate."""
    size = classes.select(F.col("class_id"), "n_shingles", "sketch")
    left = size.toDF("a", "n_a", "sketch_a")
    right = size.toDF("b", "n_b", "sketch_b")
    both = pairs.join(left, "a").join(right, "b")
    alike = both.where(100 * F.least("n_a", "n_b") >= PERCENT * F.greatest("n_a", "n_b"))
    return saved(alike.mapInArrow(_estimates, "a long, b long, estimate double"), "pairs")


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those pairs (a, b) of documents whose full shingle sets are similar enough."""
    pairs = saved(pairs.select("a", "b"), "chosen")
    ids = saved(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "ids")
    texts = docs.join(small(ids, 16), "doc_id", "left_semi")
    sets = saved(texts.mapInArrow(_sets, "id long, shingles array<long>"), "sets")
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return saved(both.where(100 * common >= PERCENT * union).select("a", "b"), "links")


def _across(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs that join two components; classes without links are components of their own."""
    for end in ("a", "b"):
        pairs = pairs.join(groups.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")), end, "left")
    return pairs.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).drop("of_a", "of_b")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id that near-duplicate links reach, itself
    included; ``kept`` marks the document of that id. Texts that are null, empty or
    blank have no shingles and are linked with nothing. Rows without a doc_id have no
    component and are not kept; rows that share one are treated as one document with
    several texts. Other columns are ignored. Whole texts are read, however long.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    sketches = saved(docs.mapInArrow(_sketches, "doc_id long, n_shingles long, set_key binary, sketch binary"), "sketches")
    full = sketches.where("doc_id is not null and n_shingles > 0")
    first = full.groupBy("set_key").agg(F.min("doc_id").alias("class_id"))
    classes = saved(
        full.join(first.withColumnRenamed("class_id", "doc_id"), ["set_key", "doc_id"], "left_semi")
        .select(F.col("doc_id").alias("class_id"), "n_shingles", "sketch"),
        "classes",
    )
    bands = saved(classes.select("class_id", "sketch").mapInArrow(_bands, "band long, class_id long"), "bands")
    least = bands.groupBy("band").agg(F.min("class_id").alias("a"), F.max("class_id").alias("most")).where("a < most")
    shared = saved(bands.join(least.select("band", "a"), "band"), "shared")
    stars = shared.where("class_id > a").select("a", F.col("class_id").alias("b")).distinct()
    pairs = _promising(stars, classes)

    best = pairs.groupBy("b").agg(F.max_by("a", "estimate").alias("a")).select("a", "b")
    links = _confirmed(best, docs)
    groups = saved(components(links), "groups")
    pairs = _across(pairs.join(best, ["a", "b"], "left_anti"), groups)
    tried = best.unionByName(pairs.select("a", "b"))
    links = links.unionByName(_confirmed(pairs, docs))
    groups = saved(components(links), "groups")

    members = shared.select("band", F.col("class_id").alias("node")).join(groups, "node", "left")
    members = members.select("band", "node", F.coalesce("component", "node").alias("component"))
    links = links.unionByName(_confirmed(_apart(members, docs).join(tried, ["a", "b"], "left_anti"), docs))

    # Classes of one document or of equal sets meet in its smallest doc_id.
    copies = full.join(first, "set_key").where("doc_id != class_id").select(F.col("doc_id").alias("node"), "class_id")
    groups = saved(components(links), "groups")
    named = copies.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
    named = named.select("node", F.coalesce("component", "class_id").alias("component")).unionByName(groups)
    named = named.groupBy("node").agg(F.min("component").alias("component")).withColumnRenamed("node", "doc_id")
    found = sketches.select("doc_id", "n_shingles").join(named, "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(False)).alias("kept"))


def document_components(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate components of the table ``documents`` in the folder ``source``."""
    return near_duplicates(spark.read.parquet(f"{source}/documents.parquet"))
