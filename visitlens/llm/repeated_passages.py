"""Removal of passages that already stand in an earlier document or earlier in the same one.

Every window of WINDOW consecutive words gets a Rabin-Karp hash. All windows are counted
over the corpus, and of equal ones only the first, by doc_id and position, stays. The
words that removed windows cover form maximal intervals, which are then cut out.

A window travels in the bucket of its smallest hash of GRAM words. Neighbouring windows
mostly share that run of words, so they travel together and cost little more than their
hashes, and equal windows always meet. A batch settles repeats of its own before the
shuffle and sends each distinct window once, so even a passage in a third of all
documents reaches its bucket only once per batch. Buckets that many different windows
would fill, around a common phrase, are found by counting and split by the windows' own hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.llm.shared import saved, small
from visitlens.llm.texts import parts, run_hashes, word_hashes

WINDOW = 20
GRAM = 6
#: Text bytes per bucket: under a million windows. Spark and Python each hold a whole bucket, in several copies.
BUCKET_BYTES = 4 << 20
#: Windows of a bucket beyond which it is split.
FULL = 1_500_000
#: Windows that a task must have for a bucket to report it. Smaller numbers don't fill a bucket even together.
FEW = 8

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")

SENT = "bucket int, hashes binary, runs binary, settled binary"
SPANS = "doc_key long, text_key long, first int, last int"


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs begin, and how long they are: equal values in all columns but the last, which rises by one."""
    new = np.ones(len(columns[-1]), bool)
    new[1:] = columns[-1][1:] != columns[-1][:-1] + 1
    for c in columns[:-1]:
        new[1:] |= c[1:] != c[:-1]
    begins = np.flatnonzero(new)
    return begins, np.diff(np.append(begins, len(new)))


def _placed(part: pa.RecordBatch, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each window's hash, row, first word and bucket."""
    words, bounds = word_hashes(part.column("text"))
    hashes, first = run_hashes(words, bounds, WINDOW)
    counts = np.diff(first)
    doc = np.repeat(np.arange(part.num_rows, dtype=np.int32), counts)
    start = (np.arange(len(hashes)) - np.repeat(first[:-1], counts)).astype(np.int32)
    if not len(hashes):
        return hashes, doc, start, start
    grams = run_hashes(words, np.array([0, len(words)]), GRAM)[0]
    anchor = _lowest(grams, WINDOW - GRAM + 1)[start + bounds[:-1][doc]]
    return hashes, doc, start, ((anchor % np.uint64((1 << 31) - 1)) % np.uint64(buckets)).astype(np.int32)


def _loads(batches: Iterable[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The number of a task's windows in each bucket that has more than a few of them."""
    counts = np.zeros(buckets, np.int64)
    for part in parts(batches):
        counts += np.bincount(_placed(part, buckets)[3], minlength=buckets)
    many = np.flatnonzero(counts >= FEW)
    yield pa.RecordBatch.from_arrays([pa.array(many), pa.array(counts[many])], ["bucket", "n"])


class Splits:
    """The buckets that are split, and into how many further ones, numbered after all others."""

    def __init__(self, buckets: int, full: list[int], sizes: list[int]):
        order = np.argsort(full)
        self.full = np.array(full, np.int64)[order]
        self.parts = -(-np.array(sizes, np.int64)[order] // FULL)
        self.begin = buckets + np.cumsum(self.parts) - self.parts

    def apply(self, bucket: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.full, bucket)
        found = np.flatnonzero(np.append(self.full, -1)[at] == bucket)
        at, bucket = at[found], bucket.copy()
        bucket[found] = self.begin[at] + (hashes[found] % self.parts[at].astype(np.uint64)).astype(np.int64)
        return bucket


def _windows(batches: Iterable[pa.RecordBatch], buckets: int, splits) -> Iterator[pa.RecordBatch]:
    for part in parts(batches):
        order = np.argsort(part.column("doc_key").to_numpy(), kind="stable")
        part = part.take(pa.array(order))
        keys = np.stack([part.column("doc_key").to_numpy(), part.column("text_key").to_numpy()], 1)
        hashes, doc, start, bucket = _placed(part, buckets)
        if not len(hashes):
            continue
        bucket = splits.value.apply(bucket, hashes)

        by_hash = np.argsort(hashes, kind="stable")
        ordered = hashes[by_hash]
        again = np.zeros(len(hashes), bool)
        again[by_hash[1:]] = ordered[1:] == ordered[:-1]
        # Rows that share a doc_id stand at the same place: neither is earlier.
        if len(np.unique(keys[:, 0])) < len(keys):
            again = _later(hashes, keys[:, 0][doc], start)
        place = np.argsort(bucket, kind="stable")
        own, old = place[~again[place]], place[again[place]]
        begins, lengths = _runs(bucket[own], doc[own], start[own])
        at = own[begins]
        runs = np.column_stack([keys[doc[at]], start[at], lengths])
        to, sizes = _runs(bucket[old], doc[old], start[old])
        last = old[to]
        settled = np.column_stack([keys[doc[last]], start[last], start[last] + sizes - 1 + WINDOW])
        filled = np.unique(bucket)
        columns = [
            pa.array(filled, pa.int32()),
            _pieces(hashes[own], bucket[own], filled),
            _pieces(runs, bucket[at], filled),
            _pieces(settled, bucket[last], filled),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "hashes", "runs", "settled"])


def _pieces(rows: np.ndarray, bucket: np.ndarray, buckets: np.ndarray) -> pa.Array:
    """The bytes of each bucket's rows, which lie together in the order of ``buckets``."""
    ends = np.append(np.searchsorted(bucket, buckets), len(bucket)) * (rows.nbytes // max(len(rows), 1))
    return pa.Array.from_buffers(pa.binary(), len(buckets), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(rows.tobytes())])


def _later(hashes: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which windows have an equal one at a smaller (doc, start)."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    member = np.zeros(len(order), bool)
    member[1:] = same
    member[:-1] |= same
    order = order[member]
    order = order[np.lexsort((start[order], doc[order], hashes[order]))]
    h, d, s = hashes[order], doc[order], start[order]
    begins = np.flatnonzero(np.append(True, h[1:] != h[:-1])) if len(h) else np.zeros(0, int)
    head = np.repeat(begins, np.diff(np.append(begins, len(h))))
    later = np.zeros(len(hashes), bool)
    later[order] = (d != d[head]) | (s != s[head])
    return later


def _spans(table: pa.Table) -> pa.Table:
    """The word intervals that one bucket's repeated windows cover."""
    runs = np.frombuffer(b"".join(table.column("runs").to_pylist()), np.int64).reshape(-1, 4)
    hashes = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint64)
    lengths = runs[:, 3]
    row = np.repeat(np.arange(len(runs), dtype=np.int32), lengths)
    start = (np.arange(len(hashes)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + runs[row, 2]).astype(np.int32)
    found = np.flatnonzero(_later(hashes, runs[row, 0], start))
    row, start = row[found], start[found]
    begins, size = _runs(row, start)
    new = np.column_stack([runs[row[begins], :2], start[begins], start[begins] + size - 1 + WINDOW])
    old = np.frombuffer(b"".join(table.column("settled").to_pylist()), np.int64).reshape(-1, 4)
    spans = np.concatenate([new, old])
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
    return pa.table([pa.array(spans[:, i], k) for i, k in enumerate(kinds)], ["doc_key", "text_key", "first", "last"])


def _merged(spans: DataFrame) -> DataFrame:
    """Each text's intervals, those that overlap or touch made one."""
    text = Window.partitionBy("doc_key", "text_key").orderBy("first", "last")
    reached = F.max("last").over(text.rowsBetween(Window.unboundedPreceding, -1))
    marked = spans.withColumn("new", F.when(F.col("first") <= reached, 0).otherwise(1))
    passages = marked.withColumn("passage", F.sum("new").over(text.rowsBetween(Window.unboundedPreceding, 0)))
    return passages.groupBy("doc_key", "text_key", "passage").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def _without(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """``text`` less the words in ``spans``, and how many those are.

    Of the blanks around a passage, those after it stay if they end its line, else those before it.
    """
    words = [m.span() for m in _WORD.finditer(text)]
    gone = np.zeros(len(words) + 2, bool)
    for span in spans:
        gone[span["first"] + 1 : span["last"] + 1] = True
    edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
    out, at = [], 0
    for first, last in zip(edges[::2], edges[1::2], strict=True):
        begin = words[first - 1][1] if first else 0
        end = words[last][0] if last < len(words) else len(text)
        before, after = text[begin : words[first][0]], text[words[last - 1][1] : end]
        if not first:
            blanks = after[after.rfind(b"\n") + 1 :] if b"\n" in after and last < len(words) else b""
        elif b"\n" in after:
            blanks = after
        else:
            blanks = before if last < len(words) else b""
        out += [text[at:begin], blanks]
        at = end
    return b"".join([*out, text[at:]]), int(gone.sum())


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts(batches):
        kept, n_words, n_removed = [], [], []
        for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist(), strict=True):
            text = text or b""
            n_words.append(len(text.split()))
            text, removed = _without(text, spans) if spans else (text, 0)
            n_removed.append(removed)
            kept.append(text)
        out = [part.column("document"), pa.array(kept, pa.binary()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
        yield pa.RecordBatch.from_arrays(out, ["document", "kept", "n_words", "n_removed"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents' columns with ``text`` less its repeated passages, and n_words and n_removed.

    All else in a text stays as it is, line breaks and indentation too; a null text gives an empty one.
    ``n_words`` counts the words before the cut. Windows are judged on the input. A row
    without a doc_id comes before all others, and rows that share a doc_id don't count as
    earlier than each other. Columns of the input named n_words or n_removed are replaced.
    """
    keys = [F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_key"), F.xxhash64("text").alias("text_key")]
    text = F.col("text").cast("binary").alias("text")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    loads = documents.select(text).mapInArrow(partial(_loads, buckets=buckets), "bucket long, n long")
    full = loads.groupBy("bucket").agg(F.sum("n").alias("n")).where(F.col("n") > FULL).toArrow()
    splits = documents.sparkSession.sparkContext.broadcast(Splits(buckets, full["bucket"].to_pylist(), full["n"].to_pylist()))
    windows = documents.select(*keys, text).mapInArrow(partial(_windows, buckets=buckets, splits=splits), SENT)
    spans = windows.groupBy("bucket").applyInArrow(_spans, SPANS)
    spans = saved(_merged(spans).groupBy("doc_key", "text_key").agg(F.collect_list(F.struct("first", "last")).alias("spans")), "spans")
    others = [c for c in documents.columns if c not in ("text", "n_words", "n_removed")]
    rows = documents.select(*keys, text, F.struct(*others).alias("document"))
    rows = rows.join(small(spans, 64 + 40 * F.size("spans")), ["doc_key", "text_key"], "left").select("document", "text", "spans")
    kind = rows.schema["document"].dataType.simpleString()
    cut = rows.mapInArrow(_cut, f"document {kind}, kept binary, n_words long, n_removed long")
    columns = [F.col("kept").cast("string").alias("text") if c == "text" else F.col("document")[c].alias(c) for c in documents.columns if c in others or c == "text"]
    return cut.select(*columns, "n_words", "n_removed")


def removal_digests(spark: SparkSession, source: str) -> DataFrame:
    """For each row of ``documents``: how many words were removed, and the SHA-256 of those kept, joined by single spaces."""
    kept = without_repeats(spark.read.parquet(f"{source}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(F.regexp_replace("text", r"[ \t-\r]+", " ")), 256).alias("kept_sha256"))
