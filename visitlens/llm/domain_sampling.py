"""Importance resampling: draws documents whose words are distributed like those of target texts.

Every run of up to ``longest`` words is a feature, dealt by its CRC-32 to a bucket. A bucket's gain
is the log-ratio of its share in the target texts to that in the corpus, and a document's
weight is the mean gain of its features. Noise that depends on a seed and the doc_id is
added, so that the highest scores are a sample without replacement.

A text is scanned once for the CRC at both ends of every word. A run's own CRC follows from
two of these: the CRC before it is carried over the run's length, which is a linear map over
GF(2), and cancelled from the CRC at its end.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.llm.shared import saved, small
from visitlens.llm.texts import parts

BUCKETS = 10_000
SEED = 2024
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
PERCENT = 10

#: Letters and digits of any script stay, A-Z in lower case; all other ASCII signs part words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def _carried(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """CRCs after so many zero bytes as ``table`` stands for."""
    return table[0][values & 255] ^ table[1][values >> 8 & 255] ^ table[2][values >> 16 & 255] ^ table[3][values >> 24]


def _tables() -> list[np.ndarray]:
    """For each power of two up to 2**31, where that many zero bytes carry each value of a CRC's four bytes."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, one >> 1 ^ np.uint32(0xEDB88320), one >> 1)
    places = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    tables = [one[places & 255] ^ places >> 8]
    while len(tables) < 32:
        tables.append(_carried(tables[-1], tables[-1]))
    return tables


_ZEROS = _tables()


def _scan(words: list[bytes]) -> Iterator[int]:
    """The running CRC of the words, each after a space: before and after every word."""
    crc = 0
    for word in words:
        crc = crc32(b" ", crc)
        yield crc
        crc = crc32(word, crc)
        yield crc


def features(text: bytes | None, longest: int) -> tuple[int, np.ndarray]:
    """The number of words in a text, and the CRC-32 of every run of up to ``longest`` of them, joined by spaces."""
    words = text.translate(_LETTERS).split() if text else []
    n = len(words)
    ends = np.fromiter(_scan(words), np.uint32, 2 * n).reshape(n, 2)
    size = np.fromiter(map(len, words), np.int64, n)
    after = np.cumsum(size + 1)
    found = [np.zeros(0, np.uint32)]
    for run in range(1, min(longest, n) + 1):
        before, length = ends[: n - run + 1, 0].copy(), after[run - 1 :] - after[: n - run + 1] + size[: n - run + 1]
        for bit in range(int(length.max()).bit_length()):
            some = np.flatnonzero(length >> bit & 1)
            before[some] = _carried(_ZEROS[bit], before[some])
        found.append(ends[run - 1 :, 1] ^ before)
    return n, np.concatenate(found)


def _tally(batches: Iterable[pa.RecordBatch], longest: int, buckets: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for part in parts(batches):
        for text in part.column("text"):
            counts += np.bincount(features(text.as_py(), longest)[1] % np.uint32(buckets), minlength=buckets)
    some = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(counts[some])], ["bucket", "n"])


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` each bucket has. Tasks add up their own before the shuffle."""
    text = texts.select(F.col("text").cast("binary").alias("text"))
    rows = text.mapInArrow(partial(_tally, longest=longest, buckets=buckets), "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log-ratio of each bucket's smoothed shares, rounded down."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n)))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)])


def _weigh(batches: Iterable[pa.RecordBatch], longest: int, gain) -> Iterator[pa.RecordBatch]:
    value = gain.value
    for part in parts(batches):
        rows = []
        for text in part.column("text"):
            n, found = features(text.as_py(), longest)
            rows.append((n, len(found), int(value[found % np.uint32(len(value))].sum()) // len(found) if n else 0))
        columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_words", "n_features", "weight"])


def importance(documents: DataFrame, target: DataFrame, *, longest: int = 1, buckets: int = BUCKETS, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """One row per document: doc_id, n_words, n_features, weight, score and rank.

    ``percent`` of the documents with at least ``least_words`` words are drawn, rounded
    down: those with the highest scores, ties to the smaller doc_id. ``rank`` counts them from
    1 and is null for all others. Null, empty and wordless texts have no features and the weight
    0. Rows without a doc_id come first among equal scores; repeated rows are rows of their
    own. Without target texts, words that are rare in the corpus weigh most. Other columns are
    ignored.
    """
    gain = documents.sparkSession.sparkContext.broadcast(gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets)))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    weighed = texts.mapInArrow(partial(_weigh, longest=longest, gain=gain), "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    scored = saved(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "scores")

    # Scores are whole numbers of a narrow range, so that a row per score is a small table.
    able = F.col("n_words") >= least_words
    levels = scored.where(able).groupBy("score").agg(F.count("*").alias("n"))
    levels = saved(levels.select("score", (F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")).alias("better"), "n"), "levels")
    drawn = (levels.agg(F.sum("n")).first()[0] or 0) * percent // 100
    least = levels.where(F.col("better") < drawn).agg(F.min("score")).first()[0]
    high = F.coalesce(able & (F.col("score") >= F.lit(least)), F.lit(False))
    place = F.col("better") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    top = scored.where(high).join(small(levels.select("score", "better"), 16), "score").withColumn("rank", place.cast("long"))
    top = top.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).select(*scored.columns, "rank")
    return top.unionByName(scored.where(~high).withColumn("rank", F.lit(None).cast("long")))


def resampled(documents: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The documents that :func:`importance` draws, with all their columns and their ``rank``. Rows that share a doc_id go together."""
    drawn = importance(documents, target, **options).where("rank is not null and doc_id is not null").groupBy("doc_id").agg(F.min("rank").alias("rank"))
    return documents.drop("rank").join(drawn, "doc_id")


def benchmark_like_documents(spark: SparkSession, source: str) -> DataFrame:
    """Importance of every row of ``documents`` for texts like those of ``benchmark``, and the tenth that is drawn."""
    rows = importance(spark.read.parquet(f"{source}/documents.parquet"), spark.read.parquet(f"{source}/benchmark.parquet"))
    return rows.select("doc_id", "n_features", "weight", "score", "rank")
