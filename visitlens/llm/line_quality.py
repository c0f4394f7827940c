"""Document quality from a linear-chain conditional random field over lines.

The field labels every line of a text good or bad. A line's evidence is a weighted sum of
its own features and those of the lines before and after it; further weights join the
labels of neighbouring lines. The forward-backward algorithm gives each line's marginal
probability, and their mean by line length, passed through a fitted logistic curve, is the
document's score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.texts import flat, parts, word_hashes

#: The field is fitted on so many labelled documents at most, chosen by a hash of their ids.
SAMPLE = 6000
#: Lines of all these documents together; with longer documents, fewer are taken, each of them whole.
LINES = 1_200_000

#: Text bytes whose lines are looked at together.
SLICE = 2 << 20

_CLASS = np.full(256, 7, np.uint8)  # other signs
for _k, _codes in enumerate((range(97, 123), range(65, 91), range(48, 58), range(128, 256), b" \t\r\n", b".,", b"!")):
    _CLASS[list(_codes)] = _k
CLASSES = 8
OWN = CLASSES + 5
FEATURES = 3 * OWN + 1


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of all lines, their lengths in bytes, and each text's first line (with the end).

    Every text has a line; that of an empty one is empty.
    """
    data, offsets = flat(texts)
    after = np.flatnonzero(data == 10) + 1
    starts = np.sort(np.concatenate([offsets[:-1], np.setdiff1d(after, offsets)]), kind="stable")
    ends = np.append(starts[1:], len(data))
    first = np.append(np.searchsorted(starts, offsets[:-1]), len(starts))
    # Of texts that begin at the same place, all but the last are empty and have one line each.
    same = np.flatnonzero(np.diff(offsets[:-1]) == 0)
    for i in same:
        first[i + 1] = first[i] + 1
    size = (ends - starts).astype(np.float64)
    some = np.maximum(size, 1)
    kinds = _CLASS[data]
    own = np.empty((len(starts), OWN))
    for k in range(CLASSES):
        sums = np.zeros(len(data) + 1, np.int32)
        np.cumsum(kinds == k, dtype=np.int32, out=sums[1:])
        own[:, k] = (sums[ends] - sums[starts]) / some
    lines = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data)])
    words, bounds = word_hashes(lines)
    n = np.diff(bounds)
    for k, step in enumerate((1, 2)):
        sums = np.zeros(len(words) + 1, np.int64)
        if len(words) > step:
            np.cumsum(words[step:] == words[:-step], out=sums[1 + step :])
        own[:, CLASSES + k] = (sums[bounds[1:]] - sums[np.minimum(bounds[:-1] + step, bounds[1:])]) / np.maximum(n, 1)
    own[:, CLASSES + 2] = np.log1p(n) / 5
    own[:, CLASSES + 3] = size / np.maximum(n, 1) / 10
    own[:, CLASSES + 3] = np.minimum(own[:, CLASSES + 3], 5)
    own[:, CLASSES + 4] = np.log1p(size) / 7
    before, later = np.zeros_like(own), np.zeros_like(own)
    before[1:], later[:-1] = own[:-1], own[1:]
    before[first[:-1]] = 0
    later[first[1:] - 1] = 0
    return np.column_stack([own, before, later, np.ones(len(own))]), some, first


def marginals(evidence: np.ndarray, first: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected number of neighbours by their two labels.

    ``evidence`` is each line's log-odds of good, ``links`` the 2 x 2 weights between the
    labels of a line and the next. Texts are taken side by side, longest first.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    start, lengths = first[:-1][order], lengths[order]
    local = np.stack([1 / (1 + np.exp(np.clip(evidence, -30, 30))), 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))], 1)
    pull = np.exp(links)
    forward, backward = np.empty_like(local), np.ones_like(local)
    steps = int(lengths[0]) if len(lengths) else 0
    width = np.searchsorted(-lengths, -np.arange(1, steps + 1), side="right")
    for t in range(steps):
        at = start[: width[t]] + t
        now = local[at] if t == 0 else (forward[at - 1] @ pull) * local[at]
        forward[at] = now / now.sum(1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(steps - 2, -1, -1):
        at = start[: width[t + 1]] + t
        ahead = local[at + 1] * backward[at + 1]
        joint = forward[at][:, :, None] * pull * ahead[:, None, :]
        pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        now = ahead @ pull.T
        backward[at] = now / now.sum(1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(1), pairs


class LineField:
    """A fitted field: line weights, link weights and the logistic curve from mean marginal to score."""

    def __init__(self) -> None:
        self.weights, self.links, self.curve = np.zeros(FEATURES), np.zeros((2, 2)), np.array([0.0, 0.0])

    def fit(self, features: np.ndarray, sizes: np.ndarray, first: np.ndarray, good: np.ndarray) -> LineField:
        """Fit to documents marked good or not.

        All lines first take their document's mark. Lines of bad documents that then look
        good by themselves are marked good before the field itself is fitted.
        """
        owner = np.repeat(np.arange(len(good)), np.diff(first))
        marks = good[owner].astype(float)
        self._climb(features, first, marks, linked=False)
        marks[(features @ self.weights > 0) & ~good[owner]] = 1.0
        self._climb(features, first, marks, linked=True)
        mean = self._means(features, sizes, first)
        x = np.column_stack([mean, np.ones(len(mean))])
        rate = np.clip(good.mean(), 0.01, 0.99)
        weight = np.where(good, 0.5 / rate, 0.5 / (1 - rate))
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ self.curve, -30, 30)))
            slope = x.T @ (weight * (good - p)) - 1e-2 * self.curve
            bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
            self.curve += np.clip(np.linalg.solve(bend, slope), -5, 5)
        return self

    def _climb(self, features: np.ndarray, first: np.ndarray, marks: np.ndarray, *, linked: bool, steps: int = 250) -> None:
        inner = np.ones(len(marks), bool)
        inner[first[1:] - 1] = False
        seen = np.zeros((2, 2))
        np.add.at(seen, (marks[:-1][inner[:-1]].astype(int), marks[1:][inner[:-1]].astype(int)), 1)
        state = np.concatenate([self.weights, self.links.ravel()])
        mean, square = np.zeros_like(state), np.zeros_like(state)
        for t in range(1, steps + 1):
            p, pairs = marginals(features @ state[:FEATURES], first, state[FEATURES:].reshape(2, 2)) if linked else (1 / (1 + np.exp(-np.clip(features @ state[:FEATURES], -30, 30))), seen)
            slope = np.concatenate([features.T @ (marks - p), (seen - pairs).ravel()]) / len(marks) - 1e-4 * state
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            state += 0.1 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
        self.weights, self.links = state[:FEATURES], state[FEATURES:].reshape(2, 2)

    def _means(self, features: np.ndarray, sizes: np.ndarray, first: np.ndarray) -> np.ndarray:
        p = marginals(features @ self.weights, first, self.links)[0]
        return np.add.reduceat(p * sizes, first[:-1]) / np.add.reduceat(sizes, first[:-1])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is good."""
        if not len(texts):
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.curve[0] * self._means(*line_features(texts)) + self.curve[1], -30, 30)))


def _fitting(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts(batches, SLICE):
        features, sizes, first = line_features(part.column("text"))
        rows = [slice(lo, hi) for lo, hi in zip(first, first[1:], strict=False)]
        table = [[features[r].astype(np.float32).tobytes() for r in rows], [sizes[r].tobytes() for r in rows]]
        yield pa.RecordBatch.from_arrays([part.column("good"), *(pa.array(t, pa.binary()) for t in table)], ["good", "features", "sizes"])


def fit_field(documents: DataFrame, labels: DataFrame) -> LineField:
    """Fit a field on documents marked by ``labels`` (doc_id, quality: 1 good, 0 bad); without any, all scores are 0.5."""
    chosen = labels.where("doc_id is not null and quality is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
    place = F.xxhash64("doc_id")
    lines = F.coalesce(F.octet_length("text") - F.octet_length(F.replace(F.col("text").cast("string"), F.lit("\n"), F.lit(""))), F.lit(0)) + 1
    sizes = texts.select(place.alias("place"), lines.alias("lines")).toArrow().sort_by("place")
    fit = max(int((np.cumsum(sizes["lines"].to_numpy()) <= LINES).sum()), 1)
    if fit < sizes.num_rows:
        texts = texts.where(place <= sizes["place"][fit - 1].as_py())
    rows = texts.select("good", "text").mapInArrow(_fitting, "good boolean, features binary, sizes binary").toArrow()
    if not rows.num_rows:
        return LineField()
    sizes = [np.frombuffer(s) for s in rows["sizes"].to_pylist()]
    features = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(-1, FEATURES).astype(float)
    first = np.cumsum([0, *map(len, sizes)])
    return LineField().fit(features, np.concatenate(sizes), first, np.array(rows["good"].to_pylist()))


def quality(text: Column, field: LineField) -> Column:
    """The score (0 to 1) of each whole text; null and empty texts are one empty line."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([np.zeros(0), *(field.scores(p.column("text")) for p in parts([batch], SLICE))]))

    return score(text.cast("binary"))


def held_out() -> Column:
    """Whether a document's labels are kept from fitting: a third of all, by a hash of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality scores of the table ``documents``, learnt from ``labels`` of the documents not held out."""
    documents = spark.read.parquet(f"{source}/documents.parquet")
    field = fit_field(documents, spark.read.parquet(f"{source}/labels.parquet").where(~held_out()))
    scored = documents.select("doc_id", held_out().alias("held_out"), quality(F.col("text"), field).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
