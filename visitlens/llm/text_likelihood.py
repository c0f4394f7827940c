"""How likely whole texts are, by a self-attention model over subwords and by word counts.

A text is its words, with A-Z lower-cased, and one end. The baseline takes words by their
smoothed frequency. The model spells each word in subwords, which it predicts from those
before, across words; words that are frequent in the corpus are also known by themselves.

All texts to learn from are read whole: for the frequencies of words and subwords, and then,
in their own word order, for the model. Some of them first give the model a common start.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from copy import deepcopy
from functools import lru_cache, partial
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.attention_model import AttentionModel, Descent
from visitlens.llm.shared import saved
from visitlens.llm.subwords import WordEncoder, word_encoder, vocabulary_file
from visitlens.llm.texts import parts
from visitlens.llm.vocabulary import most_frequent, token_counts, token_totals

MODEL = "word_bpe_49k.json"
#: Bytes and number of the whole texts from which the model starts, before it reads all.
START, START_TEXTS = 30_000_000, 3000
#: Frequent symbols with entries of their own in the model; the others share one.
SYMBOLS = 8192
#: Words whose symbols a task remembers before it starts afresh.
HELD = 1 << 19
SLICES = 64
#: Log-odds are counted up to REACH either way, in FINE bins for each unit.
REACH, FINE = 40, 50
BINS = 2 * REACH * FINE + 1
END = b""
_CODES = 2 * (1 << 16)


def words(text: bytes | None) -> list[bytes]:
    """The words of a text, A-Z lower-cased, and its end."""
    return [*(text or b"").lower().split(), END]


class Speller:
    """Words as symbols: a subword id twice, plus one for a word's last subword.

    The end, and a word without subwords, are symbols of their own.
    """

    def __init__(self, encoder: WordEncoder):
        self.encoder = encoder

    def spell(self, tokens: Iterable[bytes]) -> dict[bytes, np.ndarray]:
        tokens = set(tokens)
        self.encoder.learn(tokens - {END})
        out = {}
        for t in tokens:
            codes = np.frombuffer(b"" if t == END else self.encoder.recent.known[t], "<u2").astype(np.int32) * 2
            if len(codes):
                codes[-1] += 1
            else:
                codes = np.array([_CODES if t == END else _CODES + 1], np.int32)
            out[t] = codes
        return out


@lru_cache(maxsize=1)
def _speller(model: bytes) -> Speller:
    return Speller(word_encoder(model))


def _symbol_counts(batches: Iterable[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    """Symbol frequencies from the frequencies of words."""
    speller, total = _speller(model.value), np.zeros(_CODES + 2, np.int64)
    for batch in batches:
        tokens = batch.column("token").to_pylist()
        spelt = speller.spell(tokens)
        codes = [spelt[t] for t in tokens]
        if codes:
            times = np.repeat(batch.column("n").to_numpy(), [len(c) for c in codes])
            total += np.bincount(np.concatenate(codes), weights=times, minlength=_CODES + 2).astype(np.int64)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["code", "n"])


class Reader:
    """Everything a task needs to score texts: symbols, word frequencies and the model."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, frequent: dict[bytes, float]):
        order = np.lexsort((codes, -counts))
        codes, counts = codes[order], counts[order] + 1.0
        self.place = np.full(_CODES + 2, min(SYMBOLS, len(codes)), np.int32)
        self.place[codes[:SYMBOLS]] = np.arange(min(SYMBOLS, len(codes)))
        # A rare symbol takes its share of what all rare ones have together; unseen ones count once.
        rest = np.ones(_CODES + 2)
        rest[codes] = counts
        rare = self.place == self.place.max()
        self.share = np.where(rare, np.log(rest / rest[rare].sum()), 0.0)
        self.model = AttentionModel(np.append(counts[:SYMBOLS], rest[rare].sum()))
        # The rest of a word's probability is that of its spelling by the model.
        self.frequent, self.rest = frequent, 0.5
        self.known: dict[bytes, bytes] = {}

    def stream(self, texts: list[list[bytes]], speller: Speller) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The texts' symbol codes and model symbols, each word's first symbol, and each text's first word (with the ends)."""
        if len(self.known) > HELD:
            self.known.clear()
        new = set().union(*texts).difference(self.known)
        self.known.update((t, c.tobytes()) for t, c in speller.spell(new).items())
        spelt = list(map(self.known.__getitem__, chain.from_iterable(texts)))
        codes = np.frombuffer(b"".join(spelt), np.int32)
        first = np.concatenate([[0], np.cumsum(np.fromiter(map(len, spelt), np.int64, len(spelt)) // 4)])
        return codes, self.place[codes], first, np.concatenate([[0], np.cumsum([len(t) for t in texts])])

    def word_odds(self, texts: list[list[bytes]], speller: Speller) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's probability as spelt by the model (its log) and by itself, and each text's first word."""
        codes, symbols, first, bounds = self.stream(texts, speller)
        logs = self.model.log_probabilities(symbols, first[bounds]) + self.share[codes]
        own = np.fromiter(map(self.frequent.get, chain.from_iterable(texts), repeat(0.0)), float, len(first) - 1)
        return np.add.reduceat(logs, first[:-1]), own, bounds

    def scores(self, texts: list[list[bytes]], speller: Speller) -> tuple[np.ndarray, list[list[float]]]:
        """The log10 probability of each text, its rare words as if unseen, and the log-probability of each word's spelling."""
        spelt, own, bounds = self.word_odds(texts, speller)
        with np.errstate(divide="ignore"):
            both = np.logaddexp(spelt + np.log(self.rest), np.log(own * (1 - self.rest)))
        return np.add.reduceat(both, bounds[:-1]) / np.log(10), [s.tolist() for s in np.split(spelt, bounds[1:-1])]

    def gain(self, spelt: Column, share: Column) -> Column:
        """What a word's ``share`` of all words adds to its log10 probability over that of its spelling alone."""
        odds = F.log(share) + float(np.log((1 - self.rest) / self.rest)) - spelt
        return (F.greatest(odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(odds)))) / float(np.log(10))


def _bins(spelt: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The bin of each word's log-odds of its spelling against its own frequency."""
    with np.errstate(divide="ignore"):
        return np.rint((np.clip(spelt - np.log(own), -REACH, REACH) + REACH) * FINE).astype(np.int64)


def _studied(batches: Iterable[pa.RecordBatch], reader, model, total: int) -> Iterator[pa.RecordBatch]:
    """What a task learns from its texts, in sums that tasks can add up, and its rare words as the model spells them.

    The sums are the expected counts, the network's weights times the symbols read, the words
    in each bin of odds, and the symbols read. A word's own occurrence is left out of its frequency.
    """
    reader, speller = reader.value, _speller(model.value)
    # A copy, so that a task run again in this process starts from the same weights.
    network = deepcopy(reader.model)
    descent, counts, odds, size = Descent(network.weights), np.zeros(network.table.shape), np.zeros(BINS), 0
    names = ["slice", "sums", "token", "spelt"]
    for part in parts(batches):
        texts = [words(t) for t in part.column("text").to_pylist()]
        codes, symbols, first, bounds = reader.stream(texts, speller)
        found, logs = network.study(symbols, first[bounds], descent)
        counts += found
        size += len(symbols)
        spelt = np.add.reduceat(logs + reader.share[codes], first[:-1])
        tokens = list(chain.from_iterable(texts))
        own = np.fromiter(map(reader.frequent.get, tokens, repeat(np.nan)), float, len(tokens))
        rare = np.isnan(own)
        # Half an occurrence is less than any word has left, but more than rounding leaves.
        left = own[~rare] - 1 / total
        odds += np.bincount(_bins(spelt[~rare], np.where(left > 0.5 / total, left, 0)), minlength=BINS)
        if rare.any():
            none = pa.nulls(int(rare.sum()), pa.int32()), pa.nulls(int(rare.sum()), pa.binary())
            yield pa.RecordBatch.from_arrays([*none, pa.array(list(compress(tokens, rare.tolist())), pa.binary()), pa.array(spelt[rare])], names)
    if size:
        sums = np.concatenate([counts.ravel(), *(w.ravel() * float(size) for w in network.weights.values()), odds, [size]])
        rows = [s.astype(np.float32).tobytes() for s in np.array_split(sums, SLICES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(rows, pa.binary()), pa.nulls(SLICES, pa.binary()), pa.nulls(SLICES, pa.float64())], names)


def _summed(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0.0
    for batch in batches:
        for row in batch.column("sums").to_pylist():
            total = total + np.frombuffer(row, np.float32).astype(float)
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["slice", "sums"])


def _fitted(batches: Iterable[pa.RecordBatch], reader, model) -> Iterator[pa.RecordBatch]:
    """The reader's network, fitted to the texts; nothing without texts."""
    if sample := [words(t) for batch in batches for t in batch.column("text").to_pylist()]:
        _, symbols, first, bounds = reader.value.stream(sample, _speller(model.value))
        # A copy, so that a task run again in this process starts from the same weights.
        network = deepcopy(reader.value.model).fit(symbols, first[bounds])
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(network)], pa.binary())], ["model"])


def _start(texts: DataFrame) -> DataFrame:
    """Whole texts of START bytes together, or the first alone, by a hash."""
    place = F.xxhash64("doc_id", "text")
    sizes = texts.select(place.alias("place"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")).orderBy("place").limit(START_TEXTS).toArrow()
    fit = max(int((np.cumsum(sizes["size"].to_numpy()) <= START).sum()), 1)
    last = sizes["place"][fit - 1].as_py() if sizes.num_rows else 0
    return saved(texts.where(place <= last).select("text"), "start").coalesce(1)


def learn(texts: DataFrame, counts: DataFrame, model, total: int) -> Reader:
    """Fit a reader to ``texts`` (doc_id, text), whose saved word frequencies are ``counts``, ``total`` together.

    Every task reads all of its texts from the same start; their weights are then averaged by
    the symbols they read, and their expected counts added up.
    """
    codes = counts.mapInArrow(partial(_symbol_counts, model=model), "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    top = most_frequent(counts)
    frequent = dict(zip(top["token"].to_pylist(), (top["n"].to_numpy() / max(total, 1)).tolist(), strict=True))
    reader = Reader(codes["code"].to_numpy(), codes["n"].to_numpy(), frequent)
    context = texts.sparkSession.sparkContext
    # Tasks compute on one core each, while numpy would keep all of this machine's cores busy.
    fitted = _start(texts).mapInArrow(partial(_fitted, reader=context.broadcast(reader), model=model), "model binary").first()
    if fitted is None:
        return reader
    reader.model = pickle.loads(fitted["model"])
    studied = texts.select("text").mapInArrow(partial(_studied, reader=context.broadcast(reader), model=model, total=total), "slice int, sums binary, token binary, spelt double")
    studied = saved(studied, "studied")
    slices = studied.where("slice is not null").select("slice", "sums").groupBy("slice").applyInArrow(_summed, "slice int, sums binary").collect()
    sums = np.concatenate([np.frombuffer(r["sums"]) for r in sorted(slices, key=lambda r: r["slice"])])
    shapes = [reader.model.table.shape, *(w.shape for w in reader.model.weights.values()), (BINS,), (1,)]
    expected, *weights, odds, size = (s.reshape(k) for s, k in zip(np.split(sums, np.cumsum([np.prod(k) for k in shapes])[:-1]), shapes, strict=True))
    reader.model.weights = {n: (w / size).astype(np.float32) for n, w in zip(reader.model.weights, weights, strict=True)}
    reader.model.set_counts(expected)
    reader.rest = _weighed(odds + _rare_odds(studied, counts, total), reader.rest)
    return reader


def _rare_odds(studied: DataFrame, counts: DataFrame, total: int) -> np.ndarray:
    """The words in each bin of odds among those whose frequencies tasks don't have."""
    rare = studied.where("token is not null").select("token", "spelt").join(counts.select("token", "n"), "token")
    odds = F.when(F.col("n") > 1, F.col("spelt") - F.log((F.col("n") - 1) / F.lit(float(total)))).otherwise(F.lit(float(REACH)))
    place = F.rint((F.greatest(F.least(odds, F.lit(float(REACH))), F.lit(float(-REACH))) + REACH) * FINE).cast("long")
    found = rare.groupBy(place.alias("bin")).count().toArrow()
    return np.bincount(found["bin"].to_numpy(), weights=found["count"].to_numpy(), minlength=BINS)


def _weighed(odds: np.ndarray, rest: float) -> float:
    """The weight of a word's spelling against its frequency, by how both explain all words."""
    against = np.exp(-(np.arange(BINS) / FINE - REACH))
    for _ in range(30):
        rest = float(np.clip((odds * rest / (rest + against * (1 - rest))).sum() / odds.sum(), 1e-3, 0.999))
    return rest


def likelihoods(documents: DataFrame, held_out, *, folder: str | None = None) -> DataFrame:
    """Score all whole texts, learning from those for which the column ``held_out`` is false.

    Gives doc_id, held_out, n_tokens (words and the end), n_known (those seen in learning),
    train_tokens (all tokens learnt from), base_score and score (log10 probabilities by
    smoothed word frequency and by the model). A null text is empty: its end alone. With no
    text to learn from, all words are unknown.
    """
    model = documents.sparkSession.sparkContext.broadcast(vocabulary_file(MODEL, folder))
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learnt = texts.where(~F.col("held_out"))
    counts = saved(token_counts(learnt, words).withColumn("value", F.log10(F.col("n") + 1)), "words")
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    fitted = learn(learnt, counts, model, n)
    reader = documents.sparkSession.sparkContext.broadcast(fitted)

    def score(tokens: list[list[bytes]]) -> tuple[np.ndarray, list[list[float]]]:
        return reader.value.scores(tokens, _speller(model.value))

    base = F.col("total") - F.col("n") * F.log10(F.lit(float(n + v + 1)))
    found = token_totals(texts, words, counts, score, lambda spelt, times: fitted.gain(spelt, times / F.lit(float(n))))
    known = F.col("known").cast("long").alias("n_known")
    return found.select("doc_id", "held_out", F.col("n").alias("n_tokens"), known, F.lit(n).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def document_likelihoods(spark: SparkSession, source: str) -> DataFrame:
    """Likelihoods of all texts of ``documents``; a seventh of them, by a hash of the id, is held out of learning."""
    documents = spark.read.parquet(f"{source}/documents.parquet")
    return likelihoods(documents, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
