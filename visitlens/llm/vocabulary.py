"""Counts of a corpus's distinct tokens, and sums over each text of a value that tokens have."""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate, repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.llm.shared import saved
from visitlens.llm.texts import parts

#: The most frequent tokens, whose values every task gets. The others' occurrences are joined.
COMMON = 1 << 18
#: Distinct tokens that a task counts before it hands them on.
HELD = 1 << 20

Split = Callable[[bytes | None], list[bytes]]


def _count(batches: Iterable[pa.RecordBatch], split: Split) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["token", "n"])

    for part in parts(batches):
        for text in part.column("text").to_pylist():
            counts.update(split(text))
        if len(counts) > HELD:
            yield row()
            counts.clear()
    yield row()


def token_counts(texts: DataFrame, split: Split) -> DataFrame:
    """``token`` and ``n`` over the binary column ``text``. Tasks count before the shuffle."""
    return texts.select("text").mapInArrow(partial(_count, split=split), "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


def most_frequent(tokens: DataFrame) -> pa.Table:
    """The rows of the most frequent of ``tokens``, up to COMMON. Those that tie at the limit are left out.

    Counting the tokens of like frequency first finds the least frequency, so no task has to sort all tokens.
    """
    levels = tokens.groupBy(F.floor(F.log2("n") * 32)).agg(F.min("n").alias("n"), F.count("*").alias("tokens")).orderBy(F.desc("n")).collect()
    fitting = (level.n for level, rank in zip(levels, accumulate(level.tokens for level in levels), strict=True) if rank <= COMMON)
    return tokens.where(F.col("n") >= min(fitting, default=sys.maxsize)).toArrow()


def _look_up(batches: Iterable[pa.RecordBatch], split: Split, common, score) -> Iterator[pa.RecordBatch]:
    values = common.value
    for part in parts(batches):
        n, known, total, offsets, keys, items = [], [], [], [0], [], []
        texts = [split(t) for t in part.column("text").to_pylist()]
        scores, details = score(texts) if score else ([None] * len(texts), repeat(()))
        for tokens, detail in zip(texts, details, strict=False):
            found = [v for v in map(values.get, tokens) if v is not None]
            n.append(len(tokens))
            known.append(len(found))
            total.append(float(sum(found)))
            if len(found) < len(tokens) and score:
                each: dict[bytes, list[float]] = {}
                for t, d in zip(tokens, detail, strict=True):
                    if t not in values:
                        each.setdefault(t, []).append(d)
                keys.extend(each.keys())
                items.extend(each.values())
            elif len(found) < len(tokens):
                rare = Counter(t for t in tokens if t not in values)
                keys.extend(rare.keys())
                items.extend(rare.values())
            offsets.append(len(keys))
        others = pa.MapArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys, pa.binary()), pa.array(items, pa.list_(pa.float64()) if score else pa.int32()))
        names = [c for c in part.schema.names if c != "text"]
        out = [*map(part.column, names), pa.array(n, pa.int64()), pa.array(known, pa.int64()), pa.array(total, pa.float64()), pa.array(scores, pa.float64()), others]
        yield pa.RecordBatch.from_arrays(out, [*names, "n", "known", "total", "score", "rare"])


def token_totals(texts: DataFrame, split: Split, tokens: DataFrame, score: Callable | None = None, gain: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """The columns of ``texts`` but ``text``, with its tokens n, those known, and the known ones' values in total.

    ``tokens`` is a saved table of token, n and value. The values of the most
    frequent tokens (up to COMMON) reach all tasks by broadcast; each text's frequencies of all other
    tokens are joined with the table, and a token met in neither is not known. ``score``
    gives a column of that name from the tokens of several texts, and a number for each
    token; ``gain`` tells from that number and n what a joined token adds to the score.
    """
    top = most_frequent(tokens)
    common = texts.sparkSession.sparkContext.broadcast(dict(zip(top["token"].to_pylist(), top["value"].to_pylist(), strict=True)))
    # Rows are numbered in the pass that writes them, as another pass might meet them in another order.
    texts = texts.withColumn("row", F.monotonically_increasing_id())
    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in texts.schema if f.name != "text")
    schema = kinds + f"n long, known long, total double, score double, rare map<binary,{'array<double>' if score else 'int'}>"
    seen = saved(texts.mapInArrow(partial(_look_up, split=split, common=common, score=score), schema), "frequencies")
    rare = seen.select("row", F.explode("rare").alias("token", "found")).join(tokens.select("token", "n", "value"), "token")
    times = F.size("found") if score else F.col("found")
    gained = F.aggregate("found", F.lit(0.0), lambda sum, x: sum + gain(x, F.col("n"))) if gain else F.lit(0.0)
    rare = rare.groupBy("row").agg(F.sum(times).alias("more"), F.sum(times * F.col("value")).alias("added"), F.sum(gained).alias("gained"))
    both = seen.drop("rare").join(rare, "row", "left")
    kept = [c for c in texts.columns if c not in ("text", "row")]
    return both.select(*kept, "n", (F.col("score") + F.coalesce("gained", F.lit(0.0))).alias("score"), (F.col("known") + F.coalesce("more", F.lit(0))).alias("known"), (F.col("total") + F.coalesce("added", F.lit(0.0))).alias("total"))
