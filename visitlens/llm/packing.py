"""Packing of token ids into fixed-length training sequences with a steady mixture of sources.

Deficit round-robin: each source has a queue of documents. With every sequence it earns
its target share of the sequence's tokens, and the round serves the sources that have
earned a piece. What a source hasn't yet got, or has got too much of, is carried to the
next sequence, and from one partition's last sequence to the next partition's first.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from visitlens.llm.shared import saved
from visitlens.llm.subwords import vocabulary_file, word_encoder
from visitlens.llm.texts import parts

MODEL = "word_bpe_49k.json"
LENGTH = 2048
END = 1
#: Sources wait until they have earned a piece of so many tokens, so that documents stay in large pieces.
PIECE = 256
#: Tokens of one partition, which a task holds at 2 bytes each.
PARTITION = 4 << 20
#: Text bytes that are encoded at once. With more, fewer words are encoded again, but a task holds more.
TEXTS = 4 << 20

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids array<int>"


def _packed(documents: pa.Table, shares: pa.Table) -> pa.Table:
    """Deal one partition's documents into sequences."""
    names = [f.split(" ")[0] for f in PIECES.split(", ")]
    out: list[tuple] = []
    dealt: list[bytes] = []
    documents = documents.sort_by([("doc_id", "ascending")])
    share = dict(zip(shares["queue"].to_pylist(), shares["share"].to_pylist(), strict=True))
    owed = dict(zip(shares["queue"].to_pylist(), shares["carried"].to_pylist(), strict=True))
    texts: dict = {s: deque() for s in sorted(share, key=lambda s: (s is None, s))}
    for doc_id, source, ids in zip(*(documents[c].to_pylist() for c in ("doc_id", "source", "ids")), strict=True):
        texts[source].append((doc_id, ids))
    at = dict.fromkeys(texts, 0)
    sequence = (documents["part"][0].as_py() if documents.num_rows else 0) << 32

    def serve(source, most: int, filled: int) -> int:
        doc_id, ids = texts[source][0]
        start, n = at[source], len(ids) // 2
        size = min(most, n - start, LENGTH - filled)
        out.append((doc_id, start, size, n, sequence, filled))
        dealt.append(ids[2 * start : 2 * (start + size)])
        owed[source] -= size
        at[source] = start + size
        if at[source] == n:
            texts[source].popleft()
            at[source] = 0
        return size

    while any(texts.values()):
        filled = 0
        for source in share:
            owed[source] += share[source] * LENGTH
        waiting = [s for s in texts if texts[s]]
        while filled < LENGTH and waiting:
            served = filled
            for source in waiting:
                while filled < LENGTH and texts[source] and owed[source] >= min(PIECE, len(texts[source][0][1]) // 2 - at[source]):
                    filled += serve(source, int(owed[source]), filled)
            waiting = [s for s in waiting if texts[s]]
            if filled == served and waiting:
                filled += serve(max(waiting, key=owed.__getitem__), PIECE, filled)
        sequence += 1
    columns = zip(*out, strict=True) if out else [[]] * (len(names) - 1)
    ends = np.cumsum([0, *map(len, dealt)]) // 2
    ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(dealt), "<u2").astype(np.int32)))
    return pa.table([*(pa.array(c, pa.int64()) for c in columns), ids], names)


def pack(documents: DataFrame, *, mixture: dict[str | None, float] | None = None, folder: str | None = None) -> DataFrame:
    """Pack all texts into sequences of at most LENGTH tokens; one row per piece of a document.

    A document's tokens are its ids by MODEL and the id END; a null or empty text is END
    alone. Each token lies in exactly one piece: ``length`` tokens from ``start`` of its
    document at ``offset`` of sequence ``sequence_id``, and ``ids`` holds them. Only a partition's last sequence
    can be short. ``mixture`` gives target shares of tokens by source; without it, each
    source's own share of all tokens is its target, so that all queues end together.
    Sources that it doesn't name fill up what the others leave. A null source is a
    source of its own.
    """
    model = documents.sparkSession.sparkContext.broadcast(vocabulary_file(MODEL, folder))

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(model.value)
        for part in parts(batches, TEXTS):
            ids = encoder.texts(part.column("text"), END)
            sizes = pc.divide(pc.binary_length(ids), 2)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("source"), sizes, ids.cast(pa.binary())], ["doc_id", "source", "n", "ids"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), F.col("text").cast("binary").alias("text"))
    tokens = saved(texts.mapInArrow(encoded, "doc_id long, source string, n long, ids binary"), "tokens")
    total = tokens.agg(F.sum("n")).first()[0] or 0
    tokens = tokens.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(total // PARTITION + 1)))

    own = tokens.groupBy("part", "source").agg(F.sum("n").alias("n"))
    share = F.sum("n").over(Window.partitionBy("source")) / total
    if mixture is not None:
        named = F.create_map(*[F.lit(x) for s, p in mixture.items() if s is not None for x in (s, float(p))]) if set(mixture) - {None} else None
        share = F.coalesce(named[F.col("source")] if named is not None else F.lit(None), F.when(F.col("source").isNull(), F.lit(float(mixture.get(None, 0)))), F.lit(0.0))
    sizes = own.groupBy("part").agg(F.sum("n").alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    got = F.sum("n").over(Window.partitionBy("source").orderBy("part")) - F.col("n")
    shares = own.withColumn("share", share).withColumn("got", got).join(before, "part")
    shares = shares.select(F.col("part").alias("of"), F.col("source").alias("queue"), "share", (F.col("share") * F.col("before") - F.col("got")).alias("carried"))
    return tokens.drop("n").groupBy("part").cogroup(shares.groupBy("of")).applyInArrow(_packed, PIECES)


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """The CRC-32 of each list of ids, taken as 4 bytes each, lowest first."""
    data, ends = memoryview(ids.values.to_numpy().astype("<u4").tobytes()), (4 * ids.offsets.to_numpy().astype(np.int64)).tolist()
    return pa.array([crc32(data[lo:hi]) for lo, hi in zip(ends, ends[1:], strict=False)], pa.int64())


def packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Pieces of all texts of the table ``documents`` in the folder ``source``, with a digest in place of their ids."""
    pieces = pack(spark.read.parquet(f"{source}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", ids_crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
