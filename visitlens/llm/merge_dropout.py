"""SentencePiece encoding with merge dropout, and its lossless inverse.

Encoding merges characters by a vocabulary's priorities. With dropout, a keyed hash passes
over some of the merges when their turn comes, so that equal words get varied pieces, also
within a document. The hash depends on the seed, the document's id, the word's place in it
and the turn, never on the machine or the order of rows: a repeated run gives the same pieces.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.subwords import SLICE, binary, pieces, vocabulary_file
from visitlens.llm.texts import flat, mix, parts

MODEL = "piece_bpe_32k.model"
SKIP = 0.1


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The parts of texts that no piece reaches across, and each text's first (with the end).

    A part is a word with the spaces before it. A text counts as if it began with a space, as
    SentencePiece takes it, unless it is empty.
    """
    data, offsets = flat(texts)
    begins = np.flatnonzero(np.diff(offsets))
    data = np.insert(data, offsets[begins], 32)
    edges = offsets + np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])
    start = data == 32
    start[1:] &= data[:-1] != 32
    start[edges[begins]] = True
    starts = np.flatnonzero(start)
    return binary(np.append(starts, len(data)), data), np.searchsorted(starts, edges)


def encode(documents: DataFrame, *, seed: int = 1, skip: float = SKIP, folder: str | None = None) -> DataFrame:
    """``doc_id``, ``text`` and the text's piece ids ``pieces``, merged with dropout ``skip`` (0: the library's own pieces).

    A null text has null pieces, an empty one none. Rows without a doc_id count as having the id 0.
    """
    model = documents.sparkSession.sparkContext.broadcast(vocabulary_file(MODEL, folder))

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pieces(model.value)
        for part in parts(batches, SLICE):
            ids = part.column("doc_id").fill_null(0).to_numpy().astype(np.uint64)
            tokens, first = _tokens(part.column("text"))
            places = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
            keys = mix(np.repeat(mix(mix(ids) + np.uint64(seed)), np.diff(first)) + places.astype(np.uint64))
            words = tokens.dictionary_encode()
            found, sizes, result = table.merges.vary(*table.symbols(words.dictionary), words.indices.to_numpy(), keys, skip)
            spelt = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]), found.astype(np.int32)).take(pa.array(result))
            offsets = spelt.offsets.to_numpy()[first].astype(np.int32)
            values = pa.ListArray.from_arrays(offsets, spelt.values)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text"), values], ["doc_id", "text", "pieces"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    rows = texts.mapInArrow(encoded, "doc_id long, text binary, pieces array<int>")
    return rows.select("doc_id", F.col("text").cast("string").alias("text"), F.when(F.col("text").isNotNull(), F.col("pieces")).alias("pieces"))


def decode(encoded: DataFrame, *, folder: str | None = None) -> DataFrame:
    """``encoded`` with a column ``decoded``: the text that its ``pieces`` spell (null for null)."""
    model = encoded.sparkSession.sparkContext.broadcast(vocabulary_file(MODEL, folder))
    columns = [c for c in encoded.columns if c != "decoded"]

    def spelled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content = pa.array(pieces(model.value).content, pa.large_binary())
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                lists = part.column("pieces")
                # The pieces' bytes lie one after another, so that each text is a stretch of them.
                data, ends = flat(content.take(lists.flatten()))
                ends = ends[np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_pylist()])].tolist()
                data = data.tobytes()
                texts = [data[lo + 1 : hi] if known else None for lo, hi, known in zip(ends, ends[1:], lists.is_valid().to_pylist(), strict=False)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*columns, "decoded"])

    rows = encoded.select(*columns)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(spelled, f"{kinds}, decoded binary").withColumn("decoded", F.col("decoded").cast("string"))


def varied_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Piece ids of every text of ``documents``, their number, and whether they decode to the same text."""
    both = decode(encode(spark.read.parquet(f"{source}/documents.parquet")))
    return both.select("doc_id", F.coalesce(F.size("pieces"), F.lit(0)).alias("n_pieces"), "pieces", F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"))
