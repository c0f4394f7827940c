"""Token counts of whole texts without their ids: each distinct pre-token is counted once.

A pre-token is a word with the spaces before it; no piece of the vocabulary reaches across
two of them, so a text has as many tokens as its pre-tokens have pieces.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.shared import saved
from visitlens.llm.subwords import pieces, pretokens, vocabulary_file
from visitlens.llm.vocabulary import token_counts, token_totals

MODEL = "piece_bpe_32k.model"
LIMIT = 4096


def _plain(text: bytes | None) -> list[bytes]:
    # SentencePiece reads its own sign for a space as a space.
    return pretokens(text.replace(b"\xe2\x96\x81", b" ") if text and b"\xe2\x96\x81" in text else text)


def count_tokens(documents: DataFrame, *, folder: str | None = None, limit: int = LIMIT) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    Counts equal those of the sentencepiece library for MODEL in ``folder``, without
    begin and end tokens. A null text counts as empty: no bytes and no tokens. Repeated
    rows and null ids are kept as they are.
    """
    model = documents.sparkSession.sparkContext.broadcast(vocabulary_file(MODEL, folder))

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = pieces(model.value).library
        for batch in batches:
            sizes = [len(ids) for ids in library.encode([t.decode() for t in batch.column("token").to_pylist()], num_threads=1)]
            yield pa.RecordBatch.from_arrays([batch.column("token"), batch.column("n"), pa.array(sizes, pa.float64())], ["token", "n", "value"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"), size)
    tokens = saved(token_counts(texts, _plain).mapInArrow(counted, "token binary, n long, value double"), "pretokens")
    n = F.col("total").cast("long")
    return token_totals(texts, _plain, tokens).select("doc_id", "n_bytes", n.alias("n_tokens"), (n > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Token counts of the table ``documents`` in the folder ``source``."""
    return count_tokens(spark.read.parquet(f"{source}/documents.parquet"))
