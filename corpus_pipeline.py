"""A training corpus from raw documents: quality filter, near duplicates, repeated passages, packing.

``STAGES`` are applied in order to the table ``documents``. Each takes (spark, docs,
sf_dir) and returns a DataFrame; all but the last give the columns of ``documents``. An empty
table passes through all of them. They set the session's Arrow batch size to BATCH rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import line_quality, near_duplicates, packing, repeated_passages
from visitlens.llm.shared import saved, small

#: Documents that Spark hands to Python at once. A batch stands in the buffers of both, and texts are long.
BATCH = 2000


def _short_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the line field, fitted on the folder's labels, finds good. Null and empty texts are judged as an empty line."""
    _short_batches(spark)
    field = line_quality.fit_field(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(line_quality.quality(F.col("text"), field) >= 0.5)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest doc_id. Rows without a doc_id stay."""
    _short_batches(spark)
    found = near_duplicates.near_duplicates(docs)
    others = saved(found.where("not kept and doc_id is not null").select("doc_id").distinct(), "others")
    return docs.join(small(others, 16), "doc_id", "left_anti").select(docs.columns)


def fresh_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages that stand in an earlier one, and without those left empty by that. A null text becomes an empty one."""
    _short_batches(spark)
    cut = repeated_passages.without_repeats(docs).where("n_removed < n_words or n_words = 0")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents, with their token ids, in training sequences of equal length. An empty text is an end token."""
    _short_batches(spark)
    return packing.pack(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", fresh_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
