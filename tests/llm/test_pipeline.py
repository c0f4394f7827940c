"""The corpus pipeline over small made-up documents, and over none."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from odd_rows import LONG, ODD


@pytest.fixture()
def folder(spark, documents, scratch):
    def write(*rows):
        documents(*rows).write.parquet(f"{scratch}/documents.parquet")
        labels = [(i, int(i < 1000), 0) for i, _, _ in rows if i is not None and i >= 100 and i % 2]
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
        return scratch

    return write


def test_junk_and_copies_go_and_clean_documents_stay(spark, folder):
    draw = random.Random(2)

    def prose():
        return "\n".join(" ".join(f"word{draw.randrange(9000)}" for _ in range(12)).capitalize() + "." for _ in range(12))

    clean = [(i, prose(), "ab"[i % 2]) for i in range(100, 160)]
    junk = [(i, "\n".join("$$$ !!! ### %%%" for _ in range(12)) + f" {i}", "a") for i in range(1000, 1060)]
    copies = [(i + 100, text + " More.", source) for i, text, source in clean[:10]]
    odd = [r for r in ODD if r[1] != LONG]
    pieces = corpus_pipeline.run(spark, folder(*clean, *junk, *copies, *odd)).collect()
    kept = {r.doc_id for r in pieces}
    assert {i for i, _, _ in clean} <= kept and not kept & {i for i, _, _ in junk + copies}
    assert all(len(r.ids) == r.length for r in pieces)


def test_no_documents(spark, folder):
    assert corpus_pipeline.run(spark, folder()).collect() == []
