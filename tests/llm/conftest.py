"""Small made-up tables with odd rows for the corpus operators."""

from __future__ import annotations

import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parent))

from odd_rows import ODD

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, n_words long"


@pytest.fixture()
def documents(spark):
    """Build documents from (doc_id, text, source); two further columns clash with names that operators use."""

    def build(*rows):
        return spark.createDataFrame([(i, t, "en", s, None, 7, 9) for i, t, s in rows], SCHEMA).repartition(3)

    return build


@pytest.fixture()
def odd(documents):
    return documents(*ODD)


@pytest.fixture()
def empty(documents, spark):
    return spark.createDataFrame([], SCHEMA)
