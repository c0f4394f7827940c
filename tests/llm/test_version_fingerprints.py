"""What the sketches recover, against a comparison of the full lists of digests."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
from odd_rows import LONG, ODD
from pyspark.sql import functions as F

from visitlens.llm.version_fingerprints import changes, differences, digests, fingerprint, likeness


def _versions():
    draw = random.Random(8)
    texts = [t for _, t, _ in ODD]
    out = [(a, b) for a in texts for b in texts if LONG not in (a, b)] + [(LONG, LONG[: len(LONG) // 2]), (LONG, None)]
    for size in (1, 3, 10, 100, 1000):
        lines = [" ".join(f"w{draw.randrange(500)}" for _ in range(draw.randrange(20))) for _ in range(size)]
        other = [line if draw.random() < 0.7 else line + " new" for line in lines] + lines[:2]
        out.append(("\n".join(lines), "\n".join(other)))
    return out


def test_recovered_digests_equal_a_full_comparison():
    versions = _versions()
    old, new = (pa.array([t.encode() if t is not None else None for t in side], pa.binary()) for side in zip(*versions, strict=True))
    found = differences(old, new).to_pylist()
    for i, got in enumerate(found):
        a, b = (Counter(digests(side[i : i + 1])[0].view("int64").tolist()) for side in (old, new))
        assert max([*a.values(), *b.values(), 0]) <= 1
        assert (got["removed"], got["added"], got["kept"]) == (sorted((a - b)), sorted((b - a)), len(a & b))


def test_an_edit_changes_the_pieces_around_it_alone(spark):
    lines = [" ".join(f"line{i} word{k}" for k in range(6)) for i in range(50)]
    edited = [*lines[:20], "one new line", *lines[21:]]
    rows = spark.createDataFrame([("\n".join(lines), "\n".join(edited)), ("\n".join(lines), "\n".join(lines)), ("a b", "c"), (None, " "), (None, "a")], "old string, new string")
    rows = rows.select(fingerprint(F.col("old")) == fingerprint(F.col("new")), likeness(changes(F.col("old"), F.col("new"))))
    same, near = zip(*(tuple(r) for r in rows.collect()), strict=True)
    assert same == (False, True, False, True, False)
    assert 0.9 < near[0] < 1 and near[1:] == (1.0, 0.0, 1.0, 0.0)


def test_no_rows(spark):
    none = spark.createDataFrame([], "old string, new string")
    assert none.select(fingerprint(F.col("old")), changes(F.col("old"), F.col("new"))).collect() == []
