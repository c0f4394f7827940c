"""Importance resampling against plain Python, over odd rows and made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from odd_rows import ODD

from visitlens.llm.domain_sampling import features, importance, resampled

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _runs(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]).encode() for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def test_crcs_of_runs_come_from_those_at_their_ends():
    for _, text, _ in ODD:
        n, runs = _runs(text, 4)
        assert features(None if text is None else text.encode(), 4)[0] == n
        assert features(None if text is None else text.encode(), 4)[1].tolist() == [crc32(r) for r in runs]


def _plain(rows, target, longest, buckets, percent, least, seed):
    def counts(texts):
        found = Counter(crc32(r) % buckets for t in texts for r in _runs(t, longest)[1])
        return [found[b] for b in range(buckets)]

    s, t = counts([r[1] for r in rows]), counts(target)
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t, strict=True)]
    out = []
    for i, text, _ in rows:
        n, runs = _runs(text, longest)
        weight = sum(gain[crc32(r) % buckets] for r in runs) // len(runs) if runs else 0
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append([i, n, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))])
    able = sorted((r for r in out if r[1] >= least), key=lambda r: (-r[4], r[0] is not None, r[0]))
    rank = {id(r): k for k, r in enumerate(able[: len(able) * percent // 100], 1)}
    return sorted((tuple([*r, rank.get(id(r))]) for r in out), key=str)


@pytest.mark.parametrize("longest", [1, 3])
def test_importance_equals_a_plain_calculation(spark, documents, longest):
    draw = random.Random(longest)
    rows = [(i, " ".join(draw.choice("abcdefgh") * draw.randint(1, 3) + ",;- "[draw.randrange(4)] for _ in range(draw.randrange(40))), "s") for i in range(10, 300)] + ODD
    target = ["aaa aa A-a a", None, "bb aaa"]
    options = {"longest": longest, "buckets": 50, "percent": 30, "least_words": 5, "seed": 7}
    found = importance(documents(*rows), spark.createDataFrame([(t,) for t in target], "text string"), **options)
    assert sorted((tuple(r) for r in found.collect()), key=str) == _plain(rows, target, longest, 50, 30, 5, 7)


def test_samples_come_to_resemble_the_target(spark, documents):
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choice(["tree", "leaf", "root"] if i % 4 == 0 else ["gear", "bolt", "nut"]) for _ in range(30)), "s") for i in range(400)]
    target = spark.createDataFrame([("leaf and root of a tree",)], "text string")
    drawn = resampled(documents(*rows), target).collect()
    assert len(drawn) == 40 and all(r.text for r in drawn) and sorted(r["rank"] for r in drawn) == list(range(1, 41))
    assert np.mean([r.doc_id % 4 == 0 for r in drawn]) > 0.6


def test_nothing_to_draw(spark, documents, empty):
    assert importance(empty, empty).collect() == []
    assert [tuple(r) for r in importance(documents((1, "too short", "s")), empty).select("n_words", "rank").collect()] == [(2, None)]
