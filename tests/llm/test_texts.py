"""Operators on documents against plain Python, with odd rows."""

from __future__ import annotations

import math
import os
import random
import re
import sys
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from odd_rows import LONG, ODD
from pyspark.sql import functions as F

from visitlens.llm import merge_dropout, near_duplicates, packing, repeated_passages, shared, subwords, text_likelihood, token_counts, vocabulary
from visitlens.llm.line_quality import LineField, fit_field, line_features, quality
from visitlens.llm.subwords import vocabulary_file, word_encoder

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _words(text):
    return WORD.findall((text or "").encode())


def test_near_duplicates_link_through_others_but_not_below_the_threshold(documents):
    base = [f"w{i}" for i in range(200)]
    near = [*base[:90], "new", *base[91:]]
    nearer = [*near[:20], "other", *near[21:]]
    half = [*base[:120], *[f"v{i}" for i in range(80)]]
    rows = [(5, base), (9, near), (12, nearer), (20, half), (30, ["A", "b"]), (31, ["a", "B"]), (32, ["a"])]
    docs = documents(*[(i, " ".join(w), "s") for i, w in rows], (40, None, "s"), (41, " ", "s"), (None, "a b", "s"))
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in found.items()} == {5: 5, 9: 5, 12: 5, 20: 20, 30: 30, 31: 30, 32: 32, 40: 40, 41: 41, None: None}
    assert [i for i, r in found.items() if not r.kept and i] == [i for i in found if i in (9, 12, 31)]
    assert found[5].n_shingles == 196 and found[40].n_shingles == found[41].n_shingles == 0 and found[32].n_shingles == 1


@pytest.mark.parametrize("full", [repeated_passages.FULL, 100])
def test_repeated_passages_equal_a_plain_search(documents, monkeypatch, full):
    monkeypatch.setattr(repeated_passages, "FULL", full)
    draw = random.Random(4)
    passage = [f"p{i}" for i in range(45)]
    rows = []
    for i in range(30):
        text = [f"w{draw.randrange(4000)}" for _ in range(draw.randrange(80))]
        if i % 3 == 0:
            text[5:5] = passage[draw.randrange(10) :]
        rows.append((i, " ".join(text), "s"))
    rows += [(40, "again " * 70, "s"), (41, None, "s"), (42, "", "s")]
    seen, want = set(), {}
    for i, text, _ in sorted(rows):
        words, gone = _words(text), set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone.update(range(at, at + 20) if window in seen else ())
            seen.add(window)
        want[i] = (" ".join(w.decode() for at, w in enumerate(words) if at not in gone), len(words), len(gone))
    found = repeated_passages.without_repeats(documents(*rows))
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in found.collect()} == want
    assert {r.row for r in found.collect()} == {7}


def test_a_removed_passage_is_one_interval(documents, monkeypatch):
    kept = {}
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 100)
    monkeypatch.setattr(repeated_passages, "saved", lambda df, name: kept.setdefault(name, shared.saved(df, name)))
    passage = " ".join(f"w{i}" for i in range(300))
    found = repeated_passages.without_repeats(documents((1, passage, "s"), (2, f"a {passage} b {passage}", "s"))).collect()
    assert {r["doc_id"]: (r["n_removed"], r["text"]) for r in found} == {1: (0, passage), 2: (600, "a b")}
    assert [[(s["first"], s["last"]) for s in sorted(r["spans"])] for r in kept["spans"].collect()] == [[(1, 301), (302, 602)]]


def test_texts_keep_their_lines_around_removed_passages(documents):
    passage = " ".join(f"p{i}" for i in range(25))
    texts = ["def f():\n    return  1\n", f"{passage}\n", f"if a:\n    {passage}\n    b\n", f"c {passage} d\te", f"{passage}\n  f", f"g\n{passage}", passage]
    found = repeated_passages.without_repeats(documents(*[(i, t, "s") for i, t in enumerate(texts)])).collect()
    assert [r.text for r in sorted(found, key=lambda r: r.doc_id)] == [*texts[:2], "if a:\n    b\n", "c d\te", "  f", "g", ""]


def test_token_counts_and_pieces_equal_the_library(odd):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL))
    found = token_counts.count_tokens(odd).collect()
    want = Counter((i, len((t or "").encode()), len(library.encode(t or "")), len(library.encode(t or "")) > 4096) for i, t, _ in ODD)
    assert Counter(tuple(r) for r in found) == want
    plain = merge_dropout.encode(odd, skip=0.0).where("text not like '%▁%'").collect()
    assert all(r.pieces == library.encode(r.text) for r in plain) and len(plain) == len(ODD) - 2


def test_dropout_varies_pieces_and_keeps_texts(odd):
    runs = [merge_dropout.decode(merge_dropout.encode(odd, seed=s)).collect() for s in (1, 1, 2)]
    assert all(r.decoded == r.text for run in runs for r in run)
    pieces = [{r.doc_id: r.pieces for r in run}[6] for run in runs]
    assert pieces[0] == pieces[1] != pieces[2]


def test_dropout_varies_a_word_within_a_text(documents):
    text = " ".join(["international"] * 2000)
    row = merge_dropout.encode(documents((1, text, "s"))).first()
    table = merge_dropout.pieces(merge_dropout.vocabulary_file(merge_dropout.MODEL)).content
    words, now = Counter(), []
    for p in row.pieces:
        if table[p].startswith(b" ") and now:
            words[tuple(now)] += 1
            now = []
        now.append(p)
    words[tuple(now)] += 1
    assert len(words) > 20 and 0.1 < max(words.values()) / 2000 < 0.9


def test_occurrences_that_pass_over_the_same_merges_are_merged_once():
    table = subwords.pieces(vocabulary_file(merge_dropout.MODEL))
    symbols = table.symbols(pa.array([b" international", b" a"]))
    word, keys = np.arange(4000) % 2, np.arange(4000, dtype=np.uint64)

    def varied(word, keys):
        found, sizes, result = table.merges.vary(*symbols, word, keys, 0.1)
        rows = np.split(found, np.cumsum(sizes)[:-1])
        return [rows[i].tolist() for i in result], len(rows)

    together, merged = varied(word, keys)
    assert together[:100] == [varied(word[[i]], keys[[i]])[0][0] for i in range(100)]
    assert len(set(map(tuple, together))) <= merged < 500


def test_packing_places_every_token_once(odd):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.MODEL))
    ids = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t, _ in ODD}
    for mixture in (None, {"a": 0.7, None: 0.1}):
        found = packing.pack(odd, mixture=mixture).withColumn("ids_crc32", packing.ids_crc32("ids")).collect()
        for r in found:
            assert r.ids == ids[r.doc_id][r.start : r.start + r.length].tolist()
            assert r.ids_crc32 == crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) and r.doc_tokens == len(ids[r.doc_id])
        assert sum(r.length for r in found) == sum(len(ids[i]) for i, _, _ in ODD)
        filled = Counter()
        for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
            assert r.offset == filled[r.sequence_id]
            filled[r.sequence_id] += r.length
        assert max(filled.values()) <= 2048 and sorted(filled.values())[1:] == [2048] * (len(filled) - 1)


def test_word_ids_equal_the_library():
    from tokenizers import Tokenizer

    encoder, library = word_encoder(vocabulary_file(packing.MODEL)), Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.MODEL))
    texts = ["don't 's's ''s ('tis 've'll x're 'r 12a3 'd'dd it's!", "we're'", "'", " a  b ' ", "É e\u0301 ½²٣ İx a\u3000b a\x00b", "", None, "\n"]
    found = encoder.texts(pa.array([t and t.encode() for t in texts], pa.binary()), 1).to_pylist()
    assert [np.frombuffer(f, "<u2").tolist() for f in found] == [[*library.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]


def test_encoding_takes_no_python_step_for_each_word():
    encoder, calls = word_encoder(vocabulary_file(packing.MODEL)), Counter()
    text = pa.array([" ".join(f"{chr(97 + i % 26)}x{chr(97 + i // 26 % 26)}q{chr(97 + i // 676)}" for i in range(17_000)).encode()], pa.binary())
    sys.setprofile(lambda frame, event, arg: calls.update([event]))
    try:
        encoder.texts(text, 1)
    finally:
        sys.setprofile(None)
    assert calls["call"] + calls["c_call"] < 17_000


def test_packing_keeps_the_mixture(documents):
    rows = [(i, "the word " * (50 + i % 90), "big" if i % 4 else "small") for i in range(400)]
    found = packing.pack(documents(*rows)).join(documents(*rows).select("doc_id", "source"), "doc_id")
    shares = found.groupBy("sequence_id").agg((F.sum(F.when(F.col("source") == "small", F.col("length")).otherwise(0)) / F.sum("length")).alias("share"))
    shares = [r.share for r in shares.orderBy("sequence_id").collect()][:-1]
    assert all(abs(s - 0.25) < 0.2 for s in shares) and abs(np.mean(shares) - 0.25) < 0.02


def test_lines_and_scores_of_odd_texts(odd, empty, spark):
    texts = pa.array([b"", b"a\nb", None, b"\n", b"", b"x\n"], pa.binary())
    features, sizes, first = line_features(texts)
    assert first.tolist() == [0, 1, 3, 4, 5, 6, 7] and len(features) == len(sizes) == 7
    scored = odd.select(quality(F.col("text"), LineField()).alias("score")).collect()
    assert len(scored) == len(ODD) and all(r.score == 0.5 for r in scored)
    assert fit_field(empty, spark.createDataFrame([], "doc_id long, quality int")).curve.tolist() == [0, 0]


def test_line_field_tells_held_out_texts_apart(documents, spark):
    draw = random.Random(1)
    rows = []
    for i in range(300):
        words = ["".join(draw.choices("abcdeilnorst", k=draw.randrange(2, 9))) for _ in range(40)]
        lines = [" ".join(words[at : at + 10]) for at in range(0, 40, 10)]
        rows.append((i, "\n".join(x.upper() + "!!" if i % 3 == 0 and at else x for at, x in enumerate(lines)), "s"))
    docs, labels = documents(*rows), spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)], "doc_id long, quality int")
    found = docs.select("doc_id", quality(F.col("text"), fit_field(docs, labels)).alias("score")).where("doc_id >= 150").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in found]) > 0.97


def test_line_field_learns_from_late_lines(documents, spark):
    good, bad = "some plain words in a line", "BUY NOW!! CHEAP!! 999"
    rows = [(i, "\n".join([good] * 250 + [bad if i % 2 else good] * 250), "s") for i in range(40)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(40)], "doc_id long, quality int")
    docs = documents(*rows)
    found = docs.select("doc_id", quality(F.col("text"), fit_field(docs, labels)).alias("score")).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in found)


def test_base_likelihood_by_hand(documents):
    rows = [(1, "a b b", "s"), (2, "B c", "s"), (3, "a d", "s"), (4, None, "s")]
    found = {r.doc_id: r for r in text_likelihood.likelihoods(documents(*rows), F.col("doc_id") == 3).collect()}
    counts = Counter({"a": 1, "b": 3, "c": 1, "": 3})
    n, v = 8, 4
    for i, text in ((1, ["a", "b", "b", ""]), (3, ["a", "d", ""]), (4, [""])):
        assert math.isclose(found[i].base_score, sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in text))
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(text), sum(counts[t] > 0 for t in text), n)
        assert found[i].score < 0
    assert found[3].held_out and not found[1].held_out


def test_likelihood_learns_word_order_from_late_parts_of_texts(documents):
    draw = random.Random(3)
    names = ["red", "green", "blue", "black", "white", "brown", "grey"]
    same = " ".join(draw.choices(names, k=2500))
    cycle = names * 1500
    mixed = draw.sample(cycle, len(cycle))
    scores = []
    for late in (cycle, mixed):
        rows = [(i, f"{same} {' '.join(late)}", "s") for i in range(3)] + [(9, " ".join(names * 50), "s")]
        found = text_likelihood.likelihoods(documents(*rows), F.col("doc_id") == 9).where("held_out").first()
        scores.append(found.score / found.n_tokens)
    assert scores[0] > scores[1] + 0.1


def test_likelihood_is_the_same_when_word_frequencies_are_joined(documents, monkeypatch):
    rows = [(i, " ".join(f"word{(i * j) % 40}" for j in range(60)), "s") for i in range(20)]
    scores = []
    for common in (1 << 18, 5):
        monkeypatch.setattr(vocabulary, "COMMON", common)
        found = text_likelihood.likelihoods(documents(*rows), F.col("doc_id") == 7).collect()
        scores.append([r.score for r in sorted(found, key=lambda r: r.doc_id)])
    assert np.allclose(*scores, rtol=1e-4)


def test_frequent_tokens_leave_out_ties_at_the_limit(spark, monkeypatch):
    tokens = spark.createDataFrame([(b"a", 900), (b"b", 3), (b"c", 3), (b"d", 40), (b"e", 1)], "token binary, n long")
    for common, want in ((1, {b"a"}), (3, {b"a", b"d"}), (4, {b"a", b"b", b"c", b"d"}), (9, {b"a", b"b", b"c", b"d", b"e"}), (0, set())):
        monkeypatch.setattr(vocabulary, "COMMON", common)
        assert set(vocabulary.most_frequent(tokens)["token"].to_pylist()) == want


def test_empty_tables_give_empty_results(empty):
    for found in (near_duplicates.near_duplicates(empty), repeated_passages.without_repeats(empty), token_counts.count_tokens(empty), packing.pack(empty), merge_dropout.encode(empty), text_likelihood.likelihoods(empty, F.lit(False))):
        assert found.count() == 0


def test_long_odd_rows_pass_all(odd):
    assert len(LONG) > 500_000
    assert near_duplicates.near_duplicates(odd).count() == repeated_passages.without_repeats(odd).count() == len(ODD)
