"""Vector searches against brute force, and archives there and back, on rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from visitlens.llm import legacy_archives
from visitlens.llm.curve_neighbours import hilbert_keys, nearest
from visitlens.llm.legacy_archives import arc_records, convert, digest, read_warc
from visitlens.llm.product_search import largest_products

VECTORS = "vec_id long, embedding array<float>, label int, score int"


@pytest.fixture()
def vectors(spark):
    draw = np.random.default_rng(2)
    table = (draw.normal(size=(300, 6)) * draw.lognormal(0, 1, (300, 1))).astype(np.float32)
    table[7] = table[8]
    odd = [(900, None), (1000, [float("nan")] * 6), (1100, [None] * 6), (1200, [float("inf")] * 6), (None, [1.0] * 6)]
    rows = [*((i, v.tolist()) for i, v in enumerate(table)), *odd]
    return table.astype(float), spark.createDataFrame([(i, v, 0, 1) for i, v in rows], VECTORS)


def _ranked(scores, own, k):
    order = [i for i in np.lexsort((np.arange(len(scores)), scores)) if i != own][:k]
    return [(own, r + 1, i) for r, i in enumerate(order)]


def test_products_equal_brute_force(vectors):
    table, df = vectors
    whole = np.floor(table * 64)
    want = [x for q in range(0, 300, 20) for x in _ranked(-(whole @ whole[q]), q, 20)]
    found = largest_products(df).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found) == want
    assert all(r.score == whole[r.query_id] @ whole[r.vec_id] for r in found)


def test_products_send_no_table_to_all_machines(vectors):
    assert "BroadcastExchange" not in largest_products(vectors[1])._jdf.queryExecution().toString()


def test_neighbours_find_most_and_measure_exactly(vectors):
    table, df = vectors
    want = {x[::2] for q in range(0, 300, 20) for x in _ranked(((table - table[q]) ** 2).sum(1), q, 10)}
    found = nearest(df, every=20).collect()
    assert len(found) == 150 and len(want & {(r.query_id, r.vec_id) for r in found}) >= 135
    assert all(abs(r.score - np.linalg.norm(table[r.query_id] - table[r.vec_id])) < 1e-9 for r in found)


def test_empty_and_few_vectors(spark):
    for rows, n in (([], 0), ([(0, [0.0, 1.0], 0, 0), (100, [1.0], 0, 0)], 2)):
        df = spark.createDataFrame(rows, VECTORS)
        assert largest_products(df).count() == nearest(df).count() == n


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(4)] * 3), -1).reshape(-1, 3)
    path = cells[np.argsort(hilbert_keys(cells, 2))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def _arc(version, payloads):
    about = f"{version} 0 test\nfields\n".encode()
    more = b"200 - - 0 x " if version == 2 else b""
    out = b"filedesc://x 0.0.0.0 19990101000000 text/plain " + more + b"%d\n" % len(about) + about
    for p in payloads:
        content = b"HTTP/1.0 200 OK\r\n\r\n" + p
        out += b"\nhttp://example.com/a 10.0.0.1 19990203040506 text/html " + more + b"%d\n" % len(content) + content
    return out


def test_archives_there_and_back(spark):
    payloads = {1: b"one", 2: b"\r\n\r\nWARC/1.1\r\n\n", 3: b"", 4: b"one", 5: b"", 6: "größer".encode()}
    files = [("a", _arc(1, [payloads[i] for i in (1, 2, 3)]), [1, 2, 3]), ("b", _arc(2, [payloads[i] for i in (4, 5, 6)]), [4, 5, 6]), ("c", _arc(1, []), [])]
    records = read_warc(spark, convert(spark.createDataFrame(files, "archive string, content binary, keys array<long>"))).collect()
    found = {r.key: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in records}
    last = {1: 4, 3: 5}
    assert found == {i: (len(p), digest(p), "revisit" if i in last else "response", last.get(i)) for i, p in payloads.items()}
    assert {r.time for r in records} == {"1999-02-03T04:05:06Z"} and all(bytes(r.payload) == payloads[r.key] for r in records if r.payload is not None)


def test_files_end_after_the_record_that_fills_them(monkeypatch):
    monkeypatch.setattr(legacy_archives, "FILE_BYTES", 3000)
    about = dict.fromkeys(["record_id", "uri", "address", "time", "mime", "payload_digest"], "x") | {"head": b"", "payload_bytes": 1, "response_id": None}
    records = pa.RecordBatch.from_pylist([about | {"key": i, "payload": b"a" * size} for i, size in enumerate([900, 900, 900, 9000, 10])])
    files = [f["value"][0].as_py() + b"\r\n" for f in legacy_archives._written([records])]
    assert [[len(block) for _, block in legacy_archives.warc_records(f)] for f in files] == [[900, 900, 900], [9000], [10]]


def test_broken_archives_are_refused():
    with pytest.raises(ValueError, match="cut short"):
        list(arc_records(_arc(1, [b"text"])[:-2]))
    with pytest.raises(ValueError, match="not an ARC"):
        list(arc_records(b"hello 5\nworld"))
