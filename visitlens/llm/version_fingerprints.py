"""Fingerprints of documents that tell which paragraphs differ between two versions.

Every line of a text is a paragraph; long ones are cut further after words that their own
hashes choose, so that an edit changes the pieces around it alone. A piece's digest goes
into one cell in each of three rows of an invertible Bloom lookup sketch: a cell holds how
many digests it got, their sum and the sum of their check values. One version's cells less
the other's hold only what differs. A cell with a single digest gives it away; taking that
digest out of its other cells leaves more such cells, until all are empty. If some can't be
emptied, both texts are sketched again in larger rows.
"""

from __future__ import annotations

from base64 import b64encode

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlens.llm.texts import flat, mix, parts, word_hashes

#: Cells in each row of a fingerprint; a retry takes GROWTH times as many.
WIDTH, GROWTH = 4, 4
ROWS = 3
#: Paragraphs are cut after one word in so many, and after so many words at the latest.
PIECE, LONGEST = 8, 16

CHANGES = "removed array<long>, added array<long>, kept long"


def _ranks(*keys: np.ndarray) -> np.ndarray:
    """How many earlier values equal each value in all ``keys``."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order[1:]] != k[order[:-1]] for k in keys], 0)
    begins = np.flatnonzero(new)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
    return rank


def digests(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The digests of all pieces, and which text each belongs to. Copies of a piece within a text differ by their number."""
    data, offsets = flat(texts)
    starts = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
    lines = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
    words, first = word_hashes(lines)
    if not len(words):
        return words, np.zeros(0, np.int64)
    new = np.zeros(len(words), bool)
    new[first[:-1][np.diff(first) > 0]] = True
    new[1:] |= words[:-1] % np.uint64(PIECE) == 0
    begins = np.flatnonzero(new)
    place = np.arange(len(words)) - np.repeat(begins, np.diff(np.append(begins, len(words))))
    begins = np.flatnonzero(place % LONGEST == 0)
    found = mix(np.add.reduceat(mix(words + place.astype(np.uint64) % np.uint64(LONGEST)), begins))
    line = np.searchsorted(first, begins, side="right") - 1
    owner = np.searchsorted(offsets, starts[line], side="right") - 1
    return mix(found + _ranks(owner, found).astype(np.uint64)), owner


def _cells(found: np.ndarray, owner: np.ndarray, width: int) -> np.ndarray:
    """The cell of each digest in every row, where text after text has ROWS * width cells."""
    rows = np.arange(ROWS, dtype=np.uint64)[:, None]
    return ((owner * ROWS + rows.astype(np.int64)) * width + (mix(found + rows + np.uint64(1)) % np.uint64(width)).astype(np.int64)).astype(np.int64)


def sketch(found: np.ndarray, owner: np.ndarray, texts: int, width: int) -> np.ndarray:
    """The cells of ``texts`` texts, modulo 2**64: the count, sum and check sum of the digests in each."""
    cells = np.zeros((3, texts * ROWS * width), np.uint64)
    _add(cells, found, np.ones(len(found), np.uint64), _cells(found, owner, width))
    return cells


def _add(cells: np.ndarray, found: np.ndarray, times: np.ndarray, at: np.ndarray) -> None:
    for row in at:
        for part, value in zip(cells, (times, times * found, times * mix(found)), strict=True):
            np.add.at(part, row, value)


def peeled(cells: np.ndarray, texts: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What differs, from the difference of two sketches: digests, their texts, whether each is the first version's, and which texts failed."""
    minus = np.uint64((1 << 64) - 1)
    out = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool))]
    look = np.arange(cells.shape[1])
    while len(look):
        count, total, check = cells[:, look]
        sign = np.where(count == minus, minus, np.uint64(1))
        single = ((count == 1) | (count == minus)) & (mix(total * sign) == check * sign)
        owner, found, sign = look[single] // (ROWS * width), (total * sign)[single], sign[single]
        once = _ranks(owner, found) == 0
        owner, found, sign = owner[once], found[once], sign[once]
        out.append((found, owner, sign == 1))
        at = _cells(found, owner, width)
        _add(cells, found, np.uint64(0) - sign, at)
        look = np.unique(at)
    failed = np.unique(np.flatnonzero(cells.any(0)) // (ROWS * width))
    return (*map(np.concatenate, zip(*out, strict=True)), failed)


def differences(old: pa.Array, new: pa.Array) -> pa.Array:
    """For each pair of texts: digests that only the first has, those that only the second has, and how many both have."""
    n, width = len(old), WIDTH
    sides = [digests(old), digests(new)]
    pieces = np.bincount(sides[0][1], minlength=n)
    left, found = np.arange(n), [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool))]
    while len(left):
        a, b = (sketch(d, owner, len(left), width) for d, owner in sides)
        keys, owner, first, failed = peeled(a - b, len(left), width)
        done = ~np.isin(owner, failed)
        found.append((keys[done], left[owner[done]], first[done]))
        sides = [(d[some], np.searchsorted(failed, owner[some])) for d, owner in sides for some in [np.isin(owner, failed)]]
        left, width = left[failed], width * GROWTH
    keys, owner, first = map(np.concatenate, zip(*found, strict=True))
    lists = []
    for side in (first, ~first):
        order = np.lexsort((keys[side].view(np.int64), owner[side]))
        ends = np.cumsum(np.append(0, np.bincount(owner[side], minlength=n)))
        lists.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[side][order].view(np.int64))))
    kept = pa.array(pieces - np.bincount(owner[first], minlength=n), pa.int64())
    return pa.StructArray.from_arrays([*lists, kept], ["removed", "added", "kept"])


def _fingerprints(texts: pa.Array) -> pa.Array:
    cells = sketch(*digests(texts), len(texts), WIDTH)
    # A cell's check sum keeps 32 of its bits here.
    rows = zip(*(np.ascontiguousarray(c.astype(t)).reshape(len(texts), -1) for c, t in zip(cells, ("<u4", "<u8", "<u4"), strict=True)), strict=True)
    return pa.array([b64encode(b"".join(part.tobytes() for part in row)).decode() for row in rows], pa.string())


def fingerprint(text: Column) -> Column:
    """A text's smallest sketch in base64; equal texts have equal ones. Null, empty and blank texts have that of no paragraph."""

    @F.arrow_udf("string")
    def sketched(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.concat_arrays([pa.array([], pa.string()), *(_fingerprints(p.column(0)) for p in parts([batch], 2 << 20))])

    return sketched(text.cast("binary"))


def changes(old: Column, new: Column) -> Column:
    """What became of a text's pieces: digests ``removed`` and ``added``, and how many were ``kept``. A null text has none."""

    @F.arrow_udf(f"struct<{CHANGES.replace(' ', ':').replace(',:', ',')}>")
    def compared(old: pa.Array, new: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([old, new], ["old", "new"])
        found = [differences(*p.columns) for p in parts(parts([batch], 2 << 20, "old"), 2 << 20, "new")]
        return pa.concat_arrays(found or [differences(old, new)])

    return compared(old.cast("binary"), new.cast("binary"))


def likeness(change: Column) -> Column:
    """The share of two texts' pieces that both have, from their :func:`changes`: 1 for equal texts, also without any."""
    kept = change["kept"].cast("double")
    return F.coalesce(F.try_divide(kept, kept + F.size(change["removed"]) + F.size(change["added"])), F.lit(1.0))
