"""Shared ways to read texts in Arrow batches and to hash their words and runs of words.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. Hashing works on whole batches with numpy: a word's
hash is a polynomial over its bytes, a run's hash is a polynomial over its words'
hashes (Rabin-Karp), both modulo 2**64 and taken from prefix sums, so that no word
costs a Python step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTE_FACTOR = 0x9E3779B97F4A7C15
WORD_FACTOR = 0xC2B2AE3D27D4EB4F
CHUNK = 1 << 18
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values(lower: bool) -> np.ndarray:
    codes = np.arange(1, 257, dtype=np.uint64)
    values = mix(codes * np.uint64(BYTE_FACTOR))
    if lower:
        values[65:91] = values[97:123]
    return values


_PLAIN, _LOWER = _byte_values(False), _byte_values(True)


def _power(factor: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """factor**i and factor**-i modulo 2**64 for i up to n."""
    have = _powers.get(factor)
    if have is None or len(have[0]) <= n:
        size = max(n + 1, CHUNK + 1)
        both = []
        for f in (factor, pow(factor, -1, 1 << 64)):
            steps = np.full(size, f, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _powers[factor] = have = (both[0], both[1])
    return have


def _polynomials(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, factor: int) -> np.ndarray:
    up, down = _power(factor, len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def parts(batches: Iterable[pa.RecordBatch], limit: int = 2 << 20, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches' rows again, in slices whose texts take about ``limit`` bytes (a longer text stands alone)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(lo, hi - lo)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A binary column's bytes and the offset of each value in them; nulls are empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    where = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or where[-1] == where[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[where[0] : where[-1]], where - where[0]


def word_hashes(column: pa.Array, *, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a binary column, and each value's first word in them (with the end).

    ``lower`` takes A-Z for a-z.
    """
    data, offsets = flat(column)
    table = _LOWER if lower else _PLAIN
    hashes, begins = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    lo = 0
    while lo < len(data):
        hi = _cut(data, lo)
        chunk = data[lo:hi]
        word = np.ones(len(chunk) + 2, bool)
        word[1:-1] = (chunk != 32) & ((chunk - np.uint8(9)) > 4)
        word[0] = word[-1] = False
        edges = offsets[np.searchsorted(offsets, lo) : np.searchsorted(offsets, hi)] - lo
        before, after = word[:-2].copy(), word[2:].copy()
        before[edges] = False
        after[edges[edges > 0] - 1] = False
        starts = np.flatnonzero(word[1:-1] & ~before)
        ends = np.flatnonzero(word[1:-1] & ~after) + 1
        hashes.append(_polynomials(table[chunk], starts, ends, BYTE_FACTOR))
        begins.append(starts + lo)
        lo = hi
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), offsets)


def _cut(data: np.ndarray, lo: int) -> int:
    """The end of a chunk from ``lo`` that splits no word: about CHUNK bytes, more only inside a longer word."""
    size = CHUNK
    while lo + size < len(data):
        chunk = data[lo : lo + size]
        blank = np.flatnonzero((chunk[::-1][: 1 << 16] == 32) | ((chunk[::-1][: 1 << 16] - np.uint8(9)) < 5))
        if len(blank):
            return lo + size - int(blank[0])
        size += CHUNK
    return len(data)


def run_hashes(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` words inside one text, and each text's first run in them (with the end)."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    starts = np.repeat(bounds[:-1] - first[:-1], counts) + np.arange(first[-1])
    return _polynomials(words, starts, starts + length, WORD_FACTOR), first
