"""Byte-pair encoding of many words at once, from the vocabulary files of public tokenizers.

Each word keeps an agenda of its neighbouring symbol pairs that may merge, ordered by the
vocabulary's priority. All words take their next merge in one numpy step, so a word costs
a few microseconds. Words that the fast path doesn't cover go to the tokenizer's library.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

from visitlens.llm.texts import flat, mix

NONE = np.int64(1 << 62)
GROUP = 4096
#: Bytes that a Python worker may take for the encodings it remembers, and those of an entry besides its word.
REMEMBERED, ENTRY = 64 << 20, 300
#: Text bytes that are encoded at once.
SLICE = 2 << 20
LETTER, DIGIT, SIGN = 1, 2, 3


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer's file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def skipped(keys: np.ndarray, turn: int, skip: float) -> np.ndarray:
    """Which words pass over the merge whose turn it is: a share of ``skip``, by a hash of their keys."""
    return mix(keys ^ mix(np.array([turn + 1], np.uint64))) < np.uint64(int(skip * 2.0**64))


class Recent:
    """Encodings of the words met last. When half of REMEMBERED is full, those not met since the half before go."""

    def __init__(self) -> None:
        self.known: dict = {}
        self.older: dict = {}
        self.size = 0

    def unknown(self, words: set) -> set:
        """The words to encode and put into ``known``, which holds all others."""
        if self.size > REMEMBERED // 2:
            self.older, self.known, self.size = self.known, {}, 0
        new = words.difference(self.known)
        self.size += ENTRY * len(new) + sum(map(len, new))
        back = new.intersection(self.older)
        self.known.update(zip(back, map(self.older.pop, back), strict=True))
        return new.difference(back)


class Merges:
    """Pairs of symbols that may merge: left, right, their merged symbol and its priority (lowest first)."""

    def __init__(self, pairs: Iterable[tuple[int, int, int, int]]):
        left, right, merged, priority = np.array(list(pairs), np.int64).T
        keys = left << 32 | right
        order = np.argsort(keys)
        self.keys, self.values = keys[order], (priority << 32 | merged)[order]

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], NONE)

    def _tables(self, symbols: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The words that lie one after another in ``symbols``, shorter ones first: some words' places and a row of symbols for each.

        A row's last column is never a symbol, so that every symbol has a next one to look at.
        """
        order = np.argsort(lengths, kind="stable")
        starts = np.cumsum(lengths) - lengths
        for lo in range(0, len(order), GROUP):
            rows = order[lo : lo + GROUP]
            columns = np.arange(lengths[rows].max())
            inside = columns < lengths[rows][:, None]
            table = np.full((len(rows), len(columns) + 1), -1, np.int64)
            table[:, :-1][inside] = symbols[(starts[rows][:, None] + columns)[inside]]
            yield rows, table

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge the words that lie one after another in ``symbols``.

        Returns the words' order in the result, the symbols left, and how many each has.
        """
        order, found, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for rows, table in self._tables(symbols, lengths):
            self._merge(table)
            order.append(rows)
            found.append(table[table >= 0])
            sizes.append((table >= 0).sum(1))
        return np.concatenate(order), np.concatenate(found), np.concatenate(sizes)

    def _merge(self, table: np.ndarray) -> None:
        rows, work = np.arange(len(table)), table.copy()
        table[:] = -1
        agenda = self._find(work[:, :-1], work[:, 1:])
        while len(rows):
            at = agenda.argmin(1) if agenda.shape[1] else np.zeros(len(rows), int)
            best = agenda[np.arange(len(rows)), at] if agenda.shape[1] else np.full(len(rows), NONE)
            more = best < NONE
            if not more.all():
                table[rows[~more], : work.shape[1]] = work[~more]
                rows, work, agenda, at, best = rows[more], work[more], agenda[more], at[more], best[more]
                if not len(rows):
                    return
            work, agenda = self._next(work, agenda, at, best & 0xFFFFFFFF)

    def _next(self, work: np.ndarray, agenda: np.ndarray, at: np.ndarray, merged: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows and their agendas, one column shorter, after the symbols ``at`` and next to it became ``merged``."""
        each = np.arange(len(work))
        work[each, at] = merged
        work, agenda = _without(work, at + 1), _without(agenda, at)
        agenda[each, at] = self._find(merged, work[each, at + 1])
        before = at > 0
        left = at[before] - 1
        agenda[each[before], left] = self._find(work[each[before], left], merged[before])
        return work, agenda

    def vary(self, symbols: np.ndarray, lengths: np.ndarray, word: np.ndarray, keys: np.ndarray, skip: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge every occurrence of the words in ``symbols``; ``word`` tells each occurrence's word.

        Each passes over a share of ``skip`` of its merges when their turn comes, by a hash of its
        key and the turn. Those that have passed over the same merges so far are merged as one.
        Returns the symbols left, how many each result has, and each occurrence's result.
        """
        found, sizes, result, done = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], np.empty(len(word), np.int64), 0
        order, ends = np.argsort(word, kind="stable"), np.cumsum(np.bincount(word, minlength=len(lengths)))
        for rows, work in self._tables(symbols, lengths):
            times = np.diff(ends, prepend=0)[rows]
            owner = np.repeat(np.arange(len(rows)), times)
            live = order[np.arange(len(owner)) + np.repeat(ends[rows] - np.cumsum(times), times)]
            agenda, turn = self._find(work[:, :-1], work[:, 1:]), 0
            while len(work):
                at = agenda.argmin(1)
                best = agenda[np.arange(len(work)), at]
                if (over := best == NONE).any():
                    left = work[over]
                    found.append(left[left >= 0])
                    sizes.append((left >= 0).sum(1))
                    ended, place = over[owner], np.cumsum(over) - 1
                    result[live[ended]] = done + place[owner[ended]]
                    done += len(left)
                    live, owner = live[~ended], owner[~ended]
                passed = skipped(keys[live], turn, skip)
                turn += 1
                passing = np.bincount(owner[passed], minlength=len(work))
                merging = np.flatnonzero(np.bincount(owner, minlength=len(work)) > passing)
                passing = np.flatnonzero(passing)
                place = np.empty((2, len(work)), np.int64)
                place[0, merging], place[1, passing] = np.arange(len(merging)), len(merging) + np.arange(len(passing))
                owner = place[passed.astype(np.int64), owner]
                now, then = self._next(work[merging], agenda[merging], at[merging], best[merging] & 0xFFFFFFFF)
                if len(passing):
                    agenda[passing, at[passing]] = NONE
                    now = np.concatenate([np.pad(now, ((0, 0), (0, 1)), constant_values=-1), work[passing]])
                    then = np.concatenate([np.pad(then, ((0, 0), (0, 1)), constant_values=NONE), agenda[passing]])
                work, agenda = now, then
        return np.concatenate(found), np.concatenate(sizes), result


def _without(table: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The table less one column of each row."""
    kept = np.ones(table.shape, bool)
    kept[np.arange(len(table)), at] = False
    return table[kept].reshape(len(table), table.shape[1] - 1)


def _byte_characters() -> list[str]:
    """The visible character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


class WordEncoder:
    """Ids of a byte-level vocabulary with word ends (word_bpe_49k.json), as 2-byte numbers.

    Such a tokenizer drops white space, so that a text's ids are those of its words, one
    after the other. Each distinct word of several texts is encoded once, and so is each
    distinct token of these words.
    """

    #: Control characters and special strings, which only the library handles.
    RARE = regex.compile(rb"[\x00-\x1f\x7f]|\xc2[\x80-\x9f]|<\|")
    BLANKS = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)
    SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")

    def __init__(self, model: bytes):
        from tokenizers import Tokenizer

        content = json.loads(model)["model"]
        vocabulary = content["vocab"]
        if max(vocabulary.values()) >= 1 << 16:
            raise ValueError("ids of this vocabulary don't fit 2 bytes")
        pairs = (m.split(" ") if isinstance(m, str) else m for m in content["merges"])
        self.merges = Merges((vocabulary[a], vocabulary[b], vocabulary[a + b], i) for i, (a, b) in enumerate(pairs))
        characters = _byte_characters()
        self.inner = np.array([vocabulary[c] for c in characters])
        self.last = np.array([vocabulary[c + "</w>"] for c in characters])
        self.library = Tokenizer.from_str(model.decode())
        self.kinds = _character_kinds()
        self.recent = Recent()

    def learn(self, words: Iterable[bytes]) -> None:
        """Encode those of ``words`` that aren't known yet."""
        if new := list(self.recent.unknown(set(words))):
            self.recent.known.update(zip(new, self._words(b" ".join(new) + b" ").to_pylist(), strict=True))

    def texts(self, texts: pa.Array, end: int) -> pa.Array:
        """The ids of whole texts, each with the id ``end`` after them; a null text is empty."""
        rows = [t or b"" for t in texts.to_pylist()]
        data = (b" ".join(rows) + b" ").translate(self.BLANKS)
        to = np.flatnonzero(np.frombuffer(data, np.uint8) == 32) + 1
        words = binary(np.concatenate([[0], to]), data).dictionary_encode()
        distinct, _ = flat(words.dictionary)
        ids = pa.concat_arrays([self._words(distinct.tobytes()), pa.array([np.array([end], "<u2").tobytes()], pa.large_binary())])
        after = np.searchsorted(to, np.cumsum([len(r) + 1 for r in rows])) + 1
        found, offsets = flat(ids.take(pa.array(np.insert(words.indices.to_numpy(), after, len(ids) - 1))))
        return binary(offsets[np.concatenate([[0], after + np.arange(1, len(rows) + 1)])], found)

    def _words(self, data: bytes) -> pa.Array:
        """The ids of each word in ``data``, where a space follows every word."""
        text = unicodedata.normalize("NFC", data.decode()).replace("Σ", "σ").lower()
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        starts = self._starts(codes)
        kept = self.kinds[codes] > 0
        sizes = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        places = np.concatenate([[0], np.cumsum(sizes * kept)])
        content = np.frombuffer(text.encode(), np.uint8)[np.repeat(kept, sizes)]
        tokens = binary(np.append(places[starts], places[-1]), content).dictionary_encode()
        order, ids = self._tokens(tokens.dictionary)
        found, offsets = flat(ids.take(pa.array(order[tokens.indices.to_numpy()])))
        ends = np.searchsorted(starts, np.flatnonzero(codes == 32))
        words = binary(offsets[np.concatenate([[0], ends])], found)
        if not (rare := [m.start() for m in self.RARE.finditer(data)]):
            return words
        to = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
        rare = np.unique(np.searchsorted(to, rare))
        names = [data[to[i - 1] + 1 if i else 0 : to[i]].decode() for i in rare.tolist()]
        others = [np.array(self.library.encode(n, add_special_tokens=False).ids, "<u2").tobytes() for n in names]
        place = np.arange(len(words))
        place[rare] = len(words) + np.arange(len(rare))
        return pa.concat_arrays([words, pa.array(others, pa.large_binary())]).take(pa.array(place))

    def _starts(self, codes: np.ndarray) -> np.ndarray:
        """Where tokens start: runs of letters or of signs, single digits, and the suffixes of words like don't."""
        kinds = self.kinds[codes]
        start = kinds > 0
        start[1:] &= (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)
        marks = np.flatnonzero(start & (codes == ord("'")))
        for suffix in self.SUFFIXES:
            # A space ends the last word, so that no suffix reaches beyond it.
            here = marks[codes[np.minimum(marks + 1, len(codes) - 1)] == ord(suffix[0])]
            if len(suffix) > 1:
                here = here[codes[np.minimum(here + 2, len(codes) - 1)] == ord(suffix[1])]
            start[here + 1] = False
            after = here + 1 + len(suffix)
            start[after[kinds[after] > 0]] = True
        return np.flatnonzero(start)

    def _tokens(self, tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """The ids of distinct tokens, and each token's place among them."""
        data, offsets = flat(tokens)
        symbols = self.inner[data]
        symbols[offsets[1:] - 1] = self.last[data[offsets[1:] - 1]]
        order, found, sizes = self.merges.apply(symbols, np.diff(offsets))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return place, binary(2 * np.concatenate([[0], np.cumsum(sizes)]), found.astype("<u2"))


def binary(offsets: np.ndarray, data: bytes | np.ndarray) -> pa.Array:
    """The values that lie one after another in ``data``, from each of ``offsets`` to the next."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def _character_kinds() -> np.ndarray:
    """For each code point: 0 for white space, or whether it is a letter, a digit or another sign."""
    kinds = np.full(0x110000, SIGN, np.uint8)
    # Surrogates stand for no character.
    for lo, hi in ((0, 0xD800), (0xE000, 0x110000)):
        characters = "".join(map(chr, range(lo, hi)))
        for kind, pattern in ((0, r"\s+"), (LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+")):
            for run in regex.finditer(pattern, characters):
                kinds[lo + run.start() : lo + run.end()] = kind
    return kinds


class Pieces:
    """The pieces of a SentencePiece BPE model with byte fallback (piece_bpe_32k.model)."""

    SPACE = "▁"

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        n = self.library.get_piece_size()
        names = [self.library.id_to_piece(i) for i in range(n)]
        plain = [i for i in range(n) if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        ids = {names[i]: i for i in plain}
        if any(self.SPACE in names[i].lstrip(self.SPACE) for i in plain):
            raise ValueError("pieces of this model reach across words")
        order = {i: rank for rank, i in enumerate(sorted(plain, key=lambda i: (-self.library.get_score(i), i)))}
        self.merges = Merges(
            (ids[p[:k]], ids[p[k:]], i, order[i]) for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids
        )
        self.of_byte = np.array([self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.of_character = np.full(0x110000, -1, np.int32)
        for p, i in ids.items():
            if len(p) == 1:
                self.of_character[ord(p)] = i
        # A block sign of the text itself is spelled in bytes, so that it isn't read back as a space.
        self.of_character[ord(" ")], self.of_character[ord(self.SPACE)] = ids[self.SPACE], -1
        self.content = [b""] * n
        for i in plain:
            self.content[i] = names[i].replace(self.SPACE, " ").encode()
        for b, i in enumerate(self.of_byte.tolist()):
            self.content[i] = bytes([b])

    def symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The single characters of all words, each with the space before it, and how many symbols each has."""
        data, offsets = flat(words)
        first = (data & 0xC0) != 0x80
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        ids = self.of_character[codes][np.cumsum(first) - 1].astype(np.int64)
        # Characters without a piece are spelled in bytes.
        kept = first | (ids < 0)
        ids = np.where(ids < 0, self.of_byte[data], ids)[kept]
        return ids, np.diff(np.concatenate([[0], np.cumsum(kept)])[offsets])


@lru_cache(maxsize=2)
def word_encoder(model: bytes) -> WordEncoder:
    return WordEncoder(model)


@lru_cache(maxsize=2)
def pieces(model: bytes) -> Pieces:
    return Pieces(model)


_RUNS = regex.compile(rb" *[^ ]+| +$")


def pretokens(text: bytes | None) -> list[bytes]:
    """The parts of a text that no piece reaches across: a word with the spaces before it, less one space.

    The text counts as if it began with a space, as SentencePiece takes it.
    """
    if not text:
        return []
    if b"  " in text or text[0] == 32 or text[-1] == 32:
        return [w[1:] for w in _RUNS.findall(b" " + text)]
    return text.split(b" ")
