"""Byte-level BPE encoding and decoding of whole texts.

Pre-tokenisation works on arrays of code points, without regular
expressions.  Each character gets a class from a table; classes, together
with what follows a character, give symbols that drive a small automaton
telling where pieces start.  Every symbol is a function on the automaton's
states, and composing functions is associative, so all states are found by
a blocked scan over a composition table instead of one step per character.

The pieces are cut from the UTF-8 bytes and merged pair by pair, lowest
rank first; merged pieces are cached.  Next to the token ids the encoder
keeps the byte offset at which each token ends, with which the decoder
places all tokens of a text at once and any run of tokens can be traced
back to its part of the text.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_CHARS = 1 << 19
CACHED_PIECES = 300_000
SHORT_PIECE = 64
BLOCK = 256

LETTER, NUMBER, OTHER, SPACE, BLANK = range(5)

# Unicode's White_Space characters.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Letters and numbers new in Unicode 16, first and last of each range; Python's own tables may be older.
NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
    (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C),
    (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
]
NEW_NUMBERS = [
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9),
    (0x1E5F1, 0x1E5FA),
]


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    for ranges, kind in ((NEW_LETTERS, LETTER), (NEW_NUMBERS, NUMBER)):
        for first, last in ranges:
            table[first : last + 1] = kind
    table[WHITE_SPACE] = BLANK
    table[0x20] = SPACE
    return table


# Symbols: a character's class, refined by what follows it.
S_LETTER, S_NUMBER, S_OTHER, S_JOINING, S_LAST_BLANK, S_BLANK, S_SHORT, S_LONG = range(8)
FIRST = 8  # added to the symbol of a text's first character
# States: what the next character may continue.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, JOINS, IN_BLANKS, ONE_MORE, TWO_MORE = range(8)


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after a character, and whether the character starts a piece."""
    if state in (ONE_MORE, TWO_MORE) and symbol == S_LETTER:
        return (FRESH if state == ONE_MORE else ONE_MORE), False
    if symbol in (S_SHORT, S_LONG):  # an apostrophe before s, t, m, d or re, ve, ll
        if state in (IN_OTHERS, JOINS):
            return IN_OTHERS, False
        return (ONE_MORE if symbol == S_SHORT else TWO_MORE), True
    if symbol == S_BLANK:  # white space with more white space, or nothing, behind it
        return IN_BLANKS, state != IN_BLANKS
    if symbol == S_JOINING:  # a space before a visible character belongs to that one's piece
        return JOINS, True
    if symbol == S_LAST_BLANK:
        return FRESH, True
    run = {S_LETTER: IN_LETTERS, S_NUMBER: IN_NUMBERS, S_OTHER: IN_OTHERS}[symbol]
    return run, state not in (run, JOINS)


@lru_cache(maxsize=1)
def transitions() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The automaton as functions on its states.

    Returns the function of each symbol, the table of compositions, the
    state that each function leads to, and whether a symbol starts a piece
    in a state.
    """
    symbols = [tuple(_step(s, x)[0] for s in range(8)) for x in range(8)]
    symbols += [(f[FRESH],) * 8 for f in symbols]
    known = {tuple(range(8)): 0}
    for f in symbols:
        known.setdefault(f, len(known))
    grown = 0
    while grown < len(known):
        f = list(known)[grown]
        grown += 1
        for g in symbols:
            known.setdefault(tuple(g[x] for x in f), len(known))
    functions = list(known)
    composed = np.array([[known[tuple(g[x] for x in f)] for g in functions] for f in functions], np.uint16)
    starts = np.array([[_step(s, x)[1] for x in range(8)] + [True] * 8 for s in range(8)])
    return np.array([known[f] for f in symbols], np.uint16), composed, np.array(functions, np.uint8), starts


def scan(functions: np.ndarray, composed: np.ndarray) -> np.ndarray:
    """All prefixes of ``functions`` composed, as an associative scan over blocks."""
    n, size = len(functions), len(composed)
    if n <= 1:
        return functions
    rows = -(-n // BLOCK)
    padded = np.zeros(rows * BLOCK, np.uint16)  # 0 is the identity
    padded[:n] = functions
    columns = np.ascontiguousarray(padded.reshape(rows, BLOCK).T)
    flat = composed.ravel()
    for i in range(1, BLOCK):
        columns[i] = flat[columns[i - 1].astype(np.intp) * size + columns[i]]
    if rows > 1:
        before = scan(columns[-1].copy(), composed)[:-1]
        columns[:, 1:] = flat[before.astype(np.intp) * size + columns[:, 1:]]
    return columns.T.reshape(-1)[:n]


def piece_starts(points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Positions at which pieces start; ``points`` are the texts' code points, ``firsts`` where each text starts."""
    kinds = character_classes()[points]
    n = len(points)
    visible_next = np.zeros(n, bool)
    visible_next[:-1] = kinds[1:] < SPACE
    visible_next[firsts[1:] - 1] = False
    symbols = kinds.copy()
    symbols[kinds >= SPACE] = S_BLANK
    symbols[(kinds == SPACE) & visible_next] = S_JOINING
    symbols[(kinds == BLANK) & visible_next] = S_LAST_BLANK
    marks = np.flatnonzero(points == ord("'"))
    if len(marks):
        ends = np.append(firsts[1:], n)[np.searchsorted(firsts, marks, "right") - 1]
        after = [np.where(marks + k < ends, points[np.minimum(marks + k, n - 1)], 0) for k in (1, 2)]
        symbols[marks[np.isin(after[0], [*map(ord, "stmd")])]] = S_SHORT
        pair = after[0].astype(np.int64) << 32 | after[1]
        symbols[marks[np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]] = S_LONG
    symbols[firsts] += FIRST
    of_symbol, composed, leads_to, starts = transitions()
    states = np.zeros(n, np.uint8)
    states[1:] = leads_to[scan(of_symbol[symbols], composed)[:-1], FRESH]
    return np.flatnonzero(starts[states, symbols])


class ByteBPE:
    """A vocabulary of byte strings with their merge ranks, read from a ``.tiktoken`` rank file."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.packed: dict[bytes, bytes] = {}
        words = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            words[rank] = token
        self.lengths = np.array([*map(len, words)], np.int64)
        self.places = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(words), np.uint8)

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece: the adjacent pair of lowest rank merges first, the leftmost of equals."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        return self._merge_short(piece) if len(piece) <= SHORT_PIECE else self._merge_long(piece)

    def _merge_short(self, piece: bytes) -> list[int]:
        rank, never = self.ranks.get, len(self.lengths)
        parts = [piece[i : i + 1] for i in range(len(piece))]
        pairs = [rank(piece[i : i + 2], never) for i in range(len(piece) - 1)]
        while pairs and (least := min(pairs)) < never:
            at = pairs.index(least)
            parts[at] += parts.pop(at + 1)
            del pairs[at]
            if at < len(pairs):
                pairs[at] = rank(parts[at] + parts[at + 1], never)
            if at:
                pairs[at - 1] = rank(parts[at - 1] + parts[at], never)
        return [self.ranks[part] for part in parts]

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same with a heap, whose time hardly grows faster than the piece."""
        ranks = self.ranks
        ends = [*range(1, len(piece) + 1)]  # by start; 0 once merged into an earlier part
        before = [*range(-1, len(piece) - 1)]

        def pair(at: int) -> int | None:
            return ranks.get(piece[at : ends[ends[at]]]) if ends[at] < len(piece) else None

        waiting = [(rank, at, at + 2) for at in range(len(piece) - 1) if (rank := pair(at)) is not None]
        heapq.heapify(waiting)
        while waiting:
            _, at, end = heapq.heappop(waiting)
            middle = ends[at]
            if not middle or middle >= len(piece) or ends[middle] != end:
                continue  # one of its parts has merged since
            ends[at], ends[middle] = end, 0
            if end < len(piece):
                before[end] = at
                if (rank := pair(at)) is not None:
                    heapq.heappush(waiting, (rank, at, ends[end]))
            if at and (rank := pair(before[at])) is not None:
                heapq.heappush(waiting, (rank, before[at], end))
        ids, at = [], 0
        while at < len(piece):
            ids.append(ranks[piece[at : ends[at]]])
            at = ends[at]
        return ids

    def _pack(self, piece: bytes) -> bytes:
        packed = np.array(self.merge(piece), "<u4").tobytes()
        if len(piece) <= SHORT_PIECE:
            if len(self.packed) >= CACHED_PIECES:
                self.packed.clear()
            self.packed[piece] = packed
        return packed

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        out, chunk, size = [], [], 0
        for text in texts:
            chunk.append(text)
            size += len(text)
            if size >= CHUNK_CHARS:
                out += self._encode(chunk)
                chunk, size = [], 0
        return out + self._encode(chunk)

    def _encode(self, texts: list[str]) -> list[bytes]:
        full = [text for text in texts if text]
        if not full:
            return [b""] * len(texts)
        joined = "".join(full)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        sizes = np.array([*map(len, full)])
        firsts = np.cumsum(sizes) - sizes
        starts = piece_starts(points, firsts)
        places = np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))
        cuts = np.append(0, places)[np.append(starts, len(points))].tolist()
        data, known, pack = joined.encode(), self.packed.get, self._pack
        pieces = [known(p := data[a:b]) or pack(p) for a, b in zip(cuts, cuts[1:])]
        bounds = np.append(np.searchsorted(starts, firsts), len(pieces)).tolist()
        encoded = iter([b"".join(pieces[a:b]) for a, b in zip(bounds, bounds[1:])])
        return [next(encoded) if text else b"" for text in texts]

    def ends(self, ids: bytes) -> bytes:
        """Byte offset at which each token ends, as little-endian unsigned 32-bit integers."""
        return np.cumsum(self.lengths[np.frombuffer(ids, "<u4")]).astype("<u4").tobytes()

    def decode(self, ids: bytes, ends: bytes) -> bytes:
        """The bytes that ``ids`` stand for; ``ends`` are the tokens' end offsets."""
        ids, ends = np.frombuffer(ids, "<u4"), np.frombuffer(ends, "<u4").astype(np.int64)
        if not len(ids):
            return b""
        lengths = self.lengths[ids]
        return self.bytes[np.arange(ends[-1]) + np.repeat(self.places[ids] - (ends - lengths), lengths)].tobytes()


@lru_cache(maxsize=2)
def vocabulary(path: str) -> ByteBPE:
    return ByteBPE(path)


def encode(text: Column, ranks: str) -> Column:
    """``ids`` and ``ends`` of the whole ``text`` (null counts as empty), as packed binary columns.

    Both hold little-endian unsigned 32-bit integers: token ids, and the
    offset in bytes at which each token ends.  ``ranks`` is the path of a rank file that every
    Python worker can read.  Special tokens are ordinary text.
    """

    @F.arrow_udf("struct<ids: binary, ends: binary>")
    def encoded(texts: pa.Array) -> pa.Array:
        words = vocabulary(ranks)
        ids = words.encode([text or "" for text in texts.to_pylist()])
        return pa.StructArray.from_arrays(
            [pa.array(ids, pa.binary()), pa.array([*map(words.ends, ids)], pa.binary())], ["ids", "ends"]
        )

    return encoded(text)


def decode(ids: Column, ends: Column, ranks: str) -> Column:
    """The UTF-8 bytes of an encoded text."""

    @F.arrow_udf("binary")
    def decoded(ids: pa.Array, ends: pa.Array) -> pa.Array:
        words = vocabulary(ranks)
        return pa.array([*map(words.decode, ids.to_pylist(), ends.to_pylist())], pa.binary())

    return decoded(ids, ends)
