"""Runs of words that repeat with a period, in whole texts.

Every run holds a root: a Lyndon word, smaller than all of its own endings,
that is the longest one at its place, under the usual order of words or the
reverse order.  The first phase of a linear suffix sorter finds the longest
Lyndon word at every place: it groups equal pieces, takes the groups from the
greatest down, and joins each piece to the smaller one before it.  Where a
Lyndon word stands twice in a row, the common extension of the two places
gives the whole run.

A run that repeats its period at least four times repeats every five words
within it too.  So only stretches covered by repeated word fives of a text
are grouped, which leaves out nearly all ordinary writing and loses no run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_PERIODS = 4
SHINGLE = 5  # MIN_WORDS - 1, and at most (MIN_PERIODS - 1) periods of a run
MIX = np.uint64(0x9E3779B97F4A7C15)
FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def lyndon_lengths(words: list[int]) -> list[int]:
    """The length of the longest Lyndon word at every place of ``words``."""
    size = len(words)
    length, left = [1] * size, [*range(-1, size - 1)]  # of the piece at each place, and where the piece before it begins
    group, members, below, above = [0] * size, [], [], []
    by_word = defaultdict(list)
    for at, word in enumerate(words):
        by_word[word].append(at)
    for number, word in enumerate(sorted(by_word)):
        members.append(by_word[word])
        for at in members[-1]:
            group[at] = number
        below.append(number - 1)
        above.append(number + 1)
    current = len(members) - 1
    above[current:] = [-1]
    while current >= 0:
        joined: dict[int, dict[int, list[int]]] = {}
        for at in members[current]:
            if group[at] != current:
                continue
            before = left[at]
            if before < 0 or group[before] == current or group[before] < 0:
                continue  # nothing smaller before it, or an equal piece that leads this series
            end, times = at + length[at], 1
            while end < size and group[end] == current:
                end, times = end + length[end], times + 1
            joined.setdefault(group[before], {}).setdefault(times, []).append((before, end))
        for at in members[current]:
            if group[at] == current:
                group[at] = -1
        for smaller, by_times in joined.items():
            for times in sorted(by_times, reverse=True):  # the more equal pieces follow, the greater
                number, after = len(members), above[smaller]
                members.append([at for at, _ in by_times[times]])
                below.append(smaller)
                above.append(after)
                above[smaller] = number
                if after >= 0:
                    below[after] = number
                for at, end in by_times[times]:
                    group[at], length[at] = number, end - at
                    if end < size:
                        left[end] = at
        current = below[current]
    return length


def _extent(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """Where the run with ``period`` around ``at`` begins and ends."""

    def common(a: np.ndarray, b: np.ndarray) -> int:
        done, step = 0, 32
        while done < len(a):
            differs = a[done : done + step] != b[done : done + step]
            if differs.any():
                return done + int(differs.argmax())
            done, step = min(len(a), done + step), 2 * step
        return done

    right = common(words[at : len(words) - period], words[at + period :])
    back = common(words[: at + period][::-1][period:], words[: at + period][::-1][:at])
    return at - back, at + period + right


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of ``words``, by start, then period."""
    runs, size = set(), len(words)
    sums = np.append(np.uint64(0), np.cumsum(words.view(np.uint64) * MIX ** np.arange(size, dtype=np.uint64)))  # modulo 2^64
    powers = MIX ** np.arange(size + 1, dtype=np.uint64)
    for order in (words, -words):
        periods, places = np.array(lyndon_lengths(order.tolist()), np.int64), np.arange(size)
        fits = places + 2 * periods <= size
        places, periods = places[fits], periods[fits]
        once, twice = sums[places + periods] - sums[places], sums[places + 2 * periods] - sums[places + periods]
        reached: dict[int, int] = {}
        for at, period in np.stack([places, periods])[:, once * powers[periods] == twice].T.tolist():
            if at + 2 * period <= reached.get(period, 0):
                continue  # within the last run of that period
            start, end = _extent(words, at, period)
            if end - start >= 2 * period:
                reached[period] = end
                if end - start >= max(MIN_WORDS, MIN_PERIODS * period):
                    runs.add((start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _repeated(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which words lie in ``SHINGLE`` words that their text holds more than once."""
    covered, count = np.zeros(len(words), bool), len(words) - SHINGLE + 1
    if count < 2:
        return covered
    keys = text[:count].astype(np.uint64)
    for k in range(SHINGLE):
        keys = (keys ^ words[k : k + count].view(np.uint64)) * MIX
        keys ^= keys >> np.uint64(29)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(count, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    again &= text[:count] == text[SHINGLE - 1 :]
    for k in range(SHINGLE):
        covered[k : k + count] |= again
    return covered


def runs_in_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words."""
    sizes, numbers = np.array([*map(len, texts)], np.int64), defaultdict(int)
    numbers.default_factory = lambda: len(numbers) + 1
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
    text, firsts = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes) - sizes
    found: list[list] = [[] for _ in texts]
    places = np.flatnonzero(_repeated(words, text))
    if not len(places):
        return found
    # The stretches in one row, each followed by a number that stands nowhere else, so that no run crosses it.
    ends = np.append((np.diff(places) > 1) | (np.diff(text[places]) > 0), True)
    at = np.arange(len(places)) + np.cumsum(ends) - ends
    row, origin = np.arange(len(places) + ends.sum()) + len(numbers) + 1, np.zeros(len(places) + ends.sum(), np.int64)
    row[at], origin[at] = words[places], places
    for start, length, period in runs_of(row):
        own = text[origin[start]]
        found[own].append((int(origin[start] - firsts[own]), length, period))
    return found


def periodic_runs(text: Column) -> Column:
    """``struct<runs, collapsed>`` of the whole ``text``.

    ``runs`` lists every stretch of words (``start`` counts words from 0) with
    smallest ``period``, as long as it goes on, of at least four periods and
    six words; by start, then period.  ``collapsed`` is the text with each
    run cut to its first period, words joined by one space.  Words are parted
    by ASCII white space and compare as they are.  A null or blank text has no
    run and collapses to the empty text.
    """

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        split = [(value.as_py() or b"").split() for value in texts.cast(pa.binary())]
        rows = []
        for words, runs in zip(split, runs_in_texts(split)):
            keep = np.ones(len(words), bool)
            for start, length, period in runs:
                keep[start + period : start + length] = False
            rows.append({"runs": [dict(zip(("start", "length", "period"), run)) for run in runs], "collapsed": b" ".join(compress(words, keep.tolist()) if runs else words).decode()})
        number = pa.int64()
        run = pa.struct([("start", number), ("length", number), ("period", number)])
        return pa.array(rows, pa.struct([("runs", pa.list_(run)), ("collapsed", pa.string())]))

    return found(text)
