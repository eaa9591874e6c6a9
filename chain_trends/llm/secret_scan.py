"""Secrets in texts: by their form, and by how random they look.

Passwords in assignments, access keys and long hexadecimal numbers are told by
their form.  Any other long string is read in the smallest usual encoding that
has all of its characters, and a battery of tests measures how far it departs
from random draws of that alphabet: how evenly it uses it (chi-squared), how
often it changes between its halves (runs), and how much each character
depends on the one before (serial correlation).

Ordinary writing departs too, but little if it is short.  How often ordinary
strings look as random as a found one is known for each encoding and length
from strings drawn by the character pairs of all texts.  With these chances,
strings are accepted for each encoding and length so that few of them are
expected to be ordinary (false-discovery control by Benjamini and Hochberg).
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from hashlib import blake2b
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chain_trends.llm.common import text_or_empty
from chain_trends.llm.ranges import literal_array

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGNED_LEAST = 12
NAMED = ("passw", "secret", "token", "api")  # one of them is in every assignment
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
FORMS = ("assign", "access", "hex")
RANDOM = "random"
LONG = re.compile(r"[A-Za-z0-9+/_-]{16,}")

SYMBOLS = digits + ascii_lowercase + ascii_uppercase + "+/_-"
ALPHABETS = (
    digits + "abcdef", digits + "ABCDEF", "234567" + ascii_uppercase, digits + ascii_lowercase, digits + ascii_uppercase,
    SYMBOLS[:62], SYMBOLS[:64], SYMBOLS[:62] + "_-", SYMBOLS,
)
LENGTHS = (16, 20, 24, 32, 40, 48, 64, 96, 128)
FALSE_SHARE = 0.01
STEPS = 20  # levels of departure for each power of e
ORDINARY = 1_000_000  # characters drawn as ordinary writing
SEED = 5


def places(alphabet: str) -> np.ndarray:
    """The place of each byte in ``alphabet``, or -1."""
    table = np.full(256, -1, np.int16)
    table[np.frombuffer(alphabet.encode(), np.uint8)] = np.arange(len(alphabet))
    return table


TABLES = [places(alphabet) for alphabet in ALPHABETS]
SYMBOL_PLACES = places(SYMBOLS)


def departure(strings: np.ndarray, size: int) -> np.ndarray:
    """How far each row of places in an alphabet of ``size`` (even) symbols departs from random draws: about 3 if it doesn't."""
    rows, n = strings.shape
    counts = np.bincount((strings + size * np.arange(rows)[:, None]).ravel(), minlength=rows * size).reshape(rows, size)
    uneven = (size / n * (counts.astype(np.float64) ** 2).sum(1) - n - size + 1) / math.sqrt(2 * (size - 1) * (n - 1) / n)
    upper = 2 * strings >= size
    changes = (2 * (upper[:, 1:] != upper[:, :-1]).sum(1) - n + 1) / math.sqrt(n - 1)
    centred = strings - (size - 1) / 2
    serial = (centred[:, 1:] * centred[:, :-1]).sum(1) * 12 / (size**2 - 1) / math.sqrt(n - 1)
    return uneven**2 + changes**2 + serial**2


def level(departures: np.ndarray) -> np.ndarray:
    """Departures in even steps of their logarithm, rounded up."""
    return np.ceil(STEPS * np.log(np.maximum(departures, 1e-3))).astype(np.int64)


def judged(string: str) -> tuple[int, int]:
    """The family (encoding and length) of a string, and its level of departure."""
    raw = np.frombuffer(string.encode(), np.uint8)
    encoding = next(i for i, table in enumerate(TABLES) if (table[raw] >= 0).all())
    longest = sum(len(string) >= n for n in LENGTHS) - 1
    found = departure(TABLES[encoding][raw][None].astype(np.int64), len(ALPHABETS[encoding]))
    return encoding * len(LENGTHS) + longest, int(level(found)[0])


def scan(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[int, int, int, int, int]]]:
    """Secrets by form (kind, start, end), and other long strings (start, end, hash, family, level)."""
    low, spans = text.lower(), []
    if any(name in low for name in NAMED):
        spans += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_LEAST]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)] + [("hex", *m.span()) for m in HEX.finditer(text)]
    taken, others = sorted((start, end) for _, start, end in spans), []
    for m in LONG.finditer(text):
        while taken and taken[0][1] <= m.start():
            taken.pop(0)
        if not taken or taken[0][0] >= m.end():
            others.append((*m.span(), int.from_bytes(blake2b(m[0].encode(), digest_size=8).digest(), "little", signed=True), *judged(m[0])))
    return spans, others


def character_pairs(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each of ``SYMBOLS`` follows another over all of ``docs``, other characters left out."""
    size = len(SYMBOLS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                found = SYMBOL_PLACES[np.frombuffer(text.as_py() or b"", np.uint8)]
                found = found[found >= 0]
                total += np.bincount(found[:-1] * size + found[1:], minlength=size * size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int64()), pa.array(total[held])], ["pair", "n"])

    pairs = np.zeros(size * size)
    for pair, n in docs.select(text_col).mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n")).collect():  # at most 66 * 66
        pairs[pair] = n
    return pairs.reshape(size, size)


def ordinary_writing(pairs: np.ndarray, size: int = ORDINARY) -> bytes:
    """Characters that follow one another as ``pairs`` tells; the same for the same pairs."""
    draw, chains = np.random.default_rng(SEED), 2000
    shares = np.cumsum(pairs + 1e-9, axis=1)
    shares /= shares[:, -1:]
    first = np.cumsum(pairs.sum(1) + 1e-9)
    at, rows = np.searchsorted(first / first[-1], draw.random(chains)), []
    for _ in range(size // chains):
        rows.append(at := np.minimum((shares[at] < draw.random(chains)[:, None]).sum(1), len(pairs) - 1))
    return np.frombuffer(SYMBOLS.encode(), np.uint8)[np.stack(rows, 1).ravel()].tobytes()


def ordinary_departures(writing: bytes, family: int) -> np.ndarray:
    """Sorted levels of departure of ordinary strings of a family: the writing's characters that its encoding has, in its case."""
    encoding, longest = divmod(family, len(LENGTHS))
    alphabet, n = ALPHABETS[encoding], LENGTHS[longest]
    cased = writing if alphabet.lower() != alphabet and alphabet.upper() != alphabet else writing.lower() if alphabet.lower() == alphabet else writing.upper()
    found = TABLES[encoding][np.frombuffer(cased, np.uint8)]
    found = found[found >= 0].astype(np.int64)
    return np.sort(level(departure(found[: len(found) // n * n].reshape(-1, n), len(alphabet))))


def chance(ordinary: np.ndarray, at: int) -> float:
    """The chance that an ordinary string departs by level ``at`` or less; beyond all drawn ones by a normal curve."""
    below = int(np.searchsorted(ordinary, at, side="right"))
    if below or len(ordinary) < 2:
        return (below + 1) / (len(ordinary) + 1)
    return min(1 / (len(ordinary) + 1), 0.5 * math.erfc((ordinary.mean() - at) / max(1e-9, ordinary.std()) / math.sqrt(2)))


def highest_level(ordinary: np.ndarray, counts: dict[int, int], false_share: float = FALSE_SHARE) -> int | None:
    """The highest level at which at most ``false_share`` of the strings up to it are expected to be ordinary; None: no level."""
    total, reached, highest = sum(counts.values()), 0, None
    for at in sorted(counts):
        reached += counts[at]
        if chance(ordinary, at) * total <= false_share * reached:
            highest = at
    return highest


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_share: float = FALSE_SHARE) -> DataFrame:
    """One row per row of ``docs``: its id and ``spans``, an array of ``start``, ``kind_no``, ``kind`` and ``end``, in that order.

    ``start`` and ``end`` count characters, the end is exclusive.  Kinds are
    ``assign`` (a password, secret, token or key with its value), ``access``,
    ``hex`` and ``random``; the last never overlaps the others.  A string that
    stands in many texts counts once for the share of false discoveries.  A
    null or empty text has no spans.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    other = pa.struct([(name, pa.int64()) for name in ("start", "end", "hash", "family", "level")])

    @F.arrow_udf(
        "struct<spans: array<struct<kind: string, start: bigint, end: bigint>>,"
        " others: array<struct<start: bigint, end: bigint, hash: bigint, family: bigint, level: bigint>>>"
    )
    def scanned(texts: pa.Array) -> pa.Array:
        spans, others = zip(*(scan(text.as_py()) for text in texts)) if len(texts) else ((), ())
        rows = lambda found, kind: pa.array([[dict(zip(kind.names, item)) for item in row] for row in found], pa.list_(kind))
        return pa.StructArray.from_arrays([rows(spans, span), rows(others, other)], ["spans", "others"])

    found = docs.select(F.col(id_col).alias("id"), scanned(text_or_empty(text_col)).alias("s")).select("id", "s.*").checkpoint()
    strings = found.select(F.explode("others").alias("o")).select("o.hash", "o.family", "o.level").distinct()
    families: dict[int, dict[int, int]] = {}
    for family, at, n in strings.groupBy("family", "level").count().collect():  # at most 81 families of a few hundred levels
        families.setdefault(family, {})[at] = n
    writing = ordinary_writing(character_pairs(docs, text_col)) if families else b""
    lowest = -(1 << 31)
    highest = [lowest] * (len(ALPHABETS) * len(LENGTHS))
    for family, counts in families.items():
        cut = highest_level(ordinary_departures(writing, family), counts, false_share)
        highest[family] = lowest if cut is None else cut
    accepted = F.filter("others", lambda o: o["level"] <= F.get(literal_array(highest, "int"), o["family"].cast("int")))
    kinds = F.array(*map(F.lit, FORMS))
    entry = lambda s, number, kind: F.struct(s["start"].alias("start"), number.alias("kind_no"), kind.alias("kind"), s["end"].alias("end"))
    every = F.concat(
        F.transform("spans", lambda s: entry(s, F.array_position(kinds, s["kind"]).cast("int"), s["kind"])),
        F.transform(accepted, lambda s: entry(s, F.lit(len(FORMS) + 1), F.lit(RANDOM))),
    )
    return found.select(F.col("id").alias(id_col), F.array_sort(every).alias("spans"))
