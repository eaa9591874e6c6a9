"""Secrets by form against plain patterns, and random strings among ordinary writing; all are made up for the tests."""

import random
import re
import string

import numpy as np
import pytest

from chain_trends.llm import secret_scan

PLAIN = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
}


def plain_spans(text: str | None) -> list[tuple[int, str, int]]:
    found = []
    for number, (kind, (pattern, long_enough)) in enumerate(PLAIN.items()):
        flags = re.ASCII | (re.IGNORECASE if kind == "assign" else 0)
        found += [(m.start(), number, kind, m.end()) for m in re.finditer(pattern, text or "", flags) if long_enough(m)]
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


def test_secrets_told_by_form(spark):
    random.seed(4)
    parts = ["password", "TOKEN", "api_key", "apiKey", "ſecret", "toKen", '"', "'", " ", " : ", "=", "é", "😀 ", "AKIA", "AKIAIO7", "deadbeef", "0123456789", "Zz9-_./+", "\n"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 30))) for _ in range(2000)]
    texts += [None, "", "token=short token=abcdefghijkl", "x" * 40_000 + " secret: abcdefghijkl.mn"]
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, spans string, id int").repartition(4)
    got = {r.doc_id: [(s.start, s.kind, s.end) for s in r.spans if s.kind != "random"] for r in secret_scan.secrets(rows).collect()}
    assert got == {i: plain_spans(t) for i, t in enumerate(texts)}
    assert secret_scan.secrets(rows.limit(0)).count() == 0


def test_random_strings_stand_out_from_long_words(spark):
    random.seed(5)
    parts = ["schaft", "ung", "the", "ing", "ation", "Über", "ver", "haus", "path/to/", "some_", "Name", "2021-"]
    word = lambda: "".join(random.choices(parts, k=random.randint(1, 9)))
    texts = [" ".join(word() for _ in range(60)) for _ in range(400)]
    keys = {i: "".join(random.choices(string.ascii_letters + string.digits, k=random.choice([32, 44, 64]))) for i in range(0, 400, 8)}
    for i, key in keys.items():
        texts[i] += f" {key} end"
    repeated = word() * 4  # a long ordinary word in many texts gains nothing from its copies
    rows = spark.createDataFrame([(i, f"{repeated} {t}") for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: [rows_text[s.start : s.end] for s in r.spans if s.kind == "random"] for r in secret_scan.secrets(rows).collect() for rows_text in [f"{repeated} {texts[r.doc_id]}"]}
    hits = sum(key in found[i] for i, key in keys.items())
    assert hits >= 0.9 * len(keys)
    assert sum(map(len, found.values())) - hits <= 2


@pytest.mark.parametrize("size", [16, 36, 62, 66])
@pytest.mark.parametrize("length", [16, 40, 128])
def test_random_draws_depart_by_three_on_average(size, length):
    draws = np.random.default_rng(1).integers(0, size, (20_000, length))
    assert abs(secret_scan.departure(draws, size).mean() - 3) < 0.3
    assert secret_scan.departure(np.arange(length)[None] % size, size)[0] > 12


def test_levels_bound_the_share_of_ordinary_strings():
    ordinary = np.sort(np.random.default_rng(2).normal(100, 10, 5000).round().astype(int))
    drawn = {int(v): int(n) for v, n in zip(*np.unique(ordinary, return_counts=True))}
    assert secret_scan.highest_level(ordinary, drawn) is None
    cut = secret_scan.highest_level(ordinary, drawn | {20: 60, 22: 40})
    assert 22 <= cut < 75 and secret_scan.highest_level(ordinary, {}) is None
