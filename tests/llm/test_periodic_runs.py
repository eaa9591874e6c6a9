"""Periodic runs and Lyndon words against brute force, on random words."""

import random

import numpy as np
from pyspark.sql import functions as F

from chain_trends.llm import periodic_runs


def plain_lyndon_lengths(words: list[int]) -> list[int]:
    nearest_smaller = lambda i: next((j for j in range(i + 1, len(words)) if words[j:] < words[i:]), len(words))
    return [nearest_smaller(i) - i for i in range(len(words))]


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    runs = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                continue
            length = i - start + period
            if length >= max(6, 4 * period) and not any(s <= start and start + length <= s + n and period % p == 0 for s, n, p in runs):
                runs.append((start, length, period))
            start = i + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def random_words() -> list[int]:
    size = random.randint(0, 50)
    words = random.choices(range(1, random.choice([2, 3, 4, 8])), k=size)
    if size and random.random() < 0.6:
        first = random.randrange(size)
        period = random.randint(1, (size - first) // 4 + 1)
        words = [words[i] if i < first else words[first + (i - first) % period] for i in range(size)]
    return words


def test_lyndon_words_and_runs():
    random.seed(1)
    for _ in range(2500):
        words = random_words()
        assert periodic_runs.lyndon_lengths(words) == plain_lyndon_lengths(words)
        if words:
            assert periodic_runs.runs_of(np.array(words, np.int64)) == plain_runs(words)


def test_runs_of_texts(spark):
    random.seed(2)
    texts = [" ".join(map(str, random_words())) for _ in range(300)]
    texts += [None, "", " \n", "A a A a A a A a", "é é\té\n é é é é", "x " * 50_000 + "end", "ab ab " * 3 + "  ab", "one two three " * 4, "one two three " * 4]
    rows = spark.createDataFrame([(t, 1, 2) for t in texts], "text string, runs int, start int").repartition(3)
    got = rows.select("text", periodic_runs.periodic_runs(F.col("text")).alias("f")).collect()
    assert len(got) == len(texts)
    for text, found in got:
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 1000 else [(0, 50_000, 1)]
        assert [tuple(run) for run in found.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert found.collapsed.encode() == b" ".join(word for i, word in enumerate(words) if i not in dropped)
    assert rows.limit(0).select(periodic_runs.periodic_runs(F.col("text"))).count() == 0
