"""Periodic runs against a search over all periods."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cityflow.llm.runs import find_runs, periodic_runs


def _runs(words):
    found, spans = [], set()
    for lag in range(1, len(words) // 4 + 1):
        at = 0
        while at + lag < len(words):
            end = at
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end > at and end + lag - at >= max(6, 4 * lag) and (at, end + lag) not in spans:
                spans.add((at, end + lag))
                found.append((at, end + lag - at, lag))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _collapsed(words):
    dropped = {i for start, length, lag in _runs(words) for i in range(start + lag, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def _made_up(rng):
    """Words of few kinds with stretches that repeat, some of them cut short or inside others."""
    words = [rng.choice("abc") for _ in range(rng.randint(0, 30))]
    for _ in range(rng.randint(0, 3)):
        period = [rng.choice(rng.choice(["ab", "abcdefgh"])) for _ in range(rng.choice([1, 2, 3, 15, 16, 17, 31, 32, 33, 40, 64, 65, 70]))]
        words += (period * 6)[:rng.randint(len(period), 6 * len(period))] + [rng.choice("abz")]
    return words


def test_equals_all_periods():
    rng = random.Random(5)
    for _ in range(150):
        texts = [_made_up(rng) for _ in range(4)]
        begins = np.cumsum([0, *map(len, texts)])
        start, end, period = find_runs(np.array([ord(w) for t in texts for w in t], np.int64), begins)
        got = [[(int(s - b), int(e - s), int(p)) for s, e, p in zip(start, end, period) if b <= s < c] for b, c in zip(begins, begins[1:])]
        assert got == [_runs(t) for t in texts]


@pytest.mark.parametrize("rows", [0, 200])
def test_texts(spark, rows):
    rng = random.Random(9)
    texts = [None, "", " \t\n", "one", "x " * 30000, "a b\n" * 3, "a\tb " * 4, "é ü " * 9 + "end"] + [" ".join(_made_up(rng)) for _ in range(rows)]
    docs = spark.createDataFrame(list(enumerate(texts))[:rows], "id long, text string")
    got = {r["id"]: (r["found"]["text"], [tuple(run) for run in r["found"]["runs"]])
           for r in docs.select("id", periodic_runs(F.col("text")).alias("found")).collect()}
    words = {i: (t or "").split() for i, t in list(enumerate(texts))[:rows] if i != 4}
    assert got.pop(4, None) == (("x", [(0, 30000, 1)]) if rows else None)
    assert got == {i: (None if texts[i] is None else _collapsed(w), _runs(w)) for i, w in words.items()}
