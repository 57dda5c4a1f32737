"""Removal of repeated passages against a brute-force version."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cityflow.llm import substrings
from cityflow.llm.words import Words

WORD = re.compile("[^ \t-\r]+")


def _left(texts, width):
    words = [WORD.findall(t or "") for t in texts]
    times = Counter(tuple(w[i:i + width]) for w in words for i in range(len(w) - width + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - width + 1):
            if times[tuple(w[i:i + width])] > 1:
                gone.update(range(i, i + width))
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def _texts():
    rng = random.Random(4)
    some = lambda n: [rng.choice(["a", "b", "c", "é", "Da", "fg,"]) for _ in range(n)]
    shared = [some(n) for n in (5, 6, 9, 30)]
    out = [None, "", " \n", "a", "a b c d e f", "x y " * 40, "only once here it is said and not again"]
    for _ in range(60):
        words = some(rng.randint(0, 8)) + rng.choice(shared) + [str(rng.random())] + rng.choice(shared) + some(rng.randint(0, 5))
        out.append("".join(w + rng.choice([" ", "\n", "\t ", "  "]) for w in words))
    return out + out[:12]


@pytest.mark.parametrize("width, bucket_bytes", [(3, 1 << 20), (6, 1 << 20), (12, 1 << 20), (6, 0), (12, 500)])
def test_equals_brute_force(spark, monkeypatch, width, bucket_bytes):
    monkeypatch.setattr(substrings, "BUCKET_BYTES", bucket_bytes)
    texts = _texts()
    docs = spark.createDataFrame([(i if i != 9 else None, t, "extra") for i, t in enumerate(texts)],
                                 "doc_id long, text string, spans string")
    got = substrings.without_repeats(docs, width=width).collect()
    want = {i if i != 9 else None: row for i, row in enumerate(_left(texts, width))}
    assert {r["doc_id"]: (r["cut"]["n_words"], r["cut"]["n_removed"], " ".join(WORD.findall(r["cut"]["text"])))
            for r in got} == want
    assert {r["spans"] for r in got} == {"extra"}


def test_strings_packed_in_several_rounds(spark, monkeypatch):
    monkeypatch.setattr(substrings, "FLUSH_BYTES", 50)
    texts = _texts()
    ids = np.arange(len(texts))
    batch = pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids), pa.array(texts, pa.string())], ["a", "b", "c"])
    packed = pa.Table.from_batches(substrings._pack(6, 1, np.zeros(0, np.int64))(iter([batch, batch.slice(0, 0)])))
    found = substrings._count(6)(packed).to_pylist()
    gone = [set() for _ in texts]
    for r in found:
        gone[r["id"]].update(range(r["first"], r["last"] + 1))
    assert [len(g) for g in gone] == [n for _, n, _ in _left(texts, 6)]


def test_windows_around_a_common_phrase_are_spread():
    """Made-up texts that share the four words with the least hash, each among words of its own."""
    rng = random.Random(5)
    some = lambda n: [str(rng.random()) for _ in range(n)]
    none = np.zeros(0, np.int64)
    phrases = [some(4) for _ in range(3000)]
    lone = Words(pa.array([" ".join(p) for p in phrases]))
    hashes = substrings._range_hashes(lone.data.astype(np.uint64), lone.start, lone.end, substrings._BASE)
    runs = substrings._mixed(sum(hashes[i::4] * np.uint64(2 * i + 3) for i in range(4)))
    texts = Words(pa.array([" ".join(some(15) + phrases[int(runs.argmin())] + some(16)) for _ in range(400)]))
    share = lambda full: np.bincount(substrings._super_windows(texts, 35, 64, full)[2], minlength=64)
    assert share(none).max() > 380
    assert share(np.array([share(none).argmax()])).max() < 40


def test_windows_with_one_hash_are_told_apart(monkeypatch):
    monkeypatch.setattr(substrings, "_range_hashes", lambda values, start, end, base: np.zeros(len(start), np.uint64))
    words = Words(pa.array(["a b c", "a b d", "a b c d"]))
    assert np.flatnonzero(substrings._repeated(words, 3)).tolist() == [0, 6]


def test_layout_is_kept_and_no_rows_work(spark):
    docs = spark.createDataFrame([(1, "p q r\n\nkeep  this"), (2, "\tother p q r")], "doc_id long, text string")
    got = {r["doc_id"]: r["cut"]["text"] for r in substrings.without_repeats(docs, width=3).collect()}
    assert got == {1: "keep  this", 2: "other "}
    assert substrings.without_repeats(docs.limit(0)).collect() == []
