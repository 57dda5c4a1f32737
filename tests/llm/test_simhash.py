"""SimHash near duplicates against a brute-force version."""

import random

import pytest
import xxhash

from cityflow.llm.components import connected_components
from cityflow.llm.simhash import fingerprints, near_duplicates
from cityflow.llm.words import SPACE_CHARS


def _words(text):
    for c in SPACE_CHARS:
        text = (text or "").replace(c, " ")
    return [w for w in text.split(" ") if w]


def _print(text, width=4):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = _words(lowered)
    grams = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints, max_bits):
    """Smallest id reachable for each (id, fingerprint), comparing all pairs."""
    root = {f: min((i for i, g in prints if g == f and i is not None), default=None) for _, f in prints}
    changed = True
    while changed:
        changed = False
        for a in root:
            for b in root:
                if None not in (root[a], root[b]) and root[b] < root[a] and (a ^ b).bit_count() <= max_bits:
                    root[a], changed = root[b], True
    return sorted(((i, root[f]) for i, f in prints), key=str)


TEXTS = [None, "", " \t\n", "one", "One two", "a b c d", "A b\x0bc  d", "é è ü", "x " * 9000,
         "the quick brown fox jumps over the lazy dog", "THE quick brown fox jumps over the lazy dog", "x"]


def test_fingerprints_equal_the_definition(spark):
    rng = random.Random(3)
    texts = TEXTS + [" ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["id"]: r["fingerprint"] % 2**64 for r in fingerprints(docs).collect()}
    assert got == {i: _print(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("max_bits", [0, 3, 4, 5])
def test_components_equal_all_pairs(spark, max_bits):
    rng = random.Random(max_bits)
    prints = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(160):
        base = rng.choice(prints)
        for bit in rng.sample(range(64), rng.randint(0, 6)):
            base ^= 1 << bit
        prints.append(base)
    rows = list(enumerate(prints)) + [(5, prints[5]), (None, prints[3]), (None, 12345)]
    signed = [(i, p - 2**64 if p >= 2**63 else p) for i, p in rows]
    got = near_duplicates(spark.createDataFrame(signed, "id long, fingerprint long"), max_bits)
    assert sorted(((r["id"], r["component_id"]) for r in got.collect()), key=str) == _components(rows, max_bits)


def test_a_large_group_of_near_copies_is_one_component(spark):
    """Every fingerprint lies within two bits of a common one; the cells hold hundreds."""
    prints = [0] + [1 << a | 1 << b for a in range(40) for b in range(a, 40)]
    got = near_duplicates(spark.createDataFrame(list(enumerate(prints)), "id long, fingerprint long"))
    assert {r["component_id"] for r in got.collect()} == {0}


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, id string")
    assert near_duplicates(fingerprints(docs)).collect() == []


def test_components_of_a_long_chain(spark):
    order = list(range(300))
    random.Random(1).shuffle(order)
    links = list(zip(order, order[1:])) + [(5, 5), (None, 3), (900, 901), (901, 900)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 300)}, 901: 900}
