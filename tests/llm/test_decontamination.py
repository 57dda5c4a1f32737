"""Benchmark overlaps against a loop over all pairs of positions."""

import random
from itertools import combinations

from cityflow.llm.decontamination import contaminated


def _overlaps(doc, item):
    """Whether 12 of 15 words in a row agree, 80 % of an item of 13 or 14, or
    all of one of 8 to 12 (all invented words)."""
    d, b = (doc or "").lower().split(), (item or "").lower().split()
    if len(b) < 8:
        return False
    needed = len(b) if len(b) < 13 else 0.8 * min(15, len(b))
    for shift in range(-len(b), len(d)):
        same = [0 <= j + shift < len(d) and d[j + shift] == w for j, w in enumerate(b)]
        if any(sum(same[j:j + 15]) >= needed for j in range(max(1, len(b) - 14))):
            return True
    return False


def test_finds_every_choice_of_replaced_words(spark):
    docs, items = [], []
    for length, replaced in ((13, 2), (14, 2), (15, 3)):
        item = [f"v{length}x{i}" for i in range(length)]
        items.append((length, " ".join(item)))
        for n in (replaced, replaced + 1):
            docs += [(length, n == replaced, " ".join(["a", "b"] + ["other" if i in gone else w for i, w in enumerate(item)] + ["c"]))
                     for gone in combinations(range(length), n)]
    rows = [(i, text) for i, (_, _, text) in enumerate(docs)]
    got = contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {r["id"]: r["items"] for r in got.collect()} == {i: [length] for i, (length, found, _) in enumerate(docs) if found}


def test_equals_all_pairs(spark):
    rng = random.Random(2)
    some = lambda n: [f"w{rng.randint(0, 400)}" for _ in range(n)]
    items = [some(n) for n in (5, 12, 13, 14, 15, 20, 40, 60)]
    docs = []
    for _ in range(150):
        part = rng.choice(items)
        a = rng.randint(0, max(0, len(part) - 13))
        part = list(part[a:a + rng.randint(10, 40)])
        for _ in range(rng.randint(0, 5)):
            part[rng.randrange(len(part))] = "other"
        docs.append(" ".join(some(rng.randint(0, 9)) + part + some(rng.randint(0, 9))).upper())
    docs += [None, "", "w1", " ".join(some(8000) + items[-1]), docs[0]]
    items = [" ".join(i) for i in items] + [None, "", " ".join(items[-1])]
    got = contaminated(spark.createDataFrame([(i, d, 1) for i, d in enumerate(docs)], "doc_id long, text string, seed int"),
                       spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    want = {i for i, d in enumerate(docs) if any(_overlaps(d, item) for item in items)}
    assert 40 < len(want) < 140
    assert {r["id"] for r in got.collect()} == want


def test_no_rows(spark):
    docs = spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a " * 30)], "item_id long, text string")
    assert contaminated(docs, items.limit(0)).collect() == []
    assert contaminated(docs.limit(0), items).collect() == []


def test_punctuation_hides_nothing(spark):
    words = [f"w{i}" for i in range(20)]
    docs = spark.createDataFrame([(1, "**" + "** -- ".join(words)), (2, "_".join(words[:9])), (3, "?! " * 30)], "doc_id long, text string")
    items = spark.createDataFrame([(7, ", ".join(words) + "."), (8, ". " * 30)], "item_id long, text string")
    assert [(r["id"], r["items"]) for r in contaminated(docs, items).collect()] == [(1, [7])]


def test_short_items_are_found_whole(spark):
    words = [f"w{i}" for i in range(8)]
    texts = ["Well: " + " ".join(words) + "?", " ".join(words[:7]) + " other", " ".join(words), " ".join(words[:7])]
    items = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:7]))], "item_id long, text string")
    got = contaminated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items)
    assert sorted((r["id"], r["items"], r["words"]) for r in got.collect()) == [(0, [1], 8), (2, [1], 8)]
