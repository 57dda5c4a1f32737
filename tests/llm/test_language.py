"""Language identification: proper probabilities and held-out accuracy."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cityflow.llm import language
from cityflow.llm.language import document_languages, identify, train


def test_probabilities_sum_to_one(spark):
    docs = spark.createDataFrame([(1, "abab cab ba", "x"), (2, "Cc b!", "y"), (3, "bca", "x"), (4, None, "x"), (5, "abc", None)],
                                 "doc_id long, text string, lang string")
    model = train(docs)
    assert model.langs == ["x", "y"]
    symbols = np.array([0, *map(ord, "abc"), 0x7FFF], np.uint64)  # the last stands for all unseen ones
    for context in ("ab", "zz", "\x01\x01"):
        before = np.uint64(sum(ord(c) << 16 * i for i, c in enumerate(context, 1)))
        p = np.exp(model.log_probability(symbols | before))
        assert np.allclose(p.sum(axis=0), 1, atol=1e-5)


def _probability(texts, run, sizes):
    """Interpolated Kneser-Ney in plain Python: the last character of ``run`` after the others.
    ``sizes`` is the number of different characters in all languages."""
    grams = Counter(("\x01" * 3 + t + " ")[i:i + 4] for t in texts for i in range(len(t) + 1))
    levels = {4: grams}
    for length in (3, 2, 1):
        levels[length] = Counter(g[1:] for g in levels[length + 1])

    def p(run):
        if not run:
            return 1 / (sizes + 1)
        counts = levels[len(run)]
        once, twice = (sum(n == k for n in counts.values()) for k in (1, 2))
        discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.95)
        after = [n for g, n in counts.items() if g[:-1] == run[:-1]]
        if not after:
            return p(run[1:])
        return (max(counts[run] - discount, 0) + discount * len(after) * p(run[1:])) / sum(after)

    return p(run)


@pytest.mark.parametrize("part_runs", [20, 10**6])
def test_probabilities_equal_plain_python(spark, monkeypatch, part_runs):
    """Fitted in many parts or in one; the languages differ in size."""
    monkeypatch.setattr(language, "PART_RUNS", part_runs)
    rng = random.Random(3)
    texts = {"x": ["".join(rng.choice("abcd") for _ in range(12)) for _ in range(30)], "y": ["aabe", "eab"]}
    rows = [(i, t, lang) for i, (lang, t) in enumerate((lang, t) for lang, ts in texts.items() for t in ts)]
    monkeypatch.setattr(language, "CALIBRATION_PART", 10**9)  # all texts count
    model = train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert (len(model.parts) > 3) == (part_runs == 20)
    runs = ["".join(rng.choice("abcde") for _ in range(4)) for _ in range(60)] + ["\x01\x01\x01a", "\x01\x01ae", "abc ", "zzzz"]
    code = lambda c: 0 if c == " " else ord(c)
    keys = np.array([sum(code(c) << 16 * i for i, c in enumerate(reversed(run))) for run in runs], np.uint64)
    want = [[_probability(texts[lang], run, 6) for lang in "xy"] for run in runs]
    assert np.allclose(np.exp(model.log_probability(keys)), want, rtol=1e-4)


def test_small_languages_reject_gibberish(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = train(docs)
    assert np.isfinite(model.spread).all()
    made_up = spark.createDataFrame([("qxzj vvkq jjxq zzqx kqzj " * 5,), ("xkcdq wvzzk qqpf " * 3,)], "text string")
    assert not any(r["f"]["accepted"] for r in made_up.select(identify(spark, model, made_up["text"]).alias("f")).collect())
    known = docs.where("length(text) > 20 AND lang IS NOT NULL").select("lang", identify(spark, model, docs["text"]).alias("f"))
    accepted = {r["lang"]: r["share"] for r in known.groupBy("lang").agg(F.avg(F.col("f.accepted").cast("int")).alias("share")).collect()}
    assert min(accepted.values()) > 0.98


def test_odd_texts(spark):
    rng = random.Random(1)
    words = {"de": "der die das und ist nicht ein".split(), "en": "the of and to in that is".split()}
    docs = spark.createDataFrame([(i, " ".join(rng.choices(words[lang], k=rng.randint(2, 40))), lang)
                                  for i, lang in enumerate(["de", "en"] * 900)], "doc_id long, text string, lang string")
    texts = ["", None, " 12 !? \U0001F600", "that is the", "DAS IST EIN", "d", "the \x01 and", "\U00010400", "und " * 30000,
             "qxzj vvkq jjxq zzqx kqzj" * 5]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r["f"] for r in rows.select("doc_id", identify(spark, train(docs), rows["text"]).alias("f")).orderBy("doc_id").collect()]
    assert [f["lang"] for f in found[:5]] == ["und", "und", "und", "en", "de"]
    assert [f["lang"] for f in found[6:9:2]] == ["en", "de"]
    assert all(0 <= f["score"] <= 1 for f in found)
    assert found[3]["accepted"] and not found[0]["accepted"] and not found[-1]["accepted"]
    untrained = rows.select(identify(spark, train(docs.limit(0)), rows["text"]).alias("f")).collect()
    assert {r["f"]["lang"] for r in untrained} == {"und"}


def test_counts_are_summed_over_flushes(monkeypatch):
    monkeypatch.setattr(language, "_FLUSH", 1)
    batch = pa.RecordBatch.from_arrays([pa.array(["a", "b", "a"]), pa.array(["xy", "xy", "xy"])], ["lang", "text"])
    rows = [r for b in language._count(iter([batch, batch])) for r in b.to_pylist()]
    assert sum(r["n"] for r in rows if r["lang"] == "a") == 12 and sum(r["n"] for r in rows) == 18


def test_held_out_accuracy(spark, data_root):
    langs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, f"{data_root}/sf0.01").join(langs, "doc_id").where("held_out").collect()
    assert len(rows) > 200
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.98 * len(rows)
