"""Identify the language of texts with character language models.

``train`` counts how often each run of four characters occurs in the labelled texts of each
language, and turns the counts into one interpolated Kneser-Ney model per language: the
probability of a character after the three before it, smoothed by how many different contexts
its shorter runs have. The models are kept together in sorted arrays of 64-bit run keys, one
per length, with a column of log probabilities for each language.

Everything that the probability of a run depends on, but for the counts of single characters,
shares the run's last character but one. So the runs are split by it, and each part is fitted
by a task of its own; all runs count, however many there are.

``identify`` gives each text the language with the lowest cross-entropy per character. A
text that fits even its best language worse than known texts of that language do is not
accepted; the limits are calibrated on a bounded sample of the labelled texts.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from cityflow.llm.words import pieces
from cityflow.session import saved

ORDER = 4
#: Runs that one task fits.
PART_RUNS = 1_000_000
#: One labelled text in 20 is kept from the counts. Up to 5,000 of these set the limits of
#: acceptance. The limits of a language lean on those of all languages, as if it had as many
#: more texts with their middle, and with their spread.
CALIBRATION_PART = 20
CALIBRATION_TEXTS = 5_000
SHARED_MIDDLE, SHARED_SPREAD = 1, 200
UNKNOWN = "und"
_START, _FLUSH = 1, 4_000_000


@cache
def _symbols() -> np.ndarray:
    """Each code point as a 16-bit symbol: letters lower-cased (those beyond 16 bits folded
    into the private area), everything else 0. Symbol 1 marks the start of a text."""
    table = np.zeros(0x110000, np.uint16)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            lower = ord(char.lower()[0])
            table[code] = lower if lower < 0x10000 else 0xE000 + lower % 0x1900
    table[_START] = _START
    return table


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The key of the four symbols that end at each letter or gap of the texts, and the
    text it belongs to. Whatever lies between two letters counts as one gap."""
    texts = [(t or "").replace("\x01", " ") for t in texts.to_pylist()]
    codes = np.frombuffer("".join(["\x01\x01\x01" + t + " " for t in texts]).encode("utf-32-le", "replace"), np.uint32)
    symbols = _symbols()[codes].astype(np.uint64)
    keep = symbols > 0
    keep[1:] |= symbols[:-1] > _START
    symbols = symbols[keep]
    text = (np.cumsum(symbols == _START) - 1) // (ORDER - 1)
    key = symbols.copy()
    for back in range(1, ORDER):
        key[back:] |= symbols[:-back] << np.uint64(16 * back)
    scored = symbols != _START
    return key[scored], text[scored]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the runs in each language, summed over a task."""
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def out() -> Iterator[pa.RecordBatch]:
        for lang, (keys, counts) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)),
                                              pa.array(counts)], ["lang", "run", "n"])
        totals.clear()

    for batch in batches:
        for row, texts in pieces(batch.column(1)):
            keys, text = _runs(texts)
            names, which = np.unique(np.array(batch.column(0).slice(row, len(texts)).to_pylist(), object), return_inverse=True)
            for i, lang in enumerate(names):
                found, counts = np.unique(keys[which[text] == i], return_counts=True)
                if lang in totals:
                    found, at = np.unique(np.concatenate((totals[lang][0], found)), return_inverse=True)
                    counts = np.bincount(at, np.concatenate((totals[lang][1], counts)), len(found)).astype(np.int64)
                totals[lang] = found, counts
            if sum(len(k) for k, _ in totals.values()) > _FLUSH:
                yield from out()
    yield from out()


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


@dataclass
class RunModel:
    """For each length: sorted ``runs`` with ``log_p``, and sorted ``contexts`` with the log
    weight ``back_off`` of the next shorter length. A column for each language."""

    n_langs: int
    runs: list[np.ndarray] = field(default_factory=list)
    log_p: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    back_off: list[np.ndarray] = field(default_factory=list)
    uniform: float = 0.0

    def fit(self, counts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], discounts: np.ndarray) -> RunModel:
        """Fit from language, run and count for each length, the shortest first. ``discounts`` has
        a row for each length."""
        self.uniform = -float(np.log(len(np.unique(counts[0][1])) + 1))
        for length, ((lang, run, n), discount) in enumerate(zip(counts, discounts), 1):
            runs, at = np.unique(run, return_inverse=True)
            seen = np.zeros((len(runs), self.n_langs))
            seen[at, lang] = n
            contexts, at = np.unique(runs >> np.uint64(16), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), self.n_langs))
            np.add.at(total, at, seen)
            np.add.at(kinds, at, seen > 0)
            back_off = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1)
            shorter = np.exp(self.log_probability(runs & np.uint64(2 ** (16 * (length - 1)) - 1), length - 1))
            p = np.maximum(seen - discount, 0) / np.maximum(total, 1)[at] + back_off[at] * shorter
            self.runs.append(runs)
            self.log_p.append(np.log(p).astype(np.float32))
            self.contexts.append(contexts)
            self.back_off.append(np.log(back_off).astype(np.float32))
        return self

    def log_probability(self, keys: np.ndarray, length: int = ORDER) -> np.ndarray:
        """For each key, the log probability of its last symbol in every language."""
        if length == 0:
            return np.full((len(keys), self.n_langs), self.uniform, np.float32)
        if length > len(self.runs):  # no run of this length has the character before the last
            return self.log_probability(keys & np.uint64(2 ** (16 * (length - 1)) - 1), length - 1)
        at, known = _find(self.runs[length - 1], keys)
        out = self.log_p[length - 1][at]
        rest = np.flatnonzero(~known)
        if len(rest):
            at, known = _find(self.contexts[length - 1], keys[rest] >> np.uint64(16))
            out[rest] = np.where(known[:, None], self.back_off[length - 1][at], 0) + self.log_probability(
                keys[rest] & np.uint64(2 ** (16 * (length - 1)) - 1), length - 1)
        return out


@dataclass
class LanguageModel:
    """The parts of a model, by the last character but one of a run, and the limits of acceptance."""

    langs: list[str]
    parts: list[RunModel] = field(default_factory=list)
    typical: np.ndarray = None
    spread: np.ndarray = None

    def log_probability(self, keys: np.ndarray) -> np.ndarray:
        """For each run of four, the log probability of its last character in every language."""
        if len(self.parts) == 1:
            return self.parts[0].log_probability(keys)
        out = np.zeros((len(keys), len(self.langs)), np.float32)
        part = _part(keys, len(self.parts))
        for i, model in enumerate(self.parts):
            own = np.flatnonzero(part == i)
            out[own] = model.log_probability(keys[own])
        return out

    def cross_entropy(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of scored characters of each text, and its cross-entropy per
        character in every language (0 for texts without letters)."""
        found = [(np.zeros(0, np.int64), np.zeros((0, len(self.langs))))]
        for _, part in pieces(texts):
            keys, text = _runs(part)
            length = np.bincount(text, minlength=len(part))
            total = np.zeros((len(part), len(self.langs)))
            full = np.flatnonzero(length)
            if len(full):
                total[full] = np.add.reduceat(self.log_probability(keys), np.searchsorted(text, full), axis=0, dtype=np.float64)
            found.append((length, -total / np.maximum(length, 1)[:, None]))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def calibrate(self, texts: pa.Array, langs: list[str], slack: float = 1.5, least: float = 4.0) -> LanguageModel:
        """Set how far the cross-entropy of a text may lie above the middle one of its
        language: ``slack`` times as far as all but one in 200 of these texts. Short texts
        scatter more, by the root of their length; ``least`` is the limit for one character
        at least. Without any texts, nothing is rejected."""
        length, entropy = self.cross_entropy(texts)
        code = np.searchsorted(self.langs, langs) if langs else np.zeros(0, np.int64)
        known = (length > 0) & np.isin(np.array(langs, object), self.langs)
        code, length = code[known], length[known]
        self.typical, self.spread = np.full((2, len(self.langs)), np.inf)
        if not len(code):
            return self
        own = entropy[known][np.arange(len(code)), code]
        count = np.bincount(code, minlength=len(self.langs))
        lean = lambda value, shared, n, weight: (n * value + weight * shared) / (n + weight)
        middle = np.median(own)
        self.typical = np.array([lean(np.median(own[code == i]) if n else 0, middle, n, SHARED_MIDDLE) for i, n in enumerate(count)])
        above = (own - self.typical[code]) * _root(length)
        rare = lambda values: np.quantile(values, 0.995)
        self.spread = np.maximum(least, slack * np.array([
            lean(rare(above[code == i]) if n else 0, rare(above), n, SHARED_SPREAD) for i, n in enumerate(count)]))
        return self


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part that holds a run: by its last character but one."""
    return ((keys >> np.uint64(16)) & np.uint64(0xFFFF)) * np.uint64(40503) % np.uint64(65536) % np.uint64(parts)


def _root(length: np.ndarray) -> np.ndarray:
    return np.sqrt(np.clip(length, 1, 400))


def _fit_parts(counts: DataFrame, langs: list[str]) -> list[RunModel]:
    """Fit the model part by part from ``lang, run, n``, the counts of the longest runs."""
    lang = F.array_position(F.lit(langs), F.col("lang")).cast("int") - 1
    levels = [counts.select(lang.alias("lang"), "run", "n")]
    for length in range(ORDER - 1, 0, -1):
        # Shorter runs count by the number of different characters seen before them.
        shorter = F.col("run").bitwiseAND(F.lit(2 ** (16 * length) - 1)).alias("run")
        levels.append(levels[-1].select("lang", shorter).groupBy("lang", "run").agg(F.count("*").alias("n")))
    discounts = np.zeros((ORDER, len(langs)))
    for level, rows in enumerate(reversed(levels)):
        for row in rows.groupBy("lang").agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).collect():
            discounts[level, row["lang"]] = row["once"] / max(row["once"] + 2 * row["twice"], 1)
    discounts = np.clip(discounts, 0.1, 0.95)
    single = _columns(levels[-1].toArrow())  # one row for each character and language at most
    parts = -(-levels[0].count() // PART_RUNS)

    def fit(table: pa.Table) -> pa.Table:
        found = [_columns(table)]
        for length in range(ORDER - 1, 1, -1):
            lang, run, _ = found[-1]
            both = np.stack((lang.astype(np.uint64), run & np.uint64(2 ** (16 * length) - 1)), axis=1)
            both, n = np.unique(both, axis=0, return_counts=True)
            found.append((both[:, 0].astype(np.int64), both[:, 1], n))
        model = RunModel(len(langs)).fit([single, *reversed(found)], discounts)
        return pa.table({"part": table["part"][:1], "model": pa.array([pickle.dumps(model)], pa.binary())})

    before_last = F.shiftrightunsigned("run", 16).bitwiseAND(F.lit(0xFFFF))
    rows = levels[0].withColumn("part", (before_last * 40503 % 65536 % parts).cast("int"))
    fitted = {row["part"]: pickle.loads(row["model"]) for row in rows.groupBy("part").applyInArrow(fit, "part int, model binary").collect()}
    empty = RunModel(len(langs)).fit([single], discounts[:1])
    return [fitted.get(i, empty) for i in range(parts)]


def _columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return table["lang"].to_numpy().astype(np.int64), table["run"].to_numpy().view(np.uint64), table["n"].to_numpy()


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit models from all rows with a label and a text."""
    labelled = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"),
                           F.xxhash64(id_col).alias("order")).where("lang IS NOT NULL AND text IS NOT NULL")
    spare = F.pmod("order", F.lit(CALIBRATION_PART)) == 0
    counts = saved(labelled.where(~spare).select("lang", "text").mapInArrow(_count, "lang string, run long, n long")
                   .groupBy("lang", "run").agg(F.sum("n").alias("n")))
    langs = sorted(row["lang"] for row in counts.select("lang").distinct().collect())
    model = LanguageModel(langs)
    if not langs:
        return model
    model.parts = _fit_parts(counts, langs)
    sample = labelled.where(spare).orderBy("order").limit(CALIBRATION_TEXTS).select("lang", "text").toArrow()
    return model.calibrate(sample["text"].combine_chunks(), sample["lang"].to_pylist())


_RESULT = StructType().add("lang", "string").add("score", "double").add("accepted", "boolean")


def identify(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct for each text: ``lang``, ``score`` (0 to 1, the weight of the chosen language
    among all) and ``accepted``.

    Null texts and texts without a letter are ``und`` with score 0, and are not accepted.
    So is every text if the model has no languages. Equally likely languages: the first by name.
    """
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf(_RESULT)
    def run(texts: pa.Array) -> pa.Array:
        model = shared.value
        if not model.langs:
            length, entropy = np.zeros(len(texts), np.int64), np.zeros((len(texts), 1))
        else:
            length, entropy = model.cross_entropy(texts)
        best = entropy.argmin(axis=1)
        low = entropy[np.arange(len(texts)), best]
        score = 1 / np.exp(np.clip((low[:, None] - entropy) * np.minimum(length, 50)[:, None], -700, 0)).sum(axis=1)
        known = length > 0
        fits = known & (low <= model.typical[best] + model.spread[best] / _root(length)) if model.langs else known
        langs = [model.langs[b] if k else UNKNOWN for b, k in zip(best.tolist(), known.tolist())]
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(np.where(known, score, 0.0)), pa.array(fits)],
                                          ["lang", "score", "accepted"])

    return run(text.cast("string"))


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of their ids, kept out of training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by models of the documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    found = identify(spark, train(docs.where(~held_out())), F.col("text"))
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
