"""Quality rules: text statistics, fixed limits, and outliers among texts of the same kind.

``text_statistics`` counts words, symbols and repetitions of each text. ``outliers`` then
looks at the statistics together. For every language and source it estimates the centre
and covariance of the transformed statistics from the three quarters of the texts that lie
closest together (the minimum covariance determinant, reached by repeated concentration:
estimate, keep the closest, estimate again). Texts at a great Mahalanobis distance from
that centre are rejected; odd texts cannot widen the estimate that judges them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.llm.words import SPACE_CHARS, word_array
from cityflow.session import saved

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Part of the texts that sets the estimate, and the rounds of concentration.
CORE = 0.75
ROUNDS = 3
#: Smaller groups are judged together.
MIN_GROUP = 200
#: Up to this many groups are sent to every task; more are joined by a shuffle.
BROADCAST_GROUPS = 10_000
#: Variance that every statistic has at least (on its transformed scale; half a unit is a factor
#: of 1.6), so that one repeated line among clean texts is no outlier, and groups
#: of nearly equal texts do not reject small differences.
MIN_VARIANCE = 0.25
#: Times the middle squared distance of a group at which a text is an outlier. For normal
#: statistics, one text in a million lies beyond 8.5 times the middle; counts of rare
#: things have longer tails, and clean prose should stay.
MAX_DISTANCE = 40.0

_POSITION = (1 << 24) - 1


def text_statistics(docs: DataFrame, text: Column, *keep: str) -> DataFrame:
    """The columns ``keep`` and, for every text: ``n_words``; ``word_chars``, the code points
    in words; ``n_symbols``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in runs of three that occur at least twice in the text. All
    are 0 for null and blank texts.

    Repeated runs are found by sorting one 64-bit number per word: 40 bits of a hash of
    the run, then its place. Neighbours with equal hash bits are compared word by word
    (by the full hashes of the words).
    """
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACE_CHARS))) > 0)
    counted = docs.select(
        *keep, F.transform(word_array(text), lambda w: F.xxhash64(w)).alias("words"), lines.alias("lines"),
        F.length(F.translate(text, SPACE_CHARS, "")).alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"))
    word = lambda at: F.get("words", at.cast("int"))
    place = lambda run: run.bitwiseAND(F.lit(_POSITION))
    runs = F.slice(F.transform("words", lambda w, i: F.xxhash64(w, word(i + 1), word(i + 2)).bitwiseAND(
        F.lit(~_POSITION)).bitwiseOR(i.cast("long"))), F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))
    equal = lambda a, b: F.coalesce(
        (F.shiftright(a, 24) == F.shiftright(b, 24)) & (word(place(a)) == word(place(b)))
        & (word(place(a) + 1) == word(place(b) + 1)) & (word(place(a) + 2) == word(place(b) + 2)), F.lit(False))
    repeated = F.filter("runs", lambda run, i: equal(run, F.get("runs", i + 1)) | equal(run, F.get("runs", F.when(i > 0, i - 1))))
    covered = F.aggregate(F.transform("repeated", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("repeated", i + 1) - p, F.lit(3)))),
                          F.lit(0).cast("long"), lambda total, n: total + n)
    return (counted.withColumn("runs", F.sort_array(runs))
            .withColumn("repeated", F.sort_array(F.transform(repeated, place)))
            .select(*keep, F.size("words").cast("long").alias("n_words"), *[
                F.coalesce(c.cast("long"), F.lit(0).cast("long")).alias(name) for name, c in (
                    ("word_chars", F.col("word_chars")), ("n_symbols", F.col("n_symbols")),
                    ("n_dup_lines", F.size("lines") - F.size(F.array_distinct("lines"))), ("n_repeat_words", covered))]))


def _distance(values: Sequence[str]) -> Column:
    """The squared Mahalanobis distance from ``centre`` under the covariance whose lower
    triangular root is ``root``: solves ``root y = x - centre`` and squares ``y``."""
    solved: list[Column] = []
    for i, value in enumerate(values):
        rest = F.col(value) - F.get("centre", F.lit(i))
        for j, y in enumerate(solved):
            rest = rest - F.get(F.get("root", F.lit(i)), F.lit(j)) * y
        solved.append(rest / F.get(F.get("root", F.lit(i)), F.lit(i)))
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def _estimates(rows: DataFrame, values: Sequence[str]) -> DataFrame:
    """``centre`` and triangular ``root`` of the covariance of each group (Cholesky)."""
    names = [f"c{i}_{j}" for i in range(len(values)) for j in range(i + 1)]
    moments = rows.groupBy("group").agg(
        F.array(*[F.avg(v) for v in values]).alias("centre"),
        *[F.covar_pop(values[i], values[j]).alias(f"c{i}_{j}") for i in range(len(values)) for j in range(i + 1)])
    for i in range(len(values)):
        for j in range(i + 1):
            inner = F.col(f"c{i}_{j}") + (MIN_VARIANCE if i == j else 0.0)
            for k in range(j):
                inner = inner - F.col(f"r{i}_{k}") * F.col(f"r{j}_{k}")
            moments = moments.withColumn(f"r{i}_{j}", F.sqrt(F.greatest(inner, F.lit(1e-9))) if i == j else inner / F.col(f"r{j}_{j}"))
    root = F.array(*[F.array(*[F.col(f"r{i}_{j}") for j in range(i + 1)]) for i in range(len(values))])
    return moments.select("group", "centre", root.alias("root")).drop(*names)


def outliers(stats: DataFrame, values: Sequence[str], groups: Sequence[str]) -> DataFrame:
    """Add ``distance`` to every row: how many times farther than the middle row of its
    group it lies from the group's centre (squared Mahalanobis distances). ``stats`` is read
    several times, so it should be stored. Null values of ``groups`` are groups of their
    own; the rows of all groups below ``MIN_GROUP`` rows form one group."""
    sizes = saved(stats.groupBy(*groups).count())
    # Sending a short list of groups to every task leaves a large group's rows where they are.
    side = F.broadcast if sizes.count() <= BROADCAST_GROUPS else lambda groups: groups
    key = F.struct(*groups)
    small = sizes.where(F.col("count") < MIN_GROUP).select(key.alias("small"))
    rows = saved(stats.withColumn("group", key).join(side(small), F.col("group") == F.col("small"), "left")
                 .withColumn("group", F.when(F.col("small").isNull(), F.col("group"))).drop("small")
                 .withColumn("group", F.struct("group")))
    middle = rows.groupBy("group").agg(*[F.percentile_approx(v, 0.5).alias(f"m_{v}") for v in values])
    spread = rows.join(side(middle), "group").groupBy("group").agg(
        F.array(*[F.first(f"m_{v}") for v in values]).alias("centre"),
        *[F.percentile_approx(F.abs(F.col(v) - F.col(f"m_{v}")), 0.5).alias(f"s_{v}") for v in values])
    # The first distances take each statistic by itself: its middle, and 1.48 times its median deviation.
    deviation = [F.sqrt(F.pow(1.48 * F.col(f"s_{v}"), F.lit(2.0)) + MIN_VARIANCE) for v in values]
    current = saved(spread.select("group", "centre", F.array(*[
        F.array(*[F.lit(0.0)] * i, d) for i, d in enumerate(deviation)]).alias("root")))
    measured = lambda: rows.join(side(current), "group").withColumn("distance", _distance(values)).drop("centre", "root")
    for _ in range(ROUNDS):
        limit = measured().groupBy("group").agg(F.percentile_approx("distance", CORE).alias("limit"))
        current = saved(_estimates(measured().join(side(limit), "group").where(F.col("distance") <= F.col("limit")), values))
    halves = measured().groupBy("group").agg(F.percentile_approx("distance", 0.5).alias("half"))
    return measured().join(side(halves), "group").withColumn(
        "distance", F.col("distance") / F.greatest("half", F.lit(1.0))).drop("group", "half")


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  groups: Sequence[str] = ("lang", "source")) -> DataFrame:
    """The statistics of every row with ``base_failed`` (fewer than 50 words, or more than half
    of them in repeated runs), ``distance`` (null if the fixed limits failed) and ``kept``.

    Only texts within the fixed limits take part in the estimates.
    """
    names = [f"group_{i}" for i in range(len(groups))]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                       *[F.col(g).alias(n) for g, n in zip(groups, names)])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    stats = saved(text_statistics(rows, F.col("text"), "id", *names).withColumn("base_failed", failed))
    per_word = lambda name: F.col(name) / F.col("n_words")
    features = {
        "length": F.log("n_words"),
        "word_length": 4 * F.log(per_word("word_chars")),
        "symbols": 2 * F.log1p(100 * per_word("n_symbols")),
        "dup_lines": F.log1p("n_dup_lines"),
        "repeats": F.log1p(100 * per_word("n_repeat_words")),
    }
    passed = stats.where(~F.col("base_failed")).withColumns(features)
    judged = outliers(passed, list(features), names).drop(*features)
    return judged.unionByName(stats.where("base_failed").withColumn("distance", F.lit(None).cast("double"))).withColumn(
        "kept", ~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE)).drop(*names)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "distance")
