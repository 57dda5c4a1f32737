"""Tokens, word counts and running word counts over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.functions.text import tokens as token_array
from cityflow.operators.running import DEFAULT_BLOCK_ROWS, running_count


def tokenize(lines: DataFrame, text_col: str = "text", keep=("line_id", "source")) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns, ``pos`` (0-based index of the
    token in its line) and ``word``. Null, empty and separator-only text gives no rows."""
    return lines.select(*keep, F.posexplode(token_array(F.col(text_col))).alias("pos", "word"))


def word_counts(tokens_df: DataFrame, by=()) -> DataFrame:
    """Occurrences per word (and per ``by`` columns): a grouped count that combines
    partially in every task, so a very frequent word costs one row per task in the
    shuffle."""
    return tokens_df.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def count_lines(counts: DataFrame) -> DataFrame:
    """Render ``(word,count)`` text lines as the word count job prints its tuples."""
    return counts.select(
        F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("count").cast("string"),
                 F.lit(")")).alias("line"))


def running_word_counts(tokens_df: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """For each token in reading order (``line_id``, then ``pos``), the number of
    occurrences of its word so far, this one included. Frequent words are split into
    blocks of line ids (see :mod:`cityflow.operators.running`)."""
    counted = running_count(tokens_df.select("line_id", "pos", "word"), ["word"],
                            ["line_id", "pos"], name="count", block_rows=block_rows)
    return counted.select("line_id", "pos", "word", "count")


def word_phrases(lines: DataFrame, text_col: str = "text", min_count: int = 5, min_score: float = 10.83) -> DataFrame:
    """``word1, word2, count, score``: pairs of successive tokens of a line that occur together more
    often than chance allows, by the log-likelihood ratio of the pair's and the words' counts.
    The default limit is passed by one chance pair in a thousand.

    All counts come from one table of pairs, combined in each task before the shuffle. Rare pairs
    are dropped before the words' counts are joined, so a frequent word brings few rows.
    """
    tokens = lines.select(token_array(F.col(text_col)).alias("tokens"))
    pairs = F.transform("tokens", lambda word, i: F.struct(word.alias("word1"), F.get("tokens", i + 1).alias("word2")))
    counts = tokens.select(F.inline(pairs)).where("word2 IS NOT NULL").groupBy("word1", "word2").agg(F.count("*").alias("count"))
    firsts = counts.groupBy("word1").agg(F.sum("count").alias("first"))
    seconds = counts.groupBy("word2").agg(F.sum("count").alias("second"))
    total = counts.agg(F.sum("count").cast("double")).scalar()
    known = counts.where(F.col("count") >= min_count).join(firsts, "word1").join(seconds, "word2").withColumn("total", total)
    n, a, b, every = (F.col(c).cast("double") for c in ("count", "first", "second", "total"))
    cells = [(n, a * b), (a - n, a * (every - b)), (b - n, (every - a) * b), (every - a - b + n, (every - a) * (every - b))]
    part = lambda observed, expected: F.when(observed > 0, observed * F.ln(observed / (expected / every))).otherwise(0.0)
    score = 2 * sum((part(*cell) for cell in cells[1:]), part(*cells[0]))
    return known.withColumn("score", score).where((n > a * b / every) & (F.col("score") > min_score)).select("word1", "word2", "count", "score")
