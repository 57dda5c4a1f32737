"""Word jobs: tokens, batch word count, counts per source, running counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.operators import words as ops
from cityflow.sources import tables


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence: ``line_id, source, pos, word``."""
    return ops.tokenize(tables.text_lines(spark, data_dir))


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word over all text lines."""
    return ops.word_counts(tokens(spark, data_dir).select("word"))


def word_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final word counts as printed text lines ``(word,count)``."""
    return ops.count_lines(batch_word_count(spark, data_dir))


def word_count_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word per source file."""
    return ops.word_counts(tokens(spark, data_dir).select("source", "word"), by=["source"])


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every token in reading order, the occurrences of its word so far."""
    return ops.running_word_counts(tokens(spark, data_dir))


def word_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of adjacent words that occur together more often than chance allows."""
    return ops.word_phrases(tables.text_lines(spark, data_dir))


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Text lines from plain text files, as ``source`` (file name) and ``text``."""
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("source"), F.col("value").alias("text"))


def write_word_count(spark: SparkSession, text_path: str, out_dir: str) -> None:
    """The batch word count job: text files in, ``(word,count)`` lines out."""
    lines = read_text_files(spark, text_path)
    counts = ops.word_counts(ops.tokenize(lines, keep=()).select("word"))
    ops.count_lines(counts).write.mode("overwrite").text(out_dir)


# The same results in SQL over a table named text_lines.
_TOKENS = """
  SELECT line_id, source, unnest(generate_series(0, len(toks) - 1)) AS pos, unnest(toks) AS word
  FROM (SELECT line_id, source, regexp_extract_all(lower(text), '[a-z0-9_]+') AS toks
        FROM text_lines WHERE text IS NOT NULL) l"""

TOKENS_SQL = _TOKENS

BATCH_WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({_TOKENS}) t GROUP BY word"

WORD_COUNT_LINES_SQL = f"""
SELECT '(' || word || ',' || CAST(count AS VARCHAR) || ')' AS line FROM ({BATCH_WORD_COUNT_SQL}) c"""

WORD_COUNT_BY_SOURCE_SQL = f"""
SELECT source, word, count(*) AS count FROM ({_TOKENS}) t GROUP BY source, word"""

RUNNING_WORD_COUNT_SQL = f"""
SELECT line_id, CAST(pos AS INTEGER) AS pos, word,
       row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS count
FROM ({_TOKENS}) t"""

WORD_PHRASES_SQL = f"""
WITH pairs AS (
  SELECT word1, word2 FROM (
    SELECT unnest(toks[:-2]) AS word1, unnest(toks[2:]) AS word2
    FROM (SELECT regexp_extract_all(lower(text), '[a-z0-9_]+') AS toks FROM text_lines WHERE text IS NOT NULL) l WHERE len(toks) > 1) p),
counts AS (
  SELECT word1, word2, CAST(count(*) AS DOUBLE) AS n, sum(n) OVER (PARTITION BY word1) AS a,
         sum(n) OVER (PARTITION BY word2) AS b, sum(n) OVER () AS total
  FROM pairs GROUP BY word1, word2),
scored AS (
  SELECT *, 2 * (n * ln(n * total / (a * b)) + CASE WHEN a > n THEN (a - n) * ln((a - n) * total / (a * (total - b))) ELSE 0 END
                 + CASE WHEN b > n THEN (b - n) * ln((b - n) * total / ((total - a) * b)) ELSE 0 END
                 + CASE WHEN total - a - b + n > 0 THEN (total - a - b + n) * ln((total - a - b + n) * total / ((total - a) * (total - b))) ELSE 0 END) AS score
  FROM counts)
SELECT word1, word2, CAST(n AS BIGINT) AS count, score FROM scored WHERE n >= 5 AND n > a * b / total AND score > 10.83"""
