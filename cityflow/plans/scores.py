"""Score jobs: running averages, their text lines, and final means per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityflow.operators import scores as ops
from cityflow.sources import tables


def score_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score followed by its user's running mean."""
    return ops.score_averages(tables.scores(spark, data_dir))


def score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score averages rendered as ``Score(user, subject: value)`` lines."""
    return ops.score_lines(score_averages(spark, data_dir))


def user_final_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's number of scores and final mean."""
    return ops.final_means(tables.scores(spark, data_dir))


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean scores per user and subject, with overall means."""
    return ops.score_summary(tables.scores(spark, data_dir))


def write_score_averages(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    score_averages(spark, data_dir).write.mode("overwrite").parquet(out_dir)


def write_score_lines(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    score_lines(spark, data_dir).select("line").write.mode("overwrite").text(out_dir)


# The same results in SQL over a table named scores.
SCORE_AVERAGES_SQL = """
WITH s AS (
  SELECT seq, user_id, subject, CAST(value AS DOUBLE) AS value,
         sum(CAST(value AS DOUBLE)) OVER w AS total, count(value) OVER w AS n
  FROM scores
  WINDOW w AS (PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT seq, user_id, subject, value, false AS is_overall FROM s
UNION ALL
SELECT seq, user_id, 'overall' AS subject, CASE WHEN n > 0 THEN total / n END AS value,
       true AS is_overall FROM s"""

USER_FINAL_MEANS_SQL = """
SELECT user_id, count(value) AS n_scores,
       CASE WHEN count(value) > 0 THEN sum(CAST(value AS DOUBLE)) / count(value) END AS mean
FROM scores GROUP BY user_id"""

SCORE_SUMMARY_SQL = """
SELECT user_id, subject, count(value) AS n_scores,
       CASE WHEN count(value) > 0 THEN sum(CAST(value AS DOUBLE)) / count(value) END AS mean
FROM scores GROUP BY CUBE (user_id, subject)"""
