"""Score averages: every score followed by its user's running mean.

For each score the user's count and sum of non-null values so far (this score included)
give ``mean = sum / count``, summed in double. A null value passes through and leaves
both unchanged; NaN and out-of-range values count like any other. Users are told apart
by their exact ``user_id`` text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.functions.render import java_float_text
from cityflow.operators.running import DEFAULT_BLOCK_ROWS, running_totals

OVERALL = "overall"


def _pair_rows(df: DataFrame) -> DataFrame:
    """Turn ``seq, user_id, subject, value, mean`` into the score row and the overall row."""
    score = F.struct(F.col("seq"), F.col("user_id"), F.col("subject"),
                     F.col("value").cast("double").alias("value"),
                     F.lit(False).alias("is_overall"))
    overall = F.struct(F.col("seq"), F.col("user_id"), F.lit(OVERALL).alias("subject"),
                       F.col("mean").alias("value"), F.lit(True).alias("is_overall"))
    return df.select(F.inline(F.array(score, overall)))


def score_averages(scores: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS, before: DataFrame | None = None) -> DataFrame:
    """Two rows per input score, in the columns ``seq, user_id, subject, value, is_overall``.

    Ordered by ``seq`` within each user. The running sums are split into blocks of
    sequence numbers, so a user holding a large share of all scores is spread over many
    tasks (see :mod:`cityflow.operators.running`). ``before`` may hold earlier scores of the
    users: ``n_scores`` with a value and their ``total``, one row per ``user_id``.
    """
    value = F.col("value").cast("double")
    totals = running_totals(
        scores.select("seq", "user_id", "subject", "value"), ["user_id"], ["seq"],
        {"_sum": value, "_n": F.when(value.isNotNull(), F.lit(1)).cast("long")},
        counts=["_n"], block_rows=block_rows,
        per_key=None if before is None else before.select("user_id", "n_scores", "total"))
    if before is not None:
        totals = totals.withColumns({
            "_n": F.col("_n") + F.coalesce("n_scores", F.lit(0)),
            "_sum": F.coalesce("_sum", F.lit(0.0)) + F.coalesce("total", F.lit(0.0))})
    with_mean = totals.withColumn(
        "mean", F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")))
    return _pair_rows(with_mean)


def final_means(scores: DataFrame) -> DataFrame:
    """Each user's count of non-null scores and their mean (null when there are none)."""
    value = F.col("value").cast("double")
    per_user = scores.groupBy("user_id").agg(
        F.count(value).alias("n_scores"), F.sum(value).alias("_sum"))
    return per_user.select(
        "user_id", "n_scores",
        F.when(F.col("n_scores") > 0, F.col("_sum") / F.col("n_scores")).alias("mean"))


def score_summary(scores: DataFrame) -> DataFrame:
    """Number of scores and their mean per user and subject, per user (``subject`` null), per
    subject (``user_id`` null) and for everyone (both null). Null scores don't count.

    The wider means are built from the sums per user and subject, not from the scores again.
    """
    value = F.col("value").cast("double")
    cells = scores.groupBy("user_id", "subject").agg(F.count(value).alias("n"), F.sum(value).alias("total"))
    totals = cells.cube("user_id", "subject").agg(F.sum("n").alias("n_scores"), F.sum("total").alias("total"))
    return totals.select("user_id", "subject", "n_scores", F.when(F.col("n_scores") > 0, F.col("total") / F.col("n_scores")).alias("mean"))


def score_lines(averages: DataFrame) -> DataFrame:
    """Render ``Score(user, subject: value)`` with the value as a 32-bit float the way the
    JVM prints it (``6.3333335``, ``5.0E-4``, ``NaN``) and ``null`` for a null value."""
    value = F.coalesce(java_float_text(F.col("value")), F.lit("null"))
    line = F.concat(F.lit("Score("), F.col("user_id"), F.lit(", "), F.col("subject"),
                    F.lit(": "), value, F.lit(")"))
    return averages.select("seq", "is_overall", line.alias("line"))
