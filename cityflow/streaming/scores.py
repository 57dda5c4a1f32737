"""Streaming score averages, with the totals of each user in Spark's state store.

Each arriving score is emitted, followed by its user's running mean over all scores of
that user delivered so far. A micro-batch gets its running totals as a batch job does, in
``seq`` order and with large users cut into blocks; the totals of its users from before it are
added. Users without new scores are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cityflow.operators.scores import score_averages
from cityflow.schemas import SCORE
from cityflow.streaming import with_trigger
from cityflow.streaming.changes import keep_state_on_disk, rows_of, totals_of, with_totals



def read_scores(spark: SparkSession, source_dir: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCORE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _totals(scores: DataFrame, *more: Column) -> DataFrame:
    """Per user the number of scores with a value, and their sum. Infinite values and NaN are
    counted instead, so that totals can be taken apart again. ``more`` aggregates may follow."""
    value = F.col("value").cast("double")
    odd = F.isnan(value) | (F.abs(value) == float("inf"))
    return scores.groupBy("user_id").agg(
        F.count(value).alias("n_scores"), F.coalesce(F.sum(F.when(~odd, value)), F.lit(0.0)).alias("total"),
        F.count_if(F.isnan(value)).alias("n_nan"), F.count_if(value == float("inf")).alias("n_plus"),
        F.count_if(value == float("-inf")).alias("n_minus"), *more)


def _totals_before(rows: DataFrame, after: DataFrame) -> DataFrame:
    """The totals ``after`` some ``rows`` without these rows, from one pass over both."""
    names = [c for c in after.columns if c != "user_id"]
    both = rows.select("user_id", "value").unionByName(after, allowMissingColumns=True)
    new = _totals(both, *[F.max(c).alias(f"after_{c}") for c in names])
    return new.select("user_id", *[(F.col(f"after_{c}") - F.col(c)).alias(c) for c in names])


def _sum() -> Column:
    plus, minus = F.col("n_plus") > 0, F.col("n_minus") > 0
    return (F.when((F.col("n_nan") > 0) | (plus & minus), float("nan")).when(plus, float("inf")).when(minus, float("-inf"))
            .otherwise(F.col("total")))


def start_score_averages(scores: DataFrame, out_dir: str, checkpoint_dir: str,
                         available_now: bool = True, every: str | None = None) -> StreamingQuery:
    """Write the rows of :func:`cityflow.operators.scores.score_averages` to ``out_dir``, one
    folder per micro-batch (replaced if the batch is repeated after a stop)."""
    keep_state_on_disk(scores.sparkSession)

    def advance(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rows = rows_of(batch)
        before = _totals_before(rows, totals_of(batch))
        averages = score_averages(rows, before=before.select("user_id", "n_scores", _sum().alias("total")))
        averages.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        batch.unpersist()

    both = with_totals(scores.select("seq", "user_id", "subject", "value"), _totals(scores))
    writer = both.writeStream.outputMode("update").foreachBatch(advance).option("checkpointLocation", checkpoint_dir)
    return with_trigger(writer, available_now, every).start()
