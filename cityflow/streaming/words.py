"""Streaming word counts over arriving text.

* Live counts: one output row ``(word, count so far)`` per token. The words of a micro-batch are
  counted first; with their new totals, each word's numbers are then written out from its old
  total to its new one. A very frequent word costs one row per task until then.
* Live totals: a table with the current total of every word, in Spark's state store. Each
  micro-batch replaces the totals of its words.
* Socket job: live counts over lines sent to a TCP socket (``python -m
  cityflow.streaming.words HOST PORT``).

What a micro-batch reads and writes depends on its own words, not on all words seen so far.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cityflow.functions.text import tokens as token_array
from cityflow.operators.words import word_counts
from cityflow.session import build_session, shared_dir
from cityflow.streaming import with_trigger
from cityflow.streaming.changes import keep_state_on_disk, rows_of, totals_of, with_totals

#: Output rows of a word that one step writes; a frequent word is spread over many tasks.
PART_ROWS = 1 << 16


def read_text(spark: SparkSession, source_dir: str,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files arriving in ``source_dir`` as a ``value`` column."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(source_dir)


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines sent to a TCP socket as a ``value`` column (no replay after a restart)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def stream_tokens(lines: DataFrame, text_col: str = "value") -> DataFrame:
    return lines.select(F.explode(token_array(F.col(text_col))).alias("word"))


def _numbered(changed: DataFrame) -> DataFrame:
    """From ``word, before, count``: a row for each count after ``before``."""
    starts = F.sequence(F.col("before") + 1, F.col("count"), F.lit(PART_ROWS).cast("long"))
    parts = changed.select("word", F.col("count").alias("last"), F.explode(starts).alias("first"))
    tasks = int(changed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = F.sequence("first", F.least(F.col("first") + PART_ROWS - 1, "last"))
    return parts.repartition(tasks, "word", "first").select("word", F.explode(counts).alias("count"))


def count_live(lines: DataFrame, write: Callable[[DataFrame, int], None], checkpoint_dir: str,
               available_now: bool = True, every: str | None = None) -> StreamingQuery:
    """Hand ``write`` one ``(word, count)`` row per token of each micro-batch, with its number:
    the occurrences of the word so far."""
    keep_state_on_disk(lines.sparkSession)

    def advance(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new = word_counts(stream_tokens(rows_of(batch))).withColumnRenamed("count", "new")
        changed = totals_of(batch).join(new, "word").select("word", "count", (F.col("count") - F.col("new")).alias("before"))
        write(_numbered(changed), batch_id)
        batch.unpersist()

    both = with_totals(lines.select("value"), word_counts(stream_tokens(lines)))
    writer = both.writeStream.outputMode("update").foreachBatch(advance).option("checkpointLocation", checkpoint_dir)
    return with_trigger(writer, available_now, every).start()


def start_live_word_count(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                          available_now: bool = True) -> StreamingQuery:
    """Write the live counts to ``out_dir``, one folder per micro-batch (replaced if the
    batch is repeated after a stop)."""
    def write(counts: DataFrame, batch_id: int) -> None:
        counts.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return count_live(lines, write, checkpoint_dir, available_now)


def start_live_word_totals(lines: DataFrame, checkpoint_dir: str, upsert: Callable[[DataFrame, int], None] | None = None,
                           available_now: bool = True, every: str | None = None) -> StreamingQuery:
    """Maintain the total of every word, to be read with :func:`read_word_totals`.

    The table is the state of the stream: one row per word, replaced when its total changes. To
    keep a copy elsewhere, ``upsert`` gets the changed words of each micro-batch, with its
    number, for instance to merge them into a table of a format that can.
    """
    keep_state_on_disk(lines.sparkSession)

    def advance(batch: DataFrame, batch_id: int) -> None:
        if upsert:
            upsert(batch, batch_id)
        else:
            batch.write.format("noop").mode("overwrite").save()

    writer = (word_counts(stream_tokens(lines)).writeStream.outputMode("update").foreachBatch(advance)
              .option("checkpointLocation", checkpoint_dir))
    return with_trigger(writer, available_now, every).start()


def read_word_totals(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """One row per word seen so far, with its total after the last finished micro-batch."""
    return spark.read.format("statestore").load(checkpoint_dir).select("key.word", "value.count")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Running word counts over a text socket.")
    parser.add_argument("host")
    parser.add_argument("port", type=int)
    parser.add_argument("--checkpoint", default=None,
                        help="checkpoint folder (default: a new folder under spark.checkpoint.dir)")
    args = parser.parse_args(argv)
    spark = build_session("socket-word-count")
    checkpoint = args.checkpoint or f"{shared_dir(spark)}/socket-word-count-{uuid.uuid4().hex}"
    query = count_live(read_socket(spark, args.host, args.port), lambda counts, _: counts.show(truncate=False),
                       checkpoint, available_now=False)
    query.awaitTermination()


if __name__ == "__main__":
    main()
