"""Mix the sources of a corpus to target weights that change over training.

``mix`` decides how often each document is used and at which points of training, from 0
to 1. Every source has a weight schedule. Its integral over training sets the source's
share of all words; the part of the integral reached by time ``t`` is the part of the
source's words that training has asked for by then. Inverting it turns a document's place
in its source's running word total into a position in training. ``training_order`` then
sorts the documents by position, over ranges that many tasks share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityflow.llm.words import word_count
from cityflow.session import saved

MAX_EPOCHS = 3
#: Each source is cut into this many parts by a hash of the ids; running totals are taken
#: within parts, and over the parts of a source.
PARTS = 256
#: A document with more than one in so many words of its source comes before all parts, so that the
#: last uses, which meet the target, fall on smaller ones.
LARGE_SHARE = 100
#: Up to this many (source, part) totals are sent to every task; more are joined by a shuffle.
BROADCAST_PARTS = 100_000


def source_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target``, the words each source gives, to ``source, source_size, weight``.

    The targets sum to all words and follow the weights, except that none is above
    ``max_epochs`` times its source's size; what a capped source can't give is shared by
    the others by weight. Sources fill up in the order of cap over weight, so one pass over
    them in that order finds the level at which the rest are served.
    """
    everything = Window.partitionBy()
    order = Window.orderBy("fills_at", "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    ranked = sources.select("*", (max_epochs * F.col("source_size")).alias("cap")).withColumn(
        "fills_at", F.when(F.col("weight") > 0, F.col("cap") / F.col("weight")).otherwise(F.lit(float("inf"))))
    levels = ranked.withColumn("level", F.try_divide(
        F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)),
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    level = F.min(F.when(F.col("level") < F.col("fills_at"), F.struct("fills_at", "source", "level"))).over(everything)
    return levels.withColumn("target", F.least(F.col("cap").cast("double"), F.coalesce(
        level.getField("level") * F.col("weight"), F.when(F.col("weight") > 0, F.col("cap")).otherwise(F.lit(0.0))))
    ).drop("cap", "fills_at", "level")


def _time_of(part: Column, start: Column, end: Column) -> Column:
    """When a weight that goes evenly from ``start`` to ``end`` has given this part of all
    it gives: the inverse of its integral ``start t + (end - start) t^2 / 2``."""
    reached = part * (start + end) / 2
    return F.try_divide(2 * reached, start + F.sqrt(start * start + 2 * (end - start) * reached))


def mix(docs: DataFrame, schedule: DataFrame, id_col: str = "doc_id", source_col: str = "source",
        size_col: str = "size", max_epochs: int = MAX_EPOCHS, parts: int = PARTS) -> DataFrame:
    """Add ``source_size``, ``target``, ``taken`` and ``positions`` to every row.

    ``schedule`` has one row per ``source`` with its weight at the ``start`` and at the
    ``end`` of training; a source without a row has weight 0. A document is taken whole,
    up to ``max_epochs`` times, in an order that a hash of its id fixes: each use is kept
    if the middle of its words lies below the source's target, so a source misses its
    target by half a document at most. Very large documents come first in that order, which
    leaves the last uses to smaller ones. ``taken`` counts the words of all uses and
    ``positions`` holds the time of each. Empty documents are never used. Null sources are
    one source; a null size is 0.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.struct(F.col(source_col).alias("s")).alias("source"),
                        F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("size"), F.col(id_col).alias("id"),
                        F.xxhash64(id_col).alias("order"))
    source_sizes = saved(keyed.groupBy("source").agg(F.sum("size").alias("all_sizes")))
    if source_sizes.count() <= BROADCAST_PARTS:
        source_sizes = F.broadcast(source_sizes)
    part = F.when(F.col("size") * LARGE_SHARE > F.col("all_sizes"), -1).otherwise(F.pmod(F.shiftright("order", 20), F.lit(parts)))
    keyed = keyed.join(source_sizes, "source").withColumn("part", part).drop("all_sizes")
    totals = saved(keyed.groupBy("source", "part").agg(F.sum("size").alias("part_size")))
    weights = schedule.select(F.struct(F.col("source").alias("s")).alias("source"), "start", "end")
    sources = totals.groupBy("source").agg(F.sum("part_size").alias("source_size")).join(weights, "source", "left").fillna(
        0.0, ["start", "end"]).withColumn("weight", (F.col("start") + F.col("end")) / 2)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("offset", F.coalesce(F.sum("part_size").over(earlier), F.lit(0))).drop("part_size").join(
        source_targets(sources, max_epochs), "source")
    if totals.count() <= BROADCAST_PARTS:
        offsets = F.broadcast(offsets)

    within = Window.partitionBy("source", "part").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("offset") + F.col("reached") - F.col("size") / 2
    uses = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_epochs - 1)), lambda i: middle + i * F.col("source_size")),
                    lambda at: (at < F.col("target")) & (F.col("size") > 0))
    placed = (keyed.withColumn("reached", F.sum("size").over(within)).join(offsets, ["source", "part"], "left")
              .withColumn("uses", uses))
    added = {"source_size": F.col("source_size"), "target": F.col("target"), "taken": F.size("uses") * F.col("size"),
             "positions": F.transform("uses", lambda at: _time_of(at / F.col("target"), F.col("start"), F.col("end")))}
    return placed.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c not in added],
                         *[c.alias(name) for name, c in added.items()])


def training_order(mixed: DataFrame, position: str = "position") -> DataFrame:
    """One row for each use of a document, sorted by its ``position`` in training."""
    return mixed.select(*[c for c in mixed.columns if c not in ("positions", position)],
                        F.explode("positions").alias(position)).orderBy(position)


def rising_weights(docs: DataFrame, source_col: str = "source") -> DataFrame:
    """A schedule that gives the sources, in the order of their names with null last, the
    mean weights 1, 2, 3, 1, 2, 3 and so on. Weight 1 falls from 1.5 to 0.5 over training,
    weight 3 rises from 1.5 to 4.5, and weight 2 stays: training ends on the favoured ones."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    mean = F.pmod(rank, F.lit(3)) + 1
    start = F.when(mean == 2, 2.0).otherwise(1.5)
    return docs.select(F.col(source_col).alias("source")).distinct().select("source", start.alias("start"), (2 * mean - start).alias("end"))


def documents_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix by rising weights takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return (mix(docs, rising_weights(docs)).orderBy(F.get("positions", F.lit(0)), "doc_id")
            .select("doc_id", "size", "source_size", "target", "taken", "positions"))
