"""Render logged conversations as chat text, each at its fullest length only.

A service that logs a conversation after every turn stores its beginning many times over.
``maximal_conversations`` gives every turn a hash of the conversation up to there. A
conversation whose hash occurs as a proper beginning of another one is dropped, as are
copies of a conversation but for the one with the smallest id.

The hash of a beginning is the exclusive or of the hashes of its turns (number, role and
text), so it can be rolled forward in blocks: within a block by a window, and over the few
blocks of a conversation. No conversation, however long, has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityflow.session import saved

#: Turn numbers per block, and per row of rendered text.
BLOCK_TURNS = 1024
TURN_FORMAT = "<|im_start|>%s\n%s<|im_end|>\n"
#: Marks begin so. Inside roles and texts they get a space and mean nothing, so that a text cannot
#: end its turn and begin another.
_MARK, _BROKEN_MARK = "<|im_", "<| im_"


def _turns(logs: DataFrame) -> DataFrame:
    """One row for each different turn, with two 64-bit hashes."""
    turns = logs.select("conv_id", "turn", "role", "text", F.floor(F.col("turn") / BLOCK_TURNS).alias("block"))
    hashes = [F.xxhash64(F.lit(seed), "turn", "role", F.col("role").isNull(), "text", F.col("text").isNull()) for seed in (1, 2)]
    return turns.select("conv_id", "turn", "block", hashes[0].alias("h1"), hashes[1].alias("h2")).distinct()


def maximal_conversations(logs: DataFrame) -> DataFrame:
    """The ``conv_id`` of every conversation that begins no other one and copies none with a
    smaller id. Turn numbers count: a beginning has the same numbers as the longer one.

    Copies of a turn count once. Turns that share a number belong together. A turn without
    a number comes before all others; rows without a ``conv_id`` are one conversation.
    """
    turns = saved(_turns(logs))
    by_turn = Window.partitionBy("conv_id", "block").orderBy("turn")  # up to and with all turns of this number
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda n: F.coalesce(F.bit_xor(n).over(earlier), F.lit(0).cast("long"))
    blocks = turns.groupBy("conv_id", "block").agg(F.bit_xor("h1").alias("b1"), F.bit_xor("h2").alias("b2")).select(
        F.col("conv_id").alias("c"), F.col("block").alias("b"), total("b1").alias("o1"), total("b2").alias("o2"))
    rolled = turns.select("conv_id", "turn", "block", F.bit_xor("h1").over(by_turn).alias("p1"), F.bit_xor("h2").over(by_turn).alias("p2"))
    beginnings = rolled.join(blocks, F.col("conv_id").eqNullSafe(F.col("c")) & F.col("block").eqNullSafe(F.col("b"))).select(
        "conv_id", "turn", F.col("p1").bitwiseXOR(F.col("o1")).alias("h1"), F.col("p2").bitwiseXOR(F.col("o2")).alias("h2"))
    whole = turns.groupBy("conv_id").agg(F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"), F.max("turn").alias("last"))
    ends = whole.select(F.col("conv_id").alias("c"), "last")
    proper = beginnings.join(ends, F.col("conv_id").eqNullSafe(F.col("c"))).where(
        F.col("last").isNotNull() & (F.col("turn").isNull() | (F.col("turn") < F.col("last")))).select("h1", "h2").distinct()
    return whole.groupBy("h1", "h2").agg(F.min("conv_id").alias("conv_id")).join(proper, ["h1", "h2"], "left_anti").select("conv_id")


def render(logs: DataFrame) -> DataFrame:
    """The maximal conversations as chat text: ``conv_id``, ``part``, ``n_turns``, ``text``.

    A row holds up to 1,024 turn numbers; the texts of a conversation's parts follow on one
    another. A null role or text is rendered as empty. The marks of the
    format are broken up where a text holds them.
    """
    plain = lambda name: F.replace(F.coalesce(name, F.lit("")), F.lit(_MARK), F.lit(_BROKEN_MARK)).alias(name)
    turn = F.struct("turn", plain("role"), plain("text"))
    parts = logs.groupBy("conv_id", F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-1)).alias("part")).agg(
        F.sort_array(F.collect_set(turn)).alias("turns"))
    kept = maximal_conversations(logs).select(F.col("conv_id").alias("kept"))
    lines = F.transform("turns", lambda t: F.format_string(TURN_FORMAT, t["role"], t["text"]))
    return parts.join(kept, F.col("conv_id").eqNullSafe(F.col("kept")), "left_semi").select(
        "conv_id", "part", F.size("turns").alias("n_turns"), F.array_join(lines, "").alias("text"))


def conversations_as_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of logged turns as chat text."""
    return render(spark.read.parquet(f"{data_dir}/conversations.parquet"))
