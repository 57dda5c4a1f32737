"""A blocked Bloom filter held in one array column, built and probed by Spark expressions.

Each key sets four bits of one 64-bit block, so a probe reads a single element. A filter
never misses a key that was entered; it lets some others pass, which an exact join after
it has to remove.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The largest filter: 2^20 blocks are 8 MB, enough for about four million keys at a few
#: false hits in a thousand. Beyond that the filter passes more, and the join stays exact.
MAX_BLOCKS = 1 << 20
KEYS_PER_BLOCK = 4


class BloomFilter:
    """The 64-bit hashes in ``column`` of ``keys``; ``count`` is about their number."""

    def __init__(self, keys: DataFrame, column: str, count: int):
        self.blocks = 1 << min(MAX_BLOCKS, max(1, count // KEYS_PER_BLOCK)).bit_length() - 1
        key = F.col(column)
        blocks = keys.where(key.isNotNull()).select(self._block(key).alias("block"), self._bits(key).alias("bits"))
        empty = keys.sparkSession.range(self.blocks).select(F.col("id").alias("block"), F.lit(0).cast("long").alias("bits"))
        full = blocks.union(empty).groupBy("block").agg(F.bit_or("bits").alias("bits"))
        self.array = full.agg(F.sort_array(F.collect_list(F.struct("block", "bits"))).getField("bits")).scalar()

    def _block(self, key: Column) -> Column:
        return key.bitwiseAND(F.lit(self.blocks - 1))

    def _bits(self, key: Column) -> Column:
        a, b, c, d = (F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(key, shift).cast("int"))
                      for shift in (58, 52, 46, 40))  # a shift takes the last six bits of its distance
        return a.bitwiseOR(b).bitwiseOR(c).bitwiseOR(d)

    def may_hold(self, key: Column) -> Column:
        """Whether the hash ``key`` may be among the keys; false is certain. Null gives null."""
        bits = self._bits(key)
        return F.get(self.array, self._block(key).cast("int")).bitwiseAND(bits) == bits
