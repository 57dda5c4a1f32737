"""Running totals per key in a given order, with large keys cut into blocks.

A running total is a window function over ``partitionBy(key).orderBy(order)``; as such
it sends every row of a key to one task, and one key may hold a third of all rows. Every
key is therefore cut into as many blocks as its number of rows asks for, of equal width
in the order column:

1. a partial aggregate counts the rows of each key and finds its range of the order
   column. Only keys of several blocks stay in this table, so it has at most one row for
   each ``block_rows`` rows of input;
2. their rows are totalled by block, and a window over the blocks of a key gives the sum
   of all earlier blocks;
3. one shuffle of the data by key and block feeds the running total inside each block,
   and the sum of the earlier blocks is added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# About how many rows of a key one task orders.
DEFAULT_BLOCK_ROWS = 1 << 20


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   measures: dict[str, Column], counts: Sequence[str] = (),
                   block_rows: int = DEFAULT_BLOCK_ROWS, per_key: DataFrame | None = None) -> DataFrame:
    """Add, for each measure, its running sum over the rows of the same key ordered by
    ``order`` (current row included). The first ``order`` column must be a whole number; ties in
    ``order`` are broken arbitrarily, so tied rows should be interchangeable copies.

    ``measures`` maps output names to the per-row value to sum; nulls are skipped. The
    sum of a measure with no non-null value so far is null, unless the name is listed in
    ``counts`` (a count starts at 0).

    ``per_key`` may hold more columns for the rows, once for each key. They arrive with the
    width of its blocks, which saves a shuffle of all rows for a join of their own. Keys that it
    lacks get nulls, and stay in one block.
    """
    keys, order = list(keys), list(order)
    names = list(measures)
    prepared = df
    for name, value in measures.items():
        prepared = prepared.withColumn(f"_v_{name}", value)
    first = F.col(order[0])
    blocks = F.ceil(F.count(F.lit(1)) / F.lit(block_rows))
    wide = prepared.groupBy(*keys).agg(
        blocks.alias("_blocks"), F.min(first).alias("_lo"), F.max(first).alias("_hi")).where("_blocks > 1").select(
        *keys, "_lo", F.expr("(_hi - _lo) div _blocks + 1").alias("_width"))

    def place(by_key: DataFrame) -> DataFrame:
        return prepared.join(by_key, keys, "left").withColumn(
            "_blk", F.coalesce(F.floor((first - F.col("_lo")) / F.col("_width")), F.lit(0)))

    placed = place(wide)
    totals = placed.where(F.col("_width").isNotNull()).groupBy(*keys, "_blk").agg(
        *[F.sum(f"_v_{n}").alias(f"_tot_{n}") for n in names])
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_blk", *[F.sum(f"_tot_{n}").over(earlier).alias(f"_off_{n}") for n in names])
    if per_key is not None:
        placed = place(per_key.join(wide, keys, "left"))
    tagged = placed.join(offsets, [*keys, "_blk"], "left")
    in_block = Window.partitionBy(*keys, "_blk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = tagged
    for name in names:
        out = out.withColumn(f"_in_{name}", F.sum(f"_v_{name}").over(in_block))
    for name in names:
        off, inb = F.col(f"_off_{name}"), F.col(f"_in_{name}")
        if name in counts:
            total = F.coalesce(off, F.lit(0)) + F.coalesce(inb, F.lit(0))
        else:
            total = (F.when(off.isNull() & inb.isNull(), F.lit(None))
                     .otherwise(F.coalesce(off, F.lit(0)) + F.coalesce(inb, F.lit(0))))
        out = out.withColumn(name, total)
    drop = ["_blk", "_lo", "_width"] + [f"_{p}_{n}" for n in names for p in ("v", "in", "off")]
    return out.drop(*drop)


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "count",
                  block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Number of rows of the same key at or before each row in ``order``."""
    return running_totals(df, keys, order, {name: F.lit(1).cast("long")},
                          counts=[name], block_rows=block_rows)
