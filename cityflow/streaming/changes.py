"""The rows of a micro-batch together with the totals that they change.

Spark keeps the totals of a grouped stream in its state store and hands out, for every
micro-batch, the new totals of the groups that occur in it. A running count or mean needs
the rows as well. Both leave the same source here and travel in one stream, so each
micro-batch holds its own rows and their groups' totals, and nothing else: groups that do not
occur in it are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_STATE_STORE = "spark.sql.streaming.stateStore."


def keep_state_on_disk(spark: SparkSession) -> None:
    """Use the RocksDB state store for streams that start from now on. It holds more keys than fit
    into memory, saves only what changed, and knows timers. Streams that continue from a
    checkpoint keep the store they began with."""
    spark.conf.set(_STATE_STORE + "providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    spark.conf.set(_STATE_STORE + "rocksdb.changelogCheckpointing.enabled", "true")


def with_totals(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """One stream of ``rows`` and ``totals``, both made from the same streaming source; ``totals``
    is a grouped aggregate. To be written in update mode."""
    row, total = rows.select(F.struct("*").alias("row")), totals.select(F.struct("*").alias("total"))
    nothing = lambda df, name: F.lit(None).cast(df.schema[name].dataType).alias(name)
    return row.select("row", nothing(total, "total")).union(total.select(nothing(row, "row"), "total"))


def rows_of(batch: DataFrame) -> DataFrame:
    return batch.where("row IS NOT NULL").select("row.*")


def totals_of(batch: DataFrame) -> DataFrame:
    """The totals after the micro-batch, of the groups that occur in it."""
    return batch.where("total IS NOT NULL").select("total.*")
