"""Read the raw Parquet tables with their fixed schemas (no inference, no full scans)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with its declared schema.

    A declared schema keeps column pruning and filter pushdown at the Parquet scan and
    avoids a schema-inference pass over the files.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_events")


def ride_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_feed")


def ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_messages")


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scores")


def with_arrival(df: DataFrame) -> DataFrame:
    """Add ``arrival``, the position of each row in the order the rows are stored: the
    file name, then the row's index within its Parquet file. Files of a table are taken in
    name order. The position is a struct, comparable and usable as a sort key."""
    return df.withColumn("arrival", F.struct(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.row_index").alias("row")))

