"""Kafka topic source and sink wiring for the ride payload topic.

Both need the ``org.apache.spark:spark-sql-kafka-0-10`` package matching the Spark
version on the classpath. A topic DataFrame has the columns ``key, value, topic,
partition, offset, timestamp, timestampType``; the codecs in
:mod:`cityflow.sources.ride_payload` read and write its ``value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cityflow.sources.ride_payload import TOPIC


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str = TOPIC,
               starting_offsets: str = "earliest", options: dict[str, str] | None = None) -> DataFrame:
    """Batch read of every record of ``topic`` from ``starting_offsets`` to the end."""
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def stream_topic(spark: SparkSession, bootstrap_servers: str, topic: str = TOPIC,
                 starting_offsets: str = "earliest", options: dict[str, str] | None = None) -> DataFrame:
    """Streaming read of ``topic``; consumed offsets live in the query's checkpoint, which
    takes the place of consumer-group offsets."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def publish(records: DataFrame, bootstrap_servers: str, topic: str = TOPIC) -> None:
    """Batch write of ``key, value`` records to ``topic`` (no message keys when key is null)."""
    (records.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())


def publish_stream(records: DataFrame, bootstrap_servers: str, checkpoint_dir: str,
                   topic: str = TOPIC) -> DataStreamWriter:
    """Streaming writer of ``key, value`` records to ``topic``. The Kafka sink is at least
    once: a micro-batch interrupted by a stop is written again on restart."""
    return (records.select("key", "value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint_dir))
