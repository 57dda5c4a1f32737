"""Jobs with a topic: publish cleansed rides, report popular places, and alert for long rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cityflow.operators.windows import popular_place_lines
from cityflow.plans.topic import places_of_records
from cityflow.sources import ride_csv, topics
from cityflow.sources.ride_payload import TOPIC
from cityflow.streaming import ride_state, rides, with_trigger


def start_publish(spark: SparkSession, source_dir: str, servers: str, checkpoint_dir: str,
                  topic: str = TOPIC, every: str | None = None) -> StreamingQuery:
    """Cleanse ride events that arrive as Parquet files in ``source_dir`` and send them to
    ``topic``. ``every`` is the time between micro-batches, such as ``1 second``; without it
    the job handles what has arrived and stops."""
    records = rides.publish_records(rides.read_ride_events(spark, source_dir))
    writer = topics.publish_stream(records, servers, checkpoint_dir, topic)
    return with_trigger(writer, every is None, every).start()


def start_popular_places(spark: SparkSession, servers: str, out_dir: str, checkpoint_dir: str,
                         topic: str = TOPIC, every: str | None = None, lines: bool = False) -> StreamingQuery:
    """Append the popular places among the rides of ``topic`` to files in ``out_dir``: Parquet, or
    text with one printed tuple per line."""
    places = rides.popular_places_from_topic_stream(topics.stream_topic(spark, servers, topic))
    return rides.start_append(popular_place_lines(places) if lines else places, out_dir, checkpoint_dir, every is None, every,
                              "text" if lines else "parquet")


def start_long_ride_alerts(spark: SparkSession, servers: str, out_dir: str, checkpoint_dir: str,
                           topic: str = TOPIC, every: str | None = None) -> StreamingQuery:
    """Write an alert to ``out_dir`` for each ride of ``topic`` that has not ended in two hours."""
    return rides.start_append(ride_state.long_ride_alerts(topics.stream_topic(spark, servers, topic)), out_dir, checkpoint_dir, every is None, every)


def start_completed_trips(spark: SparkSession, servers: str, out_dir: str, lines_dir: str, checkpoint_dir: str,
                          topic: str = TOPIC, every: str | None = None) -> StreamingQuery:
    """Join the start and end events of the rides on ``topic`` and write each trip as it completes."""
    return ride_state.start_completed_trips(topics.stream_topic(spark, servers, topic), out_dir, lines_dir, checkpoint_dir, every is None, every)


def start_publish_files(spark: SparkSession, source_dir: str, servers: str, reject_dir: str, checkpoint_dir: str,
                        topic: str = TOPIC, every: str | None = None) -> StreamingQuery:
    """Parse the ride CSV files that arrive in ``source_dir``, send the cleansed events to
    ``topic`` and write bad lines with their reason to ``reject_dir``. A micro-batch that is
    repeated after a stop sends its events again."""
    def send(batch: DataFrame, batch_id: int) -> None:
        parsed = ride_csv.parse_lines(ride_csv.number_file_lines(batch)).persist()
        ride_csv.rejected_lines(parsed).write.mode("overwrite").parquet(f"{reject_dir}/batch_id={batch_id}")
        topics.publish(rides.publish_records(ride_csv.valid_rides(parsed)), servers, topic)
        parsed.unpersist()

    writer = rides.read_ride_csv_stream(spark, source_dir).writeStream.foreachBatch(send).option("checkpointLocation", checkpoint_dir)
    return with_trigger(writer, every is None, every).start()


def ride_files_to_popular_places(spark: SparkSession, source_dir: str, servers: str, out_dir: str, reject_dir: str,
                                 checkpoint_dir: str, topic: str = TOPIC, every: str | None = None) -> None:
    """Publish all ride files of ``source_dir``, then write the popular places among the whole
    topic to the new folder ``out_dir`` as text lines."""
    query = start_publish_files(spark, source_dir, servers, reject_dir, checkpoint_dir, topic, every)
    if every is None:
        query.awaitTermination()
    else:
        query.processAllAvailable()
        query.stop()
    popular_place_lines(places_of_records(topics.read_topic(spark, servers, topic))).write.text(out_dir)
