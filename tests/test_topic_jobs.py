"""The topic jobs with a stand-in for the broker: which options reach Spark."""

from unittest.mock import MagicMock

import pytest

from cityflow.operators.windows import popular_place_lines
from cityflow.plans.topic import ride_files_to_popular_places
from cityflow.sources import topics
from cityflow.streaming import __main__ as command
from cityflow.streaming import topic_jobs


def _options(start):
    """The options set along a chain of ``option`` calls that begins with ``start``."""
    found, step = {}, start
    while step.option.called:
        found[step.option.call_args[0][0]] = step.option.call_args[0][1]
        step = step.option.return_value
    return found


def test_reader_and_writer_options():
    for read, reader in ((topics.read_topic, "read"), (topics.stream_topic, "readStream")):
        session = MagicMock()
        read(session, "host:1", "rides")
        start = getattr(session, reader).format
        assert start.call_args[0] == ("kafka",)
        assert _options(start.return_value) == {"kafka.bootstrap.servers": "host:1", "subscribe": "rides", "startingOffsets": "earliest"}
    records = MagicMock()
    topics.publish(records, "host:1", "rides")
    assert _options(records.select.return_value.write.format.return_value) == {"kafka.bootstrap.servers": "host:1", "topic": "rides"}


def test_publish_sends_cleansed_rides(spark, data_root, monkeypatch, scratch):
    spark.read.parquet(f"{data_root}/sf0.001/ride_events.parquet").write.parquet(f"{scratch}/rides")
    sent = {}

    def to_files(records, servers, checkpoint, topic):
        sent.update(servers=servers, topic=topic)
        return records.writeStream.format("parquet").option("path", f"{scratch}/sent").option("checkpointLocation", checkpoint)

    monkeypatch.setattr(topics, "publish_stream", to_files)
    topic_jobs.start_publish(spark, f"{scratch}/rides", "host:1", f"{scratch}/check", "rides").awaitTermination()
    assert sent == {"servers": "host:1", "topic": "rides"}
    assert spark.read.parquet(f"{scratch}/sent").count() > 0


@pytest.mark.parametrize("every", [[], ["--every", "1 second"]])
def test_ride_files_through_the_topic_to_places(spark, data_root, monkeypatch, scratch, every):
    lines = spark.read.parquet(f"{data_root}/sf0.01/ride_feed.parquet")
    lines.repartition(3, "file_name").sortWithinPartitions("file_name", "line_no").select("line").write.text(f"{scratch}/csv")
    monkeypatch.setattr(topics, "publish", lambda records, servers, topic: records.select("value").write.mode("append").parquet(f"{scratch}/topic"))
    monkeypatch.setattr(topics, "read_topic", lambda session, servers, topic: session.read.parquet(f"{scratch}/topic"))
    monkeypatch.setattr(command, "build_session", lambda name: spark)
    command.main(["files-to-places", f"{scratch}/csv", "host:1", f"{scratch}/out", f"{scratch}/rejects", f"{scratch}/check", *every])
    want = popular_place_lines(ride_files_to_popular_places(spark, f"{data_root}/sf0.01")).collect()
    got = spark.read.text(f"{scratch}/out").collect()
    assert sorted(r[0] for r in got) == sorted(r[0] for r in want)
    assert spark.read.parquet(f"{scratch}/rejects").count() > 0
