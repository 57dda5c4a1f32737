"""Jobs on the cleansed-rides topic: publishing, decoding, quarantine, retries, lateness
and popular places computed from the topic instead of the ride files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.operators import rides as ride_ops
from cityflow.operators import topic as ops
from cityflow.operators import windows
from cityflow.operators.routing import rows_where
from cityflow.plans.feed import ride_file_scan
from cityflow.plans.rides import ride_cleansing
from cityflow.schemas import RIDE_COLUMNS
from cityflow.session import saved
from cityflow.sources import ride_payload, tables


def cleanse_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records the cleansing job publishes: one JSON payload per kept ride event.

    Send them with :func:`cityflow.sources.topics.publish`.
    """
    return ride_payload.encode_rides(ride_cleansing(spark, data_dir))


def ride_payload_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed ride events encoded as payloads and decoded again: a lossless round trip.

    Stored end events may lack an end time; the decoder is told to accept that here so
    that every encoded row comes back.
    """
    records = cleanse_and_publish(spark, data_dir)
    parsed = ride_payload.parse_payloads(records, strict=False)
    return rows_where(parsed, F.col("valid"), RIDE_COLUMNS)


def ride_payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ride events of the valid topic records, with their topic position."""
    return ride_payload.decode_rides(tables.ride_messages(spark, data_dir))


def ride_payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records whose value does not decode into a ride event."""
    return ride_payload.rejected_records(tables.ride_messages(spark, data_dir))


def ride_message_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records without at-least-once retries: one per ride event."""
    return ops.dedupe_retries(ride_payload_decode(spark, data_dir))


def late_ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records more than 60 s behind the largest event time seen before them."""
    return ops.late_records(ride_payload_decode(spark, data_dir))


def places_of_records(records: DataFrame) -> DataFrame:
    """Popular places among the valid records of a topic, each counted every time it was sent."""
    decoded = ride_payload.decode_rides(records, ())
    return windows.popular_places(windows.window_counts(ride_ops.own_point_terminals(decoded)))


def popular_places_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular places from the topic records, retries counted each time."""
    return places_of_records(tables.ride_messages(spark, data_dir))


def ride_files_to_popular_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both topic jobs in a row, from raw ride lines to popular places. The records are
    written to the shared folder and read again, as they would be from a topic; with a
    broker, run :func:`cityflow.streaming.topic_jobs.ride_files_to_popular_places`."""
    kept = ride_ops.cleanse(ride_file_scan(spark, data_dir))
    return places_of_records(saved(ride_payload.encode_rides(kept)))


def popular_places_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular places from the topic after retries are removed."""
    deduped = ride_message_dedupe(spark, data_dir)
    counts = windows.window_counts(ride_ops.own_point_terminals(deduped))
    return windows.popular_places(counts)


# The same results in SQL over a table named ride_messages.
DECODED_SQL = r"""
WITH m AS (
  SELECT partition, "offset", "timestamp", value, TRY(decode(value)) AS txt FROM ride_messages
), j AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                 THEN CAST(txt AS JSON) END AS j
  FROM m
), t AS (
  SELECT *,
    json_type(j, '$.ride_id') AS t_id, json_type(j, '$.is_start') AS t_flag,
    json_type(j, '$.start_time') AS t_st, json_type(j, '$.end_time') AS t_et,
    json_type(j, '$.start_lon') AS t_slon, json_type(j, '$.start_lat') AS t_slat,
    json_type(j, '$.end_lon') AS t_elon, json_type(j, '$.end_lat') AS t_elat,
    json_type(j, '$.passenger_cnt') AS t_pc, json_type(j, '$.taxi_id') AS t_taxi,
    json_type(j, '$.driver_id') AS t_driver,
    j ->> '$.start_time' AS st_txt, j ->> '$.end_time' AS et_txt
  FROM j
), v AS (
  SELECT *,
    CASE WHEN regexp_matches(st_txt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})$')
         THEN TRY_CAST(st_txt AS TIMESTAMPTZ) END AS st,
    CASE WHEN regexp_matches(et_txt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})$')
         THEN TRY_CAST(et_txt AS TIMESTAMPTZ) END AS et
  FROM t
), d AS (
  SELECT *, coalesce(j IS NOT NULL
    AND t_id IN ('UBIGINT', 'BIGINT') AND t_flag = 'BOOLEAN'
    AND t_st = 'VARCHAR' AND st IS NOT NULL
    AND (t_et = 'NULL' OR (t_et = 'VARCHAR' AND et IS NOT NULL))
    AND (CAST(j ->> '$.is_start' AS BOOLEAN) OR et IS NOT NULL)
    AND t_slon IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND t_slat IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND t_elon IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND t_elat IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND (t_pc = 'NULL' OR (t_pc IN ('UBIGINT', 'BIGINT')
         AND TRY_CAST(j ->> '$.passenger_cnt' AS BIGINT) BETWEEN 0 AND 32767))
    AND t_taxi IN ('UBIGINT', 'BIGINT', 'NULL') AND t_driver IN ('UBIGINT', 'BIGINT', 'NULL'),
    false) AS valid
  FROM v
), decoded AS (
  SELECT partition, "offset", "timestamp",
    CAST(j ->> '$.ride_id' AS BIGINT) AS ride_id, CAST(j ->> '$.is_start' AS BOOLEAN) AS is_start,
    st AS start_time, CASE WHEN t_et = 'NULL' THEN NULL ELSE et END AS end_time,
    CAST(j ->> '$.start_lon' AS FLOAT) AS start_lon, CAST(j ->> '$.start_lat' AS FLOAT) AS start_lat,
    CAST(j ->> '$.end_lon' AS FLOAT) AS end_lon, CAST(j ->> '$.end_lat' AS FLOAT) AS end_lat,
    CAST(j ->> '$.passenger_cnt' AS SMALLINT) AS passenger_cnt,
    CAST(j ->> '$.taxi_id' AS BIGINT) AS taxi_id, CAST(j ->> '$.driver_id' AS BIGINT) AS driver_id
  FROM d WHERE valid
)"""

RIDE_PAYLOAD_DECODE_SQL = DECODED_SQL + "\nSELECT * FROM decoded"

RIDE_PAYLOAD_REJECTS_SQL = DECODED_SQL + """
SELECT partition, "offset", "timestamp", value FROM d WHERE NOT valid"""

RIDE_MESSAGE_DEDUPE_SQL = DECODED_SQL + """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ride_id, is_start
                               ORDER BY "timestamp", partition, "offset") AS rn
  FROM decoded) r WHERE rn = 1"""

LATE_RIDE_MESSAGES_SQL = DECODED_SQL + """
SELECT partition, "offset", ride_id, is_start, event_time, max_before,
       (epoch_us(max_before) - epoch_us(event_time)) // 1000 AS delay_ms
FROM (
  SELECT *, max(event_time) OVER (ORDER BY "timestamp", partition, "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM (SELECT *, CASE WHEN is_start THEN start_time ELSE end_time END AS event_time FROM decoded) e
) x
WHERE event_time < max_before - INTERVAL 60 SECOND"""

_TOPIC_POPULAR = """
, terminals AS (
  SELECT is_start,
    CAST(least(floor((CAST(px AS DOUBLE) + 74.25) * 1024), 639)
       + 640 * least(floor((41 - CAST(py AS DOUBLE)) * 1024), 511) AS INTEGER) AS cell_id,
    event_time
  FROM (SELECT is_start, CASE WHEN is_start THEN start_lon ELSE end_lon END AS px,
               CASE WHEN is_start THEN start_lat ELSE end_lat END AS py,
               CASE WHEN is_start THEN start_time ELSE end_time END AS event_time
        FROM {source}) p
  WHERE CAST(px AS DOUBLE) BETWEEN -74.25 AND -73.625 AND CAST(py AS DOUBLE) BETWEEN 40.5 AND 41.0
    AND event_time IS NOT NULL
), counts AS (
  SELECT is_start, cell_id, (epoch_us(event_time) // 300000000 + k) * 300000 AS window_end_ms,
         count(*) AS count
  FROM terminals CROSS JOIN range(1, 4) AS r(k)
  GROUP BY is_start, cell_id, window_end_ms
)
SELECT CAST(-74.25 + (cell_id % 640 + 0.5) / 1024 AS FLOAT) AS lon,
       CAST(41 - (cell_id // 640 + 0.5) / 1024 AS FLOAT) AS lat,
       window_end_ms, is_start, count
FROM counts WHERE count > 30"""

POPULAR_PLACES_FROM_TOPIC_SQL = DECODED_SQL + _TOPIC_POPULAR.format(source="decoded")

POPULAR_PLACES_EXACTLY_ONCE_SQL = DECODED_SQL + """
, deduped AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id, is_start
                                 ORDER BY "timestamp", partition, "offset") AS rn
    FROM decoded) r WHERE rn = 1
)""" + _TOPIC_POPULAR.format(source="deduped")
