"""Ride CSV ingestion: typed ride events from raw lines, and the quarantine of bad lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.sources import ride_csv, tables


def ride_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ride events of the valid lines of the raw ride files, keyed by file and line."""
    return ride_csv.valid_rides(ride_csv.parse_lines(tables.ride_feed(spark, data_dir)))


def ride_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the raw ride files that are neither header, blank nor valid, with a reason."""
    return ride_csv.rejected_lines(ride_csv.parse_lines(tables.ride_feed(spark, data_dir)))


def read_ride_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw ride CSV files as ``file_name, line_no, line``.

    Lines are split on ``\\n`` only, so a trailing carriage return stays part of the line
    as stored and is dropped by the parser.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        "value",
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"))
    return ride_csv.number_file_lines(raw)


def ingest_ride_files(spark: SparkSession, path: str, out_dir: str, reject_dir: str) -> None:
    """Batch ingestion: parse the CSV files under ``path``; write valid events to
    ``out_dir`` and the quarantine to ``reject_dir``, both as Parquet.

    The parsed lines are persisted so the files are read once for both outputs.
    """
    parsed = ride_csv.parse_lines(read_ride_csv(spark, path)).persist()
    try:
        ride_csv.valid_rides(parsed).write.mode("overwrite").parquet(out_dir)
        ride_csv.rejected_lines(parsed).write.mode("overwrite").parquet(reject_dir)
    finally:
        parsed.unpersist()


# The same results in SQL over a table named ride_feed.
_PARSED = r"""
WITH f AS (
  SELECT file_name, line_no, line,
    list_transform(string_split(regexp_replace(line, '\r$', ''), ','),
                   lambda x: regexp_replace(x, '^[ \t]+|[ \t]+$', '', 'g')) AS f
  FROM ride_feed
), t AS (
  SELECT *,
    CASE WHEN regexp_matches(f[1], '^[+-]?[0-9]+$') THEN TRY_CAST(f[1] AS BIGINT) END AS ride_id,
    upper(f[2]) AS flag,
    CASE WHEN regexp_matches(f[3], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
         THEN timezone('UTC', TRY_STRPTIME(f[3], '%Y-%m-%d %H:%M:%S')) END AS st,
    CASE WHEN regexp_matches(f[4], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
         THEN timezone('UTC', TRY_STRPTIME(f[4], '%Y-%m-%d %H:%M:%S')) END AS et,
    CASE WHEN regexp_matches(f[5], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(f[5] AS FLOAT) END AS slon,
    CASE WHEN regexp_matches(f[6], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(f[6] AS FLOAT) END AS slat,
    CASE WHEN regexp_matches(f[7], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(f[7] AS FLOAT) END AS elon,
    CASE WHEN regexp_matches(f[8], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(f[8] AS FLOAT) END AS elat,
    CASE WHEN regexp_matches(f[9], '^[0-9]+$') THEN TRY_CAST(f[9] AS INTEGER) END AS pc,
    CASE WHEN regexp_matches(f[10], '^[+-]?[0-9]+$') THEN TRY_CAST(f[10] AS BIGINT) END AS taxi,
    CASE WHEN regexp_matches(f[11], '^[+-]?[0-9]+$') THEN TRY_CAST(f[11] AS BIGINT) END AS driver
  FROM f
), k AS (
  SELECT *,
    CASE
      WHEN line IS NULL OR regexp_matches(line, '^\s*$') THEN 'blank'
      WHEN f[1] = 'rideId' THEN 'header'
      WHEN len(f) = 11 AND ride_id IS NOT NULL AND flag IN ('START', 'END') AND st IS NOT NULL
        AND ((flag = 'START' AND f[4] = '') OR (flag = 'END' AND et IS NOT NULL))
        AND slon IS NOT NULL AND slat IS NOT NULL AND elon IS NOT NULL AND elat IS NOT NULL
        AND (f[9] = '' OR (pc IS NOT NULL AND pc <= 32767))
        AND taxi IS NOT NULL AND (f[11] = '' OR driver IS NOT NULL) THEN 'valid'
      ELSE 'invalid' END AS kind
  FROM t
)"""

RIDE_FILE_SCAN_SQL = _PARSED + """
SELECT file_name, line_no, ride_id, flag = 'START' AS is_start, st AS start_time,
  CASE WHEN flag = 'END' THEN et END AS end_time,
  slon AS start_lon, slat AS start_lat, elon AS end_lon, elat AS end_lat,
  CAST(pc AS SMALLINT) AS passenger_cnt, taxi AS taxi_id, driver AS driver_id
FROM k WHERE kind = 'valid'"""

RIDE_FEED_REJECTS_SQL = _PARSED + """
SELECT file_name, line_no, line FROM k WHERE kind = 'invalid'"""
