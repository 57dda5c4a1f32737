"""Ride jobs: cleansing, grid cells, terminals, window counts and popular places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.operators import areas, windows
from cityflow.operators import rides as ops
from cityflow.operators.topic import late_events
from cityflow.sources import tables


def ride_cleansing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride events whose start and end points both lie in the city region, unchanged."""
    return ops.cleanse(tables.ride_events(spark, data_dir))


def region_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every ride event, whether its start point and end point are in the region."""
    return ops.region_flags(tables.ride_events(spark, data_dir))


def ride_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every ride event, the grid cells of its start and end points."""
    return ops.ride_cells(tables.ride_events(spark, data_dir))


def ride_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed ride events reduced to direction, terminal cell and event time."""
    return ops.terminals(ride_cleansing(spark, data_dir))


def cell_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre point of every cell where a cleansed ride event starts or ends."""
    return ops.cell_centres(ride_terminals(spark, data_dir))


def terminal_counts_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cleansed starts and ends per cell over the whole input."""
    return ops.terminal_counts(ride_terminals(spark, data_dir))


def sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminals per direction and cell in every sliding 15-minute window (5-minute slide)."""
    return windows.window_counts(ride_terminals(spark, data_dir))


def tumbling_place_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminals per direction and cell in consecutive 15-minute windows."""
    return windows.window_counts(ride_terminals(spark, data_dir), slide=None)


def popular_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells with more than 30 starts, or more than 30 ends, in a sliding 15-minute window.

    Plan: Parquet scan with the region bounds pushed down and only the seven used
    columns read -> filter and projection to (is_start, cell, event time) -> window
    expansion -> partial count -> one exchange on (is_start, cell, window) -> final
    count -> threshold -> cell centres. The hot airport cell is pre-aggregated in every
    task before the exchange.
    """
    return windows.popular_places(sliding_counts(spark, data_dir))


def popular_place_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular places as the job prints its tuples: ``(lon,lat,window_end_ms,is_start,count)``."""
    return windows.popular_place_lines(popular_places(spark, data_dir))


def busy_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas of neighbouring cells that are busy together in a sliding 15-minute window, even where
    no single cell is popular."""
    return areas.busy_areas(sliding_counts(spark, data_dir))


def popular_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous periods in which a place is popular, with the peak of each."""
    return windows.popular_periods(popular_places(spark, data_dir))


def late_ride_events(spark: SparkSession, data_dir: str, delay_seconds: int = 60,
                     block_rows: int = 1 << 20) -> DataFrame:
    """Ride events stored more than 60 s behind the largest event time stored before them:
    the events that a 60-second watermark may drop when the table is read as a stream in
    stored order. Events without an event time are left out."""
    events = tables.with_arrival(tables.ride_events(spark, data_dir)).select(
        "ride_id", "is_start", ops.event_time().alias("event_time"), "arrival")
    events = events.where(F.col("event_time").isNotNull()).withColumn(
        "_blk", F.struct(F.col("arrival.file"), F.floor(F.col("arrival.row") / block_rows).alias("b")))
    late = late_events(events, ["arrival"], delay_seconds, keep=("ride_id", "is_start", "arrival"))
    return late.select("ride_id", "is_start", F.col("arrival.file").alias("file"),
                       F.col("arrival.row").alias("row_index"), "event_time", "max_before", "delay_ms")


def ride_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ride's start and end time, duration and start and end cells."""
    return ops.ride_durations(tables.with_arrival(tables.ride_events(spark, data_dir)))


def busiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest cells per hour for starts and for ends, over cleansed rides."""
    return ops.busiest_cells(ride_terminals(spark, data_dir))


def write_ride_cleansing(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the cleansed ride events, in the input schema, to ``out_dir`` as Parquet."""
    ride_cleansing(spark, data_dir).write.mode("overwrite").parquet(out_dir)


def write_popular_places(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    popular_places(spark, data_dir).write.mode("overwrite").parquet(out_dir)


def write_popular_place_lines(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    popular_place_lines(spark, data_dir).write.mode("overwrite").text(out_dir)


# The same results in SQL over a table named ride_events.
CLEANSED_SQL = """
  SELECT * FROM ride_events
  WHERE CAST(start_lon AS DOUBLE) BETWEEN -74.25 AND -73.625
    AND CAST(start_lat AS DOUBLE) BETWEEN 40.5 AND 41.0
    AND CAST(end_lon AS DOUBLE) BETWEEN -74.25 AND -73.625
    AND CAST(end_lat AS DOUBLE) BETWEEN 40.5 AND 41.0"""

CELL_SQL = """CAST(least(floor((CAST({lon} AS DOUBLE) + 74.25) * 1024), 639)
       + 640 * least(floor((41 - CAST({lat} AS DOUBLE)) * 1024), 511) AS INTEGER)"""

_INSIDE = """(coalesce(CAST({lon} AS DOUBLE) BETWEEN -74.25 AND -73.625, false)
       AND coalesce(CAST({lat} AS DOUBLE) BETWEEN 40.5 AND 41.0, false))"""

_TERMINALS = f"""
  SELECT ride_id, is_start,
    {CELL_SQL.format(lon="CASE WHEN is_start THEN start_lon ELSE end_lon END",
                  lat="CASE WHEN is_start THEN start_lat ELSE end_lat END")} AS cell_id,
    CASE WHEN is_start THEN start_time ELSE end_time END AS event_time
  FROM ({CLEANSED_SQL}) c"""

RIDE_CLEANSING_SQL = CLEANSED_SQL

REGION_FLAGS_SQL = f"""
SELECT ride_id, is_start,
  {_INSIDE.format(lon="start_lon", lat="start_lat")} AS start_in_region,
  {_INSIDE.format(lon="end_lon", lat="end_lat")} AS end_in_region
FROM ride_events"""

RIDE_CELLS_SQL = f"""
SELECT ride_id, is_start,
  CASE WHEN {_INSIDE.format(lon="start_lon", lat="start_lat")}
       THEN {CELL_SQL.format(lon="start_lon", lat="start_lat")} END AS start_cell,
  CASE WHEN {_INSIDE.format(lon="end_lon", lat="end_lat")}
       THEN {CELL_SQL.format(lon="end_lon", lat="end_lat")} END AS end_cell
FROM ride_events"""

RIDE_TERMINALS_SQL = _TERMINALS

CELL_CENTRES_SQL = f"""
SELECT cell_id,
  CAST(-74.25 + (cell_id % 640 + 0.5) / 1024 AS FLOAT) AS centre_lon,
  CAST(41 - (cell_id // 640 + 0.5) / 1024 AS FLOAT) AS centre_lat
FROM (SELECT DISTINCT cell_id FROM ({_TERMINALS}) t) d"""

TERMINAL_COUNTS_PER_CELL_SQL = f"""
SELECT is_start, cell_id, count(*) AS count FROM ({_TERMINALS}) t GROUP BY is_start, cell_id"""

SLIDING_COUNTS_SQL = f"""
SELECT is_start, cell_id, (epoch_us(event_time) // 300000000 + k) * 300000 AS window_end_ms,
       count(*) AS count
FROM ({_TERMINALS}) t CROSS JOIN range(1, 4) AS r(k)
WHERE event_time IS NOT NULL
GROUP BY is_start, cell_id, window_end_ms"""

TUMBLING_PLACE_COUNTS_SQL = f"""
SELECT is_start, cell_id, (epoch_us(event_time) // 900000000 + 1) * 900000 AS window_end_ms,
       count(*) AS count
FROM ({_TERMINALS}) t
WHERE event_time IS NOT NULL
GROUP BY is_start, cell_id, window_end_ms"""

_POPULAR_FROM = """
SELECT CAST(-74.25 + (cell_id % 640 + 0.5) / 1024 AS FLOAT) AS lon,
       CAST(41 - (cell_id // 640 + 0.5) / 1024 AS FLOAT) AS lat,
       window_end_ms, is_start, count
FROM ({counts}) w WHERE count > 30"""

POPULAR_PLACES_SQL = _POPULAR_FROM.format(counts=SLIDING_COUNTS_SQL)

POPULAR_PERIODS_SQL = f"""
WITH marked AS (
  SELECT *, coalesce(window_end_ms - lag(window_end_ms) OVER w > 900000, true) AS apart
  FROM ({POPULAR_PLACES_SQL}) p WINDOW w AS (PARTITION BY lon, lat, is_start ORDER BY window_end_ms)
), numbered AS (
  SELECT *, count(*) FILTER (apart) OVER (PARTITION BY lon, lat, is_start ORDER BY window_end_ms) AS period FROM marked
)
SELECT lon, lat, is_start, min(window_end_ms) - 900000 AS period_start_ms, max(window_end_ms) AS period_end_ms,
       count(*) AS windows, max(count) AS peak_count,
       first(window_end_ms ORDER BY count DESC, window_end_ms) AS peak_end_ms
FROM numbered GROUP BY lon, lat, is_start, period"""

BUSIEST_CELLS_SQL = f"""
SELECT hour, is_start, rank, cell_id, count FROM (
  SELECT hour, is_start, cell_id, count,
         row_number() OVER (PARTITION BY is_start, hour ORDER BY count DESC, cell_id) AS rank
  FROM (SELECT date_trunc('hour', event_time) AS hour, is_start, cell_id, count(*) AS count
        FROM ({_TERMINALS}) t WHERE event_time IS NOT NULL GROUP BY ALL) c
) r WHERE rank <= 5"""
