"""Ride cleansing and the reduction of ride events to terminals.

A ride event is kept only when **both** its start and end points lie in the city region,
for start and end events alike. Its terminal is its start point for a start event and
its end point otherwise, binned into a grid cell; its event time is the start time of a
start event and the end time of an end event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cityflow.functions.geo import CITY_GRID, Grid


def both_in_region(grid: Grid = CITY_GRID) -> Column:
    """Filter predicate: both points in the region (null counts as outside)."""
    return (grid.inside("start_lon", "start_lat")
            & grid.inside("end_lon", "end_lat"))


def cleanse(rides: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Keep ride events whose start and end points are both in the region; rows pass
    unchanged. The bounds reach the Parquet scan as pushed filters."""
    return rides.where(both_in_region(grid))


def region_flags(rides: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Per ride event: whether its start point and its end point are in the region."""
    return rides.select(
        "ride_id", "is_start",
        grid.contains("start_lon", "start_lat").alias("start_in_region"),
        grid.contains("end_lon", "end_lat").alias("end_in_region"),
    )


def ride_cells(rides: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Per ride event: the grid cells of its start and end points (null outside)."""
    return rides.select(
        "ride_id", "is_start",
        grid.cell_id("start_lon", "start_lat").alias("start_cell"),
        grid.cell_id("end_lon", "end_lat").alias("end_cell"),
    )


def terminal_lon() -> Column:
    return F.when(F.col("is_start"), F.col("start_lon")).otherwise(F.col("end_lon"))


def terminal_lat() -> Column:
    return F.when(F.col("is_start"), F.col("start_lat")).otherwise(F.col("end_lat"))


def event_time() -> Column:
    return F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))


def terminals(cleansed: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Reduce cleansed ride events to ``ride_id, is_start, cell_id, event_time``."""
    return cleansed.select(
        "ride_id", "is_start",
        grid.cell_id(terminal_lon(), terminal_lat()).alias("cell_id"),
        event_time().alias("event_time"),
    )


def own_point_terminals(rides: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Terminals of events whose own point (start point of a start event, else end point)
    is in the region, whatever the other point. This is the rule for events read back
    from the topic, which are not cleansed a second time."""
    kept = rides.where(grid.inside(terminal_lon(), terminal_lat()))
    return terminals(kept, grid)


def cell_centres(terminals_df: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Centre point of every distinct cell among the terminals.

    The distinct runs as a partial aggregate before the shuffle, so each task sends at
    most one row per cell whatever the skew, and the centres are computed only once per
    cell, after the aggregate.
    """
    cells = terminals_df.select("cell_id").where(F.col("cell_id").isNotNull()).distinct()
    return cells.select(
        "cell_id",
        grid.centre_lon("cell_id").alias("centre_lon"),
        grid.centre_lat("cell_id").alias("centre_lat"),
    )


def terminal_counts(terminals_df: DataFrame) -> DataFrame:
    """Number of terminals per direction and cell over the whole input."""
    return terminals_df.groupBy("is_start", "cell_id").agg(F.count(F.lit(1)).alias("count"))


def ride_durations(events: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """One row per ride with both a start and an end event: start and end time, duration
    in seconds (negative when the ride ends before it starts) and the cells of its start
    and end points.

    Exact copies collapse into one event. When an event was sent again with corrected
    values, the version that arrived last (largest ``arrival``) among those with a time is
    used, with its time and its point. A ride
    has a handful of events, so the grouping by ride id is one evenly spread shuffle,
    combined partially in each task.
    """
    start = F.struct("arrival", "start_time", "start_lon", "start_lat")
    end = F.struct("arrival", "end_time", "end_lon", "end_lat")
    per_ride = events.groupBy("ride_id").agg(
        F.max(F.when(F.col("is_start") & F.col("start_time").isNotNull(), start)).alias("_start"),
        F.max(F.when(~F.col("is_start") & F.col("end_time").isNotNull(), end)).alias("_end"),
    ).withColumn("start_time", F.col("_start.start_time"))
    paired = per_ride.where(F.col("start_time").isNotNull() & F.col("_end.end_time").isNotNull())
    seconds = (F.unix_micros(F.col("_end.end_time")) - F.unix_micros(F.col("start_time"))) / 1_000_000
    return paired.select(
        "ride_id", "start_time", F.col("_end.end_time").alias("end_time"),
        seconds.alias("duration_s"),
        grid.cell_id(F.col("_start.start_lon"), F.col("_start.start_lat")).alias("start_cell"),
        grid.cell_id(F.col("_end.end_lon"), F.col("_end.end_lat")).alias("end_cell"),
    )


def busiest_cells(terminals_df: DataFrame, top: int = 5) -> DataFrame:
    """For each hour and direction, the ``top`` cells with the most terminals (ties broken
    by the lower cell id), with their rank and count.

    Counts are a partial aggregate per (direction, cell, hour); the ranking window then
    sees at most one row per cell of an hour, whatever the skew of the raw events.
    """
    hour = F.date_trunc("hour", F.col("event_time"))
    counts = (terminals_df.where(F.col("event_time").isNotNull())
              .groupBy("is_start", hour.alias("hour"), "cell_id")
              .agg(F.count(F.lit(1)).alias("count")))
    rank = F.row_number().over(
        Window.partitionBy("is_start", "hour").orderBy(F.col("count").desc(), F.col("cell_id")))
    ranked = counts.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("hour", "is_start", "rank", "cell_id", "count")
