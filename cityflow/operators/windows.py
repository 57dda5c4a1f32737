"""Event-time window counts per direction and cell, and the popular places report.

Windows are half-open and aligned to the epoch. A sliding window of 15 minutes that
starts every 5 minutes puts each event into three windows; a tumbling window into one.
The count is an ordinary grouped aggregate: Spark expands each row into its windows in
generated code, aggregates partially before the shuffle (so a hot cell sends at most one
row per window and task) and finishes after one exchange on the grouping key. On a
stream the same plan runs with a watermark, and each window is emitted once when the
watermark passes its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityflow.functions.geo import CITY_GRID, Grid
from cityflow.functions.render import java_float_text, tuple_line

WINDOW_SIZE = "15 minutes"
WINDOW_SLIDE = "5 minutes"
WINDOW_MS = 15 * 60 * 1000
POPULARITY_THRESHOLD = 30


def window_counts(terminals_df: DataFrame, size: str = WINDOW_SIZE,
                  slide: str | None = WINDOW_SLIDE) -> DataFrame:
    """Count terminals per ``(is_start, cell_id, window)``; windows with no rows give none.

    Rows with a null event time are dropped. ``slide=None`` gives tumbling windows.
    Returns ``is_start, cell_id, window_end_ms, count``.
    """
    window = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    counted = (terminals_df
               .where(F.col("event_time").isNotNull())
               .groupBy("is_start", "cell_id", window.alias("window"))
               .agg(F.count(F.lit(1)).alias("count")))
    return counted.select(
        "is_start", "cell_id",
        F.unix_millis(F.col("window.end")).alias("window_end_ms"),
        "count",
    )


def popular_places(counts: DataFrame, threshold: int = POPULARITY_THRESHOLD,
                   grid: Grid = CITY_GRID) -> DataFrame:
    """Windows with more than ``threshold`` terminals (strictly), reported by cell centre.

    The centre is computed after the threshold, so only reported windows pay for it.
    Returns ``lon, lat, window_end_ms, is_start, count``.
    """
    popular = counts.where(F.col("count") > threshold)
    return popular.select(
        grid.centre_lon("cell_id").alias("lon"),
        grid.centre_lat("cell_id").alias("lat"),
        "window_end_ms", "is_start", "count",
    )


def popular_periods(places: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Join the windows of a place and direction that overlap or touch into periods, each
    with its number of windows and its earliest largest count.

    Only popular windows get here, so a place has a few rows for each hour at most.
    """
    place = ["lon", "lat", "is_start"]
    in_order = Window.partitionBy(*place).orderBy("window_end_ms")
    apart = F.coalesce(F.col("window_end_ms") - F.lag("window_end_ms").over(in_order) > size_ms, F.lit(True))
    numbered = places.withColumn("apart", apart).withColumn("period", F.count_if("apart").over(in_order))
    periods = numbered.groupBy(*place, "period").agg(
        (F.min("window_end_ms") - size_ms).alias("period_start_ms"), F.max("window_end_ms").alias("period_end_ms"),
        F.count("*").alias("windows"), F.max(F.struct("count", (-F.col("window_end_ms")).alias("earlier"))).alias("peak"))
    return periods.select(*place, "period_start_ms", "period_end_ms", "windows", F.col("peak.count").alias("peak_count"),
                          (-F.col("peak.earlier")).alias("peak_end_ms"))


def popular_place_lines(places: DataFrame) -> DataFrame:
    """Render each popular place as ``(lon,lat,window_end_ms,is_start,count)``, the
    coordinates as the shortest text that reads back as the same float."""
    line = tuple_line(
        java_float_text(F.col("lon")), java_float_text(F.col("lat")),
        F.col("window_end_ms").cast("string"), F.col("is_start").cast("string"),
        F.col("count").cast("string"))
    return places.select(line.alias("line"))
