import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cityflow.functions.geo import CITY_GRID


def _cells(spark, points):
    df = spark.createDataFrame(points, "lon float, lat float")
    return df.select(
        CITY_GRID.contains("lon", "lat").alias("inside"),
        CITY_GRID.cell_id("lon", "lat").alias("cell")).collect()


def test_region_and_cell_examples(spark):
    rows = _cells(spark, [(-74.0, 40.75), (-74.25, 41.0), (-73.625, 40.5), (0.0, 0.0),
                          (None, 40.75), (float("nan"), 40.75), (40.75, -74.0)])
    assert [(r.inside, r.cell) for r in rows] == [
        (True, 164096), (True, 0), (True, 327679), (False, None),
        (False, None), (False, None), (False, None)]


def test_centre_of_cell(spark):
    row = spark.createDataFrame([(164096,)], "c int").select(
        CITY_GRID.centre_lon("c").alias("lon"), CITY_GRID.centre_lat("c").alias("lat")).first()
    assert row.lon == -73.99951171875 and row.lat == 40.74951171875


@settings(max_examples=1, deadline=None)
@given(st.lists(st.integers(0, 327679), min_size=50, max_size=50))
def test_centre_maps_back_to_its_cell(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "c int")
    back = df.select("c", CITY_GRID.cell_id(CITY_GRID.centre_lon("c"), CITY_GRID.centre_lat("c")).alias("b"))
    assert all(r.c == r.b for r in back.collect())


def test_all_cells_round_trip(spark):
    cells = spark.range(327680).select(F.col("id").cast("int").alias("c"))
    back = cells.select("c", CITY_GRID.cell_id(CITY_GRID.centre_lon("c"), CITY_GRID.centre_lat("c")).alias("b"))
    assert back.where(F.col("b") != F.col("c")).count() == 0
    assert not math.isnan(CITY_GRID.dx)
