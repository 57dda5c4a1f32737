from datetime import datetime, timedelta, timezone

from cityflow.operators import rides, windows
from cityflow.schemas import RIDE_EVENT

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
IN = (-74.0, 40.75)


def ride(i, is_start, minute, start=IN, end=IN, end_time=True):
    t = T0 + timedelta(minutes=minute)
    return (i, is_start, t, None if is_start or not end_time else t, start[0], start[1], end[0], end[1], 1, 7, None)


def _popular(spark, events):
    df = spark.createDataFrame(events, RIDE_EVENT)
    counts = windows.window_counts(rides.terminals(rides.cleanse(df)))
    return sorted((r.window_end_ms, r["count"]) for r in windows.popular_places(counts).collect())


def _ms(minute):
    return int((T0 + timedelta(minutes=minute)).timestamp() * 1000)


def test_threshold_is_strict(spark):
    assert _popular(spark, [ride(i, True, 7) for i in range(31)]) == [(_ms(10), 31), (_ms(15), 31), (_ms(20), 31)]
    assert _popular(spark, [ride(i, True, 7) for i in range(30)]) == []


def test_windows_are_half_open(spark):
    got = _popular(spark, [ride(i, True, 10) for i in range(31)])
    assert got == [(_ms(15), 31), (_ms(20), 31), (_ms(25), 31)]


def test_starts_and_ends_count_apart(spark):
    events = [ride(i, True, 7) for i in range(16)] + [ride(i, False, 7) for i in range(16)]
    assert _popular(spark, events) == []


def test_window_overlap(spark):
    events = [ride(i, True, 2) for i in range(16)] + [ride(100 + i, True, 12) for i in range(15)]
    assert _popular(spark, events) == [(_ms(15), 31)]


def test_cleansing_needs_both_points(spark):
    far = (0.0, 0.0)
    events = [ride(1, True, 1, end=far), ride(2, True, 1), ride(3, False, 1, start=(float("nan"), 40.7)),
              ride(4, False, 1, start=(None, 40.7)), ride(2, True, 1)]
    kept = rides.cleanse(spark.createDataFrame(events, RIDE_EVENT)).collect()
    assert sorted(r.ride_id for r in kept) == [2, 2]
    assert rides.cleanse(rides.cleanse(spark.createDataFrame(events, RIDE_EVENT))).count() == 2


def test_terminals_and_null_event_time(spark):
    events = [ride(1, True, 1), ride(1, False, 5, end=(-74.25, 41.0)), ride(2, False, 5, end_time=False)]
    df = spark.createDataFrame(events, RIDE_EVENT)
    t = sorted(rides.terminals(rides.cleanse(df)).collect(), key=lambda r: (r.ride_id, not r.is_start))
    assert [(r.ride_id, r.is_start, r.cell_id) for r in t] == [(1, True, 164096), (1, False, 0), (2, False, 164096)]
    assert t[2].event_time is None
    counts = windows.window_counts(rides.terminals(rides.cleanse(df)))
    assert sum(r["count"] for r in counts.collect()) == 3 * 2
    per_cell = rides.terminal_counts(rides.terminals(rides.cleanse(df)))
    assert sum(r["count"] for r in per_cell.collect()) == 3


def test_tumbling_counts(spark):
    df = spark.createDataFrame([ride(i, True, m) for i, m in enumerate([0, 14, 15, 29, 30])], RIDE_EVENT)
    got = sorted((r.window_end_ms, r["count"]) for r in
                 windows.window_counts(rides.terminals(df), slide=None).collect())
    assert got == [(_ms(15), 2), (_ms(30), 2), (_ms(45), 1)]


def test_popular_place_lines(spark):
    places = spark.createDataFrame([(-73.99951171875, 40.74951171875, 1709512200000, True, 31)],
                                   "lon float, lat float, window_end_ms long, is_start boolean, count long")
    assert windows.popular_place_lines(places).first().line == "(-73.99951,40.74951,1709512200000,true,31)"


def test_region_flags_and_cells(spark):
    df = spark.createDataFrame([ride(1, True, 1, end=(40.75, -74.0))], RIDE_EVENT)
    f = rides.region_flags(df).first()
    c = rides.ride_cells(df).first()
    assert (f.start_in_region, f.end_in_region) == (True, False)
    assert (c.start_cell, c.end_cell) == (164096, None)
