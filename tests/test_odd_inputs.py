"""Malformed payloads, ride files of the same name, and rides sent in several versions."""

import json
import os
from datetime import datetime

import pytest

from cityflow.operators.rides import ride_durations
from cityflow.plans.feed import read_ride_csv

# A made-up ride event.
RIDE = {"ride_id": 1, "is_start": True, "start_time": "2024-01-01T00:01:00Z", "end_time": None, "start_lon": -74.0, "start_lat": 40.7,
        "end_lon": -74.0, "end_lat": 40.7, "passenger_cnt": 1, "taxi_id": 2, "driver_id": None}
TEXT = json.dumps(RIDE)


def test_files_of_the_same_name_are_numbered_apart(spark, scratch):
    for folder, count in (("a", 3), ("b", 2)):
        os.makedirs(f"{scratch}/csv/{folder}")
        with open(f"{scratch}/csv/{folder}/rides.csv", "w") as f:
            f.write("".join(f"{folder}{i}\n" for i in range(1, count + 1)))
    got = read_ride_csv(spark, f"{scratch}/csv/*").collect()
    assert sorted((r["file_name"], r["line_no"], r["line"]) for r in got) == sorted(
        ("rides.csv", i, f"{folder}{i}") for folder, count in (("a", 3), ("b", 2)) for i in range(1, count + 1))


def test_time_and_point_of_a_ride_come_from_one_version(spark):
    at = lambda minute: datetime(2024, 1, 1, 0, minute)
    west, east = (-74.2, 40.7), (-73.7, 40.7)
    rows = [(1, True, 1, at(5), None, *east, *east), (1, True, 2, at(9), None, *west, *east),
            (1, False, 3, at(5), at(20), *east, *west), (1, False, 4, at(5), None, *east, *east)]
    events = spark.createDataFrame(rows, "ride_id long, is_start boolean, arrival long, start_time timestamp, end_time timestamp, "
                                         "start_lon float, start_lat float, end_lon float, end_lat float")
    ride = ride_durations(events).first()
    assert ride["duration_s"] == 11 * 60 and ride["start_cell"] == ride["end_cell"]
