"""Late events in stored order, ride durations and busiest cells, against direct
computations in pandas over the same table."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from cityflow.plans import rides


@pytest.fixture(scope="module")
def table(data_root):
    folder = f"{data_root}/sf0.01"
    df = pq.read_table(f"{folder}/ride_events.parquet").to_pandas()
    df["row_index"] = np.arange(len(df))
    df["event_time"] = df["start_time"].where(df["is_start"], df["end_time"])
    return folder, df


def test_late_ride_events_brute_force(spark, table):
    folder, df = table
    want, best = set(), None
    for r in df.itertuples():
        et = r.event_time
        if pd.isna(et):
            continue
        if best is not None and et < best - timedelta(seconds=60):
            want.add((r.row_index, (best - et) // timedelta(milliseconds=1)))
        best = et if best is None else max(best, et)
    got = {(r.row_index, r.delay_ms) for r in rides.late_ride_events(spark, folder, block_rows=1000).collect()}
    assert got == want and len(want) > 10


def test_ride_durations_brute_force(spark, table):
    folder, df = table
    starts = df[df.is_start].drop_duplicates("ride_id").set_index("ride_id")
    ends = df[~df.is_start].sort_values("row_index").drop_duplicates("ride_id", keep="last").set_index("ride_id")
    both = starts.join(ends, lsuffix="_s", rsuffix="_e", how="inner")
    both = both[both.start_time_s.notna() & both.end_time_e.notna()]
    want = {rid: (r.end_time_e - r.start_time_s).total_seconds() for rid, r in both.iterrows()}
    got = {r.ride_id: r.duration_s for r in rides.ride_durations(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)
    assert any(v < 0 for v in got.values())
