from datetime import datetime, timezone
from cityflow.sources import ride_csv

T = datetime(2024, 3, 4, 0, 1, 8, 252720, tzinfo=timezone.utc)


def test_csv_lines(spark):
    # Made-up raw lines covering header, blanks and each kind of bad field.
    lines = [
        "rideId,isStart,startTime,endTime,startLon,startLat,endLon,endLat,passengerCnt,taxiId,driverId",
        "1,START,2024-03-04 00:27:31,,-73.999146,40.785381,-74.022102,40.736977,1,2013003650,2013114325",
        " 2 ,end,2024-03-04 00:27:31, 2024-03-04 00:49:24 ,-73.9,40.7, -74.0 ,40.73,,7,\r",
        "   ", "",
        "3,MAYBE,2024-03-04 00:27:31,,-73.9,40.7,-74.0,40.7,1,7,8",
        "4,START,2024-03-04T00:27:31,,-73.9,40.7,-74.0,40.7,1,7,8",
        "5,START,2024-03-04 00:27:31,,nan,40.7,-74.0,40.7,1,7,8",
        "6,START,2024-03-04 00:27:31,,-73.9,n/a,-74.0,40.7,1,7,8",
        "7,START,2024-03-04 00:27:31,,-73.9,40.7,-74.0,40.7,1,7,8,",
        "8,END,2024-03-04 00:27:31,,-73.9,40.7,-74.0,40.7,1,7,8",
        "9,START,2024-02-30 00:27:31,,-73.9,40.7,-74.0,40.7,1,7,8",
        "10,START,2024-03-04 00:27:31,,-73.9,40.7,-74.0,40.7,40000,7,8",
        "11,START,2024-03-04 00:27:31,,-73.9,40.7,-74.0,40.7,1,7,8\r\r",
        "12\r,START,2024-03-04 00:27:31,,-73.9,40.7,-74.0,40.7,1,7,8",
    ]
    df = spark.createDataFrame([("f.csv", i + 1, s) for i, s in enumerate(lines)], "file_name string, line_no long, line string")
    parsed = ride_csv.parse_lines(df)
    valid = sorted(ride_csv.valid_rides(parsed).collect(), key=lambda r: r.line_no)
    rejects = sorted(ride_csv.rejected_lines(parsed).collect(), key=lambda r: r.line_no)
    assert [r.ride_id for r in valid] == [1, 2]
    assert valid[1].is_start is False and valid[1].passenger_cnt is None and valid[1].driver_id is None
    assert valid[1].end_time == datetime(2024, 3, 4, 0, 49, 24, tzinfo=timezone.utc).replace(tzinfo=None)
    assert [r.line_no for r in rejects] == list(range(6, 16))
    assert all(r.reason for r in rejects) and rejects[0].line == lines[5]


def test_csv_files_are_numbered_across_splits(spark, scratch):
    path = f"{scratch}/rides-2024-03-04-s000.csv"
    body = [f"{i},START,2024-03-04 00:00:00,,-73.9,40.7,-74.0,40.7,1,7,8" for i in range(1, 3001)]
    with open(path, "w") as f:
        f.write("\n".join(["rideId,isStart"] + body) + "\n")
    from cityflow.plans.feed import read_ride_csv
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        lines = read_ride_csv(spark, scratch).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_no = {r.line_no: r.line for r in lines}
    assert len(lines) == 3001 and sorted(by_no) == list(range(1, 3002))
    assert by_no[2].startswith("1,") and by_no[3001].startswith("3000,")
