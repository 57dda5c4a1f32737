from cityflow.sources import tables


def test_read_table_uses_declared_schema(spark, data_root):
    df = tables.ride_events(spark, f"{data_root}/sf0.001")
    assert [f.name for f in df.schema.fields][:3] == ["ride_id", "is_start", "start_time"]
    assert df.schema["passenger_cnt"].dataType.simpleString() == "smallint"
    arrival = tables.with_arrival(df).select("arrival.row").collect()
    assert sorted(r.row for r in arrival) == list(range(df.count()))
