"""Fixed schemas of the tables and records the jobs read and write."""

from pyspark.sql import types as T

RIDE_EVENT = T.StructType([
    T.StructField("ride_id", T.LongType()),
    T.StructField("is_start", T.BooleanType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("start_lon", T.FloatType()),
    T.StructField("start_lat", T.FloatType()),
    T.StructField("end_lon", T.FloatType()),
    T.StructField("end_lat", T.FloatType()),
    T.StructField("passenger_cnt", T.ShortType()),
    T.StructField("taxi_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
])
RIDE_COLUMNS = [f.name for f in RIDE_EVENT.fields]

RIDE_FEED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

TEXT_LINE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("text", T.StringType()),
])

SCORE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("value", T.FloatType()),
    T.StructField("submitted_at", T.TimestampType()),
])

# Output of the score averages: every score, then its user's running mean.
SCORE_AVERAGE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("is_overall", T.BooleanType()),
])

# Output of window counts once cells are turned into their centre points.
POPULAR_PLACE = T.StructType([
    T.StructField("lon", T.FloatType()),
    T.StructField("lat", T.FloatType()),
    T.StructField("window_end_ms", T.LongType()),
    T.StructField("is_start", T.BooleanType()),
    T.StructField("count", T.LongType()),
])

# Table name -> schema, for reading the raw tables with no inference.
TABLES = {
    "ride_events": RIDE_EVENT,
    "ride_feed": RIDE_FEED,
    "ride_messages": TOPIC_RECORD,
    "text_lines": TEXT_LINE,
    "scores": SCORE,
}
