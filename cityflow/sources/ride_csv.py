"""Parse raw ride CSV lines into typed ride events, with a quarantine for bad lines.

A file starts with a header whose first field is ``rideId``. Each data line holds
exactly eleven comma-separated fields::

    rideId,isStart,startTime,endTime,startLon,startLat,endLon,endLat,passengerCnt,taxiId,driverId

One trailing carriage return and the blanks around each field are dropped. The flag is
``START`` or ``END`` in any case; times are ``yyyy-MM-dd HH:mm:ss`` in UTC, the end time
empty on start lines and required on end lines; coordinates are decimal numbers read as
the nearest float (``nan`` and ``n/a`` are invalid); the passenger count is 0 to 32767 or
empty; the taxi id is required and the driver id may be empty.

Parsing is a chain of Column expressions, so it runs in generated code on each line with
no Python and no shuffle. Each line is checked once and routed to exactly one of the
valid rows or the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cityflow.operators.routing import rows_where
from cityflow.schemas import RIDE_COLUMNS

N_FIELDS = 11
# Patterns end in \z: a dollar sign would also match before a final line break.
HEADER_FIRST_FIELD = "rideId"
INTEGER = r"^[+-]?[0-9]+\z"
UNSIGNED = r"^[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _field(i: int) -> Column:
    # get() is null past the end of the array, also under ANSI mode.
    return F.get(F.col("_f"), i)


def _utc_time(text: Column) -> Column:
    # The explicit zone makes the result independent of the session time zone;
    # try_to_timestamp gives null for impossible dates such as 2024-02-30.
    return F.when(text.rlike(DATETIME),
                  F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))


def _checked(text: Column, pattern: str, type_: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(type_))


_TYPED = ["ride_id", "is_start", "start_time", "end_time", "start_lon", "start_lat",
          "end_lon", "end_lat", "passenger_cnt", "taxi_id", "driver_id"]


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Classify and parse every line.

    Adds ``kind`` (``header``, ``blank``, ``valid`` or ``invalid``), ``reason`` (why an
    invalid line failed) and the eleven typed ride columns, which are filled for valid
    lines only. Other input columns are kept.

    The work is staged in projections -- split and trim, then convert each field once,
    then check the converted values -- so that every field is parsed a single time and
    each generated expression stays small.
    """
    raw = F.col(line_col)
    text = F.regexp_replace(raw, r"\r\z", "")
    fields = F.transform(F.split(text, ",", -1),
                         lambda f: F.regexp_replace(f, r"^[ \t]+|[ \t]+\z", ""))
    split = lines.select("*", fields.alias("_f"))

    flag = F.upper(_field(1))
    converted = split.select(
        "*",
        F.size("_f").alias("_n"),
        _checked(_field(0), INTEGER, "bigint").alias("_ride_id"),
        flag.alias("_flag"),
        _utc_time(_field(2)).alias("_start_time"),
        (_field(3) == F.lit("")).alias("_no_end"),
        _utc_time(_field(3)).alias("_end_time"),
        *[_checked(_field(i), DECIMAL, "float").alias(f"_c{i}") for i in range(4, 8)],
        (_field(8) == F.lit("")).alias("_no_passengers"),
        _checked(_field(8), UNSIGNED, "int").alias("_passengers"),
        _checked(_field(9), INTEGER, "bigint").alias("_taxi_id"),
        (_field(10) == F.lit("")).alias("_no_driver"),
        _checked(_field(10), INTEGER, "bigint").alias("_driver_id"),
    )

    c = F.col
    is_start = c("_flag") == F.lit("START")
    # The first failing rule names the reason; a valid line has none.
    checks = [
        (c("_n") != N_FIELDS, "wrong number of fields"),
        (c("_ride_id").isNull(), "bad ride id"),
        (~c("_flag").isin("START", "END"), "bad start/end flag"),
        (c("_start_time").isNull(), "bad start time"),
        (is_start & ~c("_no_end"), "end time on a start line"),
        (~is_start & c("_end_time").isNull(), "bad end time"),
        (c("_c4").isNull() | c("_c5").isNull(), "bad start coordinates"),
        (c("_c6").isNull() | c("_c7").isNull(), "bad end coordinates"),
        (~c("_no_passengers") & (c("_passengers").isNull() | (c("_passengers") > 32767)),
         "bad passenger count"),
        (c("_taxi_id").isNull(), "bad taxi id"),
        (~c("_no_driver") & c("_driver_id").isNull(), "bad driver id"),
    ]
    reason = F.lit(None).cast("string")
    for failed, why in reversed(checks):
        reason = F.when(failed, F.lit(why)).otherwise(reason)
    kind = (F.when(raw.isNull() | raw.rlike(r"^\s*\z"), F.lit("blank"))
            .when(_field(0) == HEADER_FIRST_FIELD, F.lit("header"))
            .when(reason.isNull(), F.lit("valid"))
            .otherwise(F.lit("invalid")))
    checked = converted.select("*", kind.alias("kind"), reason.alias("_reason"))

    valid = c("kind") == F.lit("valid")
    typed = {
        "ride_id": c("_ride_id"),
        "is_start": is_start,
        "start_time": c("_start_time"),
        "end_time": F.when(~is_start, c("_end_time")),
        "start_lon": c("_c4"), "start_lat": c("_c5"),
        "end_lon": c("_c6"), "end_lat": c("_c7"),
        "passenger_cnt": c("_passengers").cast("smallint"),
        "taxi_id": c("_taxi_id"),
        "driver_id": c("_driver_id"),
    }
    return checked.select(
        *lines.columns, "kind",
        F.when(c("kind") == F.lit("invalid"), c("_reason")).alias("reason"),
        *[F.when(valid, typed[name]).alias(name) for name in _TYPED],
    )


def valid_rides(parsed: DataFrame, key_cols=("file_name", "line_no")) -> DataFrame:
    """Typed ride events of the valid lines, each with its file name and line number."""
    return rows_where(parsed, F.col("kind") == F.lit("valid"), [*key_cols, *RIDE_COLUMNS])


def rejected_lines(parsed: DataFrame, key_cols=("file_name", "line_no"),
                   line_col: str = "line") -> DataFrame:
    """The quarantine: each invalid line exactly as stored, with the reason it failed."""
    return rows_where(parsed, F.col("kind") == F.lit("invalid"), [*key_cols, line_col, "reason"])


def number_file_lines(lines: DataFrame) -> DataFrame:
    """Give lines read by the text source their 1-based number within their file.

    ``lines`` must come straight from ``spark.read.text`` (or a micro-batch of
    ``readStream.text``) with ``_metadata.file_path``, ``file_name`` and ``file_block_start``
    selected as ``path``, ``file_name`` and ``block_start``. Files of the same name in
    different folders are told apart by their paths. A split of a file is read by one task
    in order, so inside a split the generated row id counts up by one per line. Each
    split's first row id and line count, and a running total of line counts over the
    splits of a file, turn the row id into a line number without collecting a file in
    one task. Only one small row per split is shuffled.
    """
    ids = lines.withColumn("_rid", F.monotonically_increasing_id())
    blocks = ids.groupBy("path", "block_start").agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(
        Window.partitionBy("path").orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.withColumn("_before", F.coalesce(before, F.lit(0)))
    numbered = ids.join(blocks, ["path", "block_start"])
    return numbered.select(
        "file_name",
        (F.col("_before") + F.col("_rid") - F.col("_first") + 1).alias("line_no"),
        F.col("value").alias("line"),
    )
