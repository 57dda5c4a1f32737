"""Round trip of captures through archives, and the order of the merged index."""

import gzip
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cityflow.llm import warc
from cityflow.llm.warc import (
    merge_runs, merged_index, pages_through_archives, read_archives, record_at, sorted_runs, write_archives)


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 16])
def test_merge_equals_sorting(count):
    rng = random.Random(count)
    runs = [sorted(rng.randint(0, 30) for _ in range(rng.randint(0, 20))) for _ in range(count)]
    assert list(merge_runs(runs, lambda x: x)) == sorted(x for r in runs for x in r)


def test_runs_are_cut_where_keys_descend():
    assert [list(r) for r in sorted_runs([1, 1, 3, 2, 5, 0])] == [[0, 1, 2], [3, 4], [5]]


def test_one_capture_is_fetched_by_its_offset(spark, scratch, monkeypatch):
    """Made-up pages, one of them larger than a gzip member can be."""
    payloads = {1: "first", 2: "é" * 9_000_000, 3: "", 4: "last\r\n\r\n"}
    captures = spark.createDataFrame(list(payloads.items()), "record_id long, payload string").coalesce(1).withColumns(
        {"url": F.lit("http://a.org/"), "captured": F.timestamp_seconds("record_id")})
    monkeypatch.setattr(warc, "FILE_RECORDS", 3)
    write_archives(captures, f"{scratch}/archives")
    rows = read_archives(spark, f"{scratch}/archives").collect()
    assert {r["record_id"] for r in rows} == set(payloads) and len({r["run"] for r in rows}) >= 2
    for row in rows:
        name = row["run"].removeprefix("file:")
        with open(name, "rb") as file:
            assert record_at(file, row["offset"])["payload"] == payloads[row["record_id"]].encode()
        with gzip.open(name) as file:
            assert file.read(8) == b"WARC/1.1"


def test_captures_come_back(spark, scratch):
    """Payloads are made up, some with the marks that separate records."""
    big = "é\r\n\r\n" * 400
    pages = [(1, "http://b.org/x", big), (2, "http://a.org/", big), (3, None, None), (4, "http://a.org/\r\nX: y", ""), (5, "", "small"),
             (6, "http://a.org/", "small"), (7, "http://a.org/", "WARC/1.1\r\n\r\n" * 30000), (7, "http://a.org/", "other"), (8, "x", "\r\n\r\n")]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    pages.withColumn("payload", F.lit("clash")).write.parquet(f"{scratch}/pages.parquet")
    rows = pages_through_archives(spark, scratch).collect()
    order = [(r["url_key"], r["captured"]) for r in rows]
    assert len(rows) == 9 and order == sorted(order)
    got = {(r["page_id"], r["payload_digest"]): r for r in rows}
    for page in pages.collect():
        payload = (page["html"] or "").encode()
        row = got[page["page_id"], hashlib.sha1(payload).hexdigest()]
        assert row["payload_bytes"] == len(payload)
        assert (row["record_type"], row["refers_to"]) == (("revisit", 2) if page["page_id"] == 1 else ("response", None))


def test_index_is_in_one_order(spark, scratch):
    captures = spark.range(2000).select(
        F.col("id").alias("record_id"), F.concat(F.lit("http://h"), F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 17), F.lit(".org/")).alias("url"),
        F.timestamp_seconds(F.col("id") * 7919 % 1000).alias("captured"), F.lit("p").alias("payload")).repartition(5)
    write_archives(captures, f"{scratch}/archives")
    index = merged_index(read_archives(spark, f"{scratch}/archives")).collect()
    order = [(r["url_key"], r["captured"], r["record_id"]) for r in index]
    assert len(order) == 2000 and order == sorted(order)
    write_archives(captures.limit(0), f"{scratch}/none")
    assert merged_index(read_archives(spark, f"{scratch}/none")).collect() == []
