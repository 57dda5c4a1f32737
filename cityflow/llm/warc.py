"""Store web captures in WARC files, read them back, and merge their index.

``write_archives`` compresses every record by itself, so that ``record_at`` can fetch one
capture by its offset in the file. Equal payloads are stored once; their other captures
become revisit records. ``read_archives`` lists the records of all files. ``merged_index``
sorts this list where it was read, cuts the sorted runs at common keys and merges the pieces
with a loser tree, so that the captures of the whole collection come out in one order, the
history of each URL together.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.llm.urls import url_host, url_path
from cityflow.session import saved, shared_dir

#: Smaller payloads are stored again each time: a revisit record would save little.
MIN_REVISIT_BYTES = 1000
#: Records in one file at most, and index rows that one task merges.
FILE_RECORDS = 10_000
RANGE_ROWS = 250_000
#: Text in one gzip member at most. Larger records take several members.
MEMBER_BYTES = (1 << 24) - 1
_RECORD = ("run string, offset long, record_id long, url string, url_key string, captured timestamp, record_type string, "
           "refers_to long, payload_bytes long, payload_digest string")
_NAMES = [c.split()[0] for c in _RECORD.split(", ")]
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as gzip members, without the last byte: that of the length, which is zero."""
    def members(text: memoryview) -> bytes:
        return b"".join([zlib.compress(text[at:at + MEMBER_BYTES], wbits=31) for at in range(0, len(text), MEMBER_BYTES)])[:-1]

    for batch in batches:
        records = [members(memoryview(record.as_buffer())) for record in batch.column(0)]
        yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["value"])


def write_archives(captures: DataFrame, path: str) -> None:
    """Write ``record_id, url, captured, payload`` as WARC files to the new folder ``path``,
    with a gzip member for each record and at most ``FILE_RECORDS`` records in a file.

    Of captures with equal payloads of at least 1,000 bytes, that with the largest id is
    the response; rows that repeat this id are responses too. The others keep only the HTTP
    headers, with the length of the payload. A null payload is empty; a
    null URL has no header. Line breaks in URLs are written as %0D and %0A.

    Spark's text writer stores the compressed records, so files of failed tasks are never
    seen. It ends each row with a separator: here the zero byte that every member ends with.
    """
    sized = captures.select("record_id", "url", "captured", F.coalesce("payload", F.lit("")).alias("payload")).withColumns(
        {"digest": F.sha1("payload"), "size": F.octet_length("payload")})
    kept = sized.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.max("record_id").alias("kept"))
    rows = sized.join(kept, "digest", "left")
    revisit = F.coalesce(F.col("kept") != F.col("record_id"), F.lit(False))
    body = F.concat(F.lit(_HTTP), "size", F.lit("\r\n\r\n"), F.when(revisit, "").otherwise(F.col("payload")))
    uri = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    name = lambda column: F.concat(F.lit("<urn:capture:"), column, F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        header("WARC-Record-ID", F.coalesce(name("record_id"), F.lit("<urn:capture:>"))),
        header("WARC-Date", F.coalesce(F.date_format("captured", "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(""))),
        F.coalesce(header("WARC-Target-URI", uri), F.lit("")), header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(header("WARC-Refers-To", name("kept")), header(
            "WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        header("Content-Type", F.lit("application/http;msgtype=response")),
        header("Content-Length", F.octet_length("body").cast("string")), F.lit("\r\n\r\n"), "body", F.lit("\r\n\r\n"))
    members = rows.withColumn("body", body).select(record.cast("binary").alias("value")).mapInArrow(_compressed, "value binary")
    members.select(F.col("value").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def _member(file: BinaryIO) -> bytes:
    """The text of the gzip member at the file's position, which moves to the next one."""
    start, taken, step, text = file.tell(), 0, 1 << 13, []
    gzip = zlib.decompressobj(31)
    while not gzip.eof and (piece := file.read(step)):
        text.append(gzip.decompress(piece))
        taken, step = taken + len(piece), min(2 * step, 1 << 20)
    file.seek(start + taken - len(gzip.unused_data))
    return b"".join(text)


def record_at(file: BinaryIO, offset: int) -> dict | None:
    """The record at ``offset`` of an archive, with its ``payload``; None at the end of the file.
    Only this record is read. The file's position moves to the next record.

    Length and digest of a response are those of the payload as read; a revisit has them in its
    headers, and no payload."""
    file.seek(offset)
    text = _member(file)
    if not text:
        return None
    while (end := text.find(b"\r\n\r\n")) < 0:
        text += _member(file)
    fields = dict(line.split(": ", 1) for line in text[:end].decode("utf-8").split("\r\n")[1:] if ": " in line)
    parts, missing = [text], end + 8 + int(fields["Content-Length"]) - len(text)
    while missing > 0 and (part := _member(file)):
        parts.append(part)
        missing -= len(part)
    http, _, payload = b"".join(parts)[end + 4:-4].partition(b"\r\n\r\n")
    number = lambda name: int(m[0]) if (m := re.search(r"-?\d+", fields.get(name, ""))) else None
    row = {"offset": offset, "record_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
           "captured": fields.get("WARC-Date") or None, "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To")}
    if row["record_type"] == "revisit":
        return row | {"payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload": None,
                      "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:")}
    return row | {"payload_bytes": len(payload), "payload": payload, "payload_digest": hashlib.sha1(payload).hexdigest()}


def _records(content: bytes) -> Iterator[dict]:
    """The records of one archive, without their payloads."""
    file = io.BytesIO(content)
    while record := record_at(file, file.tell()):
        del record["payload"]
        yield record


def url_key(url: Column) -> Column:
    """A key that sorts the URLs of a site together: the labels of the host from last to
    first, then the path, as in ``org,example,blog)/news``."""
    return F.concat(F.array_join(F.reverse(F.split(url_host(url), r"\.")), ","), F.lit(")"), url_path(url))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``: where each lies (``run``, the file, and
    ``offset`` in it, for ``record_at``) and its fields, without the payload."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("run", pa.string()), ("offset", pa.int64()), ("record_id", pa.int64()), ("url", pa.string()),
                            ("captured", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                rows = [{"run": name.as_py()} | r for r in _records(content.as_py())]
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    found = files.mapInArrow(run, "run string, offset long, record_id long, url string, captured string, record_type string, "
                                  "refers_to long, payload_bytes long, payload_digest string")
    return found.withColumns({"captured": F.to_timestamp("captured"), "url_key": url_key(F.col("url"))}).select(_NAMES)


def merge_runs(runs: Iterable[list], key) -> Iterator:
    """Merge sorted runs with a loser tree: each inner node remembers the run that lost
    there, so the next row costs one comparison for each level."""
    runs = [iter(r) for r in runs]
    count = len(runs)
    heads = [next(r, None) for r in runs]
    rank = lambda i: (heads[i] is None, key(heads[i]) if heads[i] is not None else None, i)
    beats = lambda a, b: rank(a) < rank(b) if (heads[a] is None) == (heads[b] is None) and heads[a] is not None else (
        heads[a] is not None or heads[b] is None and a < b)
    losers = [-1] * count

    def play(node: int) -> int:
        if node >= count:
            return node - count
        a, b = play(2 * node), play(2 * node + 1)
        losers[node], winner = (b, a) if beats(a, b) else (a, b)
        return winner

    winner = play(1) if count > 1 else 0
    while count and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (winner + count) // 2
        while node >= 1 and count > 1:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def sorted_runs(keys: list) -> list[range]:
    """Cut ``keys`` wherever one is less than the key before it."""
    cuts = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1]), len(keys)]
    return [range(a, b) for a, b in zip(cuts, cuts[1:])]


def merged_index(records: DataFrame) -> DataFrame:
    """All records in the order of ``url_key``, ``captured`` and ``record_id``, nulls first.
    ``records`` is read several times, so it should be stored.

    Each task sorts the records that it has. Spark cuts these runs at common keys; a task then
    gets one range of keys, in which the pieces of the runs follow each other, still sorted, and
    merges them. There are as many ranges as keep each below some ``RANGE_ROWS`` rows. Their
    keys include the place of the record, so any number of captures of one URL can be split.
    """
    order = ["url_key", "captured", "record_id", "run", "offset"]
    ranges = max(records.count() // RANGE_ROWS + 1, records.sparkSession.sparkContext.defaultParallelism)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := [b for b in batches if len(b)]):
            return
        table = pa.Table.from_batches(batches)
        # No key is empty and no time or id this small, so these values stand for nulls.
        least = {"url_key": "", "captured": -2**63, "record_id": -2**63}
        column = lambda c: table.column(c).cast(pa.int64()) if c == "captured" else table.column(c)
        keys = list(zip(*[column(c).fill_null(least[c]).to_pylist() if c in least else column(c).to_pylist() for c in order]))
        merged = list(merge_runs(sorted_runs(keys), keys.__getitem__))
        yield from table.take(pa.array(merged, pa.int64())).combine_chunks().to_batches(max_chunksize=10_000)

    return records.sortWithinPartitions(*order).repartitionByRange(ranges, *order).mapInArrow(merge, records.schema)


def pages_through_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to archives, read them back, and return the merged index.

    Pages carry no time of capture; one second after another, by id, stands in for it.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    path = f"{shared_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(pages.select(F.col("page_id").alias("record_id"), "url", F.timestamp_seconds("page_id").alias("captured"),
                                F.col("html").alias("payload")), path)
    return merged_index(saved(read_archives(spark, path))).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")
