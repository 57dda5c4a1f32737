"""Remove passages of many words that occur more than once in a corpus.

A window is ``width`` consecutive words of one text. ``repeated_spans`` finds every window
whose words also start at another place, in the same text or another one.

Comparing all windows would move every word ``width`` times. Here, each window has a
minimiser: the smallest hash among its runs of a few words. Equal windows have equal
minimisers, and neighbouring windows mostly share one. All consecutive windows with the
same minimiser travel together, as one packed string, to the bucket of that minimiser.
There the windows are sorted by hash, and neighbours in that order are compared word for
word, so the count of each window is exact.

Strings found several times by one task are sent once; their other places are known to be
repeated and travel as bare positions, dealt evenly over the buckets. A passage that a
third of all texts share thus reaches its bucket once per task, not once per text.

A few words that very many different texts hold can be the minimiser of too many windows
for one bucket. So the buckets are measured first, and the windows of those that would grow
too large are spread again by a second minimiser, which ranks their runs in another order.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from cityflow.llm.words import SPACE_CHARS, SPACES, Words, pieces

WIDTH = 35
#: Words per hashed run; the minimiser of a window is the smallest of its runs' hashes.
RUN_WORDS = 4
#: Text that a task gathers before it packs its strings, and buckets per shuffle partition.
FLUSH_BYTES = 32 << 20
BUCKETS_PER_PARTITION = 16
#: Text of a bucket above which its windows are spread by their second minimiser.
BUCKET_BYTES = 64 << 20

_PACKED = "bucket int, size int, packed binary, id binary, text_hash binary, first binary, last binary"
_SPANS = "id long, text_hash long, first int, last int"
_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base % 2**64, np.uint64)
    if count:
        steps[0] = 1
    return np.multiply.accumulate(steps)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def _range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """A hash of each range ``start`` to ``end`` of ``values`` that does not depend on its
    position: differences of one running sum (modulo 2^64), scaled back to position 0."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * _powers(base, len(values)), dtype=np.uint64)))
    return _mixed((total[end] - total[start]) * _powers(pow(base, -1, 2**64), len(values) + 1)[start])


def _windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The text of each word, and whether a whole window starts at each word."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    return text, np.arange(len(words)) + width <= words.first[text + 1]


def _minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:len(values) - step], values[step:])
        span += step
    return values


def _super_windows(words: Words, width: int, buckets: int, full: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, last window and bucket of each run of windows that share a minimiser.
    Windows of the buckets ``full`` go by their second minimiser."""
    text, whole = _windows(words, width)
    count = len(words) - width + 1
    if count <= 0 or not whole.any():
        return (np.zeros(0, np.int64),) * 3
    hashes = _range_hashes(words.data.astype(np.uint64), words.start, words.end, _BASE)
    run = min(RUN_WORDS, width)
    runs = _mixed(sum(hashes[i:len(hashes) - run + 1 + i] * np.uint64(2 * i + 3) for i in range(run)))
    least = _minima(runs, width - run + 1)
    if len(full):
        second = _minima(_mixed(runs ^ np.uint64(_WORD_BASE)), width - run + 1)
        least = np.where(np.isin(least % np.uint64(buckets), full), second, least)
    whole = whole[:count]
    joined = whole[1:] & whole[:-1] & (least[1:] == least[:-1])
    return (np.flatnonzero(whole & ~np.concatenate(([False], joined))),
            np.flatnonzero(whole & ~np.concatenate((joined, [False]))),
            (least[whole & ~np.concatenate(([False], joined))] % np.uint64(buckets)).astype(np.int64))


def _measure(width: int, buckets: int):
    """How much text the windows of each bucket hold, by task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, texts in pieces(batch.column(0)):
                words = Words(texts)
                begin, end, bucket = _super_windows(words, width, buckets, np.zeros(0, np.int64))
                np.add.at(size, bucket, words.end[end + width - 1] - words.start[begin])
        used = np.flatnonzero(size)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(size[used])], ["bucket", "size"])

    return run


def _pack(width: int, buckets: int, full: np.ndarray):
    def flush(found: list[tuple]) -> Iterator[pa.RecordBatch]:
        strings = [s for part in found for s in part[0]]
        ids, hashes, first, last, bucket_of = (np.concatenate([part[i] for part in found]) for i in range(1, 6))
        seen: dict[bytes, int] = {}
        same = np.fromiter((seen.setdefault(s, i) for i, s in enumerate(strings)), np.int64, len(strings))
        known = np.bincount(same, minlength=len(strings))[same] > 1
        sent = np.flatnonzero(same == np.arange(len(same)))
        bucket = bucket_of[sent]
        order = np.argsort(bucket, kind="stable")
        sent, bucket = sent[order], bucket[order]
        codec, rows = pa.Codec("zstd"), []
        cuts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
        for a, b in zip(cuts, np.append(cuts[1:], len(sent))):
            at = sent[a:b]
            raw = b"\n".join([strings[i] for i in at])
            rows.append((int(bucket[a]), len(raw), codec.compress(raw, asbytes=True),
                         *(v[at].tobytes() for v in (ids, hashes, first, last))))
        known = np.flatnonzero(known)
        for part in np.array_split(known, max(1, len(known) // 4096)) if len(known) else []:
            spread = int((ids[part].sum() + first[part].sum()) % buckets)
            rows.append((spread, 0, b"", *(v[part].tobytes() for v in (ids, hashes, first, last))))
        kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 5]
        for a in range(0, len(rows), 1000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows[a:a + 1000]), kinds)],
                [c.split()[0] for c in _PACKED.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            ids, hashes = np.asarray(batch.column(0)), np.asarray(batch.column(1))
            for row, texts in pieces(batch.column(2)):
                words = Words(texts)
                begin, end, bucket = _super_windows(words, width, buckets, full)
                text = np.searchsorted(words.first, begin, "right") - 1
                data = words.data.tobytes()
                strings = [data[a:b] for a, b in zip(words.start[begin].tolist(), words.end[end + width - 1].tolist())]
                first = (begin - words.first[text]).astype(np.int32)
                last = (end + width - 1 - words.first[text]).astype(np.int32)
                found.append((strings, ids[row + text], hashes[row + text], first, last, bucket))
                size += len(data)
                if size >= FLUSH_BYTES:
                    yield from flush(found)
                    found, size = [], 0
        if found:
            yield from flush(found)

    return run


def _repeated(words: Words, width: int) -> np.ndarray:
    """Whether the window at each word occurs more than once among all windows."""
    out = np.zeros(len(words), bool)
    at = np.flatnonzero(_windows(words, width)[1])
    if not len(at):
        return out
    hashes = _range_hashes(words.data.astype(np.uint64), words.start, words.end, _BASE)
    hashes = _range_hashes(hashes, at, at + width, _WORD_BASE)
    order = np.argsort(hashes)
    at, hashes = at[order], hashes[order]
    pair = np.flatnonzero(hashes[1:] == hashes[:-1])
    data, start, end = words.data.tobytes(), words.start[at], words.end[at + width - 1]
    content = lambda i: data[start[i]:end[i]]
    equal = np.fromiter((content(i) == content(i + 1) for i in pair), bool, len(pair))
    out[at[pair[equal]]] = out[at[pair[equal] + 1]] = True
    for value in np.unique(hashes[pair[~equal]]):  # different windows with one hash: count them as they are
        members = range(*np.searchsorted(hashes, [value, value + np.uint64(1)]))
        times = Counter(map(content, members))
        for i in members:
            out[at[i]] = times[content(i)] > 1
    return out


def _count(width: int):
    def run(table: pa.Table) -> pa.Table:
        texts, places, out = [], [], []
        for row in table.select(["size", "packed", "id", "text_hash", "first", "last"]).to_pylist():
            place = [np.frombuffer(row[c], k) for c, k in
                     (("id", np.int64), ("text_hash", np.int64), ("first", np.int32), ("last", np.int32))]
            if row["size"]:
                texts += pa.decompress(row["packed"], row["size"], "zstd", asbytes=True).split(b"\n")
                places.append(place)
            else:
                out.append(place)
        if texts:
            ids, hashes, first, _ = (np.concatenate(c) for c in zip(*places))
            words = Words(pa.array(texts, pa.large_binary()).cast(pa.large_string()))
            text, _ = _windows(words, width)
            hit = _repeated(words, width)
            joined = hit[1:] & hit[:-1] & (text[1:] == text[:-1])
            begin = np.flatnonzero(hit & ~np.concatenate(([False], joined)))
            end = np.flatnonzero(hit & ~np.concatenate((joined, [False])))
            text = text[begin]
            offset = first[text] - words.first[text]
            out.append([ids[text], hashes[text], begin + offset, end + offset + width - 1])
        columns = [np.concatenate(c) for c in zip(*out)]
        return pa.table([pa.array(c.astype(k)) for c, k in zip(columns, (np.int64, np.int64, np.int32, np.int32))],
                        names=["id", "text_hash", "first", "last"])

    return run


def _key(id_col: str, text_col: str) -> list[Column]:
    return [F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("id"),
            F.xxhash64(F.col(text_col).cast("string")).alias("text_hash")]


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH) -> DataFrame:
    """The words covered by repeated windows: ``id``, ``text_hash`` (with it, an id that
    comes with several texts stays apart) and ``spans``, an array of ``first`` and
    ``last`` word numbers, which may overlap. Texts without repeated windows have no row.
    """
    buckets = BUCKETS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.col(text_col).cast("string").alias("text")
    sizes = docs.select(text).mapInArrow(_measure(width, buckets), "bucket long, size long").groupBy("bucket").agg(F.sum("size").alias("size"))
    full = np.array([r["bucket"] for r in sizes.where(F.col("size") > BUCKET_BYTES).collect()], np.int64)
    found = (docs.select(*_key(id_col, text_col), text)
             .mapInArrow(_pack(width, buckets, full), _PACKED)
             .groupBy("bucket").applyInArrow(_count(width), _SPANS))
    return found.groupBy("id", "text_hash").agg(F.collect_set(F.struct("first", "last")).alias("spans"))


_TOKENS = re.compile(f"[^{SPACE_CHARS}]+[{SPACE_CHARS}]*")


@arrow_udf(StructType().add("n_words", "long").add("n_removed", "long").add("text", "string"))
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, cut in zip(texts, spans):
        text, cut = text.as_py() or "", cut.as_py()
        tokens = _TOKENS.findall(text)
        covered = np.zeros(len(tokens), bool)
        for span in cut or ():
            covered[span["first"]:span["last"] + 1] = True
        if cut:
            text = "".join([t for t, c in zip(tokens, covered.tolist()) if not c])
        rows.append((len(tokens), int(covered.sum()), text))
    columns = list(zip(*rows)) or [()] * 3
    return pa.StructArray.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                       pa.array(columns[2], pa.string())], ["n_words", "n_removed", "text"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH,
                    name: str = "cut") -> DataFrame:
    """Add the struct ``name`` to every row: ``n_words``, ``n_removed`` and ``text`` without
    the words of repeated windows, white space around the others as it was.

    Every occurrence goes, the first included. Texts shorter than a window, blank and null
    texts lose nothing (null becomes empty). Rows that repeat a whole text count as
    repetitions of its windows.
    """
    spans = repeated_spans(docs, id_col, text_col, width)
    rows = docs.select(F.struct("*").alias("row"), *_key(id_col, text_col), F.col(text_col).cast("string").alias("text"))
    return (rows.join(spans, ["id", "text_hash"], "left")
            .select("row", _cut("text", "spans").alias("cut"))
            .select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c != name], F.col("cut").alias(name)))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages of 35 words."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kept = F.regexp_replace(F.btrim("cut.text", F.lit(SPACE_CHARS)), SPACES, " ")
    return without_repeats(docs).select("doc_id", "cut.n_words", "cut.n_removed", F.sha2(kept, 256).alias("kept_sha256"))
