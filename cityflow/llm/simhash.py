"""Near duplicates by SimHash: texts whose 64-bit fingerprints differ in few bits.

``fingerprints`` hashes the word shingles of each text and keeps, bit by bit, the value
that more than half of the hashes have set. ``near_duplicates`` links fingerprints and
returns the connected component of each document.

Links are found in a space of bit counts. The fingerprint is cut into 32 segments of two
bits, and each segment is mapped to its number of set bits. One flipped bit moves one
count by one, so the Manhattan distance between two count vectors is a lower bound of the
number of differing bits. Of two fingerprints that differ in at most ``2 r + 1`` bits, one
half of the 32 counts lies within distance ``r``. Every vector is therefore entered, for
each half, in its own grid cell and in the cells one step away; vectors at distance 2 meet
in a cell between them. The fingerprints that share a cell are compared exactly.

Equal fingerprints are merged before this, and a cell sends on a spanning forest instead
of all its pairs, so a large group of copies costs no more than its members.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cityflow.llm.components import connected_components
from cityflow.llm.words import Words, pieces
from cityflow.session import saved

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
_CELL_SCHEMA = "cell long, fingerprint long, id long"
_LOW_BITS = np.uint64(0x5555555555555555)


def _fingerprints(texts: pa.Array, width: int) -> np.ndarray:
    words = Words(texts)
    data = np.where((words.data >= 65) & (words.data <= 90), words.data + 32, words.data).astype(np.uint8).tobytes()
    counts = np.diff(words.first)
    shingles = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    begins = np.concatenate(([0], np.cumsum(shingles)))
    at = np.arange(begins[-1]) + np.repeat(words.first[:-1] - begins[:-1], shingles)
    last = np.minimum(at + width, np.repeat(words.first[1:], shingles)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[a:b], SEED) for a, b in zip(words.start[at].tolist(), words.end[last].tolist())),
                         np.uint64, len(at))
    out = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(shingles)
    if len(full):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        for t in full:
            ones = bits[begins[t]:begins[t + 1]].sum(axis=0, dtype=np.int64)
            out[t] = np.packbits(2 * ones > shingles[t], bitorder="little").view(np.uint64)[0]
    return out


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS, keep: Sequence[str] = ()) -> DataFrame:
    """``id``, ``fingerprint`` (a long with the 64 bits) and the columns ``keep`` of every row
    of ``docs``.

    A-Z are lower-cased; a text with fewer words than a shingle is hashed whole; a text
    without words, or a null text, has the fingerprint 0. ``id_col`` must be a whole number.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_fingerprints(part, shingle_words) for _, part in pieces(batch.column(1))]
            bits = np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits), *batch.columns[2:]], ["id", "fingerprint", *keep])

    schema = StructType().add("id", "long").add("fingerprint", "long")
    for column in docs.select(*keep).schema if keep else ():
        schema.add(column.name, column.dataType)
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"), *keep).mapInArrow(run, schema)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The grid cells of each fingerprint: for each half of the counts, the cell of the
    counts themselves and the cells with one count larger or smaller by one."""
    for batch in batches:
        bits = np.asarray(batch.column(0)).view(np.uint64)
        ids = np.asarray(batch.column(1))
        counts = (bits & _LOW_BITS) + ((bits >> np.uint64(1)) & _LOW_BITS)
        for half in (0, 1):
            own = ((counts >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)).astype(np.int64)
            cells, rows = [own], [np.arange(len(own))]
            for segment in range(0, 32, 2):
                count = own >> segment & 3
                for step, fits in ((1, count < 2), (-1, count > 0)):
                    cells.append(own[fits] + (step << segment))
                    rows.append(np.flatnonzero(fits))
            row = np.concatenate(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(cells) + (half << 32)), pa.array(bits.view(np.int64)[row]), pa.array(ids[row])],
                ["cell", "fingerprint", "id"])


def _forest(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (from, to) that join all members of each component of ``bits``."""
    left, source, target = np.arange(len(bits)), [], []
    while len(left):
        frontier, left = left[:1], left[1:]
        while len(frontier) and len(left):
            some = frontier[:max(1, (1 << 20) // len(left))]
            near = np.bitwise_count(bits[left][:, None] ^ bits[some]) <= max_bits
            hit = near.any(axis=1)
            source.append(left[hit])
            target.append(some[near[hit].argmax(axis=1)])
            frontier = np.concatenate((frontier[len(some):], left[hit]))
            left = left[~hit]
    none = np.zeros(0, np.int64)
    return np.concatenate(source or [none]), np.concatenate(target or [none])


def _cell_links(max_bits: int, small: int = 16):
    def within(cell: np.ndarray, bits: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        begins = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
        sizes = np.diff(np.append(begins, len(cell)))
        size = np.repeat(sizes, sizes)
        source, target = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for step in range(1, small):
            at = np.flatnonzero((size[step:] <= small) & (cell[step:] == cell[:-step]))
            at = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= max_bits]
            source.append(at + step)
            target.append(at)
        for begin, count in zip(begins[sizes > small], sizes[sizes > small]):
            a, b = _forest(bits[begin:begin + count], max_bits)
            source.append(a + begin)
            target.append(b + begin)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[np.concatenate(source)]), pa.array(ids[np.concatenate(target)])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by cell; a cell cut by the end of a batch waits for its rest."""
        rest: list[list[np.ndarray]] = []
        for batch in batches:
            columns = [np.asarray(batch.column(i)) for i in range(3)]
            columns[1] = columns[1].view(np.uint64)
            if not len(columns[0]):
                continue
            cut = int(np.searchsorted(columns[0], columns[0][-1]))
            if rest and cut == 0 and rest[0][0][0] == columns[0][0]:
                rest.append(columns)
                continue
            done = rest + [[c[:cut] for c in columns]]
            yield within(*(np.concatenate(c) for c in zip(*done)))
            rest = [[c[cut:] for c in columns]]
        if rest:
            yield within(*(np.concatenate(c) for c in zip(*rest)))

    return run


def near_duplicates(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Add ``component_id`` to ``id, fingerprint`` rows: the smallest id reachable over
    links between fingerprints that differ in at most ``max_bits`` (up to 5) bits.

    All rows are kept; rows that share an id count as one document. Rows with a null id
    link nothing and get the component of their equals, null if there are none.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("max_bits must be between 0 and 5")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("id")).where("id IS NOT NULL"))
    links = (distinct.mapInArrow(_cells, _CELL_SCHEMA).repartition("cell").sortWithinPartitions("cell")
             .mapInArrow(_cell_links(max_bits), "a long, b long"))
    roots = connected_components(links)
    named = distinct.join(roots, distinct["id"] == roots["node"], "left").select(
        "fingerprint", F.coalesce("root", "id").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select("id", "fingerprint", "component_id")


def documents_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and the group of near duplicates of every document."""
    prints = saved(fingerprints(spark.read.parquet(f"{data_dir}/documents.parquet")))
    return near_duplicates(prints).select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
