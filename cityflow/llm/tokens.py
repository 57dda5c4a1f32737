"""Byte-level BPE: the token ids of texts, and texts from token ids.

A text is first cut into short pieces (a word with its leading space, a number, a run of
signs, a contraction's ending, white space), then the bytes of each piece are merged, the
pair with the lowest rank first. Pieces repeat, so their ids are kept for the next time.

The pieces are found without a regular expression. Every code point has a class; where a
piece begins depends on the classes and on what kind of piece is open. A class is thus a
function from open piece to open piece. Such functions can be chained in any grouping, and
all chains of the nine classes together make up a small table. So the characters of many
texts are scanned at once: blocks side by side first, then the blocks' chains.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, StructField, StructType

from cityflow.llm.words import pieces, string_bytes

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Ids of at most this many pieces are kept by a worker, and only those of short pieces.
CACHED_PIECES = 150_000
CACHED_BYTES = 64
#: Text that is scanned at once.
SCAN_BYTES = 1 << 19
_NEVER = 1 << 30

#: Classes of characters. A quote that begins a contraction ('s 't 'm 'd, 're 've 'll) has its
#: own, and so has the last white space before another character: a space there belongs to
#: the next piece, anything else stands alone.
LETTER, NUMBER, SIGN, QUOTE_1, QUOTE_2, BLANK, LEAD, LAST = range(8)
#: What is open after a character: nothing, a run of one kind, a space that waits for its
#: run, white space, or a contraction that lacks one or two letters.
_NONE, _LETTERS, _NUMBERS, _SIGNS, _SPACE, _BLANKS, _ONE_LEFT, _TWO_LEFT = range(8)


def _steps() -> tuple[np.ndarray, np.ndarray]:
    """For each class and open piece: what is open then, and whether a new piece begins."""
    then = np.zeros((8, 8), np.uint8)
    begins = np.ones((8, 8), bool)
    for kind, run in ((LETTER, _LETTERS), (NUMBER, _NUMBERS), (SIGN, _SIGNS), (BLANK, _BLANKS)):
        then[kind] = run
        begins[kind, run] = False
    begins[[LETTER, NUMBER, SIGN], _SPACE] = False
    for quote, left in ((QUOTE_1, _ONE_LEFT), (QUOTE_2, _TWO_LEFT)):
        then[quote] = left
        then[quote, [_SIGNS, _SPACE]] = _SIGNS
        begins[quote, [_SIGNS, _SPACE]] = False
    then[LETTER, [_ONE_LEFT, _TWO_LEFT]] = _NONE, _ONE_LEFT
    begins[LETTER, [_ONE_LEFT, _TWO_LEFT]] = False
    then[LEAD], then[LAST] = _SPACE, _NONE
    return then, begins


_THEN, _BEGINS = _steps()


def _chains() -> tuple[np.ndarray, np.ndarray, int]:
    """All functions that chains of characters amount to (the first eight are the classes, the
    ninth forgets what was open), the table of their products, and the one that changes nothing."""
    functions = [tuple(map(int, row)) for row in _THEN] + [(_NONE,) * 8, tuple(range(8))]
    known = {f: i for i, f in reversed(list(enumerate(functions)))}
    for f in functions:
        for g in functions[:9]:
            if (both := tuple(g[s] for s in f)) not in known:
                known[both] = len(functions)
                functions.append(both)
    products = np.array([[known[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint16)
    return np.array(functions, np.uint8), products, 9


_FUNCTIONS, _PRODUCTS, _SAME = _chains()
_FORGET = 8


def _scan(chain: np.ndarray, width: int = 64) -> np.ndarray:
    """The product of all functions up to each place."""
    if len(chain) <= width:
        out = chain.copy()
        for i in range(1, len(out)):
            out[i] = _PRODUCTS[out[i - 1], out[i]]
        return out
    blocks = np.full((-(-len(chain) // width), width), _SAME, np.uint16)
    blocks.reshape(-1)[:len(chain)] = chain
    blocks = np.ascontiguousarray(blocks.T)
    for i in range(1, width):
        blocks[i] = _PRODUCTS[blocks[i - 1], blocks[i]]
    before = np.concatenate((np.array([_SAME], np.uint16), _scan(blocks[-1])[:-1]))
    return np.ascontiguousarray(_PRODUCTS[before[None, :], blocks].T).reshape(-1)[:len(chain)]


def character_classes() -> np.ndarray:
    """Letter, number, white space (``BLANK``) or sign for each code point, as the pattern
    language of tiktoken tells them apart."""
    single_bytes = {bytes([i]): i for i in range(256)}
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    table = np.full(0x110000, SIGN, np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", BLANK)):
        found = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        table[np.frombuffer(found.decode(found.encode_ordinary(every)).encode("utf-32-le"), np.uint32)] = kind
    return table


def _code_points(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of the first byte of each character, and its code point."""
    at = np.flatnonzero((raw & 0xC0) != 0x80)
    code = raw[at].astype(np.uint32)
    long = np.flatnonzero(code >= 0x80)
    if len(long):
        padded = np.append(raw, np.zeros(3, np.uint8)).astype(np.uint32) & 0x3F
        first, place = code[long], at[long]
        size = 2 + (first >= 0xE0) + (first >= 0xF0)
        value = first & (0x7F >> size)
        for i in range(1, 4):
            value = np.where(i < size, value << 6 | padded[place + i], value)
        code[long] = np.minimum(value, 0x10FFFF)
    return at, code


def piece_starts(raw: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The places in ``raw`` where pieces begin. Text ``t`` is ``raw[offsets[t]:offsets[t + 1]]``."""
    at, code = _code_points(raw)
    if not len(at):
        return at
    kind = classes[code]
    first = np.searchsorted(at, offsets[:-1][np.diff(offsets) > 0])
    ends = np.zeros(len(at) + 3, bool)  # whether the text ends before a place
    ends[first] = ends[len(at):] = True
    blank = np.append(kind == BLANK, True) | ends[:len(at) + 1]
    kind[(kind == BLANK) & ~blank[1:]] = LAST
    kind[(kind == LAST) & (code == 32)] = LEAD
    quotes = np.flatnonzero(code == 39)
    if len(quotes):
        padded = np.append(code, [0, 0])
        one = np.where(ends[quotes + 1], 0, padded[quotes + 1])
        two = np.where(ends[quotes + 1] | ends[quotes + 2], 0, padded[quotes + 2])
        kind[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = QUOTE_1
        pair = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        kind[quotes[pair]] = QUOTE_2
    chain = kind.astype(np.uint16)
    chain[first] = _PRODUCTS[_FORGET, chain[first]]
    open_before = np.concatenate((np.zeros(1, np.uint8), _FUNCTIONS[_scan(chain), _NONE][:-1]))
    open_before[first] = _NONE
    return at[_BEGINS[kind, open_before]]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece: of all neighbouring parts, join those with the lowest rank, the
    first of them if there are several, until no join is listed. With a heap of joins, the
    work does not grow with the square of the length."""
    size = len(piece)
    end, before = list(range(1, size + 1)), list(range(-1, size))
    joins = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(size - 1) if piece[i:i + 2] in ranks]
    heapq.heapify(joins)

    def offer(a: int, b: int) -> None:
        if (rank := ranks.get(piece[a:b])) is not None:
            heapq.heappush(joins, (rank, a, b))

    while joins:
        _, a, b = heapq.heappop(joins)
        middle = end[a]
        if not a < middle < size or end[middle] != b:
            continue  # one of the parts has been joined to another since
        end[a], end[middle] = b, 0
        if b < size:
            before[b] = a
            offer(a, end[b])
        if before[a] >= 0:
            offer(before[a], b)
    ids, a = [], 0
    while a < size:
        ids.append(ranks[piece[a:end[a]]])
        a = end[a]
    return ids


class Vocabulary:
    """The ranks of a vocabulary, read from a file of base64 tokens and ranks.

    ``token_bytes`` are the bytes of all tokens in the order of their ids, and token ``i`` starts at
    ``token_first[i]``. ``joins`` are all pairs of tokens that together are a token, each pair as
    one sorted number, and ``join_ranks`` their ranks.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.ranks, self.classes = ranks, character_classes()
        known = {rank: token for token, rank in ranks.items()}
        tokens = [known.get(i, b"") for i in range(max(known, default=-1) + 1)]
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_first = np.concatenate(([0], np.cumsum([len(t) for t in tokens], dtype=np.int64)))
        pairs = np.array([(ranks[token[:i]] << 32 | ranks[token[i:]], rank) for token, rank in ranks.items()
                          for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks] + [(1 << 62, _NEVER)], np.int64)
        self.joins, self.join_ranks = pairs[np.argsort(pairs[:, 0])].T.copy()
        each = [bytes([i]) for i in range(256)]
        self.byte_ranks = np.array([ranks[a] for a in each], np.int64)
        self.byte_joins = np.array([[ranks.get(a + b, _NEVER) for b in each] for a in each], np.int64)
        self.merged: dict[bytes, bytes] = {}  # packed ids of the pieces seen before

    def _rank(self, ids: np.ndarray, piece: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the join of each part ``at`` with the next one of its piece."""
        after = np.minimum(at + 1, len(ids) - 1)
        pair = ids[at] << 32 | ids[after]
        place = np.searchsorted(self.joins, pair)
        return np.where((self.joins[place] == pair) & (piece[at] == piece[after]) & (after > at), self.join_ranks[place], _NEVER)

    def merge(self, found: list[bytes]) -> list[bytes]:
        """The packed ids of many short pieces. Each round makes one join in every piece: that of
        the lowest rank, the first of them if there are several."""
        if not found:
            return []
        raw = np.frombuffer(b"".join(found), np.uint8)
        ids, piece = self.byte_ranks[raw], np.repeat(np.arange(len(found)), [len(p) for p in found])
        rank = np.append(np.where(piece[1:] == piece[:-1], self.byte_joins[raw[:-1], raw[1:]], _NEVER), _NEVER)
        out = [(piece[:0], ids[:0])]
        while len(ids):
            first = np.flatnonzero(np.concatenate(([True], piece[1:] != piece[:-1])))
            lowest = np.minimum.reduceat(rank << 32 | np.arange(len(ids)), first)
            ready = np.repeat(lowest >> 32 == _NEVER, np.diff(np.append(first, len(ids))))
            out.append((piece[ready], ids[ready]))
            at = lowest[lowest >> 32 != _NEVER] & 0xFFFFFFFF
            ids[at] = rank[at]
            stay = ~ready
            stay[at + 1] = False
            at = (np.cumsum(stay) - 1)[at]
            ids, piece, rank = ids[stay], piece[stay], rank[stay]
            for changed in (at, at[at > 0] - 1):
                rank[changed] = self._rank(ids, piece, changed)
        piece, ids = (np.concatenate(part) for part in zip(*out))
        packed = ids[np.argsort(piece, kind="stable")].astype("<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(piece, minlength=len(found)))
        return [packed[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def _packed(self, found: list[bytes]) -> list[bytes]:
        """The packed ids of different pieces, known or new."""
        if len(self.merged) > CACHED_PIECES:
            self.merged.clear()
        pack = lambda ids: np.array(ids, "<u4").tobytes()
        new = [p for p in found if p not in self.merged]
        whole = {p: pack(self.ranks[p]) for p in new if p in self.ranks}
        long = {p: pack(_merge_long(p, self.ranks)) for p in new if len(p) > CACHED_BYTES and p not in whole}
        short = [p for p in new if p not in whole and p not in long]
        self.merged.update(whole)
        self.merged.update(zip(short, self.merge(short)))
        return [self.merged[p] if p in self.merged else long[p] for p in found]

    def encode(self, texts: pa.Array) -> Iterator[pa.StructArray]:
        """``ids`` of the tokens of each text, and the bytes of the text at which they start, for
        a part of the texts after another."""
        for _, part in pieces(texts, SCAN_BYTES):
            raw, offsets = string_bytes(part)
            begins = piece_starts(raw, offsets, self.classes)
            found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begins), [
                None, pa.py_buffer(np.append(begins, len(raw))), pa.py_buffer(raw)]).dictionary_encode()
            packed = self._packed(found.dictionary.to_pylist())
            count = np.array([len(p) // 4 for p in packed], np.int64)
            which = found.indices.to_numpy()
            ends = np.concatenate(([0], np.cumsum(count[which])))
            shift = np.repeat((np.cumsum(count) - count)[which] - ends[:-1], count[which])
            ids = np.frombuffer(b"".join(packed), "<u4")[shift + np.arange(len(shift))]
            length = np.diff(self.token_first)[ids]
            cuts = ends[np.searchsorted(begins, offsets)]
            starts = np.cumsum(length) - length - np.repeat(offsets[:-1], np.diff(cuts))
            yield pa.StructArray.from_arrays([pa.Array.from_buffers(pa.binary(), len(part), [
                None, pa.py_buffer((4 * cuts).astype(np.int32)), pa.py_buffer(values.astype("<u4"))]) for values in (ids, starts)], ["ids", "starts"])

    def decode(self, ids: bytes, starts: bytes) -> bytes:
        """The bytes of the tokens ``ids``; ``starts`` says where each belongs."""
        ids, place = np.frombuffer(ids, "<u4"), np.frombuffer(starts, "<u4").astype(np.int64)
        if not len(ids):
            return b""
        first = self.token_first
        length = np.append(np.diff(place), first[ids[-1] + 1] - first[ids[-1]])
        return self.token_bytes[np.repeat(first[ids] - place + place[0], length) + np.arange(length.sum())].tobytes()


_ENCODED = StructType().add("ids", "binary").add("starts", "binary")
_ENCODED_ARROW = pa.struct([("ids", pa.binary()), ("starts", pa.binary())])


class Tokenizer:
    """Encodes and decodes columns with the vocabulary in the file ``path``, which is read
    once and sent to every worker."""

    def __init__(self, spark: SparkSession, path: str):
        self.vocabulary = spark.sparkContext.broadcast(Vocabulary(path))

    def encode(self, text: Column) -> Column:
        """``ids`` and ``starts`` of a text's tokens: little-endian 32-bit numbers, as training
        files hold them. ``starts`` are byte offsets in the text, to find the text of any
        stretch of tokens and to decode it alone. Null and empty texts have no tokens.
        Names of special tokens are ordinary text."""
        shared = self.vocabulary

        @arrow_udf(_ENCODED)
        def run(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays([*shared.value.encode(texts)] or [pa.array([], _ENCODED_ARROW)])

        return run(text.cast("string"))

    def decode(self, encoded: Column) -> Column:
        """The bytes of an encoded text, or of a stretch of its tokens; null for null."""
        shared = self.vocabulary

        @arrow_udf("binary")
        def run(ids: pa.Array, starts: pa.Array) -> pa.Array:
            return pa.array([shared.value.decode(a, b) if a is not None and b is not None else None
                             for a, b in zip(ids.to_pylist(), starts.to_pylist())], pa.binary())

        return run(encoded["ids"], encoded["starts"])

    def round_trip(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """The ``ids`` of every text, and the bytes that they decode to (``decoded``), in one pass
        over the texts."""
        shared = self.vocabulary

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row = 0
                for part in shared.value.encode(batch.column(1)):
                    ids, starts = part.flatten()
                    decoded = [shared.value.decode(a, b) for a, b in zip(ids.to_pylist(), starts.to_pylist())]
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(part)), ids, pa.array(decoded, pa.binary())], [id_col, "ids", "decoded"])
                    row += len(part)

        schema = StructType([docs.schema[id_col], StructField("ids", BinaryType()), StructField("decoded", BinaryType())])
        return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(run, schema)


def documents_tokenized(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Number and checksum of every document's tokens, and the checksum of the text that they
    decode to. ``ranks_file`` defaults to a file in the folder that TOKENIZER_DIR names."""
    tokenizer = Tokenizer(spark, ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    tokens = tokenizer.round_trip(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
