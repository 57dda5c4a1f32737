"""Words of a text: runs of characters other than the six ASCII white-space characters.

``word_array`` and ``word_count`` are Column expressions. ``Words`` finds the words of a
whole Arrow string column at once with numpy, for operators that run in Python workers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE_CHARS = " \t\n\x0b\f\r"
SPACES = "[\\x20\\x09-\\x0D]+"


def word_array(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null or blank text."""
    trimmed = F.btrim(text, F.lit(SPACE_CHARS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SPACES)).otherwise(
        F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """The number of words of ``text``; 0 for null."""
    return F.size(word_array(text)).cast("long")


_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[ord(c) for c in SPACE_CHARS]] = True


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all strings and the offset of each string; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """The words of a column of texts, joined by single spaces in one byte buffer.

    ``data[start[i]:end[i]]`` is word ``i``; the words of text ``t`` are
    ``first[t]`` to ``first[t + 1] - 1``.
    """

    def __init__(self, texts: pa.Array):
        raw, offsets = string_bytes(texts)
        inside = ~_IS_SPACE[raw]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = offsets[:-1][offsets[:-1] < len(raw)]
        begins[edges] = inside[edges]
        starts = np.flatnonzero(begins)
        before = np.concatenate(([0], np.cumsum(inside)))
        lengths = np.diff(np.append(before[starts], before[-1]))
        self.first = np.searchsorted(starts, offsets)
        self.start = np.concatenate(([0], np.cumsum(lengths + 1)[:-1])) if len(starts) else starts
        self.end = self.start + lengths
        self.data = np.full(int(lengths.sum()) + len(lengths), 32, np.uint8)
        self.data[np.arange(before[-1]) + np.repeat(np.arange(len(starts)), lengths)] = raw[inside]

    def __len__(self) -> int:
        return len(self.start)


def pieces(texts: pa.Array, size: int = 1 << 20):
    """Cut a column into slices of about ``size`` bytes (at least one text each), so that
    the working memory of a Python worker does not depend on the length of the texts.
    Yields the first row and the slice."""
    lengths = np.diff(string_bytes(texts)[1])
    group = (np.cumsum(lengths) - lengths) // size
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(group)) + 1, [len(texts)])) if len(texts) else [0]
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield int(a), texts.slice(int(a), int(b - a))
