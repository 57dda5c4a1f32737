"""Find stretches of text that repeat with a fixed period, and cut them to one period.

A run is a stretch of words in which words ``period`` apart are equal, that no neighbouring
word extends, and that is at least four periods (and six words) long. Its period is the
smallest possible one.

Short periods are found by comparing the words with themselves, one lag at a time. That
would be too slow for long ones. For periods above ``s`` and up to ``2 s``, every sequence of
``2 s`` words is hashed, and of each ``s`` neighbouring sequences the one with the smallest
hash is taken. Inside a run the same sequence is taken again one period later, and not in
between. So neighbours among equal hashes give the place and the period of every run; each
such pair is then extended word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StructType

from cityflow.llm.words import Words, pieces

MIN_PERIODS = 4
MIN_WORDS = 6
#: Periods up to this one are found lag by lag. A power of two.
SHORT_PERIOD = 16

_RUN = StructType().add("start", "long").add("length", "long").add("period", "long")
_RESULT = StructType().add("runs", ArrayType(_RUN)).add("text", "string")


def _reach(words: np.ndarray, at: int, lag: int, end: int, step: int) -> int:
    """How far from ``at``, in the direction of ``step``, words equal those ``lag`` further on."""
    size = 64
    while at != end:
        stop = min(at + size, end) if step > 0 else max(at - size, end)
        low, high = min(at, stop), max(at, stop)
        differ = np.flatnonzero(words[low:high] != words[low + lag:high + lag])
        if len(differ):
            return low + int(differ[0]) if step > 0 else low + int(differ[-1]) + 1
        at, size = stop, size * 2
    return at


def _short_periods(words: np.ndarray, left: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    found = []
    for lag in range(1, min(SHORT_PERIOD, len(words) - 1) + 1):
        same = np.zeros(len(words) - lag + 2, bool)
        same[1:-1] = (words[lag:] == words[:-lag]) & (left[:-lag] > lag)
        edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
        edges = edges[edges[:, 1] - edges[:, 0] + lag >= max(MIN_WORDS, MIN_PERIODS * lag)]
        found.append((edges[:, 0], edges[:, 1] + lag, np.full(len(edges), lag)))
    return found


def _seeds(hashes: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Places at which a smallest hash among ``span`` neighbours occurs again, and how much later."""
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    taken = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    taken = taken[np.concatenate(([True], taken[1:] != taken[:-1]))]
    order = taken[np.argsort(hashes[taken], kind="stable")]
    again = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    return order[again], order[again + 1] - order[again]


def _long_periods(words: np.ndarray, left: np.ndarray, first: np.ndarray, longest: int) -> list[tuple[np.ndarray, ...]]:
    hashes = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    size, found = 1, []  # words per hash
    while MIN_PERIODS * (size // 2 + 1) <= longest and 2 * size <= 2 * len(words):
        if size > SHORT_PERIOD and len(hashes) >= size // 2:
            at, lag = _seeds(hashes, size // 2)
            fits = (lag > size // 2) & (lag <= size) & (left[at] > lag)
            done: dict[int, int] = {}
            for a, q in sorted(zip(at[fits].tolist(), lag[fits].tolist())):
                if a < done.get(q, 0):
                    continue
                begin, last = int(first[a]), a + int(left[a]) - q
                low, high = _reach(words, a, q, begin, -1), _reach(words, a, q, last, 1)
                done[q] = high
                if high - low + q >= MIN_PERIODS * q:
                    found.append((np.array([low]), np.array([high + q]), np.array([q])))
        if len(hashes) <= size:
            break
        mixed = (hashes[:-size] ^ (hashes[:-size] >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) + hashes[size:]
        hashes = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        size *= 2
    return found


def find_runs(words: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run in texts whose words are numbered (equal words have
    equal numbers); text ``t`` holds the words ``begins[t]`` to ``begins[t + 1] - 1``. Sorted by
    start, then period."""
    counts = np.diff(begins)
    first = np.repeat(begins[:-1], counts)
    left = np.repeat(begins[1:], counts) - np.arange(len(words))  # words from here to the end of the text
    none = (np.zeros(0, np.int64),) * 3
    found = [none, *_short_periods(words, left), *_long_periods(words, left, first, int(counts.max(initial=0)))]
    start, end, period = (np.concatenate(part).astype(np.int64) for part in zip(*found))
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.ones(len(start), bool)  # a run also repeats with multiples of its period
    smallest[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _collapse(texts: pa.Array) -> pa.StructArray:
    words = Words(texts)
    numbers = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words), [
        None, pa.py_buffer(np.append(words.start, len(words.data))), pa.py_buffer(words.data)]).dictionary_encode().indices.to_numpy()
    start, end, period = find_runs(numbers, words.first)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    kept = np.cumsum(change[:-1]) == 0
    size = np.where(kept, np.diff(np.append(words.start, len(words.data))), 0)
    data = words.data[np.repeat(kept, np.diff(np.append(words.start, len(words.data))))].tobytes()
    ends = np.concatenate(([0], np.cumsum(size)))[words.first].tolist()
    joined = [None if null else data[a:b].rstrip(b" ").decode("utf-8", "replace")
              for a, b, null in zip(ends, ends[1:], texts.is_null().to_pylist())]
    text = np.searchsorted(words.first, start, "right") - 1
    runs = pa.StructArray.from_arrays([pa.array(start - words.first[text]), pa.array(end - start), pa.array(period)],
                                      ["start", "length", "period"])
    return pa.StructArray.from_arrays([
        pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), runs),
        pa.array(joined, pa.string())], ["runs", "text"])


@arrow_udf(_RESULT)
def _collapsed(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays([_collapse(part) for _, part in pieces(texts)] or [_collapse(texts)])


def periodic_runs(text: Column) -> Column:
    """For each text, the struct ``runs`` (``start``, ``length`` and ``period`` in words, sorted by
    start, then period) and ``text``, the words outside runs and those of every run's first
    period, joined by single spaces. A word goes if any run repeats it.

    Null texts have no runs and stay null; blank texts become empty.
    """
    return _collapsed(text.cast("string"))
