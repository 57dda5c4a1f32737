"""Repair the structure of logged conversations with the cheapest edits.

A conversation should hold an optional system turn, then turns of user and assistant in
pairs. A turn is kept, given another role, or deleted, and empty turns may be inserted.
``edited_turns`` finds the cheapest edits, and of equally cheap ones the first by alphabet.

What may follow depends on the last role alone: none, system, user or assistant. So the
costs of all beginnings of a conversation that end in the middle are four numbers, and so
are those of all endings that start there. Where a pair of them adds up to the least, the
best edits cross the middle. Both halves are then solved in the same way, which takes no
more memory than the conversation itself (Hirschberg's method).

Turns are sorted and cut into even ranges for this, so a conversation may lie in many
ranges. Each range reports costs between all pairs of roles for the conversations at its
edges; from these few numbers follows with which role a conversation enters and leaves it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.llm.words import SPACE_CHARS
from cityflow.session import saved

RETYPE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}

#: The last role so far: none, system, user, assistant. After each, the next role of the pattern.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_NONE: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_LETTER = {_USER: "u", _ASSISTANT: "a"}
#: Costs to complete a conversation, and the inserted roles that do.
_COMPLETE = (0, 2 * INSERT_COST, INSERT_COST, 0)
_MISSING = ("", "ua", "a", "")

# A vector holds, for each last role, the least cost and the rank of its edits by alphabet among
# the four; a matrix the same for each pair of roles. None: there is no way.


@cache
def _turn(kind: str) -> tuple:
    """For each last role before and after one turn: cost, edits and roles of the cheapest way. A
    kind is the first letter of its role and its fault: blank, duplicate, truncated or none (``-``)."""
    ways: list[list] = [[None] * 4 for _ in range(4)]
    late = TRUNCATED_COST if kind[1] == "t" else 0
    for before in range(4):
        state, edits, roles, cost = before, "", "", 0
        for _ in range(3):
            follow = _NEXT[state]
            options = [(state, DELETE_COST, "D", "-")]
            if kind[1] not in "bd":
                options.append((follow, RETYPE_COST + late, "R", _LETTER[follow]))
                if kind[0] == _LETTER[follow]:
                    options.append((follow, late, "K", kind[0]))
                elif kind[0] == "s" and state == _NONE:
                    options.append((_SYSTEM, late, "K", "s"))
            for after, more, edit, role in options:
                way = (cost + more, edits + edit, roles + role)
                if ways[before][after] is None or way < ways[before][after]:
                    ways[before][after] = way
            state, edits, roles, cost = follow, edits + "I", roles + _LETTER[follow], cost + INSERT_COST
    return tuple(map(tuple, ways))


def _forward(vector: tuple, matrix: tuple) -> tuple:
    """The vector after a turn, or after a range of turns."""
    found = []
    for after in range(4):
        ways = [(start[0] + row[after][0], start[1], row[after][1]) for start, row in zip(vector, matrix) if start and row[after]]
        found.append(min(ways, default=None))
    ranks = sorted(way[1:] for way in found if way)
    return tuple(way and (way[0], ranks.index(way[1:])) for way in found)


def _backward(matrix: tuple, costs: tuple) -> tuple:
    """The costs to the end from before a turn, or from before a range of turns."""
    return tuple(min((way[0] + cost for way, cost in zip(row, costs) if way and cost is not None), default=None) for row in matrix)


def _crossing(vector: tuple, costs: tuple) -> int:
    """The role with which the best edits, the first by alphabet, cross between two turns."""
    return min((start[0] + cost, start[1], role) for role, (start, cost) in enumerate(zip(vector, costs)) if start and cost is not None)[2]


@lru_cache(1 << 16)
def _forward_turn(vector: tuple, kind: str) -> tuple[tuple, int]:
    """The vector after a turn with its least cost taken out, so that few vectors exist, and that cost."""
    found = _forward(vector, _turn(kind))
    least = min(way[0] for way in found if way)
    return tuple(way and (way[0] - least, way[1]) for way in found), least


@lru_cache(1 << 16)
def _backward_turn(kind: str, costs: tuple) -> tuple:
    found = _backward(_turn(kind), costs)
    least = min(cost for cost in found if cost is not None)
    return tuple(None if cost is None else cost - least for cost in found)


def _start(role: int) -> tuple:
    return tuple((0, 0) if i == role else None for i in range(4))


def _roles_after(kinds: Sequence[str], before: int, costs: tuple) -> list[int]:
    """The last role after each turn under the best edits, from the last role ``before`` and the
    ``costs`` of what follows."""
    if len(kinds) == 1:
        return [_crossing(_forward(_start(before), _turn(kinds[0])), costs)]
    middle = len(kinds) // 2
    vector, rest = _start(before), costs
    for kind in kinds[:middle]:
        vector, _ = _forward_turn(vector, kind)
    for kind in reversed(kinds[middle:]):
        rest = _backward_turn(kind, rest)
    role = _crossing(vector, rest)
    return _roles_after(kinds[:middle], before, _only(role)) + _roles_after(kinds[middle:], role, costs)


def _only(role: int) -> tuple:
    return tuple(0 if i == role else None for i in range(4))


def cheapest_edits(kinds: Sequence[str], before: int = _NONE, after: int | None = None) -> list[tuple[str, str]]:
    """For each turn the edits up to and with it, and the role that each edit leaves: K keeps, R
    changes the role, D deletes, I inserts. ``after`` is the last role at the end, None at the
    end of the conversation."""
    if not kinds:
        return []
    found = []
    for kind, role in zip(kinds, _roles_after(kinds, before, _COMPLETE if after is None else _only(after))):
        found.append(_turn(kind)[before][role][1:])
        before = role
    if after is None:
        found[-1] = found[-1][0] + "I" * len(_MISSING[before]), found[-1][1] + _MISSING[before]
    return found


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str | None, list[int], list[str]]]:
    """Name, places and kinds of turns of each conversation in a sorted range."""
    turns = (turn for batch in batches for turn in zip(*[column.to_pylist() for column in batch.columns]))
    for conv, rows in groupby(turns, lambda turn: turn[0]):
        _, places, kinds = zip(*rows)
        yield conv, places, kinds


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs and ranks between all pairs of roles for the first and the last conversation of a range."""
    first = last = None
    for conv, _, kinds in _conversations(batches):
        last = conv, kinds
        first = first or last
    rows = []
    for conv, kinds in dict.fromkeys(filter(None, (first, last))):
        numbers = []
        for role in range(4):
            vector, total = _start(role), 0
            for kind in kinds:
                vector, more = _forward_turn(vector, kind)
                total += more
            numbers += [n for way in vector for n in ((way[0] + total, way[1]) if way else (-1, -1))]
        rows.append((TaskContext.get().partitionId(), conv, numbers))
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.string(), pa.list_(pa.int64())))],
                                         ["part", "conv", "numbers"])


def _entries(edges: list) -> dict[tuple, tuple[int, int | None]]:
    """For each range and conversation that goes on beyond it: the last role before and after."""
    found = {}
    for conv, rows in groupby(sorted(edges, key=lambda r: (r["conv"] or "", r["conv"] is None, r["part"])), lambda r: r["conv"]):
        rows = list(rows)
        ways = [[tuple(r["numbers"][i:i + 2]) for i in range(0, 32, 2)] for r in rows]
        matrices = [tuple(tuple(w if w[0] >= 0 else None for w in way[i:i + 4]) for i in range(0, 16, 4)) for way in ways]
        rest = [_COMPLETE]
        for matrix in reversed(matrices[1:]):
            rest.append(_backward(matrix, rest[-1]))
        vector, before = _start(_NONE), _NONE
        for row, matrix, costs in zip(rows[:-1], matrices, rest[:0:-1]):
            vector = _forward(vector, matrix)
            role = _crossing(vector, costs)
            found[row["part"], conv] = before, role
            before = role
        found[rows[-1]["part"], conv] = before, None
    return found


def edited_turns(logs: DataFrame, order: Sequence[str] = ("turn",)) -> DataFrame:
    """One row per edit, in the order ``place``, ``step`` within each ``conv_id``: ``edit`` (K, R, D
    or I), ``role`` and ``text`` after it, and for turns that were there ``turn``, ``was`` (the
    first letter of their role) and ``fault``.

    Faults: ``blank`` (nothing but white space) and ``duplicate`` (role and text as in an earlier
    turn) are always deleted; ``truncated`` (the last character is none of ``.!?``) costs extra if
    it stays. Turns are taken by ``order``, nulls first, then by role and text. A null role or
    text counts as empty; rows without a ``conv_id`` are one conversation.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    end = F.right(F.rtrim(text, F.lit(SPACE_CHARS)), F.lit(1))
    turns = logs.select(
        "conv_id", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), *dict.fromkeys(["turn", *order]),
        F.xxhash64(F.lit(1), text).alias("h1"), F.xxhash64(F.lit(2), text).alias("h2"),
        F.when(end == "", "b").when(end.isin(".", "!", "?"), "-").otherwise("t").alias("state"), F.monotonically_increasing_id().alias("copy"))
    keys = ["conv_id", *order, "role", "h1", "h2", "copy"]
    turns = saved(turns.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()))

    first = turns.groupBy("conv_id", "role", "h1", "h2").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    letter = F.when(F.col("role") == "", "-").otherwise(F.left("role", F.lit(1)))
    kind = F.concat(letter, F.when((F.col("state") != "b") & F.col("first").isNull(), "d").otherwise(F.col("state")))
    kinds = turns.select(F.col("conv_id").cast("string").alias("conv"), "place", "role", "state").join(first, "place", "left")
    ranges = saved(kinds.select("conv", "place", kind.alias("kind")).repartitionByRange("place").sortWithinPartitions("place"))

    # At most two rows of each range come to the driver.
    edges = ranges.mapInArrow(_edges, "part int, conv string, numbers array<bigint>").collect()
    entries = logs.sparkSession.sparkContext.broadcast(_entries(edges))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, known, rows = TaskContext.get().partitionId(), entries.value, []
        for conv, places, kinds in _conversations(batches):
            rows += [(place, kind, *edit) for place, kind, edit in
                     zip(places, kinds, cheapest_edits(kinds, *known.get((part, conv), (_NONE, None))))]
            if len(rows) > 10_000:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    solved = ranges.mapInArrow(solve, "place bigint, kind string, edits string, roles string")
    steps = turns.join(solved, "place").withColumn("step", F.explode(F.sequence(F.lit(1), F.length("edits")))).withColumns({
        "edit": F.substring("edits", F.col("step"), F.lit(1)), "new": F.substring("roles", F.col("step"), F.lit(1))})
    old = F.col("edit") != "I"
    fault = F.right("kind", F.lit(1))
    return steps.select(
        "conv_id", "place", "step", "edit",
        F.when(F.col("edit").isin("K", "D"), F.col("role")).when(F.col("new") == "u", "user").otherwise("assistant").alias("role"),
        F.when(old, F.col("text")).otherwise("").alias("text"), F.when(old, F.col("turn")).alias("turn"),
        F.when(old, F.left("kind", F.lit(1))).alias("was"),
        F.when(old, F.when(fault == "b", "blank").when(fault == "d", "duplicate").when(fault == "t", "truncated")).alias("fault"))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["place", "kind", "edits", "roles"])


def repaired(edits: DataFrame) -> DataFrame:
    """The turns that remain of :func:`edited_turns`."""
    return edits.where("edit != 'D'").select("conv_id", "place", "step", "role", "text")


def repair_report(edits: DataFrame) -> DataFrame:
    """For each conversation: missing turn numbers (``gaps``), turns of each fault, neighbouring
    roles out of order (``illegal``), ``cost`` and ``audit`` of the edits, and the repaired
    conversation as one text, ``role:text`` line by line."""
    each = F.struct("place", "step", "edit", "was", "role", "text")
    count = lambda condition: F.count_if(condition)
    costs = F.when(F.col("edit") == "K", 0).when(F.col("edit") == "R", RETYPE_COST).when(F.col("edit") == "D", DELETE_COST).otherwise(INSERT_COST)
    late = F.when((F.col("fault") == "truncated") & (F.col("edit") != "D"), TRUNCATED_COST).otherwise(0)
    found = edits.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
        *[count(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.sum(costs + late).alias("cost"), F.sort_array(F.collect_list(each)).alias("edits"))
    found = found.withColumn("was", F.transform(F.filter("edits", lambda e: e["edit"] != "I"), lambda e: e["was"]))
    pairs = F.transform("was", lambda w, i: F.concat(F.get("was", F.when(i > 0, i - 1)), w))
    kept = F.filter("edits", lambda e: e["edit"] != "D")
    return found.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated",
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"), "cost",
        F.array_join(F.transform("edits", lambda e: e["edit"]), "").alias("audit"),
        F.array_join(F.transform(kept, lambda e: F.concat(e["role"], F.lit(":"), e["text"])), "\n").alias("repaired"))
