"""Conversation repair against a search over all edits."""

import heapq
import random
import re
from collections import defaultdict

import pytest

from cityflow.llm.repair import cheapest_edits, edited_turns, repair_report, repaired

PATTERN = re.compile("(s?(ua)+)?")


def _search(kinds):
    """Edits of the cheapest way to the pattern, found in the order of cost and alphabet. The
    roles so far are kept whole."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(kinds) and PATTERN.fullmatch(roles):
            return cost, edits, roles
        if (at, roles) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((at, roles))
        for role in "ua":
            heapq.heappush(heap, (cost + 2, edits + "I", at, roles + role))
        if at < len(kinds):
            role, fault = kinds[at]
            late = fault == "t"
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, roles))
            if fault not in "bd":
                heapq.heappush(heap, (cost + late, edits + "K", at + 1, roles + role))
                for new in "ua":
                    heapq.heappush(heap, (cost + 2 + late, edits + "R", at + 1, roles + new))


def _cost(edits, kinds):
    turns = iter(kinds)
    return sum(2 if e == "I" else {"K": 0, "R": 2, "D": 3}[e] + (next(turns)[1] == "t" and e != "D") for e in edits)


def test_equals_a_search_over_all_edits():
    rng = random.Random(4)
    for _ in range(1500):
        kinds = [rng.choice("uuaas-") + rng.choice("---tbd") for _ in range(rng.randint(0, 9))]
        found = cheapest_edits(kinds)
        edits = "".join(e for e, _ in found)
        roles = "".join(r for _, r in found).replace("-", "")
        assert (_cost(edits, kinds), edits, roles) == (_search(kinds) if kinds else (0, "", ""))


def _expected(rows):
    """The report of one conversation, its rows in order."""
    kinds, seen = [], set()
    for _, role, text in rows:
        words = (text or "").strip(" \t\n\x0b\f\r")
        fault = "b" if not words else "d" if (role, text) in seen else "-" if words[-1] in ".!?" else "t"
        seen.add((role, text))
        kinds.append(((role or "-")[0], fault))
    cost, audit, roles = _search(kinds)
    turns = [t for t, _, _ in rows if t is not None]
    left, lines, roles = iter(rows), [], iter(roles)
    for edit in audit:
        turn = next(left) if edit != "I" else (0, None, "")
        if edit != "D":
            new = {"u": "user", "a": "assistant", "s": "system"}[next(roles)]
            lines.append(f"{new}:{turn[2] or ''}")
    pairs = [a[0] + b[0] for a, b in zip(kinds, kinds[1:])]
    count = lambda fault: sum(f == fault for _, f in kinds)
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, count("b"), count("d"), count("t"),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, "\n".join(lines))


@pytest.mark.parametrize("ranges", [1, 8, 40])
def test_report_of_made_up_logs(spark, ranges):
    """Many ranges cut the same conversations at different turns, one of them several times."""
    rng = random.Random(6)
    logs = defaultdict(list)
    for conv in [*range(30), None]:
        for turn in sorted(rng.sample(range(70), 60 if conv == 7 else rng.randint(1, 9))):
            logs[conv].append((turn, rng.choice(["user", "assistant", "assistant", "system", None]), rng.choice(["Yes.", "No!", "so", "", " \t", None, f"{turn}?"])))
        logs[conv].insert(0, (None, "user", "Hello."))
    table = spark.createDataFrame([(conv, "x", *row) for conv, rows in logs.items() for row in rows],
                                  "conv_id long, kind string, turn long, role string, text string")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    edits = edited_turns(table)
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_report(edits).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == {conv: _expected(rows) for conv, rows in logs.items()}
    assert repaired(edits).count() == sum(report[-1].count("\n") + 1 for report in got.values() if report[-1])


def test_no_rows(spark):
    logs = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(edited_turns(logs)).collect() == []
