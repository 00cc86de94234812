"""Conversation repair against a search of all edits. All turns are made up."""

import random
from collections import defaultdict
from functools import lru_cache

from vellum.llm.turn_repair import repair_digests, repaired_turns

TURNS = "conv_id long, turn long, role string, text string"
TEXTS = ["", " ", "Yes.", "No!", "and then", "Who?", "Well.", "it was", "Fine.", "Good."]


def cheapest(rows):
    """Cost, edits and roles written, by trying everything."""
    after = lambda state: "a" if state == "u" else "u"

    @lru_cache(None)
    def go(k, state, inserted):
        ways = [(0, "", "")] if k == len(rows) and state in ("", "a") else []
        if inserted < 3:
            cost, edits, roles = go(k, after(state), inserted + 1)
            ways.append((cost + 2, "I" + edits, after(state) + roles))
        if k < len(rows):
            role, fault = rows[k]
            late = fault == "truncated"
            cost, edits, roles = go(k + 1, state, 0)
            ways.append((cost + 3, "D" + edits, roles))
            if fault not in ("blank", "duplicate"):
                if role == after(state) or (state == "" and role == "s"):
                    cost, edits, roles = go(k + 1, role, 0)
                    ways.append((cost + late, "K" + edits, role + roles))
                cost, edits, roles = go(k + 1, after(state), 0)
                ways.append((cost + 2 + late, "R" + edits, after(state) + roles))
        return min(ways, default=(10**9, "", ""))

    for k in reversed(range(len(rows))):  # from the end, as calls nest only so deep
        go(k, "a", 0)
    return go(0, "", 0)


def faults(turns):
    seen = set()
    for role, text in turns:
        bare = text.strip()
        yield ("blank" if not bare else "duplicate" if (role, text) in seen
               else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))


def check(spark, rows):
    own = defaultdict(list)
    for conv, turn, role, text in sorted(rows):
        own[conv].append((role, text))
    found = {r.conv_id: r for r in repair_digests(spark.createDataFrame(rows, TURNS)).collect()}
    edits = defaultdict(list)
    for r in repaired_turns(spark.createDataFrame(rows, TURNS)).orderBy("conv_id", "place").collect():
        edits[r.conv_id].append(r)
    for conv, turns in own.items():
        fault = list(faults(turns))
        cost, audit, roles = cheapest([(role[:1], f) for (role, _), f in zip(turns, fault)])
        row = found[conv]
        assert (row.cost, row.audit) == (cost, audit)
        assert "".join(r.role[0] for r in edits[conv] if r.edit != "delete") == roles
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(fault.count, ("blank", "duplicate", "truncated")))
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def made_up(conv, n, draw):
    return [(conv, k, draw.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
             draw.choice(TEXTS) if draw.random() < 0.3 else f"Turn {draw.randrange(10**6)}" + draw.choice([".", ".", ""]))
            for k in range(n)]


def test_many_conversations(spark):
    draw = random.Random(4)
    check(spark, [row for conv in range(300) for row in made_up(conv, draw.randrange(1, 9), draw)])


def test_one_conversation_over_many_tasks(spark):
    """The parts of a long conversation are repaired in different tasks and must fit together."""
    draw = random.Random(8)
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = made_up(1, 300, draw) + made_up(2, 5, draw) + made_up(3, 200, draw)
        assert repaired_turns(spark.createDataFrame(rows, TURNS)).selectExpr(
            "count(DISTINCT shiftright(place, 40))").first()[0] > 8
        check(spark, rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, None, None, None), (2, 3, "user", "Hi."), (2, 7, "assistant", "Ho."),
            *[(3, 1, "user", "Again.")] * 1000, (None, 0, "user", "Who?")]
    found = {r.conv_id: r for r in repair_digests(spark.createDataFrame(rows, TURNS)).collect()}
    assert (found[1].gaps, found[1].blank, found[1].audit) == (0, 2, "DD")
    assert (found[2].gaps, found[2].audit, found[2].cost) == (3, "KK", 0)
    assert (found[3].duplicate, found[3].audit, found[3].cost, found[3].illegal) == (
        999, "K" + "D" * 999 + "I", 2999, 999)
    assert found[None].audit == "KI"
    assert repair_digests(spark.createDataFrame([], TURNS)).count() == 0
