"""Conversation repair against an exhaustive search over all sound conversations."""

import itertools
import random
from functools import cache

from sextant.llm.turn_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
SOUND = ["", *(start + "ua" * pairs for start in ("", "s") for pairs in range(1, 7))]


def faults(rows):
    """First fault of each turn, as a letter or ''."""
    found, seen = [], set()
    for role, text in rows:
        words = text.strip(" \t\n\x0b\f\r")
        found.append("b" if not words else "d" if (role, text) in seen else "t" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(rows):
    """Cost and smallest string of edits, with the roles left, over every sound target."""
    marks = faults(rows)

    def search(target):
        @cache
        def rest(i, j):
            if i == len(rows) and j == len(target):
                return 0, ""
            offers = []
            if j < len(target) and target[j] != "s":
                cost, edits = rest(i, j + 1)
                offers.append((cost + 2, "I" + edits))
            if i < len(rows):
                cost, edits = rest(i + 1, j)
                offers.append((cost + 3, "D" + edits))
                if j < len(target) and marks[i] not in ("b", "d"):
                    cost, edits = rest(i + 1, j + 1)
                    cost += marks[i] == "t"
                    if rows[i][0][:1] == target[j]:
                        offers.append((cost, "K" + edits))
                    if target[j] != "s":
                        offers.append((cost + 2, "R" + edits))
            return min(offers, default=(10 ** 6, ""))
        return *rest(0, 0), target
    return min(map(search, SOUND))


def test_cheapest_edits_of_made_up_conversations(spark):
    # Made-up turns with all faults; roles include null and one that the grammar lacks.
    draw = random.Random(5)
    texts = ["Yes.", "No!", "so it", "", "\t", None, "Is it?", "Ça va."]
    roles = ["system", "user", "assistant", "tool", None]
    stored = [(conv, turn if draw.random() > 0.05 else None, draw.choices(roles, [2, 6, 6, 1, 1])[0], draw.choice(texts))
              for conv in range(300) for turn in range(draw.randint(1, 6)) for _ in range(draw.choice([1, 1, 1, 2]))]
    plans, repaired = repair_conversations(spark.createDataFrame(stored, SCHEMA).repartition(5))
    plans = {row["conv_id"]: row for row in plans.collect()}
    after = {}
    for row in sorted(repaired.collect(), key=lambda row: (row["conv_id"], row["place"])):
        after.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    assert len(plans) == 300
    for conv, rows in itertools.groupby(stored, key=lambda row: row[0]):
        rows = sorted(((turn, role or " ", " " if text is None else text) for _, turn, role, text in rows),
                      key=lambda row: (row[0] is not None, row))
        turns = {turn for turn, _, _ in rows} - {None}
        rows = [row[1:] for row in rows]
        plan, marks = plans[conv], faults(rows)
        cost, audit, target = cheapest(rows)
        assert (plan["cost"], plan["audit"]) == (cost, audit)
        assert "".join(role[0] for role, _ in after.get(conv, [])) == target
        assert [plan[name] for name in ("blank", "duplicate", "truncated")] == [marks.count(mark) for mark in "bdt"]
        assert plan["gaps"] == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        assert plan["illegal"] == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))


def test_no_conversation_and_long_one(spark):
    empty = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert [table.count() for table in empty] == [0, 0]
    # Made up: one conversation of many turns, every third answered twice.
    rows = [(7, turn, role, f"{turn} {copy}.") for turn in range(9000) for copy in range(1 + (turn % 3 == 0))
            for role in ("user" if turn % 2 == 0 else "assistant",)]
    plans, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS place", "'x' AS fault"))
    plan = plans.first()
    assert len(plan["audit"]) - plan["audit"].count("I") == len(rows) and plan["cost"] == 2 * 3000
    roles = [row["role"] for row in repaired.orderBy("place").collect()]
    assert roles == ["user", "assistant"] * (len(roles) // 2)
