"""Conversations put right by the cheapest edits of their turns.

A sound conversation has the roles system (optional), then user and assistant in
turn, ending with the assistant; no turn at all is sound too. A turn may be kept
(free), given the role user or assistant (2) or deleted (3), and an empty turn of
either role may be inserted anywhere (2). Blank turns and repeated ones must go. A
turn that breaks off costs 1 more if it stays.

Only roles and faults decide the edits, so each conversation is reduced to a
signature, one letter a turn. All signatures together form an automaton that is
minimised from the end: a node stands for one remainder, whoever shares it, and
holds the cost to go and the best next edit for each state of the grammar. Sorted
by their reversed letters, signatures walk this automaton depth first: a node is
worked out when its first conversation comes by and stays open until its last has
passed, so a task holds one path at a time.

Nulls in role or text count as one space, turns without a number come first, and
turns of equal number are taken by role and text. An empty table gives empty results.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sextant.llm.corpus import arrow_schema, settled
from sextant.session import ship_code

SPACE = " \t\n\x0b\f\r"
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# State to the roles that may follow, by initial, with the state they lead to.
FOLLOWERS = (
    {"s": AFTER_SYSTEM, "u": AFTER_USER},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
)
ROLE = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
NEVER = 1 << 60
LETTERS_A_PIECE = 4096


def marked_turns(turns: DataFrame) -> DataFrame:
    """Turns in order with their first fault: conv_id, place (from 1), turn, role, text, fault.

    fault is 'blank', 'duplicate' (same role and text as an earlier turn),
    'truncated' (last character no end of a sentence) or null.
    """
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return (turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text"))
            .repartition("conv_id")  # serves both windows
            .withColumn("nth", F.row_number().over(alike))
            .withColumn("place", F.row_number().over(in_order).cast("long"))
            .select("conv_id", "place", "turn", "role", "text",
                    F.when(end == "", "blank").when(F.col("nth") > 1, "duplicate")
                    .when(~end.isin(".", "!", "?"), "truncated").alias("fault")))


def signatures(marked: DataFrame) -> DataFrame:
    """Per conversation: counts of its faults and gaps, and its signature.

    A letter is the role's initial (o for other roles), in upper case if the turn
    breaks off, or d for a turn that must go. Letters are joined in pieces first,
    so no group of single turns is held.
    """
    initial = F.left("role", F.lit(1))
    before = Window.partitionBy("conv_id").orderBy("place")
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    rows = marked.select(
        "conv_id", "place", "turn", "fault",
        F.when(F.col("fault").isin("blank", "duplicate"), "d")
        .when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter).alias("letter"),
        (~F.concat(F.lag(initial).over(before), initial).isin("su", "ua", "au")).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(before))).alias("new_turn"))
    counts = {name: F.count_if(F.col("fault") == name) for name in ("blank", "duplicate", "truncated")}
    counts |= {name: F.count_if(name) for name in ("illegal", "new_turn")}
    piece = F.transform(F.sort_array(F.collect_list(F.struct("place", "letter"))), lambda turn: turn["letter"])
    pieces = rows.groupBy("conv_id", F.floor(F.col("place") / LETTERS_A_PIECE).alias("piece")).agg(
        F.min("turn").alias("first"), F.max("turn").alias("last"), F.array_join(piece, "").alias("letters"),
        *[count.alias(name) for name, count in counts.items()])
    whole = F.transform(F.sort_array(F.collect_list(F.struct("piece", "letters"))), lambda part: part["letters"])
    gaps = F.max("last") - F.min("first") + 1 - F.sum("new_turn")
    return pieces.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal")],
        F.array_join(whole, "").alias("signature"))


def with_insertions(costs: list[int], edits: list[str]) -> tuple[list[int], list[str]]:
    """The same node when empty turns may be inserted before going on."""
    changed = True
    while changed:
        changed = False
        for state, followers in enumerate(FOLLOWERS):
            for role in followers.keys() & ROLE.keys():
                offer = (costs[followers[role]] + COSTS[INSERT], INSERT)
                if offer < (costs[state], edits[state]):
                    costs[state], edits[state] = offer
                    changed = True
    return costs, edits


# After the last turn only these states are an end.
END = with_insertions([0, NEVER, NEVER, 0], ["", "", "", ""])


def node(letter: str, rest: list[int]) -> tuple[list[int], list[str]]:
    """Cost to go and next edit by state, from the costs after this turn.

    Of equally cheap edits the one with the smaller letter is taken. No state has
    two edits of one letter, so this gives the smallest string of edits.
    """
    costs, edits = [], []
    for state, followers in enumerate(FOLLOWERS):
        offers = [(rest[state] + COSTS[DELETE], DELETE)]
        if letter != "d":
            broken, role = letter.isupper(), letter.lower()
            if role in followers:
                offers.append((rest[followers[role]] + COSTS[KEEP] + broken, KEEP))
            offers += [(rest[followers[new]] + COSTS[REROLE] + broken, REROLE) for new in followers if new in ROLE]
        cost, edit = min(offers)
        costs.append(cost)
        edits.append(edit)
    return with_insertions(costs, edits)


def moved(state: int, edit: str, role: str) -> tuple[int, str]:
    """State after an edit, and the initial of the turn it leaves ('' if none)."""
    if edit == DELETE:
        return state, ""
    if edit != KEEP:
        role = next(new for new in FOLLOWERS[state] if new in ROLE)
    return FOLLOWERS[state][role], role


def best_edits(path: list[tuple[list[int], list[str]]], signature: str) -> str:
    """The edits along an open path; its last node is that of the whole signature."""
    edits, state, left = [], START, len(signature)
    while edit := path[left][1][state]:
        edits.append(edit)
        state, _ = moved(state, edit, signature[-left].lower() if left else "")
        left -= edit != INSERT
    return "".join(edits)


def planned(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Signatures sorted from their ends, with cost and edits."""
    path, before, audit = [END], "", ""
    for batch in batches:
        costs, audits = [], []
        for signature in batch["signature"].to_pylist():
            reverse = signature[::-1]
            if reverse != before or not audits:
                del path[len(commonprefix((reverse, before))) + 1:]
                for letter in reverse[len(path) - 1:]:
                    path.append(node(letter, path[-1][0]))
                before, audit = reverse, best_edits(path, signature)
            costs.append(path[-1][0][START])
            audits.append(audit)
        given = [batch[name] for name in schema.names[:-2]]
        yield pa.record_batch([*given, pa.array(costs, pa.int64()), pa.array(audits, pa.string())], schema=schema)


def repair_plans(marked: DataFrame) -> DataFrame:
    """Per conversation: gaps, blank, duplicate, truncated, illegal, cost and audit (its edits in order)."""
    found = signatures(marked).withColumn("from_end", F.reverse("signature"))
    # Conversations of one signature may be dealt to several tasks.
    dealt = found.repartitionByRange("from_end", "conv_id").sortWithinPartitions("from_end").drop("from_end")
    kept = [field for field in dealt.schema.fields if field.name != "signature"]
    ddl = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept) + ", cost long, audit string"
    schema = arrow_schema(ddl)
    return dealt.mapInArrow(lambda batches: planned(batches, schema), ddl)


def edited(batches: Iterator[pa.RecordBatch], schema: pa.Schema, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Turns in order, each conversation led by its edits, with these carried out."""
    rows, size = [], 0
    conv_id, edits, state, place = None, iter(()), START, 0

    def put(role: str, text: str) -> None:
        nonlocal place, size
        place += 1
        size += len(text) + 100
        rows.append((conv_id, place, role, text))

    def upto_turn() -> str:
        """Carry out insertions; the next edit of a turn, or '' at the end."""
        nonlocal state
        for edit in edits:
            if edit != INSERT:
                return edit
            state, role = moved(state, edit, "")
            put(ROLE[role], "")
        return ""

    def flush() -> pa.RecordBatch:
        nonlocal rows, size
        done, rows, size = rows, [], 0
        return pa.record_batch([pa.array(column, kind) for column, kind in
                                zip(zip(*done) if done else [()] * 4, schema.types)], schema=schema)

    for batch in batches:
        for key, audit, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                upto_turn()
                conv_id, edits, state, place = key, iter(audit), START, 0
                continue
            edit = upto_turn()
            state, new = moved(state, edit, role[:1])
            if new:
                put(role if edit == KEEP else ROLE[new], text)
            if size >= most:
                yield flush()
    upto_turn()
    yield flush()


def repaired_turns(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the edits: conv_id, place (from 1), role, text.

    Turns of a conversation follow one another in order within a partition, however many there are.
    """
    leads = plans.select("conv_id", F.lit(0).cast("long").alias("place"), "audit",
                         F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"))
    rows = marked.select("conv_id", "place", F.lit(None).cast("string").alias("audit"), "role", "text")
    kind = marked.schema["conv_id"].dataType.simpleString()
    ddl = f"conv_id {kind}, place long, role string, text string"
    schema = arrow_schema(ddl)
    return (leads.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInArrow(lambda batches: edited(batches, schema), ddl))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and edits of every conversation, and its turns after the edits.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    """
    ship_code(turns.sparkSession)
    marked = settled(marked_turns(turns), "marked_turns")
    plans = settled(repair_plans(marked), "repair_plans")
    return plans, repaired_turns(marked, plans)
