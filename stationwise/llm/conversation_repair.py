"""Repair of conversations that lost, repeated, cut off or mislabelled messages.

A sound conversation is empty, or an optional system message followed by pairs of a user's and an
assistant's message. Four states follow it: nothing yet, system, user, assistant. Each message is
kept (K), given the role that is due (R) or deleted (D), and messages without text can be inserted (I).
The cheapest edits are found by Hirschberg's divide and conquer: costs from the front and from the
back meet in the middle, the best state there splits the conversation, and both halves follow.
Only two vectors of four costs are held at a time.

Long conversations are split into blocks of turns. Each block is summed up as the cost of getting from
any state to any other, the same search runs over these sums, and then within each block.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwise.llm.common import checkpointed

START, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)  # the state that each state's next speaker leads to
NAMES = ("", "system", "user", "assistant")
KEPT = {(START, "s"): SYSTEM} | {(state, NAMES[due][0]): due for state, due in enumerate(DUE)}
BLANK, DUPLICATE = "bB", "dc"  # messages that must go; the second of each marks a copy in the same turn
CUT_OFF = {"s": "S", "u": "U", "a": "A", "-": "_"}
WHITE = " \t\n\x0b\f\r"
BLOCK_TURNS = 5_000


class EditCosts(NamedTuple):
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    cut_off: int = 5  # for each message that stays though its end is missing


def _better(ways: dict, state: int, way: tuple) -> None:
    if state not in ways or way < ways[state]:
        ways[state] = way


@lru_cache(maxsize=None)
def message_ways(kind: str, costs: EditCosts) -> tuple[dict, ...]:
    """For each state before a message: which states can follow it, at what cost, by which edits.

    The edits are inserts (two lead round the circle of speakers) and then one edit of the message itself.
    """
    table = []
    for before in range(4):
        ways: dict = {}
        state = before
        for inserts in range(3):
            cost, edits = inserts * costs.insert, "I" * inserts
            _better(ways, state, (cost + costs.delete, edits + "D"))
            if kind not in BLANK + DUPLICATE:
                stays = cost + (costs.cut_off if kind in CUT_OFF.values() else 0)
                if (state, kind.lower()) in KEPT:
                    _better(ways, KEPT[state, kind.lower()], (stays, edits + "K"))
                _better(ways, DUE[state], (stays + costs.rerole, edits + "R"))
            state = DUE[state]
        table.append(ways)
    return tuple(table)


def forward(tables: list, start: int) -> dict:
    """State after the last table -> (cost, rank): the cheapest way there from ``start``.

    Ranks order the ways of equal cost by their edits, as text. No way's edits begin with those of another
    over the same messages, so the earlier edits decide, then the last ones.
    """
    reached = {start: (0, 0)}
    for table in tables:
        ways: dict = {}
        for state, (cost, rank) in reached.items():
            for after, (more, edits) in table[state].items():
                _better(ways, after, (cost + more, rank, edits))
        order = sorted(ways, key=lambda state: ways[state][1:])
        reached = {state: (ways[state][0], rank) for rank, state in enumerate(order)}
    return reached


def backward(tables: list, end: int) -> dict:
    """State before the first table -> the least cost of getting from there to ``end``."""
    left = {end: 0}
    for table in reversed(tables):
        costs = ((state, [ways[after][0] + left[after] for after in ways if after in left]) for state, ways in enumerate(table))
        left = {state: min(found) for state, found in costs if found}
    return left


def crossings(tables: list, start: int, end: int) -> list[int]:
    """The states between the tables on the cheapest way from ``start`` to ``end``, both included."""
    if len(tables) < 2:
        return [start, end] if tables else [start]
    middle = len(tables) // 2
    front, back = forward(tables[:middle], start), backward(tables[middle:], end)
    meet = min(front.keys() & back.keys(), key=lambda state: (front[state][0] + back[state], front[state][1]))
    return crossings(tables[:middle], start, meet) + crossings(tables[middle:], meet, end)[1:]


def closing(tables: list, costs: EditCosts) -> tuple[int, int, str]:
    """The state in which the cheapest repair ends, its whole cost, and the inserts after the last message."""
    inserts = {START: 0, ASSISTANT: 0, USER: 1, SYSTEM: 2}
    ends = {state: (cost + inserts[state] * costs.insert, rank) for state, (cost, rank) in forward(tables, START).items()}
    end = min(ends, key=ends.get)
    return end, ends[end][0], "I" * inserts[end]


@lru_cache(maxsize=20_000)
def _edits(kinds: str, start: int, end: int, tail: str, costs: EditCosts) -> tuple[str, list]:
    """The edits of a block, and what is left of it: each message's number (none if inserted) and new role (none if kept)."""
    tables = [message_ways(kind, costs) for kind in kinds]
    states = crossings(tables, start, end)
    steps = [tables[i][states[i]][states[i + 1]][1] for i in range(len(tables))]
    left, number, state = [], -1, start
    for kind, step in zip([*kinds, ""], [*steps, tail]):
        number += kind not in ("", BLANK[1], DUPLICATE[1])
        for edit in step:
            if edit == "K":
                state = KEPT[state, kind.lower()]
            elif edit != "D":
                state = DUE[state]
            if edit != "D":
                left.append({"number": None if edit == "I" else number, "role": None if edit == "K" else NAMES[state]})
    return "".join([*steps, tail]), left


def _conversation_plan(blocks: list, costs: EditCosts) -> tuple[int, list]:
    """The cost of a conversation, and each block's first and last state and closing inserts."""
    tables = [[{after: (cost, rank) for after, cost, rank in ways} for ways in block] for block in blocks]
    end, cost, tail = closing(tables, costs)
    states = crossings(tables, START, end)
    last = len(tables) - 1
    return cost, [{"start": states[i], "end": states[i + 1], "tail": tail if i == last else ""} for i in range(len(tables))]


def _count(kinds: Column, chars: str) -> Column:
    return F.length(kinds) - F.length(F.translate(kinds, chars, ""))


def _blocks(conversations: DataFrame, id_column: str) -> DataFrame:
    """One row per conversation and block of turns: its messages in order, and a letter for each message's kind."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    whole = F.rtrim(text, F.lit(WHITE))
    initial = F.when(F.substring(role, 1, 1).isin("s", "u", "a"), F.substring(role, 1, 1)).otherwise("-")
    cut_off = ~F.substring(whole, -1, 1).isin(".", "!", "?")
    kind = F.when(whole == "", BLANK[0]).when(cut_off, F.translate(initial, "".join(CUT_OFF), "".join(CUT_OFF.values())))
    lines = conversations.select(
        F.struct(F.col(id_column).alias("id")).alias("conv"),  # in a struct, nulls match each other
        F.struct(F.floor(F.col("turn") / BLOCK_TURNS).alias("number")).alias("block"),
        F.struct("turn").alias("turn"),
        role.alias("role"),
        said_key(role, text).alias("said"),
        initial.alias("initial"),
        kind.alias("kind"),
    ).withColumn("kind", F.coalesce("kind", "initial"))
    # Copies within a turn merge before they move; only texts' hashes move at all.
    lines = lines.groupBy(*lines.columns).agg(F.count("*").cast("int").alias("copies"))
    first = lines.groupBy("conv", "said").agg(F.min("turn").alias("first_turn"))
    lines = lines.join(first, ["conv", "said"])
    seen = (F.col("turn") != F.col("first_turn")) & (F.col("kind") != BLANK[0])
    copy = F.when(F.col("kind") == BLANK[0], BLANK[1]).otherwise(DUPLICATE[1])
    kinds = F.concat(F.when(seen, DUPLICATE[0]).otherwise(F.col("kind")), F.repeat(copy, F.col("copies") - 1))
    message = F.struct("turn", "role", "said", kinds.alias("kinds"), F.repeat("initial", F.col("copies")).alias("initials"))
    blocks = lines.groupBy("conv", "block").agg(F.sort_array(F.collect_list(message)).alias("messages"), F.count_distinct("turn.turn").alias("turns"))
    return blocks.select(
        "*", F.array_join("messages.kinds", "").alias("kinds"), F.array_join("messages.initials", "").alias("initials")
    )


def said_key(role: Column, text: Column) -> Column:
    """A key for a role and a text together."""
    return F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)


def repair_conversations(
    conversations: DataFrame, costs: EditCosts = EditCosts(), id_column: str = "conv_id"
) -> tuple[DataFrame, DataFrame]:
    """Repairs conversations given as rows of an id, ``turn``, ``role`` and ``text``.

    Returns two tables. The first has a row per conversation: the id, ``gaps`` (turn numbers missing between
    the first and the last), ``blank``, ``duplicate`` and ``truncated`` messages (each counted once, in this
    order), ``illegal`` neighbours (roles that may not follow each other), the ``cost`` of the repair and its
    edits as ``audit``, of all cheapest ones the first by alphabet. The second has the repaired messages: the id, ``block`` and
    ``place`` (in this order), ``role``, ``text``.

    Messages come by turn, those without one first; within a turn by role, and then in an order that is the same on each run.
    A null or blank text is a blank message; one whose text does not end in ``.``, ``!`` or ``?`` is truncated.
    Rows without an id are one conversation. An empty table gives empty tables. Other columns are ignored.
    """
    blocks = checkpointed(_blocks(conversations, id_column))

    @F.pandas_udf("array<array<array<long>>>")
    def block_ways(kinds: pd.Series) -> pd.Series:
        """For each state before a block: the states after it, each with its cost and rank."""
        known: dict = {}
        for text in set(kinds):
            tables = [message_ways(kind, costs) for kind in text]
            known[text] = [[[after, *way] for after, way in forward(tables, state).items()] for state in range(4)]
        return kinds.map(known)

    @F.pandas_udf("struct<cost long, blocks array<struct<start int, end int, tail string>>>")
    def plans(ways: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_conversation_plan(blocks, costs) for blocks in ways], columns=["cost", "blocks"])

    @F.pandas_udf("struct<audit string, left array<struct<number int, role string>>>")
    def edits(kinds: pd.Series, start: pd.Series, end: pd.Series, tail: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_edits(*block, costs) for block in zip(kinds, start, end, tail)], columns=["audit", "left"])

    # One small row per block of a conversation.
    part = F.struct("block", block_ways("kinds").alias("ways"))
    planned = blocks.select("conv", part.alias("part")).groupBy("conv").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    planned = planned.withColumn("plan", plans("parts.ways"))
    of_block = planned.select("conv", "plan.cost", F.explode(F.arrays_zip(F.col("parts.block").alias("block"), F.col("plan.blocks").alias("plan"))).alias("b"))
    of_block = of_block.select("conv", "cost", "b.block", "b.plan")
    repaired = checkpointed(
        blocks.join(of_block, ["conv", "block"]).withColumn("found", edits("kinds", "plan.start", "plan.end", "plan.tail"))
    )

    pairs = F.length("initials") - 1 - F.regexp_count("initials", F.lit("(?=su|ua|au)"))
    edge = F.struct("block", F.substring("initials", 1, 1).alias("first"), F.substring("initials", -1, 1).alias("last"), F.col("found.audit").alias("audit"))
    turns = F.col("messages.turn.turn")
    audits = repaired.groupBy("conv").agg(
        (F.max(F.array_max(turns)) - F.min(F.array_min(turns)) + 1 - F.sum("turns")).alias("gaps"),
        F.sum(_count(F.col("kinds"), BLANK)).alias("blank"),
        F.sum(_count(F.col("kinds"), DUPLICATE)).alias("duplicate"),
        F.sum(_count(F.col("kinds"), "".join(CUT_OFF.values()))).alias("truncated"),
        F.sum(pairs).alias("illegal"),
        F.max("cost").alias("cost"),
        F.sort_array(F.collect_list(edge)).alias("edges"),
    )
    meeting = F.zip_with(F.col("edges.last"), F.expr("slice(edges.first, 2, size(edges))"), lambda a, b: F.concat(a, b))
    between = F.size(F.filter(meeting, lambda pair: ~pair.isin("su", "ua", "au")))
    audits = audits.select(
        F.col("conv.id").alias(id_column),
        F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"),
        "blank",
        "duplicate",
        "truncated",
        (F.col("illegal") + between).alias("illegal"),
        "cost",
        F.array_join("edges.audit", "").alias("audit"),
    )

    left = repaired.select("conv", "block", "messages.said", F.posexplode("found.left").alias("place", "line"))
    left = left.select(
        "conv", F.col("block.number").alias("block"), "place", F.col("line.role").alias("new_role"), F.get("said", "line.number").alias("said")
    )
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    texts = conversations.select(F.struct(F.col(id_column).alias("id")).alias("conv"), said_key(role, text).alias("said"), role.alias("role"), text.alias("text"))
    texts = texts.groupBy("conv", "said").agg(F.any_value("role").alias("role"), F.any_value("text").alias("text"))
    messages = left.join(texts, ["conv", "said"], "left").select(
        F.col("conv.id").alias(id_column), "block", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return audits, messages
