"""Repairs of conversations, compared with a search through all edits. All conversations are made up for the tests."""

import itertools
import random
import re

import pytest

from stationwise.llm import conversation_repair
from stationwise.llm.conversation_repair import EditCosts, repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string, block int, kinds string, said string, cost string"


def rows_of(messages, conv=1):
    return [(conv, turn, role, text, 7, "x", "y", "z") for turn, role, text in messages]


def by_all_edits(messages, costs):
    """The cheapest edits of all there are, and what they leave."""
    best, seen, faults = None, set(), []
    for role, text in messages:
        bare = (text or "").strip(" \t\n\x0b\f\r")
        faults.append("gone" if not bare or (role, text) in seen else "cut" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    inserts = ["", "u", "a", "ua", "au"]
    names = {"u": "user", "a": "assistant"}
    for choice in itertools.product(itertools.product(inserts, "DKua"), repeat=len(messages)):
        for tail in inserts:
            lines, audit, cost = [], "", 0
            for (more, edit), (role, text), fault in zip([*choice, (tail, "")], [*messages, ("", "")], [*faults, ""]):
                lines += [(names[c], "") for c in more]
                audit += "I" * len(more) + ("R" if edit in ("u", "a") else edit)
                cost += costs.insert * len(more)
                if edit and edit != "D":
                    cost += costs.cut_off * (fault == "cut") + costs.rerole * (edit != "K") + 1000 * (fault == "gone")
                    lines.append((names.get(edit, role), text))
                cost += costs.delete * (edit == "D")
            if re.fullmatch("(s?(ua)+)?", "".join((role or "-")[0] for role, _ in lines)):
                best = min(best or (cost, audit, lines), (cost, audit, lines), key=lambda b: b[:2])
    return best


def repaired(spark, rows, costs=EditCosts()):
    audits, messages = repair_conversations(spark.createDataFrame(rows, SCHEMA), costs)
    lines: dict = {}
    for row in sorted(messages.collect(), key=lambda r: (r.block is not None, r.block, r.place)):
        lines.setdefault(row.conv_id, []).append((row.role, row.text))
    return {row.conv_id: row for row in audits.collect()}, lines


@pytest.mark.parametrize("block_turns", [5000, 2])
@pytest.mark.parametrize("costs", [EditCosts(), EditCosts(rerole=2, delete=3, insert=1, cut_off=1), EditCosts(2, 2, 2, 2)])
def test_finds_the_cheapest_edits(spark, monkeypatch, block_turns, costs):
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", block_turns)
    r = random.Random(7)
    roles, texts = ["user", "assistant", "system", "tool", "usher"], ["Yes.", "No?", "so be", " ", "Yes!"]
    talks = {c: [(r.choice(roles), r.choice(texts)) for _ in range(r.randrange(1, 4))] for c in range(25)}
    rows = [row for c, talk in talks.items() for row in rows_of([(i, *m) for i, m in enumerate(talk)], c)]
    audits, lines = repaired(spark, rows, costs)
    for conv, talk in talks.items():
        assert (audits[conv].cost, audits[conv].audit, lines.get(conv, [])) == by_all_edits(talk, costs), talk


def test_long_conversations_do_not_depend_on_blocks(spark, monkeypatch):
    r = random.Random(3)
    talk = [(i, r.choice(["user", "assistant", "system", "x"]), r.choice(["", "a", "b."]) + str(r.randrange(200)) + r.choice([".", ""])) for i in range(900)]
    whole = repaired(spark, rows_of(talk))
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", 7)
    assert repaired(spark, rows_of(talk)) == whole


def test_counts_faults_once_each(spark):
    talk = [(0, "system", "Be brief."), (1, "user", "Hi."), (1, "user", "Hi."), (3, "user", " "), (3, "user", " "), (4, "assistant", "Well"), (9, "assistant", "Hi.")]
    audits, lines = repaired(spark, rows_of(talk))
    row = audits[1]
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == (5, 2, 1, 1, 4)
    assert (row.cost, row.audit) == (8, "KKDDDDK")
    assert lines[1] == [("system", "Be brief."), ("user", "Hi."), ("assistant", "Hi.")]


def test_odd_rows(spark):
    rows = rows_of([(None, None, None), (None, "user", "A."), (5, "assistant", "B.")], None) + rows_of([(None, "user", None)], 2)
    rows += rows_of([(0, "user", "long " * 100_000 + "end."), (1, "assistant", "So.\n")], 3) * 2
    audits, lines = repaired(spark, rows)
    assert (audits[None].gaps, audits[None].blank, audits[None].audit) == (0, 1, "DKK")
    assert (audits[2].gaps, audits[2].cost, audits[2].audit) == (0, 2, "D") and 2 not in lines
    assert (audits[3].duplicate, audits[3].audit, len(lines[3])) == (2, "KDKD", 2)


def test_empty_table(spark):
    assert repaired(spark, []) == ({}, {})
