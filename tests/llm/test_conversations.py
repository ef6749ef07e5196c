"""Repair of small made-up conversations, compared with a search over all edits."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.dialogue import repair_turns, review_conversations

SCHEMA = "conv_id long, turn int, role string, text string, state string"


def cheapest(rows):
    """(cost, edits, repaired turns) by trying every edit; `rows` are (role, text, fault)."""
    seen = {}

    def search(i, roles, inserted):
        if (i, roles, inserted) in seen:
            return seen[i, roles, inserted]
        ways = [(0, "", ())] if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles) else []
        if inserted < 3:
            ways += step(3, "I", i, roles, {"u": "user", "a": "assistant"}, "", inserted + 1)
        if i < len(rows):
            role, text, fault = rows[i]
            cost, edits, turns = search(i + 1, roles, 0)
            ways.append((cost + 4, "D" + edits, turns))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                ways += step(more, "K", i + 1, roles, {role[:1]: role}, text, 0)
                ways += step(3 + more, "R", i + 1, roles, {"u": "user", "a": "assistant"}, text, 0)
        seen[i, roles, inserted] = min(ways, default=(10**6, "", ()))
        return seen[i, roles, inserted]

    def step(price, edit, i, roles, names, text, inserted):
        for initial, name in names.items():
            after = roles + initial
            if initial and re.fullmatch("s?(ua)*u?", after):
                short = after if len(after) < 4 else after[:1].replace("u", "") + "ua" + "u" * (after[-1] == "u")
                short = short.replace("a", "ua", 1) if short.startswith("a") else short
                cost, edits, turns = search(i, short, inserted)
                yield cost + price, edit + edits, ((name, text), *turns)

    return search(0, "", 0)


def reviewed(rows):
    """What the review returns for one conversation, row by row."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    faults, seen = [], set()
    for _, _, role, text in rows:
        shown = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    turns = {t for some, t, _, _ in rows if some}
    pairs = [a[2][:1] + b[2][:1] for a, b in zip(rows, rows[1:], strict=False)]
    cost, audit, left = cheapest([(r, x, f) for (_, _, r, x), f in zip(rows, faults, strict=True)])
    lines = "\n".join(f"{r}:{x}" for r, x in left)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256(lines.encode()).hexdigest()), left


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(11)
    made = {}
    for conversation in range(300):
        turns = []
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant"]) if rng.random() < 0.4 else ["user", "assistant"][turn % 2]
            text = rng.choice(["One.", "Two!", "Three?\n", "four", "", " \t", f"Number {turn}.", "é."])
            turns.append((rng.choice([turn, turn, turn + 2, None]), rng.choice([role] * 8 + ["system", "tool", None]), text))
        made[conversation] = turns
    made[300] = [(0, "system", "Be kind."), (1, "user", "Hi."), (2, "assistant", "Hello.")] + [(3, "user", "Hi.")] * 5
    made[301] = [(None, None, None)] * 3
    return made


def test_repairs_match_a_search_over_all_edits(spark, conversations):
    rows = [(c, *turn, "clash") for c, turns in conversations.items() for turn in turns]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r.conv_id: tuple(r)[1:] for r in review_conversations(table).collect()}
    want = {c: reviewed(turns) for c, turns in conversations.items()}
    assert got == {c: w[0] for c, w in want.items()}
    left = {}
    for r in repair_turns(table).orderBy("conv_id", "position").collect():
        assert r.position == len(left.setdefault(r.conv_id, []))
        left[r.conv_id].append((r.role, r.text))
    assert left == {c: list(w[1]) for c, w in want.items() if w[1]}


def test_long_conversations_and_none(spark):
    """A conversation longer than a batch, whose every second user turn is missing."""
    rows = spark.range(30_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"),
                                      F.when(F.col("id") % 4 == 0, "user").otherwise("assistant").alias("role"),
                                      F.format_string("Number %d.", "id").alias("text")).where("turn % 4 <> 2")
    found = review_conversations(rows).first()
    assert (found.gaps, found.illegal, found.cost) == (7_500, 7_500, 22_500)
    assert len(found.audit) == 30_000 and set(found.audit) == {"K", "I"}
    assert review_conversations(rows.where("false")).count() == 0 == repair_turns(rows.where("false")).count()
