"""Conversations brought back to the order system, user, assistant, user, assistant, ...

Keeping, deleting, re-assigning and inserting turns are arcs between the nodes of a
lattice: one layer for each turn, with a node for what the conversation kept so far
ends with. The cheapest way through is found by an auction. Every node has a price.
A path grows from an origin over the arc that its price allows; where no arc is cheap
enough, the price rises and the path steps back. Origins are taken from the last
layer to the first, so that a path ends as soon as it meets a node with a final
price. Arcs whose cost is the difference of two final prices are tight, and every way
along tight arcs is a cheapest one. Among these, the first in alphabetical order of
the edits is taken.

Costs depend on few things: kind of turn and price differences of the layer behind.
So each combination is auctioned once and remembered. One task reads a conversation
twice, from its end for the prices and from its start for the edits, and holds one
batch of turns at a time, however long the conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
#: What is kept so far ends with: nothing, the system's turn, a user's, an assistant's.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NAMES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
DELETE, INSERT, ASSIGN, TRUNCATED = 4, 3, 3, 3


def following(state: int, initial: str) -> int | None:
    """What the conversation ends with after a turn of a role with this initial; None where it may not stand."""
    if initial == "s":
        return SYSTEM if state == EMPTY else None
    expected = ASSISTANT if state == USER else USER
    return expected if initial == ("a" if state == USER else "u") else None


def answer(state: int) -> int:
    """The turn of a user or an assistant that may come next."""
    return ASSISTANT if state == USER else USER


def _arcs(state: int, initial: str, fault: str) -> list[tuple[str, int, bool, int]]:
    """(edit, cost, whether it passes the turn, next state) of a node before a turn, in order of the edits."""
    arcs = [("D", DELETE, True, state), ("I", INSERT, False, answer(state))]
    if fault not in ("blank", "duplicate"):
        more = TRUNCATED if fault == "truncated" else 0
        kept = following(state, initial)
        if kept is not None:
            arcs.append(("K", more, True, kept))
        arcs.append(("R", ASSIGN + more, True, answer(state)))
    return arcs


def _auction(arcs: list[list[tuple[str, int, bool, int]]], behind: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """Final prices of a layer's nodes, and the first of the cheapest edits from each to the layer behind."""
    prices, final = [min(behind)] * len(arcs), [False] * len(arcs)
    for origin in range(len(arcs)):
        path = [origin]
        while not final[path[-1]]:
            node = path[-1]
            offer, passes, after = min((cost + (behind if passes else prices)[after], passes, after)
                                       for _, cost, passes, after in arcs[node])
            if prices[node] < offer:
                prices[node] = offer
                if len(path) > 1:
                    path.pop()
            elif passes:
                break
            else:
                path.append(after)
        for node in path:
            final[node] = True
    edits = []
    for node in range(len(arcs)):
        passed, way = False, ""
        while not passed:
            edit, _, passed, after = min(a for a in arcs[node] if a[1] + (behind if a[2] else prices)[a[3]] == prices[node])
            way, node = way + edit, after
        edits.append(way)
    return tuple(prices), tuple(edits)


@cache
def _layer(initial: str, fault: str, behind: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[str, ...]]:
    return _auction([_arcs(state, initial, fault) for state in range(4)], behind)


@cache
def _end() -> tuple[tuple[int, ...], tuple[str, ...]]:
    """Prices and edits after the last turn, where a conversation may stop when it is empty or ends with an assistant."""
    arcs = [[("I", INSERT, False, answer(state))] + [("", 0, True, state)] * (state in (EMPTY, ASSISTANT)) for state in range(4)]
    return _auction(arcs, (0,) * 4)


def _changed(conversation: object, before: object) -> bool:
    return type(before) is object or conversation != before


def _price(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to every turn, read from the last to the first, its place from the end and the edits from each state."""
    conversation: object = object()
    for batch in batches:
        places, ways = [], []
        for key, initial, fault in zip(*(batch[c].to_pylist() for c in ("conversation", "initial", "fault")), strict=True):
            tail = ("",) * 4
            if _changed(key, conversation):
                conversation, place = key, 0
                prices, tail = _end()
            lowest = min(prices)
            behind = tuple(p - lowest for p in prices)
            prices, edits = _layer(initial, fault, behind)
            place += 1
            places.append(place)
            if tail != ("",) * 4:
                edits = tuple(way + tail[_walk(state, way, initial)] for state, way in enumerate(edits))
            ways.append(list(edits))
        yield pa.record_batch([*batch.columns, pa.array(places, pa.int64()), pa.array(ways, pa.list_(pa.string()))],
                              [*batch.schema.names, "place", "ways"])


def _walk(state: int, edits: str, initial: str) -> int:
    for edit in edits:
        if edit == "K":
            state = following(state, initial)
        elif edit != "D":
            state = answer(state)
    return state


def _ordered(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns in their order with the edits that the auction allows from each state.

    One shuffle brings a conversation together; every later step sorts in place.
    """
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    earlier = Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("turn"))
    rows = rows.repartition("conversation").withColumn("copy", F.row_number().over(earlier) > 1)
    shown = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(shown == "", "blank").when(F.col("copy"), "duplicate")
             .when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise(""))
    rows = (rows.select("*", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
            .sortWithinPartitions("conversation", F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), F.desc("copy")))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return (rows.mapInArrow(_price, f"{schema}, place long, ways array<string>")
            .sortWithinPartitions("conversation", F.desc("place")))


def _edited(initial: str, role: str, text: str, ways: list[str], state: int) -> tuple[str, int, int, list[tuple[str, str, str]]]:
    """The turn's edits, what they cost, the state after them, and the (edit, role, text) that they leave."""
    edits, cost, left = ways[state], 0, []
    for edit in edits:
        if edit == "D":
            cost += DELETE
            continue
        state = following(state, initial) if edit == "K" else answer(state)
        left.append((edit, role if edit == "K" else NAMES[state], "" if edit == "I" else text))
        cost += {"K": 0, "R": ASSIGN, "I": INSERT}[edit]
    return edits, cost, state, left


def _columns(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    return zip(*(batch[c].to_pylist() for c in names), strict=True)


def repair_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """(conversation, position, edit, role, text) of every turn of the repaired conversations.

    Edits are K for a turn kept, R for one given to the other side and I for an empty
    one put in. Positions count from 0. A conversation without a turn worth keeping
    has no rows. Order, NULLs and costs are as in `review_conversations`.
    """
    ordered = _ordered(turns, conversation, turn, role, text)

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: object = object()
        for batch in batches:
            out = []
            for key, initial, name, said, ways in _columns(batch, "conversation", "initial", "role", "text", "ways"):
                if _changed(key, current):
                    current, state, position = key, EMPTY, 0
                _, _, state, left = _edited(initial, name, said, ways, state)
                for edit, name, said in left:
                    out.append((key, position, edit, name, said))
                    position += 1
            kinds = [batch.schema.field("conversation").type, pa.int64(), pa.string(), pa.string(), pa.string()]
            columns = list(zip(*out, strict=True)) if out else [()] * 5
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                  ["conversation", "position", "edit", "role", "text"])

    kind = ordered.schema["conversation"].dataType.simpleString()
    found = ordered.mapInArrow(repair, f"conversation {kind}, position long, edit string, role string, text string")
    return found.withColumnRenamed("conversation", conversation)


class _Review:
    """Counts, edits and checksum of one conversation, told turn by turn."""

    FIELDS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def __init__(self) -> None:
        self._faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self._first = self._turn = None
        self._turns = self._illegal = self._cost = 0
        self._initial: str | None = None
        self._state = EMPTY
        self._edits: list[str] = []
        self._digest, self._lines = hashlib.sha256(), 0

    def add(self, turn: int | None, initial: str, fault: str, role: str, text: str, ways: list[str]) -> None:
        if turn is not None and turn != self._turn:
            self._turns += 1
            self._first = turn if self._first is None else self._first
            self._turn = turn
        if self._initial is not None:
            self._illegal += self._initial + initial not in ("su", "ua", "au")
        self._initial = initial
        if fault:
            self._faults[fault] += 1
        edits, cost, self._state, left = _edited(initial, role, text, ways, self._state)
        self._edits.append(edits)
        self._cost += cost + TRUNCATED * (fault == "truncated" and "D" not in edits)
        for _, name, said in left:
            self._digest.update(f"{chr(10) * (self._lines > 0)}{name}:{said}".encode())
            self._lines += 1

    def row(self) -> tuple:
        gaps = self._turn - self._first + 1 - self._turns if self._turns else 0
        return (gaps, *self._faults.values(), self._illegal, self._cost, "".join(self._edits), self._digest.hexdigest())


def review_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """(conversation, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256) of every conversation.

    Turns come in the order of `turn`, NULLs first; those of one number are ordered by
    role and text. `gaps` are the numbers missing between the first and the last turn.
    Each turn's first fault counts: no visible character (blank), role and text of an
    earlier turn (duplicate), or no `.`, `!` or `?` at the end (truncated). `illegal`
    counts neighbours whose roles may not follow each other. `cost` and `audit` are
    those of the cheapest repair, which deletes all blank and duplicate turns: K keeps
    a turn, R gives it to the other side, D deletes it, I inserts an empty one. The
    checksum is that of the repaired turns as `role:text`, one per line. A NULL role or
    text is empty. Other columns are ignored.
    """
    ordered = _ordered(turns, conversation, turn, role, text)

    def review(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, one, key_type = object(), None, None
        for batch in batches:
            key_type, done = batch.schema.field("conversation").type, []
            for key, *told in _columns(batch, "conversation", "turn", "initial", "fault", "role", "text", "ways"):
                if _changed(key, current):
                    if one:
                        done.append((current, *one.row()))
                    current, one = key, _Review()
                one.add(*told)
            yield _reviews(done, key_type)
        if one:
            yield _reviews([(current, *one.row())], key_type)

    kind = ordered.schema["conversation"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in _Review.FIELDS)
    found = ordered.mapInArrow(review, f"conversation {kind}, {counts}, audit string, repaired_sha256 string")
    return found.withColumnRenamed("conversation", conversation)


def _reviews(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    names = ["conversation", *_Review.FIELDS, "audit", "repaired_sha256"]
    kinds = [kind, *[pa.int64()] * len(_Review.FIELDS), pa.string(), pa.string()]
    columns = list(zip(*rows, strict=True)) if rows else [()] * len(names)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
