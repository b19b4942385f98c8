"""Repair of chat conversations that lost, gained or mixed up turns, at the least cost of edits.

A sound conversation is empty, or an optional system turn and then pairs of a
user's and an assistant's turn. A turn can be kept, deleted or given another
role, and an empty turn can be inserted. Blank turns and repetitions must go;
turns that break off cost extra if they stay.

What the rest of a conversation costs depends only on the last kept role, so the
costs at any place are a vector of four numbers. Few such vectors exist once
their least cost is taken out, which allows tables that step over a whole block
of turns at once. Costs run from the end of a conversation to its start. The
edits are then read forwards: every block is expanded backwards from the vector
behind it, and among the cheapest edits the first in the alphabet is taken.

Repairs are found from a few bytes a turn; texts are only read as a stream, in
order of their turns, so no task holds the texts of a conversation. Null roles
and texts count as one space. Turns of the same number that differ come in a
fixed but arbitrary order. Turns without a conversation are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Costs of edits, and what a turn that breaks off costs if it stays.
DELETE, INSERT, REROLE, BROKEN_OFF = 4, 3, 3, 3
#: Turns that a table steps over at once.
BLOCK = 4
#: The last role so far: none, system, user, assistant. After each, the state and role of an inserted or rewritten turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: A turn as a symbol: the state that its role leads to (START for any other role), plus this if it breaks off.
BROKEN = 4
#: Symbols of turns that have to go, and of places after the last turn.
BAD, NONE = 8, 9
SYMBOLS = 10
#: Edits that complete a conversation that ends in each state.
COMPLETING = ("", "II", "I", "")
WHITE = " \t\n\v\f\r"
_NO_TURN = -(2**63)


def _kept(symbol: int, state: int) -> int | None:
    """The state after keeping a turn, if it may follow."""
    role = symbol % BROKEN
    allowed = role == FOLLOWING[state] or (role == SYSTEM and state == START)
    return role if allowed else None


def _costs_before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The cost of the rest from each state before a turn, given those after it."""
    if symbol == NONE:
        return after
    costs = [DELETE + after[state] for state in range(4)]
    if symbol != BAD:
        extra = BROKEN_OFF * (symbol >= BROKEN)
        for state in range(4):
            costs[state] = min(costs[state], REROLE + extra + after[FOLLOWING[state]])
            if (kept := _kept(symbol, state)) is not None:
                costs[state] = min(costs[state], extra + after[kept])
    for _ in range(3):  # inserted turns lead back to a state after three steps at most
        costs = [min(costs[state], INSERT + costs[FOLLOWING[state]]) for state in range(4)]
    return tuple(costs)


def _edits(symbol: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The cheapest edits up to and with a turn, first in the alphabet among equals, and the state they lead to."""
    if symbol == NONE:
        return "", state
    costs, inserted = _costs_before(symbol, after), ""
    while True:
        if costs[state] == DELETE + after[state]:
            return f"{inserted}D", state
        if costs[state] == INSERT + costs[FOLLOWING[state]]:
            inserted, state = f"{inserted}I", FOLLOWING[state]
            continue
        kept = None if symbol == BAD else _kept(symbol, state)
        if kept is not None and costs[state] == BROKEN_OFF * (symbol >= BROKEN) + after[kept]:
            return f"{inserted}K", kept
        return f"{inserted}R", FOLLOWING[state]


class BlockTables:
    """Steps over blocks of turns, from the cost vector after a block to the one before it."""

    def __init__(self) -> None:
        last = tuple(INSERT * len(edits) for edits in COMPLETING)
        self.vectors, numbers = [last], {last: 0}
        steps = []
        for after in self.vectors:  # grows while it is read, until no new vector appears
            for symbol in range(SYMBOLS):
                before = _costs_before(symbol, after)
                least = min(before)
                vector = tuple(cost - least for cost in before)
                if vector not in numbers:
                    numbers[vector] = len(self.vectors)
                    self.vectors.append(vector)
                steps.append((numbers[vector], least))
        self.one = np.array(steps).reshape(-1, SYMBOLS, 2)
        self.before, self.cost = self.one[..., 0], self.one[..., 1]
        for _ in range(BLOCK - 1):
            rest, paid = self.before, self.cost
            self.before = self.one[rest, :, 0].transpose(0, 2, 1).reshape(len(rest), -1)
            self.cost = (paid[..., None] + self.one[rest, :, 1]).transpose(0, 2, 1).reshape(len(rest), -1)
        self.expanded = lru_cache(maxsize=1 << 16)(self._expanded)

    def _expanded(self, block: int, after: int, state: int) -> tuple[str, int]:
        """The edits of a block, read forwards from a state."""
        symbols = [block // SYMBOLS**k % SYMBOLS for k in range(BLOCK)]  # the last turn first
        behind = [after]
        for symbol in symbols[:-1]:
            behind.append(int(self.one[behind[-1], symbol, 0]))
        edits = []
        for symbol, vector in zip(reversed(symbols), reversed(behind), strict=True):
            some, state = _edits(symbol, state, self.vectors[vector])
            edits.append(some)
        return "".join(edits), state

    def repair(self, symbols: np.ndarray) -> tuple[int, str]:
        """The least cost of a repair, and the initials of its edits (Delete, Insert, Keep, Rerole)."""
        padded = np.full(-(-len(symbols) // BLOCK) * BLOCK, NONE)
        padded[: len(symbols)] = symbols
        blocks = (padded.reshape(-1, BLOCK) @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1)).tolist()
        vector, cost, behind = 0, 0, []
        for block in reversed(blocks):
            behind.append(vector)
            cost += int(self.cost[vector, block])
            vector = int(self.before[vector, block])
        state, edits = START, []
        for block, after in zip(blocks, reversed(behind), strict=True):
            some, state = self.expanded(block, after, state)
            edits.append(some)
        return cost + self.vectors[vector][START], "".join(edits) + COMPLETING[state]


@lru_cache(maxsize=1)
def block_tables() -> BlockTables:
    """The tables, made once by each worker."""
    return BlockTables()


def _each_conversation(batches: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[tuple]:
    """Each conversation's id and columns, from batches that hold its turns one after another."""
    current, held = None, []

    def whole() -> tuple:
        return current, *(np.concatenate(parts) if len(parts) > 1 else parts[0] for parts in zip(*held, strict=True))

    for batch in batches:
        ids, values = batch["conv_id"].to_numpy(), [batch[column].to_numpy() for column in columns]
        for a, b in pairwise([0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)] if len(ids) else []):
            if held and ids[a] != current:
                yield whole()
                held = []
            current = ids[a]
            held.append([value[a:b] for value in values])
    if held:
        yield whole()


def _assess(turn: np.ndarray, content: np.ndarray, symbol: np.ndarray) -> tuple:
    """Counts of faults in a conversation, and its repair."""
    numbers = turn[turn != _NO_TURN]
    gaps = int(numbers[-1]) - int(numbers[0]) - int(np.count_nonzero(np.diff(numbers))) if len(numbers) else 0
    blank, repeated = symbol >= BAD, np.ones(len(symbol), bool)
    repeated[np.unique(content, return_index=True)[1]] = False
    repeated &= ~blank
    roles = symbol % BROKEN
    broken = (symbol % BAD >= BROKEN) & ~blank & ~repeated
    follows = ((roles[:-1] == SYSTEM) | (roles[:-1] == ASSISTANT)) & (roles[1:] == USER)
    follows |= (roles[:-1] == USER) & (roles[1:] == ASSISTANT)
    counts = (int(np.count_nonzero(fault)) for fault in (blank, repeated, broken, ~follows))
    return gaps, *counts, *block_tables().repair(np.where(blank | repeated, BAD, symbol))


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns with what orders those of a conversation: ``turn``, nulls first, and then ``content``."""
    role, text = (F.coalesce(column, F.lit(" ")).alias(column) for column in ("role", "text"))
    named = turns.where("conv_id IS NOT NULL").select("conv_id", F.coalesce("turn", F.lit(_NO_TURN)).alias("turn"), role, text)
    return named.withColumn("content", F.xxhash64("role", "text"))


def _symbol() -> Column:
    """The symbol of a turn; blank ones keep their role's and get BAD on top."""
    text = F.rtrim("text", F.lit(WHITE))
    role = F.col("role")
    state = F.when(role.startswith("s"), SYSTEM).when(role.startswith("u"), USER).when(role.startswith("a"), ASSISTANT)
    broken = F.when(~F.right(text, F.lit(1)).isin(".", "!", "?"), BROKEN).otherwise(0)
    return F.coalesce(state, F.lit(START)) + F.when(text == "", BAD).otherwise(broken)


def find_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and its cheapest repair.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` turns by their first fault;
    ``illegal`` neighbours whose roles cannot follow each other. ``audit`` holds the initials of the edits in order:
    Delete, Insert, Keep and Rerole; ``cost`` is what they cost.
    """
    columns = ["turn", "content", "symbol"]

    def assess(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for conv_id, *values in _each_conversation(batches, columns):
            rows.append((conv_id, *_assess(*values)))
            if len(rows) == 4096:
                yield pd.DataFrame(rows)
                rows = []
        if rows:
            yield pd.DataFrame(rows)

    id_type = turns.schema["conv_id"].dataType.simpleString()
    return (
        _in_order(turns)
        .select("conv_id", "turn", "content", _symbol().alias("symbol"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "content")
        .mapInPandas(
            assess,
            f"conv_id {id_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string",
        )
    )


def apply_repairs(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position (from 0), role and text, each conversation in order in one partition."""

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv_id, edits, at, state, position = None, "", 0, START, 0
        rows: list[tuple] = []

        def add(role: str, text: str) -> None:
            nonlocal position
            rows.append((conv_id, position, role, text))
            position += 1

        def insert() -> None:
            nonlocal at, state
            while edits[at : at + 1] == "I":
                at, state = at + 1, FOLLOWING[state]
                add(ROLES[state], "")

        for batch in batches:
            for key, is_turn, role, text in zip(*(batch[c] for c in ("conv_id", "is_turn", "role", "text")), strict=True):
                if not is_turn:  # the edits of a conversation come before its turns
                    insert()
                    conv_id, edits, at, state, position = key, text, 0, START, 0
                    continue
                insert()
                edit, at = edits[at], at + 1
                if edit == "K":
                    state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
                    add(role, text)
                elif edit == "R":
                    state = FOLLOWING[state]
                    add(ROLES[state], text)
            yield pd.DataFrame(rows, columns=["conv_id", "position", "role", "text"])
            rows = []
        insert()
        yield pd.DataFrame(rows, columns=["conv_id", "position", "role", "text"])

    plans = repairs.select(
        "conv_id", F.lit(False).alias("is_turn"), F.lit(0).cast("long").alias("turn"), F.lit(0).cast("long").alias("content"),
        F.lit("").alias("role"), F.col("audit").alias("text"),
    )
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return (
        plans.unionByName(_in_order(turns).withColumn("is_turn", F.lit(True)))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "is_turn", "turn", "content")
        .mapInPandas(repair, f"conv_id {id_type}, position long, role string, text string")
    )


def conversation_checksums(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation as ``apply_repairs`` returns it, one line ``role:text`` a turn, read as a stream."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, running = None, None
        for batch in batches:
            done = []
            for conv_id, position, role, text in zip(*(batch[c] for c in ("conv_id", "position", "role", "text")), strict=True):
                if position == 0:
                    if running:
                        done.append((current, running.hexdigest()))
                    current, running = conv_id, hashlib.sha256()
                running.update(f"{'\n' if position else ''}{role}:{text}".encode())
            yield pd.DataFrame(done, columns=["conv_id", "sha256"])
        if running:
            yield pd.DataFrame([(current, running.hexdigest())], columns=["conv_id", "sha256"])

    id_type = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInPandas(digest, f"conv_id {id_type}, sha256 string")
