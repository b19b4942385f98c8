"""Repair of conversations compared with a search over all edits. The turns are made up for the tests."""

import hashlib
import heapq
import itertools
import random
import re

import pytest

from cartwheel.llm import conversations

SOUND = re.compile("(s?(ua)+)?")


def _by_search(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """The cheapest repair of turns in order, found by trying edits in order of cost and then of the alphabet."""
    seen, bad = set(), []
    for role, text in turns:
        bad.append(not text.strip(" \t\n\v\f\r") or (role, text) in seen)
        seen.add((role, text))
    front, done = [(0, "", 0, "", [])], set()
    while True:
        cost, audit, at, roles, lines = heapq.heappop(front)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, audit, lines
        if (at, roles) in done or len(roles) > len(turns) + 2 or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((at, roles))
        for role in ("user", "assistant"):
            heapq.heappush(front, (cost + 3, audit + "I", at, roles + role[0], [*lines, f"{role}:"]))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(front, (cost + 4, audit + "D", at + 1, roles, lines))
            if not bad[at]:
                extra = 0 if text.rstrip(" \t\n\v\f\r")[-1] in ".!?" else 3
                heapq.heappush(front, (cost + extra, audit + "K", at + 1, roles + role[:1], [*lines, f"{role}:{text}"]))
                for other in ("user", "assistant"):
                    new = (cost + 3 + extra, audit + "R", at + 1, roles + other[0], [*lines, f"{other}:{text}"])
                    heapq.heappush(front, new)


def _random_turns(rng: random.Random) -> list[tuple[str, str]]:
    texts = ["Yes.", "No!", "And then", "", " \n", "Why? ", "One.", "Two.", "Three.", "Ünd"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool"]
    return [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(0, 7))]


def _symbols(turns: list[tuple[str, str]]) -> list[int]:
    states, symbols = {"s": 1, "u": 2, "a": 3}, []
    for k, (role, text) in enumerate(turns):
        if not text.strip() or (role, text) in turns[:k]:
            symbols.append(conversations.BAD)
        else:
            symbols.append(states.get(role[0], 0) + conversations.BROKEN * (text.strip()[-1] not in ".!?"))
    return symbols


def test_repairs_equal_a_search_over_all_edits():
    rng, tables = random.Random(1), conversations.block_tables()
    for _ in range(1500):
        turns = _random_turns(rng)
        assert tables.repair(_symbols(turns)) == _by_search(turns)[:2]


def test_long_conversations_cost_the_sum_of_their_parts():
    tables = conversations.block_tables()
    assert tables.repair([2, 3] * 50_000) == (0, "KK" * 50_000)
    cost, audit = tables.repair([2, 3, 3] * 10_000)
    assert (cost, audit.count("I"), len(audit)) == (30_000, 10_000, 40_000)


def test_repaired_conversations_equal_a_search(spark):
    rng = random.Random(2)
    made = {conv_id: _random_turns(rng) for conv_id in range(300)}
    rows = [(c, k, role, text, "x") for c, turns in made.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, content string")
    repairs = conversations.find_repairs(turns)
    found = {r.conv_id: r for r in repairs.collect()}
    repaired = conversations.apply_repairs(turns, repairs)
    sums = {r.conv_id: r.sha256 for r in conversations.conversation_checksums(repaired).collect()}
    assert set(found) == {c for c, own in made.items() if own}
    for conv_id, row in found.items():
        cost, audit, lines = _by_search(made[conv_id])
        assert (row.cost, row.audit) == (cost, audit)
        assert row.gaps == 0
        assert sums.get(conv_id) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def test_faults_are_counted(spark):
    rows = [
        (1, 5, "user", "Hello."), (1, 5, "user", "Hello."), (1, 8, "assistant", "So then"), (1, None, None, None),
        (2, None, "user", "Only one."), (None, 1, "user", "Nowhere."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    repairs = conversations.find_repairs(turns)
    found = {r.conv_id: tuple(r)[1:] for r in repairs.collect()}
    # The turn without number, role and text comes first and is blank; the second greeting repeats the first.
    assert found == {1: (2, 1, 1, 1, 2, 11, "DKDK"), 2: (0, 0, 0, 0, 0, 3, "KI")}
    repaired = conversations.apply_repairs(turns, repairs).orderBy("conv_id", "position").collect()
    assert [tuple(r) for r in repaired] == [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "So then"), (2, 0, "user", "Only one."), (2, 1, "assistant", ""),
    ]


@pytest.mark.parametrize("batch", [1, 3])
def test_a_conversation_may_span_batches(spark, batch):
    kept = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        rows = [(1, k, role, f"{k}.") for k, role in zip(range(50), itertools.cycle(["user", "assistant"]))]
        turns = spark.createDataFrame(rows, "conv_id int, turn long, role string, text string")
        repairs = conversations.find_repairs(turns)
        assert [(r.cost, r.audit) for r in repairs.collect()] == [(0, "K" * 50)]
        assert conversations.apply_repairs(turns, repairs).count() == 50
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", kept)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    repairs = conversations.find_repairs(turns)
    assert repairs.count() == conversations.conversation_checksums(conversations.apply_repairs(turns, repairs)).count() == 0
