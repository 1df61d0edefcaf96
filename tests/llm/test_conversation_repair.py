"""Mended chats against every possible way to edit them. All chats are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from tripflow.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def _all_edits(turns, inserted=3):
    """Cost, letters and result of each way to edit ``turns``, pairs of a role and a fault."""
    if inserted:
        for cost, letters, result in _all_edits(turns, inserted - 1):
            yield from ((cost + 5, "I" + letters, [(side, "")] + result) for side in ("user", "assistant"))
    if not turns:
        yield 0, "", []
        return
    (role, text, fault), rest = turns[0], turns[1:]
    for cost, letters, result in _all_edits(rest, inserted):
        yield cost + 2, "D" + letters, result
        if fault not in ("blank", "duplicate"):
            extra = cost + 5 * (fault == "truncated")
            yield extra, "K" + letters, [(role, text)] + result
            yield from ((extra + 1, "R" + letters, [(side, text)] + result) for side in ("user", "assistant"))


def _expected(rows):
    seen, turns = set(), []
    for role, text in rows:
        said = text.strip(" \t\n\v\f\r")
        turns.append((role, text, "blank" if not said else "duplicate" if (role, text) in seen
                      else None if said[-1] in ".!?" else "truncated"))
        seen.add((role, text))
    sound = (e for e in _all_edits(turns) if re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in e[2])))
    cost, letters, result = min(sound)
    faults = [sum(t[2] == kind for t in turns) for kind in ("blank", "duplicate", "truncated")]
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(rows, rows[1:])]
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in result).encode()).hexdigest()
    return (*faults, sum(p not in ("su", "ua", "au") for p in pairs), cost, letters, digest)


def test_cheapest_edits_among_all(spark):
    rng = random.Random(12)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool"], ["Yes.", "Why?", "", " \n", "cut of", "é!"]
    chats = {i: [(rng.choice(roles), rng.choice(texts) + rng.choice(["", "", " Go!"])) for _ in range(rng.randrange(1, 5))]
             for i in range(150)}
    rows = [(i, turn, role, text, "clash") for i, chat in chats.items() for turn, (role, text) in enumerate(chat)]
    rng.shuffle(rows)
    docs, names = spark.createDataFrame(rows, SCHEMA), spark.range(-1, 150).withColumnRenamed("id", "conv_id")
    got = {r.conv_id: tuple(r)[2:] for r in repair.repair_report(docs, names).collect()}
    assert got.pop(-1) == (0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {i: _expected(chat) for i, chat in chats.items()}


def test_long_chats_are_mended_block_by_block():
    codes = [repair.USER, repair.ASSISTANT, repair.START, repair.USER + repair.TRUNCATED, repair.UNUSABLE]
    rng = random.Random(13)
    for n in (1, 2, 9, 10, 500):
        chat = bytes(rng.choices(codes, k=n))
        costs = repair.END_COSTS
        for code in reversed(chat):
            costs = repair._before(code, costs)
        total, letters = repair.cheapest_edits(chat)
        assert total == costs[repair.START] and len(letters.replace("I", "")) == n
    assert repair.cheapest_edits(b"") == (0, "")


def test_gaps_nulls_and_repeated_rows(spark):
    rows = [(1, None, "user", "Hi."), (1, 3, "user", "Hi."), (1, 3, "assistant", "Yes."), (1, 7, None, None),
            (None, None, "assistant", "Yes."), (None, None, "assistant", "Yes."), (2, 5, "user", "a.")]
    chats = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    plans = {r.conv_id: r for r in repair.plan_repairs(chats).collect()}
    assert [plans[i].gaps for i in (1, None, 2)] == [3, 0, 0]
    assert (plans[1].blank, plans[1].duplicate, plans[1].audit) == (1, 1, "KKDD")
    assert plans[None].duplicate == 1 and plans[2].audit == "D"
    mended = repair.apply_repairs(chats, repair.plan_repairs(chats)).collect()
    assert [(r.conv_id, r.turn, r.role, r.text) for r in mended] == [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes.")]
    nothing = chats.where("conv_id = 9")
    assert repair.repair_report(nothing, nothing).count() == 0
