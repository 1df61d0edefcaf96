"""Mending the turn structure of chats with the fewest changes.

A sound chat starts with a system turn or none and goes on with pairs of a user's and an assistant's
turn. Turns are kept, given to the other side, deleted or inserted, each at a cost. The least cost
from each turn to the end, for each state a chat can be in, is worked out backwards; walking forwards
along the least costs then gives the edits. Costs are stored at every square-root-of-nth turn only
and worked out again block by block on the way, so a long chat needs little memory.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.staging import staged

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
#: What a chat holds so far: nothing, a system turn, a last user's turn, a last assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The side whose turn it is after each state, as a state; and states a chat may end in.
NEXT = (USER, USER, ASSISTANT, USER)
SOUND_ENDS = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Pairs of role initials that may follow each other.
LEGAL_PAIRS = ("su", "ua", "au")
SPACES, SENTENCE_ENDS = " \t\n\v\f\r", ".!?"

#: A turn's code: its role's state (START for any other role) plus one of these.
SOUND, TRUNCATED, UNUSABLE = 0, 4, 8
_STATES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_NEVER = 1 << 60

Costs = tuple[int, int, int, int]


def _after_keeping(state: int, role: int) -> int | None:
    """The state after a turn of ``role`` is kept, or None if it may not stand there."""
    return role if role == NEXT[state] or (state == START and role == SYSTEM) else None


def _with_insertions(costs: list[int]) -> Costs:
    """Least costs when turns may also be inserted first; three in a row reach every state."""
    for _ in range(3):
        costs = [min(c, INSERT_COST + costs[NEXT[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


END_COSTS = _with_insertions([0 if state in SOUND_ENDS else _NEVER for state in range(4)])


def _options(code: int, state: int, later: Costs) -> list[tuple[int, str, int]]:
    """Cost, letter and next state of each way to deal with a turn, by letter."""
    role, fault = code & 3, code & ~3
    found = [(DELETE_COST + later[state], DELETE, state)]
    if fault != UNUSABLE:
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        kept = _after_keeping(state, role)
        if kept is not None:
            found.append((extra + later[kept], KEEP, kept))
        found.append((REROLE_COST + extra + later[NEXT[state]], REROLE, NEXT[state]))
    return found


def _before(code: int, later: Costs) -> Costs:
    return _with_insertions([min(_options(code, state, later))[0] for state in range(4)])


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The least cost of mending a chat, and the letters of the edits; the first in ASCII order if
    several cost the same."""
    step = max(1, math.isqrt(len(codes)))
    checkpoints, costs = {}, END_COSTS
    for at in range(len(codes) - 1, -1, -1):
        if (at + 1) % step == 0 or at == len(codes) - 1:
            checkpoints[at + 1] = costs
        costs = _before(codes[at], costs)
    total, state, edits = costs[START], START, []
    for start in range(0, len(codes), step):
        end = min(start + step, len(codes))
        block = [checkpoints[end]]
        for code in reversed(codes[start:end]):
            block.append(_before(code, block[-1]))
        block.reverse()
        for code, here, later in zip(codes[start:end], block, block[1:]):
            letter = INSERT
            while letter == INSERT:
                ways = _options(code, state, later) + [(INSERT_COST + here[NEXT[state]], INSERT, NEXT[state])]
                _, letter, state = min((w for w in ways if w[0] == here[state]), key=lambda w: w[1])
                edits.append(letter)
    while state not in SOUND_ENDS:
        edits.append(INSERT)
        state = NEXT[state]
    return total, "".join(edits)


def _fault(role: str, text: str, seen: set[bytes]) -> str | None:
    """The first fault of a turn, given digests of the turns before it, to which its own is added."""
    digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
    repeated = digest in seen
    seen.add(digest)
    said = text.rstrip(SPACES)
    if not said:
        return "blank"
    return "duplicate" if repeated else None if said[-1] in SENTENCE_ENDS else "truncated"


_CODES = {None: SOUND, "truncated": TRUNCATED, "blank": UNUSABLE, "duplicate": UNUSABLE}
_MENDED = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
_PLAN = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])


class _Chat:
    """What is remembered of a chat's turns while they pass: a byte and a digest for each."""

    def __init__(self):
        self.codes, self.seen, self.role = bytearray(), set(), None
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal, self.numbers, self.first, self.last = 0, 0, None, None

    def add(self, turn: int | None, role: str, text: str) -> None:
        fault = _fault(role, text, self.seen)
        if fault:
            self.faults[fault] += 1
        self.codes.append(_STATES.get(role[:1], START) + _CODES[fault])
        self.illegal += self.role is not None and self.role + role[:1] not in LEGAL_PAIRS
        self.role = role[:1]
        if turn is not None and turn != self.last:
            self.numbers, self.last = self.numbers + 1, turn
            self.first = turn if self.first is None else self.first

    def plan(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return (gaps, *self.faults.values(), self.illegal, *cheapest_edits(bytes(self.codes)))


def _turns(chats: DataFrame) -> DataFrame:
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    return chats.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        filled("role"), filled("text"))


def plan_repairs(chats: DataFrame) -> DataFrame:
    """What is wrong with each chat and the cheapest edits that mend it.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Turns go by ``turn``, null first, then role and
    text; null roles and texts are empty. Returns a row for each chat: ``gaps`` (numbers missing
    between the first and last turn), how many turns are ``blank``, ``duplicate`` (said before) or
    ``truncated`` (no sentence end), a turn counting for its first fault only, ``illegal`` (neighbours
    whose roles may not follow each other), ``cost`` and ``audit``, the edits' letters in order. Blank
    and duplicate turns must go. A null ``conv_id`` is a chat. An empty table gives an empty one.
    A chat passes through one task turn by turn, which keeps a few bytes of each.
    """
    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished() -> pa.RecordBatch:
            row = (name, *chat.plan())
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _PLAN)], schema=_PLAN)

        chat, name = None, None
        for batch in batches:
            for values in zip(*batch.columns):
                conv_id, turn, role, text = (v.as_py() for v in values)
                if chat is None or conv_id != name:
                    if chat:
                        yield finished()
                    chat, name = _Chat(), conv_id
                chat.add(turn, role, text)
        if chat:
            yield finished()

    in_order = _turns(chats).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return in_order.mapInArrow(plan, ", ".join(
        f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in _PLAN))


def apply_repairs(chats: DataFrame, plans: DataFrame) -> DataFrame:
    """The mended chats: ``conv_id``, ``turn`` (from 0), ``role`` and ``text`` of each turn.

    ``plans`` is what ``plan_repairs`` gives for the same ``chats``. Each chat's rows come out together
    and in order. Inserted turns have an empty text.
    """
    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, edits, at, state, turn, rows = None, "", 0, START, 0, []

        def put(role: str | None, text: str) -> None:
            nonlocal state, turn
            # A role that stays is the system's or that of the side whose turn it is.
            state = SYSTEM if role is not None and role[:1] == "s" else NEXT[state]
            rows.append((name, turn, ROLES[state] if role is None else role, text))
            turn += 1

        for batch in batches:
            for values in zip(*batch.columns):
                conv_id, audit, role, text = (v.as_py() for v in values)
                if audit is not None:
                    name, edits, at, state, turn = conv_id, audit, 0, START, 0
                else:
                    if edits[at] != DELETE:
                        put(role if edits[at] == KEEP else None, text)
                    at += 1
                while at < len(edits) and edits[at] == INSERT:
                    put(None, "")
                    at += 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), _MENDED)], schema=_MENDED)
                rows.clear()

    planned = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                           F.lit("").alias("text"), "audit")
    both = _turns(chats).withColumn("audit", F.lit(None).cast("string")).unionByName(planned)
    in_order = both.withColumn("said", F.col("audit").isNull()).repartition("conv_id").sortWithinPartitions(
        "conv_id", "said", "turn", "role", "text")
    return in_order.select("conv_id", "audit", "role", "text").mapInArrow(
        mend, "conv_id long, turn long, role string, text string")


def digest_chats(mended: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, of ``role:text`` of all turns joined by line feeds."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([name], pa.int64()), pa.array([seen.hexdigest()])],
                                              ["conv_id", "repaired_sha256"])

        seen, name = None, None
        for batch in batches:
            for values in zip(*batch.columns):
                conv_id, role, text = (v.as_py() for v in values)
                if seen is None or conv_id != name:
                    if seen:
                        yield finished()
                    seen, name = hashlib.sha256(), conv_id
                else:
                    seen.update(b"\n")
                seen.update(f"{role}:{text}".encode())
        if seen:
            yield finished()

    in_order = mended.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return in_order.select("conv_id", "role", "text").mapInArrow(digest, "conv_id long, repaired_sha256 string")


def repair_report(chats: DataFrame, conversations: DataFrame) -> DataFrame:
    """``plan_repairs`` with a digest of each mended chat, for every ``conv_id`` of ``conversations``.

    Chats without turns, or without any left, have zeros, no edits and the digest of an empty text.
    """
    plans = staged(plan_repairs(chats), "repairs")
    digests = digest_chats(apply_repairs(chats, plans)).withColumnRenamed("conv_id", "of")
    names = conversations.select(F.col("conv_id").cast("long").alias("name")).distinct()
    found = (names.join(plans, F.col("name").eqNullSafe(F.col("conv_id")), "left")
             .join(digests, F.col("name").eqNullSafe(F.col("of")), "left"))
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in _PLAN.names[1:-1]]
    return found.select(F.col("name").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
