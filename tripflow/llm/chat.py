"""Turning chat data of different layouts into one training format with a loss mask.

A table's layout is known by a fingerprint of its nested field paths, which selects a declared
mapping to turns: a conversation, a position, a role and a text. Each turn is written between markers.
A backslash goes into every marker that occurs inside a text, so the format can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN_START, TURN_END = "### ", "\n</turn>\n"
ASSISTANT = "assistant"
#: Roles of other layouts under the names used here.
ROLE_NAMES = {"human": "user", "prompter": "user", "gpt": ASSISTANT, "bot": ASSISTANT, "model": ASSISTANT}


@dataclass(frozen=True)
class Layout:
    """Where a table keeps its turns: in a row each, in columns with a role each, or in a list."""

    name: str
    columns: tuple[tuple[str, str], ...] = ()  # (role, column), in order; columns of one role join
    items: str | None = None                   # a list of structs with the fields below
    role: str | None = None
    text: str | None = None

    def paths(self) -> set[str]:
        if self.columns:
            return {column for _, column in self.columns}
        prefix = f"{self.items}[]." if self.items else ""
        return {prefix + self.role, prefix + self.text}


LAYOUTS = (
    Layout("rows", role="role", text="text"),
    Layout("prompt", columns=(("user", "prompt"), (ASSISTANT, "response"))),
    Layout("completion", columns=(("user", "prompt"), (ASSISTANT, "completion"))),
    Layout("instruction", columns=(("user", "instruction"), (ASSISTANT, "output"))),
    Layout("instruction with input", columns=(("user", "instruction"), ("user", "input"), (ASSISTANT, "output"))),
    Layout("system, instruction and input", columns=(("system", "system"), ("user", "instruction"),
                                                     ("user", "input"), (ASSISTANT, "output"))),
    Layout("messages", items="messages", role="role", text="content"),
    Layout("conversations", items="conversations", role="from", text="value"),
)


def field_paths(schema: T.DataType, prefix: str = "") -> set[str]:
    """Paths of all fields that hold no further fields, such as ``messages[].role``."""
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, prefix + "[]")
    if isinstance(schema, T.StructType):
        dot = f"{prefix}." if prefix else ""
        return set().union(*(field_paths(f.dataType, dot + f.name) for f in schema.fields))
    return {prefix}


def fingerprint_paths(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def find_layout(schema: T.StructType, layouts: tuple[Layout, ...] = LAYOUTS) -> Layout:
    """The layout whose fingerprint the schema has. Fields that no layout names don't count."""
    known = set().union(*(layout.paths() for layout in layouts))
    mine = fingerprint_paths(field_paths(schema) & known)
    for layout in layouts:
        if fingerprint_paths(layout.paths()) == mine:
            return layout
    raise ValueError(f"no chat layout has the fields {sorted(field_paths(schema) & known)}")


def to_turns(chats: DataFrame, conversation: str = "conv_id", turn: str = "turn",
             layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` of every turn of a table in a known layout.

    ``conversation`` names the column that tells conversations apart; ``turn`` the position in tables
    with a row for each turn. A null text or role is empty. Columns of one role are joined by an
    empty line, leaving out null and empty ones.
    """
    layout = find_layout(chats.schema, layouts)
    if layout.items is None and not layout.columns:
        return chats.select(F.col(conversation).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
                            F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    if layout.columns:
        filled = lambda name: F.when(F.col(name) != "", F.col(name))
        roles = dict.fromkeys(role for role, _ in layout.columns)
        turns = F.array(*[F.struct(F.lit(role).alias("role"), F.concat_ws(
            "\n\n", *[filled(c) for r, c in layout.columns if r == role]).alias("text")) for role in roles])
    else:
        names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
        turns = F.transform(layout.items, lambda m: F.struct(
            F.coalesce(names[m[layout.role]], m[layout.role], F.lit("")).alias("role"),
            F.coalesce(m[layout.text], F.lit("")).alias("text")))
    return (chats.select(F.col(conversation).alias("conv_id"), F.posexplode(turns).alias("turn", "t"))
            .select("conv_id", F.col("turn").cast("long").alias("turn"), "t.role", "t.text"))


def _escaped(value: Column, also: str = "") -> Column:
    """A backslash before each backslash and inside each marker; ``also`` is one more character."""
    return F.regexp_replace(value, rf"\\|(?<=#)#|(?<=<)/turn>{also}", r"\\$0")


def format_turns(turns: DataFrame) -> DataFrame:
    """Each turn's part of the training text and where the loss counts.

    Adds ``formatted`` and the range ``loss_start``, ``loss_chars`` of characters in it that an
    assistant says; the range is empty for other roles. The parts of a conversation, put together in
    order, are its training text; they stay apart so that a conversation may have any length.
    """
    header = F.concat(F.lit(TURN_START), _escaped(F.col("role"), "|\n"), F.lit("\n"))
    body = _escaped(F.col("text"))
    said = F.col("role") == ASSISTANT
    return turns.select("*", F.concat(header, body, F.lit(TURN_END)).alias("formatted"),
                        F.length(header).alias("loss_start"),
                        F.when(said, F.length(body)).otherwise(0).alias("loss_chars"))


_TURN = re.compile(r"### ((?:\\.|[^\\\n])*)\n(.*?)\n</turn>\n", re.DOTALL)
_ESCAPE = re.compile(r"\\(.)", re.DOTALL)


def unescape(text: str) -> str:
    return _ESCAPE.sub(r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a training text."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Reads the training texts back and sums up each conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text, line feed for each
    turn), ``loss_chars`` and ``loss_sha256`` (of what the loss counts, without escapes) and
    ``formatted_chars``. Turns go by ``turn``, null first, then role and text. Rows pass one by one in
    that order, so a conversation of any length needs no more memory than its longest turn.
    """
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished() -> pa.RecordBatch:
            row = (conversation, turns, seen.hexdigest(), learned, said.hexdigest(), chars)
            types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        names = [f.split()[0] for f in schema.split(", ")]
        started, conversation = False, None
        for batch in batches:
            for part in batch.to_pylist():
                if not started or part["conv_id"] != conversation:
                    if started:
                        yield finished()
                    started, conversation = True, part["conv_id"]
                    seen, said, turns, learned, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
                for role, text in read_turns(part["formatted"]):
                    seen.update(f"{role}\n{text}\n".encode())
                    turns += 1
                masked = unescape(part["formatted"][part["loss_start"]:part["loss_start"] + part["loss_chars"]])
                said.update(masked.encode())
                learned += len(masked)
                chars += len(part["formatted"])
        if started:
            yield finished()

    return (formatted.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text", "formatted",
                             "loss_start", "loss_chars")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "formatted", "loss_start", "loss_chars").mapInArrow(digest, schema))
