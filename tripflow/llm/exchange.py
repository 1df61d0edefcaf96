"""Finding out which 64-bit hashes occur in more than one block, without moving rows.

Each block sends its sorted distinct hashes, Golomb-Rice coded, to owners of equal hash ranges. An
owner merges what it gets and answers each block with a bitmap: one bit for each hash sent, set if
another block holds it too. A hash that fills a third of all rows still travels once for each
block, so no owner is overloaded. An owner's load is set by ``owner_bits``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

MESSAGE_SCHEMA = "owner int, block long, n int, width int, highs binary, lows binary"
_MESSAGES = pa.schema([("owner", pa.int32()), ("block", pa.int64()), ("n", pa.int32()),
                       ("width", pa.int32()), ("highs", pa.binary()), ("lows", pa.binary())])
REPLY_SCHEMA = "owner int, block long, n int, bits binary"


def encode(values: np.ndarray, start: int = 0) -> tuple[int, bytes, bytes]:
    """Golomb-Rice code of ascending 64-bit values above ``start``: the gaps' low bits at a fixed
    width, and their high parts as runs of zeros ended by a one."""
    gaps = np.diff(values, prepend=np.uint64(start))
    mean = (int(values[-1]) - start) // len(values)
    width = max(0, mean.bit_length() - 1)
    ends = np.cumsum((gaps >> np.uint64(width)).astype(np.int64) + 1) - 1
    highs = np.zeros(int(ends[-1]) + 1, np.uint8)
    highs[ends] = 1
    lows = np.unpackbits(gaps.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)[:, 64 - width:]
    return width, np.packbits(highs).tobytes(), np.packbits(lows).tobytes()


def decode(n: int, width: int, highs: bytes, lows: bytes, start: int = 0) -> np.ndarray:
    """The values that ``encode`` was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(highs, np.uint8)))[:n]
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(width)
    if width:
        bits = np.zeros((n, 64), np.uint8)
        bits[:, 64 - width:] = np.unpackbits(np.frombuffer(lows, np.uint8),
                                             count=n * width).reshape(n, width)
        gaps |= np.packbits(bits, axis=1).view(">u8").ravel().astype(np.uint64)
    return np.cumsum(gaps, dtype=np.uint64) + np.uint64(start)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values in ascending order, each once, and which of them occur more than once."""
    ordered = np.sort(values)
    first = np.ones(len(ordered), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    starts = np.flatnonzero(first)
    return ordered[starts], np.diff(starts, append=len(ordered)) > 1


def contained(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Which ``values`` are among the ``ascending`` ones."""
    if not len(ascending):
        return np.zeros(len(values), bool)
    at = np.searchsorted(ascending, values)
    at[at == len(ascending)] = 0
    return ascending[at] == values


def owner_bits_for(rows: float, rows_per_owner: int = 2_000_000) -> int:
    """So many leading hash bits name the owner that each gets about ``rows_per_owner`` hashes."""
    return max(0, math.ceil(math.log2(max(1.0, rows / rows_per_owner))))


def messages(block: int, hashes: np.ndarray, owner_bits: int) -> pa.Table:
    """What a block sends: one row for each owner. ``hashes`` are ascending and distinct."""
    starts = [o << (64 - owner_bits) for o in range(1 << owner_bits)]
    cuts = [*np.searchsorted(hashes, np.array(starts, np.uint64)), len(hashes)]
    rows = []
    for owner, start in enumerate(starts):
        part = hashes[cuts[owner]:cuts[owner + 1]]
        if len(part):
            rows.append((owner, block, len(part), *encode(part, start)))
    columns = list(zip(*rows)) if rows else [[] for _ in _MESSAGES]
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, _MESSAGES)], schema=_MESSAGES)


def repeated_elsewhere(sent: DataFrame, owner_bits: int) -> DataFrame:
    """The owners' answers to all ``messages``: a bitmap for each block and owner."""
    def answer(got: pd.DataFrame) -> pd.DataFrame:
        start = int(got.owner.iloc[0]) << (64 - owner_bits)
        parts = [decode(m.n, m.width, m.highs, m.lows, start) for m in got.itertuples()]
        everything = np.sort(np.concatenate(parts))
        repeated = everything[1:][everything[1:] == everything[:-1]]
        bits = [np.packbits(contained(p, repeated)).tobytes() for p in parts]
        return pd.DataFrame({"owner": got.owner, "block": got.block, "n": got.n, "bits": bits})

    return sent.groupBy("owner").applyInPandas(answer, REPLY_SCHEMA)


def flags(replies: pa.Table) -> np.ndarray:
    """A block's answers in the order of the hashes it sent."""
    rows = sorted(replies.to_pylist(), key=lambda r: r["owner"])
    parts = [np.unpackbits(np.frombuffer(r["bits"], np.uint8), count=r["n"]) for r in rows]
    return np.concatenate(parts).astype(bool) if parts else np.zeros(0, bool)
