"""SentencePiece tokens of whole texts: exact byte-pair encoding without a merge queue.

The encoder walks a text from left to right and tries the longest piece first. Two neighbours are
right if merging their joined text gives back just these two; a sequence whose neighbours are all
right is the one that merging the whole text would give. Where no piece fits, the position is
marked as failed and the walk steps back, so no position fails twice and the work stays linear.
Answers are remembered for each word and each pair of pieces.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import slices

SPACE = "▁"
_UNITS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: What an encoder remembers at most: bytes of words, each with what an entry takes, and pairs of pieces.
_WORD_BYTES, _MOST_PAIRS, _ENTRY_BYTES = 24 << 20, 400_000, 100


class PieceEncoder:
    """Encodes with a byte-pair model that leaves texts as they are and marks spaces.

    ``model`` is the content of a model file. The model may hold no piece with a space after
    another character, so that a text can be cut where words begin.
    """

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        special = [self.library.is_control(i) or self.library.is_unknown(i)
                   or self.library.is_byte(i) for i in range(size)]
        self.pieces = {self.library.id_to_piece(i): i for i in range(size) if not special[i]}
        if any(SPACE in p.lstrip(SPACE) for p in self.pieces):
            raise ValueError("the model joins words, which this encoder does not support")
        self.texts = {i: p for p, i in self.pieces.items()}
        self.scores = {p: self.library.get_score(i) for p, i in self.pieces.items()}
        self.bytes = {b: self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)}
        self.lengths = [len(self.texts.get(i, "")) for i in range(size)]
        self.matcher = ahocorasick.Automaton()
        for piece, i in self.pieces.items():
            self.matcher.add_word(piece, i)
        self.matcher.make_automaton()
        self.shorter = [self.next_shorter(i) for i in range(size)]
        self.reach = max(self.lengths)
        # For each left neighbour, and last for the start of a text: what its ``follower`` is.
        self.followers: list[dict[int | None, int | None]] = [{} for _ in range(size + 1)]
        self.pairs = 0
        self.forget_words()

    def forget_words(self) -> None:
        self.units: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held = 0

    def merge_short(self, text: str) -> list[str]:
        """The same as ``merge``; quicker for a few characters, slower for many."""
        parts, score = list(text), self.scores.get
        while len(parts) > 1:
            found = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(found)
            if best == -np.inf:
                break
            at = found.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def merge(self, text: str) -> list[str]:
        """Merge the best-scored neighbours, the leftmost first among equals, until none is left."""
        parts: list[str | None] = list(text)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(parts):
                joined = parts[left] + parts[right]
                if joined in self.scores:
                    heapq.heappush(queue, (-self.scores[joined], left, right, joined))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while queue:
            _, left, right, joined = heapq.heappop(queue)
            if parts[left] is None or parts[right] is None or parts[left] + parts[right] != joined:
                continue
            parts[left], parts[right] = joined, None
            after[left] = after[right]
            if after[right] < len(parts):
                before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [p for p in parts if p is not None]

    def fits(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left``, or start a text if ``left`` is -1."""
        if left < 0:
            right_alone = self.texts[right]
            return self.merge_short(right_alone) == [right_alone]
        a, b = self.texts[left], self.texts[right]
        return self.merge_short(a + b) == [a, b]

    def follower(self, left: int, piece: int | None) -> int | None:
        """The longest piece that ``piece`` starts with, itself included, that may follow ``left``."""
        if piece is None:
            return None
        known = self.followers[left]
        if piece not in known:
            found = piece if self.fits(left, piece) else self.follower(left, self.shorter[piece])
            self.pairs += 1
            if self.pairs > _MOST_PAIRS:
                self.pairs = 0
                for pairs in self.followers:
                    pairs.clear()
            known[piece] = found
        return known[piece]

    def next_shorter(self, piece: int) -> int | None:
        """The longest other piece that ``piece`` starts with."""
        text = self.texts.get(piece, "")
        return next((self.pieces[text[:n]] for n in range(len(text) - 1, 0, -1)
                     if text[:n] in self.pieces), None)

    def longest(self, text: str, at: int) -> int:
        """The longest piece that starts at ``at``."""
        return next(self.matcher.iter_long(text[at:at + self.reach]))[1]

    def walk(self, text: str) -> list[int]:
        """Ids of a text all of whose characters are pieces."""
        length, followers, next_shorter = self.lengths, self.followers, self.shorter
        # One pass takes the longest piece each time. It tells the longest piece of every start the
        # walk reaches until it has to take a shorter one; starts off that path are looked up.
        starts: dict[int, int] = {}
        at = 0
        for _, piece in self.matcher.iter_long(text):
            starts[at] = piece
            at += length[piece]
        tokens: list[int] = []
        failed: set[int] = set()
        at, piece, last = 0, starts[0], -1
        while True:
            fitting = followers[last].get(piece) or self.follower(last, piece)
            if fitting is None:
                failed.add(at)
                piece = tokens.pop()
                last = tokens[-1] if tokens else -1
                at -= length[piece]
                continue
            end = at + length[fitting]
            if end in failed:
                # A start whose shortest piece leads nowhere fails itself on the next turn.
                piece = next_shorter[fitting]
                continue
            tokens.append(fitting)
            if end == len(text):
                return tokens
            at, last = end, fitting
            piece = starts.get(end)
            if piece is None:
                piece = starts[end] = self.longest(text, end)

    def encode_unit(self, unit: str) -> list[int]:
        """Ids of a word with the spaces before it. Characters without a piece become bytes; those
        never merge, so they part the text. Runs of spaces, whose pieces all score alike, are
        merged outright."""
        if self.pieces.keys() >= set(unit):
            return self._known(unit)
        ids: list[int] = []
        start = 0
        for i, char in enumerate(unit):
            if char not in self.pieces:
                ids += self._known(unit[start:i])
                ids += [self.bytes[b] for b in char.encode()]
                start = i + 1
        return ids + self._known(unit[start:])

    def _known(self, text: str) -> list[int]:
        if SPACE * 2 in text:
            return [self.pieces[p] for p in self.merge(text)]
        return self.walk(text) if text else []

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text. Words are remembered as the bytes of their ids, ready to join."""
        if not text:
            return np.empty(0, np.int32)
        if "  " in text or text[0] == " " or text[-1] == " " or SPACE in text:
            units = _UNITS.findall(SPACE + text.replace(" ", SPACE))
        else:
            units = (SPACE + text.replace(" ", " " + SPACE)).split(" ")
        known = self.units
        if self.held > _WORD_BYTES:
            # What is still in use moves back from the older half on its next use.
            self.older, known = known, {}
            self.units, self.held = known, 0
        found = list(map(known.get, units))
        for i, ids in enumerate(found):
            if ids is None:
                unit = units[i]
                ids = known.get(unit) or self.older.get(unit)
                found[i] = known[unit] = ids = ids or array("i", self.encode_unit(unit)).tobytes()
                self.held += len(unit) + len(ids) + _ENTRY_BYTES
        return np.frombuffer(b"".join(found), np.int32)


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


@lru_cache(maxsize=1)
def _decoder(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def encode_texts(docs: DataFrame, model_path: str, batch_rows: int = 256) -> DataFrame:
    """``doc_id`` and the token ``ids`` of each whole ``text``; null and empty texts have none.

    One row for each input row, without begin and end marks. The driver reads the model file, less
    than a megabyte, and sends it along.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for rows in slices(batches, batch_rows):
            ids = [encoder.encode(t.as_py() or "") for t in rows["text"]]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([rows["doc_id"], lists], ["doc_id", "ids"])
        # The process goes on with other tasks, which may need the memory.
        encoder.forget_words()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>")


def decode_ids(tokens: DataFrame, model_path: str, batch_rows: int = 256) -> DataFrame:
    """All columns of ``tokens`` and the ``text`` that its ``ids`` stand for; null ids give ''."""
    with open(model_path, "rb") as file:
        model = file.read()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _decoder(model)
        for rows in slices(batches, batch_rows):
            ids, ends = rows["ids"].flatten().to_numpy().tolist(), np.cumsum(
                pc.fill_null(pc.list_value_length(rows["ids"]), 0).to_numpy(zero_copy_only=False)).tolist()
            texts = library.decode([ids[a:b] for a, b in zip([0, *ends], ends)])
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())],
                                             [*rows.schema.names, "text"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(decode, f"{fields}, text string")


def digest_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Each document's number of tokens and digests of its ids and of the text they decode to."""
    decoded = decode_ids(encode_texts(docs, model_path), model_path)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256)
                          .alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def model_in_environment() -> str:
    """The 32k-piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_tokens(spark, sf_dir: str) -> DataFrame:
    """Token digests of every document."""
    return digest_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), model_in_environment())
