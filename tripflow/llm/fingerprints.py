"""Fingerprints of documents that stay close while few words are edited, by order min-hashing.

The smallest of a text's runs of three words are numbered by occurrence, so that repeats count, and
dealt into bins. Each bin keeps its two smallest by hash, puts them back in text order and hashes the pair.
The share of bins in which two texts agree falls with their edit distance: it notices changed, added
and repeated words as well as words that trade places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_WORDS = 3
BINS = 32
#: The smallest different runs of a text, from which the bins are filled: eight for each bin, so that
#: in a text with as many runs about one bin in 300 gets fewer than the two it keeps.
CANDIDATES = 8 * BINS
SEPARATORS = r"[\x20\x09-\x0D]+"
EMPTY_BIN = "-" * 8


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _runs(words: Column) -> Column:
    """Hashes of each run of three word hashes, or of all words if there are fewer."""
    few = F.when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))
    return F.when(F.size(words) < RUN_WORDS, few).otherwise(F.transform(
        F.sequence(F.lit(0), F.size(words) - RUN_WORDS),
        lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(RUN_WORDS)))))


def _binned(runs: Column) -> Column:
    """The occurrences of the smallest runs, numbered for each run, in the order of their bins."""
    def number(placed: Column, few: Column) -> Column:
        names = F.transform(placed, lambda p: p["run"])
        starts = _let(names, lambda n: F.transform(few, lambda run: F.array_position(n, run).cast("int")))
        item = lambda p, n: F.struct(F.pmod(F.xxhash64(p["run"], n), F.lit(BINS)).cast("int").alias("bin"),
                                     p["run"].alias("run"), n.alias("n"), p["at"].alias("at"))
        return _let(starts, lambda s: F.flatten(F.transform(s, lambda start, i: F.transform(
            F.slice(placed, start, F.coalesce(F.get(s, i + 1), F.size(placed) + 1) - start), item))))

    def occurrences(top: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.size(runs) - 1), lambda i: F.get(runs, i) <= top)
        return F.when(F.size(runs) > 0, F.transform(
            places, lambda i: F.struct(F.get(runs, i).alias("run"), i.alias("at"))))

    smallest = F.slice(F.sort_array(F.array_distinct(runs)), 1, CANDIDATES)
    return _let(smallest, lambda few: _let(F.array_max(few), lambda top: _let(
        F.sort_array(occurrences(top)), lambda placed: F.sort_array(number(placed, few)))))


def _signatures(items: Column) -> Column:
    """For each bin a hash of its two smallest occurrences in the order in which the text has them."""
    def signature(a: Column, b: Column, number: Column) -> Column:
        pair = F.when(F.coalesce(b["bin"] != number, F.lit(True)), F.xxhash64(a["run"], a["n"])).when(
            a["at"] < b["at"], F.xxhash64(a["run"], a["n"], b["run"], b["n"])).otherwise(
            F.xxhash64(b["run"], b["n"], a["run"], a["n"]))
        return F.lower(F.right(F.lpad(F.hex(pair), 16, "0"), F.lit(8)))

    bins = F.transform(items, lambda x: x["bin"])
    return _let(bins, lambda known: F.transform(
        F.sequence(F.lit(0), F.lit(BINS - 1)),
        lambda number: _let(F.array_position(known, number).cast("int"), lambda at: F.when(
            at == 0, F.lit(EMPTY_BIN)).otherwise(signature(F.get(items, at - 1), F.get(items, at), number)))))


def fingerprint(text: Column) -> Column:
    """32 groups of 8 characters. A text of fewer than three words is one run; a text without words
    has only empty bins, as has null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    words = _let(trimmed, lambda t: F.when(t == "", F.array().cast("array<bigint>")).otherwise(
        F.transform(F.split(t, SEPARATORS), lambda w: F.xxhash64(w))))
    return _let(words, lambda w: _let(_runs(w), lambda r: _let(
        _binned(r), lambda items: F.concat_ws("", _signatures(items)))))


def likeness(a: Column, b: Column) -> Column:
    """The share of bins in which two fingerprints agree, of those that either one fills. Two texts
    without words are alike."""
    part = lambda print_, i: F.substring(print_, i * 8 + 1, F.lit(8))
    bins = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)),
                       lambda i: F.struct(part(a, i).alias("a"), part(b, i).alias("b")))
    used = F.filter(bins, lambda x: (x["a"] != EMPTY_BIN) | (x["b"] != EMPTY_BIN))
    return F.when(a == b, F.lit(1.0)).otherwise(_let(used, lambda u: F.size(
        F.filter(u, lambda x: x["a"] == x["b"])) / F.greatest(F.size(u), F.lit(1))))
