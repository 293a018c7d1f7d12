"""Benchmark decontamination: find test questions and answers inside training texts.

One Aho-Corasick automaton holds the normalised items and reads each text once.  Its patterns are
not the overlapping windows themselves but the consecutive blocks of seven words of each item: any
window of 13 words contains one of them whole.  From such a block the match is extended to both
sides, and counts if it spans a window.  That keeps the automaton about as large as the items.
"""

from __future__ import annotations

import math
from functools import cached_property, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topup_pulse.llm.samples import stored
from topup_pulse.llm.texts import WORD_BYTES, plain_words, text_bytes

#: UTF-8 bytes of item text in one automaton; a larger set of items is searched in several passes.
BLOCK_BYTES = 8 << 20
_MATCH = "n_words long, runs array<struct<first:long,last:long,start:long,end:long>>, items array<string>"


class Scanner:
    """Finds the items of one block; the automaton is built on first use, in the task."""

    def __init__(self, items: list[tuple[str, bytes]], window: int) -> None:
        self.items = items
        self.window = window

    def __getstate__(self) -> dict:
        return {"items": self.items, "window": self.window}

    @cached_property
    def words(self) -> list[list[bytes]]:
        return [plain_words(text) for _, text in self.items]

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Blocks of words with spaces around, each with its length and its places in the items."""
        length = (self.window + 1) // 2
        places: dict[str, tuple[int, list[tuple[int, int]]]] = {}
        for item, words in enumerate(self.words):
            whole = len(words) < self.window
            for at in range(0, 1 if whole else len(words) - length + 1, length):
                block = words if whole else words[at : at + length]
                if block:
                    places.setdefault(f" {b' '.join(block).decode('latin-1')} ", (len(block), []))[1].append((item, at))
        built = ahocorasick.Automaton()
        for pattern, found in places.items():
            built.add_word(pattern, found)
        built.make_automaton()
        return built

    def scan(self, text: bytes) -> dict:
        """The number of words, the runs of matching words, and the ids of the items found."""
        words = plain_words(text)
        found: set[int] = set()
        spans: set[tuple[int, int]] = set()
        if words and len(self.automaton):
            joined = b" " + b" ".join(words) + b" "
            spaces = counted = 0
            for end, (length, places) in self.automaton.iter(joined.decode("latin-1")):
                # Matches come by their ends, so spaces are counted onward; a block has one more than words.
                spaces, counted = spaces + joined.count(b" ", counted, end + 1), end + 1
                first = spaces - length - 1
                for item, at in places:
                    span = self._extend(words, first, self.words[item], at, length)
                    if span:
                        found.add(item)
                        spans.add(span)
        return {"n_words": len(words), "runs": _located(text, spans), "items": sorted({self.items[i][0] for i in found if self.items[i][0] is not None})}

    def _extend(self, words: list[bytes], first: int, item: list[bytes], at: int, length: int) -> tuple[int, int] | None:
        """The words around a matching block that match too, if they span a window or the whole short item."""
        low, high = 0, length
        while first + low > 0 and at + low > 0 and words[first + low - 1] == item[at + low - 1]:
            low -= 1
        while first + high < len(words) and at + high < len(item) and words[first + high] == item[at + high]:
            high += 1
        return (first + low, first + high) if high - low >= min(self.window, len(item)) else None


def _located(text: bytes, spans: set[tuple[int, int]]) -> list[dict]:
    """Runs of words, overlapping ones joined, with their character offsets in the original text."""
    runs: list[list[int]] = []
    for first, last in sorted(spans):
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], last)
        else:
            runs.append([first, last])
    if not runs:
        return []
    inside = np.frombuffer(b" " + text.translate(WORD_BYTES) + b" ", np.uint8) != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    characters = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    return [
        {"first": a, "last": b, "start": int(characters[edges[2 * a]]), "end": int(characters[edges[2 * b - 1]])}
        for a, b in runs
    ]


def _words_in(runs: Column) -> Column:
    """The number of words in the union of word runs."""
    step = lambda held, run: F.struct(
        (held.total + F.greatest(F.lit(0), run.last - F.greatest(run.first, held.reach))).alias("total"),
        F.greatest(held.reach, run.last).alias("reach"),
    )
    none = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("reach"))
    return F.aggregate(F.array_sort(runs), none, step, lambda held: held.total)


def find_items(documents: DataFrame, items: DataFrame, *, window: int = 13, share: int = 20) -> DataFrame:
    """``documents`` with what they hold of ``items`` (``item_id``, ``text``).

    Adds ``n_words``; ``n_hit``, the words inside any ``window`` consecutive words of an item, or a
    whole item that is shorter; ``runs``, those words with their character offsets in the original
    text; ``items``, the sorted ids as text; and ``contaminated``, true if at least one word in
    ``share`` is hit.  Columns of these names are replaced.  Null and empty texts have no words and
    are clean; items without words are never found; items with a null id mark words but have no id.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    block = F.pmod(F.xxhash64("text"), F.lit(blocks))
    text = F.sha2("text", 256)

    def scan(number: int) -> Column:
        rows = items.where((block == number) & F.col("text").isNotNull()).select(F.col("item_id").cast("string"), "text").distinct()
        return _scan_udf(Scanner([(r[0], r[1].encode()) for r in rows.toLocalIterator()], window))("text")

    if blocks == 1:
        found = documents.withColumn("__match", scan(0)).withColumns({"__runs": F.col("__match").runs, "__items": F.col("__match").getField("items")})
    else:
        # One pass for each block, so that neither the driver nor a task ever holds two.
        hits = []
        for number in range(blocks):
            matches = documents.select(text.alias("__text"), scan(number).alias("match")).where(F.size("match.runs") > 0)
            hits.append(stored(matches.dropDuplicates(["__text"]).select("__text", "match.runs", "match.items"), "item-hits"))
        merged = reduce(DataFrame.unionAll, hits).groupBy("__text").agg(
            F.flatten(F.collect_list("runs")).alias("__runs"), F.flatten(F.collect_list("items")).alias("__items")
        )
        counted = documents.withColumns({"__match": _scan_udf(Scanner([], window))("text"), "__text": text})
        found = counted.join(merged, "__text", "left").drop("__text")
        found = found.withColumns({n: F.coalesce(n, F.array().cast(found.schema[n].dataType)) for n in ("__runs", "__items")})
    ids = F.array_sort(F.array_distinct("__items"))
    found = found.withColumns({"n_words": F.col("__match").n_words, "n_hit": _words_in(F.col("__runs")), "runs": F.col("__runs"), "items": ids})
    found = found.withColumn("contaminated", (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words")))
    return found.drop("__match", "__runs", "__items")


def _scan_udf(scanner: Scanner):
    @F.arrow_udf(_MATCH)
    def scan(text: pa.Array) -> pa.Array:
        run = pa.struct([(n, pa.int64()) for n in ("first", "last", "start", "end")])
        kind = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(run)), ("items", pa.list_(pa.string()))])
        return pa.array([scanner.scan(t) for t in text_bytes(text)], kind)

    return scan
