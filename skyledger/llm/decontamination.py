"""Finding benchmark items in documents by Wu-Manber search over words.

Each run of ten consecutive words of an item is a pattern; an item of fewer words is
one pattern.  Patterns of equal length share a table of shifts: the last two words
of the text at hand say how far the next possible match is, which for most of a
clean text is nearly a whole pattern.  Where the shift is zero, the two words also
select the few patterns that end in them, which are compared word by word.

Words are maximal runs of ASCII letters and digits, in lower case, and of any
characters beyond ASCII.

Results for odd input: a null or empty text has no words and no hits; items without
words are never found; items without an id make words hit but aren't listed; an id
that several items share is listed once.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Consecutive words that make a match.
WINDOW_WORDS = 10

#: Words of the text that select a shift.
_BLOCK = 2

#: Characters of benchmark text in one set of tables, which take some 150 bytes each; more takes further passes.
TABLE_CHARS = 1_000_000

_SEPARATORS = [b for b in range(0x80) if not chr(b).isalnum()]
_TO_WORDS = bytes(0x20 if b in _SEPARATORS else b for b in bytes(range(256)).lower())

_FOUND = "struct<n_words: bigint, hits: array<array<int>>, items: array<string>>"
_FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.list_(pa.int32()))), ("items", pa.list_(pa.string()))])


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_TO_WORDS).split()


class Patterns:
    """Patterns of ``length`` words, each with the ids of the items that hold it."""

    def __init__(self, length: int, items: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(_BLOCK, length)
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], list[tuple[list[bytes], set[str]]]] = defaultdict(list)
        for words, ids in items.items():
            for end in range(self.block, length + 1):
                block = words[end - self.block : end]
                self.shifts[block] = min(length - end, self.shifts.get(block, length))
            self.ending[words[-self.block :]].append((list(words), ids))

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Where in ``words`` a pattern starts, with its items."""
        farthest, shifts, block, end = self.length - self.block + 1, self.shifts, self.block, self.length
        while end <= len(words):
            last = tuple(words[end - block : end])
            shift = shifts.get(last, farthest)
            if shift:
                end += shift
                continue
            for pattern, ids in self.ending[last]:
                if words[end - self.length : end] == pattern:
                    yield end - self.length, ids
            end += 1


def compile_patterns(items: list[tuple[str | None, str | None]], window: int = WINDOW_WORDS) -> list[Patterns]:
    """Search tables for (id, text) items, one for each length of pattern."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for at in range(len(words) - length + 1 if length else 0):
            by_length[length][tuple(words[at : at + length])] |= {item} if item is not None else set()
    return [Patterns(length, patterns) for length, patterns in sorted(by_length.items())]


def _scan(text: str | None, tables: list[Patterns], before: dict | None) -> dict:
    """Hits in one text, together with those of an earlier pass."""
    words = words_of(text)
    hit, items = bytearray(len(words)), set()
    if before:
        items.update(before["items"])
        for start, end in before["hits"]:
            hit[start:end] = b"\1" * (end - start)
    for table in tables:
        for start, ids in table.search(words):
            hit[start : start + table.length] = b"\1" * table.length
            items |= ids
    runs = [[m.start(), m.end()] for m in re.finditer(b"\1+", hit)]
    return {"n_words": len(words), "hits": runs, "items": sorted(items)}


def _search(tables: Broadcast):
    @F.arrow_udf(_FOUND)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, before in batches:
            rows = [_scan(t.as_py(), tables.value, b.as_py()) for t, b in zip(texts, before)]
            yield pa.array(rows, _FOUND_ARROW)

    return search


def find_items(
    df: DataFrame, benchmark: DataFrame, text: str = "text", found: str = "found", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``df`` with a column ``found``: number of words, hit ranges of words, items found.

    Benchmarks are small beside a corpus, so their tables go to every task.  One beyond
    ``TABLE_CHARS`` is searched for in several passes, each with a part of its items."""
    items = benchmark.select(F.col(f"`{item_id}`").cast("string").alias("item"), F.col(f"`{item_text}`").alias("words"))
    size = items.agg(F.sum(F.length("words"))).first()[0] or 0
    parts = max(1, math.ceil(size / TABLE_CHARS))
    column = F.lit(None).cast(_FOUND)
    for part in range(parts):
        mine = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(parts)) == part)
        tables = df.sparkSession.sparkContext.broadcast(compile_patterns([tuple(r) for r in mine.collect()]))

        df = df.withColumn(found, _search(tables)(F.col(f"`{text}`"), column))
        column = F.col(f"`{found}`")
        if part < parts - 1:
            df = df.checkpoint()  # so that a worker holds one part's tables at a time
    return df


def hit_words(hits: Column) -> Column:
    """Number of words inside the hit ranges."""
    return F.aggregate(hits, F.lit(0).cast("long"), lambda n, run: n + run[1] - run[0])
