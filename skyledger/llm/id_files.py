"""Files of token ids: Simple-8b words in blocks that follow document order.

A block packs the ids of whole documents, in 64-bit words.  The upper four bits of
a word select how many ids it holds and in how many bits each; one selector is an
escape, for a value of more than 60 bits in the next word.  Each block lists its
documents with the ends of their ids, and how many ids its shard has before it, so
that blocks can be decoded on their own, in any order, by array operations.

The container is Parquet, which Spark writes to and reads from any store, with one
row per block.  Shards are ranges of the document key, written by one task each.

Results for odd input: a null or empty text has the end id only; null keys come
first; repeated keys keep all their rows, next to each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.segments import SegmentEncoder

#: Bits of each value by selector, from 1 on; selector 0 is the escape.
WIDTHS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
_COUNTS = np.array([1, *(60 // w for w in WIDTHS)])

#: A block is closed once it has so many ids.
BLOCK_IDS = 65_536

_BLOCKS = "shard int, block int, ids_before long, n_ids long, doc_ids array<long>, ends array<long>, words binary"


_LIMITS = np.array([1 << w for w in WIDTHS], dtype=np.uint64)
#: The narrowest selector for each value of up to 16 bits.
_NEEDED = (np.searchsorted(_LIMITS, np.arange(1 << 16, dtype=np.uint64), side="right") + 1).astype(np.int8)


def _needed(values: np.ndarray) -> np.ndarray:
    """The narrowest selector that holds each value; one more than there are for an escape."""
    out = _NEEDED[np.minimum(values, np.uint64(0xFFFF)).astype(np.int64)]
    large = np.flatnonzero(values > 0xFFFF)
    out[large] = np.searchsorted(_LIMITS, values[large], side="right") + 1
    return out


def pack(values: np.ndarray) -> np.ndarray:
    """Simple-8b words of unsigned 64-bit values."""
    values = np.asarray(values, dtype=np.uint64)
    n = len(values)
    need = np.zeros(n + 60, dtype=np.int8)  # zeros behind the end fit any selector
    need[:n] = _needed(values)
    select = np.zeros(n, dtype=np.int8)
    for s in range(len(WIDTHS), 0, -1):
        over = np.concatenate([[0], np.cumsum(need > s, dtype=np.int32)])
        select[over[_COUNTS[s] : _COUNTS[s] + n] == over[:n]] = s
    starts, at, following = [], 0, (np.arange(n) + _COUNTS[select]).tolist()
    while at < n:
        starts.append(at)
        at = following[at]
    starts = np.array(starts, dtype=np.int64)
    chosen = select[starts]
    # An escaped value takes a second word.
    places = np.arange(len(starts)) + np.concatenate([[0], np.cumsum(chosen == 0)[:-1]]) if n else starts
    words = np.zeros(len(starts) + int((chosen == 0).sum()), dtype=np.uint64)
    padded = np.concatenate([values, np.zeros(60, dtype=np.uint64)])
    for s in np.unique(chosen):
        mine = chosen == s
        if s == 0:
            words[places[mine] + 1] = values[starts[mine]]
            continue
        word = np.full(int(mine.sum()), int(s) << 60, dtype=np.uint64)
        for k in range(_COUNTS[s]):
            word |= padded[starts[mine] + k] << np.uint64(k * WIDTHS[s - 1])
        words[places[mine]] = word
    return words


def unpack(words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that ``words`` hold."""
    words = np.asarray(words, dtype=np.uint64)
    select = (words >> np.uint64(60)).astype(np.int64)
    # Only escapes have selector 0, but the raw word behind one may look like any.
    raw = np.zeros(len(words), dtype=bool)
    for i in np.flatnonzero(select == 0):
        if not raw[i]:
            raw[i + 1] = True
    counts = np.where(raw, 0, _COUNTS[np.where(raw, 0, select)])
    ends = np.cumsum(counts)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint64)
    for s in np.unique(select[~raw]):
        mine = np.flatnonzero((select == s) & ~raw)
        if s == 0:
            out[ends[mine] - 1] = words[mine + 1]
            continue
        mask = np.uint64((1 << WIDTHS[s - 1]) - 1)
        first = ends[mine] - counts[mine]
        for k in range(_COUNTS[s]):
            out[first + k] = (words[mine] >> np.uint64(k * WIDTHS[s - 1])) & mask
    return out[:n]


#: 2 for a comma or full stop, 1 for other marks, by Latin-1 code.
_MARKS = bytes(2 if chr(c) in ",." else int(not (chr(c).isalnum() or chr(c) in "\t\n\v\f\r \x85\xa0")) for c in range(256))


def _cut(text: str) -> list[str]:
    """A text at its blanks, and in common cases before commas and full stops.

    The tokenizer lowers case and splits letters from marks, so doing that first gives the
    same ids and fewer distinct segments.  It also composes accents and keeps runs of marks
    together, so texts with characters beyond Latin-1 or with a comma or full stop after
    another mark are only cut at blanks."""
    try:
        marks = text.encode("latin-1").translate(_MARKS)
    except UnicodeEncodeError:
        marks = None
    if marks is None or b"\1\2" in marks or b"\2\2" in marks:
        return text.replace("\n", " ").split(" ")
    return text.lower().replace(",", " ,").replace(".", " .").replace("\n", " ").split(" ")


def _lower_letters(segment: str) -> bool:
    return segment.isalpha() and segment.islower() and max(segment) <= "\xff"


def write_ids(df: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode column ``text``, append ``end_id`` to each document, and write files at ``path``.

    The tokenizer must drop white space, as word-level ones do, so that a text may be
    cut at its blanks.  Documents are in ascending order of ``key`` over all files."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = df.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SegmentEncoder(spec.value, _cut, _lower_letters)
        shard, before, number = TaskContext.get().partitionId(), 0, 0
        keys: list[int | None] = []
        parts: list[bytes] = []

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(p) // 4 for p in parts])
            words = pack(np.frombuffer(b"".join(parts), dtype="<u4"))
            row = [shard, number, before, int(ends[-1]), keys, ends.tolist(), words.astype("<u8").tobytes()]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = ["shard", "block", "ids_before", "n_ids", "doc_ids", "ends", "words"]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

        held = 0
        for batch in batches:
            for i in range(0, batch.num_rows, 100):
                part = batch.slice(i, 100)
                for k, ids in zip(part.column(0).to_pylist(), encoder.ids(part.column(1).to_pylist())):
                    keys.append(k)
                    parts.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= BLOCK_IDS:
                        yield block()
                        before, number, held, keys, parts = before + held, number + 1, 0, [], []
        if keys:
            yield block()

    rows = df.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(blocks, _BLOCKS).write.parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files at ``path``: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    unsigned 32-bit integers, the end id included."""
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    # One row per shard, that is per written file, so this stays small.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("in_shard"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("in_shard").over(earlier), F.lit(0)).alias("shard_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(np.frombuffer(row["words"], dtype="<u8"), row["n_ids"]).astype("<u4")
                ends = np.array(row["ends"], dtype=np.int64)
                begins = np.concatenate([[0], ends[:-1]])
                columns = [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(begins + row["first"]),
                    pa.array(ends - begins),
                    pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    placed = blocks.join(F.broadcast(starts), "shard").select(
        (F.col("shard_start") + F.col("ids_before")).alias("first"), "n_ids", "doc_ids", "ends", "words"
    )
    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
