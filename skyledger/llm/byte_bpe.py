"""Byte-level BPE encoding and decoding from a file of byte ranks.

The vocabulary file lists every token's bytes (base64) with its rank, which is
also its id.  ``tokenizers`` merges printable characters rather than bytes, so
each byte gets a character of its own; merges follow from the ranks.  Decoding
maps ids back to bytes, and only whole texts back to characters, because a
character's bytes may be split over several tokens.

Results for odd input: a null or empty text has no ids; ids decode to empty bytes
where there are none; an existing column with the name of a new one is replaced.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm.segments import SegmentEncoder, byte_characters

#: Splits a text into the pieces within which bytes are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Unicode white space, as the split pattern's \s has it.
_BLANK = "".join(map(chr, (*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
#: No piece has white space after another character, so a text may be cut there.
_SEGMENT = re.compile(f"[{_BLANK}]*[^{_BLANK}]+|[{_BLANK}]+")

#: Texts encoded at a time, to bound what a worker holds besides its Arrow batch.
_SLICE = 500


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _whole(segment: str) -> bool:
    """Whether the split pattern leaves a segment whole: letters, with a blank before them or not."""
    return (segment[1:] if segment[0] == " " else segment).isalpha()


def tokenizer_json(ranks: dict[bytes, int]) -> str:
    """A ``tokenizers`` tokenizer that merges as the ranks say, as JSON."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    characters = byte_characters()
    shown = {token: "".join(characters[b] for b in token) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.get):
        halves = [(token[:i], token[i:]) for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        halves.sort(key=lambda pair: (ranks[pair[0]], ranks[pair[1]]))
        merges += [(shown[a], shown[b]) for a, b in halves]
    tokenizer = Tokenizer(models.BPE({shown[t]: r for t, r in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer.to_str()


def _lists(values: list[bytes], dtype: str = "<i4") -> pa.Array:
    """A list array from the packed numbers of each row."""
    ends = np.cumsum([0] + [len(v) // 4 for v in values], dtype=np.int64)
    flat = np.frombuffer(b"".join(values), dtype=dtype)
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat))


@functools.lru_cache(maxsize=1)
def _encoder(spec: str) -> SegmentEncoder:
    """The encoder of a Python worker, which serves task after task."""
    return SegmentEncoder(spec, _SEGMENT.findall, _whole)


def _encoded(spec: str, texts: pa.Array) -> Iterator[list[bytes]]:
    """Packed ids of the texts, some texts at a time."""
    for i in range(0, len(texts), _SLICE):
        yield _encoder(spec).ids(texts.slice(i, _SLICE).to_pylist())


def encode(df: DataFrame, rank_file: str, text: str = "text", ids: str = "ids", offsets: str | None = None) -> DataFrame:
    """``df`` with the token ids of column ``text``, without special tokens.

    ``offsets`` names a further column for each token's [start, end) in characters."""
    spec = df.sparkSession.sparkContext.broadcast(tokenizer_json(read_ranks(rank_file)))

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays([_lists([]), *map(_lists, _encoded(spec.value, batch))])

    @F.arrow_udf(T.ArrayType(T.ArrayType(T.IntegerType())))
    def located(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [_encoder(spec.value).offsets(text).tolist() for text in batch.to_pylist()]
            yield pa.array(rows, pa.list_(pa.list_(pa.int32())))

    source = F.col(f"`{text}`")
    return df.withColumns({ids: encoded(source)} | ({offsets: located(source)} if offsets else {}))


def _token_table(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes of each id."""
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def _joined(table: list[bytes], ids: np.ndarray) -> bytes:
    return b"".join(map(table.__getitem__, ids.tolist()))


def decode(df: DataFrame, rank_file: str, ids: str = "ids", data: str = "decoded", text: str | None = None) -> DataFrame:
    """``df`` with the bytes of column ``ids``; ``text`` names a column for them as characters.

    Ids that end within a character give U+FFFD in the text."""
    table = df.sparkSession.sparkContext.broadcast(_token_table(read_ranks(rank_file)))

    @F.arrow_udf(T.BinaryType())
    def to_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = (batch[i].values for i in range(len(batch)))
            yield pa.array([_joined(table.value, r.to_numpy(zero_copy_only=False)) if r is not None else b"" for r in rows], pa.binary())

    out = df.withColumn(data, to_bytes(F.col(f"`{ids}`")))
    return out.withColumn(text, F.make_valid_utf8(F.col(f"`{data}`").cast("string"))) if text else out


def round_trip(df: DataFrame, rank_file: str, text: str = "text", ids: str = "ids", data: str = "decoded") -> DataFrame:
    """``df`` with the token ids of column ``text`` and the bytes that they decode to.

    Does what ``encode`` and ``decode`` do, in one Python worker per core instead of two."""
    ranks = read_ranks(rank_file)
    shared = df.sparkSession.sparkContext.broadcast((tokenizer_json(ranks), _token_table(ranks)))

    @F.arrow_udf("ids array<int>, data binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spec, table = shared.value
        for batch in batches:
            parts = [(_lists([]), pa.array([], pa.binary()))]
            for packed in _encoded(spec, batch):
                parts.append((_lists(packed), pa.array([_joined(table, np.frombuffer(p, dtype="<i4")) for p in packed], pa.binary())))
            yield pa.StructArray.from_arrays([pa.concat_arrays(column) for column in zip(*parts)], ["ids", "data"])

    out = df.withColumn("\0both", both(F.col(f"`{text}`")))
    return out.withColumns({ids: F.col("\0both.ids"), data: F.col("\0both.data")}).drop("\0both")
