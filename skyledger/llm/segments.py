"""Tokenising texts segment by segment with a bounded cache of what was seen.

Natural text repeats its words, so a tokenizer need only see each distinct segment once
in a while.  A segment's ids are kept as little-endian 32-bit bytes; a text is then the
concatenation of its segments' bytes.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

import numpy as np

#: Segments kept per Python worker in each of two generations, about 250 bytes each.
CACHED_SEGMENTS = 200_000


def byte_characters() -> list[str]:
    """A printable character for each byte: itself if Latin-1 prints it, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class _Cache(dict):
    """Ids by segment, made by ``encode`` where missing."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode = encode

    def __missing__(self, segment: str) -> bytes:
        self[segment] = ids = self._encode(segment)
        return ids


class SegmentEncoder:
    """Encodes texts with a byte-level ``tokenizers`` tokenizer given as its JSON.

    ``cut`` must split a text where no token can span the border, so that the ids of the
    segments in order are the ids of the text.  ``plain`` says whether the tokenizer would
    leave a segment unchanged and whole before it merges bytes; such a segment goes
    straight to the merges."""

    def __init__(self, tokenizer_json: str, cut: Callable[[str], list[str]], plain: Callable[[str], bool]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._merge = self._tokenizer.model.tokenize
        self._cut, self._plain = cut, plain
        self._shown = dict(enumerate(byte_characters()))
        self._ids, self._older = _Cache(self._encode), _Cache(self._encode)

    def _encode(self, segment: str) -> bytes:
        if segment in self._older:
            return self._older[segment]
        if self._plain(segment):
            shown = segment.encode("utf-8").decode("latin-1").translate(self._shown)
            ids = [token.id for token in self._merge(shown)]
        else:
            ids = self._tokenizer.encode(segment, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def ids(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        out = []
        for text in texts:
            if len(self._ids) > CACHED_SEGMENTS:
                self._older, self._ids = self._ids, _Cache(self._encode)
            out.append(b"".join(map(self._ids.__getitem__, self._cut(text))) if text else b"")
        return out

    def offsets(self, text: str | None) -> np.ndarray:
        """Start and end of every token in ``text``, in characters, one row per token.

        A character whose bytes are split over several tokens is in all of them."""
        if not text:
            return np.zeros((0, 2), dtype=np.int32)
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).offsets, dtype=np.int32).reshape(-1, 2)
