"""Byte-level BPE and token id files against the tokenizer libraries themselves."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import byte_bpe, id_files
from skyledger.llm.segments import SegmentEncoder

TEXTS = [None, "", "It's 3.14,  isn't it?\n\n  café ½ ²x Ⅷ", "漢字🙂 é \x85\x1c,\t.", "a.,b '.,' ...", "word " * 30_000, "It's 3.14,  isn't it?\n\n  café ½ ²x Ⅷ"]


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def ranks(folder) -> str:
    return os.path.join(folder, "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(ranks):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})


def test_ids_and_bytes_of_whole_texts(spark, ranks, reference):
    # The columns ``ids`` and ``decoded`` are there already, to be replaced.
    df = spark.createDataFrame([(i, t, "old", "old") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string, decoded string")
    out = byte_bpe.decode(byte_bpe.encode(df, ranks, offsets="at"), ranks, text="again").orderBy("doc_id").collect()
    for row, text in zip(out, TEXTS, strict=True):
        assert row["ids"] == reference.encode_ordinary(text or "")
        assert bytes(row["decoded"]) == (text or "").encode()
        assert row["again"] == (text or "")
        assert len(row["at"]) == len(row["ids"])
    both = byte_bpe.round_trip(df, ranks).orderBy("doc_id")
    assert both.columns == df.columns
    assert [(r["ids"], r["decoded"]) for r in both.collect()] == [(r["ids"], r["decoded"]) for r in out]
    assert byte_bpe.round_trip(df.limit(0), ranks).count() == 0
    assert byte_bpe.encode(df.limit(0), ranks).count() == 0


def test_split_character_is_in_each_of_its_tokens(spark, ranks):
    row = byte_bpe.encode(spark.createDataFrame([("a🙂b",)], "text string"), ranks, offsets="at").first()
    assert row["at"][0] == [0, 1] and row["at"][-1] == [2, 3]
    assert all(at == [1, 2] for at in row["at"][1:-1])


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet=st.sampled_from("aBé ß\n\t\r's1²½٣漢🙂.,- \x1c\x85́ xyz"), max_size=60))
def test_cut_texts_get_the_ids_of_whole_texts(text, ranks, reference, folder):
    if not hasattr(test_cut_texts_get_the_ids_of_whole_texts, "both"):
        with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as f:
            words = SegmentEncoder(f.read(), id_files._cut, id_files._lower_letters)
        pieces = SegmentEncoder(byte_bpe.tokenizer_json(byte_bpe.read_ranks(ranks)), byte_bpe._SEGMENT.findall, byte_bpe._whole)
        test_cut_texts_get_the_ids_of_whole_texts.both = words, pieces
    words, pieces = test_cut_texts_get_the_ids_of_whole_texts.both
    assert np.frombuffer(pieces.ids([text])[0], "<u4").tolist() == reference.encode_ordinary(text)
    assert np.frombuffer(words.ids([text])[0], "<u4").tolist() == words._tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(values=st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=300))
def test_packed_values_come_back(values):
    assert id_files.unpack(id_files.pack(np.array(values, dtype=np.uint64)), len(values)).tolist() == values


def test_files_follow_document_order(spark, folder, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(folder, "word_bpe_49k.json")
    rows = [(7 * i % 11 if i else None, t) for i, t in enumerate(TEXTS)]
    id_files.write_ids(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), f"{scratch}/ids", file, end_id=1)
    found = sorted(id_files.read_ids(spark, f"{scratch}/ids").collect(), key=lambda r: r["start"])
    tokenizer, start = Tokenizer.from_file(file), 0
    for row, (doc, text) in zip(found, sorted(rows, key=lambda r: -1 if r[0] is None else r[0]), strict=True):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4").tobytes()
        assert (row["doc_id"], row["start"], row["n_tokens"], zlib.crc32(row["ids"])) == (doc, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    id_files.write_ids(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", file, end_id=1)
    assert id_files.read_ids(spark, f"{scratch}/none").count() == 0
