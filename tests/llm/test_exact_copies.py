"""Exact duplicates against grouping in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from skyledger.llm import exact_copies


def _lower(text: str | None) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_copies_match_plain_groups(spark):
    draw = random.Random(2)
    texts = [None, "", "", "É one", "é one", "É ONE", "long " * 50_000, "LONG " * 50_000, "a\nb", "a b"]
    texts += [draw.choice(["Hot text", "hot TEXT"]) for _ in range(400)] + [f"text {draw.randrange(150)}" for _ in range(600)]
    rows = [(i * 7 % 1_511, t, 1, "x", "y") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, copies int, digest string, id string").repartition(6)
    groups: dict[str, list[int]] = {}
    for doc, text, *_ in rows:
        groups.setdefault(_lower(text), []).append(doc)
    expected = {doc: (max(own), len(own), hashlib.sha256(text.encode()).digest()) for text, own in groups.items() for doc in own}
    for counters in (12, 10_000):  # few or all groups are settled before the shuffle
        found = exact_copies.exact_copies(df, counters=counters).collect()
        assert {r["id"]: (r["keep"], r["copies"], bytes(r["digest"])) for r in found} == expected
    kept = exact_copies.drop_exact_copies(df)
    assert kept.columns == df.columns and {r["doc_id"] for r in kept.collect()} == {max(own) for own in groups.values()}
    assert exact_copies.exact_copies(df.limit(0)).count() == 0


def test_frequent_digests_are_the_frequent_ones(spark):
    draw = random.Random(3)
    values = [b"a"] * 900 + [b"b"] * 300 + [b"%d" % draw.randrange(1_000) for _ in range(1_800)]
    draw.shuffle(values)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, digest binary").repartition(9)
    found = {bytes(r["digest"]): r["copies"] for r in exact_copies.frequent_digests(df, counters=25).collect()}
    assert found == {b"a": 900, b"b": 300}


def test_lowered_counts_stay_within_their_bound():
    draw = random.Random(5)
    counts, low, true = Counter(), 0, Counter()
    for _ in range(50):
        some = [int(draw.expovariate(0.02)) for _ in range(200)]
        true.update(some)
        counts.update(some)
        counts, lost = exact_copies.reduced(counts, 20)
        low += lost
        assert len(counts) <= 20
    assert all(counts[k] <= n <= counts[k] + low for k, n in true.items())
    assert low * 21 <= true.total()


def test_copies_with_null_keys(spark):
    rows = [(None, "same"), (4, "same"), (None, "other"), (None, "other")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r["id"], r["keep"], r["copies"]) for r in exact_copies.exact_copies(df).collect()]
    assert sorted(found, key=str) == [(4, 4, 2), (None, 4, 2), (None, None, 2), (None, None, 2)]
