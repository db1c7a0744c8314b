"""Near copies, linked vectors and recurring lines against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import boilerplate, hot_keys, near_duplicates, vector_graph
from skyledger.llm.components import components


def _least_reachable(ids, linked) -> dict:
    """The smallest id that each reaches over links."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= (least[a], least[b]) != (low, low)
            least[a] = least[b] = low
    return least


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_near_copies_match_brute_force(spark, words, percent, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 10)  # so that groups take several blocks
    draw = random.Random(1)
    vocabulary = [f"w{i}" for i in range(3_000)]
    texts = [None, "", "  \n", "One", "one", "One two", "one TWO", "É one two three", "é one two three"]
    for size in (12, 80, 400):
        first = draw.choices(vocabulary, k=size)
        for edits in [0, 0, *range(1, 14)] * 3:
            copy = list(first)
            for _ in range(edits * size // 150 + edits % 2):
                copy[draw.randrange(size)] = draw.choice(vocabulary)
            texts.append(" ".join(copy))
    texts.append(" ".join(draw.choices(vocabulary, k=60_000)))
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n string").repartition(5)

    def lower(text: str) -> str:
        return "".join(c.lower() if c.isascii() else c for c in text)

    split = [lower(t or "").split() for t in texts]
    sets = [{tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set() for w in split]
    linked = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    least = _least_reachable(range(len(texts)), linked)
    found = {r["id"]: (r["n_shingles"], r["component"]) for r in near_duplicates.near_duplicates(df, words=words, percent=percent).collect()}
    assert found == {i: (len(s), least[i]) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicates(df.limit(0)).count() == 0


def test_copies_are_found_behind_documents_that_share_passages(spark):
    draw = random.Random(4)
    words = iter(range(10**6))
    passages = [" ".join(f"w{next(words)}" for _ in range(10)) for _ in range(60)]
    texts = []
    for _ in range(2_000):  # each shares passages with the two copies, but is no copy
        own = [" ".join(f"w{next(words)}" for _ in range(10)) for _ in range(17)]
        texts.append(" ".join([passages[i] for i in sorted(draw.sample(range(60), 43))] + own))
    texts += [" ".join(passages), " ".join([*passages[:-5], "another end"])]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(df).where("id <> component").collect()
    assert [(r["id"], r["component"]) for r in found] == [(2_001, 2_000)]


def test_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "CLUSTER_VECTORS", 60)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(60, 16))
    rows = []
    for label in (1, 2):
        for size, centre in zip([1] * 40 + [5] * 10 + [90], centres):
            rows += [(centre + draw.normal(scale=0.08, size=16), label) for _ in range(size)]
    rows += [rows[0], rows[0], (np.zeros(16), 1), (np.full(16, np.nan), 1), (np.full(16, np.inf), 1), (centres[0], None), (centres[0][:8], 1)]
    data = [(i, [float(c) for c in v], label) for i, (v, label) in enumerate(rows)] + [(len(rows), None, 1), (len(rows) + 1, [1.0, None], 1), (len(rows) + 2, [], 1)]
    df = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")
    good = [(i, np.array(v), label) for i, v, label in data if v and None not in v and np.isfinite(v).all() and any(v) and label]
    linked = [
        (i, j)
        for i, v, label in good
        for j, w, other in good
        if i != j and label == other and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93
    ]
    found = vector_graph.link_vectors(df)
    counts = {r["id"]: r["n_links"] for r in found.collect()}
    assert len(counts) == len(data)
    assert sum(counts.values()) >= 0.97 * len(linked)
    true = {i: 0 for i in counts}
    for i, _ in linked:
        true[i] += 1
    assert all(counts[i] <= n for i, n in true.items())
    least = _least_reachable(counts, linked)
    right = sum(r["component"] == least[r["id"]] for r in found.collect())
    assert right >= 0.97 * len(data)
    assert vector_graph.recall(df, found, every=3) >= 0.95
    assert vector_graph.link_vectors(df.limit(0)).count() == 0


def test_vectors_linked_through_a_higher_id_are_one_group(spark):
    between = [1.0, 0.0, 0.0]
    ends = [[0.95, 0.3122, 0.0], [0.95, -0.3122, 0.0]]  # each links with the one between, not with the other
    rows = [(1, ends[0], 1), (2, ends[1], 1), (3, between, 1), (4, [0.0, 0.0, 1.0], 1)]
    found = vector_graph.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 1), (2, 1, 1), (3, 2, 1), (4, 0, 4)]


def test_links_beside_a_dense_group_are_found():
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(101, 64))
    groups = [centres[0] + draw.normal(scale=0.05, size=(300, 64))] + [c + draw.normal(scale=0.15, size=(3, 64)) for c in centres[1:]]
    x = vector_graph.unit(np.vstack(groups))
    neighbours = [own[own >= 0] for own in vector_graph.pruned_neighbours(x)]
    assert (vector_graph.search(x, neighbours, 0.93) == (x @ x.T >= 0.93)).all()


def test_lines_on_many_sites_stay_once(spark):
    common, short, rare = "Subscribe to our daily letter", "Read more", "This one is on two sites"
    rows = [(i, f"site{i % 4}", f"{common}\nown line number {i} of this text\n{short}") for i in range(8)]
    rows += [(8, "a", rare), (9, "b", rare.upper() + " "), (10, None, common), (11, "site1", None), (12, "site1", ""), (13, "x", "long line of words\n" * 5_000)]
    rows += [(5, "site1", rows[5][2])]  # a repeated row
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, source string, text string, lines_removed int")
    found = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in boilerplate.remove_boilerplate(df, site="source").collect()}
    assert found[0] == (rows[0][2], 0)
    assert all(found[i] == (f"own line number {i} of this text\n{short}", 1) for i in range(1, 8))
    assert found[8] == (rare, 0) and found[9] == (rare.upper() + " ", 0) and found[10] == ("", 1)
    assert found[11] == (None, 0) and found[12] == ("", 0) and found[13] == (rows[13][2], 0)
    assert boilerplate.remove_boilerplate(df, site="source").count() == len(rows)
    assert boilerplate.remove_boilerplate(df.limit(0), site="source").count() == 0


def test_long_passages_of_one_or_two_sites_stay_once(spark):
    one, two, pair = (" ".join(f"{name}{i}" for i in range(25)) for name in ("one", "two", "pair"))
    rows = [(i, "a", one) for i in range(4)] + [(i, "ab"[i % 2], two) for i in range(4, 7)] + [(7, "a", pair), (8, "b", pair)]
    rows += [(i, "a", "a short line of one site") for i in range(9, 13)]
    found = boilerplate.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string"), site="source")
    assert sorted(r["doc_id"] for r in found.where("lines_removed = 1").collect()) == [1, 2, 3, 5, 6]


def test_lines_match_across_white_space_and_scripts(spark):
    forms = ["Subscribe to our letter", "subscribe\tto our  letter\r", " Subscribe to\u00a0our \tletter"]
    chinese, thai, short = "本网站所有内容均受版权保护", "สงวนลิขสิทธิ์ทุกประการตามกฎหมายไทย", "版权所有"
    rows = [(i, f"site{i}", "\n".join([form, chinese, thai, short])) for i, form in enumerate(forms)]
    found = boilerplate.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string"), site="source")
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {0: rows[0][2], 1: short, 2: short}


def test_near_threshold_lines_are_counted_exactly(spark):
    line = "The same notice stands at every foot"
    rows = [(i, f"site{i}", line) for i in range(500)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    for sites, removed in ((500, 499), (501, 0)):
        out = boilerplate.remove_boilerplate(df, site="source", sites=sites)
        assert out.selectExpr("sum(lines_removed)").first()[0] == removed


@pytest.mark.parametrize("common", [0.0, 0.85])
def test_centres_of_unrelated_vectors_stay_apart(common):
    draw = np.random.default_rng(7)
    shared, own = np.eye(65)[0], np.pad(draw.normal(size=(60, 64)) / 8, ((0, 0), (1, 0)))
    near = np.repeat(own[:1], 10, axis=0) + np.pad(draw.normal(size=(10, 64)) / 80, ((0, 0), (1, 0)))
    x = vector_graph.unit(np.sqrt(common) * shared + np.sqrt(1 - common) * np.vstack([own, near]))
    kept = vector_graph._apart(x)
    assert len(kept) > 20 and (x[60:] @ kept.T > 0.93).sum(axis=1).max() == 1


def test_common_and_rare_keys_are_joined_alike(spark):
    rows = spark.range(400).selectExpr("CASE WHEN id < 300 THEN 0 WHEN id < 310 THEN NULL ELSE id % 30 END AS k", "id")
    keys = rows.where("k <> 7").groupBy("k").agg(F.count("*").alias("n"), F.min("id").alias("least")).checkpoint()
    plain = sorted(map(tuple, rows.join(keys.drop("n"), "k").collect()))
    # With 20,000 rows in all a key is common from 21 rows on: here only key 0.
    for total in (0, 20_000, 10**9):
        assert sorted(map(tuple, hot_keys.join_counted(rows, keys, "k", total).collect())) == plain
