"""Languages, toxicity, benchmark passages, secrets and quotations on made-up rows."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from skyledger.llm import decontamination, language, quotes, secrets, toxicity

# Syllables that stand for four languages, invented for these tests.
SOUNDS = {"en": "the ing and er on", "de": "sch ung der ein ich", "fr": "eau les que oir ment", "es": "ción los ado que mente"}


def _text(draw: random.Random, language: str, words: int) -> str:
    return " ".join("".join(draw.choices(SOUNDS[language].split(), k=draw.randint(1, 3))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    draw = random.Random(0)
    rows = [(i, lang, _text(draw, lang, draw.randint(8, 80)), "x") for i, lang in enumerate([*SOUNDS] * 60)]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string, score string")
    model = language.train(df.where("doc_id < 160"))
    out = df.where("doc_id >= 160").withColumn("found", language.predicted(model, F.col("text"), spark)).collect()
    assert sum(r["lang"] == r["found"]["lang"] for r in out) >= 0.97 * len(out)
    assert all(0 <= r["found"]["score"] <= 1 for r in out)
    assert model.predict(None) == model.predict("12 !") == model.predict("") == ("und", 0.0)
    assert model.predict(rows[0][2] * 20_000)[0] == "en"
    assert language.train(df.limit(0)).predict("some text") == ("und", 0.0)


def test_toxic_texts_are_learnt_from_marked_and_unmarked_ones(spark):
    # The insults are invented words.
    draw, insults = random.Random(0), ["grubnik", "zorfle", "plindor", "quomp"]
    plain = [f"{a}{b}" for a in "bcdfghklmnp" for b in ("ano", "elu", "iro", "oma", "ute", "aki")]
    rows, marks = [], []
    for i in range(1_500):
        words, toxic = draw.choices(plain, k=draw.randint(5, 60)), i % 7 == 0
        words += draw.choices(insults, k=2) if toxic else []
        rows.append((i, " ".join(draw.sample(words, len(words)))))
        marks += [(i, int(toxic))] if i % 2 else []
    documents, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(marks, "doc_id long, toxic int")
    model = toxicity.train(documents.where("doc_id < 1000"), labels.where("doc_id < 1000"))
    scores = documents.where("doc_id >= 1000").select("doc_id", toxicity.scored(model, F.col("text"), spark).alias("score")).collect()
    assert sum((r["score"] >= 0.7) == (r["doc_id"] % 7 == 0) for r in scores) >= 0.98 * len(scores)
    assert model.score(None) == model.score("") < 0.5
    assert toxicity.train(documents, labels.where("toxic = 0")).score("zorfle") == 0
    assert toxicity.train(documents.limit(0), labels.limit(0)).score("zorfle") == 0


def test_benchmark_passages_match_brute_force(spark, monkeypatch):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(6)] + ["É", "x9"]
    items = [(str(i) if i else None, " ".join(draw.choices(words, k=draw.choice([1, 3, 9, 10, 14])))) for i in range(12)] + [("7", None), ("8", " - "), ("3", "w1 w2 w3 w4")]
    texts = [None, "", "W1,w2--w3", *(" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(60))]
    texts += [f"{' '.join(['w1'] * 500)} {item[1]} end" for item in items[:4]]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, found int")
    patterns = []
    for item, text in items:
        own = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        size = min(10, len(own))
        patterns += [(item, [w.lower() if w.isascii() else w for w in own[k : k + size]]) for k in range(len(own) - size + 1) if own]
    for chars in (10**6, 100):  # in one pass and in several
        monkeypatch.setattr(decontamination, "TABLE_CHARS", chars)
        for row in decontamination.find_items(df, benchmark).collect():
            own = [w.lower() if w.isascii() else w for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", row["text"] or "")]
            hit, found = set(), set()
            for item, pattern in patterns:
                for k in range(len(own) - len(pattern) + 1):
                    if own[k : k + len(pattern)] == pattern:
                        hit |= set(range(k, k + len(pattern)))
                        found |= {item} - {None}
            assert {i for a, b in row["found"]["hits"] for i in range(a, b)} == hit
            assert (row["found"]["n_words"], row["found"]["items"]) == (len(own), sorted(found))


def test_secrets_and_their_owners(spark):
    # All credentials here are made up.
    key, own, example = "AKIA" + "Q7Z2" * 4, "9f" * 20, "Xk29dLq0vTz81mNbYw4RpE5s"
    rows = [(1, "ann", f'password = "hunter2hunter2" {key}'), (2, "bob", f"token:{own} token: short"), (3, "ann", f"see {example}"), (4, "bob", f"id {example}")]
    rows += [(5, "bob", None), (6, None, ""), (7, "cy", f"only {example[::-1]}"), (8, "dan", key), (9, "dan", key), (9, "dan", key), (10, "dan", "x" * 300_000)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, owner string, text string, secrets int")
    found = secrets.find_secrets(df, "doc_id", "owner").withColumn("spans", secrets.spans_text(F.col("secrets"))).collect()
    assert len(found) == len(rows)
    by = {r["doc_id"]: r for r in found}
    assert by[1]["spans"] == "assign:0:26,access:28:48"
    assert by[2]["spans"] == "assign:0:46,hex:6:46"
    assert by[3]["spans"] == by[4]["spans"] == by[5]["spans"] == by[6]["spans"] == by[10]["spans"] == ""
    assert by[7]["spans"] == "random:5:29"
    access = by[8]["secrets"][0]
    assert (access["repositories"], access["owners"], access["live"]) == (3, 2, False)
    assert secrets.find_secrets(df.limit(0), "doc_id", "owner").count() == 0


def test_conversations_follow_quotations(spark):
    # Made-up mail: 2 answers 1, 3 answers 2 with its quotation, 4 answers 1.
    rows = [
        ("1", 1, "Shall we meet on Monday?\nBring the maps."),
        ("2", 2, "> Shall we  meet on monday?\nTuesday is better."),
        ("3", 3, ">> Shall we meet on Monday?\n> Tuesday is better.\nTuesday then."),
        ("4", 4, "> Bring the maps.\nWhich ones?"),
        ("5", 5, "> Nobody wrote this line.\nHello"),
        ("6", 6, None),
        ("6", 6, None),
        (None, 7, "lost"),
        ("8", 8, "> Tuesday then.\n" * 2_000 + "Fine"),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], "message_id string, sent int, text string, depth string")
    found = [(r["message_id"], r["conversation"], r["parent"], r["depth"], r["text"]) for r in quotes.build_conversations(df).collect()]
    assert found == [
        ("1", "1", None, 0, rows[0][2]),
        ("2", "1", "1", 1, "Tuesday is better."),
        ("4", "1", "1", 1, "Which ones?"),
        ("3", "1", "2", 2, "Tuesday then."),
        ("8", "1", "3", 3, "Fine"),
        ("5", "5", None, 0, "Hello"),
        ("6", "6", None, 0, ""),
    ]
    assert quotes.build_conversations(df.limit(0)).count() == 0
