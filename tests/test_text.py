"""Word analysis on a small hand-built corpus."""

from pyspark.sql import functions as F

from skyledger.plans import star, text

from conftest import duck_rows, rows_df


def corpus(spark):
    return rows_df(
        spark,
        [
            {"ufo_shape": "disk", "description": "red red red red red orb glow sky fast low"},
            {"ufo_shape": "disk", "description": "1234567890 1234567890"},
            {"ufo_shape": "light", "description": "sky sky sky sky sky sky"},
            {"ufo_shape": "light", "description": "exactly twenty chars"},
            {"ufo_shape": "unknown", "description": "this shape is never analysed at all"},
            {"ufo_shape": "Unknown", "description": "this one is analysed because of case"},
        ],
    )


def test_text_rows_filter_on_length_and_exact_shape(spark):
    texts = text.text_rows(star.loaded_rows(corpus(spark)))
    assert sorted(r["ufo_shape"] for r in texts.collect()) == ["Unknown", "disk", "disk", "light"]


def test_top_words_summary_matrix_and_weights(spark):
    staging = corpus(spark)
    texts = text.text_rows(star.loaded_rows(staging))
    counts, docs = text.word_counts(texts), text.documents(texts)
    top = text.top_words(counts, docs)
    red = top.where("ufo_shape = 'disk' AND word = 'red'").first()
    assert red["rank"] == 1 and red["count"] == 5 and red["frequency"] == 2.5
    summary = {r["ufo_shape"]: (r["documents"], r["top_words"]) for r in text.top_words_summary(top, docs).collect()}
    assert summary["disk"] == (2, "red (5), fast (1), glow (1), low (1), orb (1)")
    overall = text.top_words_overall(counts)
    matrix = {(r["ufo_shape"], r["word"]): r["frequency"] for r in text.word_matrix(top, overall, docs).collect()}
    assert matrix[("light", "sky")] == 6.0 and matrix[("disk", "sky")] == 0.0
    weights = text.word_weights(counts, docs).where("ufo_shape = 'disk'").collect()
    assert weights[0]["word"] == "red" and weights[0]["weight"] == 1.0
    oracle = duck_rows(text.TOP_WORDS_SUMMARY_SQL, sightings=staging)
    assert sorted(oracle) == sorted(tuple(r) for r in text.top_words_summary(top, docs).collect())


def test_approximate_heavy_hitters_meet_the_bounds(spark):
    # Skewed synthetic vocabulary: word k appears in proportion to 1 / (k + 1).
    n = 40000
    words = F.concat(F.lit("word"), F.floor(F.lit(60.0) / (F.rand(7) * 60 + 1)).cast("int").cast("string"))
    texts = spark.range(n).select(
        F.lit("light").alias("ufo_shape"),
        F.concat_ws(" ", words, words, words, words, words).alias("description"),
    )
    exact = {r[0]: r[1] for r in text.words(texts).groupBy("word").count().collect()}
    total = sum(exact.values())
    got = {r["word"]: r["approx_count"] for r in text.approx_top_words(texts).collect()}
    for w, c in exact.items():
        if c >= 0.005 * total:
            assert w in got
        if c < 0.004 * total:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.001 * total



def test_approx_top_words_over_a_large_skewed_vocabulary(spark):
    # Made-up words: a few common ones among 120,000 that occur once.
    common = {"alder": 0.03, "birch": 0.0101, "cedar": 0.0051, "daisy": 0.0039}
    letters = F.translate(F.col("id").cast("string"), "0123456789", "bcdfghjklm")
    rare = spark.range(120_000).select(F.concat(F.lit("rare"), letters).alias("word"))
    total = 120_000 / (1 - sum(common.values()))
    counts = {w: round(share * total) for w, share in common.items()}
    parts = [spark.range(n).select(F.lit(w).alias("word")) for w, n in counts.items()]
    words = rare
    for part in parts:
        words = words.unionAll(part)
    texts = words.repartition(6).select(F.lit("light").alias("ufo_shape"), F.col("word").alias("description"))
    found = {r["word"]: r["approx_count"] for r in text.approx_top_words(texts).collect()}
    assert set(found) == {"alder", "birch", "cedar"}
    assert all(abs(found[w] - counts[w]) <= 0.001 * total for w in found)
