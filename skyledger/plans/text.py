"""Word analysis of the sighting descriptions.

Text rows are loaded rows with a description of more than 20 characters and a
shape other than exactly 'unknown'.  Descriptions become content words with
built-in string functions; counting explodes the words and aggregates, so the
per-word work runs in generated code and partial aggregation absorbs hot words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.text import STOP_WORDS, is_content_word, raw_words, tokenize
from skyledger.operators.itemsets import at_least
from skyledger.operators.joins import join_checked
from skyledger.operators.ranking import first_rows, top_k_per_group
from skyledger.plans.star import LOADED_ROWS_SQL
from skyledger.schema import row_ids

SHAPE = "ufo_shape"


def text_rows(loaded: DataFrame, longer_than: int = 20, excluded_shape: str | None = "unknown") -> DataFrame:
    """Described, shaped rows: description longer than ``longer_than`` characters and
    shape not exactly ``excluded_shape``."""
    described = loaded.where(F.length("description") > longer_than)
    if excluded_shape is not None:
        described = described.where(F.col(SHAPE) != F.lit(excluded_shape))
    return described.select(*row_ids(loaded), SHAPE, "description")


def capped_text_rows(texts: DataFrame, n: int = 10000) -> DataFrame:
    """The first ``n`` text rows by report number, then arrival time."""
    return first_rows(texts, "report_id", ["received_at"], n)


def tokens(texts: DataFrame) -> DataFrame:
    """Each text row with its list of content words."""
    return texts.select(*row_ids(texts), SHAPE, tokenize("description").alias("tokens"))


def words(texts: DataFrame) -> DataFrame:
    """One row per content-word occurrence: (ufo_shape, word)."""
    return (
        texts.select(SHAPE, F.explode(raw_words("description")).alias("word"))
        .where(is_content_word("word"))
    )


def word_counts(texts: DataFrame) -> DataFrame:
    """Occurrences of each content word in each shape's descriptions."""
    return words(texts).groupBy(SHAPE, "word").agg(F.count(F.lit(1)).alias("count"))


def documents(texts: DataFrame) -> DataFrame:
    """Text rows per shape, including rows whose token list is empty."""
    return texts.groupBy(SHAPE).agg(F.count(F.lit(1)).alias("documents"))


def top_words(counts: DataFrame, docs: DataFrame, k: int = 5) -> DataFrame:
    """Each shape's ``k`` most used words (ties by word), with occurrences per text row."""
    ranked = top_k_per_group(counts, [SHAPE], [F.desc("count"), F.asc("word")], k)
    return (
        ranked.join(docs, SHAPE)
        .select(
            SHAPE,
            F.col("rank").cast("int").alias("rank"),
            "word",
            "count",
            (F.col("count") / F.col("documents")).alias("frequency"),
        )
        .orderBy(SHAPE, "rank")
    )


def distinctive_words(texts: DataFrame, k: int = 5, min_support: float = 0.03) -> DataFrame:
    """Each shape's ``k`` words with the largest lift: the share of its text rows that hold
    the word over the share of all text rows that do.  Words held by less than
    ``min_support`` of the shape's rows don't count.  Ties go by word."""
    held = texts.select(SHAPE, F.explode(F.array_distinct(tokenize("description"))).alias("word"))
    held = held.groupBy(SHAPE, "word").agg(F.count(F.lit(1)).alias("documents"))
    sizes = documents(texts).withColumnRenamed("documents", "_rows")
    rows = sizes.agg(F.sum("_rows")).first()[0] or 0
    common = join_checked(held, sizes, SHAPE).where(at_least(F.col("documents"), F.col("_rows"), min_support))
    common = common.join(held.groupBy("word").agg(F.sum("documents").alias("_all")), "word")
    # Within a shape, the lift goes with this one quotient, and equal fractions give equal ones.
    common = common.withColumn("_part", F.col("documents") / F.col("_all"))
    support = F.col("documents") / F.col("_rows")
    return top_k_per_group(common, [SHAPE], [F.desc("_part"), F.asc("word")], k).select(
        SHAPE,
        F.col("rank").cast("int").alias("rank"),
        "word",
        "documents",
        support.alias("support"),
        (support / (F.col("_all") / F.lit(rows))).alias("lift"),
    )


def top_words_summary(top: DataFrame, docs: DataFrame) -> DataFrame:
    """Per shape with text rows, in name order: its documents and 'word (n), ...' of
    its top words in rank order ('' when it has no words).  A group holds at most
    k rows, so gathering it is bounded."""
    labels = top.groupBy(SHAPE).agg(
        F.array_sort(
            F.collect_list(F.struct("rank", F.format_string("%s (%d)", "word", "count").alias("label")))
        ).alias("_ranked")
    )
    return (
        docs.join(labels, SHAPE, "left")
        .select(
            SHAPE,
            "documents",
            F.coalesce(F.array_join(F.col("_ranked.label"), ", "), F.lit("")).alias("top_words"),
        )
        .orderBy(SHAPE)
    )


def top_words_overall(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most used words over all shapes, ranked 1..k (ties by word)."""
    totals = counts.groupBy("word").agg(F.sum("count").cast("long").alias("count"))
    top = totals.orderBy(F.desc("count"), F.asc("word")).limit(k)
    # At most k rows remain, so a global window is cheap here.
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word"))).cast("int").alias("rank"),
        "word",
        "count",
    ).orderBy("rank")


def word_matrix(top: DataFrame, overall: DataFrame, docs: DataFrame) -> DataFrame:
    """Long form of the shape-by-word matrix: every shape with text rows crossed with
    the vocabulary (top words of some shape that are also overall top words);
    frequency from the shape's top words, 0.0 when the word is not among them."""
    vocab = top.select("word").distinct().join(overall.select("word"), "word", "left_semi")
    # The vocabulary is a subset of the overall top list, so it has at most that
    # many words and fits in one literal array.
    vocab_words = sorted(r[0] for r in vocab.collect())
    grid = docs.select(SHAPE, "documents", F.explode(F.array(*[F.lit(w) for w in vocab_words]).cast("array<string>")).alias("word"))
    return (
        grid.join(top.select(SHAPE, "word", "frequency"), [SHAPE, "word"], "left")
        .select(SHAPE, "word", F.coalesce("frequency", F.lit(0.0)).alias("frequency"), "documents")
        .orderBy(F.desc("documents"), SHAPE, "word")
    )


def word_weights(counts: DataFrame, docs: DataFrame, groups: int = 4, k: int = 50) -> DataFrame:
    """For the ``groups`` shapes with most text rows: their ``k`` most used words,
    weighted by count over the shape's largest count."""
    shapes = docs.orderBy(F.desc("documents"), F.asc(SHAPE)).limit(groups).select(SHAPE)
    chosen = counts.join(F.broadcast(shapes), SHAPE, "left_semi")
    ranked = top_k_per_group(chosen, [SHAPE], [F.desc("count"), F.asc("word")], k)
    top = ranked.groupBy(SHAPE).agg(F.max("count").alias("_max"))
    return (
        ranked.join(top, SHAPE)
        .select(SHAPE, "word", "count", (F.col("count") / F.col("_max")).alias("weight"))
        .orderBy(SHAPE, F.desc("count"), "word")
    )


def phrases(texts: DataFrame, min_score: float = 10.83) -> DataFrame:
    """Pairs of neighbouring content words that occur together more often than chance, by
    the likelihood-ratio test (Dunning, 1993).  Chance reaches the default score about once
    in a thousand pairs.

    Pairs are counted first; the counts of single words come from those, so the texts are
    read once."""
    words = texts.select(tokenize("description").alias("t")).where(F.size("t") > 1)
    follow = F.arrays_zip(F.expr("slice(t, 1, size(t) - 1)").alias("first_word"), F.expr("slice(t, 2, size(t) - 1)").alias("second_word"))
    pairs = words.select(F.explode(follow).alias("p")).groupBy("p.first_word", "p.second_word").agg(F.count(F.lit(1)).alias("count")).checkpoint()
    total = F.lit(float(pairs.agg(F.sum("count")).first()[0] or 0))
    for side, name in (("first_word", "_a"), ("second_word", "_b")):
        pairs = join_checked(pairs, pairs.groupBy(side).agg(F.sum("count").alias(name)), side)
    n, a, b = (F.col(c).cast("double") for c in ("count", "_a", "_b"))
    cells = [(n, a * b), (a - n, a * (total - b)), (b - n, (total - a) * b), (total - a - b + n, (total - a) * (total - b))]
    terms = [F.when(seen > 0, seen * F.ln(seen / (expected / total))).otherwise(0.0) for seen, expected in cells]
    found = pairs.select("first_word", "second_word", "count", (a * b / total).alias("expected_count"), (2 * sum(terms[1:], terms[0])).alias("score"))
    return found.where((F.col("count") > F.col("expected_count")) & (F.col("score") >= min_score))


def approx_top_words(texts: DataFrame, min_share: float = 0.005, tracked_words: int = 10_000) -> DataFrame:
    """Heavy-hitter words with estimated counts, from one pass over all words.

    A sketch tracks a bounded number of words, so its size doesn't grow with the
    vocabulary; its counts are off by at most about 3.5 / ``tracked_words`` of all
    occurrences.  A word is reported when its estimate reaches 90% of ``min_share`` of
    all occurrences, midway between the share that must be reported and the share that
    must not.
    """
    most = int(2 / min_share)  # more words than can have that share
    found = words(texts).agg(F.expr(f"approx_top_k(word, {most}, {tracked_words})").alias("top"), F.count("*").alias("total"))
    return (
        found.select(F.inline("top").alias("word", "approx_count"), "total")
        .where(F.col("approx_count") >= 0.9 * min_share * F.col("total"))
        .select("word", "approx_count")
        .orderBy(F.desc("approx_count"), "word")
    )


# Reference SQL (DuckDB dialect, over a view named ``sightings``) stating what
# each word-analysis step returns; tests compare the DataFrame results with it.
_WS = r"\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Zs}"
_STOP = "[" + ", ".join(f"'{w}'" for w in STOP_WORDS) + "]"
TEXT_ROWS_SQL = f"""SELECT report_id, received_at, ufo_shape, description FROM ({LOADED_ROWS_SQL})
WHERE length(description) > 20 AND ufo_shape <> 'unknown'"""

CAPPED_TEXT_ROWS_SQL = f"""{TEXT_ROWS_SQL} ORDER BY report_id, received_at LIMIT 10000"""

TOKENS_SQL = f"""SELECT report_id, received_at, ufo_shape,
  list_filter(regexp_split_to_array(trim(regexp_replace(regexp_replace(lower(description),
      '[^a-z{_WS}]', '', 'g'), '[{_WS}]+', ' ', 'g')), ' '),
    lambda w: length(w) >= 3 AND NOT list_contains({_STOP}, w)) AS tokens
FROM ({TEXT_ROWS_SQL})"""

WORD_COUNTS_SQL = f"""SELECT ufo_shape, word, count(*) AS count
FROM (SELECT ufo_shape, unnest(tokens) AS word FROM ({TOKENS_SQL})) GROUP BY ufo_shape, word"""

_DOCS = f"SELECT ufo_shape, count(*) AS documents FROM ({TEXT_ROWS_SQL}) GROUP BY ufo_shape"

TOP_WORDS_SQL = f"""WITH c AS ({WORD_COUNTS_SQL}), d AS ({_DOCS}),
r AS (SELECT *, row_number() OVER (PARTITION BY ufo_shape ORDER BY count DESC, word) AS rk FROM c)
SELECT r.ufo_shape, CAST(rk AS INTEGER) AS rank, word, count, count / documents AS frequency
FROM r JOIN d USING (ufo_shape) WHERE rk <= 5"""

TOP_WORDS_SUMMARY_SQL = f"""WITH t AS ({TOP_WORDS_SQL}), d AS ({_DOCS}),
s AS (SELECT ufo_shape, string_agg(word || ' (' || count || ')', ', ' ORDER BY rank) AS top_words
      FROM t GROUP BY ufo_shape)
SELECT d.ufo_shape, documents, coalesce(top_words, '') AS top_words FROM d LEFT JOIN s USING (ufo_shape)"""

TOP_WORDS_OVERALL_SQL = f"""WITH c AS (SELECT word, sum(count) AS count FROM ({WORD_COUNTS_SQL}) GROUP BY word),
r AS (SELECT *, row_number() OVER (ORDER BY count DESC, word) AS rk FROM c)
SELECT CAST(rk AS INTEGER) AS rank, word, CAST(count AS BIGINT) AS count FROM r WHERE rk <= 20"""

WORD_MATRIX_SQL = f"""WITH t AS ({TOP_WORDS_SQL}), o AS ({TOP_WORDS_OVERALL_SQL}), d AS ({_DOCS}),
v AS (SELECT DISTINCT word FROM t WHERE word IN (SELECT word FROM o))
SELECT d.ufo_shape, v.word, coalesce(t.frequency, 0.0) AS frequency, d.documents
FROM d CROSS JOIN v LEFT JOIN t ON t.ufo_shape = d.ufo_shape AND t.word = v.word"""

WORD_WEIGHTS_SQL = f"""WITH c AS ({WORD_COUNTS_SQL}), d AS ({_DOCS}),
s AS (SELECT ufo_shape FROM d ORDER BY documents DESC, ufo_shape LIMIT 4),
r AS (SELECT c.*, row_number() OVER (PARTITION BY ufo_shape ORDER BY count DESC, word) AS rk
      FROM c WHERE ufo_shape IN (SELECT ufo_shape FROM s))
SELECT ufo_shape, word, count, count / max(count) OVER (PARTITION BY ufo_shape) AS weight
FROM r WHERE rk <= 50"""

PHRASES_SQL = f"""WITH p AS (SELECT first_word, second_word, count(*) AS n
           FROM (SELECT unnest(tokens[:-2]) AS first_word, unnest(tokens[2:]) AS second_word FROM ({TOKENS_SQL}) WHERE len(tokens) > 1)
           GROUP BY ALL),
c AS (SELECT *, CAST(sum(n) OVER () AS DOUBLE) AS t, CAST(sum(n) OVER (PARTITION BY first_word) AS DOUBLE) AS a,
        CAST(sum(n) OVER (PARTITION BY second_word) AS DOUBLE) AS b FROM p),
s AS (SELECT first_word, second_word, n AS count, a * b / t AS expected_count,
        2 * list_sum(list_transform([[n, a * b / t], [a - n, a * (t - b) / t], [b - n, (t - a) * b / t], [t - a - b + n, (t - a) * (t - b) / t]],
          lambda x: CASE WHEN x[1] > 0 THEN x[1] * ln(x[1] / x[2]) ELSE 0 END)) AS score FROM c)
SELECT * FROM s WHERE count > expected_count AND score >= 10.83"""

DISTINCTIVE_WORDS_SQL = f"""WITH h AS (SELECT ufo_shape, word, count(*) AS documents
           FROM (SELECT ufo_shape, unnest(list_distinct(tokens)) AS word FROM ({TOKENS_SQL})) GROUP BY ALL),
a AS (SELECT word, sum(documents) AS everywhere FROM h GROUP BY word),
d AS (SELECT ufo_shape, documents AS n, sum(documents) OVER () AS total FROM ({_DOCS})),
r AS (SELECT *, row_number() OVER (PARTITION BY ufo_shape ORDER BY documents / everywhere DESC, word) AS rk
      FROM h JOIN a USING (word) JOIN d USING (ufo_shape) WHERE 100 * documents >= 3 * n)
SELECT ufo_shape, CAST(rk AS INTEGER) AS rank, word, documents, documents / n AS support,
  documents / n / (everywhere / total) AS lift
FROM r WHERE rk <= 5"""
