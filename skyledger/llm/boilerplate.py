"""Removing lines that recur across sites, by the spread of each line over sites.

Each line gets a HyperLogLog sketch of the sites that have it; sketches merge in the
aggregation, so a line that a third of all documents share costs one small sketch per
task.  Where the estimate is too close to the limit to decide, sites are counted
exactly.  A recurring line stays where it comes first, by document key and position,
and goes everywhere else, so no content is lost.  Occurrences of the most common lines are
never brought together in one task.

Lines are compared in lower case with runs of white space as one blank.  Short lines
recur by chance and always stay.  Long lines don't, so those count by the documents that
have them: a passage that one site repeats is boilerplate too.

Results for odd input: a null text stays null and an empty one empty; a null site
isn't counted, but for long lines its documents are; equal rows are treated alike, so all copies of the first row keep its
lines; existing columns with the names of new ones are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.hot_keys import join_counted

#: A line on so many sites is boilerplate.
SITES = 3

#: Words that a line needs to count.
LINE_WORDS = 4

#: Words of a long line, for which every document counts as a site.
LONG_WORDS = 20

#: What counts as a word in scripts without blanks, and the characters that do in any script.
UNSPACED_WORD = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]{2}|[\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]{5}"
WORD_CHARACTERS = 10

#: White space besides single blanks.  Most texts have none, and looking for it is cheaper than replacing.
_ODD_BLANKS = "\t\v\f\r\u00a0\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u3000"

#: Size of the sketches as a power of two, and three times their relative error.
SKETCH_POWER = 12
UNSURE = 3 * 1.04 / 2 ** (SKETCH_POWER / 2)


def _folded(text: Column) -> Column:
    """``text`` in lower case with runs of white space as one blank; line breaks stay."""
    odd = F.contains(text, F.lit("  "))
    for blank in _ODD_BLANKS:
        odd = odd | F.contains(text, F.lit(blank))
    return F.lower(F.when(odd, F.regexp_replace(text, f"[ {_ODD_BLANKS}]+", " ")).otherwise(text))


def _words(line: Column) -> Column:
    """About how many words a folded line has, also without blanks between them.

    Words without blanks are only looked for where they could lift a line over a limit: each
    takes two characters of at least three bytes."""
    blanks = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    plain = F.greatest(blanks + 1, F.floor(F.length(line) / WORD_CHARACTERS))
    most = blanks + F.floor((F.octet_length(line) - F.length(line)) / 4)
    unsure = F.lit(False)
    for limit in (LINE_WORDS, LONG_WORDS):
        unsure = unsure | ((plain < limit) & (most >= limit))
    return F.when(unsure, F.greatest(plain, blanks + F.regexp_count(line, F.lit(UNSPACED_WORD)))).otherwise(plain)


def remove_boilerplate(
    df: DataFrame, site: str, key: str = "doc_id", text: str = "text", sites: int = SITES, removed: str = "lines_removed"
) -> DataFrame:
    """``df`` without recurring lines in column ``text``, and with the number of lines removed."""
    key_, text_ = F.col(f"`{key}`"), F.col(f"`{text}`")
    # Two hashes of 64 bits each identify a row, and likewise a line.
    row = F.struct(F.xxhash64(key_, text_).alias("a"), F.xxhash64(text_, key_).alias("b"))
    # Whole texts are folded, since a filter on lines repeats whatever is done to each line.
    lines = (
        df.select(row.alias("row"), key_.alias("key"), F.col(f"`{site}`").alias("site"), F.posexplode(F.split(_folded(text_), "\n")).alias("place", "line"))
        .withColumn("line", F.trim("line"))
        .withColumn("words", _words(F.col("line")))
        .where(F.col("words") >= LINE_WORDS)
        .withColumn("site", F.when(F.col("words") >= LONG_WORDS, F.col("row.a").cast("string")).otherwise(F.col("site").cast("string")))
        .select("row", "key", "site", "place", F.struct(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b")).alias("line"))
        .checkpoint()
    )
    spread = lines.groupBy("line").agg(
        F.hll_sketch_agg("site", F.lit(SKETCH_POWER)).alias("sketch"),
        F.min(F.struct("key", "place", "row")).alias("first"),
        F.count("*").alias("n"),
    )
    # A line can't be on more sites than it has occurrences.
    spread = spread.where(F.col("n") >= sites).select("line", "first", "n", F.hll_sketch_estimate("sketch").alias("sites"))
    spread = spread.where(F.col("sites") >= sites * (1 - UNSURE)).checkpoint()
    total = spread.agg(F.sum("n")).first()[0] or 0
    near = spread.where(F.col("sites") <= sites * (1 + UNSURE))
    exact = join_counted(lines.where("site IS NOT NULL").select("line", "site"), near.select("line", "n"), "line", total)
    exact = exact.distinct().groupBy("line").agg(F.count("*").alias("exactly")).where(F.col("exactly") >= sites)
    recurring = spread.where(F.col("sites") > sites * (1 + UNSURE)).unionAll(near.join(exact.select("line"), "line", "left_semi"))
    recurring = recurring.select("line", "first", "n").checkpoint()
    first = (F.col("row") == F.col("first.row")) & (F.col("place") == F.col("first.place"))
    gone = join_counted(lines.select("line", "row", "place"), recurring, "line", total).where(~first)
    gone = gone.groupBy("row").agg(F.collect_set("place").alias("places"))

    split = F.split(text_, "\n")
    places = F.sequence(F.lit(0), F.size(split) - 1)
    rest = F.transform(F.array_except(places, F.col("gone.places")), lambda i: F.get(split, i))
    own = [F.col(f"docs.`{c}`") for c in df.columns if c.lower() not in (text.lower(), removed.lower())]
    joined = df.withColumn("\0row", row).alias("docs").join(gone.alias("gone"), F.col("docs.\0row") == F.col("gone.row"), "left")
    left = F.when(F.col("gone.places").isNull(), text_).otherwise(F.array_join(rest, "\n"))
    out = joined.select(*own, left.alias(text), F.coalesce(F.size("gone.places"), F.lit(0)).alias(removed))
    return out.select(*[c for c in df.columns if c.lower() != removed.lower()], removed)
