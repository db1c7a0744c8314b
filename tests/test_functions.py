"""Column expressions: calendar buckets, text cleaning and rounding."""

import datetime as dt

from pyspark.sql import functions as F

from skyledger.functions import (
    duration_category,
    hour_category,
    is_weekend,
    month_name,
    round_half_even,
    time_of_day,
    title_case,
    tokenize,
)


def test_part_of_day_schemes_disagree_at_their_edges(spark):
    hours = [0, 4, 5, 6, 11, 12, 16, 17, 18, 21, 22, 23, 24, None]
    df = spark.createDataFrame([(h,) for h in hours], "hour int")
    got = {r[0]: (r[1], r[2]) for r in df.select("hour", time_of_day("hour"), hour_category("hour")).collect()}
    assert got[0] == ("Night", "night") and got[4] == ("Night", "night")
    assert got[5] == ("Morning", "night")
    assert got[6] == ("Morning", "morning") and got[11] == ("Morning", "morning")
    assert got[12] == ("Afternoon", "afternoon") and got[16] == ("Afternoon", "afternoon")
    assert got[17] == ("Evening", "afternoon")
    assert got[18] == ("Evening", "evening") and got[21] == ("Evening", "evening")
    assert got[22] == ("Night", "evening") and got[23] == ("Night", "evening")
    assert got[24] == ("Night", None)
    assert got[None] == ("Night", None)


def test_duration_bins_are_closed_on_the_right(spark):
    secs = [1, 60, 61, 300, 301, 900, 901, 3600, 3601, 86400, 0, 86401, None, -1]
    df = spark.createDataFrame([(s,) for s in secs], "s long")
    got = dict(df.select("s", duration_category("s")).collect())
    assert got[1] == got[60] == "<1min"
    assert got[61] == got[300] == "1-5min"
    assert got[301] == got[900] == "5-15min"
    assert got[901] == got[3600] == "15min-1hr"
    assert got[3601] == got[86400] == ">1hr"
    assert got[0] is None and got[86401] is None and got[None] is None and got[-1] is None


def test_month_names_and_weekends(spark):
    df = spark.createDataFrame([(m,) for m in [0, 1, 9, 12, 13, None]], "m int")
    got = dict(df.select("m", month_name("m")).collect())
    assert got == {0: None, 1: "January", 9: "September", 12: "December", 13: None, None: None}
    days = spark.createDataFrame(
        [(dt.datetime(2024, 1, 6, 10),), (dt.datetime(2024, 1, 7, 23, 59),), (dt.datetime(2024, 1, 8, 0),), (None,)],
        "t timestamp_ntz",
    )
    assert [r[0] for r in days.select(is_weekend("t")).collect()] == [True, True, False, None]


def test_title_case_capitalises_after_any_non_letter(spark):
    names = ["new york", "District of Columbia", "Texas ", "o'neil-smith 3rd", "", "ÉLAN vital"]
    df = spark.createDataFrame([(n,) for n in names], "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == ["New York", "District Of Columbia", "Texas ", "O'Neil-Smith 3Rd", "", "Élan Vital"]


def test_tokenizer_deletes_punctuation_and_drops_stop_words(spark):
    texts = [
        "The BRIGHT light, it was 3 miles-away!",
        "didn't move&#44then left",
        "red orb\tglow",
        "Café naïve",
        "T.H.E. sky",
        "I'm at L.A.",
        "",
        None,
        "two words here\x1cnow",
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(tokenize("t")).collect()]
    assert got[0] == ["bright", "light", "milesaway"]
    assert got[1] == ["didnt", "movethen", "left"]
    assert got[2] == ["red", "orb", "glow"]
    assert got[3] == ["caf", "nave"]
    assert got[4] == ["sky"]
    assert got[5] == [] and got[6] == [] and got[7] == []
    assert got[8] == ["two", "words", "here", "now"]


def test_round_half_even(spark):
    df = spark.createDataFrame([(x,) for x in [2.5, 3.5, 2.4, -2.5, 10.0]], "x double")
    assert [r[0] for r in df.select(round_half_even("x")).collect()] == [2, 4, 2, -2, 10]
    assert df.select(round_half_even(F.col("x"))).schema[0].dataType.simpleString() == "bigint"
