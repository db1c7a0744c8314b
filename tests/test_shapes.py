"""Shapes suggested by descriptions, on descriptions made up for the test."""

import datetime as dt
import random

from skyledger.plans import shapes

from conftest import rows_df

WORDS = {"disk": "saucer dome rim", "triangle": "corners edges vertex", "light": "twinkle steady glow"}


def _feed(n: int = 300) -> list[dict]:
    draw = random.Random(9)
    common = "sky night road slowly moved hills watched minutes".split()
    rows = []
    for i in range(n):
        shape = draw.choice(["disk", "triangle", "light", "light"])
        words = draw.choices(WORDS[shape].split(), k=3) + draw.choices(common, k=6)
        rows.append({"report_id": i, "ufo_shape": shape, "description": " ".join(draw.sample(words, 9))})
    return rows


def test_shapes_are_told_from_their_words(spark):
    rows = _feed() + [
        {"report_id": 900, "ufo_shape": "unknown", "description": "a dome with a rim, like a saucer"},
        {"report_id": 901, "ufo_shape": "unknown", "description": "1234567890 1234567890 !"},
        {"report_id": 902, "ufo_shape": "light", "description": "too short"},
    ]
    found = shapes.suggested_shapes(rows_df(spark, rows)).collect()
    assert len(found) == len(rows) - 1
    assert sum(r["ufo_shape"] == r["predicted_shape"] for r in found) > 290
    by_id = {r["report_id"]: r["predicted_shape"] for r in found}
    assert by_id[900] == "disk" and by_id[901] == "light"


def test_a_report_does_not_teach_its_own_shape(spark):
    # Its word is in all its deliveries, each time with the same shape, but in no other report.
    own = [{"report_id": 950, "received_at": dt.datetime(2024, 2, 1 + i // 2), "ufo_shape": "cube", "description": "cubical cubical cubical thing"} for i in range(40)]
    found = shapes.suggested_shapes(rows_df(spark, _feed() + own)).where("report_id = 950").collect()
    assert len(found) == 40 and {r["predicted_shape"] for r in found} == {"light"}


def test_tables_with_one_or_no_report(spark):
    one = rows_df(spark, [{"ufo_shape": "disk"}])
    assert [r["predicted_shape"] for r in shapes.suggested_shapes(one).collect()] == ["disk"]
    assert [r["predicted_shape"] for r in shapes.suggested_shapes(rows_df(spark, [{"ufo_shape": "unknown"}])).collect()] == [None]
    assert shapes.suggested_shapes(one.limit(0)).count() == 0
