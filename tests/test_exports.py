"""Published report files: what they look like, and that they give the reports back."""

import datetime as dt

import pytest

from skyledger.plans import exports
from skyledger.schema import REPORT_COLUMNS
from skyledger.sources.folders import current_tables

from conftest import rows_df

# Made up to hold everything that can go wrong in a comma-separated file.
TEXTS = [
    "plain",
    ' "quoted", with a comma ',
    '"',
    'a\\"b\\',
    "two\nlines\n\nand a blank one",
    "a carriage\rreturn\r\n",
    "\ttabs\t",
    "   ",
    "#no comment",
    "café 光",
    ",",
    "",
    None,
]


def _files(spark, folder):
    path = f"{current_tables(spark, folder)}/reports"
    return [r[0] for r in spark.read.text(path, wholetext=True).collect()]


def test_every_text_comes_back(spark, scratch):
    rows = rows_df(spark, [{"description": t, "region": t, "latitude": 0.1 + 0.2, "longitude": -1e-7} for t in [*TEXTS, *TEXTS[:3]]])
    found = exports.export_reports(spark, rows, scratch)
    assert found.columns == REPORT_COLUMNS
    expected = sorted(str(t or None) for t in [*TEXTS, *TEXTS[:3]])
    for c in ("description", "region"):
        assert sorted(str(r[c]) for r in found.collect()) == expected
    assert {(r["latitude"], r["longitude"]) for r in found.collect()} == {(0.1 + 0.2, -1e-7)}


def test_exporting_again_replaces_the_files(spark, scratch):
    exports.export_reports(spark, rows_df(spark, [{}, {}, {}]), scratch)
    assert exports.export_reports(spark, rows_df(spark, [{"region": "Utah"}]), scratch).count() == 1
    assert sum(t.count("\n") - 1 for t in _files(spark, scratch)) == 1
    assert exports.export_reports(spark, rows_df(spark, []), scratch).count() == 0


def test_differences_are_counted_with_repeats(spark):
    one, two = {"region": "a", "locale": None}, {"region": None, "locale": "a"}
    assert exports.differing_reports(rows_df(spark, [one, one, two]), rows_df(spark, [two, one, one])).count() == 0
    found = exports.differing_reports(rows_df(spark, [one, one]), rows_df(spark, [one, two])).collect()
    assert sorted(r["surplus"] for r in found) == [-1, 1]
