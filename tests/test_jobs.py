"""Jobs that write tables: run twice on one folder, read back, and compared with the feed."""

import datetime as dt

from skyledger import jobs
from skyledger.plans import quality, upserts
from skyledger.sources.folders import current_tables, list_children

from conftest import region_codes_df, rows_df


def small_feed(spark, folder: str, n: int = 60) -> str:
    shapes = ["light", "disk", "Light ", "unknown", None]
    rows = [
        {
            "region": ["Texas", "Ohio", "texas "][i % 3],
            "latitude": 30.0 + i % 7,
            "longitude": -90.0 - i % 11,
            "ufo_shape": shapes[i % 5],
            "length_of_encounter_seconds": 10 * i + 5,
            "received_at": dt.datetime(1995 + i % 20, 3, 4),
        }
        for i in range(n)
    ]
    rows_df(spark, rows).write.parquet(f"{folder}/sightings.parquet")
    region_codes_df(spark, [("Texas", "TX", "USA"), ("Ohio", "OH", "USA")]).write.parquet(f"{folder}/region_codes.parquet")
    return folder


def test_a_second_run_replaces_the_tables_and_deletes_nothing(spark, scratch):
    data = small_feed(spark, f"{scratch}/data")
    for runs in (1, 2):
        got = jobs.range_check(spark, data, f"{scratch}/range")
        report = jobs.state_report(spark, data, f"{scratch}/state")
        assert got.count() == 0 and {r["state"] for r in report.collect()} == {"Texas", "Ohio", "texas "}
        tables = [n for n in list_children(spark, f"{scratch}/state") if n.startswith("tables-")]
        assert len(tables) == runs
    now = current_tables(spark, f"{scratch}/state")
    mapped = spark.read.parquet(f"{now}/region_map_data").collect()
    assert sorted((r["state"], r["state_code"]) for r in mapped) == [("Ohio", "OH"), ("Texas", "TX"), ("Texas ", None)]
    assert spark.read.parquet(f"{current_tables(spark, f'{scratch}/range')}/passed").count() == 60


def test_new_deliveries_in_an_old_decade_are_merged(spark, scratch):
    first = rows_df(spark, [{"report_id": i, "received_at": dt.datetime(1990 + i, 1, 1)} for i in range(20)])
    late = rows_df(spark, [{"report_id": 3, "received_at": dt.datetime(1999, 5, 1)}, {"report_id": 50, "received_at": dt.datetime(1991, 5, 1)}])
    for feed, versions in ((first, 2), (first, 2), (first.unionByName(late), 3)):
        got = upserts.upsert_in_batches(spark, feed, f"{scratch}/current")
        assert sorted(got.collect()) == sorted(quality.latest_per_report(feed).collect())
        assert len(upserts.UpsertTable(spark, f"{scratch}/current").committed()) == versions


def test_reports_from_the_stored_star_equal_those_from_the_feed(spark, scratch):
    data = small_feed(spark, f"{scratch}/data")
    got = jobs.warehouse_reports(spark, data, f"{scratch}/out")
    figures = {(r["report"], r["item"], r["measure"]): r["value"] for r in got.collect()}
    want = {}
    for name, item in (("state_report", "state"), ("duration_report", "ufo_shape"), ("time_of_day_report", "month")):
        for row in getattr(jobs, name)(spark, data).collect():
            want |= {(name, row[item], c): float(v) for c, v in row.asDict().items() if c != item}
    want |= {("top_words", r["ufo_shape"], r["word"]): float(r["count"]) for r in jobs.top_words(spark, data).collect()}
    want |= {("top_itemsets", r["itemset"], "support"): r["support"] for r in jobs.top_itemsets(spark, data).collect()}
    want |= {("mining_report", r["antecedents"], r["consequents"]): r["lift"] for r in jobs.mining_report(spark, data).collect()}
    assert figures == want
    assert spark.read.parquet(f"{current_tables(spark, f'{scratch}/out')}/cluster_profile").count() == 5


def test_cleaning_unifies_names_and_calendar_and_changes_nothing_twice(spark):
    codes = region_codes_df(spark, [("New York", "NY", "USA"), ("NEW YORK", "N2", "USA")])
    rows = [
        {"report_id": 1, "ufo_shape": "\tLight ", "region": " new york", "year": 1, "month": None, "season": "summer"},
        {"report_id": 2, "date_time": None, "region": " puerto rico ", "hour": 24},
        {"report_id": 3, "ufo_shape": " ", "region": None, "received_at": dt.datetime(2020, 1, 1)},
        {"report_id": 3, "ufo_shape": None, "region": " ", "received_at": dt.datetime(2021, 1, 1)},
    ]
    once = quality.clean_feed(rows_df(spark, rows), codes)
    got = [(r["ufo_shape"], r["region"], r["year"], r["month"], r["hour"], r["season"]) for r in once.orderBy("report_id").collect()]
    assert got == [("light", "NEW YORK", 2024, 1, 21, "Winter"), ("light", "puerto rico", 2024, 1, 24, "Winter"), (None, "", 2024, 1, 21, "Winter")]
    assert sorted(quality.clean_feed(once, codes).collect(), key=lambda r: r["report_id"]) == once.orderBy("report_id").collect()
