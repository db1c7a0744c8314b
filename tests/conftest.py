"""Shared fixtures: a local Spark session and helpers to build staging rows."""

from __future__ import annotations

import datetime as dt
import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")
if REPO not in sys.path:
    sys.path.insert(0, REPO)

from skyledger.schema import REGION_CODES_SCHEMA, STAGING_COLUMNS, STAGING_SCHEMA


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


_DEFAULTS = {
    "report_id": 1,
    "received_at": dt.datetime(2024, 1, 10, 12, 0),
    "date_time": dt.datetime(2024, 1, 8, 21, 30),
    "date_documented": dt.date(2024, 1, 9),
    "year": 2024,
    "month": 1,
    "hour": 21,
    "season": "Winter",
    "country_code": "USA",
    "country": "United States",
    "region": "California",
    "locale": "Ash Crossing",
    "latitude": 34.5,
    "longitude": -119.7,
    "ufo_shape": "light",
    "length_of_encounter_seconds": 60,
    "encounter_duration": "1 minute",
    "description": "a bright light moved slowly over the hills",
}


def rows_df(spark, rows: list[dict]):
    """Staging rows from dicts; unspecified columns take plain defaults, and report
    numbers default to the row position so rows are distinct deliveries."""
    full = []
    for i, r in enumerate(rows):
        d = dict(_DEFAULTS)
        d["report_id"] = i + 1
        d.update(r)
        full.append(tuple(d[c] for c in STAGING_COLUMNS))
    return spark.createDataFrame(full, STAGING_SCHEMA)


def region_codes_df(spark, rows: list[tuple[str, str, str]]):
    return spark.createDataFrame(rows, REGION_CODES_SCHEMA)


def duck_rows(sql: str, **tables):
    """Run reference SQL on DuckDB with the given Spark DataFrames as views."""
    import duckdb

    con = duckdb.connect()
    for name, df in tables.items():
        pdf = df.toPandas()
        con.register(f"{name}_pdf", pdf)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {name}_pdf")
    return con.sql(sql).fetchall()
