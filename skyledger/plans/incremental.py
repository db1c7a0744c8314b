"""Loading the star schema batch by batch with stable keys.

Every table is partitioned by ``load`` and ``batch``, and a load becomes visible only
when its commit marker is written after all of its data.  The marker records the row
counts of its batches and the running largest keys, so later batches number their new
dimension tuples above them without scanning the tables.  Readers see committed
loads only.

``load_batches`` loads every uncommitted batch of a DataFrame in one pass, with
exactly the result of loading them one after another: a dimension tuple belongs
to the first batch it appears in, and keys are numbered batch after batch.  What a
stopped run wrote is never read; running again loads its batches anew, so no batch
is loaded twice or lost.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.calendar import is_weekend
from skyledger.operators.joins import DEFAULT_BROADCAST_ROWS
from skyledger.operators.keys import assign_keys
from skyledger.plans.star import all_present
from skyledger.schema import (
    DIM_LOCATION,
    DIM_SHAPE,
    DIM_TIME,
    DIMENSION_COLUMNS,
    FACT,
    LOCATION_COLUMNS,
    MEASURE_COLUMNS,
    REJECTS,
    SHAPE_COLUMNS,
    STAGING_COLUMNS,
    STAGING_SCHEMA,
    STAR_TABLES,
    TIME_COLUMNS,
)
from skyledger.sources.folders import list_children, read_marker, write_marker

# Dimension name -> (key column, natural key columns).
DIMENSIONS = {
    DIM_TIME: ("time_id", TIME_COLUMNS),
    DIM_LOCATION: ("location_id", LOCATION_COLUMNS),
    DIM_SHAPE: ("ufo_id", SHAPE_COLUMNS),
}
# Per-batch counts, in report order, and the table each one counts.
COUNT_FIELDS = {
    "new_time_rows": DIM_TIME,
    "new_location_rows": DIM_LOCATION,
    "new_shape_rows": DIM_SHAPE,
    "new_fact_rows": FACT,
    "rejected_rows": REJECTS,
}
LOAD = "load"
BATCH = "batch"


def _fields(names) -> list[T.StructField]:
    by_name = {f.name: f for f in STAGING_SCHEMA.fields}
    return [by_name[n] for n in names]


def _long(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.LongType()) for n in names]


# Stored schema of every table but for ``load``, partition column last.  Reads name it, so a table
# whose batches all came out empty (no partition folder yet) reads as empty.
TABLE_SCHEMAS = {
    DIM_TIME: T.StructType(
        _long("time_id") + _fields(TIME_COLUMNS) + [T.StructField("is_weekend", T.BooleanType())] + _long(BATCH)
    ),
    DIM_LOCATION: T.StructType(_long("location_id") + _fields(LOCATION_COLUMNS) + _long(BATCH)),
    DIM_SHAPE: T.StructType(_long("ufo_id") + _fields(SHAPE_COLUMNS) + _long(BATCH)),
    FACT: T.StructType(
        _long("sighting_id", "time_id", "location_id", "ufo_id") + _fields(MEASURE_COLUMNS) + _long(BATCH)
    ),
    REJECTS: T.StructType(list(STAGING_SCHEMA.fields) + _long(BATCH)),
}


class IncrementalWarehouse:
    """A star schema in ``warehouse_dir`` that grows by committed batches."""

    def __init__(self, spark: SparkSession, warehouse_dir: str, broadcast_rows: int = DEFAULT_BROADCAST_ROWS):
        self.spark = spark
        self.dir = warehouse_dir.rstrip("/")
        self.broadcast_rows = broadcast_rows

    # -- commit log ---------------------------------------------------------

    def _markers(self) -> list[str]:
        """Commit markers, oldest first, each named after its last batch and its load."""
        names = [n for n in list_children(self.spark, f"{self.dir}/_commits") if n.endswith(".json")]
        return sorted(names, key=lambda n: int(n.split(".")[0]))

    def _commit(self, marker: str) -> dict:
        return json.loads(read_marker(self.spark, f"{self.dir}/_commits/{marker}"))

    def _totals(self) -> dict:
        last = self._markers()[-1:]
        if not last:
            return {"time_id": 0, "location_id": 0, "ufo_id": 0, "sighting_id": 0, "rows": {}}
        return self._commit(last[0])["totals"]

    # -- tables -------------------------------------------------------------

    def _scan(self, name: str) -> DataFrame:
        schema = T.StructType([*TABLE_SCHEMAS[name].fields, T.StructField(LOAD, T.StringType())])
        return self.spark.read.schema(schema).parquet(f"{self.dir}/{name}")

    def _read(self, name: str, loading: str = "") -> DataFrame:
        """Rows of the committed loads and of the one under way.  Few loads stop half-way,
        so these are named in the filter, not the others."""
        seen = {n.split(".")[1] for n in self._markers()} | {loading}
        loads = [n.split("=", 1)[1] for n in list_children(self.spark, f"{self.dir}/{name}") if n.startswith(f"{LOAD}=")]
        return self._scan(name).where(~F.col(LOAD).isin([n for n in loads if n not in seen])).drop(LOAD, BATCH)

    def read(self, name: str) -> DataFrame:
        """A table as of the last committed batch."""
        if not self._markers():
            raise FileNotFoundError(f"no committed batch in {self.dir}")
        return self._read(name)

    def table_counts(self) -> DataFrame:
        totals = self._totals()["rows"]
        return self.spark.createDataFrame(
            [(n, int(totals.get(n, 0))) for n in STAR_TABLES], "table_name string, row_count bigint"
        )

    def batch_report(self) -> DataFrame:
        batches = [b for m in self._markers() for b in self._commit(m)["batches"]]
        rows = [(b[BATCH], *[int(b[c]) for c in COUNT_FIELDS]) for b in batches]
        return self.spark.createDataFrame(
            rows, "batch_year int, " + ", ".join(f"{c} bigint" for c in COUNT_FIELDS)
        )

    # -- loading ------------------------------------------------------------

    def _write(self, df: DataFrame, name: str, load: str) -> None:
        df.withColumn(LOAD, F.lit(load)).write.mode("append").partitionBy(LOAD, BATCH).parquet(f"{self.dir}/{name}")

    def load_batch(self, batch: DataFrame, batch_id: int) -> bool:
        """Load one batch of staging rows; False if it was committed before."""
        return bool(self.load_batches(batch.withColumn(BATCH, F.lit(batch_id).cast("long"))))

    def load_batches(self, staged: DataFrame, batch_col: str = BATCH) -> list[int]:
        """Load every uncommitted batch of ``staged`` (staging columns plus an
        integer ``batch_col``) in ascending batch order; returns the batches loaded."""
        done = self._markers()
        staged = staged.select(*STAGING_COLUMNS, F.col(batch_col).cast("long").alias(BATCH))
        if done:
            staged = staged.where(F.col(BATCH) > int(done[-1].split(".")[0]))
        pending = sorted(int(r[0]) for r in staged.select(BATCH).distinct().collect())
        if not pending:
            return []
        load = uuid.uuid4().hex
        totals = self._totals()
        rows_total = dict(totals["rows"])
        counts: dict[str, dict[int, int]] = {}
        dims: dict[str, DataFrame] = {}
        for name, (key, cols) in DIMENSIONS.items():
            # A tuple is new in the first pending batch that holds it ...
            firsts = staged.groupBy(*cols).agg(F.min(BATCH).alias(BATCH))
            if done:
                # ... unless a committed batch already has it (nulls equal nulls).
                known = self._read(name).select(*cols)
                if int(rows_total.get(name, 0)) <= self.broadcast_rows:
                    known = F.broadcast(known)
                cond = reduce(lambda a, b: a & b, [firsts[c].eqNullSafe(known[c]) for c in cols])
                firsts = firsts.join(known, cond, "left_anti")
            new = assign_keys(firsts, key, list(cols), start=int(totals[key]) + 1, group_by=BATCH, copies=False)
            if name == DIM_TIME:
                new = new.withColumn("is_weekend", is_weekend("date_time"))
            self._write(new, name, load)
            dims[name] = self._read(name, load)
            counts[name] = self._batch_counts(name, load)
        loaded = staged.where(all_present(DIMENSION_COLUMNS))
        facts = assign_keys(
            loaded, "sighting_id", ["report_id", "received_at"], start=int(totals["sighting_id"]) + 1, group_by=BATCH
        )
        for name, (key, cols) in DIMENSIONS.items():
            size = int(rows_total.get(name, 0)) + sum(counts[name].values())
            d = dims[name].select(key, *cols)
            facts = facts.join(F.broadcast(d) if size <= self.broadcast_rows else d, list(cols))
        self._write(facts.select("sighting_id", "time_id", "location_id", "ufo_id", *MEASURE_COLUMNS, BATCH), FACT, load)
        self._write(staged.where(~all_present(DIMENSION_COLUMNS)), REJECTS, load)
        counts[FACT] = self._batch_counts(FACT, load)
        counts[REJECTS] = self._batch_counts(REJECTS, load)

        # One marker commits all batches of the load.
        for t in STAR_TABLES:
            rows_total[t] = int(rows_total.get(t, 0)) + sum(counts[t].values())
        keys = {key: rows_total[name] for name, (key, _cols) in DIMENSIONS.items()}
        info = {
            "batches": [{BATCH: b, **{f: counts[t].get(b, 0) for f, t in COUNT_FIELDS.items()}} for b in pending],
            "totals": {**keys, "sighting_id": rows_total[FACT], "rows": rows_total},
        }
        write_marker(self.spark, f"{self.dir}/_commits/{pending[-1]}.{load}.json", json.dumps(info))
        return pending

    def _batch_counts(self, name: str, load: str) -> dict[int, int]:
        df = self._scan(name).where(F.col(LOAD) == load)
        return {int(r[0]): int(r[1]) for r in df.groupBy(BATCH).count().collect()}


def load_by_arrival_year(spark: SparkSession, staging: DataFrame, warehouse_dir: str) -> DataFrame:
    """Load the feed in batches of the calendar year of ``received_at``, oldest first,
    resuming after the last committed batch; one row per committed batch."""
    wh = IncrementalWarehouse(spark, warehouse_dir)
    wh.load_batches(staging.withColumn(BATCH, F.year("received_at")))
    return wh.batch_report()
