"""Rejected sightings made complete from what the rest of the feed knows.

Calendar fields follow from the sighting time, an unnamed shape becomes ``unknown``, and a
place is filled in from the most reported one that agrees with all the row says of it.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.calendar import expected_season
from skyledger.operators.joins import join_checked
from skyledger.plans import star
from skyledger.plans.incremental import IncrementalWarehouse
from skyledger.plans.warehouse import IntegrityError
from skyledger.schema import DIMENSION_COLUMNS, FACT, LOCATION_COLUMNS, REJECTS
from skyledger.sources.folders import replacing

#: A row must hold one of these pairs for its place to be told.
TELLING_PAIRS = [{"latitude", "longitude"}, {"region", "locale"}]

#: Shape of a sighting that names none.
NO_SHAPE = "unknown"

# Batches of the repaired star: the feed as delivered, then the recovered rows.
_DELIVERED, _RECOVERED = 1, 2


def known_places(loaded: DataFrame, wanted: DataFrame) -> DataFrame:
    """The place to fill in for each incomplete one in ``wanted``: ``_at``, the six place
    columns with nulls, and ``_place``, the most reported place that agrees with the others.

    Places are counted once and then listed under every set of columns that may tell them, so
    incomplete places meet theirs in an equijoin, however many share a name.  What no
    incomplete place asks for goes before the best ones are chosen."""
    places = loaded.groupBy(*LOCATION_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
    places = places.withColumn("_rank", F.struct((-F.col("_rows")).alias("_rows"), *LOCATION_COLUMNS))
    sets = [c for n in range(2, len(LOCATION_COLUMNS)) for c in combinations(LOCATION_COLUMNS, n) if any(p <= set(c) for p in TELLING_PAIRS)]
    at = [F.struct(*[(F.col(c) if c in s else F.lit(None)).alias(c) for c in LOCATION_COLUMNS]) for s in sets]
    told = places.select(F.explode(F.array(*at)).alias("_at"), "_rank")
    return join_checked(told, wanted, "_at", "left_semi").groupBy("_at").agg(F.min("_rank").alias("_place"))


def repair(rejects: DataFrame, places: DataFrame) -> DataFrame:
    """``rejects`` with ``repaired``, the dimension columns after filling, and ``filled``, the
    names of those that were null before."""
    at = F.col("date_time")
    values = {"year": F.year(at), "month": F.month(at), "hour": F.hour(at), "season": expected_season(at), "ufo_shape": F.lit(NO_SHAPE)}
    values |= {c: F.col(f"_place.{c}") for c in LOCATION_COLUMNS}
    found = join_checked(rejects.withColumn("_at", F.struct(*LOCATION_COLUMNS)), places, "_at", "left")
    new = {c: F.coalesce(F.col(c), values[c]) if c in values else F.col(c) for c in DIMENSION_COLUMNS}
    filled = [F.when(F.col(c).isNull() & new[c].isNotNull(), F.lit(c)) for c in DIMENSION_COLUMNS]
    return found.select(
        *rejects.columns,
        F.struct(*[value.alias(c) for c, value in new.items()]).alias("repaired"),
        F.array_compact(F.array(*filled)).alias("filled"),
    )


def recover_rejects(spark: SparkSession, staging: DataFrame, folder: str) -> DataFrame:
    """Load ``staging`` into a star in ``folder``, then the rejected rows that can be made
    complete, and return these with the names of their filled columns.

    The star (``IncrementalWarehouse`` in ``folder/warehouse``) keeps the keys of the first
    load, and its table of rejects keeps all rows as delivered.  Those that stay rejected are
    written to ``folder/repairs`` as well, beside the recovered ones.  Run again on the same
    feed, this adds nothing."""
    warehouse = IncrementalWarehouse(spark, f"{folder}/warehouse")
    # A first load has just stored the rejected rows, so the feed isn't searched for them again.
    loaded = warehouse.load_batch(staging, _DELIVERED)
    rejects = star.rejected_rows(warehouse.read(REJECTS) if loaded else staging)
    wanted = rejects.select(F.struct(*LOCATION_COLUMNS).alias("_at")).distinct()
    places = known_places(star.loaded_rows(staging), wanted).checkpoint()
    repaired = repair(rejects, places)
    complete = F.forall(F.array(*[F.col(f"repaired.{c}").isNotNull() for c in DIMENSION_COLUMNS]), lambda present: present)
    with replacing(spark, f"{folder}/repairs") as out:
        columns = [F.col(f"repaired.{c}").alias(c) if c in DIMENSION_COLUMNS else F.col(c) for c in staging.columns]
        repaired.where(complete).select(*columns, "filled").write.parquet(f"{out}/recovered")
        repaired.where(~complete).select(*staging.columns).write.parquet(f"{out}/still_rejected")
        recovered, rest = spark.read.parquet(f"{out}/recovered"), spark.read.parquet(f"{out}/still_rejected")
        warehouse.load_batch(recovered.drop("filled"), _RECOVERED)
        facts = {r["table_name"]: r["row_count"] for r in warehouse.table_counts().collect()}[FACT]
        if facts + rest.count() != staging.count():
            raise IntegrityError(f"the star in {folder} doesn't hold all recovered rows; was it loaded from another feed?")
    return recovered


# Reference SQL (DuckDB dialect, over a view named ``sightings``).
_AGREES = " AND ".join(f"(r.{c} IS NULL OR r.{c} = p.{c})" for c in LOCATION_COLUMNS)
_VALUES = {
    "year": "year(date_time)",
    "month": "month(date_time)",
    "hour": "hour(date_time)",
    "season": "['Winter', 'Winter', 'Spring', 'Spring', 'Spring', 'Summer', 'Summer', 'Summer', 'Autumn', 'Autumn', 'Autumn', 'Winter'][month(date_time)]",
    "ufo_shape": f"'{NO_SHAPE}'",
    **{c: f"place.{c}" for c in LOCATION_COLUMNS},
}
_FILLED = ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in DIMENSION_COLUMNS)
RECOVERED_REJECTS_SQL = f"""WITH p AS (SELECT {", ".join(LOCATION_COLUMNS)}, count(*) AS n FROM ({star.LOADED_ROWS_SQL}) GROUP BY ALL),
r AS (SELECT *, row_number() OVER () AS i FROM ({star.FACT_REJECTS_SQL})),
f AS (SELECT r.i, p AS place FROM r JOIN p ON {_AGREES}
  WHERE (r.latitude IS NOT NULL AND r.longitude IS NOT NULL) OR (r.region IS NOT NULL AND r.locale IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY r.i ORDER BY p.n DESC, {", ".join(f"p.{c}" for c in LOCATION_COLUMNS)}) = 1),
c AS (SELECT r.* REPLACE ({", ".join(f"coalesce(r.{c}, {v}) AS {c}" for c, v in _VALUES.items())}),
  list_filter([{_FILLED.replace("WHEN ", "WHEN r.")}], lambda x: x IS NOT NULL) AS filled
  FROM r LEFT JOIN f USING (i))
SELECT * EXCLUDE (i) FROM c WHERE {" AND ".join(f"{c} IS NOT NULL" for c in DIMENSION_COLUMNS)}"""
