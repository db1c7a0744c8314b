"""Areas where reports concentrate, of any number and outline.

Reports are counted per spot first, so a busy place is one row.  Spots lie on a sphere,
which a grid of cubes cuts into cells as wide as the reach: what is near a spot is in its
cell or one of the 26 around it, at the poles and across the 180th meridian too.

A core spot has a fixed share of all reports near it.  So only a bounded number of cells
can have core spots, whatever the size of the feed: they are found from the cells' totals,
and only their spots are compared with others.  Core spots in one small cube are near each
other; joining the cubes, again a bounded number, gives the clusters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.plans.quality import latest_per_report
from skyledger.session import checkpoint_root

EARTH_KM = 6371.0

SPOT = ["latitude", "longitude"]


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between two spots, given as prefixes of their coordinates' names."""
    lat_a, lat_b, lon_a, lon_b = (F.radians(f"{p}{c}") for c in SPOT for p in (a, b))
    h = F.pow(F.sin((lat_a - lat_b) / 2), F.lit(2)) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_a - lon_b) / 2), F.lit(2))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cube(side_km: float) -> Column:
    """The cube of a grid through the earth that a spot lies in."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    ends = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return F.struct(*[F.floor(v * EARTH_KM / side_km).cast("int").alias(c) for c, v in ends.items()])


def _around(cell: str = "cell") -> Column:
    """The cell and the 26 that touch it, one row each."""
    steps = [(x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)]
    return F.explode(F.array(*[F.struct(*[(F.col(f"{cell}.{c}") + d).alias(c) for c, d in zip("xyz", step)]) for step in steps]))


def _pairs(spots: DataFrame, others: DataFrame, near_km: float) -> DataFrame:
    """Each of ``spots`` with those of ``others`` near it, whose columns get the prefix ``near_``."""
    there = others.select(*[F.col(c).alias(f"near_{c}") for c in others.columns])
    reach = spots.withColumn("_cell", _around())
    return reach.join(there, reach["_cell"] == there["near_cell"]).where(distance_km("", "near_") <= near_km)


def _joined_cubes(links: list[tuple[tuple, tuple]]) -> list[tuple[int, int, int, int]]:
    """x, y, z and cluster number of each cube, for links between cubes."""
    parent: dict[tuple, tuple] = {}

    def root(cube: tuple) -> tuple:
        while parent.setdefault(cube, cube) != cube:
            parent[cube] = cube = parent[parent[cube]]
        return cube

    for a, b in links:
        parent[root(a)] = root(b)
    numbers: dict[tuple, int] = {}
    return [(*cube, numbers.setdefault(root(cube), len(numbers))) for cube in list(parent)]


def density_clusters(staging: DataFrame, near_km: float = 25.0, one_in: int = 500) -> DataFrame:
    """Every spot with its reports, its role and the spot that names its cluster.

    A spot is 'core' if it and the spots at most ``near_km`` away hold one in ``one_in`` of
    all reports.  Core spots near each other share a cluster, over any number of steps.
    Other spots near a core spot are 'border' and go with the nearest; the rest is 'noise'.
    A cluster is named by its core spot with most reports.  Only the latest delivery of a
    report counts, and only with coordinates in range."""
    spark = staging.sparkSession
    checkpoint_root(spark)
    latest = latest_per_report(staging.select("report_id", "received_at", *SPOT))
    latest = latest.where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    spots = latest.groupBy(*SPOT).agg(F.count("*").alias("reports"))
    # A cell is a little wider than the reach, which rounding can't undo.
    spots = spots.withColumns({"cell": _cube(near_km * 1.001), "cube": _cube(near_km / 1.8)}).checkpoint()
    total = spots.agg(F.sum("reports")).first()[0] or 0

    cells = spots.groupBy("cell").agg(F.sum("reports").alias("reports"))
    # All cells together pass on 27 times the total, so at most 27 * one_in of them get enough.
    dense = cells.select(_around().alias("cell"), "reports").groupBy("cell").agg(F.sum("reports").alias("n")).where(F.col("n") * one_in >= total)
    likely = spots.join(F.broadcast(dense.select("cell")), "cell", "left_semi")
    near = _pairs(likely, spots.select(*SPOT, "cell", "reports"), near_km).groupBy(*SPOT).agg(F.sum("near_reports").alias("n"))
    core = spots.join(near.where(F.col("n") * one_in >= total).select(*SPOT), SPOT).select(*spots.columns).checkpoint()

    links = _pairs(core, core.select(*SPOT, "cell", "cube"), near_km).select("cube", "near_cube").distinct().collect()
    clusters = spark.createDataFrame(_joined_cubes([(tuple(a), tuple(b)) for a, b in links]), "x int, y int, z int, cluster int")
    core = core.join(F.broadcast(clusters.select(F.struct("x", "y", "z").alias("cube"), "cluster")), "cube")
    names = core.groupBy("cluster").agg(F.min(F.struct((-F.col("reports")).alias("n"), *SPOT)).alias("name"))
    core = core.join(F.broadcast(names), "cluster").select(*SPOT, "cell", F.struct("name.latitude", "name.longitude").alias("name")).checkpoint()

    rest = spots.join(core.select(*SPOT), SPOT, "left_anti")
    # Core spots reach out, as they are in few cells.
    reached = _pairs(core, rest.select(*SPOT, "cell"), near_km)
    nearest = F.min(F.struct(distance_km("", "near_").alias("km"), *SPOT, "name"))
    border = reached.groupBy(F.col("near_latitude").alias("latitude"), F.col("near_longitude").alias("longitude")).agg(nearest.getField("name").alias("name"))
    roles = core.select(*SPOT, "name", F.lit("core").alias("role")).unionByName(border.select(*SPOT, "name", F.lit("border").alias("role")))
    return spots.join(roles, SPOT, "left").select(
        *SPOT,
        "reports",
        F.coalesce("role", F.lit("noise")).alias("role"),
        F.col("name.latitude").alias("cluster_latitude"),
        F.col("name.longitude").alias("cluster_longitude"),
    )
