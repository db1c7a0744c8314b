"""Incremental star loads: stable keys, resumption and agreement with a full load."""

from pyspark.sql import functions as F

from skyledger.plans import incremental
from skyledger.sources.tables import read_sightings


def test_one_pass_gives_the_same_keys_as_batch_by_batch(spark, data_root, scratch):
    staging = read_sightings(spark, f"{data_root}/sf0.001").withColumn("batch", (F.year("received_at") / 10).cast("int"))
    a = incremental.IncrementalWarehouse(spark, f"{scratch}/a")
    a.load_batches(staging)
    b = incremental.IncrementalWarehouse(spark, f"{scratch}/b")
    for v in sorted(r[0] for r in staging.select("batch").distinct().collect()):
        b.load_batch(staging.where(F.col("batch") == v).drop("batch"), v)
    for name in ("dim_shape", "dim_location"):
        assert a.read(name).exceptAll(b.read(name)).count() == 0
