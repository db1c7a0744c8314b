"""Every version of each report, with the time from and until which it held.

The table keeps all deliveries, one for each report and arrival time, and derives the
versions from them.  A delivery that repeats the one before it makes no version, yet it
must be kept: an older one may still arrive and come between the two.  So the batches may
be merged in any order, and merging one again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.plans.upserts import UpsertTable, upsert_in_batches
from skyledger.schema import REPORT_COLUMNS
from skyledger.sources.folders import replacing


def report_versions(deliveries: DataFrame) -> DataFrame:
    """report_id, version, valid_from, valid_to and the report columns, from any deliveries.

    A delivery opens a version if a column differs from the delivery before it.  Copies of
    a delivery may be left in; they differ in nothing."""
    by_arrival = Window.partitionBy("report_id").orderBy("received_at")
    content = F.struct(*REPORT_COLUMNS)
    first = F.row_number().over(by_arrival) == 1
    opened = deliveries.withColumn("_opens", first | ~F.lag(content).over(by_arrival).eqNullSafe(content)).where("_opens")
    return opened.select(
        "report_id",
        F.row_number().over(by_arrival).alias("version"),
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(by_arrival).alias("valid_to"),
        *REPORT_COLUMNS,
    )


def as_of(versions: DataFrame, moment: str | Column) -> DataFrame:
    """The reports as they stood at ``moment``: one version of each that was there by then."""
    at = F.lit(moment).cast("timestamp_ntz") if isinstance(moment, str) else moment
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


class ReportHistory:
    """The history table in ``folder``."""

    KEY = ["report_id", "received_at"]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.deliveries = UpsertTable(spark, f"{self.folder}/deliveries", self.KEY)

    def merge(self, batch: DataFrame, number: int) -> bool:
        """Add a batch of deliveries; False if the batch of that number is in already."""
        return self.deliveries.merge(batch, number)

    def publish(self) -> DataFrame:
        """Write the versions that the deliveries give, for readers, and return them."""
        with replacing(self.spark, f"{self.folder}/versions") as out:
            report_versions(self.deliveries.read()).write.parquet(f"{out}/report_versions")
            return self.spark.read.parquet(f"{out}/report_versions")


def load_history(spark: SparkSession, staging: DataFrame, folder: str) -> DataFrame:
    """Merge what the feed has beyond earlier runs, batch by batch, and publish the versions."""
    history = ReportHistory(spark, folder)
    upsert_in_batches(spark, staging, history.deliveries.dir, key=history.KEY)
    return history.publish()


# Reference SQL (DuckDB dialect, over a view named ``sightings``).
REPORT_HISTORY_SQL = f"""WITH c AS (SELECT DISTINCT *, row({", ".join(REPORT_COLUMNS)}) AS content FROM sightings),
o AS (SELECT *, lag(content) OVER w AS before, row_number() OVER w AS k FROM c WINDOW w AS (PARTITION BY report_id ORDER BY received_at))
SELECT report_id, CAST(row_number() OVER w AS INTEGER) AS version, received_at AS valid_from, lead(received_at) OVER w AS valid_to,
  {", ".join(REPORT_COLUMNS)}
FROM o WHERE k = 1 OR content IS DISTINCT FROM before WINDOW w AS (PARTITION BY report_id ORDER BY received_at)"""
