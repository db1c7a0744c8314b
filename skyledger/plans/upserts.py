"""A current-state table of reports kept up to date by batch upserts.

The table is log-structured: merging a batch writes only that batch's newest
delivery per report as a delta folder, then a small commit marker.  Reading the
table resolves every report to its newest delivery across the committed
deltas, so a merge costs the size of its batch, not of the table, and arrival
order does not matter.  ``compact`` folds the deltas into one snapshot.  A
batch whose marker exists is skipped, so re-running it changes nothing, and a
merge that stops before its marker leaves no visible trace.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schema import STAGING_SCHEMA
from skyledger.sources.folders import list_children, read_marker, write_marker


class UpsertTable:
    """Current-state table in ``table_dir``, one row per ``key`` (one column or a
    list), the row with the greatest ``order_col`` winning."""

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        key: str | list[str] = "report_id",
        order_col: str = "received_at",
        schema=STAGING_SCHEMA,
    ):
        self.spark = spark
        self.dir = table_dir.rstrip("/")
        self.keys = [key] if isinstance(key, str) else list(key)
        self.order_col = order_col
        self.schema = schema

    def _commits(self, kind: str) -> dict[int, str]:
        """Number and folder of each committed ``delta`` or ``snapshot``, ascending.
        Folder names are never used twice, so a stopped write can't be taken for a
        committed one."""
        names = [n.split(".") for n in list_children(self.spark, f"{self.dir}/_commits") if n.startswith(kind)]
        return {int(number): f"{self.dir}/{kind}/{folder}" for _, number, folder in sorted(names, key=lambda n: int(n[1]))}

    def committed(self) -> list[int]:
        """Committed batch versions, ascending."""
        return list(self._commits("delta"))

    def _latest(self, df: DataFrame) -> DataFrame:
        packed = F.struct(*[F.col(c) for c in df.columns if c not in self.keys])
        return (
            df.groupBy(*self.keys)
            .agg(F.max_by(packed, F.col(self.order_col)).alias("_row"))
            .select(*self.keys, "_row.*")
            .select(*df.columns)
        )

    def merge(self, batch: DataFrame, version: int, note: str = "") -> bool:
        """Upsert ``batch`` as version ``version``; False if it was committed before.
        ``note`` is kept with the commit."""
        if version in self.committed():
            return False
        folder = uuid.uuid4().hex
        self._latest(batch.select(*self.schema.fieldNames())).write.parquet(f"{self.dir}/delta/{folder}")
        write_marker(self.spark, f"{self.dir}/_commits/delta.{version}.{folder}", note)
        return True

    def notes(self) -> set[str]:
        """What the committed merges noted about their batches."""
        return {read_marker(self.spark, f"{self.dir}/_commits/{n}") for n in list_children(self.spark, f"{self.dir}/_commits") if n.startswith("delta")}

    def read(self) -> DataFrame:
        """The table: newest committed row per key."""
        deltas, snapshots = self._commits("delta"), self._commits("snapshot")
        paths, folded = [], set()
        if snapshots:
            number, path = list(snapshots.items())[-1]
            paths = [path]
            folded = set(read_marker(self.spark, f"{self.dir}/_commits/snapshot.{number}.{path.rsplit('/', 1)[1]}").split())
        paths += [path for version, path in deltas.items() if str(version) not in folded]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self._latest(self.spark.read.schema(self.schema).parquet(*paths))

    def unfolded(self) -> int:
        """Merges since the table was last compacted."""
        snapshots = self._commits("snapshot")
        return len(self.committed()) - (max(snapshots) if snapshots else 0)

    def compact(self) -> None:
        """Fold all committed deltas into a new snapshot, which lists their versions.

        A batch may still arrive with a lower version; it isn't listed, so it is read.
        A snapshot's number is how many merges it holds."""
        versions = self.committed()
        if len(versions) in (0, max(self._commits("snapshot"), default=0)):
            return
        folder = uuid.uuid4().hex
        self.read().write.parquet(f"{self.dir}/snapshot/{folder}")
        write_marker(self.spark, f"{self.dir}/_commits/snapshot.{len(versions)}.{folder}", " ".join(map(str, versions)))


def upsert_in_batches(
    spark: SparkSession, staging: DataFrame, table_dir: str, years_per_batch: int = 10, key: str | list[str] = "report_id"
) -> DataFrame:
    """Merge the feed batch by batch, in arrival order (``years_per_batch`` calendar
    years of ``received_at`` per batch), and return the current-state table.

    Each merge notes how many deliveries its batch had and the sum of their hashes.  A
    later run skips the batches that are as they were, and merges again those in which
    deliveries have arrived since."""
    start = (F.floor(F.year("received_at") / years_per_batch) * years_per_batch).cast("int")
    hashed = F.sum(F.xxhash64("report_id", "received_at").cast("decimal(38,0)"))
    batches = staging.groupBy(start.alias("start")).agg(F.count("*").alias("n"), hashed.alias("hashed")).orderBy("start")
    table = UpsertTable(spark, table_dir, key)
    merged, version = table.notes(), max(table.committed(), default=0)
    for first, n, content in batches.collect():
        note = f"{first} {n} {content}"
        if note in merged:
            continue
        version += 1
        # A plain range, so that the scan can skip what lies outside it.
        arrived = F.col("received_at")
        since, until = (F.lit(f"{year:04d}-01-01").cast("timestamp_ntz") for year in (first, first + years_per_batch))
        table.merge(staging.where((arrived >= since) & (arrived < until)), version, note)
    return table.read()
