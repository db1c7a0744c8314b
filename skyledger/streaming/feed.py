"""The staging feed as a stream of arriving Parquet files.

Every job here reads the feed with its declared schema, keeps its progress in a
checkpoint folder and writes to a sink that tolerates replays, so a stopped job
restarted on the same folders neither loses nor repeats rows:

* plain appends use the file sink, whose commit log makes each batch land once;
* running aggregates emit their updated groups in ``update`` mode, and each batch
  is merged into a log-structured table under its batch id, which skips a batch
  that was already committed;
* the warehouse append loads each batch as one committed batch of the
  incremental star.

``run`` drives a query with the available-now trigger: it processes everything
that has arrived, in as many batches as ``max_files_per_trigger`` makes, and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.calendar import daypart_rank, month_name, time_of_day
from skyledger.plans import text
from skyledger.plans.incremental import IncrementalWarehouse
from skyledger.plans.star import loaded_rows
from skyledger.plans.upserts import UpsertTable
from skyledger.schema import SECONDS, STAGING_SCHEMA
from skyledger.sources.folders import file_system, path_exists

BATCH_ID = "_batch"
# Merges after which a table is compacted, so that reading it stays quick.
COMPACT_EVERY = 50
# Days added to event times so that old sightings stay after the epoch.
EVENT_SHIFT_DAYS = 100_000


def source_path(spark: SparkSession, path: str) -> str:
    """A path the file source can watch: a folder as it is, a single file as a glob
    (the file source only lists folders and globs)."""
    fs, p = file_system(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def read_feed(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream, with its declared 18-column schema enforced."""
    reader = spark.readStream.schema(STAGING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_path(spark, source))


def run(writer: DataStreamWriter, checkpoint: str, sink: str | None = None) -> None:
    """Process everything available, then stop; progress is kept in ``checkpoint``."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(sink) if sink else writer.start()
    query.awaitTermination()


# ---------------------------------------------------------------- appends


def ingest(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the feed to the staging table ``out_dir/staging`` exactly once."""
    feed = read_feed(spark, source, max_files_per_trigger)
    run(feed.writeStream.format("parquet").outputMode("append"), f"{out_dir}/_checkpoint", f"{out_dir}/staging")
    return spark.read.schema(STAGING_SCHEMA).parquet(f"{out_dir}/staging")


def dedup(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass each distinct delivery on once, however far apart its copies arrive.

    Copies share (report_id, received_at), so the stream keeps only those two
    columns per delivery in its state store, not whole rows.
    """
    feed = read_feed(spark, source, max_files_per_trigger).dropDuplicates(["report_id", "received_at"])
    run(feed.writeStream.format("parquet").outputMode("append"), f"{out_dir}/_checkpoint", f"{out_dir}/staging")
    return spark.read.schema(STAGING_SCHEMA).parquet(f"{out_dir}/staging")


# ---------------------------------------------------------------- upserts


def report_upsert(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the current-state table of reports (newest delivery per report_id) up to
    date; an older delivery arriving late never replaces a newer one."""
    table = UpsertTable(spark, f"{out_dir}/current")

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, int(batch_id))
        if table.unfolded() >= COMPACT_EVERY:
            table.compact()

    feed = read_feed(spark, source, max_files_per_trigger)
    run(feed.writeStream.foreachBatch(merge), f"{out_dir}/_checkpoint")
    return table.read()


def running_table(
    spark: SparkSession, aggregated: DataFrame, keys: list[str], out_dir: str
) -> DataFrame:
    """Run a streaming aggregation in update mode and keep its latest value per group
    in a log-structured table; returns that table after all input."""
    schema = aggregated.schema.add(BATCH_ID, "long")
    table = UpsertTable(spark, f"{out_dir}/state", key=keys, order_col=BATCH_ID, schema=schema)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.withColumn(BATCH_ID, F.lit(int(batch_id)).cast("long")), int(batch_id))
        if table.unfolded() >= COMPACT_EVERY:
            table.compact()

    run(aggregated.writeStream.outputMode("update").foreachBatch(merge), f"{out_dir}/_checkpoint")
    return table.read().drop(BATCH_ID)


def month_daypart_counts(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running counts of loaded sightings by month number and part of the day."""
    loaded = loaded_rows(read_feed(spark, source, max_files_per_trigger))
    agg = loaded.groupBy(F.col("month").alias("month_no"), time_of_day("hour").alias("time_of_day")).agg(
        F.count(F.lit(1)).alias("sightings_count")
    )
    final = running_table(spark, agg, ["month_no", "time_of_day"], out_dir)
    return final.orderBy("month_no", daypart_rank("time_of_day")).select(
        month_name("month_no").alias("month"), "time_of_day", "sightings_count"
    )


def state_counts(spark: SparkSession, source: str, out_dir: str, country_code: str = "USA", max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-region count and mean duration of a country's loaded sightings."""
    loaded = loaded_rows(read_feed(spark, source, max_files_per_trigger))
    agg = (
        loaded.where(F.col("country_code") == F.lit(country_code))
        .groupBy(F.col("region").alias("state"))
        .agg(F.count(F.lit(1)).alias("sightings_count"), F.avg(SECONDS).alias("avg_encounter_seconds"))
    )
    final = running_table(spark, agg, ["state"], out_dir)
    return final.na.fill(0.0, ["avg_encounter_seconds"]).orderBy(F.desc("sightings_count"), "state")


def word_counts(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running word counts per shape over the arriving descriptions."""
    texts = text.text_rows(loaded_rows(read_feed(spark, source, max_files_per_trigger)))
    agg = text.words(texts).groupBy("ufo_shape", "word").agg(F.count(F.lit(1)).alias("count"))
    return running_table(spark, agg, ["ufo_shape", "word"], out_dir)


def arrival_lag(spark: SparkSession, source: str, out_dir: str, late_days: int = 365, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per arrival day: deliveries, and those describing a sighting more than
    ``late_days`` days (of 24 hours) before the delivery.  No row is dropped."""
    feed = read_feed(spark, source, max_files_per_trigger)
    late = F.col("date_time").isNotNull() & (
        F.col("date_time") < F.col("received_at") - F.expr(f"INTERVAL {int(late_days)} DAYS")
    )
    agg = feed.groupBy(F.to_date("received_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum(late.cast("long")).alias("late_deliveries")
    )
    return running_table(spark, agg, ["arrival_date"], out_dir).orderBy("arrival_date")


def daily_counts_watermark(
    spark: SparkSession,
    source: str,
    out_dir: str,
    lateness: str = "30 days",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Sightings per day of sighting, each day closed once the stream's event time
    has passed its end by ``lateness``; rows for a closed day are dropped.  Closed
    days are appended once to ``out_dir/daily`` and their state is released, so
    the state holds only the open days."""
    dt = F.col("date_time")
    # Watermarks need a zoned timestamp: read the wall clock as UTC, so one-day
    # windows are calendar days whatever the session time zone.  The stream's
    # first watermark is the epoch, which would drop every sighting before 1970,
    # so event times are moved forward by a whole number of days and moved back
    # when the day is reported.
    event = F.make_timestamp(
        F.year(dt), F.month(dt), F.dayofmonth(dt), F.hour(dt), F.minute(dt), F.second(dt), F.lit("UTC")
    ) + F.expr(f"INTERVAL {EVENT_SHIFT_DAYS} DAYS")
    feed = read_feed(spark, source, max_files_per_trigger).where(dt.isNotNull()).withColumn("_event", event)
    agg = (
        feed.withWatermark("_event", lateness)
        .groupBy(F.window("_event", "1 day"))
        .agg(F.count(F.lit(1)).alias("sightings_count"))
        .select(
            F.date_from_unix_date(
                (F.floor(F.unix_seconds(F.col("window.start")) / 86400) - EVENT_SHIFT_DAYS).cast("int")
            ).alias("day"),
            "sightings_count",
        )
    )
    run(agg.writeStream.format("parquet").outputMode("append"), f"{out_dir}/_checkpoint", f"{out_dir}/daily")
    return spark.read.parquet(f"{out_dir}/daily").orderBy("day")


def warehouse_append(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed the star schema from the stream: each micro-batch is one committed batch
    of the incremental star (new tuples keyed above the current maximum, facts and
    rejects appended); a replayed batch adds nothing.  Returns the table counts."""
    wh = IncrementalWarehouse(spark, f"{out_dir}/warehouse")

    def load(batch: DataFrame, batch_id: int) -> None:
        wh.load_batch(batch, int(batch_id))

    feed = read_feed(spark, source, max_files_per_trigger)
    run(feed.writeStream.foreachBatch(load), f"{out_dir}/_checkpoint")
    if not path_exists(spark, f"{out_dir}/warehouse/_commits"):
        return spark.createDataFrame([], "table_name string, row_count bigint")
    return wh.table_counts()


# Reference SQL (DuckDB dialect, over a view named ``sightings``) for the final
# table of the one stream job with no batch counterpart.
ARRIVAL_LAG_SQL = """SELECT CAST(received_at AS DATE) AS arrival_date, count(*) AS deliveries,
  count(*) FILTER (WHERE date_time IS NOT NULL AND date_time < received_at - INTERVAL 365 DAYS) AS late_deliveries
FROM sightings GROUP BY 1"""
