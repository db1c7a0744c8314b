"""All reports from the written star tables alone, for users who keep no staging feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import itemsets as fim
from skyledger.plans import mining, reports, text
from skyledger.plans.clustering import ClusteringRun
from skyledger.plans.warehouse import stored_sightings
from skyledger.schema import DIM_LOCATION, DIM_SHAPE, DIM_TIME


def _figures(report: str, table: DataFrame, item: str) -> DataFrame:
    """One row per figure: every column of ``table`` but ``item`` is a measure."""
    measures = [c for c in table.columns if c != item]
    values = [F.col(c).cast("double").alias(c) for c in measures]
    rows = table.select(F.lit(report).alias("report"), F.col(item).alias("item"), *values)
    return rows.unpivot(["report", "item"], measures, "measure", "value")


def _pairs(report: str, table: DataFrame, item: str, measure: F.Column, value: str) -> DataFrame:
    return table.select(F.lit(report).alias("report"), F.col(item).alias("item"), measure.alias("measure"), F.col(value).cast("double").alias("value"))


def warehouse_reports(spark: SparkSession, warehouse_dir: str, out_dir: str) -> DataFrame:
    """The figures of the regional, duration, calendar, word and mining reports over the
    star in ``warehouse_dir``, in one table.  Each report joins only the dimensions that it
    needs.  Writes the mining rows, and the profiles and centres of five clusters, to the
    new folder ``out_dir``."""
    shaped = stored_sightings(spark, warehouse_dir, DIM_SHAPE)
    months = reports.month_daypart_counts(stored_sightings(spark, warehouse_dir, DIM_TIME))
    texts = text.text_rows(shaped)
    words = text.top_words(text.word_counts(texts), text.documents(texts))

    mining.mining_rows(stored_sightings(spark, warehouse_dir, DIM_TIME, DIM_LOCATION, DIM_SHAPE)).write.parquet(f"{out_dir}/mining_rows")
    rows = spark.read.parquet(f"{out_dir}/mining_rows")
    if rows.limit(5).count() == 5:  # five clusters need five rows
        clusters = ClusteringRun(rows)
        clusters.profile().write.parquet(f"{out_dir}/cluster_profile")
        clusters.centers().write.parquet(f"{out_dir}/cluster_centers")
    found = fim.frequent_itemsets(mining.baskets(mining.binned_features(rows)))
    rules = mining.top_rules(fim.association_rules(found))

    figures = [
        _figures("state_report", reports.region_stats(stored_sightings(spark, warehouse_dir, DIM_LOCATION)), "state"),
        _figures("duration_report", reports.duration_by_shape(shaped), "ufo_shape"),
        _figures("time_of_day_report", reports.month_daypart_matrix(months), "month"),
        _pairs("top_words", words, text.SHAPE, F.col("word"), "count"),
        _pairs("top_itemsets", mining.top_itemsets(found), "itemset", F.lit("support"), "support"),
        _pairs("mining_report", rules, "antecedents", F.col("consequents"), "lift"),
    ]
    return reduce(DataFrame.unionByName, figures)
