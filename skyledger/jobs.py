"""Ready-made jobs over a data folder.

Each job takes a SparkSession and the folder that holds ``sightings.parquet``,
``report_lines.parquet`` and ``region_codes.parquet``, and returns a DataFrame.
Jobs that write tables take the folder for them as ``out_dir``; the default is a new one
under the session's ``spark.checkpoint.dir`` (see ``skyledger.session``).  Run again on the
same folder, incremental and streaming loads resume where they stopped, and other jobs
replace their tables: ``skyledger.sources.folders.current_tables`` says where those are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import itemsets as fim
from skyledger.plans import activity, areas, clustering, durations, events, exports, history, incremental, lateness, mining, quality, repairs, reports, shapes, star, stored, text, warehouse
from skyledger.plans import upserts as quality_jobs
from skyledger.session import checkpoint_root, run_folder
from skyledger.sources import warehouse as wh_io
from skyledger.sources import csv_files
from skyledger.sources.folders import replacing
from skyledger.sources.tables import read_region_codes, read_report_lines, read_sightings, table_path
from skyledger.streaming import feed


def _loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.loaded_rows(read_sightings(spark, data_dir))


# ---------------------------------------------------------------- star schema


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension of the staging feed."""
    return star.dim_time(read_sightings(spark, data_dir))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location dimension of the staging feed."""
    return star.dim_location(read_sightings(spark, data_dir))


def dim_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape dimension of the staging feed."""
    return star.dim_shape(read_sightings(spark, data_dir))


def fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact table of the staging feed, keyed to dimensions built in the same run."""
    staging = read_sightings(spark, data_dir)
    return star.build_fact(
        staging, star.dim_time(staging), star.dim_location(staging), star.dim_shape(staging)
    )


def fact_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows that get no fact because a dimension column is null."""
    return star.rejected_rows(read_sightings(spark, data_dir))


def warehouse_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild and write the star schema; one row per table with its row count."""
    return warehouse.load_warehouse(
        spark, read_sightings(spark, data_dir), out_dir or run_folder(spark, "warehouse")
    )


def open_warehouse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the star, register its tables for SQL and describe what they hold."""
    out = out_dir or run_folder(spark, "warehouse")
    warehouse.load_warehouse(spark, read_sightings(spark, data_dir), out)
    wh_io.open_warehouse(spark, out)
    return wh_io.describe_tables(spark)


def star_key_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the star and list its key problems (none on a correct load)."""
    out = out_dir or run_folder(spark, "warehouse")
    warehouse.load_warehouse(spark, read_sightings(spark, data_dir), out)
    return warehouse.star_key_check(spark, out)


def reject_recovery(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected sightings made complete from the rest of the feed, and loaded into the star."""
    return repairs.recover_rejects(spark, read_sightings(spark, data_dir), out_dir or run_folder(spark, "reject_recovery"))


def warehouse_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the star and run all reports on its stored tables alone; one row per figure."""
    with replacing(spark, out_dir or run_folder(spark, "warehouse_reports")) as out:
        warehouse.load_warehouse(spark, read_sightings(spark, data_dir), f"{out}/warehouse")
        return stored.warehouse_reports(spark, f"{out}/warehouse", out)


# ---------------------------------------------------------------- reports


def state_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Regional report of US sightings; also writes the map table."""
    with replacing(spark, out_dir or run_folder(spark, "state_report")) as out:
        reports.region_stats(_loaded(spark, data_dir)).write.parquet(f"{out}/region_stats")
        stats = spark.read.parquet(f"{out}/region_stats")
        reports.region_map(stats, read_region_codes(spark, data_dir)).write.parquet(f"{out}/region_map_data")
    return stats.orderBy(F.desc("sightings_count"), "state")


def sightings_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings and durations by country, region and year, with subtotals."""
    return reports.sightings_rollup(_loaded(spark, data_dir))


def joint_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that several witnesses reported."""
    return events.joint_sightings(read_sightings(spark, data_dir))


def region_map_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional report with title-cased names and state codes."""
    return reports.region_map_data(_loaded(spark, data_dir), read_region_codes(spark, data_dir))


def approx_state_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional report with an approximate median duration."""
    return reports.approx_region_stats(_loaded(spark, data_dir))


def duration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten shapes with the longest median encounter."""
    return reports.duration_by_shape(_loaded(spark, data_dir))


def month_daypart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded sightings by month and part of the day."""
    return reports.month_daypart_counts(_loaded(spark, data_dir))


def time_of_day_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Twelve-month by four-daypart matrix; also writes the long table."""
    with replacing(spark, out_dir or run_folder(spark, "time_of_day_report")) as out:
        long_path = f"{out}/month_daypart_counts"
        reports.month_daypart_counts(_loaded(spark, data_dir)).write.parquet(long_path)
    return reports.month_daypart_matrix(spark.read.parquet(long_path))


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded sightings per supplied year and month with the US share."""
    return reports.monthly_counts(_loaded(spark, data_dir))


def yearly_shape_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded sightings per supplied year and shape."""
    return reports.yearly_shape_counts(_loaded(spark, data_dir))


def shape_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape mix of each US region."""
    return reports.shape_share_by_region(_loaded(spark, data_dir))


def grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded sightings per one-degree cell, for a density map."""
    return reports.grid_density(_loaded(spark, data_dir))


def season_daypart_shape_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape mix of each season and part of the day."""
    return reports.season_daypart_shape_counts(_loaded(spark, data_dir))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a region reported far more than in the year before."""
    return reports.unusual_days(clean_feed(spark, data_dir))


def active_places(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Places that reported in the twelve months up to each month, per country, from stored
    daily summaries."""
    with replacing(spark, out_dir or run_folder(spark, "active_places")) as out:
        activity.daily_summaries(_loaded(spark, data_dir)).write.parquet(f"{out}/daily")
        return activity.yearly_places(spark.read.parquet(f"{out}/daily"))


def locale_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten busiest places of each country."""
    return reports.locale_hotspots(_loaded(spark, data_dir))


def weekend_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend share of each US region."""
    return reports.weekend_share_by_region(_loaded(spark, data_dir))


def reporting_lag_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median documentation lag and late share per supplied year."""
    return reports.reporting_lag_by_year(_loaded(spark, data_dir))


def late_report_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports that each year of sightings will have once the late ones are in."""
    return lateness.late_report_projection(read_sightings(spark, data_dir))


def duration_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose duration is missing or at odds with the witness's words, and the repaired one."""
    return durations.duration_repairs(read_sightings(spark, data_dir))


def approx_distinct_locales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct place names per country."""
    return reports.approx_distinct_locales(_loaded(spark, data_dir))


# ---------------------------------------------------------------- data quality


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report numbers that occur more than once in the feed."""
    return quality.primary_key_check(read_sightings(spark, data_dir))


def region_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region spellings that differ only in case or surrounding blanks."""
    return quality.region_name_variants(read_sightings(spark, data_dir))


def shape_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape spellings that differ only in case or surrounding white space."""
    return quality.shape_name_variants(read_sightings(spark, data_dir))


def region_code_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed regions without a lookup entry."""
    return quality.region_code_check(
        read_sightings(spark, data_dir), read_region_codes(spark, data_dir)
    )


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries that arrived more than once."""
    return quality.repeated_deliveries(read_sightings(spark, data_dir))


def staging_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed without exact repeats."""
    return quality.staging_dedup(read_sightings(spark, data_dir))


def report_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current state of every report, written as a table keyed by report number.

    The feed is merged in arrival-year batches, each an upsert into the table
    written by the previous one, which is how a daily job would run it.
    """
    out = out_dir or run_folder(spark, "report_upsert")
    return quality_jobs.upsert_in_batches(spark, read_sightings(spark, data_dir), out)


def report_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of every report with its period of validity, written as a table.

    Run again on the same folder, only batches with new deliveries are merged."""
    return history.load_history(spark, read_sightings(spark, data_dir), out_dir or run_folder(spark, "report_history"))


def misspelt_locales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place names that look like misspellings of a much more common one."""
    return quality.misspelt_locales(clean_feed(spark, data_dir))


def clean_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current row per report with unified spellings and corrected calendar fields,
    written as a staging table."""
    with replacing(spark, out_dir or run_folder(spark, "clean_feed")) as out:
        quality.clean_feed(read_sightings(spark, data_dir), read_region_codes(spark, data_dir)).write.parquet(f"{out}/staging")
        return spark.read.parquet(f"{out}/staging")


def csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned reports as comma-separated files, read back from them."""
    return exports.export_reports(spark, clean_feed(spark, data_dir), out_dir or run_folder(spark, "csv_export"))


def calendar_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose supplied calendar fields disagree with the sighting time."""
    return quality.calendar_consistency(read_sightings(spark, data_dir))


def range_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows outside natural ranges; writes passing and quarantined rows."""
    with replacing(spark, out_dir or run_folder(spark, "range_check")) as out:
        passed, quarantined = quality.split_by_range(read_sightings(spark, data_dir))
        passed.write.parquet(f"{out}/passed")
        quarantined.write.parquet(f"{out}/quarantine")
        return spark.read.parquet(f"{out}/quarantine").select("report_id", "received_at", "reasons")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every staging column."""
    return quality.null_profile(read_sightings(spark, data_dir))


# ---------------------------------------------------------------- word analysis


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.text_rows(_loaded(spark, data_dir))


def text_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Described, shaped loaded sightings."""
    return _texts(spark, data_dir)


def capped_text_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten thousand text rows in report order."""
    return text.capped_text_rows(_texts(spark, data_dir))


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content words of each text row."""
    return text.tokens(_texts(spark, data_dir))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word occurrences per shape."""
    return text.word_counts(_texts(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most used words of each shape."""
    texts = _texts(spark, data_dir)
    return text.top_words(text.word_counts(texts), text.documents(texts))


def top_words_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty most used words overall."""
    return text.top_words_overall(text.word_counts(_texts(spark, data_dir)))


def word_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape-by-word frequency matrix in long form."""
    checkpoint_root(spark)
    texts = _texts(spark, data_dir)
    counts, docs = text.word_counts(texts).checkpoint(), text.documents(texts)
    return text.word_matrix(text.top_words(counts, docs), text.top_words_overall(counts), docs)


def word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top fifty word weights of the four largest shapes."""
    texts = _texts(spark, data_dir)
    return text.word_weights(text.word_counts(texts), text.documents(texts))


def description_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole word-analysis job: writes top words, the matrix and the weights, and
    returns each shape's documents and top-word summary."""
    with replacing(spark, out_dir or run_folder(spark, "description_report")) as out:
        texts = _texts(spark, data_dir)
        text.word_counts(texts).write.parquet(f"{out}/word_counts")
        text.documents(texts).write.parquet(f"{out}/documents")
        counts = spark.read.parquet(f"{out}/word_counts")
        docs = spark.read.parquet(f"{out}/documents")
        text.top_words(counts, docs).write.parquet(f"{out}/top_words")
        top = spark.read.parquet(f"{out}/top_words")
        text.word_matrix(top, text.top_words_overall(counts), docs).write.parquet(f"{out}/word_matrix")
        text.word_weights(counts, docs).write.parquet(f"{out}/word_weights")
        return text.top_words_summary(top, docs)


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that set each shape's descriptions apart."""
    return text.distinctive_words(_texts(spark, data_dir))


def shape_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shape that each description suggests, learnt from other reports."""
    return shapes.suggested_shapes(_loaded(spark, data_dir))


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word pairs that occur together far more often than chance."""
    return text.phrases(_texts(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter words with approximate counts."""
    return text.approx_top_words(_texts(spark, data_dir))


# ---------------------------------------------------------------- mining


def _mining(spark: SparkSession, data_dir: str) -> DataFrame:
    return mining.mining_rows(_loaded(spark, data_dir))


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return mining.baskets(mining.binned_features(_mining(spark, data_dir)))


def mining_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded sightings with a plausible duration and a known shape."""
    return _mining(spark, data_dir)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate duration quantiles of each shape over the mining rows."""
    return mining.approx_duration_quantiles(_mining(spark, data_dir))


def binned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration and hour bins of the mining rows."""
    return mining.binned_features(_mining(spark, data_dir))


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised clustering features of the mining rows."""
    return mining.scaled_features(_mining(spark, data_dir))


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item baskets of the mining rows."""
    return _baskets(spark, data_dir)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemsets with support of at least 3 percent."""
    return mining.frequent_itemsets(_baskets(spark, data_dir))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules with confidence of at least 0.7."""
    return mining.association_rules(_baskets(spark, data_dir))


def top_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen most supported itemsets of two or more items."""
    return mining.top_itemsets(mining.frequent_itemsets(_baskets(spark, data_dir)))


def rules_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association rules mined within each country."""
    return mining.rules_by_group(_mining(spark, data_dir), "country")


def duration_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration-bin mix of each shape."""
    return mining.duration_category_counts(mining.binned_features(_mining(spark, data_dir)))


# ---------------------------------------------------------------- clustering


def _clustering(spark: SparkSession, data_dir: str) -> clustering.ClusteringRun:
    return clustering.ClusteringRun(_mining(spark, data_dir))


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best of ten k-means starts with k = 5."""
    return _clustering(spark, data_dir).fit_table()


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia of the best clustering for k = 2..10."""
    return _clustering(spark, data_dir).elbow()


def cluster_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest fitted centre of every mining row."""
    return _clustering(spark, data_dir).assignment()


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each fitted cluster."""
    return _clustering(spark, data_dir).profile()


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted centres in degrees and log duration."""
    return _clustering(spark, data_dir).centers()


def cluster_shape_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape mix of each fitted cluster."""
    return _clustering(spark, data_dir).shape_mix()


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far ten k-means starts agree, cluster by cluster."""
    return clustering.cluster_stability(mining.scaled_features(_mining(spark, data_dir)))


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas where reports concentrate, with the spots around them and those outside."""
    return areas.density_clusters(read_sightings(spark, data_dir))


def map_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean position of the mining rows."""
    return clustering.map_center(_mining(spark, data_dir))


def map_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable sample of a thousand mining rows."""
    return clustering.map_sample(_mining(spark, data_dir))


def map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster markers and sampled sightings."""
    run = _clustering(spark, data_dir)
    return clustering.map_layers(run.profile(), clustering.map_sample(run.rows))


def mining_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole mining job.  Writes the elbow table, the k = 5 profile and centres, the
    map layers, the top itemsets and the twenty highest-lift rules; returns the
    fifteen highest-lift rules."""
    with replacing(spark, out_dir or run_folder(spark, "mining_report")) as out:
        rows = _mining(spark, data_dir)
        run = clustering.ClusteringRun(rows)
        run.elbow().write.parquet(f"{out}/kmeans_elbow")
        run.profile().write.parquet(f"{out}/cluster_profile")
        run.centers().write.parquet(f"{out}/cluster_centers")
        profile = spark.read.parquet(f"{out}/cluster_profile")
        clustering.map_layers(profile, clustering.map_sample(rows)).write.parquet(f"{out}/map_layers")
        b = mining.baskets(mining.binned_features(rows))
        found = fim.frequent_itemsets(b)
        found.write.parquet(f"{out}/frequent_itemsets")
        found = spark.read.parquet(f"{out}/frequent_itemsets")
        mining.top_itemsets(found).write.parquet(f"{out}/top_itemsets")
        fim.association_rules(found).write.parquet(f"{out}/association_rules")
        rules = spark.read.parquet(f"{out}/association_rules")
        mining.top_rules(rules, 20).write.parquet(f"{out}/top_rules_chart")
        return mining.top_rules(rules, 15)


# ---------------------------------------------------------------- delivered files


def csv_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All-or-nothing load of the delivered report files into the staging schema;
    raises ``MalformedRecordError`` and writes nothing if any record is malformed."""
    with replacing(spark, out_dir or run_folder(spark, "csv_ingest")) as out:
        return csv_files.ingest_strict(read_report_lines(spark, data_dir), out)


def csv_ingest_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load well-formed records and quarantine malformed ones."""
    with replacing(spark, out_dir or run_folder(spark, "csv_ingest_quarantine")) as out:
        return csv_files.ingest_with_quarantine(read_report_lines(spark, data_dir), out)


def warehouse_incremental_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the feed into the star in arrival-year batches with stable keys."""
    return incremental.load_by_arrival_year(
        spark, read_sightings(spark, data_dir), out_dir or run_folder(spark, "warehouse_incremental")
    )


# ---------------------------------------------------------------- streaming


def _feed(data_dir: str) -> str:
    return table_path(data_dir, "sightings")


def stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed into the staging table exactly once."""
    return feed.ingest(spark, _feed(data_dir), out_dir or run_folder(spark, "stream_ingest"))


def stream_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed without repeated deliveries."""
    return feed.dedup(spark, _feed(data_dir), out_dir or run_folder(spark, "stream_dedup"))


def stream_report_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current state of every report, maintained from the stream."""
    return feed.report_upsert(spark, _feed(data_dir), out_dir or run_folder(spark, "stream_report_upsert"))


def stream_month_daypart_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running month by part-of-day counts."""
    return feed.month_daypart_counts(spark, _feed(data_dir), out_dir or run_folder(spark, "stream_month_daypart_counts"))


def stream_state_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running per-region counts and mean durations of US sightings."""
    return feed.state_counts(spark, _feed(data_dir), out_dir or run_folder(spark, "stream_state_counts"))


def stream_word_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running word counts per shape."""
    return feed.word_counts(spark, _feed(data_dir), out_dir or run_folder(spark, "stream_word_counts"))


def stream_arrival_lag(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deliveries and late deliveries per arrival day."""
    return feed.arrival_lag(spark, _feed(data_dir), out_dir or run_folder(spark, "stream_arrival_lag"))


def stream_daily_counts_watermark(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily sighting counts closed after a lateness allowance."""
    return feed.daily_counts_watermark(spark, _feed(data_dir), out_dir or run_folder(spark, "stream_daily_counts"))


def stream_warehouse_append(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Star schema fed continuously from the stream; table row counts."""
    return feed.warehouse_append(spark, _feed(data_dir), out_dir or run_folder(spark, "stream_warehouse_append"))
