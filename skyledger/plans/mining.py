"""Mining inputs and association rules.

Mining rows are loaded rows with 0 < duration < 86400 seconds and a shape other
than exactly 'unknown'.  They feed both the clustering (standardised position
and log duration) and the rule mining (one basket of categorical items per row).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.calendar import duration_category, hour_category, is_weekend
from skyledger.functions.numeric import log_duration
from skyledger.operators import itemsets as fim
from skyledger.operators.ranking import with_share
from skyledger.plans.star import LOADED_ROWS_SQL
from skyledger.schema import SECONDS, row_ids

MINING_COLUMNS = [
    "latitude", "longitude", SECONDS,
    "ufo_shape", "hour", "season", "is_weekend", "country", "region",
]
FEATURES = ["latitude", "longitude", "log_duration"]
SCALED = ["z_latitude", "z_longitude", "z_log_duration"]


def mining_rows(loaded: DataFrame, below: int = 86400, excluded_shape: str = "unknown") -> DataFrame:
    """Loaded rows with a duration in (0, ``below``) and a known shape, with a weekend
    flag."""
    return (
        loaded.where(
            (F.col(SECONDS) > 0) & (F.col(SECONDS) < below) & (F.col("ufo_shape") != F.lit(excluded_shape))
        )
        .withColumn("is_weekend", is_weekend("date_time"))
        .select(*row_ids(loaded), *MINING_COLUMNS)
    )


def binned_features(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Duration and hour bins of each mining row (plus the ``keep`` columns)."""
    return rows.select(
        *row_ids(rows),
        *keep,
        "ufo_shape",
        "season",
        "is_weekend",
        duration_category(SECONDS).alias("duration_category"),
        hour_category("hour").alias("hour_category"),
    )


def feature_stats(rows: DataFrame) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each clustering feature (one pass;
    only a few numbers reach the driver).  The deviation of a constant feature is
    exactly 0, whatever rounding makes of its variance."""
    feats = rows.select(F.col("latitude"), F.col("longitude"), log_duration(SECONDS).alias("log_duration"))
    aggs = []
    for c in FEATURES:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.when(F.min(c) < F.max(c), F.stddev_pop(c)).alias(f"{c}_sd")]
    r = feats.agg(*aggs).first()
    return {c: (r[f"{c}_mean"] or 0.0, r[f"{c}_sd"] or 0.0) for c in FEATURES}


def with_scaled(rows: DataFrame, stats: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Add z-scores of latitude, longitude and ln(1 + seconds), with the population
    deviation; a feature with deviation 0 scales to 0."""
    stats = stats or feature_stats(rows)
    values = {"latitude": F.col("latitude"), "longitude": F.col("longitude"), "log_duration": log_duration(SECONDS)}
    cols = []
    for c, z in zip(FEATURES, SCALED):
        mean, sd = stats[c]
        cols.append(((values[c] - F.lit(mean)) / F.lit(sd) if sd > 0 else F.lit(0.0)).alias(z))
    return rows.select("*", *cols)


def scaled_features(rows: DataFrame, stats: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """The clustering feature space: each mining row's three z-scores."""
    return with_scaled(rows, stats).select(*row_ids(rows), *SCALED)


def baskets(binned: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One basket per row: 'ufo_shape_<shape>', 'season_<season>', 'is_weekend' on
    weekends only, 'duration_category_<bin>' and 'hour_category_<bin>' when known;
    sorted by code point."""
    def item(prefix: str, col: str) -> F.Column:
        return F.when(F.col(col).isNotNull(), F.concat(F.lit(prefix), F.col(col)))

    items = F.array(
        item("ufo_shape_", "ufo_shape"),
        item("season_", "season"),
        F.when(F.col("is_weekend"), F.lit("is_weekend")),
        item("duration_category_", "duration_category"),
        item("hour_category_", "hour_category"),
    )
    return binned.select(
        *row_ids(binned), *keep, F.array_sort(F.array_compact(items)).alias("items")
    )


def frequent_itemsets(basket_df: DataFrame, min_support: float = 0.03) -> DataFrame:
    """Itemsets with support >= ``min_support``: itemsets, support, length."""
    return fim.frequent_itemsets(basket_df, min_support).select("itemsets", "support", "length")


def association_rules(basket_df: DataFrame, min_support: float = 0.03, min_confidence: float = 0.7) -> DataFrame:
    """All rules with confidence >= ``min_confidence`` among the frequent itemsets."""
    return fim.association_rules(fim.frequent_itemsets(basket_df, min_support), min_confidence)


def top_rules(rules: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` rules with the highest lift, sides as readable text."""
    return (
        rules.select(
            fim.readable("antecedents").alias("antecedents"),
            fim.readable("consequents").alias("consequents"),
            "support",
            "confidence",
            "lift",
        )
        .orderBy(F.desc("lift"), "antecedents", "consequents")
        .limit(k)
    )


def top_itemsets(itemsets: DataFrame, min_len: int = 2, k: int = 15) -> DataFrame:
    """The ``k`` most supported itemsets of ``min_len`` or more items, as text."""
    return (
        itemsets.where(F.col("length") >= min_len)
        .select(fim.readable("itemsets").alias("itemset"), "support", "length")
        .orderBy(F.desc("support"), "itemset")
        .limit(k)
    )


def rules_by_group(
    rows: DataFrame, group: str = "country", min_support: float = 0.03, min_confidence: float = 0.7
) -> DataFrame:
    """Association rules mined separately within each value of ``group``, in one
    pass over all groups."""
    b = baskets(binned_features(rows, [group]), [group])
    found = fim.frequent_itemsets(b, min_support, by=[group])
    return fim.association_rules(found, min_confidence, by=[group])


# Quantiles of the duration report by shape, as column suffix -> fraction.
DURATION_QUANTILES = {"p10": 0.10, "p25": 0.25, "p50": 0.50, "p75": 0.75, "p90": 0.90}


def approx_duration_quantiles(
    rows: DataFrame, quantiles: dict[str, float] = DURATION_QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Per shape: the exact row count and, for each quantile q, a duration of the
    group whose rank is within n / ``accuracy`` of ceil(q * n).

    Each group keeps a bounded quantile summary that partial aggregation merges
    across partitions, so a shape holding a third of all rows costs no more memory
    than a small one.  Groups of fewer than ``accuracy`` / 2 rows are exact."""
    probes = F.percentile_approx(SECONDS, list(quantiles.values()), accuracy)
    stats = rows.groupBy("ufo_shape").agg(F.count(F.lit(1)).alias("rows"), probes.alias("_q"))
    return stats.select(
        "ufo_shape",
        "rows",
        *[F.col("_q")[i].cast("long").alias(name) for i, name in enumerate(quantiles)],
    )


def duration_category_counts(binned: DataFrame) -> DataFrame:
    """Per shape and duration bin: mining rows and the share of the shape's rows."""
    counts = binned.groupBy("ufo_shape", "duration_category").agg(F.count(F.lit(1)).alias("sightings_count"))
    return with_share(counts, ["ufo_shape"], "sightings_count").orderBy("ufo_shape", "duration_category")


# Reference SQL (DuckDB dialect, over a view named ``sightings``) stating what
# each mining step returns; tests compare the DataFrame results with it.
MINING_ROWS_SQL = f"""SELECT report_id, received_at, latitude, longitude, length_of_encounter_seconds,
       ufo_shape, hour, season, dayofweek(date_time) IN (0, 6) AS is_weekend, country, region
FROM ({LOADED_ROWS_SQL})
WHERE length_of_encounter_seconds > 0 AND length_of_encounter_seconds < 86400 AND ufo_shape <> 'unknown'"""

def _binned_sql(extra: str = "") -> str:
    return f"""SELECT report_id, received_at, ufo_shape, season, is_weekend,
  CASE WHEN length_of_encounter_seconds > 0 AND length_of_encounter_seconds <= 60 THEN '<1min'
       WHEN length_of_encounter_seconds > 60 AND length_of_encounter_seconds <= 300 THEN '1-5min'
       WHEN length_of_encounter_seconds > 300 AND length_of_encounter_seconds <= 900 THEN '5-15min'
       WHEN length_of_encounter_seconds > 900 AND length_of_encounter_seconds <= 3600 THEN '15min-1hr'
       WHEN length_of_encounter_seconds > 3600 AND length_of_encounter_seconds <= 86400 THEN '>1hr' END
    AS duration_category,
  CASE WHEN hour BETWEEN 0 AND 5 THEN 'night' WHEN hour BETWEEN 6 AND 11 THEN 'morning'
       WHEN hour BETWEEN 12 AND 17 THEN 'afternoon' WHEN hour BETWEEN 18 AND 23 THEN 'evening' END
    AS hour_category{extra}
FROM ({MINING_ROWS_SQL})"""


BINNED_FEATURES_SQL = _binned_sql()

SCALED_FEATURES_SQL = f"""WITH f AS (SELECT report_id, received_at, latitude AS a, longitude AS b,
                         ln(1 + length_of_encounter_seconds) AS c FROM ({MINING_ROWS_SQL}))
SELECT report_id, received_at,
  CASE WHEN stddev_pop(a) OVER () > 0 THEN (a - avg(a) OVER ()) / stddev_pop(a) OVER () ELSE 0.0 END AS z_latitude,
  CASE WHEN stddev_pop(b) OVER () > 0 THEN (b - avg(b) OVER ()) / stddev_pop(b) OVER () ELSE 0.0 END AS z_longitude,
  CASE WHEN stddev_pop(c) OVER () > 0 THEN (c - avg(c) OVER ()) / stddev_pop(c) OVER () ELSE 0.0 END AS z_log_duration
FROM f"""

_ITEMS = """'ufo_shape_' || ufo_shape AS a1, 'season_' || season AS a2,
  CASE WHEN is_weekend THEN 'is_weekend' END AS a3, 'duration_category_' || duration_category AS a4,
  CASE WHEN hour_category IS NOT NULL THEN 'hour_category_' || hour_category END AS a5"""

BASKETS_SQL = f"""SELECT report_id, received_at,
  list_sort(list_filter([a1, a2, a3, a4, a5], lambda x: x IS NOT NULL)) AS items
FROM (SELECT report_id, received_at, {_ITEMS} FROM ({BINNED_FEATURES_SQL}))"""

# Every itemset is a grouping set of the five item columns whose grouped items are
# all present, so GROUP BY CUBE counts the baskets holding each itemset.
_CUBE_COUNTS = f"""SELECT {{by}}
  list_sort(list_filter([CASE WHEN grouping(a1) = 0 THEN a1 END, CASE WHEN grouping(a2) = 0 THEN a2 END,
    CASE WHEN grouping(a3) = 0 THEN a3 END, CASE WHEN grouping(a4) = 0 THEN a4 END,
    CASE WHEN grouping(a5) = 0 THEN a5 END], lambda x: x IS NOT NULL)) AS itemsets,
  count(*) AS cnt
FROM (SELECT {_ITEMS}, country FROM ({_binned_sql(", country")}))
GROUP BY {{by}} CUBE (a1, a2, a3, a4, a5)
HAVING NOT ((grouping(a1) = 0 AND a1 IS NULL) OR (grouping(a2) = 0 AND a2 IS NULL)
         OR (grouping(a3) = 0 AND a3 IS NULL) OR (grouping(a4) = 0 AND a4 IS NULL)
         OR (grouping(a5) = 0 AND a5 IS NULL))
   AND grouping(a1) + grouping(a2) + grouping(a3) + grouping(a4) + grouping(a5) < 5"""

_FREQUENT = f"""WITH c AS ({_CUBE_COUNTS.format(by="")}),
n AS (SELECT count(*) AS n FROM ({MINING_ROWS_SQL}))
SELECT itemsets, cnt, n FROM c, n WHERE 100 * cnt >= 3 * n"""

FREQUENT_ITEMSETS_SQL = f"""SELECT itemsets, cnt / n AS support, CAST(len(itemsets) AS INTEGER) AS length
FROM ({_FREQUENT})"""

_RULES = """SELECT {sel} a.itemsets AS antecedents,
  list_sort(list_filter(i.itemsets, lambda x: NOT list_contains(a.itemsets, x))) AS consequents,
  i.cnt / i.n AS support, i.cnt / a.cnt AS confidence,
  (CAST(i.cnt AS DOUBLE) * i.n) / (CAST(a.cnt AS DOUBLE) * c.cnt) AS lift
FROM fi i JOIN fi a ON {on} len(a.itemsets) < len(i.itemsets) AND list_has_all(i.itemsets, a.itemsets)
JOIN fi c ON {onc} c.itemsets = list_sort(list_filter(i.itemsets, lambda x: NOT list_contains(a.itemsets, x)))
WHERE len(i.itemsets) >= 2 AND 10 * i.cnt >= 7 * a.cnt"""

ASSOCIATION_RULES_SQL = f"""WITH fi AS ({_FREQUENT})
{_RULES.format(sel="", on="", onc="")}"""

TOP_RULES_SQL = f"""SELECT array_to_string(antecedents, ', ') AS antecedents,
  array_to_string(consequents, ', ') AS consequents, support, confidence, lift
FROM ({ASSOCIATION_RULES_SQL})
ORDER BY lift DESC, antecedents, consequents LIMIT 15"""

TOP_ITEMSETS_SQL = f"""SELECT array_to_string(itemsets, ', ') AS itemset, support, length
FROM ({FREQUENT_ITEMSETS_SQL}) WHERE length >= 2 ORDER BY support DESC, itemset LIMIT 15"""

RULES_BY_COUNTRY_SQL = f"""WITH c AS ({_CUBE_COUNTS.format(by="country,")}),
n AS (SELECT country, count(*) AS n FROM ({MINING_ROWS_SQL}) GROUP BY country),
fi AS (SELECT c.country, itemsets, cnt, n FROM c JOIN n USING (country) WHERE 100 * cnt >= 3 * n)
{_RULES.format(sel="i.country,", on="a.country = i.country AND", onc="c.country = i.country AND")}"""

DURATION_CATEGORY_COUNTS_SQL = f"""WITH c AS (SELECT ufo_shape, duration_category, count(*) AS sightings_count
                FROM ({BINNED_FEATURES_SQL}) GROUP BY ALL)
SELECT ufo_shape, duration_category, sightings_count,
       sightings_count / sum(sightings_count) OVER (PARTITION BY ufo_shape) AS share FROM c"""

MAP_CENTER_SQL = f"""SELECT avg(latitude) AS latitude, avg(longitude) AS longitude FROM ({MINING_ROWS_SQL})"""
