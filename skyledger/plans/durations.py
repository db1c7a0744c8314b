"""Durations that are missing or wrong, repaired from what the witness wrote.

A report gives its duration twice: as a number of seconds, which the analyses use, and in the
witness's own words.  Where the number is missing, negative or far from the words, the
words are the better source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import computed_once
from skyledger.functions.wording import STATED_DURATION, UNIT_SECONDS, stated_seconds
from skyledger.plans.quality import latest_per_report

#: People round, so a number contradicts the words only if it is off by more than this factor.
TIMES = 2

SECONDS, WORDING = "length_of_encounter_seconds", "encounter_duration"


def _problem(stated: Column, times: float) -> Column:
    """Why the number of seconds can't stand beside the words, or null if it can."""
    given = F.col(SECONDS)
    apart = (given * times < stated["least"]) | (given > stated["most"] * times)
    found = F.when(given.isNull(), "missing").when(given < 0, "negative").when(apart, "contradicted")
    return F.when(stated.isNotNull(), found)


def _middle(stated: Column) -> Column:
    return F.floor((stated["least"] + stated["most"]) / 2).cast("long")


def repair_durations(rows: DataFrame, times: float = TIMES) -> DataFrame:
    """``rows`` with the middle of the stated duration where the number is missing or wrong.

    Numbers stay as they are where the words name no duration."""
    def repaired(stated: Column) -> Column:
        return F.when(_problem(stated, times).isNotNull(), _middle(stated)).otherwise(F.col(SECONDS))

    return rows.withColumn(SECONDS, computed_once(stated_seconds(WORDING), repaired))


def duration_repairs(staging: DataFrame, times: float = TIMES) -> DataFrame:
    """The reports whose latest delivery needs a repair: the problem, both durations, and the repaired one."""
    latest = latest_per_report(staging.select("report_id", "received_at", SECONDS, WORDING))

    def repair(stated: Column) -> Column:
        return F.struct(_problem(stated, times).alias("problem"), _middle(stated).alias("seconds"))

    found = latest.withColumn("repair", computed_once(stated_seconds(WORDING), repair))
    return found.where("repair.problem IS NOT NULL").select(
        "report_id", "repair.problem", SECONDS, WORDING, F.col("repair.seconds").alias("repaired_seconds")
    )


_UNITS = " ".join(f"WHEN '{letter}' THEN {n}" for letter, n in UNIT_SECONDS.items())

# Reference SQL (DuckDB dialect, over a view named ``sightings``).
DURATION_REPAIRS_SQL = f"""WITH latest AS (SELECT *, lower(trim(encounter_duration)) AS w FROM sightings
  QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY received_at DESC) = 1),
parts AS (SELECT *, TRY_CAST(regexp_extract(w, '{STATED_DURATION}', 1) AS BIGINT) AS a,
  TRY_CAST(regexp_extract(w, '{STATED_DURATION}', 2) AS BIGINT) AS b,
  CASE left(regexp_extract(w, '{STATED_DURATION}', 3), 1) {_UNITS} END AS unit FROM latest),
stated AS (SELECT *, unit * least(a, coalesce(b, a)) AS lo, unit * greatest(a, coalesce(b, a)) AS hi, length_of_encounter_seconds AS s FROM parts),
judged AS (SELECT *, CASE WHEN s IS NULL THEN 'missing' WHEN s < 0 THEN 'negative'
  WHEN s * {TIMES} < lo OR s > hi * {TIMES} THEN 'contradicted' END AS problem FROM stated WHERE hi > 0)
SELECT report_id, problem, length_of_encounter_seconds, encounter_duration, (lo + hi) // 2 AS repaired_seconds
FROM judged WHERE problem IS NOT NULL"""
