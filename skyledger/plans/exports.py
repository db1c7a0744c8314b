"""Reports published as comma-separated files, and proof that they can be loaded again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schema import REPORT_COLUMNS, REPORT_SCHEMA
from skyledger.sources import csv_files
from skyledger.sources.folders import replacing


class ExportError(RuntimeError):
    """Published files don't give back the reports that were written."""


def _content() -> Column:
    """128 bits that stand for a report as a file can hold it: without empty texts and
    fractions of a second.  Hashes skip nulls, so their places are hashed too."""
    values = [F.nullif(F.col(f.name), F.lit("")) if f.dataType.typeName() == "string" else F.col(f.name) for f in REPORT_SCHEMA.fields if f.name != "date_time"]
    values.append(F.substring(F.col("date_time").cast("string"), 1, 19))
    nulls = F.concat(*[F.when(v.isNull(), "0").otherwise("1") for v in values])
    return F.struct(F.xxhash64(nulls, *values).alias("a"), F.xxhash64(*reversed(values), nulls).alias("b"))


def differing_reports(written: DataFrame, read: DataFrame) -> DataFrame:
    """Hashes of the reports that one side holds more often than the other.  Only hashes are
    shuffled, not the texts."""
    sides = written.select(_content().alias("content"), F.lit(1).alias("n")).unionByName(read.select(_content().alias("content"), F.lit(-1).alias("n")))
    return sides.groupBy("content").agg(F.sum("n").alias("surplus")).where("surplus <> 0")


def export_reports(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    """Write the report columns of ``rows`` as comma-separated files, read the files back and
    return what they hold.

    The files are in ``reports`` under the current tables of ``folder``, where they take the
    place of an earlier export's once they are proved to hold the same reports.  Empty texts
    come back as null, and sighting times without fractions of a second."""
    with replacing(spark, folder) as out:
        csv_files.write_files(rows.select(*REPORT_COLUMNS), f"{out}/reports")
        read = csv_files.ingest_strict(csv_files.read_lines(spark, f"{out}/reports"), out)
        wrong = differing_reports(rows, read).count()
        if wrong:
            raise ExportError(f"{wrong} reports differ between {out}/reports and their source")
    return read
