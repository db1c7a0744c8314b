"""Readers of the input tables kept as Parquet under one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.schema import REGION_CODES_SCHEMA, REPORT_LINES_SCHEMA, STAGING_SCHEMA

SIGHTINGS = "sightings"
REPORT_LINES = "report_lines"
REGION_CODES = "region_codes"


def table_path(data_dir: str, name: str) -> str:
    """Path of input table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging feed with its declared 18-column schema."""
    return spark.read.schema(STAGING_SCHEMA).parquet(table_path(data_dir, SIGHTINGS))


def read_region_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup of region names to short codes."""
    return spark.read.schema(REGION_CODES_SCHEMA).parquet(table_path(data_dir, REGION_CODES))


def read_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical lines of the delivered comma-separated report files."""
    return spark.read.schema(REPORT_LINES_SCHEMA).parquet(table_path(data_dir, REPORT_LINES))
