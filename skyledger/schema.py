"""Column names and schemas of the staging feed and the star schema."""

from pyspark.sql import types as T

# The six time columns that make up a dim_time tuple.
TIME_COLUMNS = ["date_time", "date_documented", "year", "month", "hour", "season"]
# The six place columns that make up a dim_location tuple.
LOCATION_COLUMNS = ["country_code", "country", "region", "locale", "latitude", "longitude"]
# The one column of dim_shape.
SHAPE_COLUMNS = ["ufo_shape"]
# The 13 dimension columns: a staging row with a null in any of them gets no fact.
DIMENSION_COLUMNS = TIME_COLUMNS + LOCATION_COLUMNS + SHAPE_COLUMNS
# The three measures copied into the fact table.
MEASURE_COLUMNS = ["length_of_encounter_seconds", "encounter_duration", "description"]
# The 16 report columns, in the order of a delivered CSV record.
REPORT_COLUMNS = DIMENSION_COLUMNS + MEASURE_COLUMNS
# The two delivery columns the feed adds in front of every report.
DELIVERY_COLUMNS = ["report_id", "received_at"]
# All 18 columns of the staging table.
STAGING_COLUMNS = DELIVERY_COLUMNS + REPORT_COLUMNS

SECONDS = "length_of_encounter_seconds"


def row_ids(df) -> list[str]:
    """What names a row: its delivery in the feed, its place in a delivered file, its key
    in the stored star."""
    if "report_id" in df.columns:
        return DELIVERY_COLUMNS
    return ["file_name", "line_no"] if "line_no" in df.columns else ["sighting_id"]


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("date_time", T.TimestampNTZType()),
        T.StructField("date_documented", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("season", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("locale", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("ufo_shape", T.StringType()),
        T.StructField("length_of_encounter_seconds", T.LongType()),
        T.StructField("encounter_duration", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + list(REPORT_SCHEMA.fields)
)

REGION_CODES_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("region_code", T.StringType()),
        T.StructField("country_code", T.StringType()),
    ]
)

REPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Names of the written star tables, in load order.
DIM_TIME = "dim_time"
DIM_LOCATION = "dim_location"
DIM_SHAPE = "dim_shape"
FACT = "fact_sightings"
REJECTS = "load_rejects"
STAR_TABLES = [DIM_TIME, DIM_LOCATION, DIM_SHAPE, FACT, REJECTS]
