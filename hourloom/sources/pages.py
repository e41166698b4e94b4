"""Parse paginated JSON responses, whose `body` contains a `results` array."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, posexplode, when

from hourloom import storage
from hourloom.functions.text import STRICT_JSON_OPTIONS, is_json
from hourloom.functions.times import parse_timestamp
from hourloom.functions.values import nan_to_null
from hourloom.sources.tables import is_parquet, read_table

LOCATION_ENTRY_SCHEMA = """
    id BIGINT,
    name STRING,
    country STRUCT<name: STRING>,
    coordinates STRUCT<latitude: DOUBLE, longitude: DOUBLE>,
    datetimeFirst STRUCT<utc: STRING>,
    datetimeLast STRUCT<utc: STRING>
"""
READING_ENTRY_SCHEMA = """
    sensorsId BIGINT,
    parameter STRUCT<name: STRING, units: STRING>,
    datetime STRUCT<utc: STRING>,
    value DOUBLE
"""


def read_location_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read location responses: a Parquet table if `path` ends in '.parquet', else '.json' files.

    A file's modification time is used as `fetched_at`, and newer files take precedence.
    """
    if is_parquet(path):
        return read_table(spark, path, "location_pages")
    storage.require_inputs(spark, location_pages=path)
    return spark.read.load(path, "binaryFile", pathGlobFilter="*.json").selectExpr(
        "unix_millis(modificationTime) * 1000000 + pmod(xxhash64(path), 1000000) AS page_id",
        "modificationTime AS fetched_at",
        "CAST(content AS STRING) AS body",
    )


def results() -> Column:
    """Return a page's `results` as an array of JSON strings; null if the body is not valid JSON.

    Elements are parsed individually later, so a malformed one cannot invalidate the whole page.
    """
    page = from_json("body", "results ARRAY<STRING>", STRICT_JSON_OPTIONS)
    return when(is_json("body"), page["results"])


def _parse_entries(pages: DataFrame, schema: str) -> DataFrame:
    elements = pages.select("*", posexplode(results()).alias("position", "element"))
    return elements.withColumn("entry", from_json("element", schema))


def parse_location_entries(pages: DataFrame) -> DataFrame:
    """Flatten pages to one row per location entry; missing or unparseable fields are null."""
    return _parse_entries(pages, LOCATION_ENTRY_SCHEMA).select(
        "page_id",
        "position",
        "fetched_at",
        col("entry.id").alias("location_id"),
        "entry.name",
        nan_to_null("entry.coordinates.latitude").alias("lat"),
        nan_to_null("entry.coordinates.longitude").alias("lon"),
        parse_timestamp("entry.datetimeFirst.utc").alias("first_time"),
        parse_timestamp("entry.datetimeLast.utc").alias("last_time"),
    )


def parse_reading_entries(pages: DataFrame) -> DataFrame:
    """Flatten pages to one row per reading, numbered from 1 within each page."""
    return _parse_entries(pages, READING_ENTRY_SCHEMA).select(
        "page_id",
        (col("position") + 1).alias("record_no"),
        "location_id",
        col("entry.sensorsId").alias("sensors_id"),
        parse_timestamp("entry.datetime.utc").alias("datetime"),
        col("entry.parameter.name").alias("parameter"),
        "entry.parameter.units",
        nan_to_null("entry.value").alias("value"),
    )
