"""Declared schemas of the stored tables and the names shared across modules."""

from __future__ import annotations

from pyspark.sql import types as T

# The six daily variables a weather request asks for, in the order of the stored table.
MEASURES = [
    "weather_code",
    "temperature_2m_max",
    "temperature_2m_min",
    "apparent_temperature_max",
    "apparent_temperature_min",
    "wind_speed_10m_max",
]

DAILY_WEATHER = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("weather_code", T.IntegerType()),
        T.StructField("temperature_2m_max", T.DoubleType()),
        T.StructField("temperature_2m_min", T.DoubleType()),
        T.StructField("apparent_temperature_max", T.DoubleType()),
        T.StructField("apparent_temperature_min", T.DoubleType()),
        T.StructField("wind_speed_10m_max", T.DoubleType()),
    ]
)

DAILY_WEATHER_KEY = ["location_id", "date"]

AD_STATS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("device", T.StringType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("cost", T.DecimalType(18, 2)),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# Columns that identify what a weather request asks for; two requests with equal values here
# can be served by the same answer.
REQUEST_CONTENT = [
    "latitude",
    "longitude",
    "start_date",
    "end_date",
    "daily",
    "wind_speed_unit",
    "timezone",
]

WEATHER_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("daily", T.ArrayType(T.StringType())),
        T.StructField("wind_speed_unit", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

WEATHER_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("daily", T.ArrayType(T.StringType())),
        T.StructField("wind_speed_unit", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("response_latitude", T.DoubleType()),
        T.StructField("response_longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("response_timezone", T.StringType()),
        T.StructField("timezone_abbreviation", T.StringType()),
        T.StructField("utc_offset_seconds", T.IntegerType()),
        T.StructField("time_start", T.LongType()),
        T.StructField("time_end", T.LongType()),
        T.StructField("interval_seconds", T.LongType()),
        T.StructField("variables", T.ArrayType(T.ArrayType(T.FloatType()))),
        T.StructField("fetched_at", T.LongType()),
    ]
)


def ddl(schema: T.StructType) -> str:
    """Column list for CREATE TABLE, e.g. ``location_id BIGINT, date DATE``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
