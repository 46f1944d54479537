"""Column layouts of every table the pipeline reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The 26 reading fields in their landing order, with their stored types.
READING_FIELDS: list[tuple[str, str]] = [
    ("ingestion_id", "string"),
    ("city_id", "string"),
    ("city_name", "string"),
    ("country", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("temperature_celsius", "double"),
    ("feels_like_celsius", "double"),
    ("temp_min", "double"),
    ("temp_max", "double"),
    ("humidity_pct", "int"),
    ("pressure_hpa", "int"),
    ("visibility_meters", "int"),
    ("cloud_cover_pct", "int"),
    ("wind_speed_mps", "double"),
    ("wind_direction_deg", "int"),
    ("wind_gust_mps", "double"),
    ("rain_1h_mm", "double"),
    ("snow_1h_mm", "double"),
    ("weather_main", "string"),
    ("weather_description", "string"),
    ("weather_icon", "string"),
    ("sunrise_utc", "timestamp"),
    ("sunset_utc", "timestamp"),
    ("event_timestamp", "timestamp"),
    ("api_dt", "timestamp"),
]

READING_NAMES: list[str] = [name for name, _ in READING_FIELDS]
NUMERIC_FIELDS: list[str] = [n for n, t in READING_FIELDS if t in ("double", "int")]
INTEGER_FIELDS: list[str] = [n for n, t in READING_FIELDS if t == "int"]

_SPARK_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "int": T.IntegerType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "bigint": T.LongType(),
}


def struct_of(fields: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, _SPARK_TYPES[t], True) for n, t in fields])


READING_SCHEMA = struct_of(READING_FIELDS)

BRONZE_FIELDS = READING_FIELDS + [
    ("source_file", "string"),
    ("ingest_date", "date"),
    ("ingest_hour", "int"),
]
BRONZE_COLUMNS = [n for n, _ in BRONZE_FIELDS]
BRONZE_SCHEMA = struct_of(BRONZE_FIELDS)

ENRICHMENT_FIELDS = [
    ("heat_index", "double"),
    ("wind_direction_label", "string"),
    ("is_daytime", "boolean"),
    ("comfort_level", "string"),
    ("temp_category", "string"),
]
SILVER_FIELDS = BRONZE_FIELDS + ENRICHMENT_FIELDS
SILVER_COLUMNS = [n for n, _ in SILVER_FIELDS]
DEAD_LETTER_COLUMNS = BRONZE_COLUMNS + ["is_valid"] + [n for n, _ in ENRICHMENT_FIELDS]

HOURLY_FIELDS = [
    ("city_id", "string"),
    ("city_name", "string"),
    ("country", "string"),
    ("hour_window", "timestamp"),
    ("avg_temp", "double"),
    ("max_temp", "double"),
    ("min_temp", "double"),
    ("avg_feels_like", "double"),
    ("avg_humidity", "double"),
    ("avg_wind_speed", "double"),
    ("max_gust", "double"),
    ("avg_pressure", "double"),
    ("total_rain_mm", "double"),
    ("total_snow_mm", "double"),
    ("avg_cloud_cover", "double"),
    ("avg_heat_index", "double"),
    ("dominant_comfort", "string"),
    ("dominant_temp_category", "string"),
    ("reading_count", "bigint"),
]
HOURLY_COLUMNS = [n for n, _ in HOURLY_FIELDS]
HOURLY_KEYS = ["city_id", "city_name", "country", "hour_window"]

ANOMALY_COLUMNS = SILVER_COLUMNS + [
    "rolling_avg_temp",
    "rolling_std_temp",
    "temp_z_score",
    "anomaly_type",
    "is_anomaly",
]

# The serving snapshot drops city_id, so it shows the name of the winning reading.
SNAPSHOT_COLUMNS = [
    "city_name",
    "country",
    "latitude",
    "longitude",
    "temperature_celsius",
    "feels_like_celsius",
    "humidity_pct",
    "pressure_hpa",
    "wind_speed_mps",
    "wind_direction_label",
    "weather_main",
    "weather_description",
    "rain_1h_mm",
    "comfort_level",
    "temp_category",
    "heat_index",
    "is_daytime",
    "event_timestamp",
]

LANDING_FIELDS = [
    ("object_key", "string"),
    ("body", "string"),
    ("size_bytes", "bigint"),
    ("landed_at", "timestamp"),
]
LANDING_SCHEMA = struct_of(LANDING_FIELDS)
