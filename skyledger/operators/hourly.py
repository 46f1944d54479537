"""Hourly rollup of silver readings.

Grouping is by ``city_id, city_name, country`` and the UTC hour; all twelve
numeric measures round to two places.  The "dominant" labels are the labels
of the group's earliest reading.  Labels are aggregated as small integer
codes so the aggregate keeps fixed-width buffers and stays a codegen'd hash
aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.features import hour_start, round_half_away
from skyledger.schemas import HOURLY_COLUMNS, HOURLY_KEYS

COMFORT_LABELS = ["Comfortable", "Extreme Heat", "Freezing", "Moderate", "Very Humid"]
CATEGORY_LABELS = ["Cold", "Cool", "Extreme", "Freezing", "Hot", "Warm"]

_MEASURES = [
    ("avg_temp", F.avg, "temperature_celsius"),
    ("max_temp", F.max, "temperature_celsius"),
    ("min_temp", F.min, "temperature_celsius"),
    ("avg_feels_like", F.avg, "feels_like_celsius"),
    ("avg_humidity", F.avg, "humidity_pct"),
    ("avg_wind_speed", F.avg, "wind_speed_mps"),
    ("max_gust", F.max, "wind_gust_mps"),
    ("avg_pressure", F.avg, "pressure_hpa"),
    ("total_rain_mm", F.sum, "rain_1h_mm"),
    ("total_snow_mm", F.sum, "snow_1h_mm"),
    ("avg_cloud_cover", F.avg, "cloud_cover_pct"),
    ("avg_heat_index", F.avg, "heat_index"),
]


def _code(col: str, labels: list[str]) -> Column:
    """Position of the label in ``labels`` (1-based); 0 for an unknown label."""
    return F.array_position(F.array(*[F.lit(v) for v in labels]), F.col(col)).cast("int")


def _decode(code: Column, labels: list[str]) -> Column:
    return F.when(code > 0, F.element_at(F.array(*[F.lit(v) for v in labels]), code))


def hourly_rollup(silver: DataFrame) -> DataFrame:
    grouped = silver.groupBy(
        "city_id", "city_name", "country", hour_start().alias("hour_window")
    ).agg(
        *[round_half_away(fn(F.col(src).cast("double")), 2).alias(name) for name, fn, src in _MEASURES],
        F.min_by(_code("comfort_level", COMFORT_LABELS), F.col("event_timestamp")).alias("_comfort"),
        F.min_by(_code("temp_category", CATEGORY_LABELS), F.col("event_timestamp")).alias("_category"),
        F.count(F.lit(1)).alias("reading_count"),
    )
    return grouped.withColumns(
        {
            "dominant_comfort": _decode(F.col("_comfort"), COMFORT_LABELS),
            "dominant_temp_category": _decode(F.col("_category"), CATEGORY_LABELS),
        }
    ).select(*HOURLY_COLUMNS)


def _mode(col: str, labels: list[str]) -> Column:
    """Most frequent label of the group; ties to the label that sorts first."""
    ordered = sorted(labels)
    counts = [
        F.struct(F.count_if(F.col(col) == F.lit(v)).alias("n"), F.lit(-i).alias("o"), F.lit(v).alias("v"))
        for i, v in enumerate(ordered)
    ]
    best = F.greatest(*counts)
    return F.when(best["n"] > 0, best["v"])


def hourly_modes(silver: DataFrame) -> DataFrame:
    """Per hourly group, the most frequent comfort level and temperature category."""
    return silver.groupBy(
        "city_id", "city_name", "country", hour_start().alias("hour_window")
    ).agg(
        _mode("comfort_level", COMFORT_LABELS).alias("mode_comfort"),
        _mode("temp_category", CATEGORY_LABELS).alias("mode_temp_category"),
        F.count(F.lit(1)).alias("reading_count"),
    ).select(*HOURLY_KEYS, "mode_comfort", "mode_temp_category", "reading_count")
