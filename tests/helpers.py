"""Builders for small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, LANDING_SCHEMA

# A made-up reading in which no two measures are equal, so that mixed-up fields show.
BASE = {
    "ingestion_id": "7d0c5e1a-3b52-4c1e-9a55-0f6f0c2f9e11",
    "city_id": "2735943",
    "city_name": "Porto",
    "country": "PT",
    "latitude": 41.1496,
    "longitude": -8.611,
    "temperature_celsius": 11.75,
    "feels_like_celsius": 10.9,
    "temp_min": 9.6,
    "temp_max": 13.3,
    "humidity_pct": 64,
    "pressure_hpa": 1007,
    "visibility_meters": 8200,
    "cloud_cover_pct": 41,
    "wind_speed_mps": 5.25,
    "wind_direction_deg": 248,
    "wind_gust_mps": 9.7,
    "rain_1h_mm": 0.35,
    "snow_1h_mm": 0.0,
    "weather_main": "Rain",
    "weather_description": "light rain",
    "weather_icon": "10d",
    "sunrise_utc": "2026-03-14T06:44:00+00:00",
    "sunset_utc": "2026-03-14T18:39:00+00:00",
    "event_timestamp": "2026-03-14T09:41:30+00:00",
    "api_dt": "2026-03-14T09:38:12+00:00",
}

LANDED = dt.datetime(2026, 3, 14, 9, 42, 0)


def landing(spark: SparkSession, bodies: dict[str, str]) -> DataFrame:
    """Landing objects from {object_key: body text}."""
    rows = [(k, b, len(b.encode("utf-8")), LANDED) for k, b in bodies.items()]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def body(**overrides) -> str:
    rec = dict(BASE)
    for k, v in overrides.items():
        if v is ...:
            rec.pop(k, None)
        else:
            rec[k] = v
    return json.dumps(rec, ensure_ascii=False)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def bronze_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Bronze rows from dicts of overrides over a valid London reading."""
    out = []
    for i, r in enumerate(rows):
        rec = {
            "ingestion_id": f"id-{i:06d}",
            "city_id": "2643743",
            "city_name": "London",
            "country": "GB",
            "latitude": 51.5,
            "longitude": -0.13,
            "temperature_celsius": 15.0,
            "feels_like_celsius": 15.0,
            "temp_min": 14.0,
            "temp_max": 16.0,
            "humidity_pct": 50,
            "pressure_hpa": 1010,
            "visibility_meters": 10000,
            "cloud_cover_pct": 10,
            "wind_speed_mps": 3.0,
            "wind_direction_deg": 100,
            "wind_gust_mps": 4.0,
            "rain_1h_mm": 0.0,
            "snow_1h_mm": 0.0,
            "weather_main": "Clear",
            "weather_description": "clear sky",
            "weather_icon": "01d",
            "sunrise_utc": ts("2026-02-02T06:00:00"),
            "sunset_utc": ts("2026-02-02T18:00:00"),
            "event_timestamp": ts("2026-02-02T10:00:00") + dt.timedelta(minutes=i),
            "api_dt": None,
            "source_file": f"raw/weather/f-{i:06d}.json",
        }
        rec.update(r)
        e = rec["event_timestamp"]
        rec["ingest_date"] = e.date() if e else None
        rec["ingest_hour"] = e.hour if e else None
        out.append(tuple(rec[c] for c in BRONZE_COLUMNS))
    return spark.createDataFrame(out, BRONZE_SCHEMA)
