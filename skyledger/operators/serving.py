"""Dashboard datasets, their widget aggregations and the inspection views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.features import round_half_away


def hourly_sorted(hourly: DataFrame) -> DataFrame:
    """By city name and hour; stations sharing a name follow in id order."""
    return hourly.orderBy("city_name", "hour_window", "city_id", "country")


def hourly_preview(hourly: DataFrame, rows: int = 10) -> DataFrame:
    return hourly_sorted(hourly).limit(rows)


def hourly_trend(hourly: DataFrame) -> DataFrame:
    return hourly.select("city_name", "hour_window", "avg_temp").orderBy("hour_window")


def current_temperature(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("city_name", "temperature_celsius", "temp_category").orderBy(
        F.col("temperature_celsius").desc()
    )


def comfort_distribution(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy("comfort_level").agg(F.count(F.lit(1)).alias("city_count"))


def live_conditions(snapshot: DataFrame) -> DataFrame:
    """Rounded live view, ordered by the unrounded temperature (hottest first)."""
    return snapshot.orderBy(F.col("temperature_celsius").desc()).select(
        "city_name",
        round_half_away(F.col("temperature_celsius"), 1).alias("temp_c"),
        F.col("humidity_pct").alias("humidity"),
        F.col("wind_speed_mps").alias("wind_mps"),
        F.col("wind_direction_label").alias("wind_dir"),
        "weather_description",
        "comfort_level",
        F.when(F.col("is_daytime"), "Day").otherwise("Night").alias("time_of_day"),
    )


def rainfall_totals(hourly: DataFrame) -> DataFrame:
    """Rain per city name summed over the already rounded hourly totals."""
    return (
        hourly.groupBy("city_name")
        .agg(F.sum("total_rain_mm").alias("total_rainfall_mm"))
        .orderBy(F.col("total_rainfall_mm").desc())
    )


def measure(dataset: DataFrame, dimensions: list[str], measures: dict[str, object]) -> DataFrame:
    """Evaluate named measures of a dashboard dataset at the chosen dimensions."""
    return dataset.groupBy(*dimensions).agg(*[m.alias(name) for name, m in measures.items()])


LIVE_COLUMNS = [
    "city_name",
    "temp_c",
    "humidity",
    "wind_mps",
    "wind_dir",
    "weather_description",
    "comfort_level",
    "time_of_day",
]


def widget_live_table(live: DataFrame) -> DataFrame:
    return measure(live, LIVE_COLUMNS, {"count": F.count(F.lit(1))})


def widget_rainfall(rainfall: DataFrame) -> DataFrame:
    return measure(
        rainfall, ["city_name", "total_rainfall_mm"], {"count": F.count_distinct("city_name")}
    )


def widget_comfort_pie(distribution: DataFrame) -> DataFrame:
    return measure(distribution, ["city_count"], {"count": F.count_distinct("comfort_level")})


def widget_hourly_trend(trend: DataFrame) -> DataFrame:
    return measure(trend, ["city_name", "hour_window"], {"sum_avg_temp": F.sum("avg_temp")})


def current_conditions(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(
        "city_name", "temperature_celsius", "comfort_level", "weather_description", "is_daytime"
    ).orderBy("city_name")


def hottest_cities(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(
        "city_name", "temperature_celsius", "comfort_level", "weather_description"
    ).orderBy(F.col("temperature_celsius").desc())


SILVER_PREVIEW_COLUMNS = [
    "city_name",
    "temperature_celsius",
    "humidity_pct",
    "heat_index",
    "comfort_level",
    "temp_category",
    "wind_direction_label",
    "is_daytime",
]


def preview(df: DataFrame, rows: int, columns: list[str] | None = None) -> DataFrame:
    """A handful of rows for a person to look at; which rows is left open."""
    return (df.select(*columns) if columns else df).limit(rows)
