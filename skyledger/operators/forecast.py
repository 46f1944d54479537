"""Next-hour temperature forecast per station.

The model is persistence corrected by the station's daily cycle: the
forecast for hour h is the station's latest earlier hourly mean plus the
learned change between that hour of day and h's hour of day, where each
hour-of-day profile is the mean of the station's earlier hourly means at
that hour of day.  Only hours before h feed a forecast for h.  Where no
profile exists yet the forecast falls back to persistence.

All state lives in windows over the station's hourly means (at most 24 per
station and day), so the model trains and scores in two small shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.features import hour_start


def hourly_actuals(silver: DataFrame) -> DataFrame:
    return silver.groupBy("city_id", hour_start().alias("hour_window")).agg(
        F.avg("temperature_celsius").alias("actual")
    )


def forecast_next_hour(silver: DataFrame, test_hours: int = 48) -> DataFrame:
    actual = hourly_actuals(silver).withColumn("_hod", F.hour("hour_window"))
    by_hod = Window.partitionBy("city_id", "_hod").orderBy("hour_window")
    profiled = actual.withColumns(
        {
            # Profile at h's hour of day from earlier days only.
            "_prof_before": F.avg("actual").over(
                by_hod.rowsBetween(Window.unboundedPreceding, -1)
            ),
            # Profile at this hour of day including this hour: usable for any later h.
            "_prof_through": F.avg("actual").over(
                by_hod.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        }
    )
    by_station = Window.partitionBy("city_id").orderBy("hour_window")
    scored = profiled.withColumns(
        {
            "_last": F.lag("actual").over(by_station),
            "_last_prof": F.lag("_prof_through").over(by_station),
        }
    )
    correction = F.coalesce(F.col("_prof_before") - F.col("_last_prof"), F.lit(0.0))
    latest = actual.select(F.max("hour_window")).scalar()
    first_test = latest - F.expr(f"INTERVAL {test_hours - 1} HOURS")
    return scored.filter(
        (F.col("hour_window") >= first_test) & F.col("_last").isNotNull()
    ).select(
        "city_id",
        "hour_window",
        (F.col("_last") + correction).alias("predicted_avg_temp"),
    )
