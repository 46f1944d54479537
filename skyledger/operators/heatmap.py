"""A world temperature grid from the stations' current readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two places given in degrees."""
    across = F.pow(F.sin(F.radians(lat2 - lat1) / 2), F.lit(2.0))
    along = F.pow(F.sin(F.radians(lon2 - lon1) / 2), F.lit(2.0))
    a = across + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * along
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def temperature_heatmap(latest: DataFrame, step: int = 5) -> DataFrame:
    """Per grid cell, the mean temperature of all stations, weighted by inverse squared distance.

    ``latest`` has one reading per station.  Each station adds its weight to every cell of the fixed grid, and
    the cells' sums combine within tasks before the shuffle, so only the grid crosses the network.  Stations
    with an impossible position are left out.
    """
    t = F.col("temperature_celsius")
    placed = latest.filter(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).select(
        F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), "temperature_celsius"
    )
    cells = (
        placed.withColumn("_south", F.explode(F.sequence(F.lit(-90), F.lit(90 - step), F.lit(step))))
        .withColumn("_west", F.explode(F.sequence(F.lit(-180), F.lit(180 - step), F.lit(step))))
        .withColumns({"latitude": F.col("_south") + step / 2, "longitude": F.col("_west") + step / 2})
    )
    d = F.greatest(distance_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon")), F.lit(1.0))
    weighed = cells.withColumn("_d", d).withColumn("_w", 1 / (F.col("_d") * F.col("_d")))
    grid = weighed.groupBy("latitude", "longitude").agg(
        (F.sum(F.col("_w") * t) / F.sum("_w")).alias("_mean"),
        F.min(t).alias("_coldest"),
        F.max(t).alias("_hottest"),
        F.min("_d").alias("nearest_station_km"),
    )
    # Rounding errors must not carry a mean past the readings it is made of.
    mean = F.least(F.greatest("_mean", "_coldest"), "_hottest")
    return grid.select("latitude", "longitude", mean.alias("temperature_celsius"), "nearest_station_km")
