"""Station analytics over silver and gold: daily summaries, runs, gaps and ranks.

Per-station sequence questions (rain episodes, anomaly streaks, coverage
gaps, top readings) are windows partitioned by ``city_id``; the dedup leaves
at most one reading per station and minute, so no station's partition grows
with its raw volume.  Runs are found with the gaps-and-islands pattern: a
running count of run-breaking rows labels each run, and the aggregate that
follows reuses the window's partitioning without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.features import hour_start, minute_start


def _station_order() -> Window:
    return Window.partitionBy("city_id").orderBy("event_timestamp", "source_file")


def daily_city_summary(anomalies: DataFrame) -> DataFrame:
    t = F.col("temperature_celsius")
    return anomalies.groupBy("city_id", "ingest_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min(t).alias("min_temp"),
        F.max(t).alias("max_temp"),
        F.avg(t).alias("avg_temp"),
        F.sum("rain_1h_mm").alias("total_rain_mm"),
        F.count_if(F.col("is_anomaly")).alias("anomalies"),
    )


def wind_rose(silver: DataFrame) -> DataFrame:
    counts = silver.groupBy("city_id", "wind_direction_label").agg(
        F.count(F.lit(1)).alias("readings")
    )
    total = F.sum("readings").over(Window.partitionBy("city_id"))
    return counts.withColumn("share", F.col("readings") / total)


def _runs(df: DataFrame, in_run: F.Column) -> DataFrame:
    """Label maximal runs of consecutive rows (per station) where ``in_run`` holds."""
    order = _station_order()
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        df.withColumn("_in", F.coalesce(in_run, F.lit(False)))
        .withColumn("_run", F.sum(F.when(~F.col("_in"), 1).otherwise(0)).over(running))
        .filter(F.col("_in"))
    )


def rain_episodes(silver: DataFrame) -> DataFrame:
    runs = _runs(silver, F.col("rain_1h_mm") > 0)
    return runs.groupBy("city_id", "_run").agg(
        F.min("event_timestamp").alias("start_ts"),
        F.max("event_timestamp").alias("end_ts"),
        F.count(F.lit(1)).alias("readings"),
        F.max("rain_1h_mm").alias("max_rain_1h_mm"),
    ).drop("_run")


def anomaly_streaks(anomalies: DataFrame) -> DataFrame:
    runs = _runs(anomalies, F.col("is_anomaly"))
    return runs.groupBy("city_id", "_run").agg(
        F.min("event_timestamp").alias("start_ts"),
        F.max("event_timestamp").alias("end_ts"),
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("anomaly_type").alias("types"),
    ).drop("_run")


def heat_index_top_readings(silver: DataFrame, k: int = 3) -> DataFrame:
    w = Window.partitionBy("city_id").orderBy(
        F.col("heat_index").desc(), F.col("event_timestamp").asc(), F.col("source_file").asc()
    )
    return (
        silver.withColumn("place", F.row_number().over(w))
        .filter(F.col("place") <= k)
        .select(
            "city_id",
            F.col("place").cast("int").alias("place"),
            "event_timestamp",
            "heat_index",
            "temperature_celsius",
            "humidity_pct",
        )
    )


def city_hourly_temperature_rank(hourly: DataFrame) -> DataFrame:
    """Rank = 1 + rows of the same hour with a strictly higher mean temperature.

    Ranking every station of an hour in one window partition would put all
    stations of that hour in one task.  Hourly means are rounded to two
    places, so an hour has few distinct values: the ranks are computed over
    (hour, value) counts and joined back, and the window only ever holds one
    row per distinct value.
    """
    counts = hourly.groupBy("hour_window", "avg_temp").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.partitionBy("hour_window").orderBy(F.col("avg_temp").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = counts.select(
        "hour_window",
        "avg_temp",
        (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).cast("int").alias("temp_rank"),
    )
    return hourly.select("city_id", "city_name", "country", "hour_window", "avg_temp").join(
        ranks, ["hour_window", "avg_temp"]
    ).select("city_id", "city_name", "country", "hour_window", "avg_temp", "temp_rank")


def anomaly_hourly_counts(anomalies: DataFrame) -> DataFrame:
    return (
        anomalies.filter(F.col("is_anomaly"))
        .groupBy("city_id", hour_start().alias("hour_window"), "anomaly_type")
        .agg(F.count(F.lit(1)).alias("flagged"))
    )


def day_night_temperature(silver: DataFrame) -> DataFrame:
    day = F.col("is_daytime")
    t = F.col("temperature_celsius")
    return (
        silver.filter(day.isNotNull())
        .groupBy("city_id", "ingest_date")
        .agg(
            F.count_if(day).alias("day_readings"),
            F.count_if(~day).alias("night_readings"),
            F.avg(F.when(day, t)).alias("day_avg_temp"),
            F.avg(F.when(~day, t)).alias("night_avg_temp"),
        )
    )


def station_coverage_gaps(silver: DataFrame) -> DataFrame:
    """Stretches of missed once-a-minute polls between consecutive valid readings."""
    order = _station_order()
    minute = F.unix_seconds(minute_start()) / 60
    seq = silver.select(
        "city_id",
        "event_timestamp",
        minute.cast("bigint").alias("_minute"),
        F.lag("event_timestamp").over(order).alias("_prev_ts"),
        F.lag(minute.cast("bigint")).over(order).alias("_prev_minute"),
    )
    return seq.filter(F.col("_minute") - F.col("_prev_minute") > 1).select(
        "city_id",
        F.col("_prev_ts").alias("gap_start"),
        F.col("event_timestamp").alias("gap_end"),
        (F.col("_minute") - F.col("_prev_minute") - 1).alias("missing_polls"),
    )


def snapshot_staleness(silver: DataFrame) -> DataFrame:
    """Each station's latest reading and how far it trails the newest reading overall."""
    latest = silver.groupBy("city_id").agg(F.max("event_timestamp").alias("last_reading"))
    newest = silver.select(F.max("event_timestamp")).scalar()
    lag_micros = F.unix_micros(newest) - F.unix_micros(F.col("last_reading"))
    return latest.withColumn("lag_seconds", (lag_micros / 1_000_000).cast("bigint"))


def observation_lag(silver: DataFrame) -> DataFrame:
    lag = (F.unix_micros("event_timestamp") - F.unix_micros("api_dt")) / F.lit(1_000_000.0)
    return (
        silver.filter(F.col("api_dt").isNotNull())
        .groupBy("city_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg(lag).alias("avg_lag_seconds"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def approx_temperature_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile; each result is a value of the group."""
    t = F.col("temperature_celsius")
    return silver.groupBy("city_id", "ingest_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx(t, 0.5, accuracy).alias("p50_temp"),
        F.percentile_approx(t, 0.95, accuracy).alias("p95_temp"),
    )


def approx_distinct_stations_hourly(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    return silver.groupBy(hour_start().alias("hour_window")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("city_id", rsd).alias("stations"),
    )


def station_daily_extremes(silver: DataFrame) -> DataFrame:
    """Per station and day, the hottest and the coldest valid reading and when they happened.

    Ties go to the earlier reading.  ``max_by``/``min_by`` keep the aggregate
    map-side combinable, so no per-station sort is needed.
    """
    t = F.col("temperature_celsius")
    hottest_key = F.struct(t.alias("t"), (-F.unix_micros("event_timestamp")).alias("e"))
    coldest_key = F.struct(t.alias("t"), F.unix_micros("event_timestamp").alias("e"))
    return silver.groupBy("city_id", "ingest_date").agg(
        F.max(t).alias("max_temp"),
        F.max_by("event_timestamp", hottest_key).alias("max_temp_at"),
        F.min(t).alias("min_temp"),
        F.min_by("event_timestamp", coldest_key).alias("min_temp_at"),
        F.count(F.lit(1)).alias("readings"),
    )


def country_hourly_rollup(silver: DataFrame) -> DataFrame:
    """Per country and UTC hour: readings, reporting stations and temperature summary."""
    t = F.col("temperature_celsius")
    return silver.groupBy("country", hour_start().alias("hour_window")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("city_id").alias("stations"),
        F.avg(t).alias("avg_temp"),
        F.min(t).alias("min_temp"),
        F.max(t).alias("max_temp"),
        F.sum("rain_1h_mm").alias("total_rain_mm"),
    )


def alert_transitions(anomalies: DataFrame) -> DataFrame:
    """Readings whose alert type differs from that of the station's reading before, having no alert included."""
    previous = F.lag("anomaly_type").over(_station_order())
    return anomalies.select(
        "source_file", "city_id", "city_name", "event_timestamp", previous.alias("previous_type"), "anomaly_type"
    ).filter(~F.col("anomaly_type").eqNullSafe(F.col("previous_type")))


def valid_minutes_daily(silver: DataFrame) -> DataFrame:
    """Silver rows, and so minutes with a valid reading, per station and day."""
    return silver.groupBy("city_id", "ingest_date").agg(F.count(F.lit(1)).alias("valid_minutes"))


def station_uptime_daily(minutes: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station and day, the share of minutes with a valid reading, and the station's rank by all its days.

    ``minutes`` comes from ``valid_minutes_daily``.  Registry stations without readings and days on which a
    station was silent count as zero.  Ranks are taken over the distinct totals, of which there are at most as
    many as minutes in the history, not over the stations.
    """
    ids = minutes.select("city_id").union(stations.select("station_id")).distinct()
    totals = ids.join(minutes.groupBy("city_id").agg(F.sum("valid_minutes").alias("_total")), "city_id", "left").fillna(
        0, ["_total"]
    )
    higher = Window.orderBy(F.col("_total").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = totals.groupBy("_total").agg(F.count(F.lit(1)).alias("_n")).select(
        "_total", (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).alias("station_rank")
    )
    days = minutes.select(F.collect_set("ingest_date")).scalar()
    grid = totals.join(ranks, "_total").withColumn("_days", days).withColumn("ingest_date", F.explode("_days"))
    valid = F.coalesce("valid_minutes", F.lit(0))
    return grid.join(minutes, ["city_id", "ingest_date"], "left").select(
        "city_id", "ingest_date", valid.alias("valid_minutes"), (valid / 1440).alias("uptime"), "station_rank"
    )
