"""Ready-to-run jobs: each takes a SparkSession and a data folder.

The data folder holds the input tables as Parquet (``landing_files``,
``api_responses``, ``stations``).  Each job builds its result as a lazy
DataFrame; jobs that maintain stored tables write them under a new folder
below the session's ``spark.checkpoint.dir`` and return the result read
back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import (
    analytics,
    anomalies,
    forecast,
    heatmap,
    hourly,
    landing_reports,
    metrics,
    polling,
    recovery,
    serving,
    silver as silver_ops,
    snapshot,
)
from skyledger.plans import catalog
from skyledger.plans.layers import Layers
from skyledger.plans.refresh import BRONZE_PARTITIONS, GOLD_PARTITIONS, SILVER_PARTITIONS, Refresher
from skyledger.session import ensure_utc, new_run_folder
from skyledger.sources import archive, landing, storage, tables
from skyledger.operators.bronze import rejected_objects, bronze_rows


def layers(spark: SparkSession, folder: str) -> Layers:
    ensure_utc(spark)
    return Layers(tables.landing_files(spark, folder))


def _landing(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return tables.landing_files(spark, folder)


def _stored(df: DataFrame, name: str, partition_cols: list[str]) -> DataFrame:
    """Write a layer's table below a new run folder and return it as read back."""
    path = f"{new_run_folder(df.sparkSession, name)}/{name}"
    if partition_cols:
        storage.overwrite_partitioned(df, path, partition_cols)
    else:
        storage.overwrite_table(df, path)
    return storage.read_layer(df.sparkSession, path, df.schema).select(*df.columns)


# bronze ---------------------------------------------------------------------

def bronze_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landing object and store the bronze table."""
    return _stored(bronze_rows(_landing(spark, folder)), "bronze", BRONZE_PARTITIONS)


def corrupt_file_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return rejected_objects(_landing(spark, folder))


def bronze_city_counts(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.counts_by(layers(spark, folder).distinct_bronze("city_name"), "city_name").select(
        "city_name", "count"
    )


def unknown_field_report(spark: SparkSession, folder: str) -> DataFrame:
    return landing_reports.unknown_field_report(_landing(spark, folder))


def coercion_report(spark: SparkSession, folder: str) -> DataFrame:
    return landing_reports.coercion_report(_landing(spark, folder))


def landing_folder_stats(spark: SparkSession, folder: str) -> DataFrame:
    return landing_reports.landing_folder_stats(_landing(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return landing_reports.late_arrival_report(_landing(spark, folder))


# polling --------------------------------------------------------------------

def poll_to_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten provider responses, land each reading as a JSON file and return the readings."""
    ensure_utc(spark)
    readings, _ = polling.flatten_responses(
        tables.api_responses(spark, folder), tables.stations(spark, folder)
    )
    landing.write_objects(polling.landing_objects(readings), new_run_folder(spark, "landing")).count()
    return readings


def response_rejects(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    _, rejects = polling.flatten_responses(
        tables.api_responses(spark, folder), tables.stations(spark, folder)
    )
    return rejects


def poll_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return polling.poll_success_rate(tables.api_responses(spark, folder))


def station_lookup_misses(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return polling.station_lookup_misses(
        tables.api_responses(spark, folder), tables.stations(spark, folder)
    )


def duplicate_station_names(spark: SparkSession, folder: str) -> DataFrame:
    return polling.duplicate_station_names(tables.stations(spark, folder))


# silver ---------------------------------------------------------------------

def silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Derive silver, store it and the dead-letter table, and return silver."""
    found = layers(spark, folder)
    _stored(found.dead_letter, "dead_letter", [])
    return _stored(found.silver, "silver", SILVER_PARTITIONS)


def dead_letter_rows(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).dead_letter


def dedup_counts(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.dedup_counts(layers(spark, folder).distinct_bronze("city_id", "event_timestamp"))


def dedup_audit(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).dropped


def validity_counts(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.validity_counts(layers(spark, folder).kept)


def silver_city_counts(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.counts_by(layers(spark, folder).silver, "city_name")


def comfort_counts(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.counts_by(layers(spark, folder).silver, "comfort_level")


def temp_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.counts_by(layers(spark, folder).silver, "temp_category")


def dlq_reason_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    failed = silver_ops.failed_checks(layers(spark, folder).dead_letter)
    return failed.groupBy("city_id", "failed_check").count().withColumnRenamed("count", "row_count")


def silver_preview(spark: SparkSession, folder: str) -> DataFrame:
    return serving.preview(layers(spark, folder).silver, 5, serving.SILVER_PREVIEW_COLUMNS)


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    L = layers(spark, folder).materialized()
    return metrics.layer_reconciliation(
        L.distinct_bronze("city_id"), L.dropped, L.silver, L.dead_letter, L.hourly, L.anomalies
    )


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    L = layers(spark, folder).materialized()
    return metrics.data_quality_report(
        L.distinct_bronze("city_id", "ingest_date"), L.dropped, L.silver, L.dead_letter
    )


# gold -----------------------------------------------------------------------

def gold_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(layers(spark, folder).hourly, "hourly", GOLD_PARTITIONS)


def gold_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(layers(spark, folder).anomalies, "anomalies", GOLD_PARTITIONS)


def gold_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(layers(spark, folder).snapshot, "snapshot", [])


def gold_summary(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.gold_summary_in_one_pass(layers(spark, folder).anomalies)


def flagged_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.flagged_only(layers(spark, folder).anomalies)


def flagged_preview(spark: SparkSession, folder: str) -> DataFrame:
    return serving.preview(flagged_anomalies(spark, folder), 10)


def snapshot_preview(spark: SparkSession, folder: str) -> DataFrame:
    return serving.preview(layers(spark, folder).snapshot, 20)


def hourly_sorted(spark: SparkSession, folder: str) -> DataFrame:
    return serving.hourly_sorted(layers(spark, folder).hourly)


def hourly_preview(spark: SparkSession, folder: str) -> DataFrame:
    return serving.hourly_preview(layers(spark, folder).hourly)


def hourly_dominant_mode(spark: SparkSession, folder: str) -> DataFrame:
    return hourly.hourly_modes(layers(spark, folder).silver)


def current_conditions(spark: SparkSession, folder: str) -> DataFrame:
    return serving.current_conditions(layers(spark, folder).snapshot)


def hottest_cities(spark: SparkSession, folder: str) -> DataFrame:
    return serving.hottest_cities(layers(spark, folder).snapshot)


# dashboard ------------------------------------------------------------------

def hourly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return serving.hourly_trend(layers(spark, folder).hourly)


def current_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return serving.current_temperature(layers(spark, folder).snapshot)


def comfort_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return serving.comfort_distribution(layers(spark, folder).snapshot)


def live_conditions(spark: SparkSession, folder: str) -> DataFrame:
    return serving.live_conditions(layers(spark, folder).snapshot)


def rainfall_totals(spark: SparkSession, folder: str) -> DataFrame:
    return serving.rainfall_totals(layers(spark, folder).hourly)


def widget_live_table(spark: SparkSession, folder: str) -> DataFrame:
    return serving.widget_live_table(live_conditions(spark, folder))


def widget_rainfall(spark: SparkSession, folder: str) -> DataFrame:
    return serving.widget_rainfall(rainfall_totals(spark, folder))


def widget_comfort_pie(spark: SparkSession, folder: str) -> DataFrame:
    return serving.widget_comfort_pie(comfort_distribution(spark, folder))


def widget_hourly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return serving.widget_hourly_trend(hourly_trend(spark, folder))


# station analytics ----------------------------------------------------------

def daily_city_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_city_summary(layers(spark, folder).anomalies)


def wind_rose(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.wind_rose(layers(spark, folder).silver)


def rain_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rain_episodes(layers(spark, folder).silver)


def heat_index_top_readings(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.heat_index_top_readings(layers(spark, folder).silver)


def city_hourly_temperature_rank(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.city_hourly_temperature_rank(layers(spark, folder).hourly)


def anomaly_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.anomaly_hourly_counts(layers(spark, folder).anomalies)


def anomaly_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.anomaly_streaks(layers(spark, folder).anomalies)


def day_night_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.day_night_temperature(layers(spark, folder).silver)


def station_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.station_coverage_gaps(layers(spark, folder).silver)


def snapshot_staleness(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.snapshot_staleness(layers(spark, folder).silver)


def observation_lag(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.observation_lag(layers(spark, folder).silver)


def approx_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_temperature_quantiles(layers(spark, folder).silver)


def approx_distinct_stations_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_stations_hourly(layers(spark, folder).silver)


def temperature_forecast_next_hour(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_next_hour(layers(spark, folder).silver)


# stored layers --------------------------------------------------------------

def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every stored layer in a new run folder and publish gold."""
    refresher = Refresher(spark, new_run_folder(spark, "refresh"))
    return refresher.full_refresh(_landing(spark, folder))


def catalog_publish(spark: SparkSession, folder: str) -> DataFrame:
    refresher = Refresher(spark, new_run_folder(spark, "publish"), publish=False)
    refresher.rebuild(_landing(spark, folder))
    return refresher.publish()


def catalog_tables(spark: SparkSession, folder: str) -> DataFrame:
    refresher = Refresher(spark, new_run_folder(spark, "catalog"))
    refresher.rebuild(_landing(spark, folder))
    return catalog.published_tables(spark)


LATE_CUTOFF = "2026-02-12 00:00:00"


def late_arrival_refresh(spark: SparkSession, folder: str, cutoff: str = LATE_CUTOFF) -> DataFrame:
    """Refresh on objects landed before ``cutoff``, then absorb the later ones."""
    objects = _landing(spark, folder)
    refresher = Refresher(spark, new_run_folder(spark, "late"))
    at = F.to_timestamp(F.lit(cutoff))
    refresher.rebuild(objects.filter(F.col("landed_at") < at))
    refresher.apply_new_objects(objects.filter(F.col("landed_at") >= at))
    return refresher.anomalies()


def station_daily_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.station_daily_extremes(layers(spark, folder).silver)


def country_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.country_hourly_rollup(layers(spark, folder).silver)


def alert_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.alert_transitions(layers(spark, folder).anomalies)


def station_uptime_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Reliability of every registered or reporting station.  The daily counts are stored, as several steps read them."""
    minutes = _stored(analytics.valid_minutes_daily(layers(spark, folder).silver), "valid_minutes", [])
    return analytics.station_uptime_daily(minutes, tables.stations(spark, folder))


def temperature_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return heatmap.temperature_heatmap(snapshot.latest_per_station(layers(spark, folder).silver))


def landing_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every landing object in a new run folder and return the archive."""
    return archive.archive_objects(tables.read_table(spark, folder, "landing_files"), new_run_folder(spark, "archive"))


def dead_letter_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver, bring readings back that a faulty one of the same minute had hidden, and build gold with them."""
    refresher = Refresher(spark, new_run_folder(spark, "recovery"), publish=False)
    refresher.rebuild(_landing(spark, folder), gold=False)
    return refresher.add_readings(recovery.hidden_readings(refresher.bronze(), refresher.dead_letter()), "recovered")


def historical_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver, fill minutes without a valid reading from stored provider responses, and build gold with them."""
    refresher = Refresher(spark, new_run_folder(spark, "backfill"), publish=False)
    refresher.rebuild(_landing(spark, folder), gold=False)
    readings, _ = polling.flatten_responses(tables.api_responses(spark, folder), tables.stations(spark, folder))
    # Keys by the time of the reading are the same in every run.
    past = Layers(polling.landing_objects(readings, F.col("event_timestamp"))).silver
    added = refresher.add_readings(recovery.missing_minutes(past, refresher.silver()), "backfilled")
    flags = added.select("source_file", F.lit(True).alias("backfilled"))
    return refresher.anomalies().join(flags, "source_file", "left").select(
        "city_id", "event_timestamp", "city_name", "temperature_celsius",
        F.coalesce("backfilled", F.lit(False)).alias("backfilled"),
        "rolling_avg_temp", "rolling_std_temp", "anomaly_type", "is_anomaly",
    )


def poll_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Land every reading of the provider responses as a file and build all layers from the landed folder."""
    ensure_utc(spark)
    root = new_run_folder(spark, "poll")
    readings, _ = polling.flatten_responses(tables.api_responses(spark, folder), tables.stations(spark, folder))
    landing.write_objects(polling.landing_objects(readings), f"{root}/landing").count()
    refresher = Refresher(spark, f"{root}/tables")
    refresher.rebuild(landing.read_folder(spark, f"{root}/landing"))
    return refresher.anomalies()
