"""Uptime, alert changes, the heat map, the landing archive, recovery and backfill."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.operators import analytics, heatmap
from skyledger.session import new_run_folder
from skyledger.sources import archive, tables
from tests.helpers import body, landing

DAY = dt.date(2026, 2, 3)


def test_uptime_counts_silent_stations_and_shares_ranks(spark):
    minutes = spark.createDataFrame(
        [("a", DAY, 720), ("a", dt.date(2026, 2, 4), 0), ("b", DAY, 720), ("c", DAY, 144)],
        "city_id string, ingest_date date, valid_minutes bigint").filter("valid_minutes > 0")
    stations = spark.createDataFrame([("a",), ("d",)], "station_id string")
    got = {tuple(r) for r in analytics.station_uptime_daily(minutes, stations).collect()}
    assert got == {("a", DAY, 720, 0.5, 1), ("b", DAY, 720, 0.5, 1), ("c", DAY, 144, 0.1, 3), ("d", DAY, 0, 0.0, 4)}


def test_uptime_adds_up_to_silver(spark, sf_small):
    total = jobs.station_uptime_daily(spark, sf_small).agg(F.sum("valid_minutes")).first()[0]
    assert total == jobs.layers(spark, sf_small).silver.count()


def test_alert_changes(spark):
    kinds = [None, "Storm", "Storm", "Heavy Rain", None, None, "Storm"]
    rows = [(f"f{i}", "a", "A", dt.datetime(2026, 2, 3, 0, i), k) for i, k in enumerate(kinds)] + [
        ("g", "b", "B", dt.datetime(2026, 2, 3), "Storm")]
    df = spark.createDataFrame(
        rows, "source_file string, city_id string, city_name string, event_timestamp timestamp, anomaly_type string")
    got = {(r.source_file, r.previous_type, r.anomaly_type) for r in analytics.alert_transitions(df).collect()}
    assert got == {("f1", None, "Storm"), ("f3", "Storm", "Heavy Rain"), ("f4", "Heavy Rain", None),
                   ("f6", None, "Storm"), ("g", None, "Storm")}


def test_heat_map_weighs_by_distance(spark):
    places = [(2.5, 2.5, 10.0), (2.5, 12.5, 20.0), (95.0, 0.0, 99.0), (math.nan, 0.0, 99.0), (0.0, None, 99.0)]
    latest = spark.createDataFrame(places, "latitude double, longitude double, temperature_celsius double")
    cells = {(r.latitude, r.longitude): r for r in heatmap.temperature_heatmap(latest).collect()}
    assert len(cells) == 36 * 72
    # Halfway between the two stations; on top of the first; and always within their range.
    assert cells[2.5, 7.5].temperature_celsius == pytest.approx(15.0)
    assert cells[2.5, 7.5].nearest_station_km == pytest.approx(6371 * math.radians(5) * math.cos(math.radians(2.5)), rel=1e-3)
    assert cells[2.5, 2.5].nearest_station_km == 1.0 and cells[2.5, 2.5].temperature_celsius == pytest.approx(10, abs=1e-3)
    assert all(10 <= r.temperature_celsius <= 20 for r in cells.values())
    assert heatmap.temperature_heatmap(latest.filter("latitude > 90")).count() == 0


def test_archive_keeps_every_object_once(spark):
    # Made-up objects, broken ones among them.
    objects = landing(spark, {"k/a.json": body(), "k/.half.json.tmp": "{\n ", "k/empty": "", "k/ü.txt": " a\r\nb "})
    path = new_run_folder(spark, "archive-test")
    archive.archive_objects(objects.union(objects), path)
    later = landing(spark, {"k/b.json": "null"})
    stored = archive.archive_objects(objects.limit(1).union(later), path)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, objects.union(later).collect()))


def test_hidden_readings_come_back_once(spark):
    from skyledger.operators import recovery
    from skyledger.plans.refresh import Refresher

    def reading(key, second, **values):
        return body(ingestion_id=key, event_timestamp=f"2026-03-14T09:41:{second:02d}+00:00", **values)

    # The latest reading of the minute is faulty; of the two valid ones, the later comes back.
    objects = landing(spark, {"a": reading("a", 5), "b": reading("b", 20), "c": reading("c", 40, humidity_pct=140)})
    r = Refresher(spark, new_run_folder(spark, "recovery-test"), publish=False)
    r.full_refresh(objects)
    assert r.silver().count() == 0
    for _ in range(2):
        found = r.add_readings(recovery.hidden_readings(r.bronze(), r.dead_letter()), "recovered")
        assert [(x.source_file, x.hidden_by) for x in found.collect()] == [("b", "c")]
        assert [x.source_file for x in r.silver().collect()] == ["b"]
        assert r.hourly().count() == 1 and r.snapshot().count() == 1 and r.dead_letter().count() == 1


def test_backfill_keeps_live_rows(spark, sf_small):
    rows = jobs.historical_backfill(spark, sf_small)
    live = jobs.layers(spark, sf_small).silver.select("city_id", "event_timestamp")
    kept = rows.filter("not backfilled").select("city_id", "event_timestamp")
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, live.collect()))
    minute = F.date_trunc("minute", "event_timestamp")
    assert rows.groupBy("city_id", minute).count().filter("count > 1").isEmpty()
    assert rows.filter("backfilled").count() > 0


def test_responses_reach_gold(spark, sf_small):
    rows = jobs.poll_to_gold(spark, sf_small)
    readings = jobs.polling.flatten_responses(tables.api_responses(spark, sf_small), tables.stations(spark, sf_small))[0]
    expected = jobs.Layers(jobs.polling.landing_objects(readings)).silver
    assert sorted(r[0] for r in rows.select("ingestion_id").collect()) == sorted(
        r[0] for r in expected.select("ingestion_id").collect())
    assert rows.filter(~F.col("source_file").startswith("raw/weather/date=")).isEmpty()
