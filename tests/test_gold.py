"""Hourly rollup, rolling anomalies, snapshot and serving rules."""

from __future__ import annotations

import datetime as dt

import pytest

from skyledger import config
from skyledger.operators import anomalies, hourly, serving, silver, snapshot
from tests.helpers import bronze_frame, ts


def _silver(spark, rows):
    return silver.silver_rows(silver.validated(bronze_frame(spark, rows)))


def test_hourly_sums_rain_as_given(spark):
    rows = [{"rain_1h_mm": 1.0, "event_timestamp": ts("2026-02-02T10:00:00") + dt.timedelta(minutes=i)} for i in range(60)]
    out = hourly.hourly_rollup(_silver(spark, rows)).collect()
    assert len(out) == 1 and out[0].total_rain_mm == 60.0 and out[0].reading_count == 60


def test_hourly_rounds_half_away_and_keeps_nan(spark):
    rows = [
        {"temperature_celsius": 1.005, "wind_speed_mps": float("nan")},
        {"temperature_celsius": 1.005},
    ]
    r = hourly.hourly_rollup(_silver(spark, rows)).first()
    assert r.avg_temp == 1.01 and r.max_temp == 1.01
    assert r.avg_wind_speed != r.avg_wind_speed  # NaN


def test_dominant_is_earliest_and_mode_is_most_frequent(spark):
    rows = [{"temperature_celsius": 5.0}] + [{"temperature_celsius": 15.0}] * 2
    s = _silver(spark, rows)
    assert hourly.hourly_rollup(s).first().dominant_temp_category == "Cold"
    m = hourly.hourly_modes(s).first()
    assert m.mode_temp_category == "Cool" and m.reading_count == 3
    tie = hourly.hourly_modes(_silver(spark, [{"temperature_celsius": 15.0}, {"temperature_celsius": 5.0}])).first()
    assert tie.mode_temp_category == "Cold"  # ties go to the label that sorts first


def _z(spark, temps, **extra):
    rows = [dict({"temperature_celsius": t}, **extra) for t in temps]
    out = anomalies.flag_anomalies(_silver(spark, rows)).orderBy("event_timestamp").collect()
    return out


def test_first_row_and_constant_series(spark):
    out = _z(spark, [10.0] * 5)
    assert out[0].rolling_std_temp is None and out[0].temp_z_score == 0.0
    assert all(r.rolling_std_temp == 0.0 and r.temp_z_score == 0.0 for r in out[1:])


def test_heat_and_cold_alerts(spark):
    heat = _z(spark, [10.0] * 8 + [20.0], wind_speed_mps=25.0)[-1]
    assert heat.temp_z_score == pytest.approx(2.6667, abs=1e-4) and heat.anomaly_type == "Unusual Heat"
    cold = _z(spark, [10.0] * 8 + [0.0])[-1]
    assert cold.anomaly_type == "Unusual Cold"
    calm = _z(spark, [10.0] * 7 + [20.0])[-1]
    assert calm.temp_z_score == pytest.approx(2.4749, abs=1e-4) and calm.anomaly_type is None


@pytest.mark.parametrize(
    "w,rain,label",
    [(20.0, 50.0, None), (20.1, 60.0, "High Wind Alert"), (20.0, 50.1, "Heavy Rain Alert")],
)
def test_wind_and_rain_alerts(spark, w, rain, label):
    r = _z(spark, [10.0], wind_speed_mps=w, rain_1h_mm=rain)[0]
    assert r.anomaly_type == label and r.is_anomaly is (label is not None)


def test_frame_evicts_after_1441_rows(spark):
    temps = [50.0] + [10.0] * 1441
    start = ts("2026-02-02T00:00:00")
    rows = [{"temperature_celsius": t, "event_timestamp": start + dt.timedelta(minutes=i)} for i, t in enumerate(temps)]
    s = _silver(spark, rows)
    for method in ("blocks", "frame"):
        out = anomalies.flag_anomalies(s, method=method).orderBy("event_timestamp").collect()
        assert out[1440].rolling_avg_temp == pytest.approx(10.02776, abs=1e-5)
        assert out[1441].rolling_avg_temp == pytest.approx(10.0, abs=1e-12)
        assert out[1441].rolling_std_temp == pytest.approx(0.0, abs=1e-9)


def test_blocks_match_frame_on_short_frames(spark):
    import random

    rnd = random.Random(7)
    rows = [
        {"city_id": f"s{i % 3}", "temperature_celsius": round(rnd.uniform(-20, 40), 2),
         "event_timestamp": ts("2026-02-02T00:00:00") + dt.timedelta(minutes=i)}
        for i in range(600)
    ]
    s = _silver(spark, rows)
    rules = config.AnomalyRules(preceding_rows=25)
    a = {r.source_file: r for r in anomalies.flag_anomalies(s, rules, "blocks").collect()}
    b = {r.source_file: r for r in anomalies.flag_anomalies(s, rules, "frame").collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k].rolling_avg_temp == pytest.approx(b[k].rolling_avg_temp, abs=1e-9)
        if b[k].rolling_std_temp is None:
            assert a[k].rolling_std_temp is None
        else:
            assert a[k].rolling_std_temp == pytest.approx(b[k].rolling_std_temp, abs=1e-9)
        assert a[k].anomaly_type == b[k].anomaly_type


def test_snapshot_keeps_latest_per_station(spark):
    rows = [
        {"city_id": "1", "city_name": "A", "temperature_celsius": 1.0},
        {"city_id": "1", "city_name": "a", "temperature_celsius": 2.0},
        {"city_id": "2", "city_name": "A", "temperature_celsius": 3.0},
    ]
    snap = snapshot.serving_snapshot(snapshot.latest_per_station(_silver(spark, rows)))
    got = sorted((r.city_name, r.temperature_celsius) for r in snap.collect())
    assert got == [("A", 3.0), ("a", 2.0)] and "city_id" not in snap.columns


def test_live_conditions_orders_unrounded_and_night_default(spark):
    rows = [
        {"city_id": "1", "temperature_celsius": 20.01},
        {"city_id": "2", "temperature_celsius": 20.04, "sunrise_utc": None, "event_timestamp": ts("2026-02-02T20:00:00")},
    ]
    snap = snapshot.serving_snapshot(snapshot.latest_per_station(_silver(spark, rows)))
    live = serving.live_conditions(snap).collect()
    assert [r.temp_c for r in live] == [20.0, 20.0]
    assert live[0].time_of_day == "Night" and live[1].time_of_day == "Day"


def test_comfort_pie_counts_levels_per_city_count(spark):
    dist = spark.createDataFrame(
        [("Moderate", 6), ("Comfortable", 1), ("Very Humid", 1)], "comfort_level string, city_count bigint"
    )
    got = sorted(tuple(r) for r in serving.widget_comfort_pie(dist).collect())
    assert got == [(1, 2), (6, 1)]
