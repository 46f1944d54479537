"""Dedup, validation and the five enrichments (boundary cases)."""

from __future__ import annotations

import pytest

from skyledger.operators import dedup, silver
from tests.helpers import bronze_frame, ts


def _checked(spark, rows):
    return silver.validated(bronze_frame(spark, rows))


def test_dedup_keeps_latest_per_minute(spark):
    rows = [
        {"event_timestamp": ts("2026-02-02T10:00:05")},
        {"event_timestamp": ts("2026-02-02T10:00:55")},
        {"event_timestamp": ts("2026-02-02T10:00:59")},
        {"event_timestamp": ts("2026-02-02T10:01:00")},
    ]
    kept = dedup.minute_winners(bronze_frame(spark, rows)).select("event_timestamp").collect()
    assert sorted(r[0] for r in kept) == [ts("2026-02-02T10:00:59"), ts("2026-02-02T10:01:00")]


def test_dedup_ties_and_null_times(spark):
    rows = [
        {"event_timestamp": ts("2026-02-02T10:00:05"), "ingestion_id": "a"},
        {"event_timestamp": ts("2026-02-02T10:00:05"), "ingestion_id": "b"},
        {"event_timestamp": None, "ingestion_id": "c"},
        {"event_timestamp": None, "ingestion_id": "d"},
    ]
    kept = dedup.minute_winners(bronze_frame(spark, rows)).select("ingestion_id").collect()
    assert sorted(r[0] for r in kept) == ["b", "d"]
    dropped = dedup.dropped_readings(bronze_frame(spark, rows)).collect()
    assert len(dropped) == 2
    timed = [r for r in dropped if r.minute_start is not None][0]
    assert timed.seconds_before_kept == 0.0


def test_invalid_latest_hides_valid(spark):
    rows = [
        {"event_timestamp": ts("2026-02-02T10:00:05"), "temperature_celsius": 20.0},
        {"event_timestamp": ts("2026-02-02T10:00:50"), "temperature_celsius": 999.9},
    ]
    checked = silver.validated(dedup.minute_winners(bronze_frame(spark, rows)))
    assert silver.silver_rows(checked).count() == 0
    assert silver.dead_letter_rows(checked).count() == 1


@pytest.mark.parametrize(
    "override,valid",
    [
        ({"temperature_celsius": -90.0}, True),
        ({"temperature_celsius": 60.0}, True),
        ({"temperature_celsius": -90.01}, False),
        ({"temperature_celsius": 60.01}, False),
        ({"humidity_pct": 0}, True),
        ({"humidity_pct": 100}, True),
        ({"humidity_pct": -1}, False),
        ({"humidity_pct": 101}, False),
        ({"pressure_hpa": 870}, True),
        ({"pressure_hpa": 1084}, True),
        ({"pressure_hpa": 869}, False),
        ({"pressure_hpa": 1085}, False),
        ({"wind_speed_mps": 0.0}, True),
        ({"wind_speed_mps": -0.01}, False),
        ({"wind_speed_mps": float("nan")}, True),
        ({"temperature_celsius": float("nan")}, False),
        ({"city_name": None}, False),
        ({"event_timestamp": None}, False),
    ],
)
def test_validation_bounds(spark, override, valid):
    assert _checked(spark, [override]).first().is_valid is valid


@pytest.mark.parametrize(
    "t,h,expected",
    [(27.0, 40, 23.132), (36.0, 50, 32.165), (26.99, 90, 26.99), (30.0, 39, 30.0)],
)
def test_heat_index(spark, t, h, expected):
    r = _checked(spark, [{"temperature_celsius": t, "humidity_pct": h}]).first()
    assert r.heat_index == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "deg,label",
    [(0, "N"), (45, "N"), (46, "NE"), (90, "NE"), (135, "E"), (180, "SE"), (225, "S"),
     (270, "SW"), (315, "W"), (316, "NW"), (360, "NW"), (-1, "NW"), (None, "NW")],
)
def test_wind_direction_label(spark, deg, label):
    assert _checked(spark, [{"wind_direction_deg": deg}]).first().wind_direction_label == label


def test_is_daytime(spark):
    rows = [
        {"event_timestamp": ts("2026-02-02T06:00:00")},
        {"event_timestamp": ts("2026-02-02T18:00:00")},
        {"event_timestamp": ts("2026-02-02T18:00:01")},
        {"event_timestamp": ts("2026-02-02T10:00:00"), "sunrise_utc": None},
        {"event_timestamp": ts("2026-02-02T19:00:00"), "sunrise_utc": None},
    ]
    got = [r.is_daytime for r in _checked(spark, rows).orderBy("ingestion_id").collect()]
    assert got == [True, True, False, None, False]


@pytest.mark.parametrize(
    "t,h,w,label",
    [(18.0, 30, 4.99, "Comfortable"), (26.0, 60, 0.0, "Comfortable"), (35.01, 90, 1.0, "Extreme Heat"),
     (-0.01, 90, 1.0, "Freezing"), (0.0, 81, 1.0, "Very Humid"), (22.0, 50, 5.0, "Moderate"),
     (35.0, 50, 1.0, "Moderate"), (20.0, 80, 1.0, "Moderate")],
)
def test_comfort_level(spark, t, h, w, label):
    r = _checked(spark, [{"temperature_celsius": t, "humidity_pct": h, "wind_speed_mps": w}]).first()
    assert r.comfort_level == label


@pytest.mark.parametrize(
    "t,label",
    [(-0.01, "Freezing"), (0.0, "Cold"), (10.0, "Cold"), (20.0, "Cool"), (30.0, "Warm"),
     (40.0, "Hot"), (40.01, "Extreme")],
)
def test_temp_category(spark, t, label):
    assert _checked(spark, [{"temperature_celsius": t}]).first().temp_category == label


def test_failed_checks_count_each(spark):
    rows = [{"temperature_celsius": 99.0, "humidity_pct": 120, "wind_speed_mps": float("nan")}]
    failed = silver.failed_checks(silver.dead_letter_rows(_checked(spark, rows))).collect()
    assert sorted(r.failed_check for r in failed) == ["humidity", "temperature"]
