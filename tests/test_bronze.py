"""Loading landing objects into bronze: coercion, rejects and lineage."""

from __future__ import annotations

import datetime as dt
import math

from skyledger.operators import bronze
from tests.helpers import body, landing


def _one(spark, text, key="raw/weather/date=2026-03-14/city=Porto/a.json"):
    df = landing(spark, {key: text})
    rows = bronze.bronze_rows(df).collect()
    rejects = bronze.rejected_objects(df).collect()
    return rows, rejects


def test_example_record_loads(spark):
    rows, rejects = _one(spark, body())
    assert not rejects and len(rows) == 1
    r = rows[0]
    assert r.city_name == "Porto" and r.humidity_pct == 64 and r.temperature_celsius == 11.75
    assert r.event_timestamp == dt.datetime(2026, 3, 14, 9, 41, 30)
    assert r.ingest_date == dt.date(2026, 3, 14) and r.ingest_hour == 9
    assert r.source_file == "raw/weather/date=2026-03-14/city=Porto/a.json"


def test_numbers_as_text_and_fractions_coerce(spark):
    rows, rejects = _one(spark, body(humidity_pct="73", pressure_hpa=1002.0, cloud_cover_pct=73.9,
                                     temperature_celsius="18.5", wind_direction_deg=-73.9))
    assert not rejects
    r = rows[0]
    assert (r.humidity_pct, r.pressure_hpa, r.cloud_cover_pct, r.wind_direction_deg) == (73, 1002, 73, -73)
    assert r.temperature_celsius == 18.5


def test_missing_null_empty_become_defaults(spark):
    rows, _ = _one(spark, body(humidity_pct=None, temperature_celsius="", country=..., city_name=""))
    r = rows[0]
    assert r.humidity_pct == 0 and r.temperature_celsius == 0.0 and r.country == ""
    assert r.city_name is None  # an empty name is stored as NULL


def test_nan_stays_nan(spark):
    text = body().replace('"wind_speed_mps": 5.25', '"wind_speed_mps": NaN')
    rows, rejects = _one(spark, text)
    assert not rejects and math.isnan(rows[0].wind_speed_mps)


def test_time_variants_parse_as_utc(spark):
    cases = {
        "2026-02-02T22:30:02.313530Z": dt.datetime(2026, 2, 2, 22, 30, 2, 313530),
        "2026-02-02 18:12:01.073183": dt.datetime(2026, 2, 2, 18, 12, 1, 73183),
        "2026-02-02T15:00:00+02:00": dt.datetime(2026, 2, 2, 13, 0, 0),
    }
    for text, expected in cases.items():
        rows, _ = _one(spark, body(event_timestamp=text))
        assert rows[0].event_timestamp == expected, text
    rows, _ = _one(spark, body(event_timestamp=""))
    assert rows[0].event_timestamp is None and rows[0].ingest_date is None


def test_unknown_and_stale_keys(spark):
    rows, _ = _one(spark, body(poller_version="2.1", source_file="stale/key.json"))
    assert rows[0].source_file.endswith("/a.json")


def test_rejects(spark):
    # Made-up broken bodies, one per kind of landing junk.
    bad = {
        "k/empty.json": "",
        "k/truncated.json": body()[:40],
        "k/null.json": "null",
        "k/array.json": "[" + body() + "]",
        "k/text.json": "city,temperature\nLondon,12.5\n",
        "k/abc.json": body(temperature_celsius="abc"),
        "k/high.json": body(humidity_pct="high"),
    }
    df = landing(spark, {**bad, "k/empty-object.json": "{}"})
    rejected = {r.object_key: r.reason for r in bronze.rejected_objects(df).collect()}
    assert set(rejected) == set(bad)
    assert all(rejected.values())
    rows = bronze.bronze_rows(df).collect()
    assert len(rows) == 1 and rows[0].temperature_celsius == 0.0 and rows[0].city_name is None


def test_only_a_body_that_is_exactly_one_object_loads(spark):
    one = body()
    # Made-up bodies: an object with something before or after it.
    bad = [one + "]", one + "] trailing text", one + " trailing text", one + one, one + "," + one, one + ",",
           one + ',{"_end":"1"}] x', one + "]" + one, "// note\n" + one, "\ufeff" + one]
    good = [one, "\n\t " + one + " \r\n"]
    df = landing(spark, {f"k/{i}": text for i, text in enumerate(good + bad)})
    assert {r.source_file for r in bronze.bronze_rows(df).collect()} == {"k/0", "k/1"}
    assert {r.object_key for r in bronze.rejected_objects(df).collect()} == {f"k/{i}" for i in range(2, 12)}


def test_key_listed_twice_counts_once(spark):
    text = body()
    df = landing(spark, {"k/a.json": text}).unionByName(landing(spark, {"k/a.json": text}))
    assert bronze.bronze_rows(df).count() == 1
    bad = landing(spark, {"k/b.json": "null"})
    assert bronze.rejected_objects(bad.unionByName(bad)).count() == 1
