"""Provider responses → readings, checked against a plain-Python flattening."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq

from skyledger import jobs
from skyledger.operators import bronze, polling
from skyledger.sources import tables
from tests.compare import rows_match

REQUIRED = [("coord", "lat"), ("coord", "lon"), ("main", "temp"), ("main", "feels_like"), ("main", "temp_min"),
            ("main", "temp_max"), ("main", "humidity"), ("main", "pressure"), ("wind", "speed"),
            ("clouds", "all"), ("sys", "country"), ("sys", "sunrise"), ("sys", "sunset")]


def _utc(sec):
    return dt.datetime.fromtimestamp(sec, dt.timezone.utc).replace(tzinfo=None)


def _flatten(row, registry):
    """Plain-Python reading of one response, or None when it is rejected."""
    if row["http_status"] != 200 or row["body"] is None:
        return None
    try:
        p = json.loads(row["body"])
    except ValueError:
        return None
    if not isinstance(p, dict):
        return None
    for a, b in REQUIRED:
        if not isinstance(p.get(a), dict) or p[a].get(b) is None:
            return None
    if p.get("dt") is None or not p.get("weather") or row["station_id"] not in registry:
        return None
    w, m = p["weather"][0], p["main"]
    f = lambda v: float(v)
    i = lambda v: int(float(v))
    return (
        row["request_id"], row["station_id"], registry[row["station_id"]], p["sys"]["country"],
        f(p["coord"]["lat"]), f(p["coord"]["lon"]), f(m["temp"]), f(m["feels_like"]), f(m["temp_min"]),
        f(m["temp_max"]), i(m["humidity"]), i(m["pressure"]), i(p.get("visibility") or 0), i(p["clouds"]["all"]),
        f(p["wind"]["speed"]), i(p["wind"].get("deg") or 0), f(p["wind"].get("gust") or 0.0),
        f((p.get("rain") or {}).get("1h") or 0.0), f((p.get("snow") or {}).get("1h") or 0.0),
        w.get("main"), w.get("description"), w.get("icon"),
        _utc(p["sys"]["sunrise"]), _utc(p["sys"]["sunset"]), row["requested_at"], _utc(p["dt"]),
    )


def test_flatten_matches_plain_python(spark, odd_dir):
    responses = pq.read_table(os.path.join(odd_dir, "api_responses.parquet")).to_pylist()
    registry = {r["station_id"]: r["station_name"] for r in pq.read_table(os.path.join(odd_dir, "stations.parquet")).to_pylist()}
    for r in responses:
        if r["requested_at"] is not None and r["requested_at"].tzinfo is not None:
            r["requested_at"] = r["requested_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
    expected = [x for x in (_flatten(r, registry) for r in responses) if x is not None]
    readings = jobs.poll_to_landing(spark, odd_dir)
    got = [tuple(r) for r in readings.collect()]
    ok, msg = rows_match(got, expected)
    assert ok, msg
    rejects = jobs.response_rejects(spark, odd_dir)
    assert rejects.count() + len(got) == len(responses)
    assert rejects.filter("reason IS NULL").count() == 0


def test_a_response_with_text_after_it_is_rejected_alone(spark, odd_dir):
    good = tables.api_responses(spark, odd_dir).join(tables.stations(spark, odd_dir).select("station_id"), "station_id", "left_semi")
    row = next(r for r in good.filter("http_status = 200").collect() if _flatten(r.asDict(), {r.station_id: "x"}))
    # Made-up endings and an unreadable number in an otherwise good response.
    p = json.loads(row.body)
    bodies = [row.body, row.body + " x", row.body + "]", row.body + row.body, "[" + row.body + "]",
              json.dumps(p | {"visibility": "far"}), json.dumps({k: v for k, v in p.items() if k != "visibility"})]
    rows = [(f"r{i}", row.station_id, row.requested_at, 200, 5, text) for i, text in enumerate(bodies)]
    made = spark.createDataFrame(rows, "request_id string, station_id string, requested_at timestamp, http_status int, elapsed_ms int, body string")
    readings, rejects = polling.flatten_responses(made, tables.stations(spark, odd_dir))
    assert {r.ingestion_id: r.visibility_meters for r in readings.collect()} == {"r0": int(p.get("visibility") or 0), "r6": 0}
    assert {r.request_id for r in rejects.collect()} == {"r1", "r2", "r3", "r4", "r5"}


def test_non_ascii_names_written_unescaped(spark):
    readings = spark.createDataFrame(
        [("id-1", "1", "Mépolis")], "ingestion_id string, city_id string, city_name string"
    )
    full = readings
    for c in polling.READING_NAMES:
        if c not in full.columns:
            full = full.withColumn(c, __import__("pyspark.sql.functions", fromlist=["lit"]).lit(None))
    doc = polling.landing_objects(full.select(*polling.READING_NAMES)).first()
    assert "Mépolis" in doc.body and "city=Mépolis/" in doc.object_key


def test_station_reports(spark, odd_dir):
    misses = jobs.station_lookup_misses(spark, odd_dir).collect()
    known = {r.station_id for r in tables.stations(spark, odd_dir).collect()}
    assert misses and all(r.station_id not in known for r in misses)
    rates = jobs.poll_success_rate(spark, odd_dir).collect()
    assert all(r.ok + r.timeouts + r.rate_limited + r.server_errors + r.other_errors == r.requests for r in rates)
