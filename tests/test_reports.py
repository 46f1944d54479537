"""Landing reports, approximate aggregates and the forecast, checked by brute force."""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from skyledger import jobs
from skyledger.operators import bronze, landing_reports
from skyledger.operators.bronze import READING_FIELDS
from skyledger.schemas import NUMERIC_FIELDS, READING_NAMES


def _accepted_bodies(spark, folder):
    accepted = {r.source_file for r in jobs.bronze_load(spark, folder).select("source_file").collect()}
    rows = pq.read_table(os.path.join(folder, "landing_files.parquet"), columns=["object_key", "body"]).to_pylist()
    return {r["object_key"]: r["body"] for r in rows if r["object_key"] in accepted}


def test_unknown_fields_by_brute_force(spark, odd_dir):
    bodies = _accepted_bodies(spark, odd_dir)
    known = set(READING_NAMES) | {"source_file"}
    expected = Counter(k for b in bodies.values() for k in set(json.loads(b)) if k not in known)
    got = {r.field: r.objects for r in jobs.unknown_field_report(spark, odd_dir).collect()}
    assert got == dict(expected)


def test_coercion_report_by_brute_force(spark, odd_dir):
    bodies = _accepted_bodies(spark, odd_dir)
    expected = Counter()
    for b in bodies.values():
        rec = json.loads(b)
        for name, kind in READING_FIELDS:
            kinds = set()
            if name not in rec:
                kinds.add("missing")
            else:
                v = rec[name]
                if v is None:
                    kinds.add("null")
                elif v == "":
                    kinds.add("empty")
                elif kind in ("double", "int"):
                    num = float(v)
                    if isinstance(v, str):
                        kinds.add("numeric_text")
                    if math.isnan(num):
                        kinds.add("nan")
                    elif kind == "int" and num != math.floor(num):
                        kinds.add("fraction_truncated")
            for k in kinds:
                expected[(name, k)] += 1
    got = {(r.field, r.kind): r.objects for r in jobs.coercion_report(spark, odd_dir).collect()}
    assert got == dict(expected)


def test_approx_quantiles_within_rank_tolerance(spark, sf_medium):
    silver = jobs.silver_refresh(spark, sf_medium).select("city_id", "ingest_date", "temperature_celsius").collect()
    groups = defaultdict(list)
    for r in silver:
        groups[(r.city_id, r.ingest_date)].append(r.temperature_celsius)
    out = jobs.approx_temperature_quantiles(spark, sf_medium).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = sorted(groups[(r.city_id, r.ingest_date)])
        n = len(vals)
        assert r.readings == n
        for q, v in ((0.5, r.p50_temp), (0.95, r.p95_temp)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions, "result must be a value of the group"
            assert min(abs(p - target) for p in positions) <= max(1, 0.01 * n)


def test_approx_distinct_stations_within_five_percent(spark, sf_medium):
    silver = jobs.silver_refresh(spark, sf_medium)
    from pyspark.sql import functions as F

    truth = {r.h: r.n for r in silver.groupBy(F.date_trunc("hour", "event_timestamp").alias("h"))
             .agg(F.count_distinct("city_id").alias("n")).collect()}
    for r in jobs.approx_distinct_stations_hourly(spark, sf_medium).collect():
        assert abs(r.stations - truth[r.hour_window]) <= max(1, 0.05 * truth[r.hour_window])


def test_forecast_beats_persistence(spark, sf_medium):
    from pyspark.sql import functions as F

    silver = jobs.silver_refresh(spark, sf_medium)
    actual = {(r.city_id, r.h): r.a for r in silver.groupBy("city_id", F.date_trunc("hour", "event_timestamp").alias("h"))
              .agg(F.avg("temperature_celsius").alias("a")).collect()}
    hours = defaultdict(list)
    for (c, h) in actual:
        hours[c].append(h)
    for c in hours:
        hours[c].sort()
    preds = jobs.temperature_forecast_next_hour(spark, sf_medium).collect()
    assert preds
    err_model = err_persist = 0.0
    for p in preds:
        earlier = [h for h in hours[p.city_id] if h < p.hour_window]
        truth = actual[(p.city_id, p.hour_window)]
        err_model += abs(p.predicted_avg_temp - truth)
        err_persist += abs(actual[(p.city_id, earlier[-1])] - truth)
    assert err_model <= err_persist


def test_each_number_is_read_once(spark, sf_small):
    landing = jobs._landing(spark, sf_small)
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        for rows in (landing_reports.coercion_report(landing), bronze.parse_objects(landing)):
            plan = rows._jdf.queryExecution().optimizedPlan().toString()
            assert plan.count("RLIKE") == len(NUMERIC_FIELDS)
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
