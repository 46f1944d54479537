"""Whole-pipeline checks on the test tables: invariants, plans and cross-checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.plans import layer_sql
from skyledger.plans.layers import Layers
from skyledger.sources import tables
from tests.compare import duckdb_rows, rows_match


def test_layer_invariants(spark, odd_dir):
    landing = tables.landing_files(spark, odd_dir)
    L = Layers(landing)
    keys = landing.select("object_key").distinct().count()
    n_bronze, n_rejects = L.bronze.count(), L.rejects.count()
    assert n_bronze + n_rejects == keys
    n_silver, n_dlq, n_dropped = L.silver.count(), L.dead_letter.count(), L.dropped.count()
    assert n_bronze == n_dropped + n_silver + n_dlq
    assert L.hourly.agg(F.sum("reading_count")).first()[0] == n_silver == L.anomalies.count()
    assert L.snapshot.count() == L.silver.select("city_id").distinct().count()
    assert L.silver.join(L.dead_letter, "source_file", "left_semi").count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = [tuple(r) for r in jobs.gold_anomalies(spark, sf_small).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = [tuple(r) for r in jobs.gold_anomalies(spark, sf_small).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    ok, msg = rows_match(one, many, rel=1e-12, abs_tol=1e-12)
    assert ok, msg


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_limit_groups_early(spark, sf_small):
    L = jobs.layers(spark, sf_small)
    for df in (L.hourly, L.anomalies, L.snapshot, L.dead_letter):
        plan = _plan(df)
        assert "EvalPython" not in plan and "ArrowEval" not in plan
    dedup_plan = _plan(L.silver)
    assert dedup_plan.count("WindowGroupLimit") >= 2  # partial before and final after the shuffle
    assert "WindowGroupLimit" in _plan(L.snapshot)
    assert _plan(L.bronze_candidates).count("from_json") == 1


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(jobs.poll_success_rate(spark, sf_small))
    assert "ReadSchema: struct<station_id:string,requested_at:timestamp,http_status:int>" in plan


# Jobs that write tables are checked in test_refresh; streams run outside this suite.
_STORED = {"full_refresh", "catalog_publish", "catalog_tables", "late_arrival_refresh"}
IN_MEMORY = [n for n in layer_sql.names() if hasattr(jobs, n) and n not in _STORED]


@pytest.mark.parametrize("name", IN_MEMORY)
def test_matches_duckdb_statement(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    cols, expected = duckdb_rows(odd_dir, layer_sql.statement(name))
    got = [tuple(r) for r in df.collect()]
    if name in layer_sql.FREE_TEXT:  # the reason wording is free text
        got, expected = [r[:3] for r in got], [r[:3] for r in expected]
    assert df.columns == cols
    ok, msg = rows_match(got, expected, rel=1e-7, abs_tol=1e-7)
    assert ok, msg


def test_orders_are_part_of_sorted_results(spark, sf_small):
    rows = jobs.hourly_sorted(spark, sf_small).collect()
    keys = [(r.city_name, r.hour_window) for r in rows]
    assert keys == sorted(keys)
    temps = [r.temperature_celsius for r in jobs.hottest_cities(spark, sf_small).collect()]
    assert temps == sorted(temps, reverse=True)
    first = jobs.hourly_preview(spark, sf_small).collect()
    assert [(r.city_name, r.hour_window) for r in first] == keys[:10]


def test_previews_show_distinct_real_rows(spark, sf_small):
    silver = {tuple(r) for r in jobs.silver_refresh(spark, sf_small).select(
        "city_name", "temperature_celsius", "humidity_pct", "heat_index", "comfort_level",
        "temp_category", "wind_direction_label", "is_daytime").collect()}
    shown = [tuple(r) for r in jobs.silver_preview(spark, sf_small).collect()]
    assert len(shown) == min(5, len(silver)) and set(shown) <= silver
    assert jobs.snapshot_preview(spark, sf_small).count() == min(20, jobs.gold_snapshot(spark, sf_small).count())
    assert jobs.flagged_preview(spark, sf_small).count() == min(10, jobs.flagged_anomalies(spark, sf_small).count())


def test_one_pass_gold_summary_equals_table_counts(spark, odd_dir):
    from skyledger.operators import metrics

    L = jobs.layers(spark, odd_dir)
    a = tuple(metrics.gold_summary(L.hourly, L.anomalies, L.snapshot).first())
    b = tuple(metrics.gold_summary_in_one_pass(L.anomalies).first())
    assert a == b
