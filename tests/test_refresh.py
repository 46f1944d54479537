"""Stored layers: full refresh, idempotent reruns, late arrivals and the catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.plans import catalog
from skyledger.plans.refresh import Refresher
from skyledger.session import shared_root
from skyledger.sources import tables
from tests.compare import rows_match


def _root(spark, tag):
    return f"{shared_root(spark)}/{tag}-{uuid.uuid4().hex[:8]}"


def _same(a, b):
    ok, msg = rows_match([tuple(r) for r in a.collect()], [tuple(r) for r in b.select(*a.columns).collect()],
                         rel=1e-7, abs_tol=1e-7)
    assert ok, msg


def test_full_refresh_counts_and_rerun(spark, sf_small):
    landing = tables.landing_files(spark, sf_small)
    r = Refresher(spark, _root(spark, "full"), gold_schema="weather_gold_full")
    counts = {row.layer: row.row_count for row in r.full_refresh(landing).collect()}
    L = jobs.layers(spark, sf_small)
    assert counts == {
        "bronze": L.bronze.count(), "rejects": L.rejects.count(), "silver": L.silver.count(),
        "dead_letter": L.dead_letter.count(), "hourly": L.hourly.count(),
        "anomalies": L.anomalies.count(), "snapshot": L.snapshot.count(),
    }
    before = {n: sorted(map(tuple, getattr(r, n)().collect()), key=str) for n in ("silver", "hourly", "snapshot")}
    r.full_refresh(landing)
    after = {n: sorted(map(tuple, getattr(r, n)().collect()), key=str) for n in ("silver", "hourly", "snapshot")}
    assert before == after
    names = sorted(x.table_name for x in catalog.published_tables(spark, "weather_gold_full").collect())
    assert names == ["anomalies", "hourly", "snapshot"]
    _same(catalog.read_published(spark, "snapshot", "weather_gold_full"), L.snapshot)


def test_late_arrivals_equal_full_rebuild(spark, sf_medium):
    landing = tables.landing_files(spark, sf_medium)
    cut = F.to_timestamp(F.lit("2026-02-12 00:00:00"))
    r = Refresher(spark, _root(spark, "late"), gold_schema="weather_gold_late")
    r.full_refresh(landing.filter(F.col("landed_at") < cut))
    r.apply_new_objects(landing.filter(F.col("landed_at") >= cut))
    r.apply_new_objects(landing.filter(F.col("landed_at") >= cut))  # a replay changes nothing
    L = jobs.layers(spark, sf_medium)
    _same(r.bronze(), L.bronze)
    _same(r.silver(), L.silver)
    _same(r.dead_letter(), L.dead_letter)
    _same(r.hourly(), L.hourly)
    _same(r.anomalies(), L.anomalies)
    _same(r.snapshot(), L.snapshot)


def test_superseded_name_variant_leaves_no_stale_partition(spark):
    import datetime as dt

    from tests.helpers import body, landing

    def objs(specs):
        return landing(spark, {
            key: body(ingestion_id=key, city_name=name, temperature_celsius=temp,
                      event_timestamp=dt.datetime(2026, 2, 2, 10, minute, sec).isoformat() + "+00:00")
            for key, name, minute, sec, temp in specs
        })

    # The only reading under the trailing-space variant is replaced by a newer one in its minute.
    early = objs([("a", "London ", 0, 5, 11.0), ("b", "London", 1, 5, 12.0)])
    late = objs([("c", "London", 0, 55, 13.0)])
    r = Refresher(spark, _root(spark, "variant"), gold_schema="weather_gold_variant")
    r.full_refresh(early)
    assert {x.city_name for x in r.hourly().collect()} == {"London ", "London"}
    r.apply_new_objects(late)
    batch = jobs.Layers(early.unionByName(late))
    _same(r.silver(), batch.silver)
    _same(r.hourly(), batch.hourly)
    _same(r.anomalies(), batch.anomalies)
    assert {x.city_name for x in r.hourly().collect()} == {"London"}


def test_a_stop_in_any_write_is_made_good(spark, monkeypatch):
    import datetime as dt

    from skyledger.sources import storage
    from tests.helpers import body, landing

    def objs(specs):
        return landing(spark, {
            key: body(ingestion_id=key, city_id=station, city_name=name, temperature_celsius=temp,
                      event_timestamp=dt.datetime(2026, 2, day, 10, minute, sec).isoformat() + "+00:00")
            for key, station, name, day, minute, sec, temp in specs
        })

    early = objs([("a", "1", "London ", 2, 0, 5, 11.0), ("b", "1", "London", 2, 1, 5, 12.0), ("c", "2", "London", 2, 1, 5, 14.0),
                  ("d", "3", "Porto", 3, 1, 5, 15.0), ("e", "1", "London", 4, 1, 5, 9.0)])
    # Made up to replace a winner under another name, empty a partition both ways, and add a day and a reject.
    late = objs([("f", "1", "London", 2, 0, 55, 13.0), ("g", "3", "Porto", 3, 1, 55, 999.0), ("h", "2", "London", 5, 1, 5, 16.0)])
    late = late.unionByName(landing(spark, {"broken": "null"}))
    r = Refresher(spark, _root(spark, "stops"), publish=False)
    r.full_refresh(early)
    calls = {"left": 0}

    def stopping(write):
        def half(df, *args, **kwargs):
            calls["left"] -= 1
            if calls["left"] == 0:
                write(df.filter(F.xxhash64(*df.columns) % 2 == 0), *args, **kwargs)
                raise RuntimeError("stopped for the test")
            return write(df, *args, **kwargs)
        return half

    for name in ("overwrite_partitioned", "replace_partitions", "append_partitioned", "overwrite_table", "append_table"):
        monkeypatch.setattr(storage, name, stopping(getattr(storage, name)))
    stops = 0
    while True:
        calls["left"] = stops + 1
        try:
            r.apply_new_objects(late)
            break
        except RuntimeError:
            stops += 1
    assert stops == 9
    batch = jobs.Layers(early.unionByName(late))
    for name in ("bronze", "silver", "dead_letter", "hourly", "anomalies", "snapshot", "rejects"):
        _same(getattr(r, name)(), getattr(batch, name))


def test_reconciliation_over_stored_tables(spark, sf_small):
    r = Refresher(spark, _root(spark, "recon"), publish=False)
    r.full_refresh(tables.landing_files(spark, sf_small))
    _same(r.layer_reconciliation(), jobs.layer_reconciliation(spark, sf_small))
    _same(r.data_quality_report(), jobs.data_quality_report(spark, sf_small))
    assert all(row.balanced for row in r.layer_reconciliation().collect())


def test_filters_reach_the_scans(spark, sf_small):
    import datetime as dt

    r = Refresher(spark, _root(spark, "prune"), publish=False)
    landing = tables.landing_files(spark, sf_small)
    r.full_refresh(landing)
    day = r.silver().filter(F.col("ingest_date") == F.lit(dt.date(2026, 2, 3)))
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingest_date" in plan and "2026-02-03" in plan
    assert day.count() == r.silver().filter(F.col("ingest_date") == F.lit(dt.date(2026, 2, 3))).count()
    late = tables.read_table(spark, sf_small, "landing_files").filter(
        F.col("landed_at") >= F.to_timestamp(F.lit("2026-02-12 00:00:00"))
    )
    assert "PushedFilters: [IsNotNull(landed_at), GreaterThanOrEqual(landed_at" in late._jdf.queryExecution().executedPlan().toString()


def test_tables_with_many_folders_are_seldom_opened(spark, sf_small, monkeypatch):
    from skyledger.sources import storage

    opened = []
    read = storage.read_layer
    monkeypatch.setattr(storage, "read_layer", lambda spark, path, *rest: opened.append(path.split("/")[-1]) or read(spark, path, *rest))
    landing = tables.landing_files(spark, sf_small)
    cut = F.to_timestamp(F.lit("2026-02-12 00:00:00"))
    r = Refresher(spark, _root(spark, "opened"), publish=False)
    r.rebuild(landing.filter(F.col("landed_at") < cut))
    assert opened == []
    r.apply_new_objects(landing.filter(F.col("landed_at") >= cut))
    assert opened.count("silver") <= 2 and opened.count("bronze") <= 2
    stored = r.dead_letter().select("ingest_date", F.input_file_name().alias("file")).distinct().collect()
    assert {row.file.split("/")[-2].split("=")[0] for row in stored} == {"ingest_date"}


def test_gold_is_built_once_when_readings_are_added(spark, sf_small, monkeypatch):
    from skyledger.operators import anomalies, hourly

    built = []
    for module, name in ((anomalies, "flag_anomalies"), (hourly, "hourly_rollup")):
        make = getattr(module, name)
        monkeypatch.setattr(module, name, lambda *args, name=name, make=make: built.append(name) or make(*args))
    added = jobs.dead_letter_recovery(spark, sf_small)
    root = added.inputFiles()[0].removeprefix("file://").split("/recovered/")[0]
    assert sorted(built) == ["flag_anomalies", "hourly_rollup"]
    r = Refresher(spark, root, publish=False)
    assert r.anomalies().count() == r.silver().count() == r.hourly().agg(F.sum("reading_count")).first()[0]
    assert added.join(r.anomalies(), "source_file", "left_anti").isEmpty()
