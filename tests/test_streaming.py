"""Streaming upkeep equals a batch rebuild, across restarts, late files and repeated keys."""

from __future__ import annotations

import datetime as dt
import uuid

from skyledger.plans.layers import Layers
from skyledger.session import shared_root
from skyledger.streaming import upkeep
from tests.compare import rows_match
from tests.helpers import body, landing


def _objects(spark, specs):
    """Landing objects from (key, minute, second, temperature) tuples for one station."""
    bodies = {}
    for key, minute, second, temp in specs:
        when = dt.datetime(2026, 2, 2, 10, minute, second).isoformat() + "+00:00"
        bodies[key] = body(ingestion_id=key, event_timestamp=when, temperature_celsius=temp,
                           sunrise_utc="2026-02-02T06:00:00+00:00", sunset_utc="2026-02-02T18:00:00+00:00")
    return landing(spark, bodies)


def _same(a, b):
    ok, msg = rows_match([tuple(r) for r in a.collect()], [tuple(r) for r in b.select(*a.columns).collect()],
                         rel=1e-9, abs_tol=1e-9)
    assert ok, msg


def test_stream_restart_late_winner_and_repeated_key(spark):
    root = f"{shared_root(spark)}/stream-test-{uuid.uuid4().hex[:8]}"
    drop, checkpoint = f"{root}/_drop", f"{root}/_checkpoint"
    first = _objects(spark, [("a", 0, 10, 12.0), ("b", 1, 10, 13.0), ("c", 2, 10, 14.0)])
    # Arrives later: a newer reading for minute 0 (replaces "a"), an invalid newer
    # reading for minute 1 (moves that minute to the dead-letter table), and "c" again.
    later = _objects(spark, [("d", 0, 50, 30.0), ("e", 1, 40, 999.9), ("c", 2, 10, 14.0)])
    first.write.parquet(f"{drop}/part=0")
    stream = lambda: upkeep.landing_drop_stream(spark, drop, max_files_per_trigger=1)
    upkeep.run_to_end(spark, stream(), root, checkpoint, "layers")
    later.write.parquet(f"{drop}/part=1")
    upkeep.run_to_end(spark, stream(), root, checkpoint, "layers")

    from skyledger.plans.refresh import Refresher

    stored = Refresher(spark, root, publish=False)
    batch = Layers(first.unionByName(later))
    assert stored.bronze().count() == 5
    _same(stored.silver(), batch.silver)
    _same(stored.dead_letter(), batch.dead_letter)
    _same(stored.hourly(), batch.hourly)
    _same(stored.anomalies(), batch.anomalies)
    _same(stored.snapshot(), batch.snapshot)
    temps = sorted(r.temperature_celsius for r in stored.silver().collect())
    assert temps == [14.0, 30.0]
    assert [r.temperature_celsius for r in stored.dead_letter().collect()] == [999.9]


def test_bronze_stream_removes_copies_and_refreshes_build_on_it(spark):
    from skyledger.plans.refresh import Refresher

    root = f"{shared_root(spark)}/ingest-test-{uuid.uuid4().hex[:8]}"
    first = _objects(spark, [("a", 0, 10, 12.0), ("b", 1, 10, 13.0)])
    # "b" is listed again (an identical copy) next to a new object and a broken one.
    broken = landing(spark, {"k/broken.json": "null"})
    second = _objects(spark, [("b", 1, 10, 13.0), ("c", 2, 10, 14.0)]).unionByName(broken)
    first.unionByName(_objects(spark, [("b", 1, 10, 13.0)])).write.parquet(f"{root}/_drop/part=0")
    stream = lambda: upkeep.landing_drop_stream(spark, f"{root}/_drop", max_files_per_trigger=1)
    upkeep.run_to_end(spark, stream(), root, f"{root}/_ckpt", "bronze")
    stored = Refresher(spark, root, publish=False)
    stored.refresh_layers()
    second.write.parquet(f"{root}/_drop/part=1")
    upkeep.run_to_end(spark, stream(), root, f"{root}/_ckpt", "bronze")
    upkeep.run_to_end(spark, stream(), root, f"{root}/_ckpt", "bronze")  # nothing new
    stored.refresh_layers()

    # A batch refresh goes on from the table that the stream wrote.
    third = _objects(spark, [("d", 2, 50, 15.0)])
    stored.apply_new_objects(third)
    batch = Layers(first.unionByName(second).unionByName(third))
    for name in ("bronze", "silver", "dead_letter", "hourly", "snapshot"):
        _same(getattr(stored, name)(), getattr(batch, name))
    assert [r.object_key for r in stored.rejects().collect()] == ["k/broken.json"]
