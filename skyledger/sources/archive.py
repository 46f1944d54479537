"""An archive of landing objects: few large Parquet files instead of one small file per reading."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.schemas import LANDING_SCHEMA
from skyledger.sources import storage


def archive_objects(objects: DataFrame, path: str) -> DataFrame:
    """Add to the archive at ``path`` the objects that it lacks, and return the whole archive.

    Every object is kept as it is, readable or not, and stays when its raw file expires.  Archiving an object
    again adds no copy.  Raises RuntimeError if an object is missing afterwards, so that raw files are never
    removed on the strength of an incomplete archive.
    """
    spark = objects.sparkSession
    names = LANDING_SCHEMA.fieldNames()
    stored = storage.read_layer_or_empty(spark, path, LANDING_SCHEMA)
    fresh = objects.select(*names).join(stored.select("object_key"), "object_key", "left_anti")
    storage.append_table(fresh.dropDuplicates(["object_key"]).select(*names).hint("rebalance"), path)
    stored = storage.read_layer(spark, path, LANDING_SCHEMA)
    missing = objects.select("object_key").join(stored.select("object_key"), "object_key", "left_anti").take(3)
    if missing:
        raise RuntimeError(f"objects missing from the archive, for example {[x.object_key for x in missing]}")
    return stored
