"""Minute-level deduplication of bronze readings.

Per ``city_id`` and UTC minute of ``event_timestamp`` the latest reading wins,
ties going to the greatest ``ingestion_id`` and then ``source_file``; a
station's readings without a time form one group.  The ranking is a
``row_number() == 1`` filter, which Spark plans as a partial group limit
before the shuffle and a final one after it, so a station that sends many
readings per minute ships only its per-task winners across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.features import minute_start

GROUP_KEYS = ["city_id", "_minute"]


def _ranked_window() -> Window:
    return Window.partitionBy("city_id", minute_start()).orderBy(
        F.col("event_timestamp").desc_nulls_last(),
        F.col("ingestion_id").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
    )


def minute_winners(bronze: DataFrame) -> DataFrame:
    """The rows dedup keeps: one per station and minute."""
    return (
        bronze.withColumn("_rank", F.row_number().over(_ranked_window()))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def dropped_readings(bronze: DataFrame) -> DataFrame:
    """Every distinct bronze row dedup drops, beside the row that won its minute.

    The winner of each (station, minute) group is found with an aggregate
    (``max_by`` over the ranking key), which combines map-side, so even a
    group holding a large share of all rows never sits in one task.  Rows
    are then joined to their group's winner; adaptive execution splits a hot
    group's rows across tasks, since the winner side has one row per group.
    Identical copies of one object share a ``source_file``, so a copy of the
    winner is not a dropped reading and copies of a loser count once.
    """
    rows = bronze.select(
        "source_file", "city_id", "event_timestamp", "ingestion_id", minute_start().alias("minute_start")
    ).distinct()
    rank_key = F.struct("event_timestamp", "ingestion_id", "source_file")
    winners = rows.groupBy(F.col("city_id").alias("_w_city"), F.col("minute_start").alias("_w_minute")).agg(
        F.max_by(
            F.struct(
                F.col("source_file").alias("kept_source_file"),
                F.col("event_timestamp").alias("kept_event_timestamp"),
            ),
            rank_key,
        ).alias("_w")
    )
    joined = rows.join(
        winners,
        (rows["city_id"] == winners["_w_city"]) & rows["minute_start"].eqNullSafe(winners["_w_minute"]),
    )
    dropped = joined.filter(F.col("source_file") != F.col("_w.kept_source_file"))
    return dropped.select(
        "source_file",
        F.col("_w.kept_source_file").alias("kept_source_file"),
        "city_id",
        "minute_start",
        (
            (F.unix_micros("_w.kept_event_timestamp") - F.unix_micros("event_timestamp"))
            / F.lit(1_000_000.0)
        ).alias("seconds_before_kept"),
    )
