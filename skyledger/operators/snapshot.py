"""Latest valid reading per station."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.schemas import SNAPSHOT_COLUMNS


def latest_per_station(silver: DataFrame) -> DataFrame:
    """Each ``city_id``'s latest silver row, however old, with all its columns.

    ``row_number() == 1`` is planned as a partial group limit before the
    shuffle, so only one candidate per station and task is exchanged.
    """
    w = Window.partitionBy("city_id").orderBy(
        F.col("event_timestamp").desc(), F.col("source_file").desc()
    )
    return silver.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def serving_snapshot(latest: DataFrame) -> DataFrame:
    """The 18 serving columns; ``city_id`` is left out, so names may repeat."""
    return latest.select(*SNAPSHOT_COLUMNS)
