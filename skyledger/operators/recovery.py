"""Readings that can fill minutes for which silver has none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import config
from skyledger.functions.features import minute_start
from skyledger.operators import dedup, silver
from skyledger.schemas import SILVER_COLUMNS


def hidden_readings(
    bronze: DataFrame, dead_letter: DataFrame, cfg: config.PipelineConfig = config.DEFAULT
) -> DataFrame:
    """Valid readings that lost their minute to a faulty one, as silver rows with ``hidden_by``.

    Of several valid readings in such a minute, the one that dedup would prefer is taken.  ``hidden_by`` is the
    source file of the faulty reading.
    """
    faulty = dead_letter.filter(F.col("event_timestamp").isNotNull()).select(
        "city_id", minute_start().alias("_minute"), F.col("source_file").alias("hidden_by")
    )
    valid = silver.validated(bronze, cfg).filter("is_valid").withColumn("_minute", minute_start())
    return dedup.minute_winners(valid.join(faulty, ["city_id", "_minute"])).select(*SILVER_COLUMNS, "hidden_by")


def missing_minutes(candidates: DataFrame, present: DataFrame) -> DataFrame:
    """Candidates for whose station and minute ``present`` has no reading."""
    taken = present.select("city_id", minute_start().alias("_minute"))
    return candidates.withColumn("_minute", minute_start()).join(taken, ["city_id", "_minute"], "left_anti").drop("_minute")
