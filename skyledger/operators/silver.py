"""Validation, enrichment and the silver / dead-letter split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import config
from skyledger.functions import features
from skyledger.schemas import DEAD_LETTER_COLUMNS, SILVER_COLUMNS


def validated(kept: DataFrame, cfg: config.PipelineConfig = config.DEFAULT) -> DataFrame:
    """Adds ``is_valid`` and the five derived features to deduplicated rows."""
    return kept.withColumn("is_valid", features.is_valid(cfg.ranges)).withColumns(
        features.enrichment_columns(cfg)
    )


def silver_rows(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("is_valid")).select(*SILVER_COLUMNS)


def dead_letter_rows(checked: DataFrame) -> DataFrame:
    return checked.filter(~F.col("is_valid")).select(*DEAD_LETTER_COLUMNS)


def failed_checks(dead_letter: DataFrame, cfg: config.PipelineConfig = config.DEFAULT) -> DataFrame:
    """One row per dead-letter row and range check it fails (NULL fails, NaN passes)."""
    checks = features.range_checks(cfg.ranges)
    failed = F.array_compact(
        F.array(*[F.when(~F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in checks.items()])
    )
    return dead_letter.select("city_id", F.explode(failed).alias("failed_check"))
