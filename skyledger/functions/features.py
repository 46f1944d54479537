"""Validation and enrichment expressions for silver readings.

``t``, ``h`` and ``w`` below are temperature_celsius, humidity_pct and
wind_speed_mps.  Spark orders NaN above every number, which the rules rely on:
a NaN temperature fails the range check while a NaN wind speed passes w >= 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger import config

T_COL, H_COL, W_COL = "temperature_celsius", "humidity_pct", "wind_speed_mps"


def range_checks(ranges: config.ValidRanges = config.ValidRanges()) -> dict[str, Column]:
    """Each check is true when the reading passes it (NULL when unknown)."""
    t, h, w = F.col(T_COL), F.col(H_COL), F.col(W_COL)
    return {
        "temperature": t.between(*ranges.temperature),
        "humidity": h.between(*ranges.humidity),
        "pressure": F.col("pressure_hpa").between(*ranges.pressure),
        "wind": w >= F.lit(ranges.min_wind_speed),
        "city_name": F.col("city_name").isNotNull(),
        "event_timestamp": F.col("event_timestamp").isNotNull(),
    }


def is_valid(ranges: config.ValidRanges = config.ValidRanges()) -> Column:
    """True only when every check passes; unknown validity counts as invalid."""
    checks = list(range_checks(ranges).values())
    conj = checks[0]
    for c in checks[1:]:
        conj = conj & c
    return F.coalesce(conj, F.lit(False))


def heat_index(rule: config.HeatIndexRule = config.HeatIndexRule()) -> Column:
    t, h = F.col(T_COL), F.col(H_COL)
    return F.when(
        (t >= rule.min_temperature) & (h >= rule.min_humidity),
        t + F.lit(rule.humidity_weight) * h / F.lit(100) + F.lit(rule.offset),
    ).otherwise(t)


def wind_direction_label(
    sectors: list[tuple[int, str]] = config.COMPASS_SECTORS,
    fallback: str = config.COMPASS_FALLBACK,
) -> Column:
    d = F.col("wind_direction_deg")
    expr = None
    lower = None
    for upper, label in sectors:
        cond = d.between(0, upper) if lower is None else (d > lower) & (d <= upper)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
        lower = upper
    return expr.otherwise(fallback)


def is_daytime() -> Column:
    """sunrise <= event time <= sunset, with SQL NULL logic."""
    return F.col("event_timestamp").between(F.col("sunrise_utc"), F.col("sunset_utc"))


def comfort_level(rules: config.ComfortRules = config.ComfortRules()) -> Column:
    t, h, w = F.col(T_COL), F.col(H_COL), F.col(W_COL)
    return (
        F.when(
            t.between(*rules.comfortable_temperature)
            & h.between(*rules.comfortable_humidity)
            & (w < rules.comfortable_max_wind),
            "Comfortable",
        )
        .when(t > rules.extreme_heat_above, "Extreme Heat")
        .when(t < rules.freezing_below, "Freezing")
        .when(h > rules.very_humid_above, "Very Humid")
        .otherwise("Moderate")
    )


def temp_category(
    bands: list[tuple[float, str]] = config.TEMPERATURE_BANDS,
    below_zero: str = config.TEMPERATURE_BELOW_ZERO,
    fallback: str = config.TEMPERATURE_FALLBACK,
) -> Column:
    t = F.col(T_COL)
    expr = F.when(t < 0, below_zero)
    for upper, label in bands:
        expr = expr.when(t <= upper, label)
    return expr.otherwise(fallback)


def enrichment_columns(cfg: config.PipelineConfig = config.DEFAULT) -> dict[str, Column]:
    return {
        "heat_index": heat_index(cfg.heat_index),
        "wind_direction_label": wind_direction_label(),
        "is_daytime": is_daytime(),
        "comfort_level": comfort_level(cfg.comfort),
        "temp_category": temp_category(),
    }


def round_half_away(col: Column, places: int) -> Column:
    """Round halves away from zero; NaN and infinities pass through.

    The value is first fixed to ten decimals, so floating-point noise from
    summation order cannot move a result across a half: the outcome depends
    only on the value to 1e-10, whichever engine or partitioning computed it.
    """
    fixed = F.round(col.cast("decimal(38,10)"), places).cast("double")
    return F.when(F.abs(col) < F.lit(1e17), fixed).otherwise(col)


def minute_start(ts: str = "event_timestamp") -> Column:
    return F.date_trunc("minute", F.col(ts))


def hour_start(ts: str = "event_timestamp") -> Column:
    return F.date_trunc("hour", F.col(ts))
