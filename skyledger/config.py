"""Rule parameters.  The defaults are the pipeline's standard rules."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ValidRanges:
    """Closed physical ranges a reading must satisfy to reach silver."""

    temperature: tuple[float, float] = (-90.0, 60.0)
    humidity: tuple[int, int] = (0, 100)
    pressure: tuple[int, int] = (870, 1084)
    min_wind_speed: float = 0.0


# Compass sectors: each label covers (previous upper bound, upper bound]; the
# first sector also includes its lower bound 0.  Anything else, NULL included,
# falls to the fallback label.  Sectors start at their heading, so 90 is NE.
COMPASS_SECTORS: list[tuple[int, str]] = [
    (45, "N"),
    (90, "NE"),
    (135, "E"),
    (180, "SE"),
    (225, "S"),
    (270, "SW"),
    (315, "W"),
]
COMPASS_FALLBACK = "NW"

# Temperature categories: below 0 is the first label, then each label covers
# up to and including its upper bound; above the last bound (or NULL/NaN) is
# the fallback label.
TEMPERATURE_BANDS: list[tuple[float, str]] = [
    (10.0, "Cold"),
    (20.0, "Cool"),
    (30.0, "Warm"),
    (40.0, "Hot"),
]
TEMPERATURE_BELOW_ZERO = "Freezing"
TEMPERATURE_FALLBACK = "Extreme"


@dataclass(frozen=True)
class ComfortRules:
    """Comfort label thresholds, applied first match wins."""

    comfortable_temperature: tuple[float, float] = (18.0, 26.0)
    comfortable_humidity: tuple[int, int] = (30, 60)
    comfortable_max_wind: float = 5.0  # strict upper bound
    extreme_heat_above: float = 35.0
    freezing_below: float = 0.0
    very_humid_above: int = 80


@dataclass(frozen=True)
class HeatIndexRule:
    """The pipeline's simplified heat index: t + 0.33*h/100 - 4 when hot and humid.

    It is always a few degrees below t where it applies; this is intended.
    """

    min_temperature: float = 27.0
    min_humidity: int = 40
    humidity_weight: float = 0.33
    offset: float = -4.0


@dataclass(frozen=True)
class AnomalyRules:
    """Rolling baseline and alert thresholds.

    The frame is the current reading plus ``preceding_rows`` earlier silver
    readings of the same station (a row count, not a time span).
    """

    preceding_rows: int = 1440
    z_threshold: float = 2.5
    high_wind_above: float = 20.0
    heavy_rain_above: float = 50.0


@dataclass(frozen=True)
class PipelineConfig:
    ranges: ValidRanges = field(default_factory=ValidRanges)
    comfort: ComfortRules = field(default_factory=ComfortRules)
    heat_index: HeatIndexRule = field(default_factory=HeatIndexRule)
    anomaly: AnomalyRules = field(default_factory=AnomalyRules)


DEFAULT = PipelineConfig()
