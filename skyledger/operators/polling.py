"""Provider responses → flat reading records, and the poller's own reports.

A response row is ``(request_id, station_id, requested_at, http_status,
elapsed_ms, body)``.  A 200 body is the provider's nested JSON; it becomes a
reading when every required path is present, the weather list is not empty
and the requested station is in the registry.  Each failure rejects only its
own response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions import coerce, json_text
from skyledger.schemas import READING_NAMES

_D, _L, _S = T.DoubleType(), T.LongType(), T.StringType()


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(k, v, True) for k, v in fields.items()])


# Only the paths a reading uses.  Integer-valued fields are read as doubles so
# that fractions can truncate toward zero rather than fail the parse.  Numbers
# that may be absent are read as text, which tells an unreadable one from none.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("coord", _struct(lat=_D, lon=_D)),
        T.StructField("weather", T.ArrayType(_struct(main=_S, description=_S, icon=_S))),
        T.StructField(
            "main",
            _struct(temp=_D, feels_like=_D, temp_min=_D, temp_max=_D, pressure=_D, humidity=_D),
        ),
        T.StructField("visibility", _S),
        T.StructField("wind", _struct(speed=_D, deg=_S, gust=_S)),
        T.StructField("rain", T.StructType([T.StructField("1h", _S)])),
        T.StructField("snow", T.StructType([T.StructField("1h", _S)])),
        T.StructField("clouds", _struct(all=_D)),
        T.StructField("dt", _L),
        T.StructField("sys", _struct(country=_S, sunrise=_L, sunset=_L)),
    ]
)

# Paths that must be present in a usable 200 response, with a name for each.
REQUIRED_PATHS = [
    ("coord.lat", "coord.lat"),
    ("coord.lon", "coord.lon"),
    ("main.temp", "main.temp"),
    ("main.feels_like", "main.feels_like"),
    ("main.temp_min", "main.temp_min"),
    ("main.temp_max", "main.temp_max"),
    ("main.humidity", "main.humidity"),
    ("main.pressure", "main.pressure"),
    ("wind.speed", "wind.speed"),
    ("clouds.all", "clouds.all"),
    ("sys.country", "sys.country"),
    ("sys.sunrise", "sys.sunrise"),
    ("sys.sunset", "sys.sunset"),
    ("dt", "dt"),
]


# Numbers that count as 0 when absent.
OPTIONAL_NUMBERS = ["visibility", "wind.deg", "wind.gust", "rain.1h", "snow.1h"]


def _p(path: str) -> Column:
    col = F.col("_p")
    for part in path.split("."):
        col = col[part]
    return col


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Responses with their payload as ``_p``; NULL if the body is not exactly one JSON object."""
    columns = responses.select("request_id", "station_id", "requested_at", "http_status", "body")
    return json_text.with_only_object(columns, PAYLOAD_SCHEMA, "_p")


def response_problem(known_station: Column) -> Column:
    """Why a response cannot become a reading; NULL when it can."""
    missing = [F.when(_p(path).isNull(), F.lit(f"missing {label}")) for path, label in REQUIRED_PATHS]
    unreadable = [
        F.when(coerce.coerce_failed(_p(path), "double"), F.lit(f"{path} is not a number")) for path in OPTIONAL_NUMBERS
    ]
    status = F.col("http_status")
    return (
        F.when(status.isNull(), "request timed out")
        .when(status != 200, F.concat(F.lit("http status "), status.cast("string")))
        .when(F.col("_p").isNull(), "body is not a JSON object")
        .otherwise(
            F.coalesce(
                *missing,
                *unreadable,
                F.when(F.coalesce(F.size(_p("weather")), F.lit(-1)) < 1, F.lit("empty weather list")),
                F.when(~known_station, F.lit("station not in registry")),
            )
        )
    )


def _epoch(path: str) -> Column:
    return F.timestamp_seconds(_p(path))


def _or_zero(path: str) -> Column:
    return coerce.typed_value(_p(path), "double")


def reading_columns(stations_alias: str = "st") -> dict[str, Column]:
    first = F.get(_p("weather"), 0)
    return {
        "ingestion_id": F.col("request_id"),
        "city_id": F.col(f"{stations_alias}.station_id"),
        "city_name": F.col(f"{stations_alias}.station_name"),
        "country": _p("sys.country"),
        "latitude": _p("coord.lat"),
        "longitude": _p("coord.lon"),
        "temperature_celsius": _p("main.temp"),
        "feels_like_celsius": _p("main.feels_like"),
        "temp_min": _p("main.temp_min"),
        "temp_max": _p("main.temp_max"),
        "humidity_pct": _p("main.humidity").try_cast("int"),
        "pressure_hpa": _p("main.pressure").try_cast("int"),
        "visibility_meters": _or_zero("visibility").try_cast("int"),
        "cloud_cover_pct": _p("clouds.all").try_cast("int"),
        "wind_speed_mps": _p("wind.speed"),
        "wind_direction_deg": _or_zero("wind.deg").try_cast("int"),
        "wind_gust_mps": _or_zero("wind.gust"),
        "rain_1h_mm": _or_zero("rain.1h"),
        "snow_1h_mm": _or_zero("snow.1h"),
        "weather_main": first["main"],
        "weather_description": first["description"],
        "weather_icon": first["icon"],
        "sunrise_utc": _epoch("sys.sunrise"),
        "sunset_utc": _epoch("sys.sunset"),
        "event_timestamp": F.col("requested_at"),
        "api_dt": _epoch("dt"),
    }


def _with_registry(responses: DataFrame, stations: DataFrame) -> DataFrame:
    """Attach the registry entry of the requested station (left join; registry is unique by id).

    The planner broadcasts the registry when its measured size is under the
    broadcast threshold and otherwise shuffles both sides, with adaptive
    skew handling splitting the hot station's partition.
    """
    registry = stations.select("station_id", "station_name").alias("st")
    parsed = parsed_responses(responses).alias("r")
    return parsed.join(registry, F.col("r.station_id") == F.col("st.station_id"), "left")


def flatten_responses(responses: DataFrame, stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split responses into (readings, rejects)."""
    joined = _with_registry(responses, stations)
    checked = joined.withColumn("_problem", response_problem(F.col("st.station_id").isNotNull()))
    readings = checked.filter(F.col("_problem").isNull()).select(
        *[c.alias(n) for n, c in reading_columns().items()]
    ).select(*READING_NAMES)
    rejects = checked.filter(F.col("_problem").isNotNull()).select(
        F.col("request_id"),
        F.col("r.station_id").alias("station_id"),
        F.col("http_status"),
        F.col("_problem").alias("reason"),
    )
    return readings, rejects


_ISO = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
_ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ssxxx"


def landing_objects(readings: DataFrame, written_at: Column | None = None) -> DataFrame:
    """Readings as landing objects: one JSON document per reading and its object key.

    Times are written as ISO-8601 UTC strings with a ``+00:00`` offset
    (microseconds kept for the poll time).  The key's date is the UTC day
    the object is written; non-ASCII text is written unescaped.
    """
    when = written_at if written_at is not None else F.current_timestamp()
    doc = F.struct(
        *[
            (
                F.date_format(F.col(n), _ISO if n == "event_timestamp" else _ISO_SECONDS).alias(n)
                if n in ("sunrise_utc", "sunset_utc", "event_timestamp", "api_dt")
                else F.col(n)
            )
            for n in READING_NAMES
        ]
    )
    key = F.concat(
        F.lit("raw/weather/date="),
        F.date_format(when, "yyyy-MM-dd"),
        F.lit("/city="),
        F.coalesce(F.col("city_name"), F.lit("None")),
        F.lit("/"),
        F.col("ingestion_id"),
        F.lit(".json"),
    )
    body = F.to_json(doc, {"ignoreNullFields": "false"})
    return readings.select(
        key.alias("object_key"),
        body.alias("body"),
        F.octet_length(body).cast("bigint").alias("size_bytes"),
        when.alias("landed_at"),
    )


def poll_success_rate(responses: DataFrame) -> DataFrame:
    status = F.col("http_status")
    out = responses.groupBy("station_id", F.to_date("requested_at").alias("request_date")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(status == 200).alias("ok"),
        F.count_if(status.isNull()).alias("timeouts"),
        F.count_if(status == 429).alias("rate_limited"),
        F.count_if(status.between(500, 599)).alias("server_errors"),
    )
    return out.withColumns(
        {
            "other_errors": F.col("requests") - F.col("ok") - F.col("timeouts") - F.col("rate_limited") - F.col("server_errors"),
            "ok_ratio": F.col("ok") / F.col("requests"),
        }
    ).select(
        "station_id", "request_date", "requests", "ok", "timeouts", "rate_limited",
        "server_errors", "other_errors", "ok_ratio",
    )


def station_lookup_misses(responses: DataFrame, stations: DataFrame) -> DataFrame:
    """Requested station ids absent from the registry.

    Responses are aggregated per station first, so the anti join compares
    one row per requested id with the registry instead of every response.
    """
    per_station = responses.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("requested_at").alias("first_requested"),
        F.max("requested_at").alias("last_requested"),
    )
    return per_station.join(stations.select("station_id"), "station_id", "left_anti")


def duplicate_station_names(stations: DataFrame) -> DataFrame:
    return (
        stations.groupBy("station_name")
        .agg(
            F.count(F.lit(1)).alias("stations"),
            F.min("station_id").alias("min_station_id"),
            F.max("station_id").alias("max_station_id"),
        )
        .filter(F.col("stations") > 1)
    )
