"""Reports over the landing objects themselves: unknown keys, coercions, folders, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions import coerce, json_text
from skyledger.operators.bronze import parse_objects
from skyledger.schemas import INTEGER_FIELDS, NUMERIC_FIELDS, READING_FIELDS, READING_NAMES

_KNOWN_KEYS = READING_NAMES + ["source_file"]

# Numeric fields read as JSON numbers: a value written as text comes back NULL.
_NUMBER_TOKENS = T.StructType([T.StructField(n, T.DoubleType(), True) for n in NUMERIC_FIELDS])


def accepted_objects(landing: DataFrame) -> DataFrame:
    """The landing rows bronze accepts, as ``object_key`` and the body parsed to a text map.

    The map holds each top-level key with its value as text, the same text
    bronze loading reads, so it decides acceptance by the same rule without
    a second parse.  ``_text`` has the reading fields' texts and ``_double`` the
    numbers in them, each looked up and read once however many conditions use it.
    The numeric fields read as JSON numbers (``_num``) tell a number from
    numeric text.  Copies of a key are not removed: the reports count distinct
    keys in their final aggregate.
    """
    as_text = T.MapType(T.StringType(), T.StringType())
    parsed = json_text.with_only_object(landing.select("object_key", "body"), as_text, "_m")
    m, text, double = F.col("_m"), F.col("_text"), F.col("_double")
    texts = F.struct(*[m[n].alias(n) for n, _ in READING_FIELDS])
    parsed = parsed.filter(m.isNotNull()).select("*", F.inline(F.array(F.struct(texts.alias("_text")))))
    doubles = F.struct(*[coerce.as_double(text[n]).alias(n) for n in NUMERIC_FIELDS])
    parsed = parsed.select("*", F.inline(F.array(F.struct(doubles.alias("_double")))))
    value = {n: double[n].try_cast(k) for n, k in READING_FIELDS if n in NUMERIC_FIELDS}
    unreadable = [coerce.coerce_failed(text[n], k, value.get(n)) for n, k in READING_FIELDS if k != "string"]
    bad = unreadable[0]
    for u in unreadable[1:]:
        bad = bad | u
    numbers = F.from_json("body", _NUMBER_TOKENS).alias("_num")
    return parsed.filter(~bad).select("object_key", "_m", "_text", "_double", F.inline(F.array(F.struct(numbers))))


def unknown_field_report(landing: DataFrame) -> DataFrame:
    keys = accepted_objects(landing).select("object_key", F.explode(F.map_keys("_m")).alias("field"))
    return (
        keys.filter(~F.col("field").isin(_KNOWN_KEYS))
        .groupBy("field")
        .agg(F.count_distinct("object_key").alias("objects"))
    )


def coercion_report(landing: DataFrame) -> DataFrame:
    """Per reading field and kind of fix-up, how many accepted objects needed it."""
    objs = accepted_objects(landing)
    m = F.col("_m")
    kinds = []
    for name, kind in READING_FIELDS:
        value = F.col("_text")[name]
        entries = [
            ("missing", value.isNull() & ~F.map_contains_key(m, name)),
            ("null", value.isNull() & F.map_contains_key(m, name)),
            ("empty", value == F.lit("")),
        ]
        if kind in ("double", "int"):
            number = F.col("_double")[name]
            as_text = value.isNotNull() & (value != "") & F.col("_num")[name].isNull() & number.isNotNull()
            entries.append(("numeric_text", as_text))
            entries.append(("nan", F.isnan(number)))
            if name in INTEGER_FIELDS:
                entries.append(
                    ("fraction_truncated", ~F.isnan(number) & (number != F.floor(number)))
                )
        for label, cond in entries:
            tag = F.struct(F.lit(name).alias("field"), F.lit(label).alias("kind"))
            kinds.append(F.when(F.coalesce(cond, F.lit(False)), tag))
    flags = objs.select("object_key", F.explode(F.array_compact(F.array(*kinds))).alias("_k"))
    return flags.groupBy(F.col("_k.field").alias("field"), F.col("_k.kind").alias("kind")).agg(
        F.count_distinct("object_key").alias("objects")
    )


def landing_folder_stats(landing: DataFrame) -> DataFrame:
    objects = landing.select("object_key", "size_bytes", "landed_at").dropDuplicates(["object_key"])
    folder = F.regexp_extract(F.col("object_key"), r"^(.*)/[^/]*$", 1)
    return objects.groupBy(folder.alias("folder")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"),
        F.min("landed_at").alias("min_landed"),
        F.max("landed_at").alias("max_landed"),
    )


def late_arrival_report(landing: DataFrame, lateness_minutes: int = 60) -> DataFrame:
    """Per reading day: readings that landed late or under another day's folder."""
    rows = (
        parse_objects(landing)
        .filter(F.col("reject_reason").isNull() & F.col("event_timestamp").isNotNull())
        .select("object_key", "landed_at", "event_timestamp")
        .dropDuplicates(["object_key"])
    )
    lateness = F.unix_micros("landed_at") - F.unix_micros("event_timestamp")
    key_date = F.regexp_extract("object_key", r"date=(\d{4}-\d{2}-\d{2})", 1).try_cast("date")
    day = F.to_date("event_timestamp")
    return rows.groupBy(day.alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(lateness > F.lit(lateness_minutes * 60 * 1_000_000)).alias("late_readings"),
        F.count_if(~F.coalesce(key_date == day, F.lit(False))).alias("other_day_readings"),
        F.max((lateness / 1_000_000).cast("bigint")).alias("max_lateness_seconds"),
    )
