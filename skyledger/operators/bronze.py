"""Landing objects → typed bronze readings, and the objects that cannot load.

A landing object is a row ``(object_key, body, size_bytes, landed_at)``: one
stored file with its whole text.  Every object is considered whatever its
name.  A body becomes a bronze row when it is exactly one JSON object and
every present value reads as its type; anything else is a reject.

Bodies are parsed once, over the fixed reading schema with every field read
as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions import coerce, json_text
from skyledger.schemas import BRONZE_COLUMNS, READING_FIELDS

RAW_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n, _ in READING_FIELDS])


def _not_an_object_reason(body: Column) -> Column:
    text = json_text.trimmed(body)
    return (
        F.when(text == "", "empty body")
        .when(text == "null", "JSON null instead of an object")
        .when(text.startswith("["), "top-level array instead of one object")
        .when(text.startswith("{"), "malformed or truncated JSON object, or text after it")
        .otherwise("not JSON text")
    )


def reject_reason(raw: Column, body: Column) -> Column:
    """Why an object cannot become a bronze row; NULL when it can.  The typed fields must be columns already."""
    bad_value = [
        F.when(coerce.coerce_failed(raw[name], kind, F.col(name)), F.lit(f"{name} is not a valid {kind}"))
        for name, kind in READING_FIELDS
        if kind != "string"
    ]
    return F.when(raw.isNull(), _not_an_object_reason(body)).otherwise(
        F.coalesce(*bad_value)
    )


def typed_reading(raw: Column) -> dict[str, Column]:
    cols = {name: coerce.typed_value(raw[name], kind) for name, kind in READING_FIELDS}
    # An empty name cannot be told from a missing one once stored as a
    # partition value, so both become NULL.
    cols["city_name"] = F.nullif(cols["city_name"], F.lit(""))
    return cols


def parse_objects(landing: DataFrame, keep_body: bool = False) -> DataFrame:
    """One row per landing row: the key, size, landing time, typed fields and reject reason.

    The typed fields come out of an ``inline`` too: the reasons then use their values instead of reading each
    text as its type again.
    """
    parsed = json_text.with_only_object(landing.select("object_key", "size_bytes", "landed_at", "body"), RAW_SCHEMA, "_raw")
    raw = F.col("_raw")
    fields = F.struct(*[c.alias(n) for n, c in typed_reading(raw).items()])
    return parsed.select("*", F.inline(F.array(fields))).select(
        "object_key",
        "size_bytes",
        "landed_at",
        *[n for n, _ in READING_FIELDS],
        reject_reason(raw, F.col("body")).alias("reject_reason"),
        *(["body"] if keep_body else []),
    )


def with_partition_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "ingest_date": F.to_date("event_timestamp"),
            "ingest_hour": F.hour("event_timestamp"),
        }
    )


def bronze_candidates(landing: DataFrame) -> DataFrame:
    """Accepted objects as bronze rows, one per landing row.

    A key listed twice yields two identical rows here; consumers that rank
    rows with a total order that ends in ``source_file`` (such as the minute
    dedup) are unaffected by such copies, so they can skip the copy removal
    and its shuffle.
    """
    parsed = parse_objects(landing).filter(F.col("reject_reason").isNull())
    parsed = parsed.withColumn("source_file", F.col("object_key"))
    return with_partition_columns(parsed).select(*BRONZE_COLUMNS)


def bronze_rows(landing: DataFrame) -> DataFrame:
    """The bronze table: one row per distinct accepted object key.

    Rows listed under the same key are copies, so removing whole-row
    duplicates removes exactly the repeated keys.  ``distinct`` plans as a
    hash aggregate without aggregate buffers, so it needs no sort.
    """
    return bronze_candidates(landing).distinct()


def rejected_objects(landing: DataFrame) -> DataFrame:
    """One row per distinct object key that cannot become a bronze row."""
    return (
        parse_objects(landing)
        .filter(F.col("reject_reason").isNotNull())
        .select("object_key", "size_bytes", "landed_at", F.col("reject_reason").alias("reason"))
        .dropDuplicates(["object_key"])
    )
