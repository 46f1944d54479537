"""Turning loosely typed JSON text into typed reading columns.

Landing bodies are parsed with every reading field read as text, so a value
arrives the same way whether the poller wrote it as a number or as a string.
The typed value is then derived with ``try_cast``: missing, null or empty
values take the type's default, numeric text parses, fractions in integer
fields truncate toward zero and NaN stays NaN.  A present value that cannot
be read as its type, a time included, marks the whole object as unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Non-numeric number tokens JSON writers emit without quotes; Spark's JSON
# reader hands them back quoted when the field is read as text.
_QUOTED_TOKENS = ('"NaN"', '"Infinity"', '"-Infinity"')

# Casts also take suffixes such as "12d"; JSON numbers have none.
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_NO_NUMBER = ("NaN", "Infinity", "-Infinity")

DEFAULTS = {"string": "", "double": 0.0, "int": 0}


def unquote_token(raw: Column) -> Column:
    return F.when(raw.isin(*_QUOTED_TOKENS), F.trim(raw, F.lit('"'))).otherwise(raw)


def is_blank(raw: Column) -> Column:
    """True when the value is absent, JSON null or the empty string."""
    return raw.isNull() | (raw == F.lit(""))


def as_double(raw: Column) -> Column:
    text = unquote_token(raw)
    return F.when(text.rlike(_NUMBER) | text.isin(*_NO_NUMBER), text.try_cast("double"))


def as_int(raw: Column) -> Column:
    """Integer value of numeric text; fractions truncate toward zero."""
    return as_double(raw).try_cast("int")


def typed_value(raw: Column, kind: str) -> Column:
    """The coerced value of one field, never NULL for strings and numbers."""
    if kind == "string":
        return F.coalesce(raw, F.lit(""))
    if kind == "timestamp":
        return F.when(is_blank(raw), F.lit(None).cast("timestamp")).otherwise(
            F.try_to_timestamp(raw)
        )
    parsed = as_double(raw) if kind == "double" else as_int(raw)
    return F.when(is_blank(raw), F.lit(DEFAULTS[kind])).otherwise(parsed)


def coerce_failed(raw: Column, kind: str, value: Column | None = None) -> Column:
    """True when a present value cannot be read as its type.

    ``value`` is the typed value if it is a column already, which saves reading the text again.
    """
    if kind not in ("timestamp", "double", "int"):
        return F.lit(False)
    return ~is_blank(raw) & (typed_value(raw, kind) if value is None else value).isNull()
