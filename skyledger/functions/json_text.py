"""Reading texts that must be exactly one JSON object."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters that JSON allows around a value.
JSON_SPACE = " \t\r\n"

_END = "_end"


def trimmed(body: Column) -> Column:
    return F.trim(body, F.lit(JSON_SPACE))


def with_only_object(df: DataFrame, schema: T.StructType | T.MapType, into: str, body: str = "body") -> DataFrame:
    """Add ``into``: the text parsed with ``schema``, or NULL unless the text is exactly one JSON object.

    Spark's parser stops after the first value of a text, whatever follows.  The text is therefore read as the
    first element of an array whose second element holds a hash of the text.  Only if these two are the whole
    array did nothing stand before or after the object: text that closes the array early, adds elements or
    breaks the syntax leaves another array or none.

    The parse comes out of a one-element ``inline``, so later filters on derived columns stay above it.
    Pushed below a plain projection, they would parse every text once more.
    """
    if isinstance(schema, T.StructType):
        schema = T.StructType([*schema.fields, T.StructField(_END, T.StringType())])
    mark = F.xxhash64(body).cast("string")
    framed = F.concat(F.lit("["), F.col(body), F.lit(f',{{"{_END}":"'), mark, F.lit('"}]'))
    parsed = df.select(
        "*", F.inline(F.array(F.struct(F.from_json(framed, T.ArrayType(schema)).alias("_elements"), mark.alias("_mark"))))
    )
    elements = F.col("_elements")
    alone = (F.size(elements) == 2) & (F.get(elements, F.lit(1))[_END] == F.col("_mark"))
    # Also out of an ``inline``, or the test would be repeated in the generated code for every field.
    found = F.struct(F.when(alone, F.get(elements, F.lit(0))).alias(into))
    return parsed.select(*df.columns, F.inline(F.array(found)))
