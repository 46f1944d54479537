"""Running totals and cuts within one row, for long texts with many matches.

Building an array or a string up element by element copies it each time.  These expressions take a few passes over
the whole array instead, so four times the elements take about four times as long.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Code points in a piece of a text are two to this power.
PIECE_BITS = 12


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it.  ``combine`` must be associative.

    After a pass with distance d, an element covers the 2d elements up to itself, so the passes are as many as the
    size has binary digits.
    """
    passes = F.ceil(F.log2(F.size(values))).cast("int")
    distances = F.transform(F.sequence(F.lit(0), passes - 1), lambda i: F.pow(F.lit(2), i).cast("int"))

    def widen(done: Column, distance: Column) -> Column:
        return F.transform(done, lambda x, i: F.when(i >= distance, combine(F.get(done, i - distance), x)).otherwise(x))

    return F.when(F.size(values) < 2, values).otherwise(F.aggregate(distances, values, widen))


def pieces(text: Column) -> Column:
    """A text in pieces of one size, from which ``cut`` reads without passing over the text before."""
    size = 1 << PIECE_BITS
    return F.when(F.length(text) <= size, F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0)))


def cut(parts: Column, start: Column, end: Column) -> Column:
    """The code points from ``start`` (from 0) up to ``end`` of a text given as its pieces."""
    first = F.shiftright(start, PIECE_BITS)
    near = F.array_join(F.slice(parts, first + 1, F.shiftright(end, PIECE_BITS) - first + 1), "")
    return F.substr(near, start - F.shiftleft(first, PIECE_BITS) + 1, end - start)
