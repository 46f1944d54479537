"""Rearrange texts so that a model learns to fill in the middle from what stands before and after it.

A text is cut in two places.  Markers go before its three parts, and the parts change places within the same bytes:
reversing two neighbouring blocks together, then each by itself, exchanges them.  The same rotation the other way
brings the text back exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm.textbytes import blocks

#: Marks of the prefix, suffix and middle, by which a form's order is read back.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Percentage of texts that are rearranged, and of these, percentage that begin with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20

#: Texts brought back at once.
_ROWS = 256

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = True


def rotate(data: bytearray, first: int, middle: int, end: int) -> None:
    """Exchange the blocks from ``first`` to ``middle`` and from there to ``end``, in place."""
    data[first:end] = data[first:end][::-1]
    turn = first + end - middle
    data[first:turn] = data[first:turn][::-1]
    data[turn:end] = data[turn:end][::-1]


def rearrange(text: bytes, prefix_end: int, middle_end: int, form: str) -> bytes:
    """The text with markers, as prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``)."""
    data = bytearray(text)
    for at, mark in ((middle_end, SUFFIX), (prefix_end, MIDDLE), (0, PREFIX)):
        data[at:at] = mark
    middle, suffix = prefix_end + len(PREFIX), middle_end + len(PREFIX) + len(MIDDLE)
    rotate(data, middle if form == "psm" else 0, suffix, len(data))
    return bytes(data)


def rebuild(output: bytes, form: str) -> bytes:
    """The text that :func:`rearrange` was given."""
    if form == "plain":
        return output
    data = bytearray(output)
    if form == "psm":  # prefix, suffix, middle
        rotate(data, data.index(SUFFIX), data.index(MIDDLE), len(data))
    else:  # suffix, prefix, middle
        rotate(data, 0, data.index(PREFIX), len(data))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = data.index(mark)
        del data[at:at + len(mark)]
    return bytes(data)


def units(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """First bytes of all units of a block of texts: runs of letters a-z, whatever their case, or single characters."""
    letter = _LETTER[data]
    first = (data & 0xC0) != 0x80
    first[1:] &= ~(letter[1:] & letter[:-1])
    first[bounds[:-1][bounds[:-1] < len(data)]] = True
    return np.flatnonzero(first)


def _draws(doc_id: int | None, seed: int) -> list[int]:
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def transform(docs: DataFrame, seed: int = 1, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Rearrange each whole text; cuts and forms follow from the seed and the id, so a repeated run gives the same.

    Returns the id, n (units), form (``plain``, ``psm`` or ``spm``), prefix_chars and middle_chars (null if plain)
    and output.  Texts that are missing, empty or hold a marker themselves stay plain.  Rows that repeat an id are
    cut alike where their texts are equal; rows without an id share their random numbers.
    """
    kind = docs.schema[id_column].dataType
    schema = T.StructType([
        T.StructField(id_column, kind), T.StructField("n", T.LongType()), T.StructField("form", T.StringType()),
        T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()), T.StructField("output", T.StringType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, end, data, bounds in blocks(batch.column(1)):
                rows = _cut_block(ids[first:end].to_pylist(), data, bounds, seed)
                yield pa.RecordBatch.from_arrays([ids[first:end], *(pa.array(x, t) for x, t in zip(rows, (
                    pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())))], names=schema.names)

    return docs.select(F.col(id_column), F.coalesce(F.col(text), F.lit("")).alias("text")).mapInArrow(cut, schema)


def _cut_block(ids: list, data: np.ndarray, bounds: np.ndarray, seed: int) -> tuple[list, ...]:
    starts = units(data, bounds)
    edges = np.searchsorted(starts, bounds)
    starts = np.append(starts, len(data))
    flat, rows = data.tobytes(), []
    for i, doc_id in enumerate(ids):
        low, high, n = int(bounds[i]), int(bounds[i + 1]), int(edges[i + 1] - edges[i])
        text = flat[low:high]
        one, two, kept, turned = _draws(doc_id, seed)
        if not text or kept % 100 >= REARRANGED or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
            rows.append((n, "plain", None, None, text.decode()))
            continue
        cuts = sorted((one % (n + 1), two % (n + 1)))
        a, b = (int(starts[edges[i] + x]) - low if x < n else high - low for x in cuts)
        form = "spm" if turned % 100 < SUFFIX_FIRST else "psm"
        rows.append((n, form, len(text[:a].decode()), len(text[a:b].decode()), rearrange(text, a, b, form).decode()))
    return tuple(map(list, zip(*rows)))


def restore(rearranged: DataFrame) -> DataFrame:
    """Replace ``output`` by the ``text`` it was made from; other columns stay."""
    schema = T.StructType([T.StructField("text", x.dataType) if x.name == "output" else x for x in rearranged.schema])
    output, form = rearranged.columns.index("output"), rearranged.columns.index("form")

    def undo(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, _ROWS) for whole in batches for i in range(0, whole.num_rows, _ROWS)):
            texts = [None if x is None else rebuild(x.encode(), kind).decode()
                     for x, kind in zip(batch.column(output).to_pylist(), batch.column(form).to_pylist())]
            columns = [pa.array(texts, batch.column(output).type) if i == output else x for i, x in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rearranged.mapInArrow(undo, schema)
