"""Count tokens by section of a text, with each text encoded once and as a whole.

Encoding sections one by one would give other tokens at their borders.  Here the tokens of the whole text
keep their character spans, and an interval join gives each token to a section.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import textbytes
from skyledger.llm.bpe import BLOCK_BYTES, Vocabulary, encoder

#: To which section a token goes that crosses a border: the one where it begins, the one where it ends, or the
#: one that holds most of it (of equal shares, the earlier).
RULES = ("first", "last", "most")


def count_by_section(docs: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id", text_column: str = "text",
                     rule: str = "first") -> DataFrame:
    """Tokens of every section of every text.  Sections are lines; a line's break belongs to it.

    Returns the id, ``section`` (from 0), ``first_char`` and ``n_chars`` (code points), and ``n_tokens``.  The
    counts of a text add up to the tokens of the whole text.  A null or empty text has one section without
    tokens; repeated rows give repeated results.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def run(batches):
        own = encoder(vocabulary)
        lengths = np.array([len(x) for x in vocabulary.tokens], dtype=np.int64)
        for batch in batches:
            for first, end, data, bounds in textbytes.blocks(batch.column("text"), BLOCK_BYTES):
                ids, offsets = own.encode(data, bounds)
                # Sections as (text, first byte), in order; a text's own start always opens one.
                breaks = np.flatnonzero(data == 0x0A) + 1
                breaks = breaks[~np.isin(breaks, bounds)]
                text = np.concatenate((np.arange(end - first), np.searchsorted(bounds, breaks, side="right") - 1))
                opens = np.concatenate((bounds[:-1], breaks))
                order = np.lexsort((opens, text))
                text, opens = text[order], opens[order]
                closes = np.append(opens[1:], len(data))
                # Tokens lie end to end, so their lengths give their spans.
                stops = np.cumsum(lengths[ids])
                starts = stops - lengths[ids]
                section = np.searchsorted(opens, starts, side="right") - 1
                if rule != "first":
                    final = np.searchsorted(opens, stops - 1, side="right") - 1
                    if rule == "most":
                        for i in np.flatnonzero(final > section):
                            inside = range(section[i], final[i] + 1)
                            final[i] = max(inside, key=lambda k: (min(stops[i], closes[k]) - max(starts[i], opens[k]), -k))
                    section = final
                points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                heads = np.searchsorted(text, np.arange(end - first))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, end - first).take(pa.array(text)),
                     pa.array((np.arange(len(text)) - heads[text]).astype(np.int32)),
                     pa.array(points[opens] - points[bounds[text]]), pa.array(points[closes] - points[opens]),
                     pa.array(np.bincount(section, minlength=len(text)))],
                    names=["id", "section", "first_char", "n_chars", "n_tokens"])

    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, section int, first_char long, n_chars long, n_tokens long") \
        .withColumnRenamed("id", id_column)
