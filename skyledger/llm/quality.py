"""Text quality: a softmax classifier over averaged subword embeddings.

Every word and every run of three characters owns, by its hash, a small learned vector; a text is the
average of the vectors it holds, so unseen words are judged by their parts.  A word that repeats the one
before it adds a vector of its own.  The vectors and the softmax layer are trained together by stochastic
gradient descent in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from skyledger.llm import textbytes
from skyledger.llm.labelled import pack, training_rows, unpack

SLOT_BITS = 18
GRAM_BYTES = 3
#: The slot of words that repeat their predecessor.
REPEATED = 0


def _features(block: textbytes.Block) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Slots of words, repeats and character runs, each kind in the order of the texts; and where each text's
    begin and end among them."""
    first, end, at = block.words()
    words = block.hashes(first, end)
    shift = np.uint64(64 - SLOT_BITS)
    again = np.flatnonzero(words[1:] == words[:-1]) + 1
    again = again[~np.isin(again, at)]
    starts = np.arange(max(0, len(block.data) - GRAM_BYTES + 1))
    grams = block.hashes(starts, starts + GRAM_BYTES) ^ np.uint64(1 << 63)
    ends = np.maximum(block.bounds[1:] - GRAM_BYTES + 1, block.bounds[:-1])
    return ([(words >> shift).astype(np.int32), np.full(len(again), REPEATED, np.int32), (grams >> shift).astype(np.int32)],
            [np.stack([at[:-1], at[1:]]), np.stack([np.searchsorted(again, at[:-1]), np.searchsorted(again, at[1:])]),
             np.stack([np.minimum(block.bounds[:-1], len(grams)), np.minimum(ends, len(grams))])])


def _training_features(batches):
    for batch in batches:
        slots, counts = [], []
        for first, end, data, bounds in textbytes.blocks(batch.column("text")):
            kinds, cuts = _features(textbytes.Block(data, bounds, fold_case=False))
            for row in range(end - first):
                own, times = np.unique(np.concatenate([k[c[0, row]:c[1, row]] for k, c in zip(kinds, cuts)]), return_counts=True)
                slots.append(pack(own))
                counts.append(times.astype(np.int32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("y"), pa.array(slots, pa.binary()), pa.array(counts, pa.binary())],
            names=["doc_id", "y", "slots", "counts"])


@dataclass(frozen=True)
class QualityModel:
    """For each slot, what its vector adds to the log odds of a good text; and the log odds of an empty one."""

    slots: np.ndarray
    intercept: float


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = 4_000, size: int = 8, epochs: int = 8,
          rate: float = 4.0) -> QualityModel:
    """Learn from at most ``limit`` labelled documents.  Without labels of both kinds every text scores alike."""
    rows = training_rows(docs, labels, label, limit, _training_features, "doc_id long, y int, slots binary, counts binary")
    if rows["y"].nunique() < 2:
        share = float(rows["y"].iloc[0]) if len(rows) else 1.0
        return QualityModel(np.zeros(1 << SLOT_BITS, np.float32), 4.0 if share else -4.0)
    chance = np.random.default_rng(17)
    vectors = chance.uniform(-1 / size, 1 / size, (1 << SLOT_BITS, size)).astype(np.float32)
    layer, bias = np.zeros((2, size), dtype=np.float32), np.zeros(2, dtype=np.float32)
    texts = [(unpack(s), np.frombuffer(c, np.int32).astype(np.float32))
             for s, c in zip(rows["slots"], rows["counts"])]
    truth, steps, done = rows["y"].to_numpy(), epochs * len(texts), 0
    for _ in range(epochs):
        for i in chance.permutation(len(texts)):
            slots, share = texts[i]
            now, done = rate * (1 - done / steps), done + 1
            share = share / max(1.0, share.sum())
            mean = share @ vectors[slots]
            odds = layer @ mean + bias
            off = np.exp(odds - odds.max())
            off /= off.sum()
            off[truth[i]] -= 1
            vectors[slots] -= np.outer(now * 10 * share, off @ layer)
            layer -= now * 0.1 * np.outer(off, mean)
            bias -= now * 0.01 * off
    return QualityModel(vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0]))


def score(docs: DataFrame, model: QualityModel, text_column: str = "text", into: str = "score") -> DataFrame:
    """Add to each document how likely its whole text is good, 0 to 1.  Null texts score as empty ones.

    The softmax layer is linear in the average, so each slot needs only its share of the log odds.
    """

    def run(batches):
        for batch in batches:
            odds = np.zeros(batch.num_rows)
            text_bytes = batch.column(batch.schema.get_field_index(text_column)).fill_null("")
            for first, end, data, bounds in textbytes.blocks(text_bytes):
                total, count = np.zeros(end - first), np.zeros(end - first)
                for slots, (a, b) in zip(*_features(textbytes.Block(data, bounds, fold_case=False))):
                    sums = np.concatenate(([0.0], np.cumsum(model.slots[slots], dtype=np.float64)))
                    total += sums[b] - sums[a]
                    count += b - a
                odds[first:end] = total / np.maximum(count, 1)
            scores = 1 / (1 + np.exp(-np.clip(odds + model.intercept, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, into])

    kept = docs.drop(into)
    return kept.mapInArrow(run, T.StructType([*kept.schema, T.StructField(into, T.DoubleType())]))
