"""Toxicity: logistic regression over hashed word n-grams and skip-grams, trained by FTRL-proximal.

A text has as features its words, their beginnings (insults take endings), pairs of neighbouring words and
pairs with one word between them, each hashed to a slot.  FTRL gives every slot a learning rate of its own,
and its L1 term leaves the slots of harmless words at exactly zero, so the weights that travel to the
executors are few.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm import textbytes
from skyledger.llm.labelled import pack, training_rows, unpack

SLOT_BITS = 20
#: Bytes of a word's beginning that count as a feature of their own.
STEMS = (5, 7)


def _features(block: textbytes.Block) -> list[tuple[np.ndarray, np.ndarray]]:
    """Slots and the text each belongs to, for every kind of feature."""
    first, end, at = block.words()
    words = block.hashes(first, end)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    kinds = [(words, text)]
    for size in STEMS:
        long = end - first > size
        kinds.append((block.hashes(first[long], first[long] + size) ^ np.uint64(size), text[long]))
    for gap in (1, 2):
        pairs = textbytes.runs(words, 2, gap) ^ np.uint64(gap << 8)
        within = text[:len(pairs)] == text[gap:gap + len(pairs)]
        kinds.append((pairs[within], text[:len(pairs)][within]))
    return [((h >> np.uint64(64 - SLOT_BITS)).astype(np.int32), t) for h, t in kinds]


def _training_features(batches):
    for batch in batches:
        slots = []
        for first, end, data, bounds in textbytes.blocks(batch.column("text")):
            kinds = _features(textbytes.Block(data, bounds))
            slot, text = np.concatenate([s for s, _ in kinds]), np.concatenate([t for _, t in kinds])
            order = np.argsort(text, kind="stable")
            cuts = np.searchsorted(text[order], np.arange(end - first + 1))
            slots += [pack(np.unique(slot[order][a:b])) for a, b in zip(cuts[:-1], cuts[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("y"), pa.array(slots, pa.binary())],
                                         names=["doc_id", "y", "slots"])


@dataclass(frozen=True)
class ToxicityModel:
    """The slots with a weight, their weights, and the intercept."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", limit: int = 8_000, **settings) -> ToxicityModel:
    """Learn from at most ``limit`` labelled documents; ``settings`` are those of ``fit``.  Without labels of both
    kinds every text scores alike."""
    rows = training_rows(docs, labels, label, limit, _training_features, "doc_id long, y int, slots binary")
    if rows["y"].nunique() < 2:
        share = float(rows["y"].iloc[0]) if len(rows) else 0.0
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0, np.float32), 4.0 if share else -4.0)
    return fit(list(rows["slots"]), rows["y"].to_numpy(float), **settings)


def fit(packed: list[bytes], truth: np.ndarray, epochs: int = 4, least_texts: int = 3, alpha: float = 1.0,
        beta: float = 1.0, l1: float = 4.0, l2: float = 0.1) -> ToxicityModel:
    """FTRL-proximal over texts given as their packed distinct slots.  Slots in fewer than ``least_texts`` texts stay out: they
    would explain single texts instead of what toxic texts have in common.

    The default rate, L1 term and epochs had the lowest loss on a fifth of the training rows when fitted to the others."""
    holders = np.zeros(1 << SLOT_BITS, dtype=np.int32)
    for x in packed:
        holders[unpack(x)] += 1
    texts = [slots[holders[slots] >= least_texts] for slots in map(unpack, packed)]
    z, n = np.zeros(1 << SLOT_BITS), np.zeros(1 << SLOT_BITS)
    share = truth.mean()
    intercept, seen = float(np.log(share / (1 - share))), 0.0

    def weight(slots: np.ndarray) -> np.ndarray:
        own = z[slots]
        return -np.sign(own) * np.maximum(np.abs(own) - l1, 0) / ((beta + np.sqrt(n[slots])) / alpha + l2)

    order = np.random.default_rng(17)
    for _ in range(epochs):
        for i in order.permutation(len(texts)):
            slots = texts[i]
            w = weight(slots)
            off = 1 / (1 + np.exp(-np.clip(w.sum() + intercept, -30, 30))) - truth[i]
            square = n[slots]
            z[slots] += off - (np.sqrt(square + off * off) - np.sqrt(square)) / alpha * w
            n[slots] = square + off * off
            seen += off * off
            intercept -= alpha * off / (beta + np.sqrt(seen))
    w = weight(np.arange(1 << SLOT_BITS))
    slots = np.flatnonzero(w)
    return ToxicityModel(slots.astype(np.int32), w[slots].astype(np.float32), intercept)


def score(docs: DataFrame, model: ToxicityModel, text_column: str = "text", into: str = "score") -> DataFrame:
    """Add to each document how likely its whole text is toxic, 0 to 1.  Null texts score as empty ones."""

    def run(batches):
        table = np.zeros(1 << SLOT_BITS, dtype=np.float32)
        table[model.slots] = model.weights
        for batch in batches:
            sums = np.zeros(batch.num_rows)
            text_bytes = batch.column(batch.schema.get_field_index(text_column)).fill_null("")
            for first, end, data, bounds in textbytes.blocks(text_bytes):
                hits = []
                for slot, text in _features(textbytes.Block(data, bounds)):
                    hit = table[slot] != 0
                    hits.append(text[hit].astype(np.int64) << SLOT_BITS | slot[hit])
                # A feature counts once a text.
                hits = np.unique(np.concatenate(hits))
                sums[first:end] += np.bincount(hits >> SLOT_BITS, table[hits & ((1 << SLOT_BITS) - 1)], end - first)
            scores = 1 / (1 + np.exp(-np.clip(sums + model.intercept, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, into])

    kept = docs.drop(into)
    return kept.mapInArrow(run, T.StructType([*kept.schema, T.StructField(into, T.DoubleType())]))


def held_out(id_column: str, folds: int, fold: int):
    """Whether a row's id falls into the fold that training leaves out."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold
