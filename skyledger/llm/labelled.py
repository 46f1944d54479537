"""Training rows for the text classifiers: a bounded sample of labelled documents, turned into features by Spark."""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pack(slots: np.ndarray) -> bytes:
    """Ascending slots in a fraction of their size, for the way to the driver."""
    return zlib.compress(np.diff(slots, prepend=0).astype(np.int32).tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zlib.decompress(packed), dtype=np.int32), dtype=np.int32)


def training_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int, features: Callable, schema: str) -> pd.DataFrame:
    """Up to ``limit`` labelled documents as features, chosen by a hash of the id.

    Labels without an id or a value don't count; of several labels for one id the highest does.  ``features``
    maps Arrow batches of ``text`` and ``y`` to ``schema``.  Only ids and features of these rows leave the
    executors.
    """
    chosen = (labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("y"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "y").mapInArrow(features, schema)
    # In a fixed order, so that training gives the same model each time.
    return rows.toPandas().sort_values("doc_id", ignore_index=True)
