"""Approximate nearest neighbours by inner product, from a forest of random-projection trees.

The trees are grown on a bounded sample; every vector is then filed in one leaf of each tree.  A query's
leaves in all trees wait in one queue, ordered by how far the query lies on their side of the worst split
above them, and the best ones are searched.  How many it takes is measured on the sample, by comparison with
an exact search.  Vectors in the searched leaves are ranked by their exact inner product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Vectors filed in one task's leaves, about, and queries that a task answers at most, about.
TASK_VECTORS = 25_000
#: Products of queries and vectors held at once.
PRODUCTS = 2_000_000


@dataclass(frozen=True)
class Forest:
    """Splits of complete binary trees, level by level: a direction and a threshold for every inner node."""

    directions: list[np.ndarray]
    thresholds: list[np.ndarray]
    trees: int
    visits: int

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered over the whole forest."""
        node = np.tile(np.arange(self.trees), (len(vectors), 1))
        for directions, thresholds in zip(self.directions, self.thresholds):
            side = np.stack([np.einsum("ij,ij->i", vectors, directions[node[:, t]]) for t in range(self.trees)], axis=1)
            node = 2 * node + (side > thresholds[node])
        return node

    def queue(self, queries: np.ndarray) -> np.ndarray:
        """Each query's leaves of all trees, the most promising first."""
        margin = np.full((len(queries), self.trees), np.inf)
        for directions, thresholds in zip(self.directions, self.thresholds):
            off = queries @ directions.T - thresholds
            margin = np.minimum(margin[:, :, None], np.stack([-off, off], axis=2)).reshape(len(queries), -1)
        return np.argsort(-margin, axis=1, kind="stable")


def grow(sample: np.ndarray, trees: int, leaf_rows: int, k: int, recall: float, seed: int = 17) -> Forest:
    """Grow the forest on stretched vectors, then find how many leaves a query must visit to find ``recall`` of its neighbours."""
    chance = np.random.default_rng(seed)
    depth = max(0, int(np.log2(max(1, len(sample) / leaf_rows))))
    node = np.tile(np.arange(trees)[:, None], (1, len(sample)))
    directions, thresholds = [], []
    for level in range(depth):
        wide = chance.normal(size=(trees << level, sample.shape[1]))
        wide /= np.linalg.norm(wide, axis=1, keepdims=True)
        middle = np.zeros(len(wide))
        for t in range(trees):
            side = np.einsum("ij,ij->i", sample, wide[node[t]])
            order = np.lexsort((side, node[t]))
            cuts = np.searchsorted(node[t][order], np.arange(t << level, (t + 1) << level, dtype=np.int64))
            ends = np.append(cuts[1:], len(order))
            middle[t << level:(t + 1) << level] = side[order[np.minimum((cuts + ends) // 2, len(order) - 1)]]
            node[t] = 2 * node[t] + (side > middle[node[t]])
        directions.append(wide)
        thresholds.append(middle)
    forest = Forest(directions, thresholds, trees, trees << depth)
    # All but the last component of a stretched vector are the vector itself.
    probes = _as_queries(sample[:300, :-1], float(sample[0] @ sample[0]))
    true = np.argsort(-(probes @ sample.T), axis=1)[:, :k + 1]
    place = np.argsort(forest.queue(probes), axis=1)
    filed = forest.leaves(sample)[true]
    found = np.take_along_axis(place[:, None, :], filed, axis=2).min(axis=2)
    visits = int(np.quantile(found, recall)) + 1 if found.size else 1
    return Forest(directions, thresholds, trees, min(trees << depth, visits))


def _usable(vector: Column, size: int) -> Column:
    return ((F.size(vector) == size) & F.exists(vector, lambda x: x != 0)
            & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))


def nearest(vectors: DataFrame, queries: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding",
            trees: int = 8, leaf_rows: int = 150, sample_rows: int = 20_000, recall: float = 0.96) -> DataFrame:
    """The ``k`` nearest other vectors of every row for which ``queries`` holds.

    Nearness is the largest inner product; ties go to the smaller id.  Null and zero vectors, vectors with a null
    or non-finite component, rows without an id and vectors of another length than most take no part.  Rows that
    repeat an id count once.  Returns query_id, rank (from 1), the neighbour's id and score.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"),
                          F.coalesce(queries, F.lit(False)).alias("asks"))
    empty = spark.createDataFrame([], f"query_id long, rank int, {id_column} long, score double")
    size = (rows.filter("v is not null and size(v) > 0").groupBy(F.size("v").alias("size")).count()
            .orderBy(F.desc("count"), "size").first())
    if size is None:
        return empty
    rows = rows.filter(F.col("id").isNotNull() & F.col("v").isNotNull() & _usable(F.col("v"), size["size"]))
    # The largest inner product is the smallest angle once all vectors are stretched to one length by a further
    # component, which queries hold as zero.
    length = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    n_rows, n_queries, longest = rows.agg(F.count("*"), F.count_if("asks"), F.max(length)).first()
    if not n_rows:
        return empty
    # Of equal vectors, only the first k + 1 ids can ever be among the nearest, so more copies stay behind.
    copies = Window.partitionBy("v").orderBy("id")
    places = rows.select("id", "v").distinct()
    for spread in (Window.partitionBy("v", F.pmod(F.xxhash64("id"), F.lit(16))).orderBy("id"), copies):
        places = places.withColumn("copy", F.row_number().over(spread)).filter(F.col("copy") <= k + 1).drop("copy")
    sample = rows.select("id", "v").orderBy(F.xxhash64("id"), "id").limit(sample_rows).toPandas()["v"]
    forest = grow(_stretched(np.stack(sample), longest), trees, leaf_rows, k, recall)
    # A task holds neighbouring leaves of one tree, so each vector once.  Leaves too large for a task are cut into
    # parts, which every query for them visits; many queries are dealt out in blocks, each with all parts.
    width = 1 << len(forest.directions)
    per_tree = -(-n_rows // TASK_VECTORS)
    parts, blocks = -(-per_tree // width), max(1, -(-n_queries // TASK_VECTORS))
    cuts = min(per_tree, width)

    def task_of(leaves: np.ndarray) -> np.ndarray:
        return leaves // width * cuts + leaves % width * cuts // width

    def file(batches):
        for pdf in batches:
            if len(pdf):
                leaves = forest.leaves(_stretched(np.stack(pdf["v"]), longest)).ravel()
                row = np.repeat(np.arange(len(pdf)), forest.trees)
                yield pd.DataFrame({"task": task_of(leaves), "id": pdf["id"].to_numpy()[row], "v": pdf["v"].to_numpy()[row],
                                    "leaf": leaves})

    def ask(batches):
        for pdf in batches:
            for start in range(0, len(pdf), 500):
                part = pdf.iloc[start:start + 500]
                wanted = np.sort(forest.queue(_as_queries(np.stack(part["v"]), longest))[:, :forest.visits], axis=1)
                # Sorted leaves of a query lie in ascending tasks.
                row, leaf = np.repeat(np.arange(len(part)), wanted.shape[1]), wanted.ravel()
                task = task_of(leaf)
                heads = np.flatnonzero(np.concatenate(([True], (task[1:] != task[:-1]) | (row[1:] != row[:-1]))))
                yield pd.DataFrame({"task": task[heads], "id": part["id"].to_numpy()[row[heads]],
                                    "v": part["v"].to_numpy()[row[heads]], "leaves": np.split(leaf, heads[1:])})

    def search(asked: pd.DataFrame, filed: pd.DataFrame) -> pd.DataFrame:
        return _search(asked, filed, k + 1)

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def one_of(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    # Equal queries are searched once; each leaves itself out afterwards.
    asking = rows.filter("asks").groupBy("v").agg(F.min("id").alias("id"))
    shape = "task long, id long, v array<double>"
    asked = asking.select("id", "v").mapInPandas(ask, f"{shape}, leaves array<long>")
    filed = places.mapInPandas(file, f"{shape}, leaf long")
    found = (asked.withColumn("block", one_of(blocks)).withColumn("part", every(parts)).groupBy("task", "part", "block")
             .cogroup(filed.withColumn("part", one_of(parts)).withColumn("block", every(blocks)).groupBy("task", "part", "block"))
             .applyInPandas(search, "first long, id long, score double"))
    best = Window.partitionBy("first").orderBy(F.desc("score"), "id")
    found = found.distinct().withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1)
    answers = found.groupBy("first").agg(F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("found"))
    same = rows.filter("asks").select("id", "v").distinct().join(asking.withColumnRenamed("id", "first"), "v")
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, k)
    return (same.select(F.col("id").alias("query_id"), "first").join(answers, "first")
            .select("query_id", F.posexplode(others).alias("at", "x"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("x.id").alias(id_column), F.col("x.score").alias("score")))


def _stretched(vectors: np.ndarray, longest: float) -> np.ndarray:
    rest = np.maximum(0, longest - np.einsum("ij,ij->i", vectors, vectors))
    return np.hstack([vectors, np.sqrt(rest)[:, None]])


def _as_queries(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Queries at the length of the filed vectors, which changes no ranking, with zero as the further component."""
    return np.pad(vectors * np.sqrt(longest / np.einsum("ij,ij->i", vectors, vectors))[:, None], ((0, 0), (0, 1)))


def _search(asked: pd.DataFrame, filed: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best of one task's leaves for each query that visits them."""
    if asked.empty or filed.empty:
        return pd.DataFrame({"first": [], "id": [], "score": []}, dtype=np.int64).astype({"score": float})
    filed = filed.sort_values("leaf", kind="stable")
    ids, vectors, leaf = filed["id"].to_numpy(), np.stack(filed["v"]), filed["leaf"].to_numpy()
    names, queries = asked["id"].to_numpy(), np.stack(asked["v"])
    wanted = np.concatenate(asked["leaves"].to_numpy())
    asker = np.repeat(np.arange(len(asked)), asked["leaves"].str.len())
    order = np.argsort(wanted, kind="stable")
    wanted, asker = wanted[order], asker[order]
    # The k best products of each query so far; what falls clearly below the last of them is out.
    best = np.full((len(asked), k), -np.inf)
    kept, held = [], 0

    def ranked() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k best kept rows of each query, ties to the smaller id."""
        query, row, rough = (np.concatenate(x) for x in zip(*kept))
        near = rough >= _nearly(best.min(axis=1))[query]
        query, row = query[near], row[near]
        # Summed in one fixed order, so that equal vectors score exactly alike wherever they are found.
        score = np.zeros(len(query))
        for a, b in zip(queries.T, vectors.T):
            score += a[query] * b[row]
        order = np.lexsort((ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        first = np.arange(len(query)) - np.searchsorted(query, query) < k
        return query[first], row[first], score[first]

    for own in np.unique(leaf):
        first, end = np.searchsorted(leaf, (own, own + 1))
        visitors = asker[slice(*np.searchsorted(wanted, (own, own + 1)))]
        step = max(1, PRODUCTS // (end - first))
        for start in range(0, len(visitors), step):
            who = visitors[start:start + step]
            rough = queries[who] @ vectors[first:end].T
            best[who] = np.partition(np.hstack([best[who], rough]), -k, axis=1)[:, -k:]
            query, row = np.nonzero(rough >= _nearly(best[who].min(axis=1))[:, None])
            kept.append((who[query], first + row, rough[query, row]))
            held += len(query)
            if held > 2 * PRODUCTS:
                kept, held = [ranked()], 0
    if not kept:
        return _search(asked.iloc[:0], filed, k)
    query, row, score = ranked()
    return pd.DataFrame({"first": names[query], "id": ids[row], "score": score})


def _nearly(score: np.ndarray) -> np.ndarray:
    """Slightly less than a score, by more than the order of summing can change it."""
    return np.where(np.isfinite(score), score - 1e-9 * (1 + np.abs(score)), -np.inf)
