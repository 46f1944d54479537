"""Connected components of a large graph, found by Spark without gathering the graph anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.work import WorkTables


def join_by_key(rows: DataFrame, keyed: DataFrame, key: str, held: str, total: int) -> DataFrame:
    """Join ``rows`` with ``keyed``, which has one row for each key and says in ``held`` how many rows have it.

    Keys of more than a thousandth of all ``total`` rows are fewer than a thousand.  They are broadcast, so no task
    gathers their rows; only the others are shuffled by key.
    """
    frequent = F.col(held) > total / 1000
    few = keyed.filter(frequent)
    others = rows.join(F.broadcast(few.select(key)), key, "left_anti").join(keyed.filter(~frequent), key)
    return rows.join(F.broadcast(few), key).unionByName(others)


def connected(edges: DataFrame, work: WorkTables) -> DataFrame:
    """Label each node of ``edges`` (a, b) with the smallest node it can reach: node, root.

    Alternates two steps until nothing changes.  The large step links every larger neighbour of a node to
    the smallest neighbour; the small step does so with the smaller neighbours.  Both keep the components,
    and the edges end as stars around the roots after a logarithmic number of steps.  Minimums are combined
    before they are shuffled, and a node with very many edges is only ever joined, never gathered.
    """
    edges = work.save(_tidy(edges), "edges")
    size, state = edges.count(), None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"), F.count("*").alias("n"))
        large = join_by_key(both.filter("v > u"), lowest, "u", "n", 2 * size).select(F.col("v").alias("a"), F.col("m").alias("b"))
        large = _tidy(large)
        # Every edge now runs from its larger end a to its smaller end b.
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        after = work.save(_tidy(small.union(lowest.select("a", "m"))), "edges")
        work.drop(edges)
        edges = after
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        size, state = now[0], now


def _tidy(edges: DataFrame) -> DataFrame:
    return (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .filter("a > b").distinct())
