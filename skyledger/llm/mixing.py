"""Sample a corpus so that its tokens follow target shares by source, language and topic.

Iterative proportional fitting: documents are summed up in cells, one for each combination of the three, and
the cells' token weights are scaled to each set of target shares in turn until all of them hold.  No weight grows
beyond the tokens that its cell has: rare cells are kept whole, and the others make up the rest of the sample, whose
size is set for the whole corpus.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skyledger.llm.work import WorkTables

#: The share of all tokens that a sample keeps unless told otherwise.
KEEP = 0.85


def text_topic(text: Column) -> Column:
    """A coarse topic for corpora without topic labels: licences, tables, contact data or prose."""
    return (F.when(F.contains(text, F.lit("icensed under")), "licence").when(F.contains(text, F.lit(" | ")), "table")
            .when(F.contains(text, F.lit("@")), "contact").otherwise("prose"))


def token_weight(text: Column) -> Column:
    """About how many tokens a text has: its words, at least one."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1


def _level(rows: DataFrame, part: str, budget: float) -> float:
    """The factor at which the column ``part`` times it, but at most ``_natural`` in each row, adds up to ``budget``."""
    level = 0.0
    while True:
        whole = F.col("_natural") <= F.col(part) * level
        held, free = rows.agg(F.sum(F.when(whole, F.col("_natural")).otherwise(0.0)), F.sum(F.when(whole, 0.0).otherwise(F.col(part)))).first()
        higher = (budget - held) / free if free else level
        if higher <= level * (1 + 1e-9):
            return level
        level = higher


def mix(docs: DataFrame, targets: Mapping[str, Mapping[str, float] | float], tokens: str = "n_tokens",
        id_column: str = "doc_id", rounds: int = 10, seed: int = 17, keep: float | None = None) -> DataFrame:
    """Keep a sample of ``docs`` that follows ``targets`` and add each row's ``probability``.

    ``targets`` gives each column either the wanted share of every value or an exponent: with 0.7, values keep
    their natural share to the power of 0.7, which brings large ones down.  Shares are scaled to add up to one;
    values without a share go.  Null values form a group of their own, named by an empty string.

    The sample has the share ``keep`` of the tokens whose values have a share.  What is too rare for its share is
    kept whole, and the rest is shared out among the others, so no document is repeated and a rare value doesn't
    shrink the sample.  Without ``keep``, it is ``KEEP``, or less where wanted shares given by value need it to hold.
    The choice depends on id and seed alone: a lost task that runs again keeps the same rows.
    """
    columns = list(targets)
    group = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"_{c}") for c in columns]
    work = WorkTables(docs.sparkSession, "mixing")
    cells = work.save(docs.groupBy(*group).agg(F.sum(F.coalesce(F.col(tokens), F.lit(0)).cast("double")).alias("_natural"))
                      .filter("_natural > 0"), "cells")
    fitted = cells
    for c, wanted in targets.items():
        if isinstance(wanted, Mapping):
            shares = F.create_map(*(F.lit(x) for pair in wanted.items() for x in (str(pair[0]), float(pair[1]))))
            share = cells.select(f"_{c}").distinct().withColumn(f"_share_{c}", F.coalesce(shares[F.col(f"_{c}")], F.lit(0.0)))
        else:
            share = cells.groupBy(f"_{c}").agg(F.pow(F.sum("_natural"), F.lit(float(wanted))).alias(f"_share_{c}"))
        fitted = fitted.join(share.filter(F.col(f"_share_{c}") > 0), f"_{c}")
    fitted = work.save(fitted, "shares")
    values = {c: work.save(fitted.groupBy(f"_{c}").agg(F.sum("_natural").alias("_natural"), F.first(f"_share_{c}").alias("_share")), "values")
              for c in columns}
    budget = (fitted.agg(F.sum("_natural")).first()[0] or 0.0) * (KEEP if keep is None else keep)
    for c, wanted in targets.items():
        if keep is None and isinstance(wanted, Mapping):
            total, least = values[c].agg(F.sum("_share"), F.min(F.col("_natural") / F.col("_share"))).first()
            budget = min(budget, (total or 0.0) * (least or 0.0))
    for c in columns:
        target = F.least("_natural", F.col("_share") * _level(values[c], "_share", budget))
        fitted = fitted.join(values[c].select(f"_{c}", target.alias(f"_target_{c}")), f"_{c}")
    fitted = fitted.withColumn("_weight", F.col("_natural"))
    for _ in range(rounds):
        for c in columns:
            now = F.sum("_weight").over(Window.partitionBy(f"_{c}"))
            fitted = fitted.withColumn("_weight", F.least(F.col("_natural"), F.col("_weight") * F.col(f"_target_{c}") / now))
    fitted = work.save(fitted.select(*(f"_{c}" for c in columns), "_natural", "_weight"), "fitted")
    probability = F.least(F.lit(1.0), F.col("_weight") * _level(fitted, "_weight", budget) / F.col("_natural"))
    chance = F.pmod(F.xxhash64(F.col(id_column), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return (docs.select("*", *group).join(fitted.select(*(f"_{c}" for c in columns), probability.alias("_probability")), [f"_{c}" for c in columns])
            .withColumn("probability", F.col("_probability")).filter(chance < F.col("probability"))
            .select(*docs.columns, "probability"))
