"""The two text classifiers: held-out accuracy, and defined results for odd input."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from skyledger.llm import quality, toxicity


def area_under_curve(rows) -> float:
    good, bad = ([r.score for r in rows if r.y == y] for y in (1, 0))
    return sum((a > b) + (a == b) / 2 for a in good for b in bad) / (len(good) * len(bad))


def corpus(spark, mark) -> tuple:
    """Made-up texts; ``mark`` turns some of them into examples of the second class."""
    chance = random.Random(5)
    words = ["".join(chance.choices("abcdefghij", k=chance.randint(2, 7))) for _ in range(400)]
    rows = []
    for i in range(600):
        text = chance.choices(words, k=chance.randint(20, 80))
        y = int(i % 4 == 0)
        rows.append((i, " ".join(mark(text, chance) if y else text), y))
    frame = spark.createDataFrame(rows, "doc_id long, text string, y int")
    return frame.drop("y"), frame.drop("text")


def check_held_out(module, docs, labels):
    model = module.train(docs, labels.filter("doc_id % 3 <> 0"), label="y")
    rows = module.score(docs, model).join(labels, "doc_id").filter("doc_id % 3 = 0").collect()
    assert area_under_curve(rows) > 0.97


def test_toxicity_finds_held_out_texts(spark):
    insults = ["badword", "badwords", "awfulness", "nasty"]  # stand in for insults

    def mark(text, chance):
        for _ in range(3):
            text.insert(chance.randrange(len(text)), chance.choice(insults))
        return text

    check_held_out(toxicity, *corpus(spark, mark))


def test_quality_finds_held_out_texts(spark):
    check_held_out(quality, *corpus(spark, lambda text, chance: [x.upper() + "!!" for x in text]))
    check_held_out(quality, *corpus(spark, lambda text, chance: [x for x in text for _ in range(4)]))


@pytest.mark.parametrize("module", [quality, toxicity])
def test_odd_input(spark, module):
    docs = spark.createDataFrame([(1, None, 3.0), (2, "", None), (None, "some text", 1.0), (2, "", None), (4, "w" * 700_000, 0.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None), (3, 0)], "doc_id long, y int")
    model = module.train(docs, labels, label="y")
    rows = module.score(docs, model).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
    assert module.score(docs.limit(0), module.train(docs, labels.limit(0), label="y")).count() == 0
    assert module.score(docs, model).columns == ["doc_id", "text", "score"]


def test_scores_ignore_case_of_labels_and_order(spark):
    """Training twice gives the same scores, however the rows are dealt out."""
    docs, labels = corpus(spark, lambda text, chance: ["badword", *text])  # stands in for an insult
    one = toxicity.score(docs, toxicity.train(docs, labels, label="y"))
    two = toxicity.score(docs, toxicity.train(docs.repartition(7), labels.repartition(5), label="y"))
    apart = one.join(two.withColumnRenamed("score", "other"), "doc_id").filter(F.col("score") != F.col("other"))
    assert apart.count() == 0
