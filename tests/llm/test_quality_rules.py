"""Quality rules against a plain-Python count of the same measures."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from skyledger.llm import quality_rules
from skyledger.llm.quality_rules import RULES, Rule, broken, judge, measured


def plain_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {run for run, n in Counter(runs).items() if n > 1}
    covered = {i + k for i, run in enumerate(runs) if run in often for k in range(3)}
    stops = sum(x.lower() in quality_rules.STOP_WORDS for x in words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)),
            len(covered), stops)


def test_measures_equal_a_plain_count(spark):
    pick = random.Random(5)
    parts = ["the", "of", "a", "été", "naïve", "x", "###", "<b>", "$1", " ", "日本", "𝄞", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\x0b"]
    texts = ["".join(pick.choice(parts) + pick.choice(["", " ", " "]) for _ in range(pick.choice([0, 1, 3, 10, 80, 400]))) for _ in range(300)]
    texts += [None, "", " \n\t ", "a", "a a", "a a a", "a a a a", "x y z x y z", "\n".join(["same line"] * 5), "word " * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = measured(docs).select("doc_id", *(f"measures.{x}" for x in quality_rules.COUNTS)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == {i: plain_measures(x) for i, x in enumerate(texts)}


def test_verdicts_and_columns(spark):
    # Made-up texts: running text, and the same words shouted, strewn with symbols or repeated.
    pick = random.Random(2)
    good = " ".join("the " + "".join(pick.choices("abcdefgh", k=5)) + " of" for _ in range(40)) + "."
    texts = {"good": good, "shouted": good.upper(), "symbols": good.replace(" ", "### "), "again": "the same words " * 40,
             "short": "the end of it", "none": None, "no stop words": good.replace("the", "xq").replace("of", "zq")}
    docs = spark.createDataFrame([(k, v, 1) for k, v in texts.items()], "name string, text string, runs int")
    judged = judge(docs.union(docs.limit(1)))
    assert judged.columns == ["name", "text", "runs", "measures", "broken_rules"]
    assert {r["name"] for r in judged.filter(F.size("broken_rules") == 0).collect()} == {"good"}
    assert judged.count() == len(texts) + 1 and judge(docs.limit(0)).count() == 0
    strict = measured(docs).select(broken([Rule("n_words", most=3)], F.col("measures")).alias("x")).collect()
    assert [r.x for r in strict].count(["n_words"]) == len(texts) - 1
    assert "Python" not in judged._jdf.queryExecution().executedPlan().toString() and RULES


def test_rules_agree_with_marked_documents(spark, sf_small):
    from skyledger.llm import jobs

    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    rows = jobs.rule_verdicts(spark, sf_small).join(labels, "doc_id").filter("not base_failed").collect()
    assert rows and all(r.kept == bool(r.quality) for r in rows)
