"""The n-gram join against a brute-force version, also with blocks so small that clusters span several."""

from __future__ import annotations

import random
import re

import pytest

from skyledger.llm import ngram_join


def expected(rows: list[tuple[int | None, str | None]], words: int = 5, percent: int = 80) -> dict:
    sets = []
    for _, text in rows:
        folded = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        found = re.findall(r"[^\x20\x09-\x0D]+", folded)
        grams = {tuple(found[i:i + words]) for i in range(len(found) - words + 1)}
        sets.append(grams or ({tuple(found)} if found else set()))
    group = list(range(len(rows)))

    def top(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group[top(i)] = top(j)
    lowest: dict[int, int] = {}
    for i, (key, _) in enumerate(rows):
        lowest[top(i)] = min(lowest.get(top(i), key), key)
    return {key: (len(sets[i]), lowest[top(i)]) for i, (key, _) in enumerate(rows)}


def result(spark, rows) -> dict:
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(frame).collect()}


def corpus(seed: int) -> list[tuple[int, str]]:
    """Groups of near copies with different numbers of edits, a passage that many share, and single texts."""
    chance = random.Random(seed)
    word = lambda: "".join(chance.choices("abcdefgh", k=5))
    passage, rows = [word() for _ in range(60)], []
    for _ in range(6):
        source = [word() for _ in range(chance.randint(30, 120))]
        for _ in range(chance.randint(2, 40)):
            copy = list(source)
            for _ in range(chance.randint(0, 4)):
                copy[chance.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    rows += [" ".join(passage + [word() for _ in range(chance.randint(0, 25))]) for _ in range(40)]
    rows += [" ".join(word() for _ in range(chance.randint(1, 50))) for _ in range(30)]
    chance.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("rows_per_block", [1000, 12])
def test_groups_match_brute_force(spark, monkeypatch, rows_per_block):
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", rows_per_block)
    monkeypatch.setattr(ngram_join, "PIVOTS", 3)
    rows = corpus(rows_per_block)
    assert result(spark, rows) == expected(rows)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "One"), (6, "one two three four"),
            (7, "ONE two\nthree  four"), (8, "one two three four five"), (9, "É one"), (10, "é one"),
            (11, "word " * 3000), (12, "word word word word word")]
    got = result(spark, rows)
    assert got == expected(rows)
    assert got[5] == (1, 4) and got[7] == (1, 6) and got[12] == (1, 11)


def test_repeated_rows_and_empty_table(spark):
    same = [(7, "a b c d e f"), (7, "a b c d e f"), (None, "x y z")]
    frame = spark.createDataFrame(same, "doc_id long, text string")
    got = sorted(map(tuple, ngram_join.similar_groups(frame).collect()), key=str)
    assert got == [(7, 2, 7), (7, 2, 7), (None, 1, None)]
    assert ngram_join.similar_groups(frame.limit(0)).collect() == []


def test_common_ngrams_are_counted_over_many_tasks(spark, monkeypatch):
    """Counters added up in several steps find the same common n-grams as in one."""
    texts = [f"these five words are shared by text {i} {i * 7}" for i in range(600)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(9)
    described = frame.selectExpr("doc_id as id", "text").mapInArrow(
        ngram_join._describe(5), "id long, n long, class long, part int, counts binary")
    counters = described.filter("part is not null").select("part", "n", "counts")
    once = ngram_join._common_spots(counters, 256)
    monkeypatch.setattr(ngram_join, "ADDED", 2)
    steps = ngram_join._common_spots(counters, 256)
    assert len(once) == 3 and set(once["total"]) == {600}  # seven words in common
    assert once.to_numpy().tolist() == steps.to_numpy().tolist()
