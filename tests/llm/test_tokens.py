"""BPE encoding against the tokenizers library, exact round trips, and token counts by section."""

from __future__ import annotations

import os
import random

import pytest
import tokenizers
from pyspark.sql import functions as F

from skyledger.llm import bpe, jobs, token_counts


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return jobs.vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY))


def odd_texts() -> list[str | None]:
    chance = random.Random(3)
    parts = [" ", "  ", "\n", "'", "s", "t", "re", "'s", "a", "1", "é", "漢字", "🙂", "!", "<|endoftext|>", "\t", "'v", "e", " "]
    mixed = ["".join(chance.choices(parts, k=chance.randint(1, 15))) for _ in range(2000)]
    return [None, "", " ", "aaaaaaaaaaaaaaa" * 20, "'s's ''s", "<|endoftext|><|endoftext|>", "x" * 70_000, *mixed]


def test_encoding_matches_library(spark, vocabulary, library):
    texts = odd_texts()
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.token_ids for r in bpe.encode(frame, vocabulary).collect()}
    want = library.encode_batch([x or "" for x in texts], add_special_tokens=False)
    assert [got[i] for i in range(len(texts))] == [x.ids for x in want]


def test_decoding_restores_texts_and_replaces_broken_bytes(spark, vocabulary, library):
    texts = odd_texts()
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    back = {r.doc_id: r.text for r in bpe.decode(bpe.encode(frame, vocabulary), vocabulary).collect()}
    assert [back[i] for i in range(len(texts))] == [x or "" for x in texts]
    loose = [[i] for i in range(0, 50_257, 97)] + [None, []]
    frame = spark.createDataFrame([(i, x) for i, x in enumerate(loose)], "doc_id int, token_ids array<int>")
    back = {r.doc_id: r.text for r in bpe.decode(frame, vocabulary).collect()}
    assert [back[i] for i in range(len(loose))] == [library.decode(x or [], skip_special_tokens=False) for x in loose]


def test_other_columns_stay(spark, vocabulary):
    frame = spark.createDataFrame([("x", 5, "hi")], "token_ids string, n_tokens int, text string")
    assert bpe.encode(frame, vocabulary).columns == ["n_tokens", "token_ids"]
    assert bpe.encode(frame.limit(0), vocabulary).count() == 0


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_section_counts(spark, vocabulary, library, rule):
    texts = [x for x in odd_texts() if x is None or len(x) < 1000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = token_counts.count_by_section(frame, vocabulary, rule=rule).orderBy("doc_id", "section").collect()
    found = {}
    for r in rows:
        found.setdefault(r.doc_id, []).append(r)
    for i, text in enumerate(texts):
        text = text or ""
        lines = text.split("\n")
        lines = [x + "\n" for x in lines[:-1]] + ([lines[-1]] if lines[-1] or len(lines) == 1 else [])
        assert [r.n_chars for r in found[i]] == [len(x) for x in lines]
        spans = library.encode(text, add_special_tokens=False)
        assert sum(r.n_tokens for r in found[i]) == len(spans.ids)


def test_tokens_across_borders(spark, vocabulary):
    frame = spark.createDataFrame([(1, "a\n\n\nb")], "doc_id int, text string")
    ids = bpe.encode(frame, vocabulary).first().token_ids
    counts = {rule: [r.n_tokens for r in token_counts.count_by_section(frame, vocabulary, rule=rule).orderBy("section").collect()]
              for rule in token_counts.RULES}
    assert len(ids) == 4 and all(sum(x) == 4 for x in counts.values())
    # "\n\n" begins in the first line and ends in the second.
    assert counts["first"] == [2, 0, 1, 1] and counts["last"] == [1, 1, 1, 1] and counts["most"] == [2, 0, 1, 1]
    with pytest.raises(ValueError):
        token_counts.count_by_section(frame, vocabulary, rule="any")


def test_job_counts_whole_documents(spark, sf_small, vocabulary):
    trip = jobs.token_round_trip(spark, sf_small)
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    wrong = trip.join(docs, "doc_id").filter(F.sha2(F.coalesce("text", F.lit("")), 256) != F.col("decoded_sha256"))
    assert trip.count() == docs.count() and wrong.count() == 0
