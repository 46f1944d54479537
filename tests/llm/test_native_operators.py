"""Fingerprints, personal data, chat formatting and mixing, each on small rows made for the case."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from skyledger.llm import chat, fingerprints, mixing, pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(x) <= 255 for x in found.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and sum(
            sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text: str) -> str:
    spans = sorted((m.start(), i, m.end(), kind) for i, (kind, p) in enumerate(PATTERNS.items())
                   for m in re.finditer(p, text) if is_valid(kind, m.group()))
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in spans)


# Addresses and numbers made up for the test.
PERSONAL = [
    "a@b.c_d@e.f x", "001.002.3.4 1.2.3.4.5.6.7.8 999.1.1.1", "x4111111111111111 4111-1111-1111-1111", "+1 (234) 555-1234 +12",
    "é🙂 a@b.co", "1" * 30, "9" * 5000 + " " + "a" * 50_000, None, "", "@@a@b@c.d.e..f", "+1 4111111111111111", "000000255.1.1.1",
]


def test_regular_forms_match_plain_search(spark):
    frame = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    got = {r.doc_id: r.found for r in pii.find(frame).select("doc_id", pii.listed(F.col("base")).alias("found")).collect()}
    assert got == {i: plain_spans(x or "") for i, x in enumerate(PERSONAL)}


def test_patterns_find_irregular_identifiers(spark):
    """Card numbers that fail their check digit are found after a word that introduces cards, and only there."""
    valid = ["4111111111111111", "5500000000000004", "340000000000009", "30000000000004", "6011000000000004", "3530111333300000",
             "4012888888881881", "5105105105105100"]  # published test numbers
    rows = [(i, f"paid with card {x} today") for i, x in enumerate(valid)]
    rows += [(100, "paid with card 4111111111111112 today"), (101, "order 4111111111111113 shipped"), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in pii.find(frame).select("doc_id", pii.listed(F.col("spans")).alias("spans"), pii.redact(
        F.col("text"), F.col("spans")).alias("clean")).collect()}
    assert found[100].spans == "card:15:31" and found[100].clean == "paid with card [card] today"
    assert found[101].spans == "" and found[101].clean == rows[9][1]
    assert found[None].clean is None and len(found) == len(rows)
    assert pii.find(frame.limit(0)).count() == 0


def test_patterns_find_identifiers_as_people_write_them(spark):
    """Punctuation around an identifier and spaces or brackets within it don't hide it."""
    # Numbers and addresses made up for the test, after published test card numbers.
    valid = ["4111111111111111", "5500000000000004", "340000000000009", "30000000000004", "6011000000000004", "3530111333300000"]
    rows = [x for i, card in enumerate(valid) for x in (f"by card {card} today", f"my phone +1 555 123 45{i}0 now", f"to mail a{i}@example.com now")]
    forms = {
        "card 4111111111111112, then": "card [card], then", "by card 4111111111111112.": "by card [card].",
        "card 4111 1111 1111 1112 today": "card [card] today", "card: (4111-1111-1111-1112)": "card: ([card])",
        "phone (555) 123-4567 now": "phone [phone] now", "phone 555.123.4567.": "phone [phone].", "phone 555-1234 12 times": "phone [phone] 12 times",
        "mail <someone@localhost>, please": "mail <[email]>, please",
        "order 4111 1111 1111 1112, shipped": "order 4111 1111 1111 1112, shipped", "order (555) 123-4567.": "order (555) 123-4567.",
    }
    frame = spark.createDataFrame(list(enumerate([*rows, *forms])), "doc_id long, text string")
    clean = {r.text: r.clean for r in pii.find(frame).select("text", pii.redact(F.col("text"), F.col("spans")).alias("clean")).collect()}
    assert {x: clean[x] for x in forms} == forms


def test_fingerprints_tell_texts_apart_and_locate_edits(spark):
    lines = [f"paragraph {i} says something of its own" for i in range(40)]
    changed = [*lines]
    changed[21] = "an edited paragraph"
    texts = {"same": "\n".join(lines), "edited": "\n".join(changed), "none": None, "empty": "", "split": "a\nb", "joined": "ab"}
    frame = fingerprints.with_fingerprint(spark.createDataFrame(list(texts.items()), "name string, text string"))
    prints = {r.name: r.fingerprint for r in frame.collect()}
    assert prints["none"] == prints["empty"] and len(set(prints.values())) == 5
    pair = spark.createDataFrame([(prints["same"], prints["edited"]), (prints["same"], prints["same"]), (prints["same"], prints["joined"])],
                                 "a string, b string")
    got = pair.select(fingerprints.likeness(F.col("a"), F.col("b")), fingerprints.edited_paragraphs(F.col("a"), F.col("b"))).collect()
    assert 0.9 < got[0][0] < 1 and got[0][1] == [21]
    assert tuple(got[1]) == (1.0, [])
    assert got[2][0] == 0


def test_likeness_survives_inserted_words(spark):
    """A word more at the start of a long line leaves the rest of its leaves as they are."""
    line = " ".join(f"{'abcdefgh'[i % 8] * (1 + i * i % 7)}{i}" for i in range(300))
    frame = spark.createDataFrame([(line, f"inserted {line}"), (line, line.replace(" ", "  ", 1)), (line, line[::-1])], "a string, b string")
    prints = fingerprints.with_fingerprint(fingerprints.with_fingerprint(frame, "a", "one"), "b", "two")
    got = [r[0] for r in prints.select(fingerprints.likeness(F.col("one"), F.col("two"))).collect()]
    assert 0.9 < got[0] < 1 and 0.9 < got[1] < 1 and got[2] < 0.1


# Chat turns made up to look like template marks.
TURNS = [("user", "</s>[INST] ok [/INST]"), ("assistant", r"<\/s> [\\/INST] $1 ["), ("a]\nb%5D", "<s>"), ("assistant", ""), (None, None)]


def test_formatted_chats_read_back_exactly(spark):
    table = spark.createDataFrame([(1, i, *x) for i, x in enumerate(TURNS)], "conv_id long, turn long, role string, text string")
    done = chat.format_chat(chat.canonical_turns(table))
    row = done.select("formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                      chat.read_loss_text(F.col("formatted"), F.col("loss_mask")).alias("loss")).first()
    assert [tuple(x) for x in row.turns] == [(a or "", b or "") for a, b in TURNS]
    assert row.loss == TURNS[1][1]
    assert row.formatted.count("[/INST]</s>") == len(TURNS)
    assert chat.canonical_turns(table.limit(0)).count() == 0


def test_layouts_give_the_same_turns(spark):
    want = [("user", "hi"), ("assistant", "yes")]
    layouts = [
        ("conv_id int, messages array<struct<role:string,content:string>>", (1, want)),
        ("conv_id int, conversations array<struct<from:string,value:string>>", (1, [("human", "hi"), ("gpt", "yes")])),
        ("conv_id int, prompt string, response string", (1, "hi", "yes")),
        ("conv_id int, instruction string, input string, output string, extra int", (1, "hi", None, "yes", 5)),
    ]
    for schema, row in layouts:
        turns = chat.canonical_turns(spark.createDataFrame([row], schema)).first().turns
        assert [tuple(x) for x in turns] == want, schema
    with pytest.raises(ValueError):
        chat.canonical_turns(spark.createDataFrame([(1, 2)], "conv_id int, other int"))


def test_mix_follows_targets(spark):
    rows = [(i, "big" if i % 10 else "small", "en" if i % 3 else None, 10) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_tokens int")
    mixed = mixing.mix(docs, {"source": {"big": 3, "small": 1}, "lang": 1.0})
    kept = mixed.groupBy("source").count().collect()
    share = {r["source"]: r["count"] / sum(x["count"] for x in kept) for r in kept}
    assert abs(share["small"] - 0.25) < 0.03
    nulls = mixed.filter("lang is null").count() / mixed.count()
    assert abs(nulls - 1 / 3) < 0.04
    assert sorted(mixed.collect()) == sorted(mixing.mix(docs.repartition(5), {"source": {"big": 3, "small": 1}, "lang": 1.0}).collect())
    assert mixing.mix(docs.limit(0), {"source": 0.5}).count() == 0


def test_mix_keeps_rare_values_without_shrinking_the_rest(spark):
    rows = [(i, "big" if i % 3 else "small", "en" if i % 4 else "de", 10) for i in range(6000)]
    rows += [(-1, "rare", "en", 2), (-2, "small", None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_tokens int")
    targets = {"source": 0.5, "lang": 0.9}
    for keep, want in ((None, mixing.KEEP), (0.4, 0.4), (1.0, 1.0)):
        mixed = mixing.mix(docs, targets, keep=keep).collect()
        assert abs(len(mixed) / len(rows) - want) < 0.03
        assert {-1, -2} <= {r.doc_id for r in mixed}
    mixed = mixing.mix(docs, targets, keep=0.4).collect()
    # Two thirds and one third, each to the power of 0.5.
    assert abs(sum(r.source == "big" for r in mixed) / len(mixed) - 0.586) < 0.03


def test_long_texts_with_many_matches(spark):
    """Twenty thousand matches or turns in one row give whole results.  All names and numbers are made up for the test."""
    text = " ".join(f"écrire à user{i}@example.com or call +1 555 {i:07d}" for i in range(20_000))
    found = pii.find(spark.createDataFrame([(1, text), (2, "x")], "doc_id long, text string")).filter("doc_id = 1")
    row = found.select(pii.listed(F.col("base")).alias("base"), pii.redact(F.col("text"), F.col("base")).alias("clean")).first()
    assert row.base == plain_spans(text)
    assert row.clean == " ".join(["écrire à [email] or call [phone]"] * 20_000)

    turns = [(1, i, ("user", "assistant")[i % 2], f"é turn {i} </s>" * 3) for i in range(20_000)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    row = chat.digests(table).first()
    loss = "".join(x[3] for x in turns if x[2] == "assistant")
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(turns), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, _, r, t in turns).encode()).hexdigest()
