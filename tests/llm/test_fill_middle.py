"""Filling in the middle: against a plain reading of the rules, and back to the exact text."""

from __future__ import annotations

import hashlib
import random
import re

from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm.fill_middle import rearrange, rebuild, restore, rotate, transform


def plain(doc_id, text):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    one, two, kept, turned = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(tokens)
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or kept % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((one % (n + 1), two % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (tokens[:a], tokens[a:b], tokens[b:]))
    if turned % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_a_plain_version_and_comes_back(spark):
    pick = random.Random(3)
    parts = ["word", "Ab", "é", "日本", "𝄞", " ", "\n", "<", ">", "<M", "S>", "\x00", "é", "."]
    texts = ["".join(pick.choices(parts, k=pick.choice([0, 1, 2, 5, 40, 300]))) for _ in range(400)]
    texts += [None, "", "a", "a <P> b", "<S>", "<M>", "x" * 700_000 + " " + "é" * 300_000]
    rows = list(enumerate(texts)) + [(7, texts[7])]
    docs = spark.createDataFrame([(i, x, "kept out") for i, x in rows], "doc_id long, text string, form string")
    out = transform(docs)
    got = sorted((tuple(r) for r in out.collect()), key=lambda r: r[0])
    assert got == sorted(((i, *plain(i, x)) for i, x in rows), key=lambda r: r[0])
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    assert {r.doc_id: r.text for r in restore(out).collect()} == {i: x or "" for i, x in rows}


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "some text here"), (None, "some text here")], "doc_id long, text string")
    assert len({tuple(r) for r in transform(docs).collect()}) == 1
    assert transform(docs.limit(0)).count() == 0 and restore(transform(docs.limit(0))).count() == 0


@given(st.binary(max_size=40), st.integers(0, 40), st.integers(0, 40))
def test_rotation_exchanges_blocks(data, a, b):
    first, middle = sorted((min(a, len(data)), min(b, len(data))))
    turned = bytearray(data)
    rotate(turned, first, middle, len(data))
    assert bytes(turned) == data[:first] + data[middle:] + data[first:middle]


@given(st.text("<>PSMa", max_size=30), st.integers(0, 30), st.integers(0, 30), st.sampled_from(["psm", "spm"]))
def test_pieces_of_markers_in_a_text_do_no_harm(text, a, b, form):
    if not any(x in text for x in ("<P>", "<S>", "<M>")):
        a, b = sorted((min(a, len(text)), min(b, len(text))))
        assert rebuild(rearrange(text.encode(), a, b, form), form) == text.encode()
