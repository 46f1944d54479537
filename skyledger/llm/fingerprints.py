"""Document fingerprints as Merkle trees over the sections and paragraphs of a text.

A text's lines are its paragraphs; each is cut into stretches of a few words, the leaves.  A leaf ends after a word of
four or five letters, wherever that stands, so the leaves after an inserted or changed word soon are the same again.
Eight paragraphs make a section.  Paragraphs, sections and the root are hashes of what lies below them, so equal roots
mean equal texts, and following the nodes that differ leads to the edited paragraphs.

A fingerprint is one string: ``root|section|section...``.  A section is its hash and its paragraphs, joined by
commas, and a paragraph is the first eight hex digits of each of its leaves in a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECTION, LEAF = 8, 8
_GAP = r"\s\u0085\u2028\u2029\u3000\u3001\u3002\uff01\uff0c\uff1b\uff1f"
#: A word with the gap after it, or a gap alone.  Very long words, as in text without spaces, are cut.
_WORD = f"(?:[^{_GAP}]{{1,32}}+[{_GAP}]?|[{_GAP}])"
_LAST = f"[^{_GAP}]{{4,5}}+(?:[{_GAP}]|$)"
#: Two words, and those up to the next that ends a leaf.  Together the matches are the whole line.
_STRETCH = f"{_WORD}{{1,2}}+(?:(?!{_LAST}){_WORD}){{0,16}}+(?:{_LAST})?"


def with_fingerprint(docs: DataFrame, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column.  Null counts as the empty text, which has a fingerprint too."""
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)
    leaves = F.transform(lines, lambda x: F.transform(F.regexp_extract_all(x, F.lit(_STRETCH), F.lit(0)), F.md5))
    paragraphs = F.transform("_leaves", lambda x: F.struct(
        F.md5(F.array_join(x, "")).alias("hash"),
        F.array_join(F.transform(x, lambda y: F.substring(y, 1, LEAF)), "").alias("leaves")))
    sections = F.transform(F.sequence(F.lit(1), F.size("_paragraphs"), F.lit(SECTION)),
                           lambda i: F.slice("_paragraphs", i, SECTION))
    nodes = F.transform("_sections", lambda x: F.concat_ws(
        ",", F.md5(F.array_join(F.transform(x, lambda y: y["hash"]), "")), F.transform(x, lambda y: y["leaves"])))
    root = F.sha2(F.array_join(F.transform("_nodes", lambda x: F.substring_index(x, ",", 1)), ""), 256)
    return (docs.withColumn("_leaves", leaves).withColumn("_paragraphs", paragraphs).withColumn("_sections", sections)
            .withColumn("_nodes", nodes).withColumn(into, F.concat_ws("|", root, F.col("_nodes")))
            .drop("_leaves", "_paragraphs", "_sections", "_nodes"))


def _leaves(fingerprint: Column) -> Column:
    """All leaves, without the hashes of root and sections."""
    paragraphs = F.regexp_replace(fingerprint, "(^|\\|)[0-9a-f]{32,64}(?=[,|]|$)", ",")
    return F.array_distinct(F.regexp_extract_all(paragraphs, F.lit(f"[0-9a-f]{{{LEAF}}}"), F.lit(0)))


def likeness(one: Column, two: Column) -> Column:
    """How much of two texts is the same, 0 to 1, from their fingerprints alone: the share of leaves in common."""
    a, b = _leaves(one), _leaves(two)
    share = 2 * F.size(F.array_intersect(a, b)) / F.nullif(F.size(a) + F.size(b), F.lit(0))
    return F.when(F.substring_index(one, "|", 1) == F.substring_index(two, "|", 1), 1.0).otherwise(F.coalesce(share, F.lit(0.0)))


def edited_paragraphs(one: Column, two: Column) -> Column:
    """Numbers (from 0) of the paragraphs of the second text that differ from the first, found by descending only
    into sections whose hashes differ.  No paragraph differs if the roots are equal."""
    before, after = F.slice(F.split(one, "\\|"), 2, 1 << 30), F.slice(F.split(two, "\\|"), 2, 1 << 30)

    def section(new: Column, i: Column) -> Column:
        old = F.get(before, i)
        mine, theirs = F.split(new, ","), F.split(F.coalesce(old, F.lit("")), ",")
        changed = F.filter(F.sequence(F.lit(1), F.size(mine) - 1), lambda k: ~F.get(mine, k).eqNullSafe(F.get(theirs, k)))
        numbers = F.transform(changed, lambda k: (k - 1 + i * SECTION).cast("int"))
        return F.when(new.eqNullSafe(old), F.array().cast("array<int>")).otherwise(numbers)

    return F.flatten(F.transform(after, section))
