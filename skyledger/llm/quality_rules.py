"""Rules that tell running text from junk, applied as one projection of built-in functions.

A table of rules bounds what is measured of a text.  It is compiled into one array column that names the rules a
text breaks, so another table needs no other code.  Texts are measured whole, each by itself: nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs without these characters: space and 0x09 to 0x0D.
WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = ("the of and to a in is that it for was on with as der die und den von zu das mit auf des "
              "de la le et les des un une du en que est el los las se del por con").split()


@dataclass(frozen=True)
class Rule:
    """A measure of :func:`measured` and the range in which it lies for a good text."""

    measure: str
    least: float | None = None
    most: float | None = None


#: What every good text fulfils, whatever other rules are chosen.
BASE_RULES = (Rule("n_words", least=50), Rule("repeated_share", most=0.5))
RULES = (
    Rule("word_length", least=2, most=15),
    Rule("symbols_per_word", most=0.1),
    Rule("capital_share", most=0.3),
    Rule("stop_words", least=2),
    Rule("stop_word_share", least=0.01),
    Rule("duplicate_line_share", most=0.5),
)


def _computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once for each row, here.

    They come out of a one-element ``inline``.  From a plain projection, a later filter would be pushed below it
    and take their expressions along, into functions that run for every word.
    """
    return df.select("*", F.inline(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))))


COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "stop_words")


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``measures``, a struct of counts and ratios of each whole text.

    Counts: n_words, word_chars (characters in words), n_symbols, n_lines (that hold a word), n_dup_lines (equal to
    an earlier line), n_repeat_words (in runs of three words that the text has more than once) and stop_words.
    Ratios: word_length, symbols_per_word, capital_share (of the characters in words), stop_word_share, duplicate_line_share and
    repeated_share.  A missing or empty text has zeros throughout.  Other columns stay as they are.
    """
    # Longer than any name among the documents' own columns, so it can't clash with one.
    spare = "_" * max(map(len, docs.columns))
    words, lines, hashes, runs, counts = (F.col(spare + x) for x in ("words", "lines", "hashes", "runs", "counts"))
    whole = F.coalesce(F.col(text), F.lit(""))
    inner = F.trim(whole, F.lit(WHITE))
    cut = _computed(docs, **{
        spare + "words": F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+")),
        spare + "lines": F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))})
    n_words = F.size(words)
    # Every run of three words by its hash.
    found = F.transform(F.slice(words, F.lit(1), F.greatest(n_words - 2, F.lit(0))),
                        lambda x, i: F.xxhash64(x, F.get(words, i + 1), F.get(words, i + 2)))
    hashed = _computed(cut, **{spare + "hashes": found})
    # Most texts have no run twice.  In the others, sorting makes equal runs neighbours.
    placed = F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.array().cast("array<struct<run:bigint,at:int>>")).otherwise(
        F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("run"), i.alias("at")))))
    ordered = _computed(hashed, **{spare + "runs": placed})

    def found_again(x: Column, i: Column) -> Column:
        return F.coalesce((x["run"] == F.get(runs, i - 1)["run"]) | (x["run"] == F.get(runs, i + 1)["run"]), F.lit(False))

    covered = F.flatten(F.transform(F.filter(runs, found_again), lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))
    counted = _computed(ordered, **{spare + "counts": F.struct(
        n_words.alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
        F.length(F.regexp_replace(whole, f"[^{SYMBOLS}]+", "")).alias("n_symbols"), F.size(lines).alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
        F.size(F.array_distinct(covered)).alias("n_repeat_words"),
        F.size(F.filter(words, lambda x: F.lower(x).isin(STOP_WORDS))).alias("stop_words"),
        F.length(F.regexp_replace(whole, r"\P{Lu}+", "")).alias("capitals"),
    )})
    return counted.withColumn("measures", F.struct(
        *(counts[x].cast("long").alias(x) for x in COUNTS),
        _share(counts["word_chars"], counts["n_words"]).alias("word_length"),
        _share(counts["n_symbols"], counts["n_words"]).alias("symbols_per_word"),
        _share(counts["capitals"], counts["word_chars"]).alias("capital_share"),
        _share(counts["stop_words"], counts["n_words"]).alias("stop_word_share"),
        _share(counts["n_dup_lines"], counts["n_lines"]).alias("duplicate_line_share"),
        _share(counts["n_repeat_words"], counts["n_words"]).alias("repeated_share"),
    )).drop(words, lines, hashes, runs, counts)


def broken(rules: Sequence[Rule], measures: Column) -> Column:
    """The table of rules as one expression: the measures that lie outside their range, in the table's order."""
    def fails(rule: Rule) -> Column:
        value, out = measures[rule.measure], F.lit(False)
        if rule.least is not None:
            out = out | (value < rule.least)
        return out if rule.most is None else out | (value > rule.most)

    return F.array_compact(F.array(*(F.when(fails(rule), F.lit(rule.measure)) for rule in rules)))


def judge(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + RULES, text: str = "text") -> DataFrame:
    """Add ``measures`` and ``broken_rules``; a text that breaks none is good.

    Missing and empty texts break the rule on the number of words.  Every row is judged by itself, so repeated rows
    get the same result, an empty table gives an empty one, and only columns of these two names are replaced.
    """
    return measured(docs, text).withColumn("broken_rules", broken(rules, F.col("measures")))
