"""Find personal data: by its form, and by the words that introduce it.

E-mail addresses, IP addresses, card numbers and phone numbers of regular form are the seeds.  The word before
a seed is a pattern for its kind.  Patterns and the strings they introduce form a graph, in which each side's
confidence is computed from the other's, over all documents and in several rounds.  Patterns that end with
a high confidence then find identifiers that lack the regular form, such as a card number with a typing error.

All steps are DataFrame operations.  Positions are code points, from 0, with the end exclusive.
"""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import cut, let, pieces, running
from skyledger.llm.work import WorkTables

KINDS = ("email", "ip", "card", "phone")
# The possessive forms match what the plain ones do, in linear time: a start within a run can only succeed if
# the start of the run does.
_LOCAL = "A-Za-z0-9._%+-"
FORMS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a pattern may introduce, with the fewest and most digits: looser forms, each the kind's own reading of a text.
#: A number that is long enough without spaces ends at the next one; otherwise groups of digits are taken together.
_OPEN = r"(?:\((?=[0-9]++\)[\x20.-]*+[0-9]))?"
NEAR = {
    "email": (r"(?<!\S)(?=[^\s@]*+@)\S++", 0, None),
    "ip": (r"(?<![\p{L}\p{N}.])[0-9]++(?:\.[0-9]++){2,}+(?![\p{L}\p{N}])", 3, None),
    "card": (r"(?<![\p{L}\p{N}])(?:[0-9](?:[.-]{0,2}[0-9]){11,}+|[0-9]{3,6}(?:[\x20.-]{1,2}[0-9]{3,6}){2,3}(?:[\x20.-][0-9]{3})?)"
             r"(?![\p{L}\p{N}])", 12, None),
    "phone": (rf"(?<![\p{{L}}\p{{N}}])\+?{_OPEN}(?:[0-9](?:[().-]{{0,2}}[0-9]){{6,}}+|[0-9]{{1,6}}(?:[\x20().-]{{1,3}}[0-9]{{2,6}}){{1,4}})"
              r"(?![\p{L}\p{N}]|[.-][0-9])", 7, 15),
}
_AROUND = r"[\p{P}\p{S}&&[^@]]+"
_SPAN = "array<struct<start:int,end:int,kind:int,value:string>>"


def _found(text: Column, form: str, kind: int) -> Column:
    """All matches with their positions: matches and the text between them add up to the whole."""
    matches = F.arrays_zip(F.transform(F.split(text, form, -1), F.length).alias("gap"),
                           F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("value"))

    def place(x: Column, end: Column) -> Column:
        return F.struct((end - F.length(x["value"])).alias("start"), end.alias("end"), F.lit(kind).alias("kind"), x["value"].alias("value"))

    def placed(found: Column) -> Column:
        ends = running(F.transform(found, lambda x: x["gap"] + F.coalesce(F.length(x["value"]), F.lit(0))), operator.add)
        return F.filter(F.zip_with(found, ends, place), lambda x: x["value"].isNotNull())

    return let(matches, placed)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    back = F.split(F.reverse(digits), "")
    total = F.aggregate(F.transform(back, lambda x, i: F.when(i % 2 == 0, x.cast("int")).otherwise(
        2 * x.cast("int") - F.when(x.cast("int") > 4, 9).otherwise(0))), F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0)))
    return total % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    """Whether a match of the form is one of the kind."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        # Longer parts with leading zeros may still be small.
        return F.forall(F.split(value, r"\."), lambda x: F.length(F.regexp_replace(x, "^0+(?=.)", "")) <= 3) & F.forall(
            F.split(value, r"\."), lambda x: F.substring(F.concat(F.lit("000"), x), -3, 3).cast("int") <= 255)
    size = F.length(_digits(value))
    return size.between(14, 19) & _luhn(_digits(value)) if kind == "card" else size.between(10, 15)


def seeds(text: Column) -> Column:
    """Spans of regular form, by start, then kind."""
    none = F.array().cast(_SPAN)
    digits = text.rlike("[0-9]")
    could = {"email": F.contains(text, F.lit("@")), "ip": digits, "card": digits, "phone": F.contains(text, F.lit("+"))}

    def spans(i: int, kind: str) -> Column:
        return F.when(could[kind], F.filter(_found(text, FORMS[kind], i), lambda x: _holds(kind, x["value"]))).otherwise(none)

    kinds = [spans(i, kind) for i, kind in enumerate(KINDS)]
    return F.array_sort(F.concat(*kinds), lambda a, b: F.when(
        a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind"] - b["kind"]).cast("int"))


def _near(text: Column, base: Column) -> Column:
    """Spans that come near to the form of a kind and touch no span of regular form."""
    none = F.array().cast(_SPAN)

    def bare(x: Column) -> Column:
        """The span without punctuation around it."""
        value = F.regexp_replace(x["value"], f"^{_AROUND}", "")
        start = x["end"] - F.length(value)
        value = F.regexp_replace(value, f"{_AROUND}$", "")
        return F.struct(start.cast("int").alias("start"), (start + F.length(value)).cast("int").alias("end"), x["kind"].alias("kind"), value.alias("value"))

    def spans(i: int, kind: str) -> Column:
        form, fewest, most = NEAR[kind]
        found = _found(text, form, i)
        if kind == "email":
            return F.when(F.contains(text, F.lit("@")), F.transform(found, bare)).otherwise(none)
        return F.filter(found, lambda x: F.length(_digits(x["value"])).between(fewest, most or 1 << 30))

    return let(F.concat(*(spans(i, kind) for i, kind in enumerate(KINDS))), lambda near: _apart(near, base))


def _apart(spans: Column, base: Column) -> Column:
    """The spans that touch none of ``base``: those before end early enough, and those after start late enough."""
    fields, far = ("start", "end", "kind", "value"), F.lit((1 << 31) - 1)

    def marked(from_base: bool):
        return lambda x: F.struct(*(x[c].alias(c) for c in fields), F.lit(from_base).alias("base"))

    def select(row: Column) -> Column:
        reached = running(F.transform(row, lambda x: F.when(x["base"], x["end"]).otherwise(F.lit(0))), F.greatest)
        following = F.reverse(running(F.reverse(F.transform(row, lambda x: F.when(x["base"], x["start"]).otherwise(far))), F.least))
        placed = F.arrays_zip(row.alias("x"), reached.alias("reached"), following.alias("following"))
        free = F.filter(placed, lambda p: ~p["x"]["base"] & (p["reached"] <= p["x"]["start"]) & (p["following"] >= p["x"]["end"]))
        return F.transform(free, lambda p: F.struct(*(p["x"][c].alias(c) for c in fields)))

    both = F.sort_array(F.concat(F.transform(base, marked(True)), F.transform(spans, marked(False))))
    return F.when((F.size(spans) == 0) | (F.size(base) == 0), spans).otherwise(let(both, select))


def _before(parts: Column, start: Column) -> Column:
    """The word before a position of a text in pieces, in lower case and without punctuation around it."""
    word = F.regexp_extract(cut(parts, F.greatest(start - 40, F.lit(0)), start), r"(\S+)[\s\p{P}\p{S}]*$", 1)
    return F.lower(F.regexp_replace(word, r"^[\p{P}\p{S}]+|[\p{P}\p{S}]+$", ""))


def find(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", confidence: float = 0.5, least_seeds: int = 5,
         rounds: int = 3) -> DataFrame:
    """Add to each document ``base``, the spans of regular form, and ``spans``, which also has those that confident
    patterns found.  A pattern needs ``least_seeds`` different seeds.

    Null texts count as empty.  Repeated rows give repeated results; null ids are kept.
    """
    work = WorkTables(docs.sparkSession, "pii")
    text = F.coalesce(F.col(text_column), F.lit(""))
    based = docs.withColumn("base", seeds(text)).withColumn("_key", F.xxhash64(F.col(id_column), text))
    # Strings that look like identifiers, with the word before them and their kind if they are seeds.
    alike = F.concat(F.transform("base", lambda x: F.struct(x.alias("span"), F.lit(True).alias("seed"))),
                     F.transform(_near(text, F.col("base")), lambda x: F.struct(x.alias("span"), F.lit(False).alias("seed"))))
    introduced = let(pieces(text), lambda parts: F.transform(alike, lambda x: F.struct(
        x["span"].alias("span"), x["seed"].alias("seed"), _before(parts, x["span"]["start"]).alias("pattern"))))
    seen = based.filter(text.rlike("[0-9@]")).select("_key", F.explode(introduced).alias("x"))
    mentions = work.save(seen.select("_key", "x.span.*", F.xxhash64("x.span.value").alias("instance"), "x.seed", "x.pattern")
                         .filter("pattern <> '' or seed"), "mentions")
    graph = mentions.filter("pattern <> ''").groupBy("pattern", "kind", "instance").agg(F.max("seed").alias("seed"))
    graph = work.save(graph.withColumn("sure", F.col("seed").cast("double")), "graph")
    for _ in range(rounds):
        patterns = graph.groupBy("pattern", "kind").agg((F.sum("sure") / (F.count("*") + 1)).alias("trust"),
                                                        F.count_if("seed").alias("seeds"))
        # A string is as sure as the best pattern that introduces it makes it.
        trusted = graph.join(patterns, ["pattern", "kind"])
        best = trusted.groupBy("kind", "instance").agg(F.max(F.when(F.col("seeds") >= least_seeds, F.col("trust")).otherwise(0.0)).alias("best"))
        graph = work.save(graph.join(best, ["kind", "instance"]).select(
            "pattern", "kind", "instance", "seed", F.when(F.col("seed"), 1.0).otherwise(F.col("best")).alias("sure")), "graph")
    patterns = (graph.groupBy("pattern", "kind").agg((F.sum("sure") / (F.count("*") + 1)).alias("trust"), F.count_if("seed").alias("seeds"))
                .filter((F.col("trust") >= confidence) & (F.col("seeds") >= least_seeds)))
    more = (mentions.filter("not seed").join(patterns, ["pattern", "kind"]).groupBy("_key")
            .agg(F.collect_set(F.struct("start", "end", "kind", "value")).alias("more")))
    # Only documents with something like an identifier take part in the join.
    able = text.rlike("[0-9@]")
    joined = based.filter(able).join(more, "_key", "left").withColumn("spans", F.array_sort(
        F.concat("base", F.coalesce("more", F.array().cast(_SPAN))),
        lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind"] - b["kind"]).cast("int")))
    shape = [*(c for c in docs.columns if c not in ("base", "spans")), "base", "spans"]
    return joined.select(*shape).union(based.filter(~able).withColumn("spans", F.col("base")).select(*shape))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; spans that overlap give one replacement."""
    names = F.array(*(F.lit(f"[{x}]") for x in KINDS))

    def write(text: Column, spans: Column, parts: Column, ends: Column) -> Column:
        def replaced(x: Column, i: Column) -> Column:
            done = F.coalesce(F.get(ends, i - 1), F.lit(0))
            return F.when(x["start"] >= done, F.concat(cut(parts, done, x["start"]), F.get(names, x["kind"]))).otherwise(F.lit(""))

        rest = cut(parts, F.get(ends, F.size(ends) - 1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, replaced), ""), rest)

    reached = running(F.transform(spans, lambda x: x["end"]), F.greatest)
    row = F.struct(text.alias("text"), spans.alias("spans"), pieces(text).alias("parts"), reached.alias("ends"))
    return F.when(F.size(spans) == 0, text).otherwise(let(row, lambda x: write(x["text"], x["spans"], x["parts"], x["ends"])))
