"""Format conversations for training, whatever layout they come in.

The paths of all nested fields of a table, hashed, are its schema fingerprint.  The fingerprint selects a
declarative mapping to canonical turns (role, text).  A template then writes the turns of a conversation into
one string and marks what a model is to learn from.
"""

from __future__ import annotations

import hashlib
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm.arrays import cut, let, pieces, running


def field_paths(kind: T.DataType, prefix: str = "") -> list[str]:
    """Paths of all leaf fields, such as ``messages[].role``."""
    if isinstance(kind, T.StructType):
        return sorted(p for x in kind for p in field_paths(x.dataType, f"{prefix}.{x.name}".lstrip(".")))
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    return [prefix]


def schema_fingerprint(paths: list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


_BY_TURN = ("role", "text", "turn")
#: Names of roles in the layout that calls them ``from``.  The others name theirs as they should stay.
_SENDERS = "map('human', 'user', 'prompter', 'user', 'gpt', 'assistant', 'bot', 'assistant', 'model', 'assistant')"
#: Field paths of known layouts, and the SQL that makes canonical turns of them.
MAPPINGS = {schema_fingerprint(list(paths)): sql for paths, sql in {
    _BY_TURN: "transform(array_sort(collect_list(struct(turn, role, text))), x -> struct(x.role as role, x.text as text))",
    ("messages[].content", "messages[].role"): "transform(messages, x -> struct(x.role as role, x.content as text))",
    ("conversations[].from", "conversations[].value"):
        f"transform(conversations, x -> struct(coalesce({_SENDERS}[x.`from`], x.`from`) as role, x.value as text))",
    ("prompt", "response"): "array(struct('user' as role, prompt as text), struct('assistant' as role, response as text))",
    ("prompt", "completion"): "array(struct('user' as role, prompt as text), struct('assistant' as role, completion as text))",
    ("instruction", "output"): "array(struct('user' as role, instruction as text), struct('assistant' as role, output as text))",
    ("input", "instruction", "output"):
        "array(struct('user' as role, concat_ws('\\n\\n', instruction, nullif(input, '')) as text), "
        "struct('assistant' as role, output as text))",
}.items()}


def canonical_turns(table: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One row per conversation: the id and ``turns``, an array of role and text.

    Columns that no mapping knows are ignored if the others fit one.  A table with a row per turn is gathered by
    the id, in the order of turn, role and text; repeated rows stay repeated turns.  Null roles and texts are
    empty.  Raises ValueError for an unknown layout.
    """
    fields = {x.name: field_paths(x.dataType, x.name) for x in table.schema if x.name != id_column}
    known = [name for name in fields if any(name == p.split("[")[0] for p in _all_paths())]
    chosen = MAPPINGS.get(schema_fingerprint([p for name in known for p in fields[name]]))
    if chosen is None:
        raise ValueError(f"no mapping for a table with the fields {sorted(sum(fields.values(), []))}")
    turns = F.expr(chosen)
    rows = table.groupBy(id_column).agg(turns.alias("turns")) if "collect_list" in chosen else table.select(id_column, turns.alias("turns"))
    return rows.select(id_column, F.transform(F.coalesce("turns", F.array()), lambda x: F.struct(
        F.coalesce(x["role"], F.lit("")).alias("role"), F.coalesce(x["text"], F.lit("")).alias("text"))).alias("turns"))


def _all_paths() -> set[str]:
    return {"role", "text", "turn", "messages", "conversations", "prompt", "response", "completion", "instruction", "input", "output"}


# A turn is "<s>[INST role]\n" text "[/INST]</s>".  Inside roles and texts, anything that could be read as one of these
# marks gets a backslash after its bracket; marks that have backslashes there already get one more, so that taking
# one away restores every text exactly.
_MARK = r"(/?(?:s>|INST))"
OPEN, CLOSE = "<s>[INST ", "[/INST]</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){_MARK}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_MARK}", r"$1$2$3")


def _line(role: Column) -> Column:
    """A role on one line, without the bracket that ends it."""
    return F.replace(F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("]"), F.lit("%5D"))


def _unline(role: Column) -> Column:
    return unescape(F.replace(F.replace(F.replace(role, F.lit("%5D"), F.lit("]")), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def format_chat(conversations: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Write canonical turns as one string, ``formatted``, with ``loss_mask``: the stretches (start and end code
    point) that hold the texts of the role to learn from."""
    written = F.transform("turns", lambda x: F.struct(
        F.concat(F.lit(OPEN), _line(x["role"]), F.lit("]\n")).alias("head"), escape(x["text"]).alias("body"),
        (x["role"] == learn_from).alias("learn")))
    ends = running(F.transform("_written", lambda x: F.length(x["head"]) + F.length(x["body"]) + len(CLOSE)), operator.add)

    def span(x: Column, end: Column) -> Column:
        last = end - len(CLOSE)
        return F.when(x["learn"], F.struct((last - F.length(x["body"])).alias("start"), last.alias("end")))

    return (conversations.withColumn("_written", written)
            .withColumn("formatted", F.array_join(F.transform("_written", lambda x: F.concat(x["head"], x["body"], F.lit(CLOSE))), ""))
            .withColumn("loss_mask", F.array_compact(F.zip_with("_written", ends, span))).drop("_written"))


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted string holds, exactly as they were before."""
    parts = F.filter(F.split(formatted, r"\[/INST\]</s>", -1), lambda x: x != "")
    size = len(OPEN)
    return F.transform(parts, lambda x: F.struct(
        _unline(F.substr(x, F.lit(size + 1), F.instr(x, "]\n") - size - 1)).alias("role"),
        unescape(F.substr(x, F.instr(x, "]\n") + 2)).alias("text")))


def read_loss_text(formatted: Column, loss_mask: Column) -> Column:
    """The texts under the loss mask, without escapes, one after the other."""
    return let(pieces(formatted), lambda parts: F.array_join(
        F.transform(loss_mask, lambda x: unescape(cut(parts, x["start"], x["end"]))), ""))


def digests(conversations: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Format conversations, read turns and loss text back from the result and return their sizes and hashes."""
    read = (format_chat(canonical_turns(conversations, id_column))
            .select(id_column, "formatted", read_turns(F.col("formatted")).alias("turns"),
                    read_loss_text(F.col("formatted"), F.col("loss_mask")).alias("loss")))
    whole = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read.select(id_column, F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
