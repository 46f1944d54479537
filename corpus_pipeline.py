"""Prepare a text corpus for training a language model, stage by stage.

Every stage takes the session, the documents that the stage before kept, and the data folder, and returns a
DataFrame.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import bpe, jobs, mixing, ngram_join, pii, toxicity
from skyledger.llm.work import WorkTables
from skyledger.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the classifier, trained on the folder's labels, finds toxic."""
    model = toxicity.train(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    scored = toxicity.score(docs, model, into="_toxic")
    return scored.filter(F.col("_toxic") < jobs.THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group that shares most word shingles.

    Rows that repeat an id are one document: they stay or go together.  Rows without an id stay.
    """
    groups = ngram_join.similar_groups(docs)
    others = groups.filter("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in every text by its kind."""
    # Other columns travel aside, so none can clash with those that the search adds.
    found = pii.find(docs.select("doc_id", "text", F.struct(*docs.columns).dropFields("text").alias("_row")))
    text = pii.redact(F.col("text"), F.col("spans"))
    changed = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return found.select(*(changed.get(c, F.col("_row")[c]).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have evened-out shares of the tokens."""
    text = F.coalesce("text", F.lit(""))
    weighed = docs.select("doc_id", "source", "lang", mixing.text_topic(text).alias("topic"),
                          mixing.token_weight(text).alias("n_tokens"), F.struct(*docs.columns).alias("_row"))
    return mixing.mix(weighed, jobs.MIX).select(*(F.col("_row")[c].alias(c) for c in docs.columns))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text for training."""
    encoded = bpe.encode(docs.select("doc_id", "source", "lang", "text"), jobs.vocabulary())
    return encoded.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents.  Each result is stored and read back as the next one's input."""
    work = WorkTables(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir), name)
    return docs
