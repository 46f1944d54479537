"""Ready-made runs over a data folder: each takes a session and a folder with the corpus tables as Parquet.

Tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id,
embedding) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    bpe,
    fill_middle,
    mixing,
    neighbours,
    ngram_join,
    pii,
    quality,
    quality_rules,
    token_counts,
    toxicity,
    whitening,
)
from skyledger.llm.toxicity import held_out
from skyledger.sources.tables import read_table

#: A text counts as good, or as toxic, from this score on.
THRESHOLD = 0.3
VOCABULARY = "byte_bpe_50k.json"
#: Sources, languages and topics keep their natural shares to these powers, which brings the largest ones down.
MIX = {"source": 0.7, "lang": 0.9, "topic": 1.0}


def vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """The byte-level vocabulary of a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return bpe.Vocabulary.read(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def _scored(module, spark: SparkSession, folder: str, folds: int, fold: int) -> DataFrame:
    docs, labels = (read_table(spark, folder, x) for x in ("documents", "labels"))
    model = module.train(docs, labels.filter(~held_out("doc_id", folds, fold)))
    return (module.score(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out("doc_id", folds, fold).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document's text is; a fifth of the labels is held out of training for evaluation."""
    return _scored(quality, spark, folder, 5, 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document's text is; a quarter of the labels is held out of training for evaluation."""
    return _scored(toxicity, spark, folder, 4, 2)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again; hashes of both let other encoders be compared."""
    words = vocabulary()
    encoded = bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"), words)
    return bpe.decode(encoded, words).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return ngram_join.similar_groups(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, and how much of each kind."""
    found = pii.find(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *(_count(k).alias(f"n_{name}") for k, name in enumerate(pii.KINDS)),
        F.sha2(pii.listed(F.col("base")), 256).alias("base_sha256"), pii.listed(F.col("spans")).alias("spans"))


def _count(kind: int):
    return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long")


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens in every line of every document, each token counted where it begins."""
    return token_counts.count_by_section(read_table(spark, folder, "documents"), vocabulary())


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A sample of the documents with evened-out shares of sources, languages and topics."""
    docs = read_table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    return mixing.mix(docs.select("doc_id", "source", "lang", mixing.text_topic(text).alias("topic"),
                                  mixing.token_weight(text).alias("n_tokens")), MIX)


def whitened_vectors(spark: SparkSession, folder: str, components: int = 32) -> DataFrame:
    """Every vector along the components that hold most of the variance, one row for each vector and component."""
    rows, size = whitening.usable(read_table(spark, folder, "embeddings"))
    model = whitening.fit(rows, size, components)
    shape = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        return spark.createDataFrame([], shape)
    explained = F.array(*(F.lit(float(x)) for x in model.explained))
    return whitening.whiten(rows, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"), "whitened", F.get(explained, F.col("place")).alias("explained"),
        F.lit(whitening.identity_error(rows, model)).alias("identity_error"))


def middle_filling(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange every document for filling in its middle, and bring it back; hashes of both let others be compared."""
    docs = fill_middle.transform(read_table(spark, folder, "documents"))
    return fill_middle.restore(docs.withColumn("output_sha256", F.sha2("output", 256))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", F.sha2("text", 256).alias("restored_sha256"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and judge it by the quality rules."""
    judged = quality_rules.judge(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = [rule.measure for rule in quality_rules.BASE_RULES]
    return judged.select(
        "doc_id", *(f"measures.{x}" for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        F.arrays_overlap("broken_rules", F.array(*map(F.lit, base))).alias("base_failed"),
        (F.size("broken_rules") == 0).alias("kept"), "broken_rules")
