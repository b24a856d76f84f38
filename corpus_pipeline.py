"""From raw documents to packed training sequences, in five stages.

Toxic documents go, then those without a recognisable language, then all but one of
each group of near copies. What is left is mixed to the sources' target weights and
packed. ``run`` starts from the ``documents`` table of a folder; every stage's result
is written to the shared folder and read by the next one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setfold.llm import language, mixing, packing, simhash, toxicity
from setfold.llm.tables import fold, stored
from setfold.llm.tokens import tokenizer_definition
from setfold.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.3. Learned from the labels of ``docs``, like the score query."""
    labels = read_table(spark, sf_dir, "labels", ["doc_id", "toxic"]).where(fold(F.col("doc_id"), 4) != 2)
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.with_toxicity(docs, model, "toxicity_score").where("toxicity_score < 0.3").drop("toxicity_score")


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language of the labelled ones; texts without letters go."""
    model = language.fit_languages(docs.where(fold(F.col("doc_id"), 3) != 1))
    return language.with_language(docs, model, "found_language", "language_share").where("found_language <> 'und'").drop("found_language", "language_share")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id, of several such the one with the smallest text hash.

    Different texts are different documents, also where their ids are equal or null.
    """
    text_hash = F.xxhash64("text")
    rows = docs.select(F.struct("doc_id", text_hash.alias("text_hash")).alias("doc_id"), "text")
    groups = simhash.simhash_groups(rows, shingle_words=3, max_bits=3)
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id.doc_id").isNull().alias("last"), "doc_id")).alias("first"))
    kept = first.select(F.col("first.doc_id.doc_id").alias("kept_id"), F.col("first.doc_id.text_hash").alias("kept_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (text_hash == F.col("kept_hash"))
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, to the nearest whole number; some not at all."""
    rows, _, _ = mixing.mix_sources(docs)
    times = F.round(F.sum("taken") / F.sum("size")).cast("int")
    plan = rows.where("taken > 0").groupBy(F.col("doc_id").alias("taken_id")).agg(times.alias("times")).where("times > 0")
    taken = docs.join(plan, F.col("doc_id").eqNullSafe(F.col("taken_id")))
    return taken.withColumn("repeat", F.explode(F.sequence(F.lit(1), "times"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces and their places in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, tokenizer_definition())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
