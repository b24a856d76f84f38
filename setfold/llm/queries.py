"""The corpus operators applied to whole tables of a folder, each with its production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setfold.llm import embeddings, html_text, language, mixing, neighbours, packing, phrases, repeats, simhash, spot_signatures, token_files, toxicity
from setfold.llm.tables import fold
from setfold.llm.tokens import tokenizer_definition
from setfold.sources.tables import new_output_folder, read_table


def compare_edited_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, with their likeness."""
    return spot_signatures.compare_with_edits(read_table(spark, root, "documents", ["doc_id", "text"]))


def predict_document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; ``held_out`` marks the rest."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang"])
    held_out = fold(F.col("doc_id"), 3) == 1
    model = language.fit_languages(docs.where(~held_out))
    return language.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def score_document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels; ``held_out`` marks the rest."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    held_out = fold(F.col("doc_id"), 4) == 2
    labels = read_table(spark, root, "labels", ["doc_id", "toxic"]).where(~held_out)
    model = toxicity.fit_toxicity(docs, docs.join(labels, "doc_id"))
    scores = toxicity.score_texts(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def write_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write token files for all documents to the shared folder and report each document as read back from them."""
    path = new_output_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents", ["doc_id", "text"]), path, tokenizer_definition())
    return token_files.read_token_files(spark, path)


def group_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """SimHash of every document and the group of near copies it belongs to."""
    return simhash.simhash_groups(read_table(spark, root, "documents", ["doc_id", "text"]), shingle_words=3, max_bits=3)


def link_similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its number of near duplicates and their group."""
    return embeddings.similar_vectors(read_table(spark, root, "embeddings", ["vec_id", "embedding"]), least=0.9)


def pack_training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents", ["doc_id", "text"]), tokenizer_definition())


def mix_document_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix with source weights 5, 2 and 1 takes."""
    rows, _, _ = mixing.mix_sources(read_table(spark, root, "documents", ["doc_id", "source", "text"]))
    return rows.select("doc_id", "size", "source_size", "target", "taken")


def extract_page_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read_table(spark, root, "pages", ["page_id", "url", "html"]))


def mine_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words in each language of the documents."""
    return phrases.collocations(read_table(spark, root, "documents", ["lang", "text"]))


def report_runs(docs: DataFrame) -> DataFrame:
    """Per document the number of its periodic runs, the run that repeats most, and digests of all runs and of the collapsed text.

    Runs that repeat equally often go by start, then by period. ``docs`` are (doc_id, text).
    """
    found = repeats.periodic_runs(docs)
    # Division of numbers below 2 ** 26 tells different ratios apart and gives equal ones the same double.
    most = F.expr("array_max(transform(runs, r -> struct(r.length / r.period as times, -r.start as s, -r.period as p, r.length as length)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    found = found.select("doc_id", "collapsed", F.size("runs").cast("bigint").alias("n_runs"), most.alias("most"), lines.alias("lines"))
    return found.select(
        "doc_id",
        "n_runs",
        (-F.col("most.s")).alias("start"),
        "most.length",
        (-F.col("most.p")).alias("period"),
        F.expr("1000 * most.length div -most.p").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def find_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten embeddings found nearest to each one whose id is divisible by 100."""
    vectors = read_table(spark, root, "embeddings", ["vec_id", "embedding"])
    return neighbours.nearest(neighbours.build_index(vectors), vectors.where("vec_id % 100 = 0"))
