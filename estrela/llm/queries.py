"""Corpus queries: each applies one operator to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.llm import (
    collocations,
    decontamination,
    exact_duplicates,
    language_model,
    licenses,
    mixing,
    near_duplicates,
    page_text,
    token_files,
    toxicity,
    vector_duplicates,
    whitening,
)
from estrela.session import materialize, new_work_dir


#: The id that ends every document in token files.
END_ID = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return exact_duplicates.exact_duplicates(_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its group of near copies (similarity 0.85 or more)."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def leaked_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, and where."""
    return decontamination.benchmark_leaks(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix by cyclic source weights takes."""
    docs = _table(spark, tables_dir, "documents")
    sized = materialize(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    plan = mixing.source_plan(sized, mixing.cyclic_weights(sized))
    return mixing.mix_sources(sized, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken")
    )


def _fold(docs: DataFrame, folds: int) -> DataFrame:
    """Add ``held_out``: true for one of ``folds`` parts by a checksum of doc_id, and without doc_id."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    return docs.withColumn("held_out", F.coalesce(part == 0, F.lit(True)))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model of nine tenths of them."""
    return language_model.score_corpus(_fold(_table(spark, tables_dir, "documents"), 10))


def token_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids and report where each one lies in the files."""
    folder = new_work_dir(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(_table(spark, tables_dir, "documents"), folder, tokenizer, END_ID)
    return token_files.read_documents(spark, folder)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.license_summary(_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a classifier that never saw the labels of one fifth."""
    docs = _table(spark, tables_dir, "documents")
    labels = _fold(_table(spark, tables_dir, "labels"), 5).where("NOT held_out")
    score = toxicity.toxicity(F.col("text"), toxicity.train(docs, labels))
    return (
        _fold(docs, 5)
        .select("doc_id", "held_out", score.alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return page_text.extract_articles(pages).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 32 leading components of all of them, one row per component."""
    found = whitening.whiten(_table(spark, tables_dir, "embeddings"))
    return found.select(
        "vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("at", "whitened")
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        F.expr("try_cast(deviation AS bigint)").alias("deviation"),
        "whitened",
        F.expr("explained[at]").alias("explained"),
        "identity_error",
    )


def near_copies_of_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every embedding, its links with others of its label and its group."""
    return vector_duplicates.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best collocations of every language."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))
