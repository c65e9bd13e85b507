"""From raw documents to a training mix in token files.

Each stage reads what the one before it kept, as a Parquet table, and applies one
operator to all of it.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.llm import decontamination, mixing, near_duplicates, token_files, toxicity
from estrela.session import materialize, new_work_dir

#: Documents with this score or more are toxic.
TOXIC_SCORE = 0.5
#: Documents that share this many hundredths of their shingles are copies.
COPY_PERCENT = 80
END_ID = 2


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier fitted on ``labels`` does not find toxic.

    Texts that are null or empty, rows without doc_id and repeated rows are judged like any others;
    with labels of one class only, or none, all have the same score.
    """
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    score = toxicity.toxicity(F.col("text"), toxicity.train(docs, labels))
    return docs.where(score < TOXIC_SCORE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near copies, the one with the smallest doc_id.

    Documents without words and rows without doc_id all stay; of rows that repeat doc_id
    and text, one does.
    """
    return near_duplicates.keep_one_of_each(docs, percent=COPY_PERCENT)


def drop_leaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of ``benchmark``; those without words stay, and with an empty
    benchmark all do."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return docs.where(F.size(decontamination.leaks(F.col("text"), benchmark)) == 0)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as often as a mix by cyclic source weights takes them.

    A null source is a source like others.  Repeated rows are taken together.
    """
    # Whole rows travel in one column, so their names meet no others.
    whole = F.struct(*(F.col("`" + name.replace("`", "``") + "`") for name in docs.columns))
    packed = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"), whole.alias("document"))
    sized = materialize(packed.drop("document"))
    mixed = mixing.mix_sources(packed, mixing.source_plan(sized, mixing.cyclic_weights(sized)))
    copies = F.explode(F.array_repeat(F.lit(0), F.col("repeats").cast("int")))
    return mixed.select("document", copies.alias("copy")).select("document.*")


def write_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the mix as token ids; returns where each document lies in the files.

    A null or empty text has only the id that ends it.
    """
    folder = new_work_dir(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(docs, folder, tokenizer, END_ID)
    return token_files.read_documents(spark, folder)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_leaked),
    ("source_mix", mix),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing what each keeps to the shared folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
