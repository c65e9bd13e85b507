"""The corpus pipeline and each of its stages on rows made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    "size string, copy string, target string, again string, document string"
)


def prose(seed: int, n: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(n))


def row(doc_id, text, source="a"):
    return (doc_id, text, "en", source, 0, "s", "c", "t", "g", "d")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables of a small corpus: half of the labelled texts bear a made-up insult."""
    path = tmp_path_factory.mktemp("corpus")
    rows = [row(i, prose(i) + (" gruntling vilewort" if i % 2 else ""), "ab"[i % 3 > 0]) for i in range(200)]
    rows += [
        row(300, prose(1000)),
        row(301, prose(1000) + " more"),
        row(302, prose(1001) + " " + prose(5000, 20) + " " + prose(1002)),
        row(303, None, None),
        row(304, "", None),
        row(305, prose(1003)),
        row(305, prose(1003)),
        row(None, prose(1004)),
    ]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    labels = [(i, i % 2) for i in range(150)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{path}/labels.parquet")
    benchmark = spark.createDataFrame([(1, prose(5000, 20)), (2, None)], "item_id bigint, text string")
    benchmark.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def kept(spark, folder, stage, docs):
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    assert found.where("size <> 's' OR copy <> 'c' OR target <> 't' OR again <> 'g' OR document <> 'd'").isEmpty()
    return sorted((r["doc_id"] for r in found.collect()), key=lambda i: (i is not None, i))


def test_stages_decide_on_their_own_input(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = [None, *range(0, 200, 2), 300, 301, 302, 303, 304, 305, 305]
    assert kept(spark, folder, corpus_pipeline.drop_toxic, docs) == clean
    late = docs.where("doc_id IS NULL OR doc_id >= 300")
    assert kept(spark, folder, corpus_pipeline.drop_near_copies, late) == [None, 300, 302, 303, 304, 305]
    assert kept(spark, folder, corpus_pipeline.drop_leaked, late) == [None, 300, 301, 303, 304, 305, 305]


def test_mix_takes_whole_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 200")
    found = corpus_pipeline.mix(spark, docs, folder)
    assert set(kept(spark, folder, corpus_pipeline.mix, docs)) <= set(range(200))
    words = {r["source"]: r["count"] for r in found.groupBy("source").count().collect()}
    # Source b weighs twice as much as a, and both are about 41 words a document.
    assert abs(words["b"] - 2 * words["a"]) <= 4


def test_stages_of_an_empty_table(spark, folder):
    empty = spark.createDataFrame([], COLUMNS)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0, name


def test_whole_pipeline(spark, folder):
    found = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    ids = {r["doc_id"] for r in found}
    assert ids <= {None, *range(0, 200, 2), 300, 303, 304, 305}
    assert len(ids & set(range(0, 200, 2))) > 60
    assert [r["start"] for r in found] == [sum(r["n_tokens"] for r in found[:i]) for i in range(len(found))]
