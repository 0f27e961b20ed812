"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tierline.llm.storage import stored


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stages_decide_and_keep_the_columns(spark, request, folder):
    sf_dir = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    columns = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stored(stage(spark, docs, sf_dir), "test")
        assert left.dtypes == columns
        before, after = docs.count(), left.count()
        if name == "secrets":
            assert after == before
        elif name != "languages" or folder == "odd":  # all texts of the other tables have a language
            assert 0.5 * before < after < before
        assert left.join(docs, "doc_id", "left_anti").isEmpty()
        docs = left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_foreign_texts_go_and_mixed_ones_stay(spark, sf001):
    """The foreign texts are made up for the test; the mixed ones are halves of two documents."""
    foreign = [
        "Aamulla lapset kävelivät järven rantaa pitkin kouluun, vaikka tuuli oli kylmä ja lumi peitti polut. Illalla he "
        "istuivat tuvassa, kuuntelivat vanhan miehen tarinoita ja söivät leipää, jonka äiti oli leiponut samana päivänä.",
        "Rano dzieci szły wzdłuż rzeki do szkoły, choć wiał zimny wiatr i śnieg zasypał ścieżki. Wieczorem siedziały "
        "przy piecu, słuchały opowieści starego rybaka i jadły chleb, który matka upiekła tego samego dnia.",
        "Sabahları çocuklar nehir boyunca okula yürürdü, oysa rüzgâr soğuktu ve kar yolları örtmüştü. Akşamları ateşin "
        "yanında oturur, yaşlı balıkçının hikâyelerini dinler ve annelerinin o gün pişirdiği ekmeği yerlerdi.",
    ]
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    long = docs.where("length(text) > 1000").orderBy("doc_id")
    english, french = ([r.text[:900] for r in long.where(F.col("lang") == lang).limit(20).collect()] for lang in ("en", "fr"))
    mixed = [f"{a}\n{b}" for a, b in zip(english, french, strict=True)]
    rows = [(-1 - n, text, None, "test", len(text)) for n, text in enumerate(foreign + mixed)]
    added = spark.createDataFrame(rows, docs.schema)
    left = corpus_pipeline.keep_known_languages(spark, docs.unionByName(added), sf001)
    assert sorted(r.doc_id for r in left.where("doc_id < 0").collect()) == list(range(-len(rows), -len(foreign)))


def test_documents_without_any_language_are_kept(spark, sf0001):
    """Only texts without letters go when there is nothing to judge the others by."""
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    left = corpus_pipeline.keep_known_languages(spark, docs, sf0001)
    assert left.count() == docs.where(F.col("text").rlike(r"\p{L}")).count() > 0


def test_odd_rows_and_empty_tables(spark, sf0001, odd_documents):
    """Rows keep their other columns, even those named like an operator's results."""
    for docs in (odd_documents.withColumn("lang_pred", F.lit("mine")), odd_documents.limit(0)):
        columns = docs.dtypes
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stored(stage(spark, docs, sf0001), "test")
            assert docs.dtypes == columns
        if "lang_pred" in docs.columns:
            assert {(r.score, r.lang_pred) for r in docs.collect()} == {(0.5, "mine")}
        else:
            assert docs.isEmpty()
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
        assert packed.select("doc_id").distinct().count() == docs.where("doc_id IS NOT NULL").select("doc_id").distinct().count()
