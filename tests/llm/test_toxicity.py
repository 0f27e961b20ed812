"""Toxicity scores: held-out labels, restored spelling and odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tierline.llm.jobs import score_toxicity as job
from tierline.llm.toxicity import learn, learn_characters, restore, score_toxicity

#: An invented plain sentence that teaches the spelling.
PLAIN = "you are a silly idiot and nobody likes this stupid plan of yours at all in the least "


def test_restored_spelling():
    characters = learn_characters([PLAIN * 20])
    assert restore("You 1d10t", characters) == "you idiot"
    assert restore("this s t u p i d plan", characters) == "this stupid plan"
    assert restore("s.t.u.p.i.d", characters) == "stupid"
    assert restore("stuuuupid $tup1d", characters) == "stupid stupid"
    assert restore("Nothing to see in 2024", characters) == "nothing to see in 2024"
    assert restore(None, characters) == ""


def test_signs_anywhere_and_long_repetitions():
    """With made-up insults."""
    characters = learn_characters([(PLAIN + "an ass and a dumbass pass the class ") * 20])
    assert restore("a$$ a55 dumba$$", characters) == "ass ass dumbass"
    assert restore("an " + "i" * 60 + "diot", characters) == "an idiot"
    assert restore("you i d 1 o t", characters) == "you idiot"
    assert restore("Stupid! idiot!!! plan$$$ 1 2 3 4", characters) == "stupid! idiot!!! plan$$$ 1 2 3 4"
    assert len(restore("a1" * 200_000, characters)) > 100_000


def test_held_out_labels(spark, sf001):
    """In English: this few documents hold hardly any toxic ones of other languages."""
    english = {r.doc_id for r in spark.read.parquet(f"{sf001}/documents.parquet").where("lang = 'en'").collect()}
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf001}/labels.parquet").where("toxic IS NOT NULL").collect()}
    rows = [r for r in job(spark, sf001).collect() if r.held_out and r.doc_id in toxic]
    bad, good = ([r for r in rows if toxic[r.doc_id] == label] for label in (1, 0))
    bad = [r for r in bad if r.doc_id in english]
    assert bad and good
    assert sum(r.predicted for r in bad) >= 0.8 * len(bad)
    assert sum(r.predicted for r in good) <= 0.05 * len(good)


def test_held_out_labels_in_every_language(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    lang = spark.read.parquet(f"{folder}/documents.parquet").where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic IS NOT NULL").select("doc_id", "toxic")
    found = job(spark, folder).where("held_out").join(labels, "doc_id").join(lang, "doc_id")
    rows = {(r.lang, r.toxic): r for r in found.groupBy("lang", "toxic").agg(F.count("*").alias("n"), F.sum("predicted").alias("hits")).collect()}
    assert {lang for lang, _ in rows} == {"en", "fr", "de", "es"}
    for (_, toxic), r in rows.items():
        assert r.hits >= 0.75 * r.n if toxic else r.hits <= 0.05 * r.n


def test_odd_rows(spark, documents, odd_documents, no_documents, sf0001):
    labels = spark.read.parquet(f"{sf0001}/labels.parquet")
    for known in (labels, labels.limit(0), labels.where("toxic = 0")):
        model = learn(documents, known)
        rows = score_toxicity(odd_documents, model).collect()
        assert len(rows) == odd_documents.count()
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
        assert len({r.score for r in rows if r.doc_id == 3}) == 1
        assert score_toxicity(no_documents, model).collect() == []


def test_every_labelled_text_teaches_to_its_end(spark):
    """More rows than a driver's sample would hold, with the telling word late in some; invented texts."""
    rows = [(i, ("plain words " * (2000 if i % 500 == 0 else 2)) + ("zorgblatt" if i % 10 == 0 else "harmless"), int(i % 10 == 0)) for i in range(8000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    characters = learn(table.select("doc_id", "text"), table.select("doc_id", "toxic")).characters
    assert characters == learn_characters([text for _, text, _ in rows])


def test_texts_are_read_once_to_learn(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = spark.range(30).selectExpr("id AS doc_id", "if(id % 2 = 0, 'you vile lout', 'a calm day') AS text")
    learn(docs.mapInArrow(count, docs.schema), docs.selectExpr("doc_id", "int(doc_id % 2 = 0) AS toxic"))
    assert read.value == 30
