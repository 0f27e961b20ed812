"""Language identification: held-out accuracy and odd texts."""

from __future__ import annotations

from tierline.llm.jobs import identify_languages as job
from tierline.llm.languages import equal_shares, identify_languages, learn_dictionaries


def test_held_out_documents(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = [r for r in job(spark, sf001).collect() if r.held_out and truth[r.doc_id] and r.lang_pred != "und"]
    assert len(rows) > 200
    assert sum(r.lang_pred == truth[r.doc_id] for r in rows) >= 0.97 * len(rows)


def test_odd_rows(documents, odd_documents, no_documents):
    dictionaries = learn_dictionaries(documents)
    found = identify_languages(odd_documents, dictionaries)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "segment", "bucket", "lang_pred", "score", "rejected"]
    rows = found.collect()
    assert len(rows) == odd_documents.count()
    for r in rows:
        assert 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or ""))
        assert r.lang_pred in {"und", *dictionaries}
    assert len({(r.lang_pred, r.score) for r in rows if r.doc_id == 3}) == 1
    assert identify_languages(no_documents, dictionaries).collect() == []


def test_nothing_to_learn_from(odd_documents, no_documents):
    assert learn_dictionaries(no_documents) == {}
    assert {r.lang_pred for r in identify_languages(odd_documents, {}).collect()} == {"und"}


def test_languages_without_dictionary_are_rejected(spark, sf001):
    """Known languages are kept, short texts included; the texts are made up for the test."""
    texts = [
        "Suomen kieltä puhuvat pääosin suomalaiset, ja se on toinen maan virallisista kielistä. Sitä puhuu "
        "äidinkielenään noin viisi miljoonaa ihmistä, ja kirjakieli syntyi vasta kun piispa kirjoitti aapisen.",
        "Język polski jest językiem urzędowym w kraju, a posługuje się nim około czterdziestu milionów osób. "
        "Alfabet składa się z trzydziestu dwóch liter, a pisownia opiera się na wymowie oraz tradycji.",
        "The weather was fine and they walked along the river until the evening came. " * 3,
        "The weather was fine.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    dictionaries = learn_dictionaries(spark.read.parquet(f"{sf001}/documents.parquet"))
    found = {r.doc_id: r for r in identify_languages(docs, dictionaries).collect()}
    assert [found[n].rejected for n in range(4)] == [True, True, False, False]
    assert found[2].lang_pred == "en"


def test_known_languages_are_kept(documents):
    found = identify_languages(documents, learn_dictionaries(documents)).where("lang_pred != 'und'")
    assert found.where("rejected").count() <= 0.01 * found.count()


def test_every_sampled_text_teaches():
    assert equal_shares(["a" * 100, "bb", "", "c" * 100], 23) == b"a" * 10 + b"bb " + b"c" * 10
    assert equal_shares(["one", "two"], 100) == b"one two "
    assert equal_shares([], 100) == b""
