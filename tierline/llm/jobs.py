"""Ready-made jobs over a folder of Parquet tables, one for each operator.

Each takes the session and the folder that holds documents, benchmark, labels
and embeddings, and returns one row per document unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import decontaminate, infilling, language_model, languages, licences, near_duplicates, near_vectors, packing, repeated_text, secrets, toxicity, vectors


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _fold(parts: int) -> str:
    """The part of the documents that a doc_id falls in, as SQL."""
    return f"crc32(CAST(doc_id AS STRING)) % {parts}"


def remove_repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without 50-byte strings of earlier ones."""
    return repeated_text.remove_repeated_text(_table(spark, sf_dir, "documents"))


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's language, learned from two thirds of them."""
    docs = _table(spark, sf_dir, "documents")
    dictionaries = languages.learn_dictionaries(docs.where(f"{_fold(3)} != 1"))
    found = languages.identify_languages(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", F.expr(f"{_fold(3)} = 1").alias("held_out"), "lang_pred", "score", "rejected")


def find_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The benchmark passages in each document."""
    return decontaminate.find_contamination(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens, a row for each piece."""
    return packing.pack(_table(spark, sf_dir, "documents"), added_tokens=True)


def scan_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passwords, keys and random strings in each document."""
    return secrets.scan_secrets(_table(spark, sf_dir, "documents"))


def join_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their 4-word shingles."""
    return near_duplicates.join_near_duplicates(_table(spark, sf_dir, "documents"))


def score_language_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's probability, learned from six sevenths of them."""
    file = language_model.default_tokenizer()
    texts = language_model.encode_texts(_table(spark, sf_dir, "documents"), file)
    teaching = texts.where(f"{_fold(7)} != 2")
    words, model = language_model.WordCounts.of(teaching), language_model.learn_attention(teaching, file)
    scores = language_model.score_texts(texts, words, model)
    return scores.select("doc_id", F.expr(f"{_fold(7)} = 2").alias("held_out"), *scores.columns[1:])


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How toxic each document is, learned from three quarters of the labels."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = _table(spark, sf_dir, "labels").where(f"toxic IS NOT NULL AND {_fold(4)} != 2").select("doc_id", "toxic")
    model = toxicity.learn(docs, labels)
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", F.expr(f"{_fold(4)} = 2").alias("held_out"), "score", "predicted")


def search_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by inner product."""
    embeddings = _table(spark, sf_dir, "embeddings")
    return vectors.top_k(embeddings, embeddings.where("vec_id % 50 = 0"))


def find_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The known licence texts in each document."""
    return licences.licences_by_document(_table(spark, sf_dir, "documents"))


def fill_in_middle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text and of the text restored from it."""
    return infilling.check_round_trip(infilling.cut_pieces(_table(spark, sf_dir, "documents")))


def join_near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more."""
    return near_vectors.join_near_vectors(_table(spark, sf_dir, "embeddings"))
