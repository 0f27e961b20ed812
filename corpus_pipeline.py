"""Cleaning of a document corpus for language-model training, stage by stage.

Each stage takes the session, the documents that the stage before kept and the
folder of input tables, and returns documents with the same columns; the last
returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import decontaminate, languages, near_duplicates, packing, secrets
from tierline.llm.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in languages other than those of the labelled ones.

    Null texts and those without letters go, too. Repeated rows are judged alike.
    """
    # The columns travel in a struct, where no name can clash with those of the result.
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select("text", F.struct(*others).alias("others"))
    found = languages.identify_languages(rows, languages.learn_dictionaries(docs)).where("NOT rejected")
    return found.select(*(F.col("text" if c == "text" else f"others.`{c}`") for c in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group with 80 % of five-word shingles in common."""
    groups = near_duplicates.join_near_duplicates(docs, size=5, percent=80)
    later = groups.where("component_id < doc_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    found = decontaminate.find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and random strings."""
    clean = secrets.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack(docs, added_tokens=True)


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of the cleaned documents table; every stage is stored."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
