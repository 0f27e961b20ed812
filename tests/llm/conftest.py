"""Rows that every operator on documents must cope with."""

from __future__ import annotations

import pytest

#: Invented texts: nulls, blanks, ties, repeated rows and characters of all widths.
TEXTS = [
    (7, "The quick brown fox jumps over the lazy dog and runs away from the angry farmer who owns the field."),
    (3, "The quick brown fox jumps over the lazy dog and runs away from the angry farmer who owns the field."),
    (3, "The quick brown fox jumps over the lazy dog and runs away from the angry farmer who owns the field."),
    (None, "A row without a number."),
    (12, None),
    (13, ""),
    (14, " \n\t "),
    (15, "Größe über alles: naïve café, 東京 is 日本's capital 🙂   and \x0bmore\x0c text\x00here"),
    (16, "word " * 3000),
    (17, "x" * 5000),
    (18, "one"),
    (1, "ONE"),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with extra columns whose names operators might use themselves."""
    rows = [(i, text, "en", None if n % 3 else "web", 5, n, "x", 0.5) for n, (i, text) in enumerate(TEXTS)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, segment long, bucket string, score double"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)


@pytest.fixture(scope="session")
def documents(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/documents.parquet")
