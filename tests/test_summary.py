"""Counts per table: exact, distinct and sketch-based."""

from __future__ import annotations

import duckdb
import pytest

from tierline.operators.summary import approx_distinct_ids, table_stats
from tierline.plans import jobs


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sketch_estimate_is_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r["table_name"]: r for r in jobs.approx_unique_ids_summary(spark, data_dir).collect()}
    for feed in jobs.FEEDS:
        rows, distinct = duckdb.sql(
            f"SELECT count(*), count(DISTINCT id) FROM '{data_dir}/{feed}.parquet'").fetchall()[0]
        assert got[feed]["table_rows"] == rows
        assert abs(got[feed]["approx_distinct_ids"] - distinct) <= 0.05 * distinct


def test_sketch_ignores_nulls(spark):
    df = spark.createDataFrame([(None,), (None,), (1,), (2,), (2,)], "id bigint")
    assert approx_distinct_ids(df, "t").first()["approx_distinct_ids"] == 2


def test_stats_count_rows_and_non_null_ids(spark):
    df = spark.createDataFrame([(None,), (1,), (1,)], "id bigint")
    assert tuple(table_stats(df, "t").first()) == (3, 2, "t")
    empty = spark.createDataFrame([], "id bigint")
    assert tuple(table_stats(empty, "e").first()) == (0, 0, "e")
