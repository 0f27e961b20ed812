"""Latest row per key: edge cases, order independence and the plan shape."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from tierline.operators.upsert import latest_by_key, merge_latest

T1, T2, T3 = datetime(2025, 1, 1, 1), datetime(2025, 1, 1, 2), datetime(2025, 1, 1, 3)
SCHEMA = "id bigint, v string, timestamp timestamp"

# (batch, id, v, timestamp) rows of a small change feed with every edge case.
FEED = [
    (1, 1, "a", T1), (2, 1, "b", T2),                  # update
    (1, 2, "a", T3), (2, 2, "b", T1),                  # late row
    (1, 3, "a", T2), (1, 3, "b", T1),                  # two versions in one batch
    (1, 4, "a", T1), (2, 4, None, T2),                 # update to null
    (1, 5, "b", T1), (2, 5, "a", T1),                  # tie on the sequence
    (1, 6, "a", T1), (2, 6, "b", None),                # null sequence loses
    (1, 7, "a", None),                                 # only a null sequence
    (2, 8, "a", T1), (2, 8, "a", T1),                  # insert delivered twice
    (1, None, "a", T1), (2, None, "b", T2),            # null key
]
EXPECTED = {
    1: ("b", T2), 2: ("a", T3), 3: ("a", T2), 4: (None, T2), 5: ("b", T1),
    6: ("a", T1), 7: ("a", None), 8: ("a", T1), None: ("b", T2),
}


def _frame(spark, rows):
    return spark.createDataFrame([r[1:] for r in rows], SCHEMA)


def _as_dict(df):
    return {r["id"]: (r["v"], r["timestamp"]) for r in df.collect()}


def test_edge_cases(spark):
    out = latest_by_key(_frame(spark, FEED), ["id"], "timestamp")
    assert out.columns == ["id", "v", "timestamp"]
    assert out.count() == 9
    assert _as_dict(out) == EXPECTED


def test_any_order_and_batching_gives_the_same_rows(spark):
    rng = random.Random(7)
    for _ in range(4):
        rows = FEED[:]
        rng.shuffle(rows)
        cut = rng.randrange(1, len(rows))
        first = latest_by_key(_frame(spark, rows[:cut]), ["id"], "timestamp")
        merged = latest_by_key(first.unionByName(_frame(spark, rows[cut:])), ["id"], "timestamp")
        assert _as_dict(merged) == EXPECTED
        again = latest_by_key(merged.unionByName(_frame(spark, FEED)), ["id"], "timestamp")
        assert _as_dict(again) == EXPECTED


def test_text_sequence_orders_by_instant(spark):
    rows = [(1, "early-text", "2025-01-01T10:00:00+02:00"), (1, "late-text", "2025-01-01T09:00:00+00:00"),
            (2, "parsed", "2025-01-01T09:00:00+00:00"), (2, "junk", "not a time")]
    df = spark.createDataFrame(rows, "id bigint, v string, timestamp string")
    out = {r["id"]: r["v"] for r in latest_by_key(df, ["id"], "timestamp").collect()}
    assert out == {1: "late-text", 2: "parsed"}


def test_composite_key_with_nulls(spark):
    rows = [(1, None, 1, T1), (1, None, 2, T2), (1, "x", 3, T1), (None, "x", 4, T1), (None, "x", 5, T3)]
    df = spark.createDataFrame(rows, "u bigint, k string, e bigint, ts timestamp")
    out = sorted((r["u"] or 0, r["k"] or "", r["e"]) for r in latest_by_key(df, ["u", "k"], "ts").collect())
    assert out == [(0, "x", 5), (1, "", 2), (1, "x", 3)]


def test_equal_rows_apart_from_audit_columns(spark):
    rows = [(1, "a", T1, "f1.csv"), (1, "a", T1, "f2.csv"), (1, "b", T1, "f0.csv")]
    df = spark.createDataFrame(rows, "id bigint, v string, timestamp timestamp, file_name string")
    out = latest_by_key(df, ["id"], "timestamp").collect()
    assert len(out) == 1 and out[0]["v"] == "b"


def test_missing_columns_are_rejected(spark):
    df = spark.createDataFrame([(1, T1)], "id bigint, timestamp timestamp")
    with pytest.raises(ValueError):
        latest_by_key(df, ["nope"], "timestamp")
    with pytest.raises(ValueError):
        latest_by_key(df, [], "timestamp")


def test_plan_collapses_keys_before_the_shuffle(spark):
    df = spark.range(0, 1000).selectExpr("id % 3 AS id", "CAST(id AS string) AS v", "current_timestamp() AS timestamp")
    plan = latest_by_key(df, ["id"], "timestamp")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Partial" in plan or "partial" in plan
    assert "Python" not in plan


def test_merge_latest_equals_reducing_everything(spark):
    rng = random.Random(3)
    for _ in range(3):
        rows = FEED[:]
        rng.shuffle(rows)
        cut = rng.randrange(1, len(rows))
        state = latest_by_key(_frame(spark, rows[:cut]), ["id"], "timestamp")
        merged = merge_latest(state, _frame(spark, rows[cut:]), ["id"], "timestamp")
        assert merged.count() == 9
        assert _as_dict(merged) == EXPECTED
        assert _as_dict(merge_latest(merged, _frame(spark, FEED), ["id"], "timestamp")) == EXPECTED


def test_merge_latest_composite_keys(spark):
    schema = "u bigint, k string, e bigint, ts timestamp"
    old = spark.createDataFrame([(1, None, 1, T2), (1, "x", 2, T1), (None, "y", 3, T1)], schema)
    new = spark.createDataFrame([(1, None, 4, T1), (1, "x", 5, T2), (None, "y", 6, T3), (2, "z", 7, T1)], schema)
    out = sorted((r["u"] or 0, r["k"] or "", r["e"]) for r in merge_latest(old, new, ["u", "k"], "ts").collect())
    assert out == [(0, "y", 6), (1, "", 1), (1, "x", 5), (2, "z", 7)]


def test_columns_without_an_order_pass_through(spark):
    rows = [(1, "a", 1, {"x": 1}), (1, "b", 2, {"y": 2}), (None, "c", 3, None), (2, "d", 1, {})]
    df = spark.createDataFrame(rows, "id long, name string, seq long, tags map<string,long>")
    due = [("b", {"y": 2}), ("c", None), ("d", {})]
    assert sorted((r.name, r.tags) for r in latest_by_key(df, ["id"], "seq").collect()) == due
    merged = merge_latest(df.where("seq = 1 AND id IS NOT NULL"), df, ["id"], "seq")
    assert sorted((r.name, r.tags) for r in merged.collect()) == due


def test_each_column_is_shuffled_once(spark):
    df = spark.createDataFrame([(1, "a", "2026-01-01T00:00:00Z")], "id long, name string, timestamp string")
    plan = latest_by_key(df, ["id"], "timestamp")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.split("max(struct(")[1].split("))")[0].count("name, name") == 1
