"""Changes between two keyed states."""

from __future__ import annotations

from tierline.operators.changes import key_changes

SCHEMA = "id bigint, v string, file_name string"


def test_counts_every_kind_of_change(spark):
    before = spark.createDataFrame(
        [(1, "a", "f1"), (2, "b", "f1"), (3, None, "f1"), (4, "d", "f1"), (None, "n", "f1")], SCHEMA)
    after = spark.createDataFrame(
        [(1, "a", "f2"), (2, "B", "f2"), (3, None, "f2"), (5, "e", "f2"), (None, "m", "f2")], SCHEMA)
    row = key_changes(before, after, ["id"]).first().asDict()
    # 1 and 3 unchanged (file_name ignored, null equals null); 2 and the null key updated.
    assert row == {"inserted": 1, "updated": 2, "unchanged": 2, "removed": 1}


def test_identical_states_have_no_changes(spark):
    df = spark.createDataFrame([(1, "a", "f"), (None, "x", "f")], SCHEMA)
    assert key_changes(df, df, ["id"]).first().asDict() == {
        "inserted": 0, "updated": 0, "unchanged": 2, "removed": 0}


def test_empty_states(spark):
    empty = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(1, "a", "f")], SCHEMA)
    assert key_changes(empty, one, ["id"]).first().asDict() == {
        "inserted": 1, "updated": 0, "unchanged": 0, "removed": 0}
