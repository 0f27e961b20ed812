"""Random change feeds against a plain-Python evaluation of the same rule."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tierline.operators.upsert import latest_by_key, merge_latest

SCHEMA = "id bigint, timestamp timestamp, v string, n bigint"
BASE = datetime(2025, 1, 1)

row = st.tuples(
    st.one_of(st.none(), st.integers(0, 4)),
    st.one_of(st.none(), st.integers(0, 3).map(lambda m: BASE + timedelta(minutes=m))),
    st.one_of(st.none(), st.text(alphabet="aZé€𝄞 ", max_size=3)),
    st.one_of(st.none(), st.integers(-2, 2)),
)


def brute_force(rows):
    """Per key, the greatest row: sequence, then v, then n; nulls lowest."""
    def rank(r):
        return tuple((x is not None, x) for x in (r[1], r[2], r[3]))

    best = {}
    for r in rows:
        if r[0] not in best or rank(r) > rank(best[r[0]]):
            best[r[0]] = r
    return sorted(best.values(), key=repr)


def collected(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=25), cut=st.floats(0, 1))
def test_random_feeds_match_brute_force(spark, rows, cut):
    expected = brute_force(rows)
    whole = spark.createDataFrame(rows, SCHEMA)
    assert collected(latest_by_key(whole, ["id"], "timestamp")) == expected
    k = int(len(rows) * cut)
    state = latest_by_key(spark.createDataFrame(rows[:k], SCHEMA), ["id"], "timestamp")
    merged = merge_latest(state, spark.createDataFrame(rows[k:], SCHEMA), ["id"], "timestamp")
    assert collected(merged) == expected
