"""File sources and sinks: exact CSV round trips and other landing formats.

All text below is made up for the tests.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tierline.plans import layered
from tierline.plans.layered import FeedSpec
from tierline.plans.layout import Layout
from tierline.sources.files import LISTING_TASKS, append_csv, infer_schema, load_schema, read_csv_typed, save_schema, stream_files

SCHEMA = "k bigint, s string, x double, t timestamp_ntz"

text = st.text(alphabet=st.sampled_from(list('ab ,"\n\r\t;é€𝄞\'\\#=')), max_size=12)
rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(-(2**62), 2**62)),
        st.one_of(st.none(), text),
        st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64)),
        st.one_of(st.none(), st.datetimes(min_value=datetime(1900, 1, 1), max_value=datetime(2100, 1, 1))),
    ),
    min_size=1, max_size=20,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_csv_round_trip_is_exact(spark, tmp_path, data):
    folder = str(tmp_path / uuid.uuid4().hex)
    df = spark.createDataFrame(data, SCHEMA)
    append_csv(df, folder)
    back = read_csv_typed(spark, folder, df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_json_and_parquet_landing_folders(spark, tmp_path):
    tag = uuid.uuid4().hex[:8]
    layout = Layout(root=str(tmp_path / "store"), bronze_schema=f"b_{tag}", silver_schema=f"s_{tag}",
                    gold_schema=f"g_{tag}")
    json_folder = tmp_path / "json"
    json_folder.mkdir()
    lines = [{"id": 1, "Name": "x", "timestamp": "2025-01-01T00:00:00+00:00", "nonsense_column": 3},
             {"id": 1, "Name": "y", "timestamp": "2025-01-02T00:00:00+00:00", "nonsense_column": 4}]
    (json_folder / "a b.json").write_text("\n".join(json.dumps(r) for r in lines))
    spec = FeedSpec(feed="jfeed", source_path=str(json_folder), fmt="json", sensitive=("name",))
    gold = layered.refresh_feed(spark, layout, spec).collect()
    assert len(gold) == 1 and gold[0]["timestamp"].startswith("2025-01-02")
    assert gold[0]["file_name"] == "a%20b.json"
    assert "nonsense_column" not in gold[0].asDict() and len(gold[0]["name"]) == 64

    pq_folder = str(tmp_path / "pq")
    spark.createDataFrame([(1, "a", datetime(2025, 1, 1))], "id bigint, v string, timestamp timestamp") \
        .write.parquet(pq_folder)
    spec = FeedSpec(feed="pfeed", source_path=pq_folder, fmt="parquet")
    assert infer_schema(spark, pq_folder, "parquet").names == ["id", "v", "timestamp"]
    assert layered.refresh_feed(spark, layout, spec).count() == 1


def test_saved_schema_is_read_without_a_job(spark, tmp_path):
    path = str(tmp_path / "schema")
    assert load_schema(spark, path) is None
    schema = spark.createDataFrame([], SCHEMA).schema
    save_schema(spark, schema, path)
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "reading a schema")
    assert load_schema(spark, path) == schema
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(group)
    spark.sparkContext.setJobGroup("", "")


def test_few_tasks_list_the_landed_files(spark, tmp_path):
    """A session's own setting stays."""
    schema = spark.createDataFrame([], "id bigint").schema
    for given, expected in ((None, 2 * spark.sparkContext.defaultParallelism), (3, 3)):
        session = spark.newSession()
        if given:
            session.conf.set(LISTING_TASKS, given)
        stream_files(session, str(tmp_path), schema)
        assert session.conf.get(LISTING_TASKS) == str(expected)


def test_simple_tables_are_loaded_side_by_side(spark, tmp_path):
    specs = []
    for n, feed in enumerate(("birds", "fish", "trees"), start=1):
        append_csv(spark.range(n), str(tmp_path / feed))
        specs.append(FeedSpec(feed=feed, source_path=str(tmp_path / feed)))
    layout = Layout(root=str(tmp_path / "store"), bronze_schema="side_bronze")
    assert [t.count() for t in layered.load_tables(spark, layout, specs, parallel_feeds=3)] == [1, 2, 3]
