"""Landed lines that don't fit, set aside while all others go through the layers.

All files here are made up for the tests, faults included.
"""

from __future__ import annotations

import uuid

import pytest

from tierline.plans import layered
from tierline.plans.layered import FeedSpec
from tierline.plans.layout import Layout
from tests.compare import failure_text

SCHEMA = "id bigint, price double, note string, timestamp timestamp, nonsense_column bigint"
HEADER = "id,price,note,timestamp,nonsense_column\n"
AT = "2025-01-01T00:00:00+00:00"


@pytest.fixture()
def orders(spark, tmp_path):
    tag = uuid.uuid4().hex[:8]
    layout = Layout(str(tmp_path / "store"), bronze_schema=f"b_{tag}", silver_schema=f"s_{tag}", gold_schema=f"g_{tag}")
    folder = tmp_path / "landing"
    folder.mkdir()
    schema = spark.createDataFrame([], SCHEMA).schema
    return folder, FeedSpec("orders", str(folder), schema=schema, quarantine=True), layout


def set_aside(spark, layout):
    rows = spark.read.table(layout.table(layout.bronze_schema, "orders_quarantine")).collect()
    assert all(r.load_timestamp for r in rows)
    return sorted(((r.file_name, r.column_name, r.value, r.record) for r in rows), key=str)


def test_unfit_lines_are_set_aside_once(spark, orders):
    folder, spec, layout = orders
    bad = [
        (f"7x,1.5,a,{AT},0", "id", "7x"),
        (f"8,n/a,b,{AT},0", "price", "n/a"),
        (f"x,n/a,both,{AT},0", "id", "x"),
        (f"9,1.5,c,{AT},0,more", None, None),
        ("10,1.5,fewer", None, None),
        ("11,1.5,d,yesterday,0", "timestamp", "yesterday"),
        (f'12x,1.5,"two\nlines, ""quoted""",{AT},0', "id", "12x"),
    ]
    good = [f"1,2.5,first,{AT},0", f",,,{AT},", f'2,2.5,"two\nlines",{AT},0']
    (folder / "1.csv").write_text(HEADER + "\n".join([good[0], *(b[0] for b in bad), *good[1:]]) + "\n")
    gold = layered.refresh_feed(spark, layout, spec)
    assert {(r.id, r.note) for r in gold.collect()} == {(1, "first"), (None, None), (2, "two\nlines")}
    due = sorted((("1.csv", column, value, text) for text, column, value in bad), key=str)
    assert set_aside(spark, layout) == due

    layered.refresh_feed(spark, layout, spec)
    assert set_aside(spark, layout) == due
    (folder / "2.csv").write_text(HEADER + bad[0][0] + "\n" + bad[0][0] + f"\n3,2.5,third,{AT},0\n")
    assert layered.refresh_feed(spark, layout, spec).count() == 4
    assert len(set_aside(spark, layout)) == len(due) + 2
    assert spark.read.table(layout.table(layout.bronze_schema, spec.bronze)).count() == 4


def test_other_header_still_fails(spark, orders):
    folder, spec, layout = orders
    (folder / "1.csv").write_text("price,id,note,timestamp,nonsense_column\n" + f"1.5,1,a,{AT},0\n")
    with pytest.raises(Exception) as failure:
        layered.ingest_bronze(spark, layout, spec)
    assert "CSV header does not conform to the schema" in failure_text(spark, failure.value)
