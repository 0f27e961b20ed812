"""Versioned tables: partial rewrites, rebuilds, history, change log, readers and expiry.

All names and addresses below are made up for the tests.
"""

from __future__ import annotations

import os
import random
import uuid
from dataclasses import replace
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tierline.plans import layered
from tierline.plans.layered import FeedSpec
from tierline.plans.layout import Layout
from tierline.sources.versions import VersionedTable

HEADER = "id,name,city,timestamp,nonsense_column\n"


def layout_in(tmp_path) -> Layout:
    tag = uuid.uuid4().hex[:8]
    return Layout(str(tmp_path / tag), bronze_schema=f"b_{tag}", silver_schema=f"s_{tag}", gold_schema=f"g_{tag}")


def land(folder: Path, name: str, rows: list[tuple]) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    body = "".join(f"{'' if i is None else i},{n},{c},{t},0\n" for i, n, c, t in rows)
    (folder / name).write_text(HEADER + body)


def at(hour: int) -> str:
    return (datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hour)).isoformat()


@pytest.fixture()
def people(tmp_path):
    folder = tmp_path / "landing"
    land(folder, "1.csv", [(i, f"n{i}", "Rivo", at(0)) for i in range(200)] + [(None, "nobody", "Rivo", at(0))])
    return folder, FeedSpec("people", str(folder), sensitive=(), gold_buckets=16), layout_in(tmp_path)


def codecs(folder: str) -> set[str]:
    files = [pq.ParquetFile(p).metadata for p in Path(folder).rglob("*.parquet")]
    return {m.row_group(g).column(0).compression for m in files for g in range(m.num_row_groups)}


def stored_text(root: str) -> bytes:
    return b"".join(p.read_bytes() for p in Path(root).rglob("*.parquet"))


def test_layers_are_stored_compressed(spark, people):
    folder, spec, layout = people
    layered.refresh_feed(spark, layout, spec)
    for schema in (layout.bronze_schema, layout.silver_schema, layout.gold_schema):
        assert codecs(layout.table_path(schema, "")) == {"ZSTD"}
    layered.batch_load(spark, layout, spec)
    assert codecs(layered.simple_table(layout, spec).path) == {"ZSTD"}


def test_buckets_follow_the_rows(spark, people, monkeypatch):
    folder, spec, layout = people
    spec = replace(spec, gold_buckets=None)
    table = layered.gold_target(layout, spec).table
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        gold = layered.refresh_feed(spark, layout, spec)
        assert (table.current(spark).buckets, gold.count()) == (8, 201)
        monkeypatch.setattr("tierline.streaming.gold.BUCKET_ROWS", 10)
        land(folder, "2.csv", [(7, "new", "Rivo", at(1)), (200, "one more", "Rivo", at(1))])
        gold = layered.refresh_feed(spark, layout, spec)
        version = table.current(spark)
        assert (version.buckets, version.rows, version.ids) == (21, 202, 201)
        assert {r.id: r.name for r in gold.collect()} == {**{i: f"n{i}" for i in range(200)}, None: "nobody", 7: "new", 200: "one more"}
        land(folder, "3.csv", [(8, "newer", "Rivo", at(2))])
        layered.refresh_feed(spark, layout, spec)
        assert len(table.current(spark).changed_buckets(version)) == 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_merge_writes_only_touched_buckets(spark, people):
    folder, spec, layout = people
    layered.refresh_all(spark, layout, [spec])
    before = layered.gold_version(spark, layout, spec)
    table = layered.gold_target(layout, spec).table
    old = table.version(spark, before)
    land(folder, "2.csv", [(7, "new", "Rivo", at(1))])
    summary = layered.refresh_all(spark, layout, [spec]).first()
    writes = layered.gold_writes(spark, layout, spec, before).first()
    assert (writes.gold_rows, writes.buckets_written, writes.buckets_shared) == (201, 1, 15)
    gold = spark.read.table(table.name)
    in_bucket = gold.where("pmod(hash(id), 16) = (SELECT pmod(hash(7L), 16))").count()
    assert writes.rows_written == in_bucket
    assert (summary.table_rows, summary.unique_ids) == (201, 200)
    assert gold.where("id = 7").first().name == "new"
    assert table.read(spark, old).where("id = 7").first().name == "n7"
    changes = layered.gold_changes(spark, layout, spec, before).first().asDict()
    assert changes == {"feed": "people", "inserted": 0, "updated": 1, "unchanged": 200, "removed": 0}


def test_nothing_new_makes_no_version(spark, people):
    _, spec, layout = people
    layered.refresh_all(spark, layout, [spec])
    gold, summary = layered.gold_version(spark, layout, spec), layered.summary_versions(layout).numbers(spark)
    layered.refresh_all(spark, layout, [spec])
    assert layered.gold_version(spark, layout, spec) == gold
    assert layered.summary_versions(layout).numbers(spark) == summary
    counts = layered.gold_changes(spark, layout, spec, gold).first()
    assert (counts.inserted, counts.updated, counts.unchanged, counts.removed) == (0, 0, 201, 0)


def test_merge_does_not_shuffle_gold(spark, people):
    _, spec, layout = people
    layered.refresh_all(spark, layout, [spec])
    table = layered.gold_target(layout, spec).table
    gold = table.read(spark, table.current(spark), [1, 2])
    new = spark.range(10).repartition(16, "id")
    plan = gold.join(new, "id", "full_outer")._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "hashpartitioning(id#" in plan and plan.count("Exchange") == 1
    assert "_bucket#" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_rebuild_leaves_no_clear_text_in_silver_and_gold(spark, people, tmp_path):
    folder, spec, layout = people
    spec = replace(spec, change_log=True)
    land(folder, "2.csv", [(1, "Quillarova", "Zanthport", at(1))])
    layered.refresh_feed(spark, layout, spec)
    layered.merge_history(spark, layout, spec)
    roots = [layout.table_path(s, "") for s in (layout.silver_schema, layout.gold_schema)]
    assert all(b"Quillarova" in stored_text(r) for r in roots)
    strict = replace(spec, sensitive=("name", "city"))
    assert layered.rebuild_layers(spark, layout, strict) == []
    assert not any(word in stored_text(r) for r in roots for word in (b"Quillarova", b"Zanthport", b"Rivo"))
    assert spark.read.table(layout.table(layout.bronze_schema, spec.bronze)).where("name = 'Quillarova'").count() == 1
    land(folder, "3.csv", [(2, "Later", "Rivo", at(2))])
    gold = layered.refresh_feed(spark, layout, strict)
    assert gold.where("id = 2").first().name == spark.range(1).select(F.sha2(F.lit("Later"), 256)).first()[0]
    assert gold.count() == 201
    assert spark.read.table(layout.table(layout.silver_schema, spec.silver)).count() == 203


@pytest.mark.parametrize("seed", [1, 2])
def test_history_equals_all_versions_sorted(spark, tmp_path, seed):
    draw = random.Random(seed)
    rows = [(draw.choice([1, 2, 3, None]), draw.choice("abc"), draw.choice("xy"), draw.choice(["", at(0), at(1), at(2), at(3)]))
            for _ in range(60)] + [(9, "a", "x", ""), (9, "b", "x", "")]
    draw.shuffle(rows)
    folder, layout = tmp_path / "landing", layout_in(tmp_path)
    spec = FeedSpec("people", str(folder), sensitive=(), gold_buckets=4)
    for i in range(3):
        land(folder, f"{i}.csv", rows[i::3])
        layered.refresh_feed(spark, layout, spec)
        history = layered.merge_history(spark, layout, spec)
    expected = set()
    for key in {r[0] for r in rows}:
        best = {}
        for _, name, city, t in (r for r in rows if r[0] == key):
            best[t] = max(best.get(t, ("", "")), (name, city))
        times = sorted(t for t in best if t) or [""]
        for t, end in zip(times, [*times[1:], ""]):
            expected.add((key, *best[t], t, end))
    text = lambda t: t.replace(tzinfo=timezone.utc).isoformat() if t else ""
    got = history.collect()
    assert {(r.id, r.name, r.city, text(r.valid_from), text(r.valid_to)) for r in got} == expected and len(got) == len(expected)
    gold = spark.read.table(layout.table(layout.gold_schema, spec.gold))
    assert {(r.id, r.name, r.city, r.valid_from) for r in got if r.valid_to is None} == \
        {(r.id, r.name, r.city, r.timestamp) for r in gold.collect()}


def test_change_log_replays_to_gold(spark, people):
    folder, spec, layout = people
    spec = replace(spec, change_log=True)
    layered.refresh_feed(spark, layout, spec)
    land(folder, "2.csv", [(7, "new", "Rivo", at(1)), (500, "born", "Rivo", at(1)), (8, "old", "Rivo", at(-1))])
    layered.refresh_feed(spark, layout, spec)
    layered.refresh_feed(spark, layout, spec)
    land(folder, "3.csv", [(7, "newer", "Rivo", at(2)), (None, "somebody", "Rivo", at(2))])
    gold = layered.refresh_feed(spark, layout, spec)
    target = layered.gold_target(layout, spec)
    target.log_changes(spark, target.table.current(spark))  # a replay
    log = spark.read.table(layout.table(layout.gold_schema, spec.changes))
    last = {(r.refresh, r.id): r for r in log.where("refresh > 1").collect()}
    assert {k: (r.change, r.name) for k, r in last.items()} == {
        (2, 7): ("update", "new"), (2, 500): ("insert", "born"), (3, 7): ("update", "newer"), (3, None): ("update", "somebody")}
    assert log.where("refresh = 1").count() == 201
    replayed = {}
    for r in log.orderBy("version").collect():
        replayed[r.id] = (r.name, r.city, r.timestamp)
    assert replayed == {r.id: (r.name, r.city, r.timestamp) for r in gold.collect()}
    seen = []
    query = spark.readStream.table(layout.table(layout.gold_schema, spec.changes)).writeStream \
        .foreachBatch(lambda df, _: seen.append(df.count())).option("checkpointLocation", os.path.join(layout.root, "reader")) \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    assert sum(seen) == log.count()


def test_expiry_spares_held_versions(spark, tmp_path):
    table = VersionedTable(f"default.t_{uuid.uuid4().hex[:8]}", str(tmp_path / "t"))
    table.replace(spark.range(1))
    with table.hold(spark) as held:
        for n in range(2, 7):
            table.replace(spark.range(n))
            assert table.expire(spark, keep=2) == []
        assert held.count() == 1
        assert table.numbers(spark) == [1, 5, 6]
    table.expire(spark, keep=2)
    kept = [table.version(spark, n) for n in table.numbers(spark)]
    assert [v.number for v in kept] == [5, 6] and table.unused_folders(spark, kept) == []
    assert len(os.listdir(tmp_path / "t" / "data")) == 2
    assert spark.read.table(table.name).count() == 6


def test_expiry_leaves_files_of_other_processes(spark, tmp_path, monkeypatch):
    table = VersionedTable(f"default.t_{uuid.uuid4().hex[:8]}", str(tmp_path / "t"))
    old = table.replace(spark.range(1))
    monkeypatch.setattr("tierline.sources.folders._made", set())
    table.replace(spark.range(2))
    left = table.expire(spark, keep=1)
    assert len(left) == 2 and old.folders() < set(left) and all(map(os.path.exists, left))


def test_unknown_catalog_is_refused(spark, people):
    _, spec, layout = people
    with pytest.raises(ValueError, match="no catalog 'elsewhere'"):
        layered.refresh_all(spark, replace(layout, catalog="elsewhere"), [spec])
