"""The layered job over small landing folders written by the tests.

All names, addresses and e-mails below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

import pytest

from tierline.plans import layered
from tierline.plans.layered import FeedSpec, SettingsError
from tierline.plans.layout import Layout
from tests.compare import failure_text
from tierline.sources.files import EmptyFolderError
from tierline.streaming.gold import GoldTarget

HEADER = "id,Person_Name,person_surname,Personal_Address,city,Country,personal_email,timestamp,nonsense_column\n"
RUN1 = (
    '1,Ana,Okon,"12 Elm Way, Apt 3",Rivo,Ledia,ana@example.test,2025-01-01T09:00:00.000001+00:00,5\n'
    '2, Bo ,"O\'Dell","7 ""Long"" Road\nSuite 2",Rivo,Ledia,BO@example.test,2025-01-01T09:00:00+00:00,6\n'
    '3,Cy,Vane,,,Ledia,,,7\n'
    ',Nul,Key,1 Way,Rivo,Ledia,n@example.test,2025-01-01T09:00:00+00:00,8\n'
)
RUN2 = (
    '1,Ana,Okon-Reyes,"12 Elm Way, Apt 3",Rivo,Ledia,ana@example.test,2025-01-02T10:00:00+02:00,9\n'
    '2,Bo,Dell,9 Road,Rivo,Ledia,bo@example.test,2025-01-01T08:00:00+00:00,10\n'
)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def write_file(folder, name: str, body: str, header: str = HEADER, age_days: float = 0) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / name
    path.write_text(header + body)
    if age_days:
        t = time.time() - age_days * 86400
        os.utime(path, (t, t))


def new_layout(tmp_path) -> Layout:
    tag = uuid.uuid4().hex[:8]
    return Layout(root=str(tmp_path / "store"), bronze_schema=f"b_{tag}", silver_schema=f"s_{tag}",
                  gold_schema=f"g_{tag}")


@pytest.fixture()
def users(tmp_path):
    folder = tmp_path / "landing" / "users"
    write_file(folder, "run 1.csv", RUN1)
    return folder, FeedSpec(feed="users", source_path=str(folder)), new_layout(tmp_path)


def test_bronze_keeps_text_types_and_lineage(spark, users):
    folder, spec, layout = users
    bronze = layered.ingest_bronze(spark, layout, spec)
    assert bronze.columns[-2:] == ["file_name", "load_timestamp"]
    types = dict(bronze.dtypes)
    assert types["id"] == "bigint" and types["nonsense_column"] == "bigint" and types["timestamp"] == "timestamp"
    rows = {r["id"]: r for r in bronze.collect()}
    assert rows[2]["Person_Name"] == " Bo "
    assert rows[2]["Personal_Address"] == '7 "Long" Road\nSuite 2'
    assert rows[1]["timestamp"].microsecond == 1
    assert rows[3]["timestamp"] is None and rows[3]["city"] is None
    assert {r["file_name"] for r in rows.values()} == {"run%201.csv"}
    assert len({r["load_timestamp"] for r in rows.values()}) == 1


def test_rerun_without_new_files_adds_nothing_and_old_files_are_read(spark, users):
    folder, spec, layout = users
    assert layered.ingest_bronze(spark, layout, spec).count() == 4
    assert layered.ingest_bronze(spark, layout, spec).count() == 4
    write_file(folder, "old.csv", RUN2, age_days=30)
    assert layered.ingest_bronze(spark, layout, spec).count() == 6
    assert layered.ingest_bronze(spark, layout, spec).count() == 6


def test_reordered_header_fails_and_keeps_bronze(spark, users):
    folder, spec, layout = users
    layered.ingest_bronze(spark, layout, spec)
    cols = HEADER.strip().split(",")
    cols[1], cols[2] = cols[2], cols[1]
    write_file(folder, "swapped.csv", "5,A,B,C,D,E,F,2025-01-01T00:00:00+00:00,1\n", header=",".join(cols) + "\n")
    with pytest.raises(Exception) as failure:
        layered.ingest_bronze(spark, layout, spec)
    assert "CSV header does not conform to the schema" in failure_text(spark, failure.value)
    assert spark.read.table(layout.table(layout.bronze_schema, spec.bronze)).count() == 4


def test_malformed_integer_fails_instead_of_null(spark, users):
    folder, spec, layout = users
    layered.ingest_bronze(spark, layout, spec)
    write_file(folder, "bad.csv", "12a,A,B,C,D,E,F,2025-01-01T00:00:00+00:00,1\n")
    with pytest.raises(Exception) as failure:
        layered.ingest_bronze(spark, layout, spec)
    assert "MALFORMED_RECORD_IN_PARSING" in failure_text(spark, failure.value)
    ids = [r["id"] for r in spark.read.table(layout.table(layout.bronze_schema, spec.bronze)).collect()]
    assert len(ids) == 4 and ids.count(None) == 1


def test_silver_drops_lowercases_and_hashes(spark, users):
    _, spec, layout = users
    layered.ingest_bronze(spark, layout, spec)
    silver = layered.cleanse_silver(spark, layout, spec)
    assert silver.columns == ["id", "person_name", "person_surname", "personal_address", "city", "country",
                              "personal_email", "timestamp", "file_name", "load_timestamp"]
    row = {r["id"]: r for r in silver.collect()}[2]
    assert row["person_name"] == " Bo "
    assert row["person_surname"] == sha("O'Dell")
    assert row["personal_address"] == sha('7 "Long" Road\nSuite 2')
    assert row["personal_email"] == sha("BO@example.test")


def test_gold_keeps_latest_instant_per_key_across_runs(spark, users):
    folder, spec, layout = users
    layered.refresh_feed(spark, layout, spec)
    write_file(folder, "run2.csv", RUN2)
    gold = {r["id"]: r for r in layered.refresh_feed(spark, layout, spec).collect()}
    assert len(gold) == 4  # ids 1, 2, 3 and the null key
    assert gold[1]["person_surname"] == sha("Okon-Reyes")  # 10:00+02:00 is after 09:00+00:00
    assert gold[2]["person_name"] == " Bo "  # the later file holds an older row
    assert gold[3]["timestamp"] is None


def test_gold_is_the_same_for_any_arrival_order(spark, tmp_path):
    results = []
    for order in (("a.csv", "b.csv"), ("b.csv", "a.csv"), None):
        folder = tmp_path / f"land-{uuid.uuid4().hex[:6]}"
        layout = new_layout(tmp_path)
        spec = FeedSpec(feed="users", source_path=str(folder))
        files = {"a.csv": RUN1, "b.csv": RUN2}
        if order is None:
            for name, body in files.items():
                write_file(folder, name, body)
            layered.refresh_feed(spark, layout, spec)
        else:
            for name in order:
                write_file(folder, name, files[name])
                layered.refresh_feed(spark, layout, spec)
        gold = spark.read.table(layout.table(layout.gold_schema, spec.gold)).drop("file_name", "load_timestamp")
        results.append(sorted(gold.collect(), key=lambda r: (r["id"] is None, r["id"] or 0)))
    assert results[0] == results[1] == results[2]


def test_summary_counts_and_empty_list(spark, users):
    _, spec, layout = users
    layered.refresh_feed(spark, layout, spec)
    summary = layered.summarize_gold(spark, layout, [spec]).collect()
    assert [tuple(r) for r in summary] == [(4, 3, f"spark_catalog.{layout.gold_schema}.users_clean")]
    empty = layered.summarize_gold(spark, layout, [])
    assert empty.columns == ["table_rows", "unique_ids", "table_name"] and empty.count() == 0


def test_empty_folder_needs_a_schema(spark, tmp_path):
    folder = tmp_path / "empty"
    folder.mkdir()
    layout = new_layout(tmp_path)
    with pytest.raises(EmptyFolderError, match="empty"):
        layered.refresh_feed(spark, layout, FeedSpec(feed="users", source_path=str(folder)))
    schema = "id bigint, v string, timestamp timestamp"
    from pyspark.sql.types import _parse_datatype_string

    spec = FeedSpec(feed="other", source_path=str(folder), schema=_parse_datatype_string(schema))
    summary = layered.refresh_all(spark, layout, [spec]).collect()
    assert [(r[0], r[1]) for r in summary] == [(0, 0)]


def test_settings_are_validated_before_any_write(spark, users):
    _, spec, layout = users
    rows = [("users", ["id"], "timestamp", ["nonsense_column"], ["person_surname"], 256)]
    schema = ("feed string, key_columns array<string>, sequence_column string, drop_columns array<string>, "
              "sensitive_columns array<string>, hash_bits int")
    bad_feed = spark.createDataFrame(rows + [("nope", ["id"], "timestamp", [], [], 256)], schema)
    with pytest.raises(SettingsError, match="unknown feed"):
        layered.refresh_from_settings(spark, bad_feed, {"users": spec.source_path}, layout)
    bad_key = spark.createDataFrame([("users", ["missing"], "timestamp", [], [], 256)], schema)
    with pytest.raises(SettingsError, match="missing"):
        layered.refresh_from_settings(spark, bad_key, {"users": spec.source_path}, layout)
    assert not spark.catalog.tableExists(layout.table(layout.bronze_schema, spec.bronze))
    good = spark.createDataFrame(rows, schema)
    summary = layered.refresh_from_settings(spark, good, {"users": spec.source_path}, layout).collect()
    assert (summary[0][0], summary[0][1]) == (4, 3)


def test_batch_load_is_untyped_and_replaced(spark, users):
    _, spec, layout = users
    layered.batch_load(spark, layout, spec)
    table = layered.batch_load(spark, layout, spec)
    assert table.count() == 4
    assert {t for _, t in table.dtypes} == {"string"}
    assert {r["Person_Name"] for r in table.collect()} >= {" Bo "}


def test_failed_refresh_keeps_the_simple_table(spark, users):
    folder, spec, layout = users
    before = sorted(map(str, layered.batch_load(spark, layout, spec).collect()))
    table = layered.simple_table(layout, spec)
    bad = spark.range(1).selectExpr("CAST(raise_error('broken row') AS STRING) AS id")
    spark.sql(f"DROP VIEW {table.name}")  # as in a new process
    with pytest.raises(Exception, match="broken row"):
        table.replace(bad)
    assert sorted(map(str, spark.read.table(table.name).collect())) == before
    write_file(folder, "run 2.csv", RUN2)
    assert layered.batch_load(spark, layout, spec).count() == len(before) + 2


def test_text_ingest_and_other_key_column(spark, tmp_path):
    write_file(tmp_path / "codes", "a.csv", "00123,2025-01-01T09:00:00+02:00\n", "code,timestamp\n")
    layout = new_layout(tmp_path)
    spec = FeedSpec(feed="codes", source_path=str(tmp_path / "codes"), keys=("code",), infer_types=False)
    summary = layered.refresh_all(spark, layout, [spec]).collect()
    assert [(r.table_rows, r.unique_ids) for r in summary] == [(1, 1)]
    gold = spark.read.table(layout.table(layout.gold_schema, spec.gold)).first()
    assert (gold.code, gold.timestamp) == ("00123", "2025-01-01T09:00:00+02:00")


def test_settings_without_keys_write_nothing(spark, users):
    folder, spec, layout = users
    columns = "feed string, key_columns array<string>, sequence_column string, drop_columns array<string>, sensitive_columns array<string>, hash_bits int"
    settings = spark.createDataFrame([("users", [], "timestamp", [], [], 256)], columns)
    with pytest.raises(SettingsError, match="no key columns"):
        layered.refresh_from_settings(spark, settings, {"users": str(folder)}, layout)
    assert not os.path.exists(layout.root)


def test_gold_that_starts_small_is_merged_in_place(spark, users):
    folder, spec, layout = users
    layered.refresh_feed(spark, layout, spec)
    target = layered.gold_target(layout, spec)
    assert target.table.current(spark).buckets == int(spark.conf.get("spark.sql.shuffle.partitions"))
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {layout.table(layout.silver_schema, spec.silver)}").collect()
    assert not any(r[0] == "Statistics" for r in described)  # stored sizes go stale as the table grows


def test_readers_keep_gold_until_a_rebuild_is_complete(spark, users, monkeypatch):
    folder, spec, layout = users
    layered.refresh_feed(spark, layout, spec)
    name = layout.table(layout.gold_schema, spec.gold)
    before = sorted(map(str, spark.read.table(name).collect()))
    write_file(folder, "run2.csv", RUN2)
    layered.ingest_bronze(spark, layout, spec)
    layered.cleanse_silver(spark, layout, spec)
    merge = GoldTarget.merge

    def merge_and_stop(*args, **kwargs):
        merge(*args, **kwargs)
        raise RuntimeError("stopped after the first merge")

    with monkeypatch.context() as patch:
        patch.setattr(GoldTarget, "merge", merge_and_stop)
        with pytest.raises(Exception, match="stopped after the first merge"):
            layered.rebuild_gold(spark, layout, spec)
    assert sorted(map(str, spark.read.table(name).collect())) == before
    spark.sql(f"DROP VIEW {name}")  # as in a new process
    layered.gold_target(layout, spec).table.declare(spark)
    assert sorted(map(str, spark.read.table(name).collect())) == before
    surnames = {r.id: r.person_surname for r in layered.merge_gold(spark, layout, spec).collect()}
    assert len(surnames) == 4 and surnames[1] == sha("Okon-Reyes")
