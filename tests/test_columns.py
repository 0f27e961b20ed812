"""Column transforms: load time, file lineage, names, drops and digests."""

from __future__ import annotations

import hashlib
from datetime import datetime

import pytest

from tierline.functions.columns import (
    ColumnNameCollision,
    digest,
    drop_columns,
    hash_columns,
    lowercase_names,
    name_collisions,
    with_load_time,
    with_source_file,
)
from tierline.sources.files import read_files

ABC_SHA256 = "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_known_digests_and_null(spark):
    df = spark.createDataFrame([("abc",), ("",), (None,)], "s string")
    got = [r[0] for r in hash_columns(df, ["S"]).collect()]
    assert got == [ABC_SHA256, EMPTY_SHA256, None]


def test_integers_hash_by_decimal_text(spark):
    df = spark.createDataFrame([(7, "x")], "n bigint, s string")
    row = hash_columns(df, ["n"]).first()
    assert row["n"] == hashlib.sha256(b"7").hexdigest()
    assert row["s"] == "x"


@pytest.mark.parametrize("bits", [224, 256, 384, 512, 0])
def test_digest_lengths(spark, bits):
    df = spark.createDataFrame([("Grüße, \"x\"\n",)], "s string")
    got = df.select(digest("s", bits)).first()[0]
    algo = {0: "sha256", 224: "sha224", 256: "sha256", 384: "sha384", 512: "sha512"}[bits]
    assert got == hashlib.new(algo, "Grüße, \"x\"\n".encode()).hexdigest()


def test_unsupported_length_fails_before_any_row(spark):
    df = spark.createDataFrame([("a",)], "s string")
    with pytest.raises(ValueError):
        hash_columns(df, ["s"], bits=128)


def test_absent_columns_leave_the_frame_unchanged(spark):
    df = spark.createDataFrame([(1, "a")], "id bigint, s string")
    assert hash_columns(df, ["nope"]) is df
    assert drop_columns(df, ["nope"]) is df
    assert drop_columns(df, []) is df


def test_hash_before_lowercasing_still_hashes(spark):
    df = spark.createDataFrame([("1 Main St",)], "Personal_Address string")
    row = lowercase_names(hash_columns(df, ["personal_address"])).first()
    assert row["personal_address"] == hashlib.sha256(b"1 Main St").hexdigest()


def test_drop_matches_any_case_and_keeps_order(spark):
    df = spark.createDataFrame([(1, "b", "t", 3)], "k bigint, p_brand string, P_Type string, z int")
    assert drop_columns(df, ["P_BRAND", "p_type", "missing"]).columns == ["k", "z"]


def test_lowercase_names_keeps_values_and_dotted_names(spark):
    df = spark.createDataFrame([(1, "x")], "`A.b` bigint, MiXed string")
    out = lowercase_names(df)
    assert out.columns == ["a.b", "mixed"]
    assert out.first()[0] == 1
    assert lowercase_names(out).columns == out.columns


def test_lowercase_collisions_are_all_reported(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "city int, x int, y int, z int").toDF("city", "CITY", "Name", "NAME")
    with pytest.raises(ColumnNameCollision) as err:
        lowercase_names(df)
    assert err.value.groups == {"city": ["CITY", "city"], "name": ["NAME", "Name"]}
    assert name_collisions(["a", "b"]) == {}


def test_load_time_replaces_existing_column(spark):
    at = datetime(2026, 1, 2, 3, 4, 5)
    df = spark.createDataFrame([(1, datetime(1999, 1, 1))], "k int, load_timestamp timestamp")
    out = with_load_time(df, at=at)
    assert out.columns == ["k", "load_timestamp"]
    assert out.first()["load_timestamp"] == at


def test_load_time_is_one_value_per_query(spark):
    before = datetime.now()
    rows = with_load_time(spark.range(0, 2000, numPartitions=8)).select("load_timestamp").distinct().collect()
    assert len(rows) == 1 and rows[0][0] >= before.replace(microsecond=0)


def test_source_file_name_is_url_encoded(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "f 1+(x).csv").write_text("k\n1\n2\n")
    df = read_files(spark, str(folder))
    assert {r[0] for r in with_source_file(df).select("file_name").collect()} == {"f%201+(x).csv"}
    assert with_source_file(df, column="src").columns == ["k", "src"]
