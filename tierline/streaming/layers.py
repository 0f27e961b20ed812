"""Append-only streaming layers: bronze ingest and silver cleanse.

Both are Structured Streaming queries with their own checkpoint. They run
with ``availableNow``: each call processes what arrived since the last one
and stops, so a scheduler can call them like batch jobs while the
checkpoint keeps exactly-once progress across calls, failures and new
processes. The Parquet sink writes a commit log next to the data, so
readers only ever see files of committed micro-batches, and a batch that
fails (a malformed value, a wrong header) leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierline.functions.columns import (
    drop_columns,
    hash_columns,
    lowercase_names,
    with_load_time,
    with_source_file,
)
from tierline.sources.files import COMPRESSION, stream_files


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query and re-raise its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}") from error
    return query


def write_stream_table(
    df: DataFrame,
    table: str,
    path: str,
    checkpoint: str,
    name: str | None = None,
) -> StreamingQuery:
    """Append a streaming frame to a path-backed Parquet table and wait.

    A table of that name registered at another location is refused rather
    than written into.
    """
    check_location(df.sparkSession, table, path)
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("compression", COMPRESSION)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = run_to_end(writer.toTable(table))
    df.sparkSession.catalog.refreshTable(table)
    return query


def table_location(spark: SparkSession, table: str) -> str | None:
    """Storage location of a catalog table, or None if it is not registered."""
    if not spark.catalog.tableExists(table):
        return None
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect():
        if row[0] == "Location":
            return row[1]
    return None


def _same_path(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        for prefix in ("file://", "file:"):
            if p.startswith(prefix):
                p = p[len(prefix):]
        return p.rstrip("/")

    return norm(a) == norm(b)


def check_location(spark: SparkSession, table: str, path: str) -> None:
    location = table_location(spark, table)
    if location is not None and not _same_path(location, path):
        raise ValueError(f"table {table} is registered at {location}, not at {path}")


def point_table(spark: SparkSession, table: str, path: str, schema: StructType) -> None:
    """Register ``table`` at ``path``, in place of any other location it had; files stay."""
    location = table_location(spark, table)
    if location is not None and _same_path(location, path):
        return
    columns = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema.fields)
    quoted = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{quoted}'")


def bronze_frame(
    spark: SparkSession,
    source_path: str,
    schema: StructType,
    fmt: str = "csv",
    header: bool = True,
    options: dict | None = None,
    max_files_per_trigger: int | None = None,
    keep_unfit: bool = False,
) -> DataFrame:
    """New files of a landing folder, with their file name and load time.

    With ``keep_unfit``, lines that don't fit the schema come along (see ``stream_files``).
    """
    raw = stream_files(spark, source_path, schema, fmt, header, options, max_files_per_trigger, keep_unfit)
    return raw.transform(with_source_file).transform(with_load_time)


def silver_frame(
    bronze: DataFrame,
    drop: Sequence[str] = ("nonsense_column",),
    sensitive: Sequence[str] = ("personal_email", "personal_address", "person_surname"),
    bits: int = 256,
    column_bits: Mapping[str, int] | None = None,
) -> DataFrame:
    """Drop junk, lower-case names, then hash personal columns.

    Drop and hash lists match names whatever their case, so the order of
    the steps cannot let a personal column through in clear text.
    """
    return (
        bronze.transform(lambda df: drop_columns(df, drop))
        .transform(lowercase_names)
        .transform(lambda df: hash_columns(df, sensitive, bits, column_bits))
    )
