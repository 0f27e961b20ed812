"""Reading landing folders in batch or as a stream, and appending to them.

CSV defaults in Spark lose data in several ways: the writer trims padding
and keeps timestamps to the millisecond, the reader splits quoted line
breaks into rows, binds columns by position whatever the header says and
turns malformed values into nulls. The option sets below close each of
those holes, and both directions use them so a write followed by a read
gives back the same values.

Quoted line breaks force ``multiLine``, which reads each file in one task.
That is the price of exact text; landing folders are many moderate files,
so the scan still spreads over the cluster by file.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType, StringType, StructField, StructType

from tierline.sources.folders import children, join_path, read_text

# Timestamps are written with six fraction digits, with the offset for
# instants and without it for local date-times.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Stands for a value that is absent, not for a quoted empty text.
    "nullValue": "\x00null\x00",
}

# Options that make a typed read strict: the header must match the schema
# by name, and a value that does not fit its type fails the read.
STRICT_READ_OPTIONS = {"enforceSchema": "false", "mode": "FAILFAST"}

# The column that holds the text of a line that doesn't fit, null for other lines.
UNFIT_LINE = "_unfit_line"

# Options that keep such lines; the header must still match.
KEEP_UNFIT_OPTIONS = {"enforceSchema": "false", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": UNFIT_LINE}

# Streamed folders accept files of any modification time, so a late
# delivery of an old file is still read (the default skips files a week
# older than the newest seen).
STREAM_MAX_FILE_AGE = "36500d"


# Codec of the stored tables. Digests are hexadecimal text, which it halves and Spark's default leaves as it is.
COMPRESSION = "zstd"


#: Spark lists the files of a micro-batch with one task for each, up to this number.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class EmptyFolderError(ValueError):
    """A folder has no data files and no schema was supplied."""


def _reader_options(fmt: str, header: bool, extra: dict | None) -> dict:
    opts = dict(CSV_READ_OPTIONS) if fmt == "csv" else {}
    if fmt == "csv":
        opts["header"] = "true" if header else "false"
    opts.update(extra or {})
    return opts


def read_files(
    spark: SparkSession,
    path: str | list[str],
    fmt: str = "csv",
    header: bool = True,
    schema: StructType | str | None = None,
    infer_schema: bool = False,
    options: dict | None = None,
) -> DataFrame:
    """Batch scan of every file in a folder, or of the listed files.

    Without a schema or inference every CSV column is a string holding the
    text as landed. With a schema, headers are checked by name and bad
    values fail the read.
    """
    opts = _reader_options(fmt, header, options)
    reader = spark.read.format(fmt).options(**opts)
    if schema is not None:
        if fmt == "csv":
            reader = reader.options(**STRICT_READ_OPTIONS)
        reader = reader.schema(schema)
    elif infer_schema:
        reader = reader.option("inferSchema", "true")
    return reader.load(path)


def widen_integers(schema: StructType) -> StructType:
    """Make every integral column a bigint, so later files cannot overflow it."""
    fields = []
    for f in schema.fields:
        t = f.dataType
        if isinstance(t, (IntegerType, ShortType, ByteType)):
            t = LongType()
        fields.append(StructField(f.name, t, True, f.metadata))
    return StructType(fields)


def infer_schema(
    spark: SparkSession,
    path: str,
    fmt: str = "csv",
    header: bool = True,
    options: dict | None = None,
    infer_types: bool = True,
) -> StructType:
    """Names from the header and types from the values of all files.

    Without ``infer_types`` every CSV column is text. Integral columns are widened to bigint. An empty folder raises
    ``EmptyFolderError`` naming it.
    """
    opts = _reader_options(fmt, header, options)
    opts["inferSchema"] = "true" if infer_types else "false"
    try:
        schema = spark.read.format(fmt).options(**opts).load(path).schema
    except Exception as exc:
        if "UNABLE_TO_INFER_SCHEMA" in str(exc) or "PATH_NOT_FOUND" in str(exc):
            raise EmptyFolderError(
                f"cannot infer a schema: no data files in {path} and no schema supplied"
            ) from exc
        raise
    if not schema.fields:
        raise EmptyFolderError(f"cannot infer a schema: no data files in {path}")
    return widen_integers(schema)


def load_schema(spark: SparkSession, schema_path: str) -> StructType | None:
    """A schema saved by ``save_schema``, or None if there is none; no Spark job is run."""
    parts = [n for n in children(spark, schema_path) if not n.startswith(("_", "."))]
    texts = [read_text(spark, join_path(schema_path, n)) for n in parts]
    return StructType.fromJson(json.loads("".join(texts))) if any(texts) else None


def save_schema(spark: SparkSession, schema: StructType, schema_path: str) -> None:
    """Store a schema as one line of JSON text in a folder of its own.

    The folder is written once; an existing one is an error, never replaced.
    """
    spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.mode(
        "errorifexists"
    ).text(schema_path)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "csv",
    header: bool = True,
    options: dict | None = None,
    max_files_per_trigger: int | None = None,
    keep_unfit: bool = False,
) -> DataFrame:
    """Incremental scan: each new file of the folder is read once.

    Progress lives in the checkpoint of the query that consumes the frame.
    Typed CSV reads are strict, as in ``read_files``. With ``keep_unfit``, CSV lines
    with a value of another type, or with more or fewer fields than the schema, don't
    fail the read: a last column, ``UNFIT_LINE``, holds their text.

    Where the session doesn't say how many tasks list files, it is set to twice its
    cores: a task for each of thousands of small files costs more than their listing.
    """
    default = "10000"
    if spark.conf.get(LISTING_TASKS, default) == default:
        spark.conf.set(LISTING_TASKS, str(2 * spark.sparkContext.defaultParallelism))
    opts = _reader_options(fmt, header, options)
    if keep_unfit:
        if fmt != "csv":
            raise ValueError(f"lines that don't fit can be kept for CSV files only, not for {fmt}")
        opts.update(KEEP_UNFIT_OPTIONS)
        schema = StructType([*schema.fields, StructField(UNFIT_LINE, StringType())])
    elif fmt == "csv":
        opts.update(STRICT_READ_OPTIONS)
    opts["maxFileAge"] = STREAM_MAX_FILE_AGE
    if max_files_per_trigger:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return spark.readStream.format(fmt).options(**opts).schema(schema).load(path)


def unfit_lines(lines: DataFrame, schema: StructType, options: dict | None = None) -> DataFrame:
    """The lines of ``stream_files`` that don't fit, each with its first fault.

    ``column_name`` and ``value`` are the first column whose text is not of its type
    in ``schema``, and that text; both are null where the number of fields is wrong.
    ``record`` is the line's text. Columns that ``schema`` doesn't have stay.
    """
    names = [n.replace("`", "``") for n in schema.names]
    as_text = ", ".join(f"`{n}` string" for n in [*names, UNFIT_LINE])
    fields = F.from_csv(UNFIT_LINE, as_text, {**_reader_options("csv", False, options), **KEEP_UNFIT_OPTIONS})
    faults = [
        F.when(F.col(f"_fields.`{n}`").isNotNull() & F.col(f"`{n}`").isNull(),
               F.struct(F.lit(name).alias("column_name"), F.col(f"_fields.`{n}`").alias("value")))
        for name, n in zip(schema.names, names, strict=True)
    ]
    fault = F.when(F.col(f"_fields.{UNFIT_LINE}").isNull(), F.coalesce(*faults))
    others = [f"`{c}`" for c in lines.columns if c not in (*schema.names, UNFIT_LINE)]
    return (
        lines.where(F.col(UNFIT_LINE).isNotNull())
        .withColumn("_fields", fields)
        .withColumn("_fault", fault)
        .select("_fault.column_name", "_fault.value", F.col(UNFIT_LINE).alias("record"), *others)
    )


def append_csv(df: DataFrame, path: str, options: dict | None = None) -> None:
    """Append a frame to a folder as new headered CSV files."""
    opts = dict(CSV_WRITE_OPTIONS)
    opts.update(options or {})
    df.write.mode("append").options(**opts).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by ``append_csv`` back with known column types."""
    return read_files(spark, path, "csv", True, schema)


def file_row_counts(df: DataFrame, column: str = "file_name") -> DataFrame:
    """Rows per source file, for reconciling a folder against a table."""
    return df.groupBy(F.col(column)).agg(F.count(F.lit(1)).alias("rows"))
