"""Column-level transforms shared by every layer.

Each function takes a DataFrame and returns a new one, so steps chain with
``DataFrame.transform``. They work on batch and streaming frames alike and
only rewrite the projection list, so Catalyst collapses a chain of them into
a single ``Project`` with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# SHA-2 digest lengths accepted by Spark's sha2; 0 is an alias of 256.
DIGEST_BITS = (0, 224, 256, 384, 512)


class ColumnNameCollision(ValueError):
    """Two or more columns would share a name after lower-casing."""

    def __init__(self, groups: dict[str, list[str]]):
        self.groups = groups
        detail = "; ".join(f"{low}: {', '.join(names)}" for low, names in groups.items())
        super().__init__(f"column names collide when lower-cased: {detail}")


def with_load_time(
    df: DataFrame, column: str = "load_timestamp", at: datetime | None = None
) -> DataFrame:
    """Stamp each row with its processing time, replacing a column of that name.

    ``current_timestamp`` is evaluated once per query (once per micro-batch in
    a stream), so every row of a batch gets the same value. ``at`` pins the
    value, which makes the column reproducible in checks.
    """
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(column, value)


def with_source_file(
    df: DataFrame,
    column: str = "file_name",
    field: str = "file_name",
    metadata_column: str = "_metadata",
) -> DataFrame:
    """Copy one field of the hidden file-metadata struct onto every row.

    Only file scans expose ``_metadata``, so this belongs directly after the
    read. Spark gives the name URL-encoded (a space becomes ``%20``); it is
    kept that way because decoding would also turn ``+`` into a space.
    """
    return df.withColumn(column, F.col(metadata_column).getField(field))


def name_collisions(columns: Iterable[str]) -> dict[str, list[str]]:
    """Groups of names that differ only in case, keyed by the lower-case name."""
    groups: dict[str, list[str]] = {}
    for name in columns:
        groups.setdefault(name.lower(), []).append(name)
    return {low: sorted(names) for low, names in groups.items() if len(names) > 1}


def lowercase_names(df: DataFrame) -> DataFrame:
    """Lower-case every top-level column name; values, types and order stay.

    ``toDF`` renames by position, so dotted names such as ``A.b`` are handled
    as one name. Names equal after lower-casing raise ``ColumnNameCollision``
    listing every group, before any data is touched.
    """
    clashes = name_collisions(df.columns)
    if clashes:
        raise ColumnNameCollision(clashes)
    return df.toDF(*[c.lower() for c in df.columns])


def _present(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Actual column names matching ``names`` whatever their case."""
    wanted = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() in wanted]


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove the listed columns, matching names case-insensitively.

    Names that match nothing are ignored, so one drop list serves tables of
    different shapes.
    """
    present = _present(df, columns)
    if not present:
        return df
    keep = set(present)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in keep])


def check_digest_bits(bits: int) -> int:
    """Validate a SHA-2 length; raises before any plan is built."""
    if bits not in DIGEST_BITS:
        raise ValueError(f"unsupported SHA-2 digest length {bits}; use one of {DIGEST_BITS}")
    return bits


def digest(column: Column | str, bits: int = 256, data_type=None) -> Column:
    """Lower-case hex SHA-2 digest of a value's UTF-8 text; null stays null.

    Values other than text or bytes are hashed by their string form, so an
    integer 7 gives the digest of ``"7"``.
    """
    check_digest_bits(bits)
    col = F.col(column) if isinstance(column, str) else column
    if data_type is not None and not isinstance(data_type, (StringType, BinaryType)):
        col = col.cast("string")
    return F.sha2(col, bits)


def hash_columns(
    df: DataFrame, columns: Iterable[str], bits: int = 256, column_bits: Mapping[str, int] | None = None
) -> DataFrame:
    """Replace each listed column that exists by its SHA-2 digest, in place.

    ``column_bits`` gives single columns a digest length other than ``bits``.
    Matching ignores case, so the step is safe before or after
    ``lowercase_names``. With no listed column present the frame is returned
    unchanged. Digests are unsalted: this pseudonymises values, it does not
    make them anonymous.
    """
    lengths = {name.lower(): check_digest_bits(b) for name, b in (column_bits or {}).items()}
    check_digest_bits(bits)
    types = {f.name: f.dataType for f in df.schema.fields}
    present = _present(df, columns)
    if not present:
        return df
    return df.withColumns({c: digest(F.col(f"`{c}`"), lengths.get(c.lower(), bits), types[c]) for c in present})
