"""What changed between two states of a keyed table.

Both states hold one row per key (two gold versions, say). Keys are
matched with a full outer join on the key columns; when both states are
tables bucketed by those keys the join reads them in place with no
exchange. Keys with a null part cannot meet in an equi-join, so those rows
(at most one per state and null pattern) are compared on their own.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType

from tierline.operators.upsert import AUDIT_COLUMNS

CHANGE_COLUMNS = ("inserted", "updated", "unchanged", "removed")
_COUNTED_AS = {"insert": "inserted", "update": "updated", "unchanged": "unchanged", "delete": "removed"}


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _comparable(name: str, kind: DataType) -> Column:
    """The column itself, or a map's entries in the order of its keys."""
    return F.array_sort(F.map_entries(_q(name))) if isinstance(kind, MapType) else _q(name)


def compare_states(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    ignore: Sequence[str] = AUDIT_COLUMNS,
) -> DataFrame:
    """``change`` and the row for every key of either state.

    ``change`` is insert, update, unchanged or delete; the row is that of
    ``after``, or of ``before`` for a deleted key. Rows are compared on every
    column except ``ignore`` (the audit columns by default), nulls equal to nulls.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("at least one key column is required")
    types = {f.name: f.dataType for f in after.schema.fields}
    compared = [c for c in after.columns if c not in keys and c not in set(ignore)]
    has_null = reduce(lambda a, b: a | b, [_q(k).isNull() for k in keys])

    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.select(
            *[_q(k).alias(f"{tag}{i}") for i, k in enumerate(keys)],
            F.struct(F.lit(True), *[_comparable(c, types[c]) for c in compared]).alias(f"{tag}values"),
            F.struct(*[_q(c) for c in after.columns]).alias(f"{tag}row"),
        )

    def match(nulls: bool) -> DataFrame:
        rows = has_null if nulls else ~has_null
        on = [F.col(f"b{i}").eqNullSafe(F.col(f"a{i}")) if nulls else F.col(f"b{i}") == F.col(f"a{i}") for i in range(len(keys))]
        return side(before.where(rows), "b").join(side(after.where(rows), "a"), on, "full_outer")

    change = (
        F.when(F.col("brow").isNull(), "insert").when(F.col("arow").isNull(), "delete")
        .when(F.col("bvalues").eqNullSafe(F.col("avalues")), "unchanged").otherwise("update")
    )
    both = match(False).unionByName(match(True))
    return both.select(change.alias("change"), F.coalesce("arow", "brow").alias("row")).select("change", "row.*")


def key_changes(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    ignore: Sequence[str] = AUDIT_COLUMNS,
) -> DataFrame:
    """One row: keys inserted, updated, unchanged and removed from before to after."""
    return count_changes(compare_states(before, after, keys, ignore))


def count_changes(changes: DataFrame) -> DataFrame:
    """The counts of ``key_changes`` from the rows of ``compare_states``."""
    return changes.agg(*[F.count_if(F.col("change") == c).alias(name) for c, name in _COUNTED_AS.items()])
