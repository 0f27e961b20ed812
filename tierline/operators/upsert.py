"""Keyed reduction of a change feed to the current row per key.

A change feed here is a set of full rows with a key and a sequence column
(no operation column). The current state of a key is its row with the
greatest sequence value. To make the answer independent of arrival order,
batching and replays, ties are broken by a total order on the row:

1. the sequence value, as an instant (text is parsed, offset applied);
   a null or unparseable sequence loses to any value;
2. for a text sequence, the text itself;
3. the explicit ``tie_breakers``, then every other orderable column in
   schema order, except the key and the audit columns;
4. the audit columns last, so equal rows still pick one deterministically.

Every comparison is "greatest first, nulls last", text by code point.

The reduction is ``max(struct(rank...))`` grouped by key, from which the row is
read back; columns without an order, such as maps, ride along. Spark
plans it as a partial aggregate before the shuffle and a final one after,
so each map task sends at most one row per key: a hot key holding a third
of all rows is collapsed on the map side instead of landing whole in one
task. Because ``max`` over a total order is associative, commutative and
idempotent, merging a batch into a stored state with the same function
gives the same result as reducing all rows at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructType, VariantType

AUDIT_COLUMNS = ("file_name", "load_timestamp")

_RANK, _REST = "__rank", "__rest"


def _quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def _orderable(data_type: DataType) -> bool:
    if isinstance(data_type, (MapType, VariantType)):
        return False
    if isinstance(data_type, StructType):
        return all(_orderable(f.dataType) for f in data_type.fields)
    return True


def instant(column: Column) -> Column:
    """Instant denoted by an ISO-8601 text, offset applied; null if unparseable."""
    return F.try_to_timestamp(column)


def rank_columns(
    df: DataFrame,
    keys: Sequence[str],
    sequence: str,
    tie_breakers: Sequence[str] = (),
    audit_columns: Sequence[str] = AUDIT_COLUMNS,
) -> list[Column]:
    """The ordering terms of the module docstring, most significant first."""
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in [*keys, sequence, *tie_breakers] if c not in types]
    if missing:
        raise ValueError(f"columns not in the frame: {missing}; have {df.columns}")
    seq = _quoted(sequence)
    terms: list[Column] = []
    if isinstance(types[sequence], StringType):
        terms += [instant(seq).alias("__instant"), seq]
    else:
        terms.append(seq)
    used = {*keys, sequence, *tie_breakers}
    audit = [c for c in audit_columns if c in types and c not in used]
    used |= set(audit)
    rest = [c for c in df.columns if c not in used and _orderable(types[c])]
    terms += [_quoted(c) for c in [*tie_breakers, *rest, *audit]]
    return terms


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    sequence: str,
    tie_breakers: Sequence[str] = (),
    audit_columns: Sequence[str] = AUDIT_COLUMNS,
) -> DataFrame:
    """One row per distinct key: the row ranked first by the module's order.

    Null keys form one group (per key column), like any other value. The
    output has the input's columns, in order, with the kept row's values.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("at least one key column is required")
    rank, rest = _row(df, keys, sequence, tie_breakers, audit_columns)
    best = df.groupBy(*[_quoted(k) for k in keys]).agg(
        F.max(rank).alias(_RANK), *([F.max_by(rest, rank).alias(_REST)] if rest is not None else [])
    )
    # Key columns come from the grouping, so the result keeps the aggregate's
    # hash partitioning on the keys and a following join on them needs no
    # further shuffle.
    return best.select(*_columns(df, keys))


def _row(df: DataFrame, keys: Sequence[str], sequence: str, tie_breakers, audit_columns) -> tuple[Column, Column | None]:
    """A row without its keys as two structs: what ranks it, and the columns that have no order."""
    rank = rank_columns(df, keys, sequence, tie_breakers, audit_columns)
    rest = [_quoted(f.name) for f in df.schema.fields if f.name not in keys and not _orderable(f.dataType)]
    return F.struct(*rank), F.struct(*rest) if rest else None


def _columns(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """The columns of ``df`` from its keys and the structs of ``_row``."""
    return [
        _quoted(f.name) if f.name in keys else F.col(_RANK if _orderable(f.dataType) else _REST).getField(f.name).alias(f.name)
        for f in df.schema.fields
    ]


def _ranked(df: DataFrame, keys: Sequence[str], sequence: str, tie_breakers, audit_columns) -> DataFrame:
    """Keys and the structs of ``_row``."""
    rank, rest = _row(df, keys, sequence, tie_breakers, audit_columns)
    return df.select(*[_quoted(k) for k in keys], rank.alias(_RANK), *([rest.alias(_REST)] if rest is not None else []))


def merge_latest(
    current: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    sequence: str,
    tie_breakers: Sequence[str] = (),
    audit_columns: Sequence[str] = AUDIT_COLUMNS,
    one_per_key: bool = False,
) -> DataFrame:
    """Fold a batch of changes into a state holding one row per key.

    Gives the same rows as ``latest_by_key(current.union(changes))``, but
    only the changes are shuffled: they are first reduced to one row per key
    (hot keys collapse on the map side), then full-outer-joined by key with
    the state, and each key keeps the greater of its two rows. When the
    state is a table bucketed by the keys, its side of the join is read in
    place with no exchange. Rows with a null in any key part cannot meet in
    an equi-join, so they are reduced on their own and added back.
    ``one_per_key`` says that the changes come from ``latest_by_key`` already.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("at least one key column is required")
    columns = current.columns
    changes = changes.select(*[_quoted(c) for c in columns])
    reduced = changes if one_per_key else latest_by_key(changes, keys, sequence, tie_breakers, audit_columns)
    any_null = reduce(lambda a, b: a | b, [_quoted(k).isNull() for k in keys])

    old = _ranked(current.where(~any_null), keys, sequence, tie_breakers, audit_columns).alias("o")
    new = _ranked(reduced.where(~any_null), keys, sequence, tie_breakers, audit_columns).alias("n")
    on = [F.col(f"o.`{k}`") == F.col(f"n.`{k}`") for k in keys]
    newer = F.col(f"o.{_RANK}").isNull() | (F.col(f"n.{_RANK}") > F.col(f"o.{_RANK}"))
    matched = old.join(new, on, "full_outer").select(
        *[F.coalesce(F.col(f"o.`{k}`"), F.col(f"n.`{k}`")).alias(k) for k in keys],
        *[F.when(newer, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in old.columns if c in (_RANK, _REST)],
    ).select(*_columns(current, keys))

    null_keys = latest_by_key(
        current.where(any_null).unionByName(reduced.where(any_null)), keys, sequence, tie_breakers, audit_columns
    )
    return matched.unionByName(null_keys)
