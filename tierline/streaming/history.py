"""Every version of each key with the time span in which it was valid.

A version is valid from its own instant to the key's next greater one. A late row
takes its place in time and so shortens the version before it; a merge therefore
sets the spans anew, for the keys' buckets that the batch touches. As the versions of
a key are a set, arrival order, repeats and replays don't matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tierline.operators.upsert import AUDIT_COLUMNS, instant, latest_by_key
from tierline.streaming.gold import Merge


def valid_spans(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``valid_to``, the next ``valid_from`` of the same keys (null for the last version).

    A version without ``valid_from`` stands only where its keys have no other.
    Spark sorts by key and instant and looks one row ahead, so a key with very many
    versions streams through its task.
    """
    by_time = Window.partitionBy(*[f"`{k}`" for k in keys]).orderBy(F.col("valid_from").asc_nulls_first())
    spans = versions.withColumn("valid_to", F.lead("valid_from").over(by_time))
    return spans.where("valid_from IS NOT NULL OR valid_to IS NULL")


def keep_history(schema: StructType, keys: Sequence[str], sequence: str, tie_breakers: Sequence[str] = ()) -> Merge:
    """Merge rows of ``schema`` into a history with one row for each key and instant.

    Of several rows with one key and instant, the one stays that would be the current
    row. ``valid_from`` takes the place of ``sequence``, unless that is text, which
    stays beside it. Audit columns are left out.
    """
    is_text = isinstance(schema[sequence].dataType, StringType)
    left_out = {*AUDIT_COLUMNS, *(() if is_text else (sequence,))}
    columns = [f for f in schema.fields if f.name not in left_out]
    start = instant(F.col(f"`{sequence}`")) if is_text else F.col(f"`{sequence}`")
    order = sequence if is_text else "valid_from"

    def one_per_instant(rows: DataFrame) -> DataFrame:
        return latest_by_key(rows, [*keys, "valid_from"], order, tie_breakers)

    def reduce(batch: DataFrame) -> DataFrame:
        return one_per_instant(batch.select(*[F.col(f"`{f.name}`") for f in columns], start.alias("valid_from")))

    def fold(current: DataFrame, changes: DataFrame) -> DataFrame:
        return valid_spans(one_per_instant(current.drop("valid_to").unionByName(changes)), keys)

    kind = "timestamp" if is_text else schema[sequence].dataType
    times = StructType().add("valid_from", kind).add("valid_to", kind)
    return Merge(reduce, fold, StructType([*[StructField(f.name, f.dataType) for f in columns], *times.fields]))
