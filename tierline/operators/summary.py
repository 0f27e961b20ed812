"""Per-table counts and the stacking of tagged tables.

Every count here is a global aggregate: Spark computes a partial count per
task and merges them in one final task, so only one small row per task
crosses the network whatever the table size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "table_rows bigint, unique_ids bigint, table_name string"

# Log2 of the register count of the HLL sketch behind approximate distinct
# counts: 2^14 registers give a relative standard error of about 0.8%, so a
# 5% error is six standard errors away. The sketch is one binary buffer of
# at most 16 KB per partial aggregate.
HLL_LG_K = 14


def _quoted(name: str):
    return F.col(f"`{name}`")


def table_stats(df: DataFrame, table_name: str, id_column: str = "id") -> DataFrame:
    """``table_rows``, ``unique_ids``, ``table_name`` for one table.

    ``unique_ids`` counts rows whose id is not null. It is not a distinct
    count: it equals one only when the id alone is the table's key.
    """
    return df.agg(
        F.count(F.lit(1)).alias("table_rows"),
        F.count(_quoted(id_column)).alias("unique_ids"),
    ).withColumn("table_name", F.lit(table_name))


def tag_and_union(frames: Sequence[tuple[str, DataFrame]], column: str = "table_name") -> DataFrame:
    """Label each frame's rows with its name and stack them by position.

    Duplicates are kept; output names follow the first frame.
    """
    if not frames:
        raise ValueError("at least one frame is required")
    tagged = [df.withColumn(column, F.lit(name)) for name, df in frames]
    return reduce(DataFrame.union, tagged)


def counts_with_distinct(df: DataFrame, table_name: str, id_column: str = "id") -> DataFrame:
    """Rows, non-null ids and distinct non-null ids of one table.

    The distinct count is exact: Spark de-duplicates ids in a partial
    aggregate on each task before shuffling them by id, so a hot id costs
    one row per task.
    """
    col = _quoted(id_column)
    return df.agg(
        F.count(F.lit(1)).alias("table_rows"),
        F.count(col).alias("unique_ids"),
        F.count_distinct(col).alias("distinct_ids"),
    ).select(F.lit(table_name).alias("table_name"), "table_rows", "unique_ids", "distinct_ids")


def approx_distinct_ids(
    df: DataFrame, table_name: str, id_column: str = "id", lg_k: int = HLL_LG_K
) -> DataFrame:
    """Exact row count next to a sketch estimate of distinct non-null ids.

    Each task builds an HLL sketch of its ids; the sketches are merged in
    one final step without any shuffle by id, so the cost is one scan
    whatever the number or skew of ids. The sketch aggregate keeps a single
    binary buffer, so the scan stays in generated code (the older
    ``approx_count_distinct`` at this precision has too many buffer fields
    for code generation).
    """
    return df.agg(
        F.count(F.lit(1)).alias("table_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(_quoted(id_column), lg_k)).alias("approx_distinct_ids"),
    ).select(F.lit(table_name).alias("table_name"), "table_rows", "approx_distinct_ids")
