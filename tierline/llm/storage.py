"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.plans.layout import fresh_folder


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """``df`` written as Parquet under ``spark.checkpoint.dir`` and read back.

    Later steps read the files, so lost executors cost no recomputation. The
    files stay until the checkpoint folder is cleared, as the result reads them.
    ``compression`` is a Parquet codec (default: the session's); zstd suits texts.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


#: A broadcast table of ids has at most this many rows (16 MB).
MOST_BROADCAST_IDS = 1_000_000


def with_ids(df: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """Rows of ``df`` whose id is among ``ids``, a stored one-column table.

    The ids are counted first: few are broadcast, so ``df`` stays where it is;
    many are joined by shuffling both sides.
    """
    few = ids.count() <= MOST_BROADCAST_IDS
    return df.join(F.broadcast(ids) if few else ids, column, "left_semi")
