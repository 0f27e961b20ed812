"""Exact top-k inner-product search by histogram selection.

All scores are computed, never stored. Passes over the candidates narrow each
query's k-th best score down: a pass counts scores in bins, coarse at first, and
the next splits the bin that holds the k-th score. The last pass keeps the
scores that reach it and settles ties by the smaller id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bits dropped from a score to get its bin, pass by pass.
BIN_BITS = (14, 7, 0)
#: Scores held at once in a task.
BLOCK_SCORES = 1 << 22


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding as doubles, without vectors that can't be scored.

    Null ids and vectors, empty vectors and those with null, NaN or infinite
    components are left out.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", vector.alias("embedding")).where(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.coalesce(finite, F.lit(False))
    )


def _whole(batch: pa.RecordBatch, width: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scaled-down whole components of the vectors with that width."""
    vectors = batch.column("embedding")
    keep = pc.equal(pc.list_value_length(vectors), width)
    ids = np.asarray(batch.column("vec_id").filter(keep), np.int64)
    values = np.asarray(vectors.filter(keep).flatten(), np.float64)
    return ids, np.floor(values * scale).reshape(len(ids), width)


def _scores(batches, queries: np.ndarray, query_ids: np.ndarray, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of candidate ids and their scores by query; a query's own row has the least score."""
    rows = max(1, BLOCK_SCORES // len(queries))
    for batch in batches:
        ids, values = _whole(batch, queries.shape[1], scale)
        for at in range(0, len(ids), rows):
            # float64 holds these whole numbers and their sums exactly
            scores = (queries @ values[at : at + rows].T).astype(np.int64)
            scores[query_ids[:, None] == ids[at : at + rows]] = np.iinfo(np.int64).min
            yield ids[at : at + rows], scores


def _best_bins(queries, query_ids, floors, bits: int, k: int, scale: int) -> Callable:
    """Per task and query, the counts of its highest bins, as far as the k-th score."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full((len(queries), k), np.iinfo(np.int64).min)
        for _, scores in _scores(batches, queries, query_ids, scale):
            if scores.shape[1] > k:
                scores = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k:]
            best = np.partition(np.concatenate([best, scores], axis=1), scores.shape[1], axis=1)[:, -k:]
        query, place = np.nonzero(best > np.maximum(floors, np.iinfo(np.int64).min)[:, None])
        bins = best[query, place] >> bits
        found, counts = np.unique(np.stack([query, bins], axis=1), axis=0, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found[:, 0]), pa.array(found[:, 1]), pa.array(counts)], names=["query", "bin", "n"]
        )

    return count


def _best_rows(queries, query_ids, floors, k: int, scale: int) -> Callable:
    """Per task and query, the k best of the rows that reach the query's k-th score."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 3), np.int64)
        for ids, scores in _scores(batches, queries, query_ids, scale):
            query, row = np.nonzero(scores > floors[:, None])
            held = np.concatenate([held, np.stack([query, -scores[query, row], ids[row]], axis=1)])
            held = held[np.lexsort((held[:, 2], held[:, 1], held[:, 0]))]
            first = np.searchsorted(held[:, 0], held[:, 0])
            held = held[np.arange(len(held)) - first < k]
        yield pa.RecordBatch.from_arrays(
            [pa.array(query_ids[held[:, 0]]), pa.array(held[:, 2]), pa.array(-held[:, 1])],
            names=["query_id", "vec_id", "score"],
        )

    return pick


def _search_block(candidates: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int, scale: int) -> DataFrame:
    """The k best candidates of a block of queries of one width."""
    floors = np.full(len(queries), np.iinfo(np.int64).min)  # scores must be above these
    for bits in BIN_BITS:
        bins = candidates.mapInArrow(_best_bins(queries, query_ids, floors, bits, k, scale), "query long, bin long, n long")
        above = Window.partitionBy("query").orderBy(F.desc("bin"))
        kth = (
            bins.groupBy("query", "bin")
            .agg(F.sum("n").alias("n"))
            .withColumn("n", F.sum("n").over(above))
            .where(F.col("n") >= k)
            .groupBy("query")
            .agg(F.max("bin").alias("bin"))
        )
        for r in kth.collect():  # one number for each query of the block
            floors[r["query"]] = max(floors[r["query"]], (r["bin"] << bits) - 1)
    return candidates.mapInArrow(_best_rows(queries, query_ids, floors, k, scale), "query_id long, vec_id long, score long")


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, block_queries: int = 4096
) -> DataFrame:
    """The k vectors with the highest inner product for each query vector.

    Both tables have vec_id and embedding; components count as
    floor(scale * x). A vector is no answer to a query with its own id, nor to
    one of another width. Returns query_id, rank (from 1), vec_id and score,
    ties to the smaller vec_id; queries with fewer than k answers get those.
    Unusable vectors (see ``usable_vectors``) take no part. Repeated query rows
    are answered once, repeated candidates count each. Queries are taken in
    blocks of ``block_queries``, each held by every task.
    """
    spark = vectors.sparkSession
    candidates = usable_vectors(vectors)
    asked = usable_vectors(queries).dropDuplicates(["vec_id"])
    groups = (
        asked.withColumn("width", F.size("embedding"))
        .groupBy("width")
        .agg(F.count("*").alias("n"))
        .orderBy("width")
        .collect()
    )
    found = None
    for width, n in groups:
        parts = -(-n // block_queries)
        for part in range(parts):
            mine = (F.size("embedding") == width) & (F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part)
            block = asked.where(mine).toArrow()
            if not block.num_rows:
                continue
            query_ids, values = _whole(block.combine_chunks().to_batches()[0], width, scale)
            best = _search_block(candidates, query_ids, values, k, scale)
            found = best if found is None else found.unionAll(best)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
