"""Groups of near-duplicate embeddings, found with small-world graphs.

Equal vectors are first counted as one. The others are dealt to shards by a hash, and
each shard gets a graph (see ``graph_search``). Every shard is then asked for the
neighbours of its own vectors and those of all later shards, so each pair can be found
once. Tasks take one pair of shards. They compare samples with all vectors of the shard
and widen the beam until enough links are found. Where a beam is full of links, more may
lie beyond it: such vectors are compared with the whole shard. Cosines of all candidates
are computed again in double precision.

A task returns counts and, instead of all links, each vector's group within the task;
the groups are united afterwards. So large groups of copies take one row per vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.components import components
from tierline.llm.graph_search import BLOCK, Graph
from tierline.llm.storage import stored
from tierline.llm.vectors import usable_vectors

#: Similarities in single precision are off by less than this.
SLACK = 1e-5
#: Vectors of each kind that a beam is tried with.
SAMPLE = 256
#: Similarities held at once when vectors are compared with a whole shard.
BLOCK_SIMS = 1 << 22

SHARDS = "width int, shard int, nodes binary, copies binary, vectors binary, layers array<binary>"
FOUND = "node long, n long, root long"


def _build(table: pa.Table) -> pa.Table:
    """One row with a shard's unit vectors in the order of their graph, and its layers."""
    width, shard = table["width"][0], table["shard"][0]
    rows = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of extreme components would leave the range
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    graph = Graph.build(rows.astype(np.float32))
    nodes, copies = (table[c].to_numpy()[graph.order].tobytes() for c in ("node", "copies"))
    row = {"width": width.as_py(), "shard": shard.as_py(), "nodes": nodes, "copies": copies,
           "vectors": rows[graph.order].tobytes(), "layers": [layer.tobytes() for layer in graph.layers]}
    schema = pa.schema([("width", pa.int32()), ("shard", pa.int32()), ("nodes", pa.binary()), ("copies", pa.binary()),
                        ("vectors", pa.binary()), ("layers", pa.list_(pa.binary()))])
    return pa.Table.from_pylist([row], schema=schema)


class Shard:
    """A shard's vectors, and the search for all that are near to others."""

    def __init__(self, row: dict, cosine: float, links: int = 16):
        self.nodes, self.copies = (np.frombuffer(row[c], np.int64) for c in ("nodes", "copies"))
        self.vectors = np.frombuffer(row["vectors"]).reshape(len(self.nodes), -1)
        layers = [np.frombuffer(x, np.int32).reshape(-1, 2 * links) for x in row.get("layers") or []]
        self.graph = Graph(self.vectors.astype(np.float32), np.arange(len(self.nodes)), layers)
        self.least = cosine - SLACK

    def all_near(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of queries and of all vectors near to them, by comparing all."""
        step = max(1, BLOCK_SIMS // len(self.nodes))
        for at in range(0, len(queries), step):
            query, node = np.nonzero(queries[at : at + step] @ self.graph.vectors.T >= self.least)
            yield query + at, node

    def near(self, queries: np.ndarray, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The same by searching the graph; queries with a beam half full of links are compared with all."""
        for at in range(0, len(queries), BLOCK):
            block = queries[at : at + BLOCK]
            nodes, sims = self.graph.search(block, beam)
            hit = sims >= self.least
            full = hit.sum(axis=1) > beam // 2
            query, place = np.nonzero(hit & ~full[:, None])
            yield query + at, nodes[query, place]
            crowded = np.flatnonzero(full)
            for query, node in self.all_near(block[crowded]):
                yield crowded[query] + at, node

    def beam_for(self, queries: np.ndarray, recall: float) -> int:
        """The first beam that finds enough of what samples have near them.

        Half of the samples are queries; the others lie just within reach of a vector of
        this shard, as links may be too rare among the queries to tell anything.
        """
        draw = np.random.default_rng(len(queries))
        asked = queries[draw.integers(len(queries), size=SAMPLE)]
        known = self.graph.vectors[draw.integers(len(self.nodes), size=SAMPLE)]
        aside = draw.standard_normal(known.shape).astype(np.float32)
        aside -= (aside * known).sum(axis=1, keepdims=True) * known
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
        reach = min(1.0, self.least + 0.01)
        sample = np.concatenate([asked, reach * known + np.sqrt(1 - reach**2) * aside]).astype(np.float32)

        def count(found: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
            return sum((np.bincount(q, minlength=len(sample)) for q, _ in found), np.zeros(len(sample)))

        due, beam = count(self.all_near(sample)), 32
        while beam < len(self.nodes):
            share = count(self.near(sample, beam))[due > 0] / due[due > 0]
            if share.size == 0 or share.mean() >= recall:
                break
            beam *= 2
        return beam


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots after linking a with b; a root is the first place of its group."""
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        high = np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    return root


def _compare(cosine: float, recall: float):
    """Links between a shard and the vectors of itself or a later one."""

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        names, kinds = ["node", "n", "root"], [pa.int64()] * 3
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], k) for k in kinds], names=names)
        shard, other = Shard(left.to_pylist()[0], cosine), Shard(right.to_pylist()[0], cosine)
        own = left["shard"][0].as_py() == right["other"][0].as_py()
        shift = 0 if own else len(shard.nodes)
        nodes, copies = shard.nodes, shard.copies
        if not own:
            nodes, copies = np.concatenate([nodes, other.nodes]), np.concatenate([copies, other.copies])
        n, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        queries = other.graph.vectors
        for query, node in shard.near(queries, shard.beam_for(queries, recall)):
            if own:
                query, node = query[node < query], node[node < query]
            sure = np.einsum("ij,ij->i", other.vectors[query], shard.vectors[node]) >= cosine
            query, node = query[sure] + shift, node[sure]
            np.add.at(n, query, copies[node])
            np.add.at(n, node, copies[query])
            root = _unite(root, query, node)
        linked = np.flatnonzero(n)
        return pa.table([pa.array(x) for x in (nodes[linked], n[linked], nodes[root[linked]])], names=names)

    return compare


def _links(distinct: DataFrame, cosine: float, recall: float, shards: int, shard_values: int) -> DataFrame:
    """Counts and groups (see ``FOUND``) of distinct vectors from each pair of shards."""
    values = distinct.agg(F.sum(F.size("embedding").cast("long"))).first()[0] or 0
    shards = max(shards, -(-values // shard_values))
    dealt = distinct.select(
        F.size("embedding").alias("width"), F.pmod("h1", F.lit(shards)).cast("int").alias("shard"), "node", "copies", "embedding")
    graphs = stored(dealt.repartition(shards, "width", "shard").groupBy("width", "shard").applyInArrow(_build, SHARDS), "graphs")
    keys, pairs = ["width", "shard", "other"], shards * (shards + 1) // 2
    asked = graphs.drop("layers").withColumnRenamed("shard", "other").withColumn("shard", F.explode(F.sequence(F.lit(0), "other")))
    graphs = graphs.withColumn("other", F.explode(F.sequence("shard", F.lit(shards - 1))))
    both = (df.repartition(pairs, *keys).groupBy(*keys) for df in (graphs, asked))
    return next(both).cogroup(next(both)).applyInArrow(_compare(cosine, recall), FOUND)


def join_near_vectors(
    vectors: DataFrame, cosine: float = 0.9, recall: float = 0.98, shards: int = 8, shard_values: int = 10_000_000
) -> DataFrame:
    """Each vector's number of near-duplicates and its group.

    ``vectors`` has vec_id and embedding; other columns are ignored. Two vectors of one
    width are linked if their cosine is at least ``cosine``, and no others; beams are
    widened until samples find ``recall`` of their links. There are ``shards`` shards, or
    more if one would hold over ``shard_values`` components.

    Returns vec_id, n_links (other vectors linked), component_id (the smallest vec_id that
    links lead to) and kept (whether that is its own) for every row. Null, empty and zero
    vectors, those with null or non-finite components and rows without vec_id have no
    links and are kept. Rows that share a vec_id are separate vectors.
    """
    usable = usable_vectors(vectors).where(F.exists("embedding", lambda x: x != 0))
    hashes = [F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2")]
    distinct = stored(
        usable.groupBy(*hashes)
        .agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
        .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    found = stored(_links(distinct, cosine, recall, shards, shard_values), "near-vectors")

    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = (
        distinct.drop("embedding")
        .join(found.groupBy("node").agg(F.sum("n").alias("n")), "node", "left")
        .where("n IS NOT NULL OR copies > 1")
        .join(groups, "node", "left")
        .select("h1", "h2", "least", F.coalesce("component", "node").alias("component"),
                (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    least = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    linked = linked.join(least, "component").select("h1", "h2", "n_links", "component_id")

    # Vectors without links match nothing here, nor do unusable ones.
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).select("vec_id", *hashes)
    own = F.coalesce(F.when(F.col("vec_id").isNotNull(), F.col("component_id")), F.col("vec_id"))
    return rows.join(linked, ["h1", "h2"], "left").select(
        F.col("vec_id").cast("long"),
        F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        own.cast("long").alias("component_id"),
        F.col("vec_id").eqNullSafe(own).alias("kept"))
