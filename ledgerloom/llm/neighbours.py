"""Approximate nearest neighbours by inner product, with small-world graphs per shard.

Vectors are dealt to shards by hash. Each shard holds a hierarchical navigable
small-world graph as flat arrays: a layer lists, for each of its members, the
members it leads to. Queries walk every shard in blocks, and the results of the
shards are merged. Equal vectors are one node of a graph, with the smallest ids
that could be asked for.

A graph needs a distance, which inner products are not: one more component
gives all vectors of a shard the same length, and the nearest are then those
with the largest inner product.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.llm.blocks import shuffle_partitions
from ledgerloom.llm.frames import stored
from ledgerloom.workers import ship_package

#: Vectors of a shard, about, and queries that walk it together.
SHARD_ROWS, QUERY_ROWS = 4096, 1024
#: Links of a node (twice as many on the ground layer), and candidates kept during a search.
LINKS, BREADTH = 16, 128
#: Nodes that a query opens at once.
OPENED = 4


def diverse_links(vectors: np.ndarray, links: int) -> np.ndarray:
    """Links of each node (-1 for none): near nodes that are nearer to it than to any node linked before.

    Every node also leads back to nodes that link it, as far as there is room.
    """
    n, wide = len(vectors), min(len(vectors) - 1, 4 * links)
    if wide < 1:
        return np.full((n, 2 * links), -1, np.int32)
    squares = (vectors ** 2).sum(1)
    away = squares[:, None] + squares[None] - 2 * (vectors @ vectors.T)
    np.fill_diagonal(away, np.inf)
    near = np.argpartition(away, wide - 1, axis=1)[:, :wide]
    near = np.take_along_axis(near, np.argsort(np.take_along_axis(away, near, 1), 1), 1)
    own = np.take_along_axis(away, near, 1)
    chosen = np.zeros(near.shape, bool)
    for k in range(wide):
        to_others = away[near[:, k][:, None], near[:, :k]]
        hidden = (chosen[:, :k] & (to_others < own[:, k][:, None])).any(1)
        chosen[:, k] = ~hidden & (chosen[:, :k].sum(1) < links)
    source, k = np.nonzero(chosen)
    target = near[source, k]
    source, target = np.concatenate([source, target]), np.concatenate([target, source])
    both = np.unique(np.stack([source, target], 1), axis=0)
    order = np.lexsort((away[both[:, 0], both[:, 1]], both[:, 0]))
    source, target = both[order].T
    rank = np.arange(len(source)) - np.searchsorted(source, source)
    out = np.full((n, 2 * links), -1, np.int32)
    out[source[rank < 2 * links], rank[rank < 2 * links]] = target[rank < 2 * links]
    return out


class SmallWorld:
    """The graph of one shard: ``layers`` of (members, links), the sparse top layer first."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float32)
        squares = (self.vectors ** 2).sum(1)
        level = np.concatenate([self.vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]], 1)
        height = np.floor(-np.log(np.random.default_rng(3).random(len(vectors)) + 1e-12) / np.log(LINKS)).astype(int)
        self.layers = []
        for layer in range(height.max(), -1, -1):
            members = np.flatnonzero(height >= layer)
            self.layers.append((members, np.append(members, -1)[diverse_links(level[members], LINKS)].astype(np.int32)))

    def search(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Nodes with the largest inner products found for each query, best first; -1 where there are fewer."""
        queries = queries.astype(np.float32)
        entry = np.full((len(queries), 1), self.layers[0][0][0])
        for members, links in self.layers[:-1]:
            entry = self._walk(queries, entry, members, links, 4)[:, :1]
        members, links = self.layers[-1]
        return self._walk(queries, entry, members, links, max(BREADTH, 2 * k))[:, :k]

    def _walk(self, queries: np.ndarray, entry: np.ndarray, members: np.ndarray, links: np.ndarray, breadth: int) -> np.ndarray:
        q, n = len(queries), len(self.vectors)
        place = np.zeros(n + 1, np.int64)
        place[members] = np.arange(len(members))
        seen = np.zeros((q, n + 1), bool)
        seen[:, n] = True
        rows = np.arange(q)[:, None]
        seen[rows, entry] = True
        nodes = np.full((q, breadth), -1)
        nodes[:, :1] = entry
        scores = np.full((q, breadth), -np.inf, np.float32)
        scores[:, 0] = np.einsum("qd,qd->q", queries, self.vectors[entry[:, 0]])
        opened = nodes < 0
        live = np.arange(q)
        while len(live):
            waiting = np.where(opened[live], -np.inf, scores[live])
            best = np.argpartition(-waiting, OPENED - 1, axis=1)[:, :OPENED] if breadth > OPENED else np.argsort(-waiting, 1)
            go = np.take_along_axis(waiting, best, 1) > -np.inf
            some = go.any(1)
            live, best, go = live[some], best[some], go[some]
            if not len(live):
                break
            opened[live[:, None], best] = True
            at = np.where(go, nodes[live[:, None], best], members[0])
            new = np.where(go[..., None], links[place[at]], -1).reshape(len(live), -1)
            new = np.sort(np.where(new < 0, n, new), 1)  # repeats side by side
            new[:, 1:][new[:, 1:] == new[:, :-1]] = n
            fresh = ~seen[live[:, None], new]
            seen[live[:, None], new] = True
            score = np.full(new.shape, -np.inf, np.float32)
            row, column = np.nonzero(fresh)
            score[row, column] = np.einsum("id,id->i", queries[live[row]], self.vectors[new[row, column]])
            every = np.concatenate([scores[live], score], 1)
            keep = np.argpartition(-every, breadth - 1, axis=1)[:, :breadth]
            scores[live] = np.take_along_axis(every, keep, 1)
            nodes[live] = np.take_along_axis(np.concatenate([nodes[live], np.where(fresh, new, -1)], 1), keep, 1)
            opened[live] = np.take_along_axis(np.concatenate([opened[live], ~fresh], 1), keep, 1)
        order = np.argsort(-scores, 1)
        return np.where(np.take_along_axis(scores, order, 1) > -np.inf, np.take_along_axis(nodes, order, 1), -1)


def usable(vector: str) -> str:
    """SQL condition: all components are there and finite, and one is not zero."""
    return (f"{vector} IS NOT NULL AND size({vector}) > 0 AND exists({vector}, x -> x <> 0) AND "
            f"forall({vector}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")


def build_index(vectors: DataFrame, ids_kept: int) -> tuple[DataFrame, int]:
    """(index, shards): a row per shard with its pickled graph and the ``ids_kept`` smallest ids of each distinct vector.

    ``vectors`` has ``id`` and ``vector``. Vectors of d components are in shards d * shards to (d + 1) * shards - 1.
    """
    ship_package(vectors.sparkSession)
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = vectors.withColumn("rank", rank).where(F.col("rank") <= ids_kept).groupBy("vector").agg(
        F.sort_array(F.collect_list("id")).alias("ids"))
    distinct = stored(distinct)
    shards = max(1, round(distinct.count() / SHARD_ROWS))
    keyed = distinct.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)) + F.size("vector") * F.lit(shards))

    def build(rows: pa.Table) -> pa.Table:
        graph = SmallWorld(np.stack(rows.column("vector").to_numpy()))
        graph.exact = np.stack(rows.column("vector").to_numpy()).astype(np.float64)
        ids = rows.column("ids").combine_chunks()
        graph.ids, graph.first = ids.flatten().to_numpy(), np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])
        return pa.table({"shard": rows.column("shard").slice(0, 1), "graph": pa.array([pickle.dumps(graph)], pa.binary())})

    return stored(keyed.groupBy("shard").applyInArrow(build, "shard long, graph binary")), shards


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest of ``vectors`` found for each query, its own id left out.

    Nearest is the largest inner product in double precision; ties go to the
    smaller id. Null, empty and zero vectors, those with null or non-finite
    components, and rows without an id take no part.
    """
    plain = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(
        "id IS NOT NULL AND " + usable("vector")).distinct()
    index, shards = build_index(plain(vectors), k + 1)
    asked = plain(queries)
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    packed = asked.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.size("vector").alias("size")).agg(
        F.collect_list("id").alias("ids"), F.flatten(F.collect_list("vector")).alias("queries"))
    # Every block of queries meets every shard; a task holds one of each at a time.
    packed = packed.withColumn("shard", F.explode(F.expr(f"sequence(size * {shards}L, size * {shards}L + {shards - 1})")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                graph = pickle.loads(batch.column("graph")[i].as_py())
                ids = batch.column("ids")[i].values.to_numpy()
                asked_for = batch.column("queries")[i].values.to_numpy().reshape(len(ids), -1)
                found = graph.search(asked_for, k + 1)
                query, column = np.nonzero(found >= 0)
                node = found[query, column]
                score = np.einsum("id,id->i", asked_for[query].astype(np.float64), graph.exact[node])
                count = graph.first[node + 1] - graph.first[node]
                at = np.arange(count.sum()) + np.repeat(graph.first[node] - np.cumsum(count) + count, count)
                query, score, vec = np.repeat(query, count), np.repeat(score, count), graph.ids[at]
                other = vec != ids[query]
                query, score, vec = query[other], score[other], vec[other]
                order = np.lexsort((vec, -score, query))
                query, score, vec = query[order], score[order], vec[order]
                best = np.arange(len(query)) - np.searchsorted(query, query) < k
                yield pa.RecordBatch.from_arrays([pa.array(ids[query[best]]), pa.array(vec[best]), pa.array(score[best])],
                                                 ["query_id", "vec_id", "score"])

    tasks = shuffle_partitions(vectors)
    met = packed.repartition(tasks, "shard").join(index.repartition(tasks, "shard"), "shard").select("ids", "queries", "graph")
    found = met.mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
