"""Mine hard negatives: vectors of another label that are nearly as near to an anchor as its positives.

Vectors are dealt to shards. A shard orders its vectors by length and cuts them
into buckets, each with one sorted list of values for every coordinate of its
directions. A vector can only reach a wanted inner product with an anchor if it
is long enough and each of its coordinates lies in a range that follows from the
anchor's. The ranges of the anchor's largest coordinates (its focus) are looked
up in the sorted lists; vectors in all of them are candidates, and their inner
products are computed exactly. The wanted product rises as good vectors are
found, so later and shorter buckets have few candidates or none.

Coordinates are taken along the principal axes of a shard: this changes no
inner product, but few coordinates then tell vectors apart.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.llm.blocks import shuffle_partitions
from ledgerloom.llm.frames import stored
from ledgerloom.workers import ship_package

#: Vectors of a shard and anchors searched together, about; vectors of a bucket; coordinates in focus.
SHARD_ROWS, ANCHOR_ROWS, BUCKET_ROWS, FOCUS = 16384, 512, 1024, 6


class Bucket:
    """Vectors ``first`` to ``first + len(directions) - 1`` of a shard, none longer than ``longest``."""

    def __init__(self, first: int, directions: np.ndarray, longest: float):
        self.first, self.directions, self.longest = first, directions, longest
        self.order = np.argsort(directions, axis=0).T.astype(np.int32)
        self.values = np.take_along_axis(directions.T, self.order, 1)

    def candidates(self, focus: np.ndarray, direction: np.ndarray, length: float, wanted: float) -> np.ndarray:
        """Vectors that may have an inner product of ``wanted`` or more with an anchor of this direction and length."""
        if wanted <= 0:
            return np.arange(len(self.directions)) + self.first
        reach = length * self.longest
        if wanted > reach * (1 + 1e-9):
            return np.zeros(0, np.int64)
        least = min(1.0, wanted / reach)  # cosine that the longest vector needs
        own = np.clip(direction[focus], -1, 1)
        spread = np.sqrt((1 - own ** 2) * (1 - least ** 2)) + 1e-6
        low = np.where(own < -least, -1.0, own * least - spread) - 1e-6
        high = np.where(own > least, 1.0, own * least + spread) + 1e-6
        ranges = [(np.searchsorted(self.values[f], a), np.searchsorted(self.values[f], b, "right")) for f, a, b in zip(focus, low, high)]
        narrowest = int(np.argmin([b - a for a, b in ranges]))
        a, b = ranges[narrowest]
        found = self.order[focus[narrowest]][a:b]
        if len(found):
            inside = self.directions[found][:, focus]
            found = found[((inside >= low) & (inside <= high)).all(1)]
        return found + self.first


class Shard:
    """Vectors of one shard, long ones first, in buckets."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        length = np.sqrt((vectors ** 2).sum(1))
        order = np.argsort(-length, kind="stable")
        self.ids, self.labels, self.vectors, length = ids[order], labels[order], vectors[order], length[order]
        directions = self.vectors / np.maximum(length, 1e-300)[:, None]
        self.axes = np.linalg.eigh(directions.T @ directions)[1]
        directions = directions @ self.axes
        self.buckets = [Bucket(lo, directions[lo:lo + BUCKET_ROWS], float(length[lo])) for lo in range(0, len(ids), BUCKET_ROWS)]

    def search(self, anchor: np.ndarray, wanted: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(vectors, their inner products) bucket by bucket; the caller may ``send`` a higher wanted product."""
        length = float(np.sqrt(anchor @ anchor))
        direction = (anchor / max(length, 1e-300)) @ self.axes
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        for bucket in self.buckets:
            found = bucket.candidates(focus, direction, length, wanted)
            more = yield found, self.vectors[found] @ anchor
            wanted = wanted if more is None else more

    def positives(self, anchor_id: int, label: int, anchor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, inner products) of the ``k`` nearest other vectors of the label."""
        best = _Best(k)
        search = self.search(anchor, -np.inf)
        step = next(search, None)
        while step is not None:
            found, score = step
            fits = (self.labels[found] == label) & (self.ids[found] != anchor_id)
            best.add(self.ids[found[fits]], score[fits])
            step = _send(search, best.least)
        return best.ids, best.scores

    def negatives(self, label: int, anchor: np.ndarray, bands: list[tuple[float, float]], k: int) -> list[_Best]:
        """For each band, the ``k`` nearest vectors of other labels with an inner product within it."""
        best = [_Best(k) for _ in bands]
        wanted = lambda: min((max(low, b.least) for (low, _), b in zip(bands, best)), default=np.inf)
        search = self.search(anchor, wanted())
        step = next(search, None)
        while step is not None:
            found, score = step
            other = self.labels[found] != label
            found, score = found[other], score[other]
            for (low, high), b in zip(bands, best):
                fits = (score >= low) & (score <= high)
                b.add(self.ids[found[fits]], score[fits])
            step = _send(search, wanted())
        return best


class _Best:
    """The ``k`` highest scores so far, ties to smaller ids. ``least`` is the score that a further one needs."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.zeros(0, np.int64), np.zeros(0)

    @property
    def least(self) -> float:
        return float(self.scores[-1]) if len(self.ids) == self.k else -np.inf

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        better = scores >= self.least
        ids, scores = np.concatenate([self.ids, ids[better]]), np.concatenate([self.scores, scores[better]])
        order = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[order], scores[order]


def _send(search: Iterator, wanted: float) -> tuple[np.ndarray, np.ndarray] | None:
    try:
        return search.send(wanted)
    except StopIteration:
        return None


def _met(anchors: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """Blocks of anchors, each beside every shard of vectors of the same size."""
    blocks = max(1, -(-anchors.count() // ANCHOR_ROWS))
    packed = anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.size("vector").alias("size")).agg(
        F.collect_list(F.struct(*anchors.columns)).alias("anchors"))
    packed = packed.withColumn("shard", F.explode(F.expr(f"sequence(size * {shards}L, size * {shards}L + {shards - 1})")))
    tasks = shuffle_partitions(anchors)
    return packed.repartition(tasks, "shard").join(index.repartition(tasks, "shard"), "shard").select("anchors", "index")


def _searched(met: DataFrame, search: Callable[[Shard, dict], Iterator[tuple]], schema: str) -> DataFrame:
    """Rows that ``search(shard, anchor)`` yields for each anchor of each met block."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchors, index in zip(batch.column("anchors"), batch.column("index")):
                shard = pickle.loads(index.as_py())
                rows = [row for anchor in anchors.as_py() for row in search(shard, anchor)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    return met.mapInArrow(run, schema)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
                        id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """The hardest negatives of each anchor and each of its positives.

    ``anchors`` tells which rows are anchors. An anchor's positives are the
    nearest other vectors of its label by inner product. Its negatives for a
    positive are the nearest vectors of other labels whose inner product is
    ``low`` to ``high`` percent of the positive's. Ties go to smaller ids.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``; a positive without negatives has no row.

    Rows without id or label, and those whose vector is null, empty or has null
    or non-finite components, take no part. Only vectors of equal size are
    compared. Of rows that share an id, the one with the greatest label and vector counts.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    rows = rows.where("id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0 AND "
                      "forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    rows = stored(rows.groupBy("id").agg(F.max(F.struct("label", "vector", "anchor")).alias("r")).select("id", "r.*"))
    shards = max(1, round(rows.count() / SHARD_ROWS))

    def build(part: pa.Table) -> pa.Table:
        shard = Shard(part.column("id").to_numpy(), part.column("label").to_numpy(), np.stack(part.column("vector").to_numpy()))
        return pa.table({"shard": part.column("shard").slice(0, 1), "index": pa.array([pickle.dumps(shard)], pa.binary())})

    number = F.pmod(F.xxhash64("id"), F.lit(shards)) + F.size("vector") * F.lit(shards)
    index = stored(rows.drop("anchor").withColumn("shard", number).groupBy("shard").applyInArrow(build, "shard long, index binary"))

    def nearest(shard: Shard, a: dict) -> Iterator[tuple]:
        ids, scores = shard.positives(a["id"], a["label"], np.array(a["vector"]), positives)
        return ((a["id"], int(i), float(s)) for i, s in zip(ids, scores))

    asked = rows.where("anchor").drop("anchor")
    found = _searched(_met(asked, index, shards), nearest, "id long, positive_id long, score double")
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "positive_id"))
    chosen = found.withColumn("rank", rank).where(F.col("rank") <= positives).groupBy("id").agg(
        F.collect_list(F.struct("positive_id", "score")).alias("positives"))

    def hardest(shard: Shard, a: dict) -> Iterator[tuple]:
        # Whole numbers are compared exactly: a bound that is one has no rounding error.
        usable = [p for p in a["positives"] if low * p["score"] <= high * p["score"]]
        bands = [(low * p["score"] / 100, high * p["score"] / 100) for p in usable]
        for p, best in zip(usable, shard.negatives(a["label"], np.array(a["vector"]), bands, negatives)):
            for i, s in zip(best.ids, best.scores):
                yield a["id"], p["positive_id"], int(i), p["score"], float(s)

    with_positives = stored(asked.join(chosen, "id"))
    hard = _searched(_met(with_positives, index, shards), hardest,
                     "anchor_id long, positive_id long, negative_id long, positive_score double, negative_score double")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return hard.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
