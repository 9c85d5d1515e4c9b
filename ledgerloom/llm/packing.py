"""Pack tokenised documents into as few sequences of fixed capacity as possible.

Documents longer than a sequence are cut; only their first piece may be shorter
than a sequence. How pieces combine depends on their lengths alone, so packing
is planned on a histogram with one count per length, whatever the number of
documents. The longest remaining length is taken first. Its gap is filled
exactly by one, two or three available lengths that sum to it, as often as
their counts allow; only what fits no exact combination is packed best-fit.
Pieces are then numbered within their length and take the plan's places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.llm.frames import SLICE_BYTES, stored, tidy
from ledgerloom.llm.tokens import ByteTokenizer, kept_by_worker, spread
from ledgerloom.llm.words import text_slices
from ledgerloom.workers import ship_package

def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Pieces of each document: ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``.

    ``part`` tells which task made a piece. A null text is empty and holds only ``end_id``.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = kept_by_worker(ByteTokenizer, tokenizer_path)
        for batch in batches:
            for rows in text_slices(batch, text_col, SLICE_BYTES // 4):
                ids, counts = encode(rows.column(text_col))
                ids, counts = np.insert(ids, np.cumsum(counts), end_id).astype("<u4"), counts + 1
                pieces = -(-counts // capacity)
                doc = np.repeat(np.arange(len(counts)), pieces)
                piece = spread(np.zeros(len(counts), np.int64), pieces)
                # All pieces but a document's first are full.
                end = counts[doc] - (pieces[doc] - 1 - piece) * capacity
                start = np.where(piece > 0, end - capacity, 0)
                before = (np.cumsum(counts) - counts)[doc]
                crc = [zlib.crc32(ids[a:b]) for a, b in zip((before + start).tolist(), (before + end).tolist())]
                made = {id_col: rows.column(id_col).take(pa.array(doc)), "piece": pa.array(piece.astype(np.int32)),
                        "start": pa.array(start), "length": pa.array(end - start), "ids_crc32": pa.array(crc, pa.int64())}
                if with_ids:
                    made["ids"] = pa.ListArray.from_arrays(
                        pa.array(np.append(0, np.cumsum(end - start)).astype(np.int32)), pa.array(ids.view("<i4")))
                yield pa.RecordBatch.from_pydict(made)

    schema = f"`{id_col}` {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(id_col, text_col).mapInArrow(tidy(run), schema).withColumn("part", F.spark_partition_id())


class PackingPlan:
    """Places for ``counts[length]`` pieces of each length.

    ``rows`` holds (length, first, count, sequence, offset): pieces number
    ``first`` to ``first + count - 1`` of a length go to ``count`` sequences from
    ``sequence`` on, at ``offset``.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, np.int64)
        self.left[list(counts)] = list(counts.values())
        self.used = np.zeros(capacity + 1, np.int64)
        self.sequences = 0
        self.rows: list[tuple[int, int, int, int, int]] = []
        for length in range(capacity, 0, -1):
            while self.left[length]:
                self.left[length] -= 1  # one of them opens the sequence
                filling = self._exact(capacity - length)
                if filling is None:
                    filling = self._best_fit(capacity - length)
                self.left[length] += 1
                self._place([length, *filling])

    def _exact(self, gap: int) -> list[int] | None:
        """One, two or three available lengths that sum to the gap; long ones first."""
        have = self.left > 0
        if not gap or have[gap]:
            return [gap] if gap else []
        return self._pair(gap) or self._triple(gap)

    def _pair(self, gap: int) -> list[int] | None:
        longer = np.arange(gap - 1, (gap - 1) // 2, -1)
        fits = (self.left[longer] > 0) & (self.left[gap - longer] > (longer == gap - longer))
        return [int(longer[fits.argmax()]), gap - int(longer[fits.argmax()])] if fits.any() else None

    def _triple(self, gap: int) -> list[int] | None:
        for longest in np.flatnonzero(self.left[:gap - 1])[::-1]:
            if 3 * longest < gap:
                break
            self.left[longest] -= 1
            rest = self._pair(gap - int(longest))
            self.left[longest] += 1
            if rest:
                return [int(longest), *rest]
        return None

    def _best_fit(self, gap: int) -> list[int]:
        """The longest that fits, again and again; exact combinations for what is left where there are any."""
        taken: list[int] = []
        while gap and (fits := np.flatnonzero(self.left[:gap + 1])).size:
            more = self._exact(gap) if taken else None
            more = more or [int(fits[-1])]
            for length in more:
                self.left[length] -= 1
                gap -= length
            taken += more
        np.add.at(self.left, taken, 1)
        return taken

    def _place(self, lengths: list[int]) -> None:
        kinds, each = np.unique(lengths, return_counts=True)
        times = int((self.left[kinds] // each).min())
        offset = 0
        for length in lengths:
            self.rows.append((length, int(self.used[length]), times, self.sequences, offset))
            self.used[length] += times
            self.left[length] -= times
            offset += length
        self.sequences += times


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Pieces (see ``token_pieces``) with ``sequence_id`` and ``offset``, gapless from 0 within each sequence."""
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col, with_ids))
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        PackingPlan(counts, capacity).rows or [(0, 0, 0, 0, 0)],
        "length long, first long, count long, sequence long, offset long")
    # The number of a piece among all of its length: within its part, after those of earlier parts.
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy(id_col, "start", "ids_crc32"))
    numbered = (pieces.withColumn("number", within - 1).join(earlier, ["length", "part"])
                .withColumn("number", F.col("number") + F.col("earlier")))
    # A plan has a few rows for each length, so its size is bounded by the capacity.
    placed = numbered.join(F.broadcast(plan), "length").where(
        (F.col("number") >= F.col("first")) & (F.col("number") < F.col("first") + F.col("count")))
    return placed.select(
        id_col, "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else []),
        (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset")
