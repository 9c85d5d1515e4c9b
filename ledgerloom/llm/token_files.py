"""Store tokenised documents in compressed shards that can be read from any position.

A shard's ids are compressed by a grammar (Re-Pair): pairs of neighbouring
symbols that occur often are replaced by new symbols, again and again, until no
pair is frequent. A shard keeps the pair behind each new symbol, how many ids
every one of them stands for, and the sequence that is left, in a fixed number
of bits a symbol. Marks tell how many ids lie before every so many symbols, so
a range of ids is read without expanding what lies before it.

Shards are rows of a Parquet table in ascending order of document id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.llm.blocks import shuffle_partitions
from ledgerloom.llm.tokens import ByteTokenizer, kept_by_worker, spread
from ledgerloom.llm.words import text_slices
from ledgerloom.workers import ship_package

#: Ids of a shard, about; whole documents only, so that one longer document is a longer shard.
SHARD_IDS = 1 << 20
#: A pair is replaced if it occurs so often. A round takes all pairs that occur a 32nd as often as the most frequent,
#: and the last round is the first that shortens the sequence by less than a 500th.
LEAST_COUNT, ROUND_SHARE, LEAST_GAIN = 8, 32, 500
#: Symbols between two marks.
MARK_EVERY = 1024

U = np.uint64


def pack_bits(values: np.ndarray, width: int) -> bytes:
    """Each value in ``width`` bits (32 at most), the lowest bit first."""
    bits = np.unpackbits(values.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack_bits(data: bytes, width: int, first: int, last: int) -> np.ndarray:
    """Values number ``first`` to ``last - 1`` of packed ones."""
    at = first * width
    part = np.frombuffer(data, np.uint8)[at // 8:-(-last * width // 8)]
    bits = np.zeros((last - first, 32), np.uint8)
    bits[:, :width] = np.unpackbits(part, bitorder="little")[at % 8:][:(last - first) * width].reshape(-1, width)
    return np.packbits(bits, axis=None, bitorder="little").view("<u4").astype(np.int64)


class Grammar:
    """``pairs[i]`` and ``lengths[i]`` of symbol ``base + i``, and the packed ``sequence`` of ``size`` symbols with its marks."""

    def __init__(self, base: int, pairs: np.ndarray, lengths: np.ndarray, sequence: bytes, size: int, marks: np.ndarray):
        self.base, self.pairs, self.lengths = base, pairs, lengths
        self.sequence, self.size, self.marks = sequence, size, marks

    @property
    def width(self) -> int:
        return max(1, (self.base + len(self.pairs)).bit_length())

    @classmethod
    def of(cls, ids: np.ndarray) -> Grammar:
        """The grammar of an array of ids."""
        base = int(ids.max(initial=0)) + 1
        pairs = np.zeros((0, 2), np.int64)
        sequence, gained = ids.astype(U), True
        while gained:
            shorter, new = _replace_frequent(sequence, base + len(pairs))
            gained = len(shorter) < len(sequence) * (1 - 1 / LEAST_GAIN)
            sequence, pairs = shorter, np.concatenate([pairs, new])
        return cls.from_rules(base, pairs, sequence.astype(np.int64))

    @classmethod
    def from_rules(cls, base: int, pairs: np.ndarray, sequence: np.ndarray) -> Grammar:
        lengths = np.ones(base + len(pairs), np.int64)
        done = base
        while done < len(lengths):  # a round's symbols stand for symbols of earlier rounds only
            ready = pairs[done - base:].max(1) < done
            upto = done + (len(ready) if ready.all() else int(ready.argmin()))
            lengths[done:upto] = lengths[pairs[done - base:upto - base]].sum(1)
            done = upto
        made = cls(base, pairs, lengths[base:], b"", len(sequence), np.append(0, np.cumsum(lengths[sequence]))[::MARK_EVERY])
        made.sequence = pack_bits(sequence, made.width)
        return made

    def read(self, start: int, count: int) -> np.ndarray:
        """Ids number ``start`` to ``start + count - 1``."""
        if count <= 0:
            return np.zeros(0, np.uint32)
        lo = (int(np.searchsorted(self.marks, start, "right")) - 1) * MARK_EVERY
        hi = min(int(np.searchsorted(self.marks, start + count)) * MARK_EVERY, self.size)
        symbols = unpack_bits(self.sequence, self.width, lo, hi)
        skipped = start - int(self.marks[lo // MARK_EVERY])
        while len(compound := np.flatnonzero(symbols >= self.base)):
            pairs = self.pairs[symbols[compound] - self.base]
            count_each = np.ones(len(symbols), np.int64)
            count_each[compound] = 2
            symbols = np.repeat(symbols, count_each)
            at = compound + np.arange(len(compound))
            symbols[at], symbols[at + 1] = pairs[:, 0], pairs[:, 1]
        return symbols[skipped:skipped + count].astype(np.uint32)


def _replace_frequent(sequence: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence with its most frequent pairs replaced by new symbols from ``symbols`` on, those pairs)."""
    none = np.zeros((0, 2), np.int64)
    n, width = len(sequence), symbols.bit_length()
    if n < 2:
        return sequence, none
    # Pair and position in one number: sorting it groups equal pairs, each group in order of position.
    place = (n - 1).bit_length()
    keyed = np.sort((sequence[:-1] << U(width) | sequence[1:]) << U(place) | np.arange(n - 1, dtype=U))
    pair = keyed >> U(place)
    edges = np.append(np.flatnonzero(np.append(True, pair[1:] != pair[:-1])), n - 1)
    count = np.diff(edges)
    frequent = count >= max(LEAST_COUNT, count.max() // ROUND_SHARE)
    chosen = np.zeros(n, np.int64)
    chosen[(keyed[np.repeat(frequent, count)] & U((1 << place) - 1)).astype(np.int64)] = np.repeat(
        np.arange(1, frequent.sum() + 1), count[frequent])
    # Of pairs that overlap in a row, every other one is replaced.
    at = np.flatnonzero(chosen)
    opens = np.append(True, np.diff(at) > 1)[:len(at)]
    step = np.arange(len(at))
    at = at[(step - np.maximum.accumulate(np.where(opens, step, 0))) % 2 == 0]
    kept = np.bincount(chosen[at], minlength=frequent.sum() + 1) >= LEAST_COUNT
    at = at[kept[chosen[at]]]
    if not len(at):
        return sequence, none
    pairs = pair[edges[:-1][frequent][kept[1:]]]
    out = sequence.copy()
    out[at] = (symbols - 1 + np.cumsum(kept[1:]))[chosen[at] - 1]
    stays = np.ones(n, bool)
    stays[at + 1] = False
    return out[stays], np.stack([pairs >> U(width), pairs & U((1 << width) - 1)], 1).astype(np.int64)


_SHARD = ("part int, shard int, before long, doc_ids array<long>, n_tokens array<long>, base int, "
          "pairs binary, lengths binary, size long, sequence binary, marks binary")


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Encode all texts, end each with ``end_id``, and write them under ``path`` in ascending order of id.

    A null text is empty and has ``end_id`` only. Null ids come first; rows of
    equal id follow a hash of their texts. Other columns of ``docs`` are ignored.
    """
    ship_package(docs.sparkSession)
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange(shuffle_partitions(docs), *order).sortWithinPartitions(*order)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = kept_by_worker(ByteTokenizer, tokenizer_path)
        shard = before = 0
        for batch in batches:
            for part in text_slices(batch, "text", 8 << 20):
                ids, counts = encode(part.column("text"))
                ends = np.cumsum(counts)
                ids, counts = np.insert(ids, ends, end_id), counts + 1
                ends = np.cumsum(counts)
                lo = 0
                while lo < len(counts):
                    first = ends[lo] - counts[lo]
                    hi = max(lo + 1, int(np.searchsorted(ends, first + SHARD_IDS, "right")))
                    g = Grammar.of(ids[first:ends[hi - 1]])
                    yield pa.RecordBatch.from_pylist([{
                        "part": part.column("part")[0].as_py(), "shard": shard, "before": before,
                        "doc_ids": part.column("id")[lo:hi].to_pylist(), "n_tokens": counts[lo:hi].tolist(), "base": g.base,
                        "pairs": g.pairs.astype("<u4").tobytes(), "lengths": g.lengths.astype("<u4").tobytes(),
                        "size": g.size, "sequence": g.sequence, "marks": g.marks.astype("<i8").tobytes()}], _ARROW)
                    before, shard, lo = before + int(ends[hi - 1] - first), shard + 1, hi

    rows.withColumn("part", F.spark_partition_id()).mapInArrow(compress, _SHARD).write.parquet(path)


_ARROW = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("n_tokens", pa.list_(pa.int64())), ("base", pa.int32()), ("pairs", pa.binary()), ("lengths", pa.binary()),
    ("size", pa.int64()), ("sequence", pa.binary()), ("marks", pa.binary())])


def read_tokens(spark: SparkSession, path: str, wanted: list[int] | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit numbers. With ``wanted``, only
    documents of these ids are read, each from its place in its shard.
    """
    ship_package(spark)
    shards = spark.read.schema(_SHARD).parquet(path)
    totals = shards.groupBy("part").agg(F.sum(F.expr("aggregate(n_tokens, 0L, (a, x) -> a + x)")).alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each writing task.
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    if wanted is not None:
        shards = shards.where(F.arrays_overlap("doc_ids", F.array(*[F.lit(i).cast("long") for i in wanted])))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name: batch.column(name)[row]
                numbers = lambda name, kind: np.frombuffer(get(name).as_buffer(), kind).astype(np.int64)
                docs, counts = get("doc_ids").values, get("n_tokens").values.to_numpy()
                g = Grammar(get("base").as_py(), numbers("pairs", "<u4").reshape(-1, 2), numbers("lengths", "<u4"),
                            get("sequence").as_py(), get("size").as_py(), numbers("marks", "<i8"))
                starts = np.cumsum(counts) - counts
                if wanted is None:
                    chosen, ids = np.arange(len(counts)), g.read(0, int(counts.sum()))
                else:
                    chosen = np.flatnonzero([d in wanted for d in docs.to_pylist()])
                    ids = np.concatenate([g.read(int(starts[i]), int(counts[i])) for i in chosen])
                ends = np.append(0, np.cumsum(counts[chosen])) * 4
                data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(chosen), [
                    None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(chosen), get("part").as_py(), np.int32)), docs.take(pa.array(chosen)),
                     pa.array(starts[chosen] + get("before").as_py()), pa.array(counts[chosen]), data],
                    ["part", "doc_id", "start", "n_tokens", "ids"])

    docs = shards.mapInArrow(expand, "part int, doc_id long, start long, n_tokens long, ids binary")
    return docs.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids")
