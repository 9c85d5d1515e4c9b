"""Align the tokens of two tokenizers over the same texts, and count which tokens go together.

Both tokenizers cut a text into pieces of its bytes. Where both cut at the same
byte, the text falls into groups of tokens that cover the same bytes. The cuts
are found by divide and conquer: an interval of tokens is searched for the
common end nearest its middle, each candidate by bisection in the other
tokenizer's ends; both halves are then searched the same way, and an interval
without a common end is a group. All intervals of a slice of texts are searched
at once, one depth of the recursion after another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.llm.frames import stored
from ledgerloom.llm.tokens import ByteTokenizer, Encoded, Parts, PieceTokenizer, kept_by_worker, spread
from ledgerloom.llm.words import text_buffer, text_slices
from ledgerloom.workers import ship_package

#: Bytes of text that are aligned together.
SLICE_BYTES = 3 << 20
#: Links of a group from which on equal ones are counted instead of listed.
MANY_LINKS = 4096


def common_ends(a: np.ndarray, b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Positions in ``a`` of all values, but the last of each interval, that are in ``b`` too.

    ``a`` and ``b`` ascend. Intervals are a[first[i]] .. a[last[i]]; their last values are known to be common.
    """
    found = []
    while len(first):
        cut = _middle_end(a, b, first, last)
        split = cut >= 0
        first, last, cut = first[split], last[split], cut[split]
        found.append(cut)
        first, last = np.concatenate([first, cut + 1]), np.concatenate([cut, last])
        wide = last > first
        first, last = first[wide], last[wide]
        order = np.argsort(first)
        first, last = first[order], last[order]
    return np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)


def _middle_end(a: np.ndarray, b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The common end before each interval's last that is nearest to its middle, or -1."""
    out = np.full(len(first), -1)
    open_, reach = np.flatnonzero(last > first), 0
    while len(open_):
        lo, hi = first[open_], last[open_] - 1
        middle = (lo + hi) // 2
        from_, to = np.maximum(lo, middle - reach), np.minimum(hi, middle + reach)
        at = spread(from_, to - from_ + 1)
        owner = np.repeat(np.arange(len(open_)), to - from_ + 1)
        common = b[np.minimum(np.searchsorted(b, a[at]), len(b) - 1)] == a[at]
        at, owner = at[common], owner[common]
        away = np.full(len(open_), np.iinfo(np.int64).max)
        np.minimum.at(away, owner, 2 * np.abs(at - middle[owner]) + (at > middle[owner]))
        hit = away < np.iinfo(np.int64).max
        out[open_[hit]] = (middle + np.where(away % 2, away // 2, -(away // 2)))[hit]
        open_ = open_[~hit & ((from_ > lo) | (to < hi))]
        reach = 4 * reach + 1
    return out


class _Side:
    """Tokens of one tokenizer: ``ids``, ``counts`` by text and ``ends``, the byte after each token."""

    def __init__(self, tokenizer: ByteTokenizer | PieceTokenizer):
        self.tokenizer = tokenizer
        spelled = tokenizer.token_bytes()
        self.sizes = np.array([len(t) for t in spelled])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)

    def encode(self, parts: Parts) -> tuple[Encoded, np.ndarray]:
        """(ids of the distinct parts, whether the tokens of each spell it)."""
        made = self.tokenizer.encode_parts(parts.distinct)
        data, at = text_buffer(parts.distinct)
        upto = np.append(0, np.cumsum(self.sizes[made.ids]))
        first, size = upto[made.first], upto[made.first + made.count] - upto[made.first]
        same = size == np.diff(at)
        spelled = self.bytes[spread(self.starts[made.ids], self.sizes[made.ids])]
        checked = np.flatnonzero(same & (size > 0))
        differs = spelled[spread(first[checked], size[checked])] != data[spread(at[:-1][checked], size[checked])]
        same[np.repeat(checked, size[checked])[differs]] = False
        return made, same


def _written(a: np.ndarray, b: np.ndarray, a_of: np.ndarray, b_of: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray,
             groups: np.ndarray) -> pa.Array:
    """Groups of each text as ``a1,a2|b1;a3|b2,b3``. ``a_of`` and ``b_of`` are the tokens' groups, ``groups`` counts them by text."""
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    value = np.empty(len(a) + len(b), np.int64)
    after = np.full(len(value), ord(","), np.uint8)
    value[np.arange(len(a)) + (b_ends - b_sizes)[a_of]] = a
    value[np.arange(len(b)) + a_ends[b_of]] = b
    after[a_ends + b_ends - b_sizes - 1] = ord("|")
    after[a_ends + b_ends - 1] = ord(";")
    last_group = np.cumsum(groups)[groups > 0] - 1
    last = (a_ends + b_ends)[last_group] - 1
    digits = 1 + sum((value >= 10 ** k).astype(np.int64) for k in range(1, 10))
    size = digits + 1
    size[last] -= 1
    ends = np.cumsum(size)
    out = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    inner = np.ones(len(value), bool)
    inner[last] = False
    out[ends[inner] - 1] = after[inner]
    place, left = ends - 1 - inner, np.arange(len(value))
    for k in range(10):
        left = left[digits[left] > k]
        if not len(left):
            break
        out[place[left] - k] = 48 + value[left] // 10 ** k % 10
    offsets = np.zeros(len(groups) + 1, np.int64)
    offsets[1:][groups > 0] = ends[last]
    return pa.LargeStringArray.from_buffers(len(groups), pa.py_buffer(np.maximum.accumulate(offsets)), pa.py_buffer(out))


def _links(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, A id, B id, times) of the linked tokens; a text and pair may come more than once."""
    a_first, b_first = np.cumsum(a_sizes) - a_sizes, np.cumsum(b_sizes) - b_sizes
    few = a_sizes * b_sizes < MANY_LINKS
    group = np.repeat(np.flatnonzero(few), a_sizes[few])
    each = b_sizes[group]
    parts = [(np.repeat(text[group], each), np.repeat(a[spread(a_first[few], a_sizes[few])], each), b[spread(b_first[group], each)],
              np.ones(each.sum(), np.int64))]
    for g in np.flatnonzero(~few):
        x, n = np.unique(a[a_first[g]:a_first[g] + a_sizes[g]], return_counts=True)
        y, m = np.unique(b[b_first[g]:b_first[g] + b_sizes[g]], return_counts=True)
        parts.append((np.full(len(x) * len(y), text[g]), np.repeat(x, len(y)), np.tile(y, len(x)), np.outer(n, m).ravel()))
    return tuple(np.concatenate(column) for column in zip(*parts))


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of tokens of a byte-level tokenizer (A) and a piece tokenizer (B) that cover the same bytes.

    One row per document: its id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``
    (pairs of an A and a B token of one group) and ``groups``. Both tokenizers
    see the text with a space before it. Texts that are null or empty, or that
    the tokens of either don't spell exactly, have no tokens. ``with_link_counts``
    reads the other columns.
    """
    ship_package(docs.sparkSession)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = [_kept_side(ByteTokenizer, byte_path, True), _kept_side(PieceTokenizer, piece_path)]
        number = 0
        for batch in batches:
            for rows in text_slices(batch, "text", SLICE_BYTES):
                yield _aligned(rows, sides, (rows.column("part")[0].as_py() << 32) + number)
                number += 1

    schema = ("id long, slice long, n_a long, n_b long, n_groups long, n_links long, groups string, "
              "links binary, times binary, pairs array<long>, pair_docs array<int>")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.spark_partition_id().alias("part"))
    return rows.mapInArrow(align, schema).withColumnRenamed("id", id_col)


def _load_side(kind: type, *args: object) -> _Side:
    return _Side(kind(*args))


def _kept_side(kind: type, *args: object) -> _Side:
    return kept_by_worker(_load_side, kind, *args)


def _aligned(rows: pa.RecordBatch, sides: list[_Side], number: int) -> pa.RecordBatch:
    column = pc.fill_null(rows.column("text").cast(pa.large_string()), "")
    text_of = lambda value: pa.scalar(value, pa.large_string())
    spaced = pc.if_else(pc.equal(column, text_of("")), column, pc.binary_join_element_wise(text_of(" "), column, text_of("")))
    parts = Parts(spaced)
    encoded = [side.encode(parts) for side in sides]
    spelled = (encoded[0][1] & encoded[1][1])[parts.code]
    owner = np.repeat(np.arange(len(parts.counts)), parts.counts)
    dropped = np.zeros(len(parts.counts), bool)
    dropped[owner[~spelled]] = True
    parts.code = parts.code[~dropped[owner]]
    parts.counts = np.where(dropped, 0, parts.counts)
    (a, n_a), (b, n_b) = (made.of_texts(parts) for made, _ in encoded)
    a_ends, b_ends = (np.cumsum(side.sizes[ids]) for side, ids in zip(sides, (a, b)))

    last = np.cumsum(n_a) - 1
    some = n_a > 0
    cuts = common_ends(a_ends, b_ends, (last + 1 - n_a)[some], last[some])
    ends = np.sort(np.concatenate([cuts, last[some]]))  # last A token of every group
    a_sizes = np.diff(ends, prepend=-1)
    b_sizes = np.diff(np.searchsorted(b_ends, a_ends[ends]), prepend=-1)
    groups = np.diff(np.searchsorted(ends, last, "right"), prepend=0)
    text = np.repeat(np.arange(len(groups)), groups)
    numbers = np.arange(len(ends))
    written = _written(a, b, np.repeat(numbers, a_sizes), np.repeat(numbers, b_sizes), a_sizes, b_sizes, groups)
    n_links = np.bincount(text, a_sizes * b_sizes, len(groups)).astype(np.int64)

    owner, x, y, times = _links(a.astype(np.int64), b.astype(np.int64), a_sizes, b_sizes, text)
    key = owner << 40 | x << 20 | y
    order = np.argsort(key)
    key, starts = key[order], np.flatnonzero(np.diff(key[order], prepend=-1))
    times = np.add.reduceat(times[order], starts) if len(starts) else times
    key = key[starts]
    pairs, links, pair_docs = np.unique(key & ((1 << 40) - 1), return_inverse=True, return_counts=True)
    cut = np.searchsorted(key >> 40, np.arange(len(groups) + 1))
    binary = lambda values: pa.array([values[lo:hi].tobytes() for lo, hi in zip(cut[:-1], cut[1:])], pa.binary())
    rest = [None] * (len(groups) - 1)
    return pa.RecordBatch.from_arrays(
        [rows.column("id"), pa.array(np.full(len(groups), number)), pa.array(n_a), pa.array(n_b), pa.array(groups), pa.array(n_links),
         written.cast(pa.string()), binary(links.astype("<u4")), binary(times.astype("<i8")),
         pa.array([pairs, *rest], pa.list_(pa.int64())), pa.array([pair_docs.astype(np.int32), *rest], pa.list_(pa.int32()))],
        ["id", "slice", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "times", "pairs", "pair_docs"])


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Add how common each document's links are: ``n_best`` and ``count_sum``.

    The count of a pair of ids is the number of documents that hold it linked.
    ``count_sum`` adds the counts of all links of a document; ``n_best`` counts
    those whose pair is the most common one of its A id, ties included.
    """
    aligned = stored(aligned)
    told = ["slice", "links", "times", "pairs", "pair_docs"]
    # A pair is one row for each slice of texts that holds it, however often it occurs there.
    asked = aligned.where("pairs IS NOT NULL").select(
        F.col("slice").alias("of_slice"), F.posexplode(F.arrays_zip("pairs", "pair_docs")).alias("place", "p")).select(
        "of_slice", "place", F.col("p.pairs").alias("pair"), F.col("p.pair_docs").alias("docs"))
    counts = asked.groupBy("pair").agg(F.sum("docs").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.shiftright("pair", 20)))  # a window holds the B ids of one A id
    answers = asked.join(counts.withColumn("best", F.col("count") == highest), "pair").groupBy("of_slice").agg(
        F.sort_array(F.collect_list(F.struct("place", "count", "best"))).alias("pairs"))

    kept = [f for f in aligned.schema.fields if f.name not in told]

    def count(rows: pa.Table, found: pa.Table) -> pa.Table:
        pairs = found.column("pairs").combine_chunks().flatten() if found.num_rows else None
        common = pairs.field("count").to_numpy() if pairs is not None else np.zeros(0, np.int64)
        best = pairs.field("best").to_numpy(zero_copy_only=False) if pairs is not None else np.zeros(0, bool)
        sums, bests = [], []
        for links, times in zip(rows.column("links"), rows.column("times")):
            links, times = np.frombuffer(links.as_buffer(), "<u4"), np.frombuffer(times.as_buffer(), "<i8")
            sums.append(int(common[links] @ times))
            bests.append(int(best[links] @ times))
        out = rows.select([f.name for f in kept])
        return out.append_column("n_best", pa.array(bests, pa.int64())).append_column("count_sum", pa.array(sums, pa.int64()))

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["n_best long", "count_sum long"])
    return aligned.drop("pairs", "pair_docs").groupBy("slice").cogroup(answers.groupBy("of_slice")).applyInArrow(count, schema)
