"""Classes of near-duplicate documents by order min-hash and banded alignment.

The features of a text are its runs of five words, each labelled with how often
it occurred before. A sketch samples the features with the smallest hashes and
keeps them in text order, so equal sketches mean similar content in the same
order. Documents that share a sketch are candidates; an alignment of the two
texts decides.

Texts with equal words are grouped before anything else and count as one.
Every group that shares a sketch first compares its members with one leader,
which joins most near copies. Members of a group that are still apart are then
compared with each other, so no similar pair of a group is missed.

Whole texts are fetched only where they can matter: a further sketch of 128
bytes, the profile of a text, rules out pairs that are clearly different, and so
splits a group of texts that merely share a passage into small clusters. Large
groups and clusters are cut into blocks, and each pair of blocks is a piece of
work of its own.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.blocks import per_block
from ledgerloom.llm.components import components
from ledgerloom.llm.frames import SLICE_BYTES, free_name, stored, tidy
from ledgerloom.llm.words import SPACED, Words, mixed, text_slices
from ledgerloom.workers import ship_package

U = np.uint64
#: Words of a feature.
RUN = 5
#: Features of a sketch, and sketches of a document. At a similarity of 0.8 two
#: documents share a sketch with probability 0.8^3, so all 16 differ for one pair in 90,000.
FEATURES, SKETCHES = 3, 16
#: Texts and words of a block of a group, about. Two blocks are in memory at once.
BLOCK_TEXTS, BLOCK_WORDS = 512, 1 << 20
#: Bytes of a profile, and profiles in a block of a group, about.
MARKS, BLOCK_PROFILES = 128, 1024
#: Standard deviations by which profiles may differ more than their texts; fewer than one similar pair in a million does.
DEVIATIONS = 6
#: Features in more texts than this are counted by a matrix product, others pair by pair.
FEW, COLUMNS = 32, 4096


def labelled_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of each run of words; the hash tells occurrences within a text apart."""
    at, runs = words.windows(RUN)
    text = words.text[at]
    own = mixed(runs + text.astype(U) * U(0x9E3779B97F4A7C15))
    order = np.argsort(own)
    same = np.append(False, own[order][1:] == own[order][:-1])
    if same.any():
        again = np.isin(own, own[order][same])
        at = np.flatnonzero(again)
        at = at[np.lexsort((at, own[at]))]
        new = np.append(True, own[at][1:] != own[at][:-1])
        place = np.arange(len(at))
        nth = place - np.maximum.accumulate(np.where(new, place, 0))
        runs = runs.copy()
        runs[at] = mixed(runs[at] + nth.astype(U) * U(0xD6E8FEB86659FD93)) * (nth > 0) + runs[at] * (nth == 0)
    return text, runs


def profiles(text: np.ndarray, runs: np.ndarray, texts: int) -> np.ndarray:
    """MARKS bytes for each of ``texts`` (rows): each tells the smallest feature in its share of all hashes, 0 without one."""
    none = np.iinfo(np.uint64).max
    least = np.full(texts * MARKS, none)
    np.minimum.at(least, text * MARKS + (runs >> U(57)).astype(np.int64), runs)
    return np.where(least == none, U(0), least % U(255) + U(1)).astype(np.uint8).reshape(texts, MARKS)


def may_align(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, least: float) -> np.ndarray:
    """Whether texts with profiles ``a`` and ``b`` and so many features can be as similar as ``least``; operands broadcast."""
    either = np.count_nonzero(a | b, axis=-1)
    same = np.count_nonzero(a == b, axis=-1) - (MARKS - either)
    # Marks are drawn from the features of both texts without putting any back.
    drawn = np.minimum(either * (1 + least) / np.maximum(size_a + size_b, 1), 1)
    enough = least * either - DEVIATIONS * np.sqrt(least * (1 - least) * either * (1 - drawn)) - 1
    return (same >= enough) & (np.minimum(size_a, size_b) >= least * np.maximum(size_a, size_b) - 1e-6)


def sketches(text: np.ndarray, runs: np.ndarray, texts: int) -> np.ndarray:
    """SKETCHES hashes for each of ``texts`` (rows); 0 for texts without a run of words."""
    counts = np.bincount(text, minlength=texts)
    out = np.zeros((len(counts), SKETCHES), U)
    top = np.iinfo(np.uint64).max
    # Hashes below this hold the smallest few of a text, but for one text in many millions.
    limit = np.full(len(counts), top)
    long = counts > 64
    limit[long] = (2.0 ** 64 * 32 / counts[long]).astype(U)
    rng = np.random.default_rng(7)
    for k in range(SKETCHES):
        salt, odd = U(int(rng.integers(1 << 63))), U(int(rng.integers(1 << 63)) * 2 + 1)
        hashes = (runs ^ salt) * odd
        at = np.flatnonzero(hashes <= limit[text])
        few = long & (np.bincount(text[at], minlength=len(counts)) < FEATURES)
        if few.any():
            at = np.flatnonzero((hashes <= limit[text]) | few[text])
        at = at[np.lexsort((hashes[at], text[at]))]
        first = np.searchsorted(text[at], np.arange(len(counts)))
        rank = np.arange(len(at)) - first[text[at]]
        at = np.sort(at[rank < FEATURES])  # back in text order
        place = np.arange(len(at)) - np.searchsorted(text[at], text[at])
        for n in range(FEATURES):
            now = at[place == n]
            out[text[now], k] = mixed(out[text[now], k] * U(31) + runs[now] + U(n + 1))
    return out


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Features that both texts have in the same order, over all features of both; 0 if surely below ``least``.

    Two texts as similar as ``least`` shift a feature by at most (1 - least) /
    least of the shorter text, so the alignment looks at that band only.
    """
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= (1 - least) / least * min(len(a), len(b))
    i, j = i[near], j[near]
    total = len(a) + len(b)
    if not len(i) or len(i) < least * (total - len(i)):
        return 0.0
    j = j[np.argsort(i)]
    common = len(j)
    if (np.diff(j) < 0).any():
        ends: list[int] = []  # smallest end of an ascending chain of each length
        for x in j.tolist():
            k = bisect_left(ends, x)
            ends[k:k + 1] = [x]
        common = len(ends)
    return common / (total - common)


def sketched(docs: DataFrame) -> DataFrame:
    """``row``, ``id``, ``copy`` (hash of all words), ``n_words``, ``sketches`` (null without five words) and ``profile``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text", SLICE_BYTES // 4):
                words = Words(rows.column("text"), SPACED)
                place = np.arange(len(words.key)) - words.first[words.text]
                sums = np.append(mixed(words.key + place.astype(U) * U(0x9E3779B97F4A7C15)), U(0))
                copy = mixed(np.add.reduceat(sums, words.first[:-1]) * (words.counts > 0) + words.counts.astype(U))
                text, runs = labelled_runs(words)
                found = sketches(text, runs, rows.num_rows)
                marks = pa.array([p.tobytes() for p in profiles(text, runs, rows.num_rows)], pa.binary())
                flat = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(found) + 1) * SKETCHES, pa.int32()), pa.array(found.view(np.int64).ravel()),
                    mask=pa.array(words.counts < RUN))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("row"), rows.column("id"), pa.array(copy.view(np.int64)), pa.array(words.counts, pa.int64()), flat, marks],
                    ["row", "id", "copy", "n_words", "sketches", "profile"])

    return docs.mapInArrow(tidy(run), "row long, id long, copy long, n_words long, sketches array<long>, profile binary")


def marks_of(rows: pa.RecordBatch | pa.Table, profile: str, n_words: str) -> tuple[np.ndarray, np.ndarray]:
    """(profiles, numbers of features) in two columns."""
    flat = np.frombuffer(b"".join(rows.column(profile).to_pylist()), np.uint8)
    return flat.reshape(-1, MARKS), rows.column(n_words).to_numpy() - (RUN - 1)


def worth_aligning(pairs: DataFrame, copies: DataFrame, similarity: float) -> DataFrame:
    """Those ``pairs`` (nodes a and b) whose profiles allow ``similarity``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (a, size_a), (b, size_b) = marks_of(batch, "profile_a", "n_a"), marks_of(batch, "profile_b", "n_b")
            yield batch.select(["a", "b"]).filter(pa.array(may_align(a, b, size_a, size_b, similarity), pa.bool_()))

    side = lambda name: copies.select(F.col("node").alias(name), F.col("profile").alias(f"profile_{name}"), F.col("n_words").alias(f"n_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(tidy(run), "a long, b long")


def verified(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Components ``from`` and ``to`` of those ``pairs`` (rows a and b) whose texts align with at least ``similarity``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text_a", SLICE_BYTES // 4):
                sides = []
                for name in ("a", "b"):
                    # A leader stands in many pairs; its words are read once.
                    _, at, which = np.unique(rows.column(name).to_numpy(), return_index=True, return_inverse=True)
                    text, runs = labelled_runs(Words(rows.column(f"text_{name}").take(pa.array(at)), SPACED))
                    parts = np.split(runs, np.searchsorted(text, np.arange(1, len(at))))
                    sides.append([parts[i] for i in which])
                keep = [aligned_similarity(a, b, similarity) >= similarity for a, b in zip(*sides)]
                yield rows.select(["from", "to"]).filter(pa.array(keep, pa.bool_()))

    side = lambda name: docs.select(F.col("row").alias(name), F.col("text").alias(f"text_{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "from", "to", "text_a", "text_b")
            .mapInArrow(tidy(run), "from long, to long"))


def common_features(parts: list[np.ndarray], cut: int) -> np.ndarray:
    """Features that texts i < j have in common, at [i, j]; with a ``cut``, only for i < cut <= j."""
    n = len(parts)
    text = np.repeat(np.arange(n), [len(p) for p in parts])
    _, feature, each = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    order = np.argsort(feature, kind="stable")
    text, feature = text[order], feature[order]
    few = (each[feature] > 1) & (each[feature] <= FEW)
    a, b, total = text[few], feature[few], np.zeros(n * n, np.int64)
    for lag in range(1, FEW):
        at = np.flatnonzero(b[lag:] == b[:-lag])
        if not len(at):
            break
        total += np.bincount(a[at] * n + a[at + lag], minlength=n * n)
    total = total.reshape(n, n)
    many = np.flatnonzero(each > FEW)
    text, feature = text[each[feature] > FEW], feature[each[feature] > FEW]
    for lo in range(0, len(many), COLUMNS):
        columns = many[lo:lo + COLUMNS]
        one, end = np.searchsorted(feature, [columns[0], columns[-1] + 1])
        has = np.zeros((n, len(columns)), np.float32)
        has[text[one:end], np.searchsorted(columns, feature[one:end])] = 1
        total[:cut or n, cut:] += (has[:cut or n] @ has[cut:].T).astype(np.int64)
    return total


def linked(parts: list[np.ndarray], component: np.ndarray, cut: int, least: float) -> list[tuple[int, int]]:
    """Links between components that join all texts aligned with at least ``least``; with a ``cut``, across it only."""
    size = np.array([len(p) for p in parts])
    enough = common_features(parts, cut) * (1 + least) >= least * (size[:, None] + size) - 1e-6
    enough &= component[:, None] != component
    i, j = np.nonzero(np.triu(enough, 1))
    across = (i < cut) & (j >= cut) if cut else np.ones(len(i), bool)
    names, out = {}, []

    def name(c: int) -> int:
        while c in names:
            c = names[c]
        return c

    for a, b in zip(i[across].tolist(), j[across].tolist()):
        x, y = name(int(component[a])), name(int(component[b]))
        if x != y and aligned_similarity(parts[a], parts[b], least) >= least:
            names[max(x, y)] = min(x, y)
            out.append((x, y))
    return out


def block_pairs(members: DataFrame, group: str, blocks: str, *columns: str) -> DataFrame:
    """``block``, ``side`` and ``columns`` of each node in every pair of its group's blocks; a block with itself has only side 1."""
    mine = members.withColumn("mine", F.pmod(F.xxhash64("node", F.lit(1)), blocks))
    return mine.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))).select(
        F.xxhash64(group, F.least("mine", "other"), F.greatest("mine", "other")).alias("block"),
        F.when(F.col("mine") < F.col("other"), 0).otherwise(1).alias("side"), *columns)


def sides(rows: pa.Table) -> tuple[pa.Table, int]:
    """Rows of a piece of work by side, and how many are on side 0."""
    rows = rows.sort_by("side")
    return rows, int(np.searchsorted(rows.column("side").to_numpy(), 1))


def tied(possible: np.ndarray) -> list[tuple[int, int]]:
    """(first, other) for all members of each cluster that a symmetric matrix of possible pairs connects."""
    left, out = np.ones(len(possible), bool), []
    for first in np.flatnonzero(possible.any(1)).tolist():
        near = possible[first] & left if left[first] else np.zeros(0, bool)
        left[first] = False
        while near.any():
            at = np.flatnonzero(near & left)
            left[at] = False
            out += [(first, other) for other in at.tolist() if other != first]
            near = possible[at].any(0) & left
    return out


def clusters(members: DataFrame, copies: DataFrame, similarity: float) -> DataFrame:
    """``node`` and ``cluster`` of the members that may be similar to one of their group in another component."""

    def run(block: int, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        rows, cut = sides(rows)
        marks, size = marks_of(rows, "profile", "n_words")
        component, n = rows.column("component").to_numpy(), rows.num_rows
        possible = np.zeros((n, n), bool)
        step = max(1, (1 << 24) // (n * MARKS))
        for lo in range(0, cut or n, step):
            part = slice(lo, min(lo + step, cut or n))
            possible[part, cut:] = may_align(marks[part, None], marks[None, cut:], size[part, None], size[None, cut:], similarity)
        possible &= component[:, None] != component
        ends = np.array(tied(possible | possible.T), np.int64).reshape(-1, 2)
        node = rows.column("node").to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(node[ends[:, 0]]), pa.array(node[ends[:, 1]])], ["a", "b"])

    # Many groups have the same members under several sketches; those are compared once.
    groups = members.groupBy("k", "sketch").agg(
        F.xxhash64(F.bit_xor(F.xxhash64("node")), F.count("*")).alias("same"), F.ceil(F.count("*") / BLOCK_PROFILES).alias("blocks"),
        F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi").drop("lo", "hi")
    apart = members.join(groups, ["k", "sketch"]).select("same", "blocks", "node", "component").distinct()
    pieces = block_pairs(apart, "same", "blocks", "node", "component").join(copies.select("node", "n_words", "profile"), "node")
    ties = stored(per_block(pieces.repartition("block").sortWithinPartitions("block"), run, "a long, b long"))
    return components(ties).toDF("node", "cluster")


def compared_clusters(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Components ``from`` and ``to`` of similar texts, from all pairs of each cluster's members that are not one component."""

    def run(block: int, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        rows, cut = sides(rows)
        text, runs = labelled_runs(Words(rows.column("text"), SPACED))
        parts = np.split(runs, np.searchsorted(text, np.arange(1, rows.num_rows)))
        links = linked(parts, rows.column("component").to_numpy(), cut, similarity)
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["from", "to"])

    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_words") / BLOCK_WORDS))
    sized = members.join(members.groupBy("cluster").agg(blocks.alias("blocks")), "cluster")
    pieces = block_pairs(sized, "cluster", "blocks", "node", "component")
    rows = pieces.join(texts, pieces["node"] == texts["row"]).select("block", "side", "component", "text")
    return per_block(rows.repartition("block").sortWithinPartitions("block"), run, "from long, to long")


def with_leader(members: DataFrame) -> DataFrame:
    """Members of groups of two texts and more, with their group's ``leader``."""
    groups = members.groupBy("k", "sketch").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
    return members.join(groups.where("leader < last").drop("last"), ["k", "sketch"])


def renamed(df: DataFrame, column: str, links: DataFrame) -> DataFrame:
    """``df`` with the components in ``column`` joined by ``links`` (a stored table)."""
    joined = components(links.toDF("a", "b")).toDF("was", "now").where("was <> now")
    return df.join(joined, df[column] == joined["was"], "left").withColumn(column, F.coalesce("now", column)).drop("was", "now")


def duplicate_classes(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``row``, its id, ``class_id`` and ``first``.

    ``class_id`` is the smallest id in the class, ``first`` marks one document
    of it: the one with that id. ``row`` numbers the documents as
    ``monotonically_increasing_id`` does. Similarity is the share of five-word
    runs that two texts have in common and in the same order. Texts of fewer
    than five words, null and empty ones included, are in a class only with
    texts of the same words. Null ids come after all others.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).withColumn(
        "row", F.monotonically_increasing_id())
    found = stored(sketched(texts))
    copies = stored(found.groupBy("copy", "n_words").agg(
        F.min("row").alias("node"), F.first("sketches").alias("sketches"), F.first("profile").alias("profile")))
    members = stored(with_leader(copies.select("node", F.posexplode("sketches").alias("k", "sketch"))))

    def texts_of(nodes: DataFrame) -> DataFrame:
        # The list is stored first, so its size is known before any text is shuffled.
        return stored(texts.join(stored(nodes.distinct()), "row").select("row", "text"))

    pairs = members.where("node <> leader").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    pairs = stored(worth_aligning(pairs, copies, similarity))
    led = texts_of(pairs.select(F.col("a").alias("row")).union(pairs.select("b")))
    near = stored(verified(pairs.select("a", "b", F.col("a").alias("from"), F.col("b").alias("to")), led, similarity))
    members = stored(renamed(members.drop("leader").withColumn("component", F.col("node")), "component", near))
    apart = stored(clusters(members, copies, similarity).join(members.select("node", "component").distinct(), "node")
                   .join(copies.select("node", "n_words"), "node"))
    rest = stored(compared_clusters(apart, texts_of(apart.select(F.col("node").alias("row"))), similarity))
    classes = renamed(renamed(copies.select("copy", "n_words", "node"), "node", near), "node", rest)
    rows = found.select("row", "id", "copy", "n_words").join(classes, ["copy", "n_words"])
    order = F.struct(F.col("id").isNull().alias("none"), "id", "row")
    first = rows.groupBy("node").agg(F.min(order).alias("least"))
    return rows.join(first, "node").select(
        "row", F.col("id").alias(id_col), F.col("least.id").alias("class_id"), (F.col("row") == F.col("least.row")).alias("first"))


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest id."""
    row = free_name(docs, "row")
    others = duplicate_classes(docs, similarity, id_col, text_col).where("NOT first").select(F.col("row").alias(row))
    return docs.withColumn(row, F.monotonically_increasing_id()).join(others, row, "left_anti").drop(row)
