"""Find and cut passages of benchmark items in documents with an FM-index per shard of text.

The phrases of an item are its runs of ``window`` consecutive words; a shorter
item is one phrase. Each shard of documents is indexed once for all phrases:
the Burrows-Wheeler transform of its words in a wavelet matrix answers how
often a word precedes a range of suffixes, so all phrases are searched
backwards together, and sampled suffix positions locate what was found.

Words that no phrase holds cannot be part of a match. They only end runs, and
runs shorter than the shortest phrase are left out of the index.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.frames import with_arrow_columns
from ledgerloom.llm.words import ALPHANUMERIC, Words

#: Benchmark items that are broadcast together; a larger benchmark takes several broadcasts.
ITEMS_PER_BROADCAST = 50_000
#: Text positions between two samples of the suffix array.
SAMPLE_EVERY = 16


@dataclass
class Phrases:
    """Distinct phrases: ``symbols`` holds one per row, right-aligned, 0 before its first word."""

    vocabulary: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> Phrases:
        words = Words(items.column("text"), ALPHANUMERIC, lower=True)
        vocabulary = np.unique(words.key)
        ids = np.searchsorted(vocabulary, words.key) + 1
        names = items.column("item").to_pylist()
        found: dict[tuple, set[str]] = {}
        for name, lo, hi in zip(names, words.first[:-1], words.first[1:]):
            for at in range(lo, max(hi - window, lo) + 1) if hi > lo else ():
                found.setdefault(tuple(ids[at:min(at + window, hi)].tolist()), set()).update([name] if name is not None else [])
        symbols = np.zeros((len(found), window), np.int64)
        for row, phrase in zip(symbols, found):
            row[window - len(phrase):] = phrase
        return cls(vocabulary, symbols, (symbols > 0).sum(1), [sorted(x) for x in found.values()])


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling; shorter suffixes come first among equals."""
    n, step = len(text), 1
    if n < 2:
        return np.arange(n)
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    while True:
        pair = rank * (n + 1)
        pair[:n - step] += rank[step:] + 1
        order = np.argsort(pair, kind="stable")
        new = np.ones(n, np.int64)
        new[1:] = pair[order][1:] != pair[order][:-1]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new) - 1
        if new.all():
            return order
        step *= 2


class FMIndex:
    """Backward search over a text of positive symbols in which negative, distinct numbers separate runs."""

    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        before = text[order - 1]
        self.bwt = np.maximum(before, 0)
        self.sigma = int(self.bwt.max(initial=0)) + 1
        shown = np.maximum(text, 0)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(shown, minlength=self.sigma + 1))])
        # Samples: every so many positions, and where a separator comes before.
        at = np.arange(len(text))
        kept = (at % SAMPLE_EVERY == 0) | (np.roll(text, 1) <= 0)
        self.sampled = kept[order]
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]
        self.levels = []
        rest = self.bwt
        for bit in range(max(self.sigma.bit_length() - 1, 0), -1, -1):
            ones = (rest >> bit & 1).astype(np.int32)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(rest) - int(ones.sum())))
            rest = np.concatenate([rest[ones == 0], rest[ones == 1]])

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before the given row."""
        lo = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            lo = np.where(one, zeros + ones[lo], lo - ones[lo])
            row = np.where(one, zeros + ones[row], row - ones[row])
        return row - lo

    def search(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each phrase."""
        symbols = np.where(phrases.symbols < self.sigma, phrases.symbols, 0)
        known = ((phrases.symbols > 0) == (symbols > 0)).all(1)
        lo = np.zeros(len(symbols), np.int64)
        hi = np.where(known, len(self.bwt), 0)
        live = np.flatnonzero(known)
        for column in range(symbols.shape[1] - 1, -1, -1):
            live = live[(symbols[live, column] > 0) & (hi[live] > lo[live])]
            if not len(live):
                break
            c = symbols[live, column]
            lo[live] = self.smaller[c] + self.rank(c, lo[live])
            hi[live] = self.smaller[c] + self.rank(c, hi[live])
        return lo, np.maximum(hi, lo)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text position of each row, stepping back to the next sample."""
        row, steps, out = row.copy(), 0, np.empty(len(row), np.int64)
        live = np.arange(len(row))
        while len(live):
            done = self.sampled[row[live]]
            out[live[done]] = self.samples[self.sample_rank[row[live[done]]]] + steps
            live = live[~done]
            c = self.bwt[row[live]]
            row[live] = self.smaller[c] + self.rank(c, row[live])
            steps += 1
        return out


def matches(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, first word) of every occurrence of a phrase within one text."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(phrases.items) or not len(words.key):
        return none
    at = np.minimum(np.searchsorted(phrases.vocabulary, words.key), len(phrases.vocabulary) - 1)
    ids = np.where(phrases.vocabulary[at] == words.key, at + 1, 0)
    # Runs of known words within a text, with their lengths.
    begins = np.flatnonzero((ids > 0) & np.append(True, (ids[:-1] == 0) | (words.text[1:] != words.text[:-1])))
    ends = np.flatnonzero((ids > 0) & np.append((ids[1:] == 0) | (words.text[1:] != words.text[:-1]), True)) + 1
    long = ends - begins >= phrases.lengths.min()
    begins, sizes = begins[long], (ends - begins)[long]
    if not len(begins):
        return none
    # Indexed text: a separator, then the run's words, for every run.
    place = np.concatenate([[0], np.cumsum(sizes + 1)])
    source = np.repeat(begins - 1 - place[:-1], sizes + 1) + np.arange(place[-1])
    text = ids[source]
    text[place[:-1]] = -1 - np.arange(len(begins))
    index = FMIndex(text)
    lo, hi = index.search(phrases)
    count = hi - lo
    phrase = np.repeat(np.arange(len(lo)), count)
    row = np.arange(count.sum()) + np.repeat(lo - np.concatenate([[0], np.cumsum(count)[:-1]]), count)
    return phrase, source[index.locate(row)]


def benchmark_pieces(benchmark: DataFrame, window: int, item_col: str, text_col: str) -> list:
    """Broadcast phrases of the benchmark, ITEMS_PER_BROADCAST items or so in each."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    n = -(-items.count() // ITEMS_PER_BROADCAST)
    piece = F.pmod(F.xxhash64("item", "text"), F.lit(max(n, 1)))
    spark = benchmark.sparkSession
    return [spark.sparkContext.broadcast(Phrases.of(items.filter(piece == i).toArrow(), window)) for i in range(n)]


def mark_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text", cut: bool = False) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` and ``items`` (sorted ids of the items with phrases in the document).

    ``cut`` also replaces the text by the text without the hit words: from the
    first to the last byte of each run of them. Null texts have no words and
    stay null; an item without an id hits words but is not listed.
    """
    pieces = benchmark_pieces(benchmark, window, item_col, item_text_col)

    def mark(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        words = Words(batch.column(text_col), ALPHANUMERIC, lower=True)
        edges = np.zeros(len(words.key) + 1, np.int64)
        items: dict[int, set[str]] = {}
        for piece in pieces:
            phrases = piece.value
            phrase, first = matches(words, phrases)
            np.add.at(edges, first, 1)
            np.add.at(edges, first + phrases.lengths[phrase], -1)
            for text, p in np.unique(np.stack([words.text[first], phrase], 1), axis=0).tolist():
                items.setdefault(text, set()).update(phrases.items[p])
        hit = np.cumsum(edges)[:-1] > 0
        n_hit = np.add.reduceat(np.append(hit, False).astype(np.int64), words.first[:-1]) * (words.counts > 0)
        made = {"n_words": pa.array(words.counts, pa.int64()), "n_hit": pa.array(n_hit, pa.int64()),
                "items": pa.array([sorted(items.get(i, ())) for i in range(batch.num_rows)], pa.list_(pa.string()))}
        if cut:
            texts = batch.column(text_col).to_pylist()
            for i in np.flatnonzero(n_hit):
                texts[i] = _without(texts[i].encode(), hit, words, int(i)).decode()
            made[text_col] = pa.array(texts, pa.string())
        return made

    fields = [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
              T.StructField("items", T.ArrayType(T.StringType()))]
    if cut:
        fields.append(T.StructField(text_col, T.StringType()))
    return with_arrow_columns(docs, text_col, fields, mark)


def _without(text: bytes, hit: np.ndarray, words: Words, i: int) -> bytes:
    lo, hi = words.first[i], words.first[i + 1]
    flags = np.concatenate([[False], hit[lo:hi], [False]])
    begins = words.start[lo + np.flatnonzero(flags[1:-1] & ~flags[:-2])] - words.offsets[i]
    ends = words.end[lo + np.flatnonzero(flags[1:-1] & ~flags[2:])] - words.offsets[i]
    return b"".join(text[a:b] for a, b in zip([0, *ends], [*begins, len(text)]))
