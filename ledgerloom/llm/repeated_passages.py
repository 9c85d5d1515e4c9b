"""Remove word passages that occur earlier in the corpus.

A window is a run of ``window`` consecutive words of one document. A word is
removed if any window over it occurs earlier: in a document with a smaller id,
or further up in the same document. Windows are judged on the input texts.

Every window of every document takes part. Blocks of documents send the hashes
of their distinct windows to buckets (see ``blocks``), a bucket finds the first
document of each, and the block removes what lies elsewhere first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.blocks import in_blocks, per_block, shuffle_partitions
from ledgerloom.llm.words import SPACED, Words, bucket_of, covered

_NO_ID = np.iinfo(np.int64).min


class _Windows:
    """Distinct windows of a block: ``keys`` ascending, with the id of the first document that has each."""

    def __init__(self, rows: pa.Table, n: int):
        ids = rows.column("id").fill_null(_NO_ID).to_numpy()
        self.ids = ids
        self.words = Words(rows.column("text"), SPACED)
        self.at, hashes = self.words.windows(n)
        by_doc = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[by_doc] = np.arange(len(ids))
        # Windows in the order of document id and start.
        order = place[self.words.text[self.at]] * (len(self.words.key) + 1) + self.at
        self.sorted = np.argsort(hashes)
        hashes = hashes[self.sorted]
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        self.groups = np.flatnonzero(new)
        self.keys = hashes[self.groups]
        first = np.minimum.reduceat(order[self.sorted], self.groups) if len(hashes) else order
        self.group_of = np.cumsum(new) - 1
        self.is_first = order[self.sorted] == first[self.group_of] if len(hashes) else np.zeros(0, bool)
        self.docs = ids[by_doc][first // (len(self.words.key) + 1)] if len(hashes) else np.zeros(0, np.int64)


def remove_repeated_passages(docs: DataFrame, window: int = 20, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_removed`` and ``kept_text`` (kept words joined by one space).

    A null text has no words; texts shorter than ``window`` words keep them all.
    A null id counts as smaller than any other. Rows that repeat an id are
    documents of their own, of which the first one read comes first. Other
    columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    buckets = shuffle_partitions(docs)
    blocks = in_blocks(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")))

    def ask(block: int, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        w = _Windows(rows, window)
        cuts = np.searchsorted(bucket_of(w.keys, buckets), np.arange(buckets + 1))
        parts = [(b, lo, hi) for b, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])) if hi > lo]
        yield pa.RecordBatch.from_arrays([
            pa.array([b for b, _, _ in parts], pa.int32()), pa.array([block] * len(parts), pa.int64()),
            pa.array([w.keys[lo:hi].tobytes() for _, lo, hi in parts], pa.binary()),
            pa.array([w.docs[lo:hi].tobytes() for _, lo, hi in parts], pa.binary()),
        ], ["bucket", "block", "keys", "docs"])

    def answer(rows: pa.Table) -> pa.Table:
        """A bit for each key of each block: its first document is in another block."""
        rows = rows.sort_by("block")
        keys = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("keys")])
        docs_ = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in rows.column("docs")])
        order = np.argsort(keys, kind="stable")
        new = np.ones(len(keys), bool)
        new[1:] = keys[order][1:] != keys[order][:-1]
        again = np.flatnonzero(~new)
        earlier = np.zeros(len(keys), bool)
        if len(again):
            group = np.cumsum(new) - 1
            several = np.isin(group, group[again])
            at, group = order[several], group[several]
            by = np.lexsort((at, docs_[at], group))  # smallest id; for one id the first block read
            at, group = at[by], group[by]
            earlier[at[1:]] = group[1:] == group[:-1]
        sizes = np.cumsum([0, *(len(x.as_buffer()) // 8 for x in rows.column("keys"))])
        bits = [np.packbits(earlier[lo:hi]).tobytes() for lo, hi in zip(sizes[:-1], sizes[1:])]
        return pa.table({"block": rows.column("block"), "bucket": rows.column("bucket"),
                         "bits": pa.array(bits, pa.binary()), "n": pa.array(np.diff(sizes), pa.int32())})

    def remove(rows: pa.Table, answers: pa.Table) -> pa.Table:
        w = _Windows(rows.sort_by("row"), window)
        rows = rows.sort_by("row")
        answers = answers.sort_by("bucket")
        earlier = [np.unpackbits(np.frombuffer(b.as_buffer(), np.uint8), count=n.as_py()).astype(bool)
                   for b, n in zip(answers.column("bits"), answers.column("n"))]
        earlier = np.concatenate(earlier) if earlier else np.zeros(0, bool)
        gone = np.zeros(len(w.words.key), bool)
        if len(w.keys):
            repeats = w.at[w.sorted[~w.is_first | earlier[w.group_of]]]
            gone = covered(repeats, window, len(gone))
        removed = np.add.reduceat(np.append(gone, False).astype(np.int64), w.words.first[:-1]) * (w.words.counts > 0)
        kept = []
        for text, n, lo, hi in zip(rows.column("text"), removed, w.words.first[:-1], w.words.first[1:]):
            words = (text.as_py() or "").encode().split()
            kept.append(b" ".join(words if not n else [words[i] for i in np.flatnonzero(~gone[lo:hi])]))
        return pa.table({"id": rows.column("id"), "n_words": pa.array(w.words.counts, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()),
                         "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    asked = per_block(blocks, ask, "bucket int, block long, keys binary, docs binary")
    answers = asked.groupBy("bucket").applyInArrow(answer, "block long, bucket int, bits binary, n int")
    kept = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        remove, "id long, n_words long, n_removed long, kept_text string")
    return kept.withColumnRenamed("id", id_col)
