"""Token files, token alignment and hard negatives against brute force, on small rows made up for the tests."""

from __future__ import annotations

import collections
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm import jobs
from ledgerloom.llm.alignment import align_tokens, with_link_counts
from ledgerloom.llm.hard_negatives import Shard, mine_hard_negatives
from ledgerloom.llm.token_files import Grammar, read_tokens, write_tokens
from ledgerloom.llm.tokens import ByteTokenizer

PIECES = ["a", "b", " ", " ", "\n", "é", "'s", "1", ".", " ", "　", "漢", "\t", "“", "😀", "ing", "<|endoftext|>", " the"]


@pytest.fixture(scope="module")
def texts():
    """Texts of odd characters, null, empty and blank ones, one of a single long run, and one long text."""
    rng = random.Random(3)
    made = ["".join(rng.choice(PIECES) for _ in range(rng.randrange(14))) for _ in range(800)]
    words = ["".join(rng.choice("abcdeo") for _ in range(4)) for _ in range(300)]
    return [None, "", " ", "  ", "x ", "▁a b", "-" * 9000 + "x", " ".join(rng.choice(words) for _ in range(50_000)), *made]


@pytest.fixture(scope="module")
def piece_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_those_of_whole_texts(texts):
    for plain in (False, True):
        tokenizer = Tokenizer.from_file(jobs.byte_tokenizer())
        tokenizer.encode_special_tokens = plain
        ids, counts = ByteTokenizer(jobs.byte_tokenizer(), plain)(pa.array(texts))
        want = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert counts.tolist() == [len(w) for w in want] and ids.tolist() == [i for w in want for i in w]


def test_grammar_reads_any_range():
    rng = np.random.default_rng(4)
    phrase = rng.integers(0, 50_000, 300)
    repeated = np.concatenate([np.concatenate([phrase, rng.integers(0, 9, 20)]) for _ in range(60)]).astype(np.uint32)
    for ids in (repeated, np.full(5000, 7, np.uint32), np.arange(3000, dtype=np.uint32), np.array([5], np.uint32), repeated[:0]):
        grammar = Grammar.of(ids)
        for _ in range(40):
            start = int(rng.integers(0, len(ids) + 1))
            count = int(rng.integers(0, len(ids) - start + 1))
            assert np.array_equal(grammar.read(start, count), ids[start:start + count])
    assert Grammar.of(repeated).size < len(repeated) / 5


def test_token_files_read_back(spark, texts, scratch_dir):
    tokenizer = Tokenizer.from_file(jobs.byte_tokenizer())
    rows = [(3 * i - 50, t) for i, t in enumerate(texts)]
    path = os.path.join(scratch_dir, "tokens")
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("part", F.lit("x"))
    write_tokens(docs.repartition(5), path, jobs.byte_tokenizer(), end_id=2)
    start, want = 0, []
    for i, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert sorted((r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in read_tokens(spark, path).collect()) == want
    some = read_tokens(spark, path, wanted=[-29, 100, 7_777]).collect()
    assert sorted((r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in some) == [w for w in want if w[0] in (-29, 100)]


def test_token_files_of_no_documents(spark, scratch_dir):
    path = os.path.join(scratch_dir, "none")
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, jobs.byte_tokenizer())
    assert read_tokens(spark, path).collect() == []


def _groups(text, a_model, b_model, spelled):
    """Groups of A and B ids between common ends, or None where a tokenizer doesn't spell the text."""
    a, b = a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)
    a_bytes = [spelled[0][i] for i in a]
    b_bytes = [spelled[1][i] for i in b]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return None
    ends = [np.cumsum([len(x) for x in side]).tolist() for side in (a_bytes, b_bytes)]
    groups, at = [], [0, 0]
    for cut in sorted(set(ends[0]) & set(ends[1])):
        to = [side.index(cut, lo) + 1 for side, lo in zip(ends, at)]
        groups.append((a[at[0]:to[0]], b[at[1]:to[1]]))
        at = to
    return groups


def test_alignment_equals_brute_force(spark, texts, piece_model):
    a_model = Tokenizer.from_file(jobs.byte_tokenizer())
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    a_size = a_model.get_vocab_size()
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {**{chr(b): b for b in printable}, **{chr(256 + i): b for i, b in enumerate(others)}}
    spelled = ([bytes(byte[c] for c in a_model.id_to_token(i)) for i in range(a_size)],
               [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()
                for i, p in enumerate(map(b_model.id_to_piece, range(b_model.get_piece_size())))])
    all_groups = [_groups(t or "", a_model, b_model, spelled) or [] for t in texts]
    links = []
    for groups in all_groups:
        links.append(collections.Counter())
        for a, b in groups:
            for x, n in collections.Counter(a).items():
                for y, m in collections.Counter(b).items():
                    links[-1][x, y] += n * m
    held = collections.Counter(pair for each in links for pair in each)
    best = collections.Counter()
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    want = [(i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(each.values()),
             ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups),
             sum(n for pair, n in each.items() if held[pair] == best[pair[0]]), sum(n * held[pair] for pair, n in each.items()))
            for i, (groups, each) in enumerate(zip(all_groups, links))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("slice", F.lit("x"))
    got = with_link_counts(align_tokens(docs, jobs.byte_tokenizer(), piece_model)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")
    assert sorted(map(tuple, got.collect())) == want
    assert with_link_counts(align_tokens(docs.limit(0), jobs.byte_tokenizer(), piece_model)).collect() == []


def _brute_negatives(rows, k):
    out = []
    for i, label, v in rows:
        if i % 10:
            continue
        scored = sorted((-int(np.dot(v, w)), j, other == label) for j, other, w in rows if j != i)
        for positive, j, _ in [s for s in scored if s[2]][:k]:
            fits = [s for s in scored if not s[2] and 80 * -positive <= 100 * -s[0] <= 100 * -positive][:k]
            out += [(i, j, rank, n, -positive, -score) for rank, (score, n, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [1, 30])
def test_hard_negatives_equal_brute_force(spark, spread):
    rng = np.random.default_rng(spread)
    centres = rng.normal(size=(9, 6)) * 20
    vectors = np.floor(centres[rng.integers(0, 9, 700)] + rng.normal(size=(700, 6)) * spread)
    vectors[5], vectors[10], vectors[20] = 0, 0, vectors[21]
    rows = [(i, int(i * 7 % 3), v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None, [1.0] * 6), (910, 1, None), (920, 1, [float("nan")] * 6), (930, 1, [1.0, None] * 3), (940, 1, []), (None, 1, [1.0] * 6)]
    df = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, label int, embedding array<double>").withColumn("rank", F.lit(1))
    got = mine_hard_negatives(df, F.col("vec_id") % 10 == 0, positives=4, negatives=4)
    assert sorted(tuple(r) for r in got.collect()) == _brute_negatives(rows, 4)
    assert mine_hard_negatives(df.limit(0), F.lit(True)).collect() == []


def test_few_vectors_are_candidates_where_directions_differ():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 8)) * 50
    vectors = np.repeat(centres, 100, 0) + rng.normal(size=(4000, 8))
    shard = Shard(np.arange(4000), np.zeros(4000, int), vectors)
    anchor = vectors[17]
    wanted = 0.99 * float(anchor @ anchor)
    found = np.concatenate([f for f, _ in shard.search(anchor, wanted)])
    reached = np.flatnonzero(shard.vectors @ anchor >= wanted)
    assert set(reached) <= set(found) and len(found) < 400


def test_stored_tokens_of_a_corpus(spark, sf01):
    tokenizer = Tokenizer.from_file(jobs.byte_tokenizer())
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("doc_id", "text").orderBy("doc_id").limit(50).collect()
    got = {r.doc_id: (r.n_tokens, r.ids_crc32) for r in jobs.stored_tokens(spark, sf01).collect()}
    for i, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert got[i] == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
