"""Retrieval jobs over the PDF page table and the question files.

Each job takes ``(spark, root, ...)`` and returns a lazy DataFrame.
``RetrievalIndex`` keeps the index of a document table in a folder, where later
runs and streams search it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import retrieval as R
from ledgerloom.operators import statements as S
from ledgerloom.operators import vectors as V
from ledgerloom.operators.util import bounded_broadcast
from ledgerloom.plans.retrieval_index import RetrievalIndex
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.checkpoints import new_job_dirs, stored


def chunk_documents(spark: SparkSession, root: str, chunk_size: int = 700) -> DataFrame:
    """Fixed-size chunks of every document's page text."""
    return R.chunk_documents(read_table(spark, root, "pdf_pages"), chunk_size)


#: Terms of questions up to this many are sent to every task.
ASKED_TERMS = 200_000


class KeywordRun:
    """Chunks, questions and the best 2k chunks of each question by keywords, of one folder.

    Chunks and term frequencies are stored, since several steps read them. Only
    postings of asked terms are made; statistics still cover every term.
    """

    def __init__(self, spark: SparkSession, root: str, k: int = 25):
        self.chunks = stored(chunk_documents(spark, root))
        self.questions = stored(S.scan_questions(read_table(spark, root, "inbox_lines")))
        self.keywords = R.query_keywords(self.questions)
        frequencies = stored(R.term_frequencies(self.chunks))
        asked = frequencies.join(self.keywords.select(F.explode("keywords").alias("term")).distinct(), "term", "left_semi")
        postings = R.term_postings(self.chunks, bounded_broadcast(asked, ASKED_TERMS))
        statistics = R.corpus_statistics(frequencies, self.chunks)
        self.bm25 = R.bm25_top_k(self.keywords, postings, self.chunks, k, statistics=statistics)


def build_retrieval_index(spark: SparkSession, root: str, index_dir: str | None = None, rebuild: bool = False) -> DataFrame:
    """Store the retrieval index of all documents under ``index_dir``, or reuse it, and return its term postings.

    Without ``index_dir`` the index goes to a new folder under the session's shared checkpoint folder.
    """
    index = RetrievalIndex(spark, index_dir or new_job_dirs(spark, "retrieval-index")[1])
    index.build(read_table(spark, root, "pdf_pages"), rebuild)
    return index.postings.drop("bucket")


def query_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Keyword list of every question."""
    return R.query_keywords(S.scan_questions(read_table(spark, root, "inbox_lines")))


def bm25_top_k(spark: SparkSession, root: str, k: int = 25) -> DataFrame:
    """Best 2k chunks per question by BM25."""
    return KeywordRun(spark, root, k).bm25


def embed_chunks(spark: SparkSession, root: str) -> DataFrame:
    """A vector for every chunk and question from the (stand-in) sentence encoder."""
    questions = S.scan_questions(read_table(spark, root, "inbox_lines"))
    return R.embed_chunks(chunk_documents(spark, root), questions)


def knn_exact(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Exact k nearest neighbours of every vector."""
    return V.knn_exact(read_table(spark, root, "embeddings"), k)


def train_ivf_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Inverted-file lists trained over all vectors."""
    return V.train_ivf_centroids(read_table(spark, root, "embeddings"))


def knn_ivf(spark: SparkSession, root: str, k: int = 10, nprobe: int = 1) -> DataFrame:
    """Approximate k nearest neighbours from the nprobe nearest lists."""
    return V.knn_ivf(read_table(spark, root, "embeddings"), k, nprobe)


class RetrievalRun(KeywordRun):
    """A keyword run with the 2k chunks nearest to each question by vectors, shared by the hybrid steps."""

    def __init__(self, spark: SparkSession, root: str, k: int = 25):
        super().__init__(spark, root, k)
        self.vectors = stored(R.embed_chunks(self.chunks, self.questions))
        self.vec_hits = R.vector_top_k(self.vectors, k)


def hybrid_candidates(spark: SparkSession, root: str, k: int = 25, cap: int = 30) -> DataFrame:
    """Keyword and vector hits merged, de-duplicated and cut per question."""
    run = RetrievalRun(spark, root, k)
    return R.hybrid_candidates(run.bm25, run.vec_hits, run.chunks, cap)


def rerank_candidates(spark: SparkSession, root: str, k: int = 25, cap: int = 30, top_n: int = 6) -> DataFrame:
    """Hybrid candidates scored by the (stand-in) cross-encoder, best six per question."""
    run = RetrievalRun(spark, root, k)
    return R.rerank_candidates(R.merge_hits(run.bm25, run.vec_hits, run.chunks, cap), run.questions, top_n, chunks=run.chunks)


def hybrid_retrieve(spark: SparkSession, root: str, k: int = 25, cap: int = 30, top_n: int = 6) -> DataFrame:
    """Keyword plus vector search, merged, de-duplicated and reranked: the best chunks per question."""
    return rerank_candidates(spark, root, k, cap, top_n)


def assemble_context(spark: SparkSession, root: str, top_n: int = 6) -> DataFrame:
    """Answer context per question from its top-ranked chunks, with a preview."""
    run = KeywordRun(spark, root)
    return R.assemble_context(run.bm25, run.chunks, top_n)


def question_latency_report(spark: SparkSession, root: str) -> DataFrame:
    """Seconds to answer each question of every retrieval run, beside the run's mean."""
    return R.question_latency_report(read_table(spark, root, "question_results").distinct())


def question_run_changes(spark: SparkSession, root: str) -> DataFrame:
    """Questions that became slower or faster, or lost or gained an answer, since they were last asked."""
    return R.question_run_changes(read_table(spark, root, "question_results"))


def hybrid_search_recall(spark: SparkSession, root: str, k: int = 25, cap: int = 30, index_dir: str | None = None) -> DataFrame:
    """What hybrid retrieval finds of its exact results when it searches 1, 2, 4, ... and all lists of chunk vectors."""
    index = RetrievalIndex(spark, index_dir or new_job_dirs(spark, "retrieval-index")[1])
    index.build(read_table(spark, root, "pdf_pages"))
    return index.search_recall(S.scan_questions(read_table(spark, root, "inbox_lines")), k, cap)
