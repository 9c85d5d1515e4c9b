"""Prepare a corpus for training: filter, de-duplicate, decontaminate and pack documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of
the corpus tables, and works on all that the stage before it kept. All but the
last return the columns of ``documents``; the last returns packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import mark_benchmark_passages
from ledgerloom.llm.frames import stored
from ledgerloom.llm.jobs import byte_tokenizer, toxicity_lexicon
from ledgerloom.llm.line_runs import remove_repeated_lines
from ledgerloom.llm.near_duplicates import drop_near_duplicates
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.toxicity import score_toxicity
from ledgerloom.sources.tables import read_table


def _like(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs``; ``n_chars`` follows the text."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    lexicon = toxicity_lexicon(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, lexicon).where("toxicity < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the runs of lines that occur earlier."""
    return _like(remove_repeated_lines(docs), docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(docs).select(*docs.columns)


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of benchmark items."""
    return _like(mark_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"), cut=True), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of up to 1024 ids: one row for each piece of a document, with its place."""
    return pack_documents(docs, byte_tokenizer(), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_copies),
    ("benchmark decontamination", cut_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
