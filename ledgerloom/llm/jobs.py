"""Jobs over a folder of corpus tables: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.llm.alignment import align_tokens, with_link_counts
from ledgerloom.llm.conversations import format_conversations, read_spans, read_turns
from ledgerloom.llm.decontamination import mark_benchmark_passages
from ledgerloom.llm.hard_negatives import mine_hard_negatives
from ledgerloom.llm.language_model import score_texts
from ledgerloom.llm.line_runs import remove_repeated_lines
from ledgerloom.llm.main_text import extract_main_text
from ledgerloom.llm.near_duplicates import duplicate_classes
from ledgerloom.llm.neighbours import nearest
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.repeated_passages import remove_repeated_passages
from ledgerloom.llm.token_files import read_tokens, write_tokens
from ledgerloom.llm.toxicity import Lexicon, labelled_sample, learn_lexicon, score_toxicity
from ledgerloom.sources.checkpoints import new_job_dirs
from ledgerloom.sources.tables import read_table


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that no earlier passage of 20 words covers, as counts and a digest."""
    kept = remove_repeated_passages(read_table(spark, root, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in 10-word phrases of benchmark items, and which items those are."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    marked = mark_benchmark_passages(docs, read_table(spark, root, "benchmark"), window=10)
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def byte_tokenizer() -> str:
    """File of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents with their place in training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, root, "documents"), byte_tokenizer(), capacity=1024, end_id=2)


def repeated_line_runs(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the runs of lines (100 characters and more) that occur earlier."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs, min_chars=100)


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of near duplicates (similarity of 0.8 and more) that each document belongs to."""
    return duplicate_classes(read_table(spark, root, "documents"), similarity=0.8).drop("row")


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a document is in the fold that no model learns from; documents without an id are not."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def toxicity_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Lexicon of the labelled documents, one fold of five left out."""
    return learn_lexicon(labelled_sample(docs, labels.where(~held_out("doc_id", 5, 0))))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; the lexicon learns from four of five folds of the labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_lexicon(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_terms")


#: A conversation whose texts hold pieces of common chat templates, appended to show that they are read back unchanged.
TEMPLATE_TEXT = r"\### Assistant: </turn> ok"


def turn_trees(conversations: DataFrame) -> DataFrame:
    """Conversations as reply trees: each turn answers the one before. Turns of equal number follow role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("tree"), F.row_number().over(order).alias("node"),
        "role", "text").withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1)).withColumn("score", F.lit(0.0))


def formatted_conversations(spark: SparkSession, root: str) -> DataFrame:
    """All conversations in the chat template, with counts and digests of what reads back from it."""
    rows = read_table(spark, root, "conversations").select("conv_id", "turn", "role", "text")
    extra = spark.range(2).selectExpr("-7L", "id", "if(id = 0, 'user', 'assistant')").withColumn("text", F.lit(TEMPLATE_TEXT))
    done = format_conversations(turn_trees(rows.union(extra)))
    turns, learned = read_turns(F.col("conversation")), F.array_join(read_spans(F.col("conversation"), F.col("loss_spans")), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.withColumn("turns", turns).withColumn("learned", learned).select(
        F.expr("try_cast(tree AS bigint)").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), F.length("conversation").cast("long").alias("formatted_chars"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one, by inner product."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, output="main_text").select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model of six of seven folds of them."""
    scored = score_texts(read_table(spark, root, "documents"), learn=~held_out("doc_id", 7, 2))
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "open_score")


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from compressed token files."""
    path = new_job_dirs(spark, "tokens")[1]
    write_tokens(read_table(spark, root, "documents"), path, byte_tokenizer(), end_id=2)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers go together in every document, as counts and a digest."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, root, "documents"), byte_tokenizer(), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Negatives of every 100th vector with 80 to 100 percent of a positive's score, on components in 256ths.

    Every seventh vector is given the next label, which makes some near vectors differ in label.
    """
    vectors = read_table(spark, root, "embeddings").select(
        "vec_id", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.expr("CASE WHEN forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) "
               "THEN transform(embedding, x -> floor(256 * double(x))) END").alias("embedding"))
    found = mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0, positives=5, negatives=5, low=80, high=100)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", F.col("positive_score").cast("long").alias("positive_score"),
                        F.col("negative_score").cast("long").alias("negative_score"))
