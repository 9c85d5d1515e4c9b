"""Delete runs of lines that occur earlier in the corpus.

A line goes if it lies in a run of consecutive lines of one document that holds
at least ``min_chars`` characters and also starts earlier: in a document with a
smaller id, or further up. So license headers and shared paragraphs keep their
first copy, while short lines that recur by chance stay.

Runs are compared by prefix doubling over line classes, the way a suffix array
is built: lines with equal text share a class, and the classes of two adjacent
runs of 2^k lines name the run of 2^(k+1) lines. All positions with one class
are an interval of suffixes with that common prefix. A run of any other length
is named by the two overlapping runs of the next smaller power of two. It is
enough to compare the shortest runs from each line and up to each line that
reach ``min_chars``, because every longer run is a union of those.

Everything is DataFrame operations. Lines that occur once end a run and drop
out first; frequent lines are aggregated before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.llm.frames import free_name, stored


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines with a text that occurs more than once: ``doc``, ``id``, ``line`` (from 0), ``chars``, ``class``.

    ``docs`` has ``doc`` (unique), ``id`` and ``text``.
    """
    lines = docs.select("doc", "id", F.posexplode(F.split("text", "\n")).alias("line", "text")).select(
        "doc", "id", "line", (F.length("text") + 1).alias("chars"),
        F.xxhash64("text").alias("class"), F.hash("text").alias("check"))
    often = lines.groupBy("class", "check").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return lines.join(often, ["class", "check"]).drop("check")


def classed_runs(lines: DataFrame, min_chars: int) -> DataFrame:
    """Add, to each repeated line, its place in a run of them and the classes of the runs that begin there.

    ``classes[k]`` names the 2^k lines from this one on (null past the run's
    end). ``last`` ends the shortest run of ``min_chars`` from here, ``first``
    begins the shortest one up to here; both are null where there is none.
    """
    run = F.col("line") - F.row_number().over(Window.partitionBy("doc").orderBy("line"))
    in_run = Window.partitionBy("doc", "run")
    upto = in_run.orderBy("line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = lines.withColumn("run", run).withColumn("to", F.sum("chars").over(upto))
    out = out.withColumn("from", F.col("to") - F.col("chars")).withColumn("class0", F.col("class"))
    levels = min_chars.bit_length()  # a line has a character at least, so no shortest run has more lines
    for k in range(1, levels):
        half = F.col(f"class{k - 1}")
        other = F.lead(half, 2 ** (k - 1)).over(in_run.orderBy("line"))
        out = out.withColumn(f"class{k}", F.when(other.isNotNull(), F.xxhash64(half, other)))
    ahead = in_run.orderBy("from").rangeBetween(0, min_chars - 1)
    behind = in_run.orderBy("to").rangeBetween(1 - min_chars, 0)
    return out.select(
        "doc", "id", "line", F.array(*(f"class{k}" for k in range(levels))).alias("classes"),
        F.when(F.max("to").over(ahead) - F.col("from") >= min_chars, F.max("line").over(ahead)).alias("last"),
        F.when(F.col("to") - F.min("from").over(behind) >= min_chars, F.min("line").over(behind)).alias("first"))


def later_copies(classed: DataFrame) -> DataFrame:
    """(doc, line, size) of the shortest runs that also start earlier."""
    runs = (classed.where("last IS NOT NULL").selectExpr("doc", "id", "line", "last - line + 1 AS size")
            .union(classed.where("first IS NOT NULL").selectExpr("doc", "id", "first AS line", "line - first + 1 AS size"))
            .distinct().withColumn("level", F.floor(F.log2("size")).cast("int")))
    half = lambda name, at: classed.select("doc", F.col("line").alias(at), F.col("classes").alias(name))
    named = (runs.withColumn("tail_line", F.expr("line + size - shiftleft(1, level)").cast("int"))
             .join(half("head", "line"), ["doc", "line"]).join(half("tail", "tail_line"), ["doc", "tail_line"])
             .select("doc", "line", "size", F.struct("id", "doc", "line").alias("place"),
                     F.expr("head[level]").alias("head"), F.expr("tail[level]").alias("tail")))
    same = ["size", "head", "tail"]
    firsts = named.groupBy(*same).agg(F.min("place").alias("earliest"), F.count("*").alias("n")).where("n > 1")
    return named.join(firsts, same).where("place > earliest").select("doc", "line", "size")


def remove_repeated_lines(docs: DataFrame, min_chars: int = 100, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``docs`` without later copies of runs of lines; ``removed_lines`` lists (first, last) of each run removed.

    A null text stays null and a text all of whose lines go becomes empty.
    ``removed_lines`` is empty where nothing went. Rows that repeat an id are
    documents of their own. A column named like a new one is replaced.
    """
    doc, gone = free_name(docs, "doc"), free_name(docs, "gone")
    numbered = docs.drop("removed_lines").withColumn(doc, F.monotonically_increasing_id())
    lines = repeated_lines(numbered.select(F.col(doc).alias("doc"), F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    classed = stored(classed_runs(lines, min_chars))
    removed = later_copies(classed).select("doc", F.explode(F.expr("sequence(line, line + size - 1)")).alias("line")).distinct()
    run = F.col("line") - F.row_number().over(Window.partitionBy("doc").orderBy("line"))
    runs = (removed.withColumn("run", run).groupBy("doc", "run").agg(F.min("line").alias("first"), F.max("line").alias("last"))
            .groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias(gone))
            .withColumnRenamed("doc", doc))
    stays = lambda _, i: ~F.exists(gone, lambda r: (r["first"] <= i) & (i <= r["last"]))
    kept = F.array_join(F.filter(F.split(F.col(text_col), "\n"), stays), "\n")
    none = F.array().cast("array<struct<first:int,last:int>>")
    return (numbered.join(runs, doc, "left")
            .withColumn(text_col, F.when(F.col(gone).isNull(), F.col(text_col)).otherwise(kept))
            .withColumn("removed_lines", F.coalesce(gone, none)).drop(doc, gone))
