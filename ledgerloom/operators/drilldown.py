"""Drill-down from why-questions about a month's variances to the underlying transactions.

A question is resolved to a unit (the smallest reconciled unit code that is a
substring of it) and a cash group (the smallest reconciled remarks sharing a
word of over three characters with it, the originator token's own words
aside). Word matches are an equi-join on exploded words; only the unit test
is a substring test, against the distinct unit codes of the month, broadcast
in pieces of bounded size. Lines are then fetched by equi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ORIGINATOR_TOKEN
from ledgerloom.operators.util import broadcast_chunks, ordered_index, union_all

WORD = r"(?U)\p{Alnum}+"
TOKEN_WORDS = ("ORIG", "NAME")
UNIT_BROADCAST_ROWS = 100_000


def variance_questions(two_way: DataFrame) -> DataFrame:
    """'Why is <bu> off for <w>?' for every varying group, numbered by (entity, bu, remarks)."""
    w = F.regexp_extract("remarks", r"(?U)ORIG CO NAME:\P{Alnum}*(\p{Alnum}+)", 1)
    q = two_way.filter(F.col("variance") != 0).select(
        "entity", "bu", "remarks", F.format_string("Why is %s off for %s?", F.col("bu"), w).alias("question")
    )
    return ordered_index(q, ["entity", "bu", "remarks"], "question_id").select("question_id", "question")


def resolve_questions(questions: DataFrame, two_way: DataFrame) -> DataFrame:
    """(question_id, bu, remarks) resolved from each question; either may be null."""
    up = questions.select("question_id", F.upper("question").alias("q"))
    units = two_way.select("bu").distinct()
    cond = F.col("q").contains(F.upper("bu"))
    hits = union_all([up.join(piece, cond) for piece in broadcast_chunks(units, UNIT_BROADCAST_ROWS, "bu")])
    by_unit = hits.groupBy("question_id").agg(F.min("bu").alias("r_bu"))
    qwords = up.select("question_id", F.explode(F.array_distinct(F.regexp_extract_all("q", F.lit(WORD), 0))).alias("word"))
    rem = two_way.select("remarks").distinct()
    rwords = rem.select(
        "remarks", F.explode(F.array_distinct(F.regexp_extract_all(F.upper("remarks"), F.lit(WORD), 0))).alias("word")
    ).filter((F.length("word") > 3) & ~F.col("word").isin(list(TOKEN_WORDS)))
    # The smallest remarks of each word are enough, and a common word meets one row instead of all its remarks.
    first = rwords.groupBy("word").agg(F.min("remarks").alias("remarks"))
    by_rem = qwords.join(first, "word").groupBy("question_id").agg(F.min("remarks").alias("r_rem"))
    return (
        questions.select("question_id")
        .join(by_unit, "question_id", "left")
        .join(by_rem, "question_id", "left")
        .filter(F.col("r_bu").isNotNull() | F.col("r_rem").isNotNull())
    )


def drill_down(resolved: DataFrame, ledger_scoped: DataFrame, bank_scoped: DataFrame) -> DataFrame:
    """Ledger and bank lines matching each question's resolved unit and/or cash group."""
    led = ledger_scoped.select(F.lit("ledger").alias("side"), "line_id", "bu", "remarks", "txn_date", "credit")
    bank = bank_scoped.select(
        F.lit("bank").alias("side"), F.col("bank_line_id").alias("line_id"), "bu", "remarks", "txn_date", "credit"
    )
    lines = led.unionByName(bank)
    both = resolved.filter(F.col("r_bu").isNotNull() & F.col("r_rem").isNotNull())
    bu_only = resolved.filter(F.col("r_rem").isNull())
    rem_only = resolved.filter(F.col("r_bu").isNull())
    cols = ["question_id", "side", "line_id", "bu", "remarks", "txn_date", "credit"]
    a = both.join(lines, (F.col("r_bu") == F.col("bu")) & (F.col("r_rem") == F.col("remarks"))).select(*cols)
    b = bu_only.join(lines, F.col("r_bu") == F.col("bu")).select(*cols)
    c = rem_only.join(lines, F.col("r_rem") == F.col("remarks")).select(*cols)
    return a.unionByName(b).unionByName(c)


def token_rows(df: DataFrame, year: int, month: int, token: str = ORIGINATOR_TOKEN) -> DataFrame:
    return df.filter(
        (F.col("status") == "clean") & (F.col("year") == year) & (F.col("month") == month) & F.col("remarks").contains(token)
    )
