"""Rule-matching jobs over the rule lines and the raw bank and ledger exports.

Each job takes ``(spark, root, ...)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import rules as M
from ledgerloom.sources.tables import read_table


def _inputs(spark: SparkSession, root: str):
    return (read_table(spark, root, "match_rules"), read_table(spark, root, "bank_lines"),
            read_table(spark, root, "ledger_lines"))


def rule_reconcile(spark: SparkSession, root: str, mode: str = "with_journals") -> DataFrame:
    """Bank and ledger totals per matching rule and their difference."""
    return M.rule_reconcile(*_inputs(spark, root), mode)


def merge_rule_accounts(spark: SparkSession, root: str, mode: str = "with_journals") -> DataFrame:
    """Rule results merged per unit and carrier."""
    return M.merge_rule_accounts(rule_reconcile(spark, root, mode))


def rule_run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Record counts of a rule-matching run."""
    return M.rule_run_counts(*_inputs(spark, root))


def write_rule_report(results: DataFrame, path: str) -> None:
    """Headed CSV of rule results ordered by bu, carrier, rule_id (one file)."""
    results.orderBy("bu", "carrier", "rule_id").coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def order_rule_report(results: DataFrame) -> DataFrame:
    return results.orderBy(F.col("bu"), F.col("carrier"), F.col("rule_id"))
