"""Review and code-output mining jobs over the agent output table.

Each job takes ``(spark, root)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import reviews as X
from ledgerloom.sources.tables import read_table


def _outputs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "agent_outputs")


def review_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """PASS or FAIL of every code review."""
    return X.review_verdicts(_outputs(spark, root))


def review_loop_outcomes(spark: SparkSession, root: str, max_iterations: int = 5) -> DataFrame:
    """Whether each run's review loop ended by a pass, at the limit, or not at all."""
    return X.review_loop_outcomes(_outputs(spark, root), max_iterations)


def extract_issue_lines(spark: SparkSession, root: str) -> DataFrame:
    """Genuine issue sentences of every review."""
    return X.extract_issue_lines(_outputs(spark, root))


def build_tickets(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated, numbered tickets per run."""
    return X.build_tickets(X.extract_issue_lines(_outputs(spark, root)))


def ticket_severity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ticket totals by severity and risk level per run."""
    return X.ticket_severity_counts(build_tickets(spark, root))


def extract_code_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Named code blocks of every code-generation output."""
    return X.extract_code_blocks(_outputs(spark, root))


def classify_code(spark: SparkSession, root: str) -> DataFrame:
    """Validity and file extension of every candidate code block."""
    return X.classify_code(_outputs(spark, root))


def version_code_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """Versioned file names and headers of every extracted code file."""
    return X.version_code_artifacts(X.extract_code_blocks(_outputs(spark, root)))
