"""Review and code mining checked against plain-Python versions of the same rules, row by row."""

from __future__ import annotations

import os

import duckdb
from ledgerloom.plans import reviews as J


def _outputs(root):
    return duckdb.sql(
        f"SELECT output_id, run_id, iteration, seq, kind, text FROM read_parquet('{os.path.join(root, 'agent_outputs.parquet')}')"
    ).fetchall()


def test_verdicts_match_sql(spark, sf01, odd):
    from ledgerloom.plans import reviews_sql
    from tests.oracle import assert_same

    for root in (sf01, odd):
        assert_same(J.review_verdicts(spark, root), root, reviews_sql.REVIEW_VERDICTS_SQL)
