"""Ledger analytics, carrier-group and statement jobs against DuckDB statements of their results."""

from __future__ import annotations

import pytest

from ledgerloom.plans import ledger as J
from ledgerloom.plans import ledger_sql as Q
from tests.oracle import assert_same

CASES = [
    (J.trend_window, Q.TREND_WINDOW_SQL),
    (J.monthly_pivot, Q.MONTHLY_PIVOT_SQL),
    (J.classify_trend, Q.CLASSIFY_TREND_SQL),
    (J.top_trends, Q.TOP_TRENDS_SQL),
    (J.flag_round_amounts, Q.FLAG_ROUND_AMOUNTS_SQL),
    (J.unit_materiality, Q.UNIT_MATERIALITY_SQL),
    (J.band_materiality, Q.BAND_MATERIALITY_SQL),
    (J.distinct_dimensions, Q.DISTINCT_DIMENSIONS_SQL),
    (J.validate_carrier_groups, Q.VALIDATE_CARRIER_GROUPS_SQL),
    (J.resolve_carrier_groups, Q.RESOLVE_CARRIER_GROUPS_SQL),
    (J.reconcile_carrier_group, Q.RECONCILE_CARRIER_GROUP_SQL),
    (J.skipped_entities, Q.SKIPPED_ENTITIES_SQL),
    (J.index_statement_sections, Q.INDEX_STATEMENT_SECTIONS_SQL),
    (J.split_statements, Q.SPLIT_STATEMENTS_SQL),
    (J.scan_questions, Q.SCAN_QUESTIONS_SQL),
    (J.tag_questions, Q.TAG_QUESTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
