"""Finance jobs against independent DuckDB statements of what they return."""

from __future__ import annotations

import pytest

from ledgerloom.plans import finance as J
from ledgerloom.plans import finance_sql as Q
from tests.oracle import assert_same

CASES = [
    (J.load_ledger_exports, Q.LOAD_LEDGER_EXPORTS_SQL),
    (J.unit_mapping, Q.UNIT_MAPPING_SQL),
    (J.load_bank_statements, Q.LOAD_BANK_STATEMENTS_SQL),
    (J.load_deposits, Q.LOAD_DEPOSITS_SQL),
    (J.ingest_health, Q.INGEST_HEALTH_SQL),
    (J.mapping_coverage, Q.MAPPING_COVERAGE_SQL),
    (J.ledger_corrections, Q.LEDGER_CORRECTIONS_SQL),
    (J.reconcile_ledger_bank, Q.RECONCILE_LEDGER_BANK_SQL),
    (J.reconcile_three_way, Q.RECONCILE_THREE_WAY_SQL),
    (J.filter_recon_view, Q.MISMATCHED_RECON_VIEW_SQL),
    (J.query_recon_results, Q.GROUPS_OVER_THRESHOLD_SQL),
    (J.one_sided_groups, Q.ONE_SIDED_GROUPS_SQL),
    (J.top_variances, Q.TOP_VARIANCES_SQL),
    (J.recon_totals, Q.RECON_TOTALS_SQL),
    (J.recon_match_rates, Q.RECON_MATCH_RATES_SQL),
    (J.recon_digest, Q.RECON_DIGEST_SQL),
    (J.reconcile_all_periods, Q.RECONCILE_ALL_PERIODS_SQL),
    (J.drill_down_transactions, Q.DRILL_DOWN_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
