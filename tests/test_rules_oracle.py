"""Rule-matching jobs against DuckDB statements of their results."""

from __future__ import annotations

import pytest

from ledgerloom.plans import rules as J
from ledgerloom.plans import rules_sql as Q
from tests.oracle import assert_same

CASES = [
    (J.rule_reconcile, Q.RULE_RECONCILE_SQL),
    (J.merge_rule_accounts, Q.MERGE_RULE_ACCOUNTS_SQL),
    (J.rule_run_counts, Q.RULE_RUN_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_cash_only_mode(spark, sf01):
    rows = J.rule_reconcile(spark, sf01, "cash_only").collect()
    assert rows and all(r.journal_total == 0 and r.ledger_total == r.cash_total for r in rows)


def test_rule_pieces_change_nothing(spark, sf01, monkeypatch):
    from ledgerloom.operators import rules as M

    whole = sorted(tuple(r) for r in J.rule_reconcile(spark, sf01).collect())
    monkeypatch.setattr(M, "RULE_BROADCAST_ROWS", 7)
    assert sorted(tuple(r) for r in J.rule_reconcile(spark, sf01).collect()) == whole
