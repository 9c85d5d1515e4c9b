"""The clean ledger table against loading everything from scratch, export by export."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import cleaning as C
from ledgerloom.plans import finance as J
from ledgerloom.sources.tables import read_table

CONTENT = ("bu", "txn_date", "entity", "remarks", "credit", "txn_type")


def _log(raw):
    """Changes of each export from the whole state before and after it."""
    versions = defaultdict(dict)
    for r in C.clean_ledger(raw.dropDuplicates(["line_id", "exported_at"])).collect():
        versions[r.exported_at][r.line_id] = r
    state, totals, log = {}, defaultdict(Decimal), []
    for at in sorted(versions):
        changes = defaultdict(lambda: [0, 0, 0, Decimal(0)])
        for line, new in versions[at].items():
            old = state.get(line)
            old, now = (r if r is not None and r.status == "clean" else None for r in (old, new))
            before, after = ((r.year, r.month) if r else None for r in (old, now))
            if before == after:
                if now and any(old[c] != now[c] for c in CONTENT):
                    changes[after][2] += 1
                    changes[after][3] += now.credit - old.credit
            else:
                if now:
                    changes[after][0] += 1
                    changes[after][3] += now.credit
                if old:
                    changes[before][1] += 1
                    changes[before][3] -= old.credit
        state.update(versions[at])
        for month, (added, removed, changed, delta) in changes.items():
            log.append((at, *month, added, removed, changed, totals[month], totals[month] + delta))
            totals[month] += delta
    return sorted(log)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_log_and_tables_equal_a_full_load(spark, request, which, scratch_dir):
    root = request.getfixturevalue(which)
    log = J.refresh_ledger_months(spark, root, scratch_dir).collect()
    raw = read_table(spark, root, "ledger_lines")
    assert sorted(map(tuple, log)) == _log(raw)
    tables, full = J.CleanTables(spark, scratch_dir), J.FinanceInputs(spark, root)
    one_row = lambda df: sorted(df.where("status = 'clean'").drop("exported_at", "drop_reason").collect())
    assert one_row(tables.ledger) == one_row(full.ledger)
    assert tables.take_in_exports(raw).collect() == []
    for report in (J.reconcile_three_way, J.recon_digest, J.top_variances):
        assert sorted(report(spark, tables, 2024, 3).collect()) == sorted(report(spark, root, 2024, 3).collect())
    stored = spark.read.parquet(os.path.join(scratch_dir, "reconciliation"))
    assert sorted(stored.select(J.reconcile_all_periods(spark, root).columns).collect()) == sorted(J.reconcile_all_periods(spark, root).collect())


def test_a_line_that_moves_is_in_one_month_and_reports_open_that_month_only(spark, sf01, scratch_dir):
    raw = read_table(spark, sf01, "ledger_lines").where("line_id IS NOT NULL").limit(1)
    version = lambda at, date, credit: raw.withColumns({
        "line_id": F.lit(1).cast("long"), "exported_at": F.lit(at).cast("timestamp_ntz"), "bu": F.lit("A"),
        "txn_date": F.lit(date), "credit": F.lit(credit)})
    tables = J.CleanTables(spark, scratch_dir)
    source = J.FinanceInputs(spark, sf01)
    tables.take_in_payments(source.bank, source.deposits)
    tables.take_in_exports(version("2024-04-02", "2024-03-05", "5.00"))
    moved = tables.take_in_exports(version("2024-05-02", "2024-04-05", "7.00")).select("month", "n_added", "n_removed", "old_total", "new_total")
    assert sorted(map(tuple, moved.collect())) == [(3, 0, 1, 5, 0), (4, 1, 0, 0, 7)]
    assert [(r.line_id, r.month) for r in tables.ledger.collect()] == [(1, 4)] and tables.store.month(2024, 3).count() == 0
    files = tables.store.month(2024, 4).inputFiles()
    assert files and all("period=202404" in f for f in files)
    gone = tables.take_in_exports(version("2024-06-02", "TBD", "7.00"))
    assert [tuple(r)[1:] for r in gone.collect()] == [(2024, 4, 0, 1, 0, 7, 0)] and tables.ledger.where("status = 'clean'").count() == 0
