"""Line matching and what builds on it, against plain sequential versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import matching as M
from ledgerloom.plans import finance as J

TOKEN = "ORIG CO NAME"


def _sequential(ledger, bank, lag):
    """One bank line after another looks through all ledger lines; (side, id) to (status, bank line)."""
    fits = lambda b, group, date: (b.bu, b.remarks) == group and 0 <= (b.txn_date - date).days <= lag
    out, groups = {}, defaultdict(list)
    for r in sorted(ledger, key=lambda r: (r.txn_date, r.line_id)):
        groups[r.bu, r.remarks].append(r)
    left = []
    order = sorted(bank, key=lambda r: (r.txn_date, r.bank_line_id))
    for b in order:
        one = next((r for r in groups[b.bu, b.remarks] if ("ledger", r.line_id) not in out and r.credit == b.credit
                    and fits(b, (r.bu, r.remarks), r.txn_date)), None)
        if one:
            out["ledger", one.line_id] = out["bank", b.bank_line_id] = ("matched", b.bank_line_id)
        else:
            left.append(b)
    lumps = defaultdict(list)
    for r in ledger:
        if ("ledger", r.line_id) not in out:
            lumps[r.bu, r.remarks, r.txn_date].append(r)
    by_group = defaultdict(list)
    for key in sorted(lumps, key=lambda k: k[2]):
        by_group[key[:2]].append(key)
    for b in left:
        for key in by_group[b.bu, b.remarks]:
            lines = lumps[key]
            if len(lines) > 1 and sum(r.credit for r in lines) == b.credit and fits(b, key[:2], key[2]) and ("ledger", lines[0].line_id) not in out:
                out["bank", b.bank_line_id] = ("lump_sum", b.bank_line_id)
                out.update({("ledger", r.line_id): ("lump_sum", b.bank_line_id) for r in lines})
                break
    led_over = [r for r in ledger if ("ledger", r.line_id) not in out]
    bank_over = [b for b in bank if ("bank", b.bank_line_id) not in out]
    led_days, bank_days = defaultdict(set), defaultdict(set)
    for r in led_over:
        led_days[r.bu, r.remarks].add(r.txn_date)
    for b in bank_over:
        bank_days[b.bu, b.remarks].add(b.txn_date)
    for r in led_over:
        near = any(0 <= (d - r.txn_date).days <= lag for d in bank_days[r.bu, r.remarks])
        out["ledger", r.line_id] = ("partial" if near else "unmatched", None)
    for b in bank_over:
        near = any(0 <= (b.txn_date - d).days <= lag for d in led_days[b.bu, b.remarks])
        out["bank", b.bank_line_id] = ("partial" if near else "unmatched", None)
    return out


def _made_up(spark):
    """One busy cash group: many lines of few amounts on few days, so that ties, lumps and expiry all occur."""
    led = spark.range(900).select(
        F.col("id").alias("line_id"), F.lit("A").alias("bu"), F.lit(f"{TOKEN}: X").alias("remarks"),
        F.expr("date_add(DATE'2024-01-25', cast(hash(id) % 12 as int))").alias("txn_date"),
        F.expr("cast(abs(hash(id, 1)) % 4 + 1 as decimal(18,2))").alias("credit"),
        F.expr("if(id % 9 = 0, 'Journal', 'Invoice')").alias("txn_type"), F.lit("clean").alias("status"))
    bank = spark.range(700).select(
        F.col("id").alias("bank_line_id"), F.lit("A").alias("bu"), F.lit(f"{TOKEN}: X").alias("remarks"),
        F.expr("date_add(DATE'2024-01-26', cast(hash(id, 2) % 14 as int))").alias("txn_date"),
        F.expr("cast(if(id % 50 = 0, abs(hash(id)) % 30, abs(hash(id, 3)) % 5 + 1) as decimal(18,2))").alias("credit"),
        F.lit("clean").alias("status"))
    return led, bank


@pytest.mark.parametrize("which", ["busy", "sf01", "odd"])
def test_matching_equals_a_sequential_version(spark, request, which):
    if which == "busy":
        led, bank = _made_up(spark)
    else:
        fin = J.FinanceInputs(spark, request.getfixturevalue(which))
        led, bank = fin.ledger, fin.bank
    lines = M.match_lines(led, bank, lag_days=3).checkpoint()
    rows = lines.collect()
    scoped = lambda df: df.where((F.col("status") == "clean") & F.col("remarks").contains(TOKEN)).collect()
    want = _sequential(scoped(led), scoped(bank), 3)
    assert {(r.side, r.line_id): (r.status, r.bank_line_id) for r in rows} == want and len(rows) == len(want)
    assert {"matched", "lump_sum", "partial", "unmatched"} <= {r.status for r in rows} or which == "busy"

    causes = M.explain_variances(lines).collect()
    timing = Counter()
    for r in causes:
        assert r.variance == r.ledger_total - r.bank_total == r.timing + r.journals + r.ledger_only - r.bank_only
        timing[r.bu, r.remarks] += r.timing
    assert set(timing.values()) <= {Decimal(0)} and any(r.timing for r in causes)
    assert sum(r.ledger_total for r in causes) == sum(r.credit for r in rows if r.side == "ledger")


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_units_are_suggested_by_agreeing_deposits(spark, request, which):
    fin = J.FinanceInputs(spark, request.getfixturevalue(which))
    known = defaultdict(set)
    for r in fin.ledger.where("status = 'clean'").collect():
        known[r.remarks, r.credit, r.txn_date].add(r.bu)
    sizes, votes = Counter(), Counter()
    for b in fin.bank.where("status = 'unmapped'").collect():
        sizes[b.account_key] += 1
        days = [known[b.remarks, b.credit, b.txn_date - dt.timedelta(i)] for i in range(4)] if TOKEN in b.remarks else []
        votes.update((b.account_key, bu) for bu in set().union(*days))
    want = []
    for key, n in sizes.items():
        units = sorted(((-v, bu) for (k, bu), v in votes.items() if k == key)) or [(0, None)]
        want += [(key, rank, bu, n, -v) for rank, (v, bu) in enumerate(units, 1)]
    got = [tuple(r) for r in M.suggest_account_units(fin.ledger, fin.bank).collect()]
    assert sorted(got) == sorted(want) and got


def test_numbered_lines_are_shuffled_once(spark):
    led, bank = _made_up(spark)
    ids = lambda df, name: df.withColumnRenamed(name, "id")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = M.pair_in_order(ids(led, "line_id"), ids(bank, "bank_line_id"), 3)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert plan.count("ReusedExchange") == 2  # for the ledger and the bank


def test_lines_to_match_are_the_clean_lines_without_names(spark, sf01):
    fin = J.FinanceInputs(spark, sf01)
    for lean, full, key in zip(fin.lines_to_match(), (fin.ledger, fin.bank), ("line_id", "bank_line_id")):
        rows = lambda df: sorted(df.where("status = 'clean'").select(key, "bu", "txn_date", "remarks", "credit").collect())
        assert rows(lean) == rows(full)
        assert "account_name" not in lean.columns
