"""Sinks: report bundle manifest agrees with what was written; loads and backfills rewrite identically."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerloom.plans import finance as J


def test_report_bundle_round_trip(spark, sf01, scratch_dir):
    manifest = {r.path: r.rows for r in J.publish_recon_reports(spark, sf01, out_dir=scratch_dir).collect()}
    assert "core/recon_summary.csv" in manifest
    assert manifest["core/recon_summary.csv"] == J.reconcile_three_way(spark, sf01).count()
    for rel, rows in manifest.items():
        back = spark.read.option("header", True).csv(os.path.join(scratch_dir, rel))
        assert back.count() == rows
        assert "entity" not in back.columns and "remarks" not in back.columns
    written = {os.path.relpath(os.path.join(d, ""), scratch_dir).rstrip("/") for d, _, f in os.walk(scratch_dir)
               if d.endswith(".csv")}
    assert written == set(manifest)
    bank = J.load_bank_statements(spark, sf01)
    for st in ("missing", "zero", "noise", "unmapped"):
        n = bank.filter(F.col("status") == st).count()
        assert manifest.get(f"diagnostics/bank_{st}.csv", 0) == n


def test_loads_and_backfill_are_idempotent(spark, sf01, scratch_dir):
    J.publish_loads(spark, sf01, scratch_dir)
    first = spark.read.parquet(os.path.join(scratch_dir, "ledger", "clean")).collect()
    J.publish_loads(spark, sf01, scratch_dir)
    again = spark.read.parquet(os.path.join(scratch_dir, "ledger", "clean")).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert len(first) == J.load_ledger_exports(spark, sf01).filter("status = 'clean'").count()
    path = os.path.join(scratch_dir, "recon")
    J.backfill_all_periods(spark, sf01, path)
    one = spark.read.parquet(path).filter("year = 2024 AND month = 3").drop("year", "month")
    want = J.reconcile_three_way(spark, sf01).drop("year", "month")
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, want.select(*one.columns).collect()))
