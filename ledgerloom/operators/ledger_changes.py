"""What each export of the ledger changed, month by month.

All exports that arrive together are compared in one plan: every version of a
line is set beside the version before it, whatever export that came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.functions.columns import to_total

#: Columns that make a line another one when they change.
CONTENT = ("bu", "txn_date", "entity", "remarks", "credit", "txn_type")


def versions_by_line(stored: DataFrame, exported: DataFrame) -> DataFrame:
    """New versions of lines, each with ``before``, the version it replaces.

    ``stored`` holds the present version of lines, ``exported`` cleaned versions
    with the same columns. Versions that are no later than the stored one are
    left out. ``period`` is the month's number, 0 for rejected lines;
    ``is_last`` marks the version that stays; ``moved`` tells whether it
    differs from the stored one, whose month is ``stored_period``.
    """
    period = F.when(F.col("status") == "clean", F.col("year") * 100 + F.col("month")).otherwise(0).cast("int")
    both = stored.withColumn("is_stored", F.lit(True)).unionByName(exported.withColumn("is_stored", F.lit(False)))
    # Dealt out by line, rows stay in place for the copies as well as for the order of versions.
    both = both.repartition("line_id").dropDuplicates(["line_id", "exported_at", "is_stored"]).withColumn("period", period)
    line = Window.partitionBy("line_id")
    of_stored = lambda value: F.max(F.when(F.col("is_stored"), value)).over(line)
    fresh = both.withColumn("stored_at", of_stored(F.col("exported_at"))).where(
        F.col("is_stored") | F.col("stored_at").isNull() | (F.col("exported_at") > F.col("stored_at")))
    state = F.struct("period", *CONTENT)
    in_order = line.orderBy("exported_at")
    rows = fresh.withColumn("before", F.lag(state).over(in_order)).withColumn(
        "is_last", F.lead("exported_at").over(in_order).isNull()).withColumn("stored_state", of_stored(state))
    return rows.where("NOT is_stored").withColumn("stored_period", F.col("stored_state.period")).withColumn(
        "moved", ~state.eqNullSafe(F.col("stored_state"))).drop("is_stored", "stored_at", "stored_state")


def month_changes(versions: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per export and month that it changed: lines added, removed and changed, and the month's total before and after.

    ``totals`` holds the total (``base``) of each ``period`` before the first of these exports.
    """
    before, clean, was_clean = F.col("before"), F.col("period") > 0, F.coalesce(F.col("before.period") > 0, F.lit(False))
    stays = clean & was_clean & (F.col("period") == before["period"])
    differs = F.lit(False)
    for name in CONTENT:
        differs = differs | ~F.col(name).eqNullSafe(before[name])
    event = lambda period, added, removed, changed, delta: F.struct(
        period.alias("period"), F.lit(added).alias("added"), F.lit(removed).alias("removed"), F.lit(changed).alias("changed"),
        to_total(delta).alias("delta"))
    events = F.array(
        F.when(clean & ~stays, event(F.col("period"), 1, 0, 0, F.col("credit"))),
        F.when(was_clean & ~stays, event(before["period"], 0, 1, 0, -before["credit"])),
        F.when(stays & differs, event(F.col("period"), 0, 0, 1, F.col("credit") - before["credit"])))
    sums = versions.select("exported_at", F.explode(F.array_compact(events)).alias("e")).groupBy("exported_at", "e.period").agg(
        F.sum("e.added").alias("n_added"), F.sum("e.removed").alias("n_removed"), F.sum("e.changed").alias("n_changed"),
        F.sum("e.delta").alias("delta"))
    # A window holds one row for each export that touched the month.
    upto = F.sum("delta").over(Window.partitionBy("period").orderBy("exported_at"))
    new = to_total(F.coalesce("base", F.lit(0)) + upto)
    return sums.join(totals, "period", "left").withColumn("new_total", new).select(
        "exported_at", F.floor(F.col("period") / 100).cast("int").alias("year"), (F.col("period") % 100).alias("month"),
        "n_added", "n_removed", "n_changed", to_total(F.col("new_total") - F.col("delta")).alias("old_total"), "new_total")
