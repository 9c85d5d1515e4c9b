"""Ledger analytics: trend window, monthly pivot, trend classes, round amounts and unit materiality.

All of them start from the cleaned, tagged ledger (``load_ledger``) and reduce it
with partial aggregates before any window, so the windows only ever see one row
per (entity, unit) or per (unit, entity), never raw ledger lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.functions.columns import ORIGINATOR_TOKEN, money_total, to_total

MONTH_COLUMNS = [f"m{m:02d}" for m in range(1, 13)]


def percent(part: Column, whole: Column, places: int) -> Column:
    """100 * part / whole of two amounts in cents, rounded once, half to even, to ``places``."""
    cents = lambda c: (F.abs(c) * 100).cast("decimal(24,0)")
    top, bottom = cents(part) * F.lit(10 ** (places + 2)).cast("decimal(6,0)"), cents(whole)
    rest = top % bottom
    down = ((top - rest) / bottom).cast("decimal(30,0)")
    up = (rest * 2 > bottom) | ((rest * 2 == bottom) & (down % 2 == 1))
    size = (down + F.when(up, 1).otherwise(0)).cast("double") / 10 ** places
    return F.when((part < 0) != (whole < 0), -size).otherwise(size)


def _clean(ledger: DataFrame) -> DataFrame:
    return ledger.filter((F.col("status") == "clean") & F.col("year").isNotNull())


def monthly_credit(ledger: DataFrame) -> DataFrame:
    """Credit per (year, month, entity, bu) over clean dated lines: the one ledger pass the trend reports need."""
    return _clean(ledger).groupBy("year", "month", "entity", "bu").agg(money_total("credit").alias("total"))


def trend_window(monthly: DataFrame) -> DataFrame:
    """The latest year, its partial (last) month and its complete months; one row, or none without data.

    Takes ``monthly_credit`` output (every clean dated line falls in one of its
    groups, so its months are the ledger's months). The latest year is picked
    with ``max`` over a struct, so nothing is collected.
    """
    per_year = (
        monthly.select("year", "month")
        .distinct()
        .groupBy("year")
        .agg(F.sort_array(F.collect_list("month")).alias("months"))
    )
    latest = per_year.agg(F.max(F.struct("year", "months")).alias("w")).filter(F.col("w").isNotNull())
    months = F.col("w.months")
    partial = F.element_at(months, -1)
    complete = F.slice(months, 1, F.size(months) - 1)
    return latest.select(
        F.col("w.year").alias("year"),
        partial.alias("partial_month"),
        complete.alias("complete_months"),
        (F.size(months) - 1).alias("num_complete"),
        (F.size(months) - 1 >= 3).alias("sufficient"),
    )


def monthly_totals(monthly: DataFrame, window: DataFrame, entity: str | None = None, bu: str | None = None) -> DataFrame:
    """Credit per (year, entity, bu, month) of the trend year, limited to the given entity and unit."""
    df = monthly
    if entity is not None:
        df = df.filter(F.col("entity") == entity)
    if bu is not None:
        df = df.filter(F.col("bu") == bu)
    return df.join(F.broadcast(window.select("year")), "year", "left_semi")


def monthly_pivot(monthly: DataFrame, window: DataFrame, entity: str | None = None, bu: str | None = None) -> DataFrame:
    """Twelve fixed month columns m01..m12 per (entity, bu); months without lines are null."""
    totals = monthly_totals(monthly, window, entity, bu)
    wide = totals.groupBy("entity", "bu").pivot("month", list(range(1, 13))).agg(F.first("total"))
    return wide.select(
        "entity", "bu", *[to_total(F.col(str(m))).alias(MONTH_COLUMNS[m - 1]) for m in range(1, 13)]
    )


def classify_trend(monthly: DataFrame, window: DataFrame, entity: str | None = None, bu: str | None = None) -> DataFrame:
    """FLAT, DECREASING, INCREASING, MIXED or N/A per (entity, bu) over the complete months of the trend year.

    Missing months are skipped, not zero; zero deltas never break a trend; change
    is last minus first and change_pct is rounded half to even to one place (0
    when the first value is 0). An insufficient window gives no rows.
    """
    ok = window.filter(F.col("sufficient")).select("year", "complete_months")
    totals = monthly_totals(monthly, ok, entity, bu)
    in_series = F.array_contains(F.col("complete_months"), F.col("month"))
    series = (
        totals.join(F.broadcast(ok), "year")
        .groupBy("entity", "bu")
        .agg(F.sort_array(F.collect_list(F.when(in_series, F.struct("month", "total")))).alias("s"))
    )
    vals = F.transform("s", lambda x: x["total"])
    n = F.size(vals)
    deltas = F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))), lambda i: vals[i] - vals[i - 1])
    any_up = F.exists(deltas, lambda d: d > 0)
    any_down = F.exists(deltas, lambda d: d < 0)
    first = vals[0]
    last = F.element_at(vals, -1)
    enough = n >= 3
    trend = (
        F.when(~enough, "N/A")
        .when(any_up & any_down, "MIXED")
        .when(any_down, "DECREASING")
        .when(any_up, "INCREASING")
        .otherwise("FLAT")
    )
    change = to_total(last - first)
    pct = F.when(first == 0, F.lit(0.0)).otherwise(percent(last - first, first, 1))
    return series.select(
        "entity",
        "bu",
        trend.alias("trend"),
        n.cast("int").alias("n_complete"),
        F.when(enough, change).alias("change"),
        F.when(enough, pct).alias("change_pct"),
    )


def top_trends(classified: DataFrame, n: int = 10) -> DataFrame:
    """The n steepest DECREASING (change ascending) and INCREASING (change descending) rows."""
    rows = classified.filter(F.col("trend").isin("DECREASING", "INCREASING"))
    key = F.when(F.col("trend") == "DECREASING", F.col("change")).otherwise(-F.col("change"))
    w = Window.partitionBy("trend").orderBy(key, "entity", "bu")
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select(F.col("trend").alias("direction"), "rank", "entity", "bu", "change", "change_pct")
    )


def flag_round_amounts(
    ledger: DataFrame,
    year: int,
    month: int,
    divisor: int | str = 500,
    min_amount: int | str = 500,
    exceptions: DataFrame | None = None,
) -> DataFrame:
    """Clean ledger lines of one month whose credit is at least ``min_amount`` and an exact multiple of ``divisor``.

    ``exceptions`` holds (bu, entity, remarks) triples, already trimmed and
    upper-cased, that are never flagged. The test is done in cents on decimals.
    """
    div = F.lit(str(divisor)).cast("decimal(18,2)")
    lo = F.lit(str(min_amount)).cast("decimal(18,2)")
    rows = ledger.filter((F.col("status") == "clean") & (F.col("year") == year) & (F.col("month") == month))
    if exceptions is not None:
        rows = rows.join(F.broadcast(exceptions.select("bu", "entity", "remarks")), ["bu", "entity", "remarks"], "left_anti")
    cents = (F.col("credit") * 100).cast("decimal(20,0)")
    div_cents = (div * 100).cast("decimal(20,0)")
    keep = (div > 0) & (F.col("credit") >= lo) & (F.pmod(cents, F.when(div > 0, div_cents)) == 0)
    return rows.filter(keep).select("line_id", "bu", "txn_date", "entity", "remarks", "credit")


def unit_materiality(ledger: DataFrame, year: int, month: int, token: str = ORIGINATOR_TOKEN) -> DataFrame:
    """Each entity's share of its unit's ledger total on originator rows of one month.

    The window over a unit runs on one row per (unit, entity), after the partial aggregate.
    """
    rows = ledger.filter(
        (F.col("status") == "clean") & (F.col("year") == year) & (F.col("month") == month)
        & F.col("remarks").contains(token)
    )
    per = rows.groupBy("bu", "entity").agg(money_total("credit").alias("entity_total"))
    bu_total = to_total(F.sum("entity_total").over(Window.partitionBy("bu")))
    per = per.withColumn("bu_total", bu_total)
    pct = F.when(
        F.col("bu_total") != 0, percent(F.col("entity_total"), F.col("bu_total"), 2)
    )
    return per.select("bu", "entity", "entity_total", "bu_total", pct.alias("materiality_pct"))


def band_materiality(materiality: DataFrame, bu: str | None = None) -> DataFrame:
    """dominant (>= 50), notable (>= 10) or low; a null share is low."""
    df = materiality if bu is None else materiality.filter(F.col("bu") == bu)
    pct = F.col("materiality_pct")
    band = F.when(pct >= 50, "dominant").when(pct >= 10, "notable").otherwise("low")
    return df.select("bu", "entity", "materiality_pct", band.alias("band"))


def distinct_dimensions(ledger: DataFrame, sections: DataFrame) -> DataFrame:
    """Distinct ledger entities and units and statement agencies, one row per value."""
    clean = ledger.filter(F.col("status") == "clean")
    ents = clean.filter(F.col("entity") != "").select(F.lit("entity").alias("dimension"), F.col("entity").alias("value"))
    units = clean.select(F.lit("bu").alias("dimension"), F.col("bu").alias("value"))
    agencies = sections.select(F.lit("agency").alias("dimension"), F.col("agency").alias("value"))
    return ents.unionByName(units).unionByName(agencies).distinct()
