"""Laws the jobs must keep, on the test tables and on generated values."""

from __future__ import annotations

import datetime as dt
import decimal
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.functions.columns import parse_amounts, parse_mixed_dates
from ledgerloom.operators import cleaning as C
from ledgerloom.plans import finance as J
from ledgerloom.plans import ledger as L
from ledgerloom.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_views_partition_and_match_means_no_variance(spark, sf01):
    allv = _rows(J.filter_recon_view(spark, sf01, view="all"))
    match = _rows(J.filter_recon_view(spark, sf01, view="match"))
    mismatch = _rows(J.filter_recon_view(spark, sf01, view="mismatch"))
    assert sorted(match + mismatch) == allv
    assert all(r[6] == 0 for r in match)


def test_carrier_group_equals_union_of_single_entity_runs(spark, sf01):
    group = J.FinanceInputs(spark, sf01)
    got = _rows(L.reconcile_carrier_group(spark, sf01, "Group A").drop("group_name"))
    ents = [r.entity for r in L.reconcile_carrier_group(spark, sf01, "Group A").select("entity").distinct().collect()]
    want = []
    for e in ents:
        one = spark.createDataFrame([(e,)], "entity string")
        want += _rows(group.three_way(2024, 3, entities=one))
    assert got == sorted(want)


def test_all_periods_restricted_to_a_month_is_that_month(spark, sf01):
    allp = J.reconcile_all_periods(spark, sf01).filter("year = 2024 AND month = 3")
    assert _rows(allp) == _rows(J.reconcile_three_way(spark, sf01, 2024, 3))


def test_unit_shares_sum_to_100(spark, sf01):
    rows = L.unit_materiality(spark, sf01).collect()
    by_unit = {}
    for r in rows:
        if r.materiality_pct is not None:
            by_unit[r.bu] = by_unit.get(r.bu, 0.0) + r.materiality_pct
    assert by_unit and all(abs(v - 100.0) <= 0.01 * 50 for v in by_unit.values())


def test_found_is_ingested_plus_skipped(spark, odd):
    for r in J.ingest_health(spark, odd).collect():
        assert r.found == r.ingested + r.skipped


def test_repartitioning_changes_nothing(spark, odd):
    raw = read_table(spark, odd, "ledger_lines")
    assert _rows(C.load_ledger(raw)) == _rows(C.load_ledger(raw.repartition(7, "bu")))


# A plain signed decimal in ASCII digits (other scripts' digits are not amounts).
_PLAIN = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def _amount_py(s):
    t = None if s is None else s.strip(" \t\n\r\f\v ")
    if t is None or not _PLAIN.match(t):
        return decimal.Decimal("0.00")
    return decimal.Decimal(t).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)


amount_text = st.one_of(
    st.none(),
    st.from_regex(r"\A[ \t]?[+-]?[0-9]{1,7}(\.[0-9]{0,3})?[ ]?\Z"),
    st.from_regex(r"\A\$?[0-9]{1,3}(,[0-9]{3}){0,2}(\.[0-9][0-9])?\Z"),
    st.from_regex(r"\A[0-9١٢]{1,3}\Z"),
    st.text(alphabet="0123456789.,-$ na/", max_size=8),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(amount_text, min_size=1, max_size=200))
def test_amount_parsing_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.a for r in df.select("i", parse_amounts("v").alias("a")).collect()}
    assert all(got[i] == _amount_py(v) for i, v in enumerate(values))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(2001, 1, 1), max_value=dt.date(2030, 12, 31)), min_size=1, max_size=100))
def test_every_date_layout_reads_back(spark, dates):
    layouts = [
        lambda d: d.isoformat(), lambda d: f"{d.month}/{d.day}/{d.year}", lambda d: f"{d.month}/{d.day}/{d.year % 100:02d}",
        lambda d: d.strftime("%Y%m%d"), lambda d: f"{d.year}/{d.month}/{d.day}", lambda d: d.strftime("%b %d, %Y"),
        lambda d: f"{d.month}/{d.day}/{d.year} 0:00:00",
    ]
    rows = [(i, f(d)) for i, d in enumerate(dates) for f in layouts]
    df = spark.createDataFrame(rows, "i int, v string")
    got = df.select("i", parse_mixed_dates("v").alias("d")).collect()
    assert all(r.d == dates[r.i] for r in got)
    bad = spark.createDataFrame([("2024-02-30",), ("TBD",), ("#VALUE!",), ("13/13/2024",)], "v string")
    assert all(r.d is None for r in bad.select(parse_mixed_dates("v").alias("d")).collect())
    flipped = spark.createDataFrame([("25/12/2024",)], "v string").select(parse_mixed_dates("v").alias("d")).first()
    assert flipped.d == dt.date(2024, 12, 25)
