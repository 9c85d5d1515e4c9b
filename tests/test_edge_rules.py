"""Edge cases of rounding, group keys, approvals, broken files and large ids, on rows made up for the tests."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from ledgerloom.functions.columns import parse_mixed_dates
from ledgerloom.operators import carrier_groups
from ledgerloom.operators.ledger_analytics import percent
from ledgerloom.sources import files


def test_percent_rounds_once_and_half_to_even(spark):
    rows = [("1234500005", "10000000000.00", 2, 12.35), ("1.00", "8.00", 1, 12.5), ("0.25", "200.00", 2, 0.12),
            ("-1.00", "3.00", 2, -33.33), ("12.45", "100.00", 1, 12.4)]
    for part, whole, places, want in rows:
        got = spark.range(1).select(percent(F.lit(part).cast("decimal(20,2)"), F.lit(whole).cast("decimal(20,2)"), places)).first()[0]
        assert got == want, (part, whole, got)


def test_groups_equal_after_trimming_give_each_key_once(spark):
    groups = spark.createDataFrame([("Group A", ["Acme"]), ("Group A ", ["acme"])], "group_name string, members array<string>")
    assert carrier_groups.group_member_keys(groups).count() == 1


def test_files_with_faults_are_reported_and_quoted_newlines_stay_in_a_cell(spark, scratch_dir):
    for name, text in (("a.json", '{"G": ["x"]}'), ("b.json", "{broken"), ("c.json", "[1]")):
        with open(os.path.join(scratch_dir, name), "w") as f:
            f.write(text)
    got = {r.group_name: r.members for r in files.scan_carrier_groups(spark, os.path.join(scratch_dir, "*.json")).collect()}
    assert got == {"G": ["x"], "b.json": None, "c.json": None}
    with open(os.path.join(scratch_dir, "t.csv"), "w") as f:
        f.write('h1,h2\n"two\nlines",b\n')
    assert [tuple(r) for r in files.scan_csv_columns(spark, os.path.join(scratch_dir, "t.csv"), {"x": "A", "y": "B"}).collect()] == [("two\nlines", "b")]


def test_dates_with_times_and_zones_and_of_listed_layouts_only(spark):
    cases = {"2024-03-05T10:00:00Z": "2024-03-05", "2024-03-05 10:00:00+01:00": "2024-03-05", "3/5/2024 1:30 PM UTC": "2024-03-05",
             "2024-3-5": None, "2024-03-05": "2024-03-05", "2024-03-05Z": None}
    df = spark.createDataFrame([(t,) for t in cases], "t string").select("t", parse_mixed_dates("t").cast("string").alias("d"))
    assert {r.t: r.d for r in df.collect()} == cases
