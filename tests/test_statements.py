"""Statement extracts: written files hold every section in order, each closed by the separator."""

from __future__ import annotations

import glob
import os
from ledgerloom.plans import ledger as J


def test_extract_files_round_trip(spark, sf01, scratch_dir):
    J.write_statement_extracts(spark, sf01, scratch_dir, with_index=True)
    sections = J.index_statement_sections(spark, sf01).collect()
    lines = J.split_statements(spark, sf01).collect()
    agencies = {r.agency for r in sections}
    folders = glob.glob(os.path.join(scratch_dir, "extracts", "agency=*"))
    assert len(folders) == len(agencies)
    for agency in list(agencies)[:5]:
        want = []
        for sec in sorted((r.path, r.header_line) for r in sections if r.agency == agency):
            want += [r.line for r in sorted((r for r in lines if (r.path, r.header_line) == sec), key=lambda r: r.line_no)]
            want.append("%#%#%")
        got = []
        folder = [f for f in folders if os.path.basename(f) == "agency=" + agency.replace(" ", "%20")] or [
            f for f in folders if agency in f]
        for part in sorted(glob.glob(os.path.join(folder[0], "part-*"))):
            with open(part, encoding="utf-8") as fh:
                got += fh.read().split("\n")[:-1]
        assert got == want, agency
    assert glob.glob(os.path.join(scratch_dir, "index.csv", "part-*"))


def test_running_sum_across_many_buckets(spark):
    from ledgerloom.operators.util import running_sum

    # Made-up rows for the test: one long key spread over many buckets and two short ones.
    rows = [("big", i, 1 if i % 7 == 0 else 0) for i in range(1, 3001)] + [("a", 1, 1), ("a", 2, 1), ("b", 5, 0)]
    df = spark.createDataFrame(rows, "k string, n int, v int")
    got = {(r.k, r.n): r.s for r in running_sum(df, ["k"], "n", "v", "s", bucket=97).collect()}
    acc = {}
    want = {}
    for k, n, v in sorted(rows):
        acc[k] = acc.get(k, 0) + v
        want[(k, n)] = acc[k]
    assert got == want
