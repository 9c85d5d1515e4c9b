"""Layout audit over made-up export files of every kind."""

from __future__ import annotations

import io
import os
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerloom.operators import layout_audit as LA
from ledgerloom.plans import finance as J


def _xlsx(path, width):
    # A made-up minimal workbook for the test: one sheet whose first row spans ``width`` columns.
    cells = "".join(f'<c r="{chr(65 + i)}1"><v>{i}</v></c>' for i in range(width))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet><sheetData><row r=\"1\">{cells}</row></sheetData></worksheet>")
    with open(path, "wb") as fh:
        fh.write(buf.getvalue())


def test_faults_per_file(spark, scratch_dir):
    # Made-up export files for the test: workbooks, CSVs, a broken workbook and a Parquet table.
    _xlsx(os.path.join(scratch_dir, "ledger_2024.xlsx"), 15)
    _xlsx(os.path.join(scratch_dir, "bank_2024.xlsx"), 3)
    with open(os.path.join(scratch_dir, "bank_extra.csv"), "w") as fh:
        fh.write("a,b,c\n1,2,3\n")
    with open(os.path.join(scratch_dir, "deposits.csv"), "w") as fh:
        fh.write(",".join("abcdefghijk") + "\n")
    with open(os.path.join(scratch_dir, "unit_accounts.xlsx"), "wb") as fh:
        fh.write(b"PK\x03\x04 broken")
    pq.write_table(pa.table({"x": [1]}), os.path.join(scratch_dir, "ledger_old.parquet"))
    layout = dict(LA.DEFAULT_LAYOUT)
    layout["deposits"] = {"bu": "D", "amount": "K", "notes": "7"}
    files = LA.measure_files(spark, scratch_dir)
    got = {(os.path.basename(r.path), r.fault, r.detail.split(" ")[0]) for r in
           LA.audit_file_layout(files, LA.roles_table(spark), LA.layout_table(spark, layout)).collect()}
    assert not [g for g in got if g[0] == "ledger_2024.xlsx"]
    assert {("bank_2024.xlsx", "letter_past_last_column", f) for f in ("remarks", "credit")} <= got
    assert ("bank_extra.csv", "csv_not_allowed", "only") in got
    assert ("deposits.csv", "invalid_letter", "notes") in got
    assert not [g for g in got if g[0] == "deposits.csv" and g[1] != "invalid_letter"]
    assert [g for g in got if g[0] == "unit_accounts.xlsx"][0][1] == "unreadable"
    assert {("ledger_old.parquet", "letter_past_last_column", f) for f in ("bu", "txn_date", "entity", "remarks", "credit")} <= got


def test_letters_follow_the_columns_of_the_tables():
    assert [LA.column_letter(i) for i in (0, 25, 26, 701, 702)] == ["A", "Z", "AA", "ZZ", "AAA"]
    assert LA.DEFAULT_LAYOUT["bank"] == {"account_name": "B", "txn_date": "C", "remarks": "D", "credit": "E"}


def test_the_tables_themselves_have_no_fault(spark, sf01):
    assert J.audit_file_layout(spark, sf01).collect() == []
