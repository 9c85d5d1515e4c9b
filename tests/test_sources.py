"""File readers round-trip the tables they stand for."""

from __future__ import annotations

import json
import os

import duckdb
import pytest

from ledgerloom.sources import files as FS


def test_column_letters():
    assert [FS.column_index(x) for x in ("A", "b", "Z", "AA", "AO")] == [0, 1, 25, 26, 40]
    with pytest.raises(ValueError):
        FS.column_index("A1")


def test_numbered_lines_round_trip(spark, sf01, scratch_dir):
    rows = duckdb.sql(
        f"SELECT path, line_no, line FROM read_parquet('{os.path.join(sf01, 'inbox_lines.parquet')}') ORDER BY path, line_no"
    ).fetchall()
    by_path = {}
    for p, n, line in rows:
        by_path.setdefault(p, []).append(line)
    for p, lines in by_path.items():
        target = os.path.join(scratch_dir, p)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write("\r\n".join(lines) + "\r\n")
    got = FS.scan_numbered_lines(spark, scratch_dir, root=scratch_dir, recursive=True)
    assert sorted(tuple(r) for r in got.collect()) == sorted(rows)


def test_csv_by_letters_and_group_json(spark, scratch_dir):
    # Made-up export rows for the test, including a short row.
    csv = os.path.join(scratch_dir, "bank.csv")
    with open(csv, "w", encoding="utf-8") as fh:
        fh.write("h1,h2,h3,h4\n")
        fh.write('ACME LLC,"1,234.50",03/01/2024,ORIG CO NAME:ACME\n')
        fh.write("SHORT,5\n")
    got = FS.scan_csv_columns(spark, csv, {"account_name": "A", "credit": "B", "remarks": "D"}).collect()
    assert [tuple(r) for r in got] == [("ACME LLC", "1,234.50", "ORIG CO NAME:ACME"), ("SHORT", "5", None)]
    js = os.path.join(scratch_dir, "groups.json")
    with open(js, "w", encoding="utf-8") as fh:
        json.dump({"Group A": ["Acme Mutual", " Beta Life "], "Group B": [], "Group C": "oops"}, fh)
    g = {r.group_name: r.members for r in FS.scan_carrier_groups(spark, js).collect()}
    assert g["Group A"] == ["Acme Mutual", " Beta Life "] and g["Group B"] == [] and g["Group C"] is None


def _workbook(path, rows):
    # A made-up workbook for the test: shared strings, numbers, a serial date and a short row.
    import io
    import zipfile

    shared = []
    xml_rows = []
    for r, row in enumerate(rows, 1):
        cells = []
        for c, v in enumerate(row):
            ref = f"{chr(65 + c)}{r}"
            if v is None:
                continue
            if isinstance(v, str):
                shared.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{''.join(xml_rows)}</sheetData></worksheet>")
    with open(path, "wb") as fh:
        fh.write(buf.getvalue())


def test_workbook_rows(spark, scratch_dir):
    _workbook(os.path.join(scratch_dir, "gl.xlsx"), [
        ["BU", "Date", "Entity", "Credit"],
        ["KTR", 45352, "Acme Mutual", 1234.5],
        [" ktr ", "3/5/2024", None],
    ])
    got = [tuple(r) for r in FS.scan_workbooks(
        spark, scratch_dir, {"bu": "A", "txn_date": "B", "entity": "C", "credit": "D"}, date_fields=("txn_date",)
    ).orderBy("row_no").collect()]
    assert [g[1:] for g in got] == [(2, "KTR", "2024-03-01", "Acme Mutual", "1234.5"), (3, " ktr ", "3/5/2024", None, None)]
