"""Audit of a column-letter layout against export files.

A layout maps each role (ledger, bank, unit mapping, deposits) to the
column letters its fields are read from. Every file of a folder is sniffed on
the executors (zip workbook, Parquet or delimited text) and measured (number
of columns of its first sheet row, schema or header line); the layout is then
joined to the measured files by role and every fault becomes one row:
a role with no layout section, an unreadable file, an invalid letter, a letter
past the file's last column, or a workbook-only role given as CSV.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.files import column_index
from ledgerloom.sources.tables import SCHEMAS
from ledgerloom.workers import ship_package

# Table that holds each role's exports, and the fields that jobs read from it.
ROLE_FIELDS = {
    "ledger": ("ledger_lines", ("bu", "txn_date", "entity", "remarks", "credit")),
    "bank": ("bank_lines", ("account_name", "txn_date", "remarks", "credit")),
    "unit_mapping": ("unit_accounts", ("bu", "account_name")),
    "deposits": ("deposit_lines", ("bu", "deposit_date", "amount", "notes")),
}


def column_letter(position: int) -> str:
    """Spreadsheet letter of a column, counted from 0."""
    before, last = divmod(position, 26)
    return (column_letter(before - 1) if before else "") + chr(ord("A") + last)


# Exports have the columns of their tables, in order.
DEFAULT_LAYOUT = {role: {field: column_letter(SCHEMAS[table].names.index(field)) for field in fields}
                  for role, (table, fields) in ROLE_FIELDS.items()}
# Roles whose files may also arrive as CSV; the others must be workbooks or tables.
CSV_ROLES = ("deposits",)


def _width_xlsx(data: bytes) -> int:
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        sheet = next((n for n in z.namelist() if n.startswith("xl/worksheets/") and n.endswith(".xml")), None)
        if sheet is None:
            raise ValueError("no worksheet")
        xml = z.read(sheet).decode("utf-8", "replace")
    row = re.search(r"<row[^>]*>(.*?)</row>", xml, re.S)
    if not row:
        return 0
    refs = re.findall(r'<c[^>]*\br="([A-Z]+)\d+"', row.group(1))
    return max((column_index(r) + 1 for r in refs), default=0)


def _width_parquet(data: bytes) -> int:
    import pyarrow.parquet as pq

    return len(pq.read_schema(io.BytesIO(data)).names)


def _width_csv(data: bytes) -> int:
    text = data.decode("utf-8-sig", "replace")
    first = next(csv.reader(io.StringIO(text)), [])
    return len(first)


def _measure(batches):
    for pdf in batches:
        kinds, widths, errors = [], [], []
        for content in pdf["content"]:
            data = bytes(content) if content is not None else b""
            if data[:4] == b"PK\x03\x04":
                kind, fn = "workbook", _width_xlsx
            elif data[:4] == b"PAR1":
                kind, fn = "parquet", _width_parquet
            else:
                kind, fn = "csv", _width_csv
            try:
                widths.append(int(fn(data)))
                errors.append(None)
            except Exception as exc:
                widths.append(None)
                errors.append(f"{type(exc).__name__}: {exc}")
            kinds.append(kind)
        yield pd.DataFrame({"path": pdf["path"], "kind": kinds, "width": widths, "error": errors})


def measure_files(spark: SparkSession, folder: str, name_pattern: str = ".*") -> DataFrame:
    """(path, kind, width, error) of every file in ``folder`` whose name matches ``name_pattern``.

    The folder listing is read without file contents; only matching files are
    then read, sniffed and measured on the executors.
    """
    listing = spark.read.format("binaryFile").load(folder).select("path")
    wanted = listing.filter(F.regexp_extract("path", r"([^/]*)$", 1).rlike(name_pattern))
    # File paths only (one per export file), the same list the reader plans from.
    paths = [r["path"] for r in wanted.collect()]
    if not paths:
        return spark.createDataFrame([], "path string, kind string, width int, error string")
    ship_package(spark)
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    return files.mapInPandas(_measure, schema="path string, kind string, width int, error string")


def layout_table(spark: SparkSession, layout: dict[str, dict[str, str]]) -> DataFrame:
    rows = [(role, field, letter) for role, fields in layout.items() for field, letter in fields.items()]
    return spark.createDataFrame(rows, "role string, field string, letter string")


def audit_file_layout(files: DataFrame, roles: DataFrame, layout: DataFrame) -> DataFrame:
    """One row per fault: (path, role, fault, detail). ``roles`` maps file name patterns to roles."""
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    f = files.join(F.broadcast(roles), F.regexp_like(name, F.col("pattern"))).select("path", "role", "kind", "width", "error")
    sections = layout.select("role").distinct().withColumn("has_section", F.lit(True))
    f = f.join(F.broadcast(sections), "role", "left")
    missing = f.filter(F.col("has_section").isNull()).select(
        "path", "role", F.lit("missing_section").alias("fault"), F.lit("layout has no section for the role").alias("detail")
    )
    unreadable = f.filter(F.col("error").isNotNull()).select("path", "role", F.lit("unreadable").alias("fault"),
                                                            F.col("error").alias("detail"))
    wrong_kind = f.filter((F.col("kind") == "csv") & ~F.col("role").isin(list(CSV_ROLES))).select(
        "path", "role", F.lit("csv_not_allowed").alias("fault"), F.lit("only deposits may be CSV").alias("detail")
    )
    letters = f.filter(F.col("error").isNull()).join(F.broadcast(layout), "role")
    ok_letter = F.upper(F.trim("letter")).rlike("^[A-Z]{1,3}$")
    pos = F.aggregate(
        F.split(F.upper(F.trim("letter")), ""), F.lit(0), lambda acc, ch: acc * 26 + (F.ascii(ch) - 64)
    )
    invalid = letters.filter(~ok_letter).select(
        "path", "role", F.lit("invalid_letter").alias("fault"), F.format_string("%s = %s", "field", "letter").alias("detail")
    )
    past = letters.filter(ok_letter & (pos > F.col("width"))).select(
        "path", "role", F.lit("letter_past_last_column").alias("fault"),
        F.format_string("%s = %s but the file has %d columns", "field", "letter", "width").alias("detail"),
    )
    return missing.unionByName(unreadable).unionByName(wrong_kind).unionByName(invalid).unionByName(past)


# File-name patterns of each role's exports.
DEFAULT_ROLES = (("ledger", r"^ledger"), ("bank", r"^bank"), ("unit_mapping", r"^unit_accounts"), ("deposits", r"^deposit"))


def roles_table(spark: SparkSession, roles=DEFAULT_ROLES) -> DataFrame:
    return spark.createDataFrame(list(roles), "role string, pattern string")
