"""Readers for raw export files: numbered text lines, headed CSV by column letter, carrier-group JSON, rule lines.

These turn folders of files into the tables the jobs take (``inbox_lines``,
``carrier_groups``, ``match_rules``, positional export columns). Parallelism
is across files; line numbers come from the position in the file, never from
a global row id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.util import ordered_index

from ledgerloom.workers import ship_package


def column_index(letters: str) -> int:
    """0-based position of a spreadsheet column letter (A = 0, Z = 25, AA = 26)."""
    n = 0
    for ch in letters.strip().upper():
        if not "A" <= ch <= "Z":
            raise ValueError(f"invalid column letter {letters!r}")
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def scan_numbered_lines(spark: SparkSession, path: str, root: str | None = None, recursive: bool = False) -> DataFrame:
    """(path, line_no, line) for every line of every text file under ``path`` (a folder or glob).

    A file is read whole and split on newlines; a trailing carriage return is
    kept out of the line, and the empty piece after a final newline is dropped.
    ``root`` is cut from the front of file paths when given; ``recursive``
    reads every file below a folder.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    files = reader.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), F.col("value")
    )
    rel = F.regexp_replace("file", "^file:(//)?", "")
    if root is not None:
        rel = F.regexp_replace(rel, "^" + _re_escape(root.rstrip("/") + "/"), "")
    parts = F.split(F.regexp_replace("value", "\n$", ""), "\n")
    lines = files.select(rel.alias("path"), F.posexplode(parts).alias("pos", "line"), F.col("value"))
    return lines.filter(F.col("value") != "").select(
        "path", (F.col("pos") + 1).cast("int").alias("line_no"), F.regexp_replace("line", "\r$", "").alias("line")
    )


def _re_escape(s: str) -> str:
    out = []
    for ch in s:
        out.append("\\" + ch if ch in r".^$*+?{}[]\|()" else ch)
    return "".join(out)


def scan_csv_columns(spark: SparkSession, path: str, layout: dict[str, str]) -> DataFrame:
    """Headed CSV files read as text, with ``layout`` mapping output names to column letters.

    The header row is skipped; columns are taken by position, so header
    spelling never matters; short rows give null.
    """
    width = max(column_index(v) for v in layout.values()) + 1
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    raw = spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True).option("mode", "PERMISSIVE").csv(path)
    return raw.select(*[F.col(f"_c{column_index(v)}").alias(k) for k, v in layout.items()])


def scan_carrier_groups(spark: SparkSession, path: str) -> DataFrame:
    """(group_name, members) from JSON files holding one object of group name to member list.

    A member list that is not a list of strings gives null members, which the
    validation job reports as ``not_a_list``. So does a file that holds no JSON
    object or an empty one: it gives one row, named after the file.
    """
    doc = spark.read.text(path, wholetext=True).select("value", F.col("_metadata.file_name").alias("file"))
    parsed = F.from_json("value", "map<string, string>")
    entries = doc.select("file", (parsed.isNull() | (F.size(parsed) == 0)).alias("broken"), F.explode_outer(parsed).alias("group_name", "raw"))
    entries = entries.filter("broken OR group_name IS NOT NULL").withColumn("group_name", F.coalesce("group_name", "file"))
    return entries.select("group_name", F.from_json("raw", "array<string>").alias("members"))


def scan_rule_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) of headerless rule files, numbered from 1 through all files in path order."""
    lines = scan_numbered_lines(spark, path).withColumnRenamed("line_no", "line_in_file")
    return ordered_index(lines, ["path", "line_in_file"], "line_no").select(F.col("line_no").cast("int").alias("line_no"), "line")


# Excel stores dates as days since this day (the 1900 date system).
_EXCEL_EPOCH = "1899-12-30"


def _workbook_rows(layout: dict[str, str], date_fields: tuple[str, ...]):
    """mapInPandas function: rows of the first worksheet of each workbook, header row skipped."""
    import datetime as dt
    import io
    import re
    import xml.etree.ElementTree as ET
    import zipfile

    import pandas as pd

    idx = {name: column_index(letter) for name, letter in layout.items()}
    epoch = dt.date.fromisoformat(_EXCEL_EPOCH)
    ns = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"

    def text_of(el):
        return "".join(t.text or "" for t in el.iter() if t.tag in (f"{ns}t", "t"))

    def cells(data: bytes):
        with zipfile.ZipFile(io.BytesIO(data)) as z:
            names = z.namelist()
            shared = []
            if "xl/sharedStrings.xml" in names:
                for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter():
                    if si.tag in (f"{ns}si", "si"):
                        shared.append(text_of(si))
            sheets = sorted(n for n in names if re.match(r"xl/worksheets/sheet\d+\.xml$", n))
            if not sheets:
                return
            with z.open(sheets[0]) as fh:
                for _, el in ET.iterparse(fh):
                    if el.tag not in (f"{ns}row", "row"):
                        continue
                    row_no = int(el.get("r", "0"))
                    vals = {}
                    for c in el:
                        ref = re.match(r"([A-Z]+)", c.get("r", ""))
                        if not ref:
                            continue
                        t = c.get("t")
                        v = c.find(f"{ns}v") if c.find(f"{ns}v") is not None else c.find("v")
                        if t == "s" and v is not None:
                            val = shared[int(v.text)]
                        elif t == "inlineStr":
                            val = text_of(c)
                        else:
                            val = v.text if v is not None else None
                        vals[column_index(ref.group(1))] = (val, t)
                    el.clear()
                    yield row_no, vals

    def render(name, cell):
        if cell is None:
            return None
        val, t = cell
        if name in date_fields and t in (None, "n") and val is not None:
            try:
                return (epoch + dt.timedelta(days=int(float(val)))).isoformat()
            except ValueError:
                return val
        return val

    def run(batches):
        for pdf in batches:
            out = {"path": [], "row_no": [], **{k: [] for k in idx}}
            for path, content in zip(pdf["path"], pdf["content"]):
                for row_no, vals in cells(bytes(content)):
                    if row_no <= 1:
                        continue
                    out["path"].append(path)
                    out["row_no"].append(row_no)
                    for name, i in idx.items():
                        out[name].append(render(name, vals.get(i)))
            yield pd.DataFrame(out)

    return run


def scan_workbooks(spark: SparkSession, path: str, layout: dict[str, str], date_fields: tuple[str, ...] = ()) -> DataFrame:
    """Text of the ``layout`` columns (name -> letter) of every data row of the first sheet of each workbook.

    Workbooks are parsed on the executors with the standard library (one
    workbook per task); the header row is skipped, shared and inline strings
    are resolved, and numeric cells of ``date_fields`` (serial dates) become
    ISO dates. Cell values stay text for the cleaning jobs.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    schema = "path string, row_no int, " + ", ".join(f"{k} string" for k in layout)
    return files.mapInPandas(_workbook_rows(layout, tuple(date_fields)), schema=schema)
