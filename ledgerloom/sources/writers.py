"""Sinks: clean and quarantine tables, report bundles and headed CSV reports.

Writes use dynamic partition overwrite, so re-running a job on the same input
rewrites the same partitions with the same rows (idempotent), and a backfill
replaces only the periods it recomputed.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Report headers shown to readers instead of the column names.
EXPORT_HEADERS = {"entity": "Entity Line ID", "remarks": "Remarks"}


def safe_name(name: str) -> str:
    """File name with every run of characters other than letters, digits, dot, dash, underscore and space as '_'."""
    return re.sub(r"\s+", " ", re.sub(r"[^A-Za-z0-9._\- ]+", "_", name)).strip()


def write_partitioned(df: DataFrame, path: str, by: list[str]) -> None:
    """Parquet partitioned by ``by``; only the partitions present in ``df`` are replaced.

    Rows are gathered by ``by``, but a large partition is written by several tasks.
    """
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def write_loaded(tagged: DataFrame, root: str, name: str) -> None:
    """Clean rows to ``<root>/<name>/clean`` by year and month; every other status to ``<root>/<name>/quarantine``."""
    write_partitioned(tagged.filter(F.col("status") == "clean"), os.path.join(root, name, "clean"), ["year", "month"])
    write_partitioned(tagged.filter(F.col("status") != "clean"), os.path.join(root, name, "quarantine"), ["status"])


def relabel(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({k: v for k, v in EXPORT_HEADERS.items() if k in df.columns})


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Headed CSV folder at ``path``; ``single_file`` keeps a small report in one part file."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def write_bundle(reports: list[tuple[str, DataFrame, bool]], root: str) -> DataFrame:
    """Write every non-empty report and return the manifest (path, rows).

    ``reports`` holds (relative path, frame, small) triples. Row counts come
    from one aggregate over all reports, so empty reports are known before any
    write and are never written.
    """
    spark = reports[0][1].sparkSession
    tagged = None
    for rel, df, _ in reports:
        part = df.select(F.lit(rel).alias("path"))
        tagged = part if tagged is None else tagged.unionByName(part)
    manifest = tagged.groupBy("path").agg(F.count(F.lit(1)).alias("rows"))
    counts = {r["path"]: r["rows"] for r in manifest.collect()}
    for rel, df, small in reports:
        if counts.get(rel, 0) > 0:
            write_csv(relabel(df), os.path.join(root, rel), single_file=small)
    rows = [(rel, int(counts[rel])) for rel, _, _ in reports if counts.get(rel, 0) > 0]
    return spark.createDataFrame(rows, "path string, rows bigint")


def write_statement_extracts(section_lines: DataFrame, out_dir: str, separator: str = "%#%#%",
                             partitions: int | None = None) -> None:
    """One text output per agency: its sections in (path, header_line) order, each followed by ``separator``.

    Range partitioning on (agency, path, header_line, line_no) lets a very
    large agency span several ordered part files inside its folder
    (``agency=<name>/part-*``); reading the parts in name order gives the
    extract in order.
    """
    key = ["agency", "path", "header_line"]
    seps = section_lines.select(*key).distinct().select(
        *key, F.lit(2**31 - 1).alias("line_no"), F.lit(separator).alias("line")
    )
    rows = section_lines.select(*key, "line_no", "line").unionByName(seps)
    n = partitions or int(section_lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        rows.repartitionByRange(n, *key, "line_no")
        .sortWithinPartitions(*key, "line_no")
        .select("agency", "line")
        .write.mode("overwrite")
        .partitionBy("agency")
        .text(out_dir)
    )


def write_section_index(sections: DataFrame, path: str) -> None:
    """The section index as a headed CSV ordered by path and header line, across part files in name order."""
    write_csv(sections.orderBy("path", "header_line"), path, single_file=False)
