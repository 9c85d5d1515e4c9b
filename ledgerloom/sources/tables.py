"""Readers for the exported tables.

Every export is read with a fixed schema: the raw text columns stay text and
cleaning happens in the jobs, so a file whose writer guessed other types can
never change what the jobs see.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, TS, D, B = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.TimestampNTZType(),
    T.DoubleType(),
    T.BooleanType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "ledger_lines": _schema(
        ("line_id", L), ("exported_at", TS), ("source_file", S), ("bu", S), ("txn_date", S),
        ("entity", S), ("remarks", S), ("credit", S), ("txn_type", S), ("class_name", S),
    ),
    "bank_lines": _schema(
        ("bank_line_id", L), ("account_name", S), ("txn_date", S), ("remarks", S), ("credit", S),
    ),
    "deposit_lines": _schema(
        ("deposit_id", L), ("bu", S), ("deposit_date", S), ("amount", S), ("notes", S),
    ),
    "unit_accounts": _schema(("bu", S), ("account_name", S)),
    "unit_aliases": _schema(("alias", S), ("bu", S)),
    "carrier_groups": _schema(("group_name", S), ("members", T.ArrayType(S, True))),
    "match_rules": _schema(("line_no", I), ("line", S)),
    "inbox_lines": _schema(("path", S), ("line_no", I), ("line", S)),
    "pdf_pages": _schema(("doc_id", L), ("page_no", I), ("text", S)),
    "agent_outputs": _schema(
        ("output_id", L), ("run_id", L), ("seq", I), ("iteration", I), ("agent", S),
        ("kind", S), ("created_at", TS), ("text", S),
    ),
    "agent_calls": _schema(
        ("call_id", L), ("run_id", L), ("seq", I), ("agent", S), ("started_at", TS),
        ("logged_at", TS), ("duration_s", D), ("success", B), ("issues_found", I), ("error", S),
    ),
    "question_results": _schema(("run_id", L), ("query_id", I), ("question", S), ("answer", S), ("latency_s", D)),
    "run_files": _schema(("run_id", L), ("path", S), ("modified_at", TS), ("body", S)),
    "embeddings": _schema(("vec_id", L), ("embedding", T.ArrayType(T.FloatType(), True)), ("label", I)),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under folder ``root`` with its fixed schema (inferred only for unknown tables)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_stream(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None, glob: str | None = None
) -> DataFrame:
    """Open a folder of Parquet files of table ``name`` as a file stream with the table's fixed schema.

    ``glob`` limits the stream to matching file names in the folder; files are
    taken in modification-time order, oldest first.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)
