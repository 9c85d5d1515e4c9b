"""Cleaning of ledger, bank and deposit exports.

Each loader returns one tagged DataFrame: every input row (after the
de-duplication the source calls for) with its typed values and a status, so
rejects are never lost and counts always reconcile (found = ingested + skipped).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import (
    ORIGINATOR_TOKEN,
    account_key,
    is_missing_code,
    normalize_text,
    parse_amounts,
    parse_mixed_dates,
    trim_padding,
)
from ledgerloom.operators.util import bounded_broadcast

LEDGER_CONTENT = ["bu", "txn_date", "entity", "remarks", "credit", "txn_type", "class_name"]

# Lookup tables (unit mapping, aliases) are broadcast only while they stay under this many rows.
LOOKUP_BROADCAST_ROWS = 1_000_000


def latest_ledger_lines(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per line_id: the row of its latest export, limited to ``columns`` when given.

    Rows with the same line_id and exported_at are exact copies, so taking the
    greatest (exported_at, ...) struct is deterministic. The aggregate runs
    map-side first, so a line exported many times is combined before the shuffle.
    Naming the columns keeps the scan to them (fields inside the struct cannot
    be pruned after the aggregate).
    """
    if columns is not None:
        raw = raw.select("line_id", "exported_at", *[c for c in columns if c not in ("line_id", "exported_at")])
    rest = [c for c in raw.columns if c != "line_id"]
    ordered = ["exported_at"] + [c for c in rest if c != "exported_at"]
    return raw.groupBy("line_id").agg(F.max(F.struct(*ordered)).alias("_v")).select("line_id", "_v.*")


def clean_ledger(latest: DataFrame, allow_thousands: bool = False) -> DataFrame:
    """Type and tag ledger lines; rejects carry 'Missing BU' and/or 'Unparseable Date'."""
    missing_bu = is_missing_code("bu")
    txn_date = parse_mixed_dates("txn_date")
    typed = latest.select(
        "line_id",
        "exported_at",
        normalize_text("bu").alias("bu"),
        txn_date.alias("txn_date"),
        F.year(txn_date).alias("year"),
        F.month(txn_date).alias("month"),
        normalize_text("entity", null_as_empty=True).alias("entity"),
        normalize_text("remarks", null_as_empty=True).alias("remarks"),
        parse_amounts("credit", allow_thousands).alias("credit"),
        "txn_type",
        missing_bu.alias("_missing_bu"),
    )
    reason = F.concat_ws(
        " ",
        F.when(F.col("_missing_bu"), F.lit("Missing BU")),
        F.when(F.col("txn_date").isNull(), F.lit("Unparseable Date")),
    )
    return typed.select(
        "line_id", "exported_at", "bu", "txn_date", "year", "month", "entity", "remarks", "credit", "txn_type",
        F.when(reason == "", "clean").otherwise("rejected").alias("status"),
        F.when(reason != "", reason).alias("drop_reason"),
    )


def load_ledger(raw: DataFrame, allow_thousands: bool = False) -> DataFrame:
    """Latest export of every ledger line, cleaned and tagged."""
    cols = ["bu", "txn_date", "entity", "remarks", "credit", "txn_type"]
    return clean_ledger(latest_ledger_lines(raw, cols), allow_thousands)


def build_unit_mapping(unit_accounts: DataFrame) -> DataFrame:
    """Account key to unit; keys claimed by two or more units are conflicts with a null bu."""
    rows = unit_accounts.filter(~is_missing_code("bu") & ~is_missing_code("account_name")).select(
        normalize_text("bu").alias("bu"), account_key("account_name").alias("account_key")
    )
    agg = rows.groupBy("account_key").agg(
        F.count_distinct("bu").cast("int").alias("n_units"), F.min("bu").alias("_bu")
    )
    return agg.select(
        "account_key",
        F.when(F.col("n_units") == 1, F.col("_bu")).alias("bu"),
        "n_units",
        F.when(F.col("n_units") == 1, "mapped").otherwise("conflict").alias("status"),
    )


def load_bank(
    raw: DataFrame,
    mapping: DataFrame,
    noise_tokens: tuple[str, ...] = ("CASH CONCENTRATION",),
    allow_thousands: bool = False,
) -> DataFrame:
    """Clean bank lines, without copies, and attach units; status is the first of missing, zero, noise, unmapped, clean."""
    return clean_bank(raw.dropDuplicates(["bank_line_id"]), mapping, noise_tokens, allow_thousands)


def clean_bank(
    lines: DataFrame,
    mapping: DataFrame,
    noise_tokens: tuple[str, ...] = ("CASH CONCENTRATION",),
    allow_thousands: bool = False,
) -> DataFrame:
    """Type, map and tag every row of ``lines``, copies too."""
    name = normalize_text("account_name")
    txn_date = parse_mixed_dates("txn_date")
    typed = lines.select(
        "bank_line_id",
        name.alias("account_name"),
        account_key(name).alias("account_key"),
        txn_date.alias("txn_date"),
        F.year(txn_date).alias("year"),
        F.month(txn_date).alias("month"),
        normalize_text("remarks", null_as_empty=True).alias("remarks"),
        parse_amounts("credit", allow_thousands).alias("credit"),
    )
    mapped = mapping.filter(F.col("status") == "mapped").select(
        F.col("account_key").alias("_key"), F.col("bu").alias("_bu")
    )
    joined = typed.join(bounded_broadcast(mapped, LOOKUP_BROADCAST_ROWS), typed["account_key"] == F.col("_key"), "left")
    noise = F.lit(False)
    for tok in noise_tokens:
        noise = noise | F.upper("remarks").contains(tok.upper())
    status = (
        F.when(F.col("account_name").isNull() | (F.col("account_name") == "") | F.col("txn_date").isNull(), "missing")
        .when(F.col("credit") == 0, "zero")
        .when(noise, "noise")
        .when(F.col("_bu").isNull(), "unmapped")
        .otherwise("clean")
    )
    return joined.select(
        "bank_line_id", "account_name", "account_key",
        F.when(status == "clean", F.col("_bu")).alias("bu"),
        "txn_date", "year", "month", "remarks", "credit",
        status.alias("status"),
    )


def load_deposits(raw: DataFrame, aliases: DataFrame, allow_thousands: bool = False) -> DataFrame:
    """Clean deposit entries, translating deposit-side unit aliases to ledger unit codes."""
    alias_map = aliases.select(
        normalize_text("alias").alias("_alias"), F.col("bu").alias("_target")
    ).groupBy("_alias").agg(F.min("_target").alias("_target"))
    code = normalize_text("bu")
    joined = raw.withColumn("_code", code).join(
        bounded_broadcast(alias_map, LOOKUP_BROADCAST_ROWS), F.col("_code") == F.col("_alias"), "left"
    )
    bu = F.coalesce(F.col("_target"), F.col("_code"))
    d = parse_mixed_dates("deposit_date")
    typed = joined.select(
        "deposit_id",
        bu.alias("bu"),
        d.alias("deposit_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        parse_amounts("amount", allow_thousands).alias("amount"),
        normalize_text("notes", null_as_empty=True).alias("remarks"),
    )
    status = (
        F.when(is_missing_code("bu") | F.col("deposit_date").isNull(), "missing")
        .when(~F.col("remarks").contains(ORIGINATOR_TOKEN), "no_token")
        .otherwise("clean")
    )
    return typed.withColumn("status", status)


def ingest_health(ledger: DataFrame, bank: DataFrame, deposits: DataFrame) -> DataFrame:
    """Found, ingested and skipped rows per source over the tagged loader outputs."""

    def counts(df: DataFrame, source: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("found"), F.count_if(F.col("status") == "clean").alias("ingested")
        ).select(
            F.lit(source).alias("source"), "found", "ingested", (F.col("found") - F.col("ingested")).alias("skipped")
        )

    return counts(ledger, "ledger").unionByName(counts(bank, "bank")).unionByName(counts(deposits, "deposits"))


def mapping_coverage(bank: DataFrame) -> DataFrame:
    """Mapped share of bank lines that passed cleaning; earlier rejects stay out of the denominator."""
    agg = bank.agg(
        F.count_if(F.col("status") == "clean").alias("mapped"),
        F.count_if(F.col("status") == "unmapped").alias("unmapped"),
    )
    denom = F.col("mapped") + F.col("unmapped")
    return agg.select(
        "mapped", "unmapped",
        F.when(denom == 0, F.lit(0.0)).otherwise(F.col("mapped") / denom * 100.0).cast("double").alias("coverage_pct"),
    )


def ledger_corrections(raw: DataFrame) -> DataFrame:
    """Lines exported again with changed values: first and latest raw version side by side."""
    content = F.struct(*[F.col(c) for c in LEDGER_CONTENT])
    agg = raw.groupBy("line_id").agg(
        F.count_distinct("exported_at").cast("int").alias("n_versions"),
        F.count_distinct(F.to_json(content)).alias("_n_contents"),
        F.min(F.struct("exported_at", "bu", "credit")).alias("_first"),
        F.max(F.struct("exported_at", "bu", "credit")).alias("_latest"),
    )
    return agg.filter((F.col("n_versions") >= 2) & (F.col("_n_contents") >= 2)).select(
        "line_id", "n_versions",
        F.col("_first.exported_at").alias("first_exported_at"),
        F.col("_latest.exported_at").alias("latest_exported_at"),
        F.col("_first.bu").alias("first_bu"),
        F.col("_latest.bu").alias("latest_bu"),
        F.col("_first.credit").alias("first_credit"),
        F.col("_latest.credit").alias("latest_credit"),
    )


def clean_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("status") == "clean")


def trimmed_upper(value: str | None) -> str | None:
    """Driver-side twin of ``normalize_text`` for parameters."""
    if value is None:
        return None
    return value.strip(" \t\n\r\f\v ").upper()


__all__ = [
    "build_unit_mapping", "clean_bank", "clean_ledger", "clean_rows", "ingest_health", "latest_ledger_lines", "ledger_corrections",
    "load_bank", "load_deposits", "load_ledger", "mapping_coverage", "trim_padding", "trimmed_upper",
]
