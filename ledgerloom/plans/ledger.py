"""Ledger analytics, carrier-group and statement jobs over a folder of exported tables.

Each job takes ``(spark, root, ...)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import carrier_groups as G
from ledgerloom.operators import ledger_analytics as A
from ledgerloom.operators import statements as S
from ledgerloom.operators.cleaning import trimmed_upper
from ledgerloom.plans.finance import DEFAULT_MONTH, DEFAULT_YEAR, FinanceInputs
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.checkpoints import state_root
from ledgerloom.sources.writers import write_section_index
from ledgerloom.sources.writers import write_statement_extracts as write_extracts

DEFAULT_GROUP = "Group A"


def monthly_credit(spark: SparkSession, root: str) -> DataFrame:
    """Monthly credit per entity and unit over the whole ledger, checkpointed: window and series both read it."""
    state_root(spark)
    return A.monthly_credit(FinanceInputs(spark, root).ledger).checkpoint(eager=True)


def trend_window(spark: SparkSession, root: str) -> DataFrame:
    """Trend year, its partial month, complete months and whether they suffice."""
    return A.trend_window(A.monthly_credit(FinanceInputs(spark, root).ledger))


def monthly_pivot(spark: SparkSession, root: str, entity: str | None = None, bu: str | None = None) -> DataFrame:
    """Credit per entity and unit in twelve month columns for the trend year."""
    m = monthly_credit(spark, root)
    return A.monthly_pivot(m, A.trend_window(m), trimmed_upper(entity), trimmed_upper(bu))


def classify_trend(spark: SparkSession, root: str, entity: str | None = None, bu: str | None = None) -> DataFrame:
    """Month-over-month trend class per entity and unit."""
    m = monthly_credit(spark, root)
    return A.classify_trend(m, A.trend_window(m), trimmed_upper(entity), trimmed_upper(bu))


def top_trends(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Steepest decreasing and increasing trends."""
    m = monthly_credit(spark, root)
    return A.top_trends(A.classify_trend(m, A.trend_window(m)), n)


def flag_round_amounts(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    divisor: int | str = 500,
    min_amount: int | str = 500,
    exceptions: list[tuple[str, str, str]] | None = None,
) -> DataFrame:
    """Ledger lines of a month with suspiciously round credits, known exceptions left out."""
    exc = None
    if exceptions:
        rows = [tuple(trimmed_upper(v) for v in t) for t in exceptions]
        exc = spark.createDataFrame(rows, "bu string, entity string, remarks string")
    return A.flag_round_amounts(FinanceInputs(spark, root).ledger, year, month, divisor, min_amount, exc)


def unit_materiality(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Each entity's share of its unit's ledger total."""
    return A.unit_materiality(FinanceInputs(spark, root).ledger, year, month)


def band_materiality(
    spark: SparkSession, root: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH, bu: str | None = None
) -> DataFrame:
    """Unit shares banded into dominant, notable or low."""
    return A.band_materiality(unit_materiality(spark, root, year, month), trimmed_upper(bu))


def distinct_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct entities, units and statement agencies."""
    sections = S.index_statement_sections(read_table(spark, root, "inbox_lines"))
    return A.distinct_dimensions(FinanceInputs(spark, root).ledger, sections)


# ---- carrier groups ----------------------------------------------------------


def validate_carrier_groups(spark: SparkSession, root: str) -> DataFrame:
    """State of each carrier group and whether the whole definition is usable."""
    return G.validate_carrier_groups(read_table(spark, root, "carrier_groups"))


def resolve_carrier_groups(spark: SparkSession, root: str) -> DataFrame:
    """Carrier-group members matched to ledger entities."""
    return G.resolve_carrier_groups(read_table(spark, root, "carrier_groups"), FinanceInputs(spark, root).ledger)


def reconcile_carrier_group(
    spark: SparkSession, root: str, group_name: str = DEFAULT_GROUP, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
) -> DataFrame:
    """Three-way reconciliation of one carrier group's entities for one month."""
    name = group_name.strip()
    fin = FinanceInputs(spark, root)
    resolved = G.resolve_carrier_groups(fin.raw("carrier_groups"), fin.ledger)
    ents = G.group_entities(resolved, name)
    out = fin.three_way(year, month, entities=ents)
    return out.select(F.lit(name).alias("group_name"), *out.columns)


def skipped_entities(
    spark: SparkSession, root: str, group_name: str = DEFAULT_GROUP, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
) -> DataFrame:
    """Entities of a carrier group with no ledger rows in the month."""
    fin = FinanceInputs(spark, root)
    resolved = G.resolve_carrier_groups(fin.raw("carrier_groups"), fin.ledger)
    return G.skipped_entities(resolved, fin.ledger, group_name.strip(), year, month)


# ---- statements and questions ------------------------------------------------


def index_statement_sections(spark: SparkSession, root: str) -> DataFrame:
    """Agency sections of every statement file."""
    return S.index_statement_sections(read_table(spark, root, "inbox_lines"))


def split_statements(spark: SparkSession, root: str, agencies: list[str] | None = None) -> DataFrame:
    """Lines of every section of the selected agencies."""
    lines = read_table(spark, root, "inbox_lines")
    return S.split_statements(lines, S.index_statement_sections(lines), agencies=agencies)


def scan_questions(spark: SparkSession, root: str) -> DataFrame:
    """Numbered questions of every question file."""
    return S.scan_questions(read_table(spark, root, "inbox_lines"))


def tag_questions(spark: SparkSession, root: str) -> DataFrame:
    """Intent and why flag of every question line."""
    return S.tag_questions(read_table(spark, root, "inbox_lines"))


def write_statement_extracts(
    spark: SparkSession, root: str, out_dir: str, agencies: list[str] | None = None, with_index: bool = False
) -> None:
    """Write one text extract per selected agency, and optionally the section index."""
    lines = read_table(spark, root, "inbox_lines")
    sections = S.index_statement_sections(lines)
    write_extracts(S.split_statements(lines, sections, agencies=agencies), out_dir + "/extracts")
    if with_index:
        write_section_index(sections, out_dir + "/index.csv")
