"""Finance jobs over a folder of exported tables.

Every job takes ``(spark, root, ...)`` where ``root`` holds one Parquet table
per export, reads the tables it needs with fixed schemas and returns a lazy
DataFrame. Month-scoped jobs default to March 2024.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators import cleaning as C
from ledgerloom.operators import drilldown as D
from ledgerloom.operators import ledger_analytics as A
from ledgerloom.operators import layout_audit as LA
from ledgerloom.operators import matching as M
from ledgerloom.operators import reconciliation as R
from ledgerloom.plans.ledger_store import LedgerStore
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.writers import safe_name, write_bundle, write_loaded, write_partitioned
from ledgerloom.sources.checkpoints import new_job_dirs, state_root

DEFAULT_YEAR = 2024
DEFAULT_MONTH = 3


class FinanceInputs:
    """Cleaned, tagged sources of one folder, built lazily and shared by the reports.

    Every report also takes such inputs in place of the folder (see ``CleanTables``).
    """

    def __init__(self, spark: SparkSession, root: str, allow_thousands: bool = False):
        self.spark, self.root, self.allow_thousands = spark, root, allow_thousands
        self._cache: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def _memo(self, key: str, build) -> DataFrame:
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def ledger(self) -> DataFrame:
        return self._memo("ledger", lambda: C.load_ledger(self.raw("ledger_lines"), self.allow_thousands))

    @property
    def mapping(self) -> DataFrame:
        return self._memo("mapping", lambda: C.build_unit_mapping(self.raw("unit_accounts")))

    @property
    def bank(self) -> DataFrame:
        return self._memo(
            "bank",
            lambda: C.load_bank(self.raw("bank_lines"), self.mapping, allow_thousands=self.allow_thousands),
        )

    @property
    def deposits(self) -> DataFrame:
        return self._memo(
            "deposits",
            lambda: C.load_deposits(self.raw("deposit_lines"), self.raw("unit_aliases"), self.allow_thousands),
        )

    def lines_to_match(self) -> tuple[DataFrame, DataFrame]:
        """Ledger lines and clean bank lines for matching, which needs no entities or account names.

        They are left out before copies are dropped, so they are not shuffled.
        """
        ledger = C.load_ledger(self.raw("ledger_lines").withColumn("entity", F.lit("")), self.allow_thousands)
        bank = C.clean_rows(C.clean_bank(self.raw("bank_lines"), self.mapping, allow_thousands=self.allow_thousands))
        return ledger, bank.select("bank_line_id", "bu", "txn_date", "remarks", "credit", "status").dropDuplicates(["bank_line_id"])

    def slices(self, year: int | None, month: int | None):
        """Clean, token-bearing ledger, bank and deposit rows of one month (all months when None).

        All three stay lazy: a reconciliation reads each slice once.
        """
        key = ("slices", year, month)
        if key not in self._cache:
            self._cache[key] = tuple(R.scope_rows(df, year, month) for df in (self.ledger, self.bank, self.deposits))
        return self._cache[key]

    def scoped(self, year: int | None, month: int | None, entities: DataFrame | None = None):
        """Ledger, bank and deposit rows in scope for one month (all months when year/month are None)."""
        led, bank, dep = self.slices(year, month)
        led = led.filter(F.col("entity") != "")
        if entities is not None:
            led = led.join(entities, "entity", "left_semi")
        return led, bank, dep

    def two_way(self, year: int | None = DEFAULT_YEAR, month: int | None = DEFAULT_MONTH) -> DataFrame:
        led, bank, _ = self.scoped(year, month)
        return R.reconcile_two_way(led, bank)

    def three_way(
        self, year: int | None = DEFAULT_YEAR, month: int | None = DEFAULT_MONTH, entities: DataFrame | None = None
    ) -> DataFrame:
        led, bank, dep = self.scoped(year, month, entities)
        return R.reconcile_three_way(led, bank, dep)


def _inputs(spark: SparkSession, root: str | FinanceInputs, allow_thousands: bool = False) -> FinanceInputs:
    return root if isinstance(root, FinanceInputs) else FinanceInputs(spark, root, allow_thousands)


LEDGER_COLUMNS = T.StructType([T.StructField(name, kind) for name, kind in (
    ("line_id", T.LongType()), ("exported_at", T.TimestampNTZType()), ("bu", T.StringType()), ("txn_date", T.DateType()),
    ("year", T.IntegerType()), ("month", T.IntegerType()), ("entity", T.StringType()), ("remarks", T.StringType()),
    ("credit", T.DecimalType(18, 2)), ("txn_type", T.StringType()), ("status", T.StringType()), ("drop_reason", T.StringType()))])


class CleanTables(FinanceInputs):
    """Clean tables under ``path``, kept up to date export by export; monthly reports open their month only.

    ``finance.recon_totals(spark, CleanTables(spark, path), 2024, 3)`` reports from them.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        state_root(spark)
        self.store = LedgerStore(spark, os.path.join(path, "ledger_months"), LEDGER_COLUMNS)

    def _clean(self, name: str, kind: str) -> DataFrame:
        """Clean rows by month (``clean``) or rejected ones (``quarantine``)."""
        return self.spark.read.parquet(os.path.join(self.root, name, kind))

    @property
    def ledger(self) -> DataFrame:
        return self.store.lines()

    @property
    def bank(self) -> DataFrame:
        return self._clean("bank", "clean").unionByName(self._clean("bank", "quarantine"))

    @property
    def deposits(self) -> DataFrame:
        return self._clean("deposits", "clean").unionByName(self._clean("deposits", "quarantine"))

    def lines_to_match(self) -> tuple[DataFrame, DataFrame]:
        return self.ledger, self.bank

    def slices(self, year: int | None, month: int | None):
        ledger = self.store.month(year, month) if year and month else self.ledger
        sides = (ledger, self._clean("bank", "clean"), self._clean("deposits", "clean"))
        return tuple(R.scope_rows(df, year, month) for df in sides)

    def take_in_payments(self, bank: DataFrame, deposits: DataFrame) -> None:
        """Replace the bank and deposit tables with tagged rows of their loaders."""
        write_loaded(bank, self.root, "bank")
        write_loaded(deposits, self.root, "deposits")

    def take_in_exports(self, raw: DataFrame) -> DataFrame:
        """Take in raw ledger exports, reconcile the months they touch again, and return the log of changed months."""
        log, touched = self.store.refresh(C.clean_ledger(raw))
        if touched:
            periods = F.col("year") * 100 + F.col("month")
            sides = (self.store.lines(touched), self._clean("bank", "clean"), self._clean("deposits", "clean"))
            led, bank, deposits = (R.scope_rows(df.where(periods.isin(touched))) for df in sides)
            groups = R.reconcile_three_way(led.where("entity <> ''"), bank, deposits)
            write_partitioned(groups, os.path.join(self.root, "reconciliation"), ["year", "month"])
        return log


def refresh_ledger_months(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Take all ledger exports of ``root`` into clean tables and tell what each export changed in each month.

    The newest export is taken in after all others, as it would be when it
    arrives. Without ``path`` the tables go to a new folder under the session's
    shared checkpoint folder.
    """
    clean = CleanTables(spark, path or new_job_dirs(spark, "clean-tables")[1])
    raw = FinanceInputs(spark, root)
    clean.take_in_payments(raw.bank, raw.deposits)
    exports = raw.raw("ledger_lines")
    newest = exports.select(F.max("exported_at")).scalar()
    history = clean.take_in_exports(exports.where(F.col("exported_at") < newest))
    return history.unionByName(clean.take_in_exports(exports.where(F.col("exported_at") == newest)))


# ---- loaders -----------------------------------------------------------------


def load_ledger_exports(spark: SparkSession, root: str, allow_thousands: bool = False) -> DataFrame:
    """Latest export of every ledger line, cleaned, typed and tagged clean or rejected with reasons."""
    return _inputs(spark, root, allow_thousands).ledger


def unit_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Bank account key to business unit, with keys claimed by several units set aside as conflicts."""
    return _inputs(spark, root).mapping


def load_bank_statements(spark: SparkSession, root: str, allow_thousands: bool = False) -> DataFrame:
    """Bank lines cleaned, mapped to units and given one status each."""
    return _inputs(spark, root, allow_thousands).bank


def load_deposits(spark: SparkSession, root: str, allow_thousands: bool = False) -> DataFrame:
    """Deposit entries with aliases translated to ledger unit codes, parsed and given a status."""
    return _inputs(spark, root, allow_thousands).deposits


def ingest_health(spark: SparkSession, root: str) -> DataFrame:
    """Found, ingested and skipped rows per source."""
    fin = _inputs(spark, root)
    return C.ingest_health(fin.ledger, fin.bank, fin.deposits)


def mapping_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of cleaned bank lines that found a unit through the mapping."""
    return C.mapping_coverage(_inputs(spark, root).bank)


def ledger_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines exported again with changed values, first against latest version."""
    return C.ledger_corrections(read_table(spark, root, "ledger_lines"))


# ---- reconciliation ----------------------------------------------------------


def reconcile_ledger_bank(
    spark: SparkSession, root: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
) -> DataFrame:
    """Ledger against bank per entity, unit and cash group for one month."""
    return _inputs(spark, root).two_way(year, month)


def reconcile_three_way(
    spark: SparkSession, root: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
) -> DataFrame:
    """Ledger, bank and deposits per entity, unit and cash group for one month."""
    return _inputs(spark, root).three_way(year, month)


def reconcile_all_periods(spark: SparkSession, root: str) -> DataFrame:
    """Three-way reconciliation of every month with ledger data, in one plan keyed by period."""
    return _inputs(spark, root).three_way(None, None)


def filter_recon_view(
    spark: SparkSession, root: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH, view: str = "mismatch"
) -> DataFrame:
    """A month's three-way rows: all, matched, mismatched, or with a ledger/bank variance."""
    return R.filter_recon_view(_inputs(spark, root).three_way(year, month), view)


def query_recon_results(
    spark: SparkSession, root: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH, threshold: str = "1000.00"
) -> DataFrame:
    """Groups of a month whose absolute ledger/bank variance exceeds a threshold."""
    return R.groups_over_threshold(_inputs(spark, root).two_way(year, month), threshold)


def one_sided_groups(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Groups of a month seen only at the bank or only in the ledger."""
    return R.one_sided_groups(_inputs(spark, root).two_way(year, month))


def top_variances(
    spark: SparkSession, root: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH, n: int = 5
) -> DataFrame:
    """The n groups of a month with the largest absolute variance."""
    return R.top_variances(_inputs(spark, root).two_way(year, month), n)


def recon_totals(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Headline totals of a month's reconciliation."""
    return R.recon_totals(_inputs(spark, root).three_way(year, month))


def recon_match_rates(
    spark: SparkSession, root: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH, mode: str = "three_way"
) -> DataFrame:
    """Match and variance rates over groups carrying money."""
    fin = _inputs(spark, root)
    groups = fin.three_way(year, month) if mode == "three_way" else fin.two_way(year, month)
    return R.recon_match_rates(groups, mode)


def recon_digest(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """One-row digest of a month's two-way reconciliation."""
    return R.recon_digest(_inputs(spark, root).two_way(year, month))


# ---- line matching -----------------------------------------------------------


def match_transactions(spark: SparkSession, root: str, lag_days: int = 3) -> DataFrame:
    """Every ledger and bank line of all months with its match: one to one, as part of a lump sum, or none."""
    fin = _inputs(spark, root)
    return M.match_lines(*fin.lines_to_match(), lag_days).select("side", "line_id", "credit", "status", "bank_line_id")


def explain_variances(spark: SparkSession, root: str, lag_days: int = 3) -> DataFrame:
    """Monthly variance of each unit and cash group, split into late postings, journals and one-sided lines."""
    fin = _inputs(spark, root)
    return M.explain_variances(M.match_lines(*fin.lines_to_match(), lag_days))


def suggest_account_units(spark: SparkSession, root: str, lag_days: int = 3) -> DataFrame:
    """Likely units of the bank accounts that the unit mapping misses or disputes."""
    fin = _inputs(spark, root)
    return M.suggest_account_units(fin.ledger, fin.bank, lag_days)


def drill_down_transactions(
    spark: SparkSession, root: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
) -> DataFrame:
    """Ledger and bank lines behind why-questions about the month's varying groups."""
    fin = _inputs(spark, root)
    led, bank, _ = fin.slices(year, month)
    # Both slices feed the month's groups and the three line lookups: cleaned once.
    state_root(spark)
    led, bank = led.checkpoint(eager=True), bank.checkpoint(eager=True)
    # The month's groups feed numbering, resolution and both word tables: computed once and checkpointed.
    two = R.reconcile_two_way(led.filter(F.col("entity") != ""), bank).checkpoint(eager=True)
    resolved = D.resolve_questions(D.variance_questions(two), two)
    return D.drill_down(resolved, led, bank)


# ---- sinks -------------------------------------------------------------------


def publish_loads(spark: SparkSession, root: str, out_root: str, allow_thousands: bool = False) -> None:
    """Write the clean ledger, bank and deposit tables by year and month, and their quarantines by status.

    The ledger table is rebuilt from every export each run (latest export per
    line wins), so re-running on the same input rewrites identical partitions.
    """
    fin = _inputs(spark, root, allow_thousands)
    write_loaded(fin.ledger, out_root, "ledger")
    write_loaded(fin.bank, out_root, "bank")
    write_loaded(fin.deposits, out_root, "deposits")
    fin.mapping.coalesce(1).write.mode("overwrite").parquet(os.path.join(out_root, "unit_mapping"))


def backfill_all_periods(spark: SparkSession, root: str, out_path: str) -> None:
    """Write the three-way reconciliation of every month by year and month, replacing only recomputed months."""
    write_partitioned(reconcile_all_periods(spark, root), out_path, ["year", "month"])


def publish_recon_reports(
    spark: SparkSession, root: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH, out_dir: str | None = None
) -> DataFrame:
    """Write a month's core reports and one diagnostics file per non-empty reject set; return the manifest.

    Without ``out_dir`` the bundle goes to a new folder under the session's
    shared checkpoint folder.
    """
    if out_dir is None:
        out_dir = new_job_dirs(spark, "recon-reports")[1]
    fin = _inputs(spark, root)
    led = fin.ledger.persist(StorageLevel.MEMORY_AND_DISK)
    bank = fin.bank.persist(StorageLevel.MEMORY_AND_DISK)
    deps = fin.deposits.persist(StorageLevel.MEMORY_AND_DISK)
    monthly = A.monthly_credit(led)
    trends = A.top_trends(A.classify_trend(monthly, A.trend_window(monthly)))
    reports = [
        ("core/recon_summary.csv", fin.three_way(year, month), False),
        ("core/trend_decreasing.csv", trends.filter(F.col("direction") == "DECREASING"), True),
        ("core/trend_increasing.csv", trends.filter(F.col("direction") == "INCREASING"), True),
        ("core/round_amounts.csv", A.flag_round_amounts(led, year, month), False),
        ("core/bu_materiality.csv", A.unit_materiality(led, year, month), False),
    ]
    for source, df, statuses in (
        ("ledger", led, ("rejected",)),
        ("bank", bank, ("missing", "zero", "noise", "unmapped")),
        ("deposits", deps, ("missing", "no_token")),
    ):
        for st in statuses:
            reports.append((f"diagnostics/{safe_name(f'{source}_{st}')}.csv", df.filter(F.col("status") == st), False))
    try:
        return write_bundle(reports, out_dir)
    finally:
        for df in (led, bank, deps):
            df.unpersist()


def audit_file_layout(spark: SparkSession, root: str, layout: dict | None = None) -> DataFrame:
    """Every fault of the column-letter layout against the export files in ``root``."""
    pattern = "|".join(f"(?:{p})" for _, p in LA.DEFAULT_ROLES)
    files = LA.measure_files(spark, root, pattern)
    return LA.audit_file_layout(files, LA.roles_table(spark), LA.layout_table(spark, layout or LA.DEFAULT_LAYOUT))
