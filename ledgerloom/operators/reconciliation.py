"""Two-way and three-way reconciliation of ledger, bank and deposits.

Scoping rule: entity E's bank (and deposit) rows are those whose unit is one of
E's ledger units *and* whose remarks are one of E's ledger remarks, the two
tested independently. A bank row can therefore serve several entities, and an
unseen (unit, remarks) combination inside both sets shows up as a bank-only group.

The plan never loops over entities. Each side is aggregated to (period, bu,
remarks) first; entities are attached through distinct (entity, remarks) pairs
and then kept only where (entity, bu) is one of the entity's units. The period
columns are join keys throughout, so one plan reconciles one month or all of
them, and every shuffle runs on compact pre-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.functions.columns import ORIGINATOR_TOKEN, money_total, to_total
from ledgerloom.sources.checkpoints import state_root

PERIOD = ("year", "month")
GROUP = ("entity", "bu", "remarks")


def scope_rows(
    df: DataFrame,
    year: int | None = None,
    month: int | None = None,
    token: str | None = ORIGINATOR_TOKEN,
    entity_col: str | None = None,
) -> DataFrame:
    """Clean rows of one period (or all when year/month are None) that carry the token."""
    cond = F.col("status") == "clean"
    if year is not None:
        cond = cond & (F.col("year") == year)
    if month is not None:
        cond = cond & (F.col("month") == month)
    if token is not None:
        cond = cond & F.col("remarks").contains(token)
    if entity_col is not None:
        cond = cond & (F.col(entity_col) != "")
    return df.filter(cond & F.col("year").isNotNull())


class ScopedLedger:
    """Ledger totals per (period, entity, bu, remarks) and the entity scoping sets.

    The totals feed the ledger side and both scoping sets, so they are
    checkpointed: ledger lines are cleaned and aggregated once.
    """

    def __init__(self, ledger_scoped: DataFrame):
        keys = [*PERIOD, *GROUP]
        state_root(ledger_scoped.sparkSession)
        self.totals = ledger_scoped.groupBy(*keys).agg(money_total("credit").alias("ledger_total")).checkpoint(eager=True)
        self.entity_remarks = self.totals.select(*PERIOD, "entity", "remarks").distinct()
        self.entity_units = self.totals.select(*PERIOD, "entity", "bu").distinct()

    def attach(self, side: DataFrame, amount: str, name: str) -> DataFrame:
        """Counterparty totals per (period, bu, remarks), given to every entity whose scope holds both."""
        agg = side.groupBy(*PERIOD, "bu", "remarks").agg(money_total(amount).alias(name))
        by_remarks = agg.join(self.entity_remarks, [*PERIOD, "remarks"], "inner")
        return by_remarks.join(self.entity_units, [*PERIOD, "entity", "bu"], "left_semi")


def reconcile_two_way(ledger_scoped: DataFrame, bank_scoped: DataFrame) -> DataFrame:
    """Ledger against bank per (entity, period, bu, remarks); variance = ledger - bank."""
    led = ScopedLedger(ledger_scoped)
    return _two_way(led, bank_scoped)


def _two_way(led: ScopedLedger, bank_scoped: DataFrame) -> DataFrame:
    bank = led.attach(bank_scoped, "credit", "bank_total")
    keys = [*PERIOD, *GROUP]
    j = led.totals.join(bank, keys, "full")
    zero = F.lit(0).cast("decimal(28,2)")
    lt = F.coalesce("ledger_total", zero)
    bt = F.coalesce("bank_total", zero)
    return j.select(
        "entity", "year", "month", "bu", "remarks",
        to_total(lt).alias("ledger_total"),
        to_total(bt).alias("bank_total"),
        to_total(lt - bt).alias("variance"),
    )


def reconcile_three_way(ledger_scoped: DataFrame, bank_scoped: DataFrame, deposits_scoped: DataFrame) -> DataFrame:
    """Ledger, bank and deposits per group; 'Match' only when all three totals are equal."""
    led = ScopedLedger(ledger_scoped)
    two = _two_way(led, bank_scoped).drop("variance")
    dep = led.attach(deposits_scoped, "amount", "deposits_total")
    keys = [*PERIOD, *GROUP]
    j = two.join(dep, keys, "full")
    zero = F.lit(0).cast("decimal(28,2)")
    lt, bt, dt = (F.coalesce(c, zero) for c in ("ledger_total", "bank_total", "deposits_total"))
    return j.select(
        "entity", "year", "month", "bu", "remarks",
        to_total(lt).alias("ledger_total"),
        to_total(bt).alias("bank_total"),
        to_total(dt).alias("deposits_total"),
        F.when((lt == bt) & (bt == dt), "Match").otherwise("Mismatch").alias("result"),
    )


def with_variance(three_way: DataFrame) -> DataFrame:
    return three_way.withColumn("variance", to_total(F.col("ledger_total") - F.col("bank_total")))


def filter_recon_view(three_way: DataFrame, view: str = "all") -> DataFrame:
    """All rows, matched rows, mismatched rows, or rows whose ledger and bank totals differ."""
    df = with_variance(three_way).select(
        "entity", "bu", "remarks", "ledger_total", "bank_total", "deposits_total", "variance", "result"
    )
    if view == "all":
        return df
    if view == "match":
        return df.filter(F.col("result") == "Match")
    if view == "mismatch":
        return df.filter(F.col("result") == "Mismatch")
    if view == "variance":
        return df.filter(F.col("variance") != 0)
    raise ValueError(f"unknown view {view!r}")


def groups_over_threshold(two_way: DataFrame, threshold: str | float = "1000.00") -> DataFrame:
    """Groups whose absolute variance is strictly greater than the threshold."""
    abs_var = to_total(F.abs("variance"))
    return two_way.filter(abs_var > F.lit(threshold).cast("decimal(28,2)")).select(
        "entity", "bu", "remarks", "ledger_total", "bank_total", "variance", abs_var.alias("abs_variance")
    )


def one_sided_groups(two_way: DataFrame) -> DataFrame:
    """Groups with a zero ledger total (bank_only) or a zero bank total (ledger_only); tested by value."""
    cols = ["entity", "bu", "remarks"]
    tail = ["ledger_total", "bank_total", "variance"]
    bank_only = two_way.filter(F.col("ledger_total") == 0).select(*cols, F.lit("bank_only").alias("side"), *tail)
    ledger_only = two_way.filter(F.col("bank_total") == 0).select(*cols, F.lit("ledger_only").alias("side"), *tail)
    return bank_only.unionByName(ledger_only)


def top_variances(two_way: DataFrame, n: int = 5) -> DataFrame:
    """The n groups with the largest absolute variance; ties by entity, bu, remarks.

    Ranked within each period, so a backfill of many months gives each month its own list.
    """
    w = Window.partitionBy(*PERIOD).orderBy(F.abs("variance").desc(), "entity", "bu", "remarks")
    return (
        two_way.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("rank", "entity", "bu", "remarks", "ledger_total", "bank_total", "variance")
    )


def _pct(num: F.Column, den: F.Column) -> F.Column:
    """num / den * 100 as double; 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double") * 100.0)


def recon_totals(three_way: DataFrame) -> DataFrame:
    """Headline totals: source sums, deposit coverage, match counts and total variance.

    The three-way result holds every two-way group; the groups it adds are
    deposit-only, with zero ledger and bank totals, so the two-way variance and
    its ledger total come out of the same single aggregate.
    """
    a = three_way.agg(
        money_total("ledger_total").alias("ledger_total"),
        money_total("bank_total").alias("bank_total"),
        money_total("deposits_total").alias("deposits_total"),
        F.count_if(F.col("result") == "Match").alias("match_count"),
        F.count_if(F.col("result") == "Mismatch").alias("mismatch_count"),
        money_total(F.col("ledger_total") - F.col("bank_total")).alias("total_variance"),
    )
    return a.select(
        "ledger_total", "bank_total", "deposits_total",
        _pct(F.col("deposits_total"), F.col("bank_total")).alias("coverage_pct"),
        "match_count", "mismatch_count",
        _pct(F.col("match_count"), F.col("match_count") + F.col("mismatch_count")).alias("match_pct"),
        "total_variance",
        _pct(F.col("total_variance"), F.col("ledger_total")).alias("variance_pct"),
    )


def recon_match_rates(groups: DataFrame, mode: str = "three_way") -> DataFrame:
    """Match and variance rates over groups that carry any money."""
    money = F.abs("ledger_total") + F.abs("bank_total")
    if mode == "three_way":
        money = money + F.abs("deposits_total")
        eligible = money != 0
        a = groups.agg(
            F.count_if(eligible).alias("eligible_groups"),
            F.count_if(eligible & (F.col("result") == "Match")).alias("matched_groups"),
            F.count_if(eligible & (F.col("result") == "Mismatch")).alias("mismatched_groups"),
        )
        rate = _pct(F.col("matched_groups"), F.col("eligible_groups"))
        return a.select(
            "eligible_groups", "matched_groups", "mismatched_groups",
            rate.alias("match_rate"),
            F.col("mismatched_groups").alias("variance_groups"),
            F.when(F.col("eligible_groups") == 0, F.lit(0.0)).otherwise(100.0 - rate).alias("variance_rate"),
        )
    if mode == "two_way":
        eligible = money != 0
        a = groups.agg(
            F.count_if(eligible).alias("eligible_groups"),
            F.count_if(eligible & (F.col("variance") != 0)).alias("variance_groups"),
        )
        rate = _pct(F.col("variance_groups"), F.col("eligible_groups"))
        return a.select(
            "eligible_groups",
            (F.col("eligible_groups") - F.col("variance_groups")).alias("matched_groups"),
            F.col("variance_groups").alias("mismatched_groups"),
            F.when(F.col("eligible_groups") == 0, F.lit(0.0)).otherwise(100.0 - rate).alias("match_rate"),
            "variance_groups",
            rate.alias("variance_rate"),
        )
    raise ValueError(f"unknown mode {mode!r}")


def recon_digest(two_way: DataFrame) -> DataFrame:
    """One-row digest of a two-way result."""
    a = two_way.agg(
        money_total("ledger_total").alias("ledger_total"),
        money_total("bank_total").alias("bank_total"),
        money_total("variance").alias("total_variance"),
        F.count(F.lit(1)).alias("n_groups"),
        F.count_if(F.col("variance") == 0).alias("n_matched"),
        F.count_if(F.col("variance") != 0).alias("n_varying"),
        F.count_if(F.col("ledger_total") == 0).alias("n_bank_only"),
        F.count_if(F.col("bank_total") == 0).alias("n_ledger_only"),
    )
    return a.select(
        "ledger_total", "bank_total", "total_variance",
        _pct(F.col("total_variance"), F.col("ledger_total")).alias("variance_pct"),
        "n_groups", "n_matched", "n_varying", "n_bank_only", "n_ledger_only",
    )
