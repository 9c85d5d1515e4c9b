"""Rule matching: bank and ledger credit totals per substring rule.

A rule line is ``account,remarks_1,remarks_2,remarks_3,bu,carrier``. Bank
credit counts toward slot K of a rule when the account name contains the
account pattern and the remarks contain remarks pattern K; ledger credit counts
when the class name contains the unit pattern and the entity the carrier
pattern. Matching ignores case and a blank pattern matches everything (a blank
remarks slot is skipped).

Both sides are first reduced to their distinct match keys with summed credit
(a partial aggregate), and only those keys meet the broadcast rule table in a
nested-loop ``contains`` join, so the theta join costs keys x rules, not
lines x rules. The rule table is broadcast in pieces of bounded size (one
piece for any ordinary rule file), so the join never becomes a cartesian product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import money_total, parse_amounts, to_total, trim_padding
from ledgerloom.operators.cleaning import latest_ledger_lines
from ledgerloom.operators.util import broadcast_chunks, union_all

RULE_BROADCAST_ROWS = 100_000
FIELDS = ("account_pattern", "remarks_1", "remarks_2", "remarks_3", "bu_pattern", "carrier_pattern")


def parse_rules(rules: DataFrame) -> DataFrame:
    """Non-blank rule lines split on every comma into six trimmed fields (missing fields blank)."""
    live = rules.filter(trim_padding("line") != "")
    parts = F.split("line", ",")
    cols = [
        F.coalesce(trim_padding(F.try_element_at(parts, F.lit(i + 1))), F.lit("")).alias(name)
        for i, name in enumerate(FIELDS)
    ]
    return live.select(F.col("line_no").alias("rule_id"), *cols)


def _text(c: str) -> F.Column:
    return F.upper(F.coalesce(F.col(c), F.lit("")))


def rule_bank_totals(rules: DataFrame, bank_raw: DataFrame) -> DataFrame:
    """slot1..slot3 bank totals per rule_id (only rules with a match appear)."""
    bank = bank_raw.dropDuplicates(["bank_line_id"])
    keys = bank.groupBy(_text("account_name").alias("acct"), _text("remarks").alias("rem")).agg(
        money_total(parse_amounts("credit", allow_thousands=True)).alias("credit")
    )
    slots = rules.select(
        "rule_id", F.upper("account_pattern").alias("p_acct"),
        F.posexplode(F.array(F.upper("remarks_1"), F.upper("remarks_2"), F.upper("remarks_3"))).alias("slot", "p_rem"),
    ).filter(F.col("p_rem") != "")
    cond = F.col("acct").contains(F.col("p_acct")) & F.col("rem").contains(F.col("p_rem"))
    hits = union_all([keys.join(piece, cond) for piece in broadcast_chunks(slots, RULE_BROADCAST_ROWS, "rule_id")])
    return hits.groupBy("rule_id").agg(
        *[money_total(F.when(F.col("slot") == k, F.col("credit"))).alias(f"slot{k + 1}_total") for k in range(3)]
    )


def rule_ledger_totals(rules: DataFrame, ledger_raw: DataFrame, mode: str = "with_journals") -> DataFrame:
    """cash, journal and all-type ledger totals per rule_id (only rules with a match appear)."""
    led = latest_ledger_lines(ledger_raw, ["class_name", "entity", "credit", "txn_type"])
    keys = led.groupBy(_text("class_name").alias("cls"), _text("entity").alias("ent"), F.col("txn_type")).agg(
        money_total(parse_amounts("credit", allow_thousands=True)).alias("credit")
    )
    pats = rules.select("rule_id", F.upper("bu_pattern").alias("p_bu"), F.upper("carrier_pattern").alias("p_car"))
    cond = F.col("cls").contains(F.col("p_bu")) & F.col("ent").contains(F.col("p_car"))
    hits = union_all([keys.join(piece, cond) for piece in broadcast_chunks(pats, RULE_BROADCAST_ROWS, "rule_id")])
    cash = money_total(F.when(F.col("txn_type") == "Cash Receipt", F.col("credit")))
    if mode == "with_journals":
        journal = money_total(F.when(F.col("txn_type") == "Journal", F.col("credit")))
        total = money_total("credit")
    elif mode == "cash_only":
        journal = F.lit(0).cast("decimal(28,2)")
        total = cash
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return hits.groupBy("rule_id").agg(
        cash.alias("cash_total"), journal.alias("journal_total"), total.alias("ledger_total")
    )


def rule_reconcile(rules_raw: DataFrame, bank_raw: DataFrame, ledger_raw: DataFrame, mode: str = "with_journals") -> DataFrame:
    """One row per rule: slot totals, bank total, cash, journal and ledger totals and their difference."""
    rules = parse_rules(rules_raw)
    bank = rule_bank_totals(rules, bank_raw)
    led = rule_ledger_totals(rules, ledger_raw, mode)
    j = rules.join(bank, "rule_id", "left").join(led, "rule_id", "left")
    zero = F.lit(0).cast("decimal(28,2)")
    z = {c: to_total(F.coalesce(F.col(c), zero)) for c in
         ("slot1_total", "slot2_total", "slot3_total", "cash_total", "journal_total", "ledger_total")}
    bank_total = to_total(z["slot1_total"] + z["slot2_total"] + z["slot3_total"])
    return j.select(
        F.col("rule_id").cast("int").alias("rule_id"),
        F.upper("bu_pattern").alias("bu"), F.upper("carrier_pattern").alias("carrier"),
        z["slot1_total"].alias("slot1_total"), z["slot2_total"].alias("slot2_total"), z["slot3_total"].alias("slot3_total"),
        bank_total.alias("bank_total"),
        z["cash_total"].alias("cash_total"), z["journal_total"].alias("journal_total"), z["ledger_total"].alias("ledger_total"),
        to_total(z["ledger_total"] - bank_total).alias("difference"),
    )


def merge_rule_accounts(results: DataFrame) -> DataFrame:
    """One row per (bu, carrier): bank columns summed over its rules, ledger columns from the smallest rule_id."""
    a = results.groupBy("bu", "carrier").agg(
        F.count(F.lit(1)).cast("int").alias("n_rules"),
        *[money_total(c).alias(c) for c in ("slot1_total", "slot2_total", "slot3_total", "bank_total")],
        F.min_by(F.struct("cash_total", "journal_total", "ledger_total"), "rule_id").alias("l"),
    )
    return a.select(
        "bu", "carrier", "n_rules", "slot1_total", "slot2_total", "slot3_total", "bank_total",
        F.col("l.cash_total").alias("cash_total"), F.col("l.journal_total").alias("journal_total"),
        F.col("l.ledger_total").alias("ledger_total"),
        to_total(F.col("l.ledger_total") - F.col("bank_total")).alias("difference"),
    )


def rule_run_counts(rules_raw: DataFrame, bank_raw: DataFrame, ledger_raw: DataFrame) -> DataFrame:
    """Bank rows, ledger rows and rules of a run, each input counted once, in a single aggregate."""
    tagged = (
        bank_raw.select(F.lit("bank").alias("src"), F.col("bank_line_id").alias("id"), F.lit(True).alias("live"))
        .unionByName(ledger_raw.select(F.lit("ledger").alias("src"), F.col("line_id").alias("id"), F.lit(True).alias("live")))
        .unionByName(rules_raw.select(F.lit("rule").alias("src"), F.col("line_no").cast("long").alias("id"),
                                      (trim_padding("line") != "").alias("live")))
    )
    return tagged.agg(
        F.count_distinct(F.when(F.col("src") == "bank", F.col("id"))).alias("bank_rows"),
        F.count_distinct(F.when(F.col("src") == "ledger", F.col("id"))).alias("ledger_rows"),
        F.count_if((F.col("src") == "rule") & F.col("live")).alias("rule_count"),
    )
