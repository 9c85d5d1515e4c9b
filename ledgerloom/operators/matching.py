"""Match bank deposits to ledger lines one by one, explain what stays apart, and suggest units for unmapped accounts.

A bank line fits a ledger line of equal unit, remarks and credit that is dated
up to ``lag_days`` days earlier. Bank lines choose in order of date, and always
the earliest ledger line that is free. Lines of one day and equal content differ
in their number only, so the order of choice is settled on counts of lines a
day. Only these counts pass through Python, sorted, one row after another; no
cash group is gathered, however many lines it has.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.functions.columns import ORIGINATOR_TOKEN, money_total, to_total
from ledgerloom.operators.util import union_all
from ledgerloom.sources.checkpoints import stored
from ledgerloom.workers import ship_package


def _pairings(lag_days: int):
    """Pair sorted (key, day, side, n) rows, the ledger's (side 0) before the bank's of a day.

    A result row says that ``n`` lines of a ledger day, from number ``ledger_first`` on, go to as many of a bank day.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, free = None, deque()
        for batch in batches:
            out = []
            for key, day, side, n in zip(*(batch.column(c).to_pylist() for c in ("key", "day", "side", "n"))):
                if key != current:
                    current, free = key, deque()
                if side == 0:
                    free.append([day, 0, n])
                    continue
                while free and free[0][0] < day - lag_days:
                    free.popleft()
                taken = 0
                while free and taken < n:
                    first = free[0]
                    some = min(n - taken, first[2])
                    out.append((key, first[0], first[1], day, taken, some))
                    first[1] += some
                    first[2] -= some
                    taken += some
                    if not first[2]:
                        free.popleft()
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)],
                                                 ["key", "ledger_day", "ledger_first", "bank_day", "bank_first", "n"])

    return run


def pair_in_order(ledger: DataFrame, bank: DataFrame, lag_days: int) -> DataFrame:
    """(ledger_id, bank_id, ledger_date, bank_date) of the pairs that bank items choose in order.

    Both frames have ``id``, ``bu``, ``remarks``, ``credit`` and ``txn_date``; items of equal date follow ``id``.
    """
    ship_package(ledger.sparkSession)

    def numbered(df: DataFrame) -> DataFrame:
        # A digest stands for the whole content, which may hold long memos.
        key = F.unhex(F.md5(F.to_json(F.struct("bu", "remarks", F.col("credit").cast("decimal(28,2)").alias("credit")))))
        # Neither is ever null. Saying so keeps joins from filtering them, so that all uses share one shuffle.
        day = F.coalesce(F.unix_date("txn_date"), F.lit(0)).cast("long")
        rows = df.select("id", F.coalesce(key, F.lit(b"")).alias("key"), day.alias("day"))
        return rows.withColumn("number", F.row_number().over(Window.partitionBy("key", "day").orderBy("id")) - 1)

    led, bnk = numbered(ledger), numbered(bank)
    # Counts come from the numbered rows, which lie together by content and day.
    counted = lambda rows, side: rows.groupBy("key", "day").agg((F.max("number") + 1).cast("long").alias("n")).withColumn("side", F.lit(side))
    counts = counted(led, 0).unionByName(counted(bnk, 1))
    runs = counts.repartition("key").sortWithinPartitions("key", "day", "side").mapInArrow(
        _pairings(lag_days), "key binary, ledger_day long, ledger_first long, bank_day long, bank_first long, n long")
    # A ledger day has one run for each bank day that takes from it, so ledger rows meet a few runs where they lie.
    led = led.select("key", F.col("day").alias("ledger_day"), F.col("number").cast("long").alias("place"), F.col("id").alias("ledger_id"))
    place = F.col("place") - F.col("ledger_first")
    taken = led.join(runs, ["key", "ledger_day"]).where((place >= 0) & (place < F.col("n"))).select(
        "key", "ledger_day", "bank_day", "ledger_id", (F.col("bank_first") + place).alias("bank_number"))
    bnk = bnk.select("key", F.col("day").alias("bank_day"), F.col("number").cast("long").alias("bank_number"), F.col("id").alias("bank_id"))
    both = taken.join(bnk, ["key", "bank_day", "bank_number"])
    return both.select("ledger_id", "bank_id", F.date_from_unix_date(F.col("ledger_day").cast("int")).alias("ledger_date"),
                       F.date_from_unix_date(F.col("bank_day").cast("int")).alias("bank_date"))


def match_lines(ledger: DataFrame, bank: DataFrame, lag_days: int = 3) -> DataFrame:
    """Every clean originator line of both sides with its match.

    Single ledger lines are matched first ('matched'). Bank lines left then take
    lumps: all ledger lines left of one unit, remarks and date, two at least,
    whose sum is the bank's credit ('lump_sum'). A line left over is 'partial' if
    the other side has one of equal unit and remarks within the same days, else
    'unmatched'. ``other_date`` is the date of the match.
    """
    def scoped(df: DataFrame, id_col: str, txn_type: F.Column) -> DataFrame:
        rows = df.where((F.col("status") == "clean") & F.col("remarks").contains(ORIGINATOR_TOKEN))
        return stored(rows.select(F.col(id_col).alias("id"), "bu", "remarks", "txn_date", "credit", txn_type.alias("txn_type")))

    led = scoped(ledger, "line_id", F.col("txn_type"))
    bnk = scoped(bank, "bank_line_id", F.lit(None).cast("string"))

    single = stored(pair_in_order(led, bnk, lag_days))
    of_ledger = single.select(F.col("ledger_id").alias("id"), F.col("bank_id").alias("bank_line_id"), F.col("bank_date").alias("other_date"))
    of_bank = lambda found: found.select(F.col("bank_id").alias("id"), F.col("bank_id").alias("bank_line_id"), F.col("ledger_date").alias("other_date"))
    # Each side meets its matches once; a line without one has no other date.
    led, bnk = stored(led.join(of_ledger, "id", "left")), stored(bnk.join(of_bank(single), "id", "left"))
    led_left, bnk_left = (side.where("other_date IS NULL").drop("bank_line_id", "other_date") for side in (led, bnk))

    day = ["bu", "remarks", "txn_date"]
    lumps = led_left.groupBy(*day).agg(F.sum("credit").alias("credit"), F.count(F.lit(1)).alias("lines"), F.min("id").alias("id"))
    lumps = stored(lumps.where("lines > 1").drop("lines"))
    lumped = stored(pair_in_order(lumps, bnk_left, lag_days))
    taken = lumps.select("id", *day).join(lumped.select(F.col("ledger_id").alias("id"), "bank_id", "bank_date"), "id").drop("id")

    def matched(rows: DataFrame, side: str, status: str) -> DataFrame:
        return rows.where("other_date IS NOT NULL").withColumn("side", F.lit(side)).withColumn("status", F.lit(status))

    # Lines left meet the lumps once; a ledger day has one lump at most.
    led_left = stored(led_left.join(taken.withColumnsRenamed({"bank_id": "bank_line_id", "bank_date": "other_date"}), day, "left"))
    bnk_left = stored(bnk_left.join(of_bank(lumped), "id", "left"))
    led_over, bnk_over = (side.where("other_date IS NULL").drop("bank_line_id", "other_date") for side in (led_left, bnk_left))
    near = lambda sign: F.explode(F.transform(F.sequence(F.lit(0), F.lit(lag_days)), lambda i: F.date_add("txn_date", sign * i)))
    # Days with a line left over, each spread over the days on which it could meet one of the other side.
    by_bank = bnk_over.select("bu", "remarks", near(-1).alias("txn_date")).distinct().withColumn("near", F.lit(True))
    by_ledger = led_over.select("bu", "remarks", near(1).alias("txn_date")).distinct().withColumn("near", F.lit(True))

    def left_over(rows: DataFrame, side: str, others: DataFrame) -> DataFrame:
        status = F.when(F.col("near"), "partial").otherwise("unmatched")
        return rows.join(others, day, "left").withColumn("side", F.lit(side)).withColumn("status", status).withColumn(
            "bank_line_id", F.lit(None).cast("long")).withColumn("other_date", F.lit(None).cast("date"))

    cols = ["side", F.col("id").alias("line_id"), "bu", "remarks", "txn_date", "txn_type", "credit", "status", "bank_line_id", "other_date"]
    return union_all([df.select(*cols) for df in (
        matched(led, "ledger", "matched"), matched(bnk, "bank", "matched"),
        matched(led_left, "ledger", "lump_sum"), matched(bnk_left, "bank", "lump_sum"),
        left_over(led_over, "ledger", by_bank), left_over(bnk_over, "bank", by_ledger),
    )])


def explain_variances(lines: DataFrame) -> DataFrame:
    """Ledger less bank per month, unit and remarks, split into its causes, from the lines of ``match_lines``.

    ``timing`` is money that the other side shows in another month. It adds up to
    0 over all months of a unit and remarks, and the variance is ``timing`` +
    ``journals`` + ``ledger_only`` - ``bank_only`` on every row.
    """
    is_ledger, left = F.col("side") == "ledger", F.col("bank_line_id").isNull()
    moved = ~left & (F.trunc("txn_date", "month") != F.trunc("other_date", "month"))
    journal = F.coalesce(F.col("txn_type") == "Journal", F.lit(False))
    total = lambda condition: money_total(F.when(condition, F.col("credit")))
    sums = lines.groupBy(F.year("txn_date").alias("year"), F.month("txn_date").alias("month"), "bu", "remarks").agg(
        total(is_ledger).alias("ledger_total"), total(~is_ledger).alias("bank_total"),
        total(is_ledger & moved).alias("_later"), total(~is_ledger & moved).alias("_earlier"),
        total(is_ledger & left & journal).alias("journals"), total(is_ledger & left & ~journal).alias("ledger_only"),
        total(~is_ledger & left).alias("bank_only"))
    return sums.select(
        "year", "month", "bu", "remarks", "ledger_total", "bank_total",
        to_total(F.col("ledger_total") - F.col("bank_total")).alias("variance"),
        to_total(F.col("_later") - F.col("_earlier")).alias("timing"), "journals", "ledger_only", "bank_only")


def suggest_account_units(ledger: DataFrame, bank: DataFrame, lag_days: int = 3) -> DataFrame:
    """Units for accounts that the mapping misses or disputes, by how many of their deposits ledger lines of a unit agree with.

    A deposit agrees with a clean ledger line of equal remarks and credit dated up
    to ``lag_days`` days earlier. It counts once for each unit. An account that no
    ledger line supports has one row without a unit.
    """
    open_lines = bank.where(F.col("status") == "unmapped").select("account_key", "bank_line_id", "remarks", "credit", "txn_date")
    sizes = open_lines.groupBy("account_key").agg(F.count(F.lit(1)).alias("n_lines"))
    earlier = F.explode(F.transform(F.sequence(F.lit(0), F.lit(lag_days)), lambda i: F.date_sub("txn_date", i)))
    asked = open_lines.where(F.col("remarks").contains(ORIGINATOR_TOKEN)).select(
        "account_key", "bank_line_id", "remarks", "credit", earlier.alias("txn_date"))
    known = ledger.where(F.col("status") == "clean").select("remarks", "credit", "txn_date", "bu").distinct()
    votes = asked.join(known, ["remarks", "credit", "txn_date"]).select("account_key", "bank_line_id", "bu").distinct()
    support = votes.groupBy("account_key", "bu").agg(F.count(F.lit(1)).alias("n_supported"))
    ranked = F.row_number().over(Window.partitionBy("account_key").orderBy(F.desc("n_supported"), "bu"))
    return sizes.join(support, "account_key", "left").select(
        "account_key", F.coalesce("n_supported", F.lit(0).cast("long")).alias("n_supported"), "bu", "n_lines").withColumn(
        "rank", ranked).select("account_key", "rank", "bu", "n_lines", "n_supported")
