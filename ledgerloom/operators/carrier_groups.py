"""Carrier groups: named lists of carriers used to pick the entities of a reconciliation.

Members are written with other punctuation and case than the ledger, so they
are matched on a punctuation-blind key. The group table is a small fixed
lookup; the ledger side is reduced to its distinct entities before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.functions.columns import ORIGINATOR_TOKEN, entity_key, trim_padding


def _members(col: str = "members"):
    trimmed = F.transform(F.col(col), lambda m: trim_padding(m))
    return F.array_distinct(F.filter(trimmed, lambda m: m.isNotNull() & (m != "")))


def validate_carrier_groups(groups: DataFrame) -> DataFrame:
    """Per group: blank_name, not_a_list, empty_list or ok; the definition is valid only when every group is ok.

    ``file_valid`` is a window over the whole (fixed, small) definition table.
    """
    n = F.coalesce(F.size(_members()), F.lit(0)).cast("int")
    status = (
        F.when(trim_padding("group_name") == "", "blank_name")
        .when(F.col("members").isNull(), "not_a_list")
        .when(n == 0, "empty_list")
        .otherwise("ok")
    )
    df = groups.select("group_name", status.alias("status"), n.alias("n_members"))
    return df.withColumn("file_valid", F.bool_and(F.col("status") == "ok").over(Window.partitionBy()))


def group_member_keys(groups: DataFrame) -> DataFrame:
    """(group_name, member_key) for usable groups: trimmed names, non-empty keys, each key once per group."""
    usable = groups.filter((trim_padding("group_name") != "") & F.col("members").isNotNull())
    keys = F.array_distinct(
        F.filter(F.transform(F.col("members"), lambda m: entity_key(m)), lambda k: k != "")
    )
    return usable.select(trim_padding("group_name").alias("group_name"), F.explode(keys).alias("member_key")).distinct()


def entity_index(ledger: DataFrame) -> DataFrame:
    """entity_key to the greatest distinct clean ledger entity having it."""
    ents = ledger.filter(F.col("status") == "clean").select("entity").distinct()
    return ents.groupBy(entity_key("entity").alias("member_key")).agg(F.max("entity").alias("matched_entity"))


def resolve_carrier_groups(groups: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each member key with its matched ledger entity (or null) and the group's state: all, some or none."""
    members = group_member_keys(groups)
    matched = members.join(entity_index(ledger), "member_key", "left")
    w = Window.partitionBy("group_name")
    hit = F.col("matched_entity").isNotNull()
    status = (
        F.when(F.bool_and(hit).over(w), "all").when(F.bool_or(hit).over(w), "some").otherwise("none")
    )
    return matched.select("group_name", "member_key", "matched_entity", status.alias("group_status"))


def group_entities(resolved: DataFrame, group_name: str) -> DataFrame:
    """Distinct matched entities of one group."""
    return (
        resolved.filter((F.col("group_name") == group_name) & F.col("matched_entity").isNotNull())
        .select(F.col("matched_entity").alias("entity"))
        .distinct()
    )


def skipped_entities(
    resolved: DataFrame, ledger: DataFrame, group_name: str, year: int, month: int, token: str = ORIGINATOR_TOKEN
) -> DataFrame:
    """Selected entities with no clean, token-bearing ledger line in the month."""
    ents = group_entities(resolved, group_name)
    present = ledger.filter(
        (F.col("status") == "clean") & (F.col("year") == year) & (F.col("month") == month)
        & F.col("remarks").contains(token)
    ).select("entity")
    return ents.join(present, "entity", "left_anti").select(F.lit(group_name).alias("group_name"), "entity")
