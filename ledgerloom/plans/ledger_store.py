"""A ledger table that takes in exports as they come: one row per line, stored by month.

Every refresh writes the months it touches into a folder of its own and then,
in one file, a new list of where each month now lies. Readers follow the newest
list, so they never see half a refresh, and one that died leaves the old table
as it was. Reading a month opens the files of that month only.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.ledger_changes import month_changes, versions_by_line
from ledgerloom.sources.checkpoints import stored

#: Months are numbered year * 100 + month; rejected lines, which have no month, are kept under 0.
_PLACES = "snapshot int, period int, version int, total decimal(28,2)"


class LedgerStore:
    """Clean ledger lines under ``path``, which any file system of the session may hold."""

    def __init__(self, spark: SparkSession, path: str, columns: T.StructType):
        self.spark, self.path, self.columns = spark, path, columns

    def places(self) -> dict[int, tuple[int, object]]:
        """Folder version and total credit of every month, by its number; one entry for each month of the ledger."""
        try:
            lists = self.spark.read.schema(_PLACES).parquet(os.path.join(self.path, "places"))
            newest = lists.where(F.col("snapshot") == lists.select(F.max("snapshot")).scalar()).collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {r["period"]: (r["version"], r["total"]) for r in newest if r["period"] is not None}

    def lines(self, periods: list[int] | None = None) -> DataFrame:
        """Lines of the given months, or of all months and the rejected ones."""
        places = self.places()
        chosen = [p for p in places if periods is None or p in periods]
        folders = [os.path.join(self.path, "lines", f"version={places[p][0]}", f"period={p}") for p in chosen]
        if not folders:
            return self.spark.createDataFrame([], self.columns)
        return self.spark.read.schema(self.columns).parquet(*folders)

    def month(self, year: int, month: int) -> DataFrame:
        return self.lines([year * 100 + month])

    def refresh(self, exported: DataFrame) -> tuple[DataFrame, list[int]]:
        """Take in cleaned versions of lines, one or more exports; (log of changed months, months that were rewritten).

        A version that is no later than the stored one of its line is ignored,
        so taking in an export again changes nothing.
        """
        places = self.places()
        old = self.lines()
        if places:
            old = old.join(exported.select("line_id").distinct(), "line_id", "left_semi")
        versions = stored(versions_by_line(old, exported))
        totals = self.spark.createDataFrame([(p, t) for p, (_, t) in places.items()], "period int, base decimal(28,2)")
        log = month_changes(versions, totals).checkpoint()

        last = versions.where("is_last AND moved")
        periods = last.select(F.explode(F.array("period", "stored_period")).alias("p")).where("p IS NOT NULL").distinct()
        touched = sorted(r["p"] for r in periods.collect())  # at most one for each month of the ledger
        if not touched:
            return log, []
        number = 1 + max((v for v, _ in places.values()), default=0)
        kept = self.lines(touched).join(last.select("line_id"), "line_id", "left_anti")
        period = F.when(F.col("status") == "clean", F.col("year") * 100 + F.col("month")).otherwise(0)
        rows = kept.unionByName(last.select(*self.columns.names)).withColumn("period", period.cast("int"))
        folder = os.path.join(self.path, "lines", f"version={number}")
        # A folder of this number without a list that names it was left by a refresh that died.
        rows.hint("rebalance", "period").write.mode("overwrite").partitionBy("period").parquet(folder)
        written = self.spark.read.schema(T.StructType([*self.columns, T.StructField("period", T.IntegerType())])).parquet(folder)
        sums = {r["period"]: r["total"] for r in written.groupBy("period").agg(F.sum("credit").cast("decimal(28,2)").alias("total")).collect()}
        now = {p: place for p, place in places.items() if p not in touched} | {p: (number, total) for p, total in sums.items()}
        listed = [(number, p, version, total) for p, (version, total) in now.items()] or [(number, None, number, None)]
        self.spark.createDataFrame(listed, _PLACES).coalesce(1).write.mode("append").parquet(os.path.join(self.path, "places"))
        return log, [p for p in touched if p]
