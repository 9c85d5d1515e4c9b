"""Small planning helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.sources.checkpoints import state_root


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Above the bound the frame is
    returned unchanged and the join falls back to a shuffle join, which adaptive
    execution may still turn into a broadcast from measured sizes.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def ordered_index(df: DataFrame, order: list[str], name: str, partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` without moving them all into one task.

    Rows are range-partitioned and sorted on ``order``, numbered within their
    partition, and shifted by the row count of all earlier partitions (a table
    with one row per partition, broadcast). Ties in ``order`` must not exist.
    The partitioned rows are checkpointed with their partition number, so
    both uses see the same partitioning whatever adaptive execution does.
    """
    state_root(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parted = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    local = parted.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = parted.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                            F.lit(0)).alias("_off")
    )
    out = local.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_off") + F.col("_local")).cast("long")).drop("_part", "_local", "_off")


def running_sum(df: DataFrame, keys: list[str], order: str, value: str, name: str,
                bucket: int = 65536) -> DataFrame:
    """Add ``name`` = sum of ``value`` over the rows with the same ``keys`` and ``order`` at or before this row's.

    A plain window would put every row of a key (say, one huge file) into one
    task. Here an integer ``order`` (unique within a key) is cut into buckets of
    ``bucket`` consecutive values: each bucket sums its own rows with a window,
    and the totals of the earlier buckets of the same key (a table of one row
    per key and bucket) are added back. Buckets come from the data, so the
    result does not depend on how partitions are planned.
    """
    b = F.floor(F.col(order) / bucket)
    rows = df.withColumn("_bucket", b)
    upto = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.withColumn("_local", F.sum(value).over(upto))
    per_bucket = rows.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_s"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, "_bucket", F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_off"))
    out = local.join(offsets, [*keys, "_bucket"])
    return out.withColumn(name, F.col("_off") + F.col("_local")).drop("_bucket", "_local", "_off")


def broadcast_chunks(df: DataFrame, max_rows: int, key: str) -> list[DataFrame]:
    """``df`` as broadcast pieces of at most about ``max_rows`` rows each (split on a hash of ``key``).

    For theta joins (substring tests) that have no shuffle form: joining each
    broadcast piece and taking the union is exact and never falls back to a
    cartesian product, however large the small side grows.
    """
    n = df.count()
    if n <= max_rows:
        return [F.broadcast(df)]
    k = -(-n // max_rows)
    return [F.broadcast(df.filter(F.pmod(F.xxhash64(F.col(key)), F.lit(k)) == i)) for i in range(k)]


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
