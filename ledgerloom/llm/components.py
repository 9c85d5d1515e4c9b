"""Connected components of a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.frames import stored
from ledgerloom.workers import ship_package

#: Links of a task, and tasks of a pass at least.
TASK_LINKS, LEAST_TASKS = 100_000, 16


def spanning(links: DataFrame) -> DataFrame:
    """Those ``links`` that join nodes which earlier links of their task leave apart. They connect the same nodes."""
    ship_package(links.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[int, int] = {}

        def top(node: int) -> int:
            while node in above:
                up = above[node]
                above[node] = up = above.get(up, up)
                node = up
            return node

        for batch in batches:
            keep = []
            for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
                x, y = top(a), top(b)
                if x != y:
                    above[max(x, y)] = min(x, y)
                # A node linked to itself alone is a component too.
                keep.append(x != y or a == b)
            yield batch.filter(pa.array(keep, pa.bool_()))

    return links.mapInArrow(run, "a long, b long")


def few_links(links: DataFrame) -> tuple[DataFrame, int]:
    """Links that connect the nodes of ``links`` as these do, and their number, after passes that each drop half or more."""
    n = links.count()
    while True:
        links = stored(spanning(links.select("a", "b").coalesce(max(1, n // TASK_LINKS))))
        n, before = links.count(), n
        if 2 * n > before or before <= TASK_LINKS:
            return links, n


def components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``links`` (long columns a, b; a stored table); a component is named by its smallest node.

    Each pass takes the smallest name among neighbours and then the name of
    that name, so chains shorten by half or more. Large groups bring many links
    between the same nodes, so links that add nothing are dropped first. A pass is stored, which keeps
    plans short and survives lost executors. Links are few beside the corpus, so
    the number of tasks follows theirs, not the session's shuffle partitions.
    """
    links, n = few_links(links)
    tasks = max(LEAST_TASKS, n // TASK_LINKS)
    both = links.select("a", "b").union(links.select("b", "a"))
    names = stored(both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("component")).coalesce(tasks))
    while True:
        near = (both.join(names, both["b"] == names["node"]).groupBy("a").agg(F.min("component").alias("near")))
        nearer = names.join(near, names["node"] == near["a"]).select(
            "node", F.col("component").alias("was"), F.least("component", "near").alias("next"))
        jump = names.select(F.col("node").alias("next"), F.col("component").alias("jump"))
        passed = stored(nearer.join(jump, "next").select("node", "was", F.least("next", "jump").alias("component")).coalesce(tasks))
        names = passed.drop("was")
        if passed.where("component <> was").isEmpty():
            return names
