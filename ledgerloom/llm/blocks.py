"""Ask corpus-wide questions about many small keys without a shuffled row for each.

Texts are read in blocks of consecutive rows. Each block sends its distinct
keys, packed and sorted, to buckets by hash; a bucket sees the keys of all
blocks, answers each, and the answers go back to the block, where its texts
are read again. A frequent key is one entry per block, however often it occurs,
so no key makes a bucket large.

Row numbers come from the order in which a table is read, so the input must be
a table in storage (or a checkpoint), which reads the same way each time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.workers import ship_package

#: Rows of a block. A block and its answers are in memory at once.
BLOCK_ROWS = 1024


def in_blocks(df: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``block`` and ``row`` (unique; consecutive within a file part)."""
    ship_package(df.sparkSession)
    row = F.monotonically_increasing_id()
    return df.select("*", row.alias("row")).withColumn("block", F.floor(F.col("row") / block_rows))


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """(block, its rows) from the batches of a task that read blocks in order."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        ids = batch.column("block").to_numpy()
        lo = 0
        while lo < len(ids):
            if ids[lo] != current and held:
                yield current, pa.Table.from_batches(held)
                held = []
            current = ids[lo]
            hi = len(ids) if ids[-1] == current else int((ids != current)[lo:].argmax()) + lo
            held.append(batch.slice(lo, hi - lo))
            lo = hi
    if held:
        yield current, pa.Table.from_batches(held)


def per_block(blocks: DataFrame, ask: Callable[[int, pa.Table], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Rows that ``ask`` makes of each whole block, in the tasks that read them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in whole_blocks(batches):
            yield from ask(int(block), rows)

    return blocks.mapInArrow(run, schema)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
