"""Small DataFrame helpers of the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerloom.llm.words import text_slices
from ledgerloom.sources.checkpoints import stored
from ledgerloom.workers import ship_package

__all__ = ["free_name", "stored", "tidy", "with_arrow_columns"]

#: Bytes of text that a Python task works on at a time.
SLICE_BYTES = 8 << 20


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``run``, after which freed memory goes back to the system: a Python worker lives on between tasks and jobs."""

    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
        if trim:
            trim(0)

    return wrapped


def with_arrow_columns(df: DataFrame, text_col: str, fields: list[T.StructField],
                       make: Callable[[pa.RecordBatch], dict[str, pa.Array]],
                       max_bytes: int = SLICE_BYTES) -> DataFrame:
    """``df`` with the columns that ``make`` computes from slices of its rows; they replace columns of the same name."""
    ship_package(df.sparkSession)
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    names = [f.name for f in kept]

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, text_col, max_bytes):
                made = make(part)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(n) for n in names), *(made[f.name] for f in fields)],
                    [*names, *(f.name for f in fields)])

    return df.mapInArrow(tidy(run), T.StructType([*kept, *fields]))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it while ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
