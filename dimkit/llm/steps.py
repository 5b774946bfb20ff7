"""Cut a job into steps whose results survive lost executors."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settled(rows: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint folder, and free the shuffle files they needed."""
    conf = rows.sparkSession.conf
    before = conf.get(_CLEAN_UP, None)
    conf.set(_CLEAN_UP, "true")
    try:
        # A new query: the setting is read when a query is planned.
        return rows.select("*").checkpoint()
    finally:
        if before is None:
            conf.unset(_CLEAN_UP)
        else:
            conf.set(_CLEAN_UP, before)


def hashed_sample(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """At most ``size`` rows, chosen and ordered by a hash of the keys.

    ``rows`` should be settled, since they are counted first. The count leaves
    only about twice as many rows as wanted to sort, however many there are.
    """
    order = F.xxhash64(*keys)
    share = min(1.0, (2.0 * size + 100) / max(1, rows.count()))
    return rows.filter(order / F.lit(2.0 ** 64) + 0.5 <= share).orderBy(order, *keys).limit(size)


def give_back_memory() -> None:
    """Return freed memory to the system.

    Spark keeps a task's Python worker for later stages, and with it what the
    allocators hold back.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:  # glibc only
        trim(0)


def batchwise(work: Callable[[pa.Array], pa.Array]) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """An Arrow UDF's function from one for a single batch; memory goes back after each batch."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield work(batch)
            give_back_memory()
    return run
